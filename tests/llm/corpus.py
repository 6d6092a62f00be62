"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [None, "", " \n\t", "\0", "42 ... 7", "🙂 é́ İß 漢字", "x" * 70_000]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row words at value spans secrets names language shard slot size fingerprint length offset ids doc".split()


def generate_text(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnoprstu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def create_docs_df(
    spark: SparkSession, docs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    return create_df(spark, docs, "doc_id long, text string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Enumerate ``texts`` and the edge cases, then append a duplicate first row and ``texts[-1]`` with a null id."""
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*docs, docs[0], (None, texts[-1])]


def write_corpus(
    output_dir: Path, docs: Iterable[tuple], benchmark_items: Iterable[str] = ()
) -> str:
    benchmark = create_arrow_table(
        enumerate(benchmark_items), StructType.fromDDL("item_id long, text string")
    )
    pyarrow.parquet.write_table(
        create_arrow_table(docs, StructType.fromDDL(DOCUMENT_SCHEMA)),
        output_dir / "documents.parquet",
    )
    pyarrow.parquet.write_table(benchmark, output_dir / "benchmark.parquet")
    return str(output_dir)


def read_documents(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return list(
        zip(
            *pyarrow.parquet.read_table(f"{data_dir}/{table_name}.parquet")
            .to_pydict()
            .values()
        )
    )


def sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )
