"""Helpers for building small inputs and comparing results."""

import csv
import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadscope import schemas
from threadscope.schemas import JSON_COLUMNS
from threadscope.sources.tables import SCHEMAS

JUNE_2021 = 1_622_505_600

# Force multi-partition shuffle joins so that small tables are joined the same way as large ones.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_TYPE_DEFAULTS = {
    schemas.TEXT: "",
    schemas.COUNTER: 0,
    schemas.LONG: 0,
    schemas.FLAG: False,
    schemas.RATIO: 0,
}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def _make_default_row(schema: StructType) -> dict:
    return {
        field.name: None if field.nullable else _TYPE_DEFAULTS[field.dataType]
        for field in schema
    }


def make_post(key: str, url: str | None = None, **values: Any) -> dict:
    url = f"site.example/{key}/page" if url is None else url
    defaults = {
        "id": key,
        "url": url,
        "url_hash": md5(url),
        "domain": url.split("/")[0],
        "created_utc": JUNE_2021,
    }
    return (
        _make_default_row(schemas.SUBMISSION)
        | defaults
        | {"subreddit": "news", "subreddit_id": "t5_n", "author": "ann"}
        | values
    )


def make_comment(key: str, thread: str, **values: Any) -> dict:
    defaults = {
        "id": key,
        "link_id": thread,
        "parent_id": f"t3_{thread}",
        "permalink": f"/r/news/comments/{thread}/x/{key}/",
    }
    return (
        _make_default_row(schemas.COMMENT)
        | defaults
        | {"created_utc": JUNE_2021, "subreddit": "news", "author": "ann"}
        | values
    )


def make_article(
    key: int, url_trimmed: str | None = None, text: str = "", **values: Any
) -> dict:
    url_trimmed = f"site.example/{key}/page" if url_trimmed is None else url_trimmed
    key_fields = {
        "id": key,
        "url": f"https://{url_trimmed}",
        "url_trimmed": url_trimmed,
        "url_hash": md5(url_trimmed),
    }
    return (
        _make_default_row(schemas.ARTICLE)
        | key_fields
        | {"domain": url_trimmed.split("/")[0], "article_text": text}
        | values
    )


def post_line(key: str, url: Any = ..., **values: Any) -> str:
    """Return a post as a JSON line in the dump format. Pass ``...`` in ``values`` to omit a field."""
    record = (
        make_post(key)
        | {"url": f"https://site.example/{key}/page" if url is ... else url}
        | values
    )
    return json.dumps(
        {name: value for name, value in record.items() if value is not ...}
    )


def comment_line(key: str, thread: str = "p", **values: Any) -> str:
    record = (
        make_comment(key, thread)
        | {"link_id": f"t3_{thread}", "subreddit_id": "t5_n"}
        | values
    )
    return json.dumps(
        {name: value for name, value in record.items() if value is not ...}
    )


def create_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema.toNullable())


def number_lines(
    files: dict[str, list[str]], first: int = 1, step: int = 1
) -> list[tuple[str, int, str]]:
    return [
        (name, first + step * index, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def create_dump_lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    return create_df(spark, number_lines(files), schemas.DUMP_LINE)


def write_data_dir(directory: Path, **tables: list) -> str:
    """Write each table as Parquet and return the directory path. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pyarrow.parquet.write_table(
            create_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def compress(data: bytes) -> bytes:
    """Compress ``data`` into a single zstd frame that declares a 2 GiB window."""
    parameters = zstandard.ZstdCompressionParameters.from_level(1, window_log=31)
    compressor = zstandard.ZstdCompressor(compression_params=parameters).compressobj()
    return compressor.compress(data) + compressor.flush()


def write_dumps(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes(
            compress("".join(f"{line}\n" for line in lines).encode())
        )
    return str(directory)


def write_csv(path: Path, rows: Iterable[Iterable]) -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def read_csv(directory: Path) -> list[dict]:
    """Read the records of a CSV export in part-file order, without Spark."""
    csv.field_size_limit(1 << 30)
    records = []
    for path in sorted(directory.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records


def read_lines(directory: Path) -> list[str]:
    return [
        line
        for path in sorted(directory.glob("part-*"))
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, sorted with nulls first."""
    collected = (
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in rows(df, name)]


def evaluate(
    spark: SparkSession,
    inputs: Iterable,
    *expressions: Column,
    data_type: str = "string",
) -> list:
    """Evaluate the expressions for each input, preserving order. The input is exposed as the ``value`` column."""
    input_df = create_df(spark, enumerate(inputs), f"n int, value {data_type}")
    results = sorted(
        input_df.select(col("n"), *expressions).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(expressions) == 1 else tuple(row[1:]) for row in results]


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns and rows match the query, ignoring row order and JSON formatting. Float tolerance is 1e-9."""
    columns, expected = run_sql(query, data_dir)
    assert result_df.columns == columns

    def normalize_rows(rows: list[tuple]) -> list[list]:
        normalized = (
            [
                _canonical_json(value) if name in JSON_COLUMNS else value
                for name, value in zip(columns, row)
            ]
            for row in rows
        )
        return sorted(
            normalized,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    actual = normalize_rows(result_df.collect())
    expected = normalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{len(actual)} rows against {len(expected)}:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted and type(got) is type(wanted)
