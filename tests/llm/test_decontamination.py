import random
import re

import duckdb
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    read_documents,
    sort_rows,
    generate_text,
    create_docs_df,
    with_edge_case_rows,
)
from tests.support import create_df, rows
from threadscope.llm import plans
from threadscope.llm.decontamination import drop_contaminated, find_contamination

ITEM_SCHEMA = "item_id long, text string"


def reference_pairs(docs, items, threshold_percent: int = 80) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def get_shingles(text, width):
        return set(zip(*(tokenize(text)[offset:] for offset in range(width))))

    item_shingles = [
        (item_id, width, get_shingles(text, width))
        for item_id, text in set(items)
        if (width := min(len(tokenize(text)), 5))
    ]
    pairs = []
    for doc_id, text, *_ in set(docs):
        doc_shingles = set().union(
            *(
                get_shingles(text, width)
                for width in {width for _, width, _ in item_shingles}
            )
        )
        counts = (
            (item_id, len(shingles), len(shingles & doc_shingles))
            for item_id, _, shingles in item_shingles
        )
        pairs += [
            (doc_id, item_id, size, overlap, overlap / size)
            for item_id, size, overlap in counts
            if 100 * overlap >= threshold_percent * size
        ]
    return sort_rows(pairs)


@pytest.mark.parametrize("percent", [80, 50])
def test_finds_items_of_any_size_at_or_above_threshold(spark, join_strategy, percent):
    rng = random.Random(3)
    items = [
        generate_text(size, 1_000 + size)
        for size in (2, 4, 5, 6, 9, 12, 13, 19, 20, 21, 37, 68, 150)
    ]
    texts = [f"{generate_text(30_000, 1)} {items[-1].upper()}!", f"({items[0]})"]
    for seed in range(300):
        words = [
            word if rng.random() > 0.02 else "changed"
            for word in rng.choice(items).split()
        ]
        texts.append(
            f"{generate_text(seed % 3 * 40, seed)} {', '.join(words[: len(words) * rng.randint(6, 10) // 10])}"
        )
    docs, items = with_edge_case_rows(texts), with_edge_case_rows(items)
    actual = rows(
        find_contamination(
            create_docs_df(spark, docs),
            create_df(spark, items, ITEM_SCHEMA),
            threshold=percent / 100,
        )
    )
    assert (
        actual == reference_pairs(docs, items, percent)
        and min(row[-1] for row in actual) == percent / 100
    )


def test_drops_only_contaminated_rows(spark):
    item = generate_text(20, 1)
    clean_docs = [(None, None), (1, "same id, other text"), (2, ""), (2, "")]
    docs = create_docs_df(
        spark, [*clean_docs, (1, f"before {item} after"), (None, item)]
    )
    expected = [(*doc, *["theirs"] * len(CONFLICTING_COLUMNS)) for doc in clean_docs]
    assert (
        rows(drop_contaminated(docs, create_df(spark, [(0, item)], ITEM_SCHEMA)))
        == expected
    )
    assert drop_contaminated(docs, create_df(spark, [], ITEM_SCHEMA)).count() == 6


def test_benchmark_leaks_match_python_and_sql_references(spark, data_dir):
    expected = reference_pairs(
        read_documents(data_dir), read_documents(data_dir, "benchmark")
    )
    assert rows(plans.benchmark_leaks(spark, data_dir)) == expected != []
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        assert (
            sorted(connection.execute(plans.CONTAINED_ITEMS_SQL).fetchall()) == expected
        )
