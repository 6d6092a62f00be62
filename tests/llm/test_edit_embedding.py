import random

from pyspark.sql.functions import col, levenshtein

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_docs_df,
    with_edge_case_rows,
)
from tests.support import create_df, rows
from threadscope.llm.edit_embedding import (
    EditEmbedding,
    edit_distance,
    search_edited_copies,
)

EMBEDDING = EditEmbedding()


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "é", "a"]) + text[pos + rng.randint(0, 1) :]
    return text


def compare_pairs(spark, pairs) -> list[tuple]:
    """Return the fingerprint similarity and verified edit distance for each pair of texts."""
    text_cols = col("one"), col("other")
    pairs_df = create_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "n int, one string, other string",
    )
    fingerprints_df = pairs_df.withColumns(
        dict(zip("ab", map(EMBEDDING.fingerprint, text_cols)))
    )
    fingerprint_cols = (col("a"), col("b"))
    metrics_df = fingerprints_df.select(
        "n",
        EMBEDDING.likeness(*fingerprint_cols),
        EMBEDDING.verified_distance(text_cols, fingerprint_cols, 8),
    )
    return [row[1:] for row in rows(metrics_df)]


def test_fingerprint_depends_only_on_text(spark):
    docs = create_docs_df(spark, enumerate([generate_text(300, 1), *EDGE_CASE_TEXTS]))
    coalesced, partitioned = (
        rows(df.select("doc_id", EMBEDDING.fingerprint("text")))
        for df in (docs.coalesce(1), docs)
    )
    assert coalesced == partitioned and coalesced[1][1] == coalesced[2][1] == bytes(144)
    assert len({fingerprint for _, fingerprint in coalesced}) == len(coalesced) - 1


def test_similarity_tolerates_shifts_and_covers_full_text(spark):
    text = generate_text(12_000, 1)
    other_text = generate_text(12_000, 2)
    midpoint = len(text) // 2
    identical, shifted, half_replaced, unrelated = compare_pairs(
        spark,
        [
            (text, text),
            (text, f"ab{text}"),
            (text, text[:midpoint] + other_text[midpoint:]),
            (text, other_text),
        ],
    )
    assert identical == (1, 0) and shifted[0] > 0.9 and shifted[1] == 2
    assert (
        0.4 < half_replaced[0] < 0.8
        and unrelated[0] < 0.3
        and half_replaced[1] is unrelated[1] is None
    )


def test_bounded_edit_distance_matches_levenshtein(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 40))) for _ in range(2_000)]
    pairs_df = create_df(
        spark,
        [(text, apply_random_edits(text, rng.randint(0, 14), rng)) for text in texts],
        "a string, b string",
    )
    distances = rows(
        pairs_df.select(
            levenshtein("a", "b"), edit_distance(col("a"), col("b"), 5)
        ).distinct()
    )
    assert (
        distances == [(n, n if n <= 5 else None) for n, _ in distances]
        and len(distances) > 7
    )


def test_search_finds_edited_copies_without_false_positives(spark, join_strategy):
    rng = random.Random(9)
    texts = [generate_text(150, seed) for seed in range(100)]
    copies_df = create_docs_df(
        spark,
        with_edge_case_rows(
            [apply_random_edits(text, rng.randint(1, 6), rng) for text in texts]
        ),
    )
    queries_df = create_docs_df(
        spark, [*enumerate(texts), (100, None), (500, texts[0])]
    )
    true_pairs_df = queries_df.join(
        copies_df.selectExpr("doc_id", "text as copy"), "doc_id"
    )
    ground_truth = rows(
        true_pairs_df.selectExpr(
            "doc_id", "doc_id", "coalesce(levenshtein(text, copy), 0)"
        )
    )
    matches = rows(search_edited_copies(queries_df, copies_df))
    assert set(matches) <= set(ground_truth) and len(set(matches)) == len(matches) > 95
