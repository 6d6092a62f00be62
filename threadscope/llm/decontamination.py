"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so fixed-length signatures would
miss the match. Instead, the sketch size depends on the text size:

- Items are partitioned by shingle count, in powers of two. An item's signature is its ``k`` smallest shingle hashes,
  where ``k`` exceeds the number of missing shingles allowed for the largest item in its partition.
- A document's sketch contains its hashes up to the largest signature value of any partition it is long enough to
  match. The sketch therefore grows with the document and includes every signature value present in it.

A pair is pruned only if more signature values are missing than the threshold allows, so there are no false negatives.
Candidates are then verified against the actual shingles. All steps use built-in DataFrame functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    xxhash64,
)

from threadscope.llm.batches import (
    materialize_join_keys,
    row_identity,
    row_key,
    text_or_empty,
)
from threadscope.operators.columns import any_of, with_column_computed_once
from threadscope.operators.sizing import repartition_if_small
from threadscope.operators.skew import salted_join
from threadscope.workspace import materialize, materialize_with_count

# Maximum number of item hashes to broadcast. Above this limit, the document shingles are shuffled instead.
MAX_BROADCAST_VALUES = 2_000_000

# Signature values added to the safe minimum, so that a single chance shingle match does not produce a candidate.
_EXTRA_SIGNATURE_VALUES = 2

# Floating-point tolerance that prevents a product such as 0.8 * 15 from rounding up to the next shingle count.
_TOLERANCE = 1e-9


def find_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return (``doc_id``, ``item_id``) pairs where the document contains at least ``threshold`` of the item's shingles.

    The result also includes the item's distinct shingle count (``n_shingles``), the number found in the document
    (``n_shared``) and their ratio (``containment``). Words are lowercased runs of letters and digits. An item with fewer
    than ``shingle_words`` words must match in full, so filter out items that are too short to be meaningful.

    Null and empty texts never match, and long texts are not truncated. Duplicate rows count once, null ids are treated
    as regular ids, and other columns are ignored. The result is empty if either input is empty.
    """
    return _find_containment_pairs(docs, items, shingle_words, threshold).drop("row")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` matches to any item, preserving all columns."""
    pairs = _find_containment_pairs(docs, items, shingle_words, threshold)
    contaminated_keys = materialize_join_keys(
        pairs.select(row_identity(col("row")).alias("row")).distinct()
    )
    return docs.join(
        contaminated_keys,
        row_identity(row_key()) == contaminated_keys["row"],
        "left_anti",
    )


def _find_containment_pairs(
    docs: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    items = materialize(_compute_item_signatures(items, shingle_words, threshold))
    # Collects only one row per shingle width and power-of-two size partition.
    partitions = (
        items.groupBy("width", "partition")
        .agg(F.min("needed"), F.max(array_max("signature")))
        .collect()
    )
    widths = sorted({width for width, *_ in partitions}) or [shingle_words]
    texts = repartition_if_small(docs.select(row_key().alias("row"), "doc_id", "text"))

    doc_hashes = _explode_shingles(texts, widths).select(
        "row", "width", "n_places", xxhash64("shingle").alias("value")
    )
    sketches = doc_hashes.filter(
        any_of(
            (col("width") == width)
            & (col("n_places") >= min_shared)
            & (col("value") <= max_hash)
            for width, _, min_shared, max_hash in partitions
            if not any(
                other[0] == width and other[2] < min_shared and other[3] >= max_hash
                for other in partitions
            )
        )
    )
    min_matches_expr = "size(signature) - n_shingles + needed as fewest"
    signatures = items.selectExpr(
        "item", min_matches_expr, "explode(signature) as value"
    )
    signatures, n_values = materialize_with_count(signatures)
    if n_values <= MAX_BROADCAST_VALUES:
        shared_hashes = sketches.join(broadcast(signatures), "value")
    else:
        shared_hashes = salted_join(sketches, signatures, "value", "row")
    match_counts = shared_hashes.groupBy("row", "item", "fewest").agg(
        count_distinct("value").alias("votes")
    )
    candidates = materialize(
        match_counts.filter("votes >= fewest").select("row", "item")
    )
    return _verify_candidates(candidates, texts, items, widths)


def _compute_item_signatures(
    items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Compute each item's ``shingles``, required match count (``needed``), size ``partition`` and ``signature``."""
    tokenized = _with_words(items.select("item_id", "text").distinct()).filter(
        "size(words) > 0"
    )
    tokenized = tokenized.withColumn("width", least(size("words"), lit(shingle_words)))
    shingles = expr(
        "array_distinct(transform(sequence(1, size(words) - width + 1), at -> slice(words, at, width)))"
    )
    shingled = with_column_computed_once(tokenized, "shingles", shingles).withColumn(
        "n_shingles", size("shingles").cast("long")
    )

    partition = ceil(log2("n_shingles"))
    length = (
        floor(F.pow(2, partition) * (1 - threshold) + _TOLERANCE).cast("int")
        + 1
        + _EXTRA_SIGNATURE_VALUES
    )
    return shingled.select(
        xxhash64("item_id", "text").alias("item"),
        "item_id",
        "width",
        "shingles",
        "n_shingles",
        ceil(col("n_shingles") * threshold - _TOLERANCE).alias("needed"),
        partition.alias("partition"),
        F.slice(
            expr("array_sort(transform(shingles, shingle -> xxhash64(shingle)))"),
            1,
            length,
        ).alias("signature"),
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """Compute exact containment and keep the candidate pairs that meet the threshold.

    Uses (document, shingle) as the join key to avoid skew from common passages and long documents.
    """
    pair_cols = ["row", "item", "item_id", "n_shingles", "needed"]
    item_shingles = salted_join(candidates, items, "item", "row").select(
        *pair_cols, explode("shingles").alias("shingle")
    )
    candidate_docs = texts.join(
        materialize_join_keys(candidates.select("row").distinct()), "row", "left_semi"
    )
    doc_shingles = _explode_shingles(candidate_docs, widths).select(
        "row", "doc_id", "shingle"
    )
    item_hashes = items.selectExpr(
        "explode(transform(shingles, shingle -> xxhash64(shingle))) as value"
    )
    item_hashes, n_values = materialize_with_count(item_hashes)
    if n_values <= MAX_BROADCAST_VALUES:
        doc_shingles = doc_shingles.join(
            broadcast(item_hashes),
            xxhash64("shingle") == item_hashes["value"],
            "left_semi",
        )

    shared_shingles = item_shingles.join(doc_shingles.distinct(), ["row", "shingle"])
    shared_counts = shared_shingles.groupBy("doc_id", *pair_cols).agg(
        count("*").alias("n_shared")
    )
    return shared_counts.filter("n_shared >= needed").selectExpr(
        "row",
        "doc_id",
        "item_id",
        "n_shingles",
        "n_shared",
        "n_shared / n_shingles as containment",
    )


def _with_words(texts: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}]+"), 0)
    return with_column_computed_once(texts, "words", words)


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per ``shingle`` of each ``width``, with the text's shingle count for that width in ``n_places``."""
    tokenized = _with_words(texts).withColumn("width", explode(lit(widths)))
    tokenized = tokenized.withColumn(
        "n_places", size("words") - col("width") + 1
    ).filter("n_places > 0")
    exploded = tokenized.withColumn("at", explode(sequence(lit(1), "n_places")))
    return exploded.withColumn("shingle", F.slice("words", col("at"), col("width")))
