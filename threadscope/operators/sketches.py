"""Approximate aggregations using mergeable sketches. Each task pre-aggregates its rows, so hot keys add no cost."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from threadscope.functions.dates import epoch_to_month, format_month
from threadscope.operators.columns import (
    all_of,
    values_to_dataframe,
    sum_or_zero,
    sum_columns,
    union_datasets,
)
from threadscope.operators.joins import filter_by_keys
from threadscope.operators.ranking import with_position
from threadscope.operators.sizing import shuffle_partitions
from threadscope.schemas import DELETED_AUTHOR
from threadscope.sources.files import escape_glob, read_text_file, write_note

# Log2 of the sketch sizes. Standard errors are about 1% for distinct counts and 0.004 for Jaccard similarity.
_DISTINCT_SKETCH_BITS = 13
_OVERLAP_SKETCH_BITS = 14

# Sketches are broadcast up to this total size and shuffled above it.
_MAX_BROADCAST_BYTES = 64 << 20

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def estimate_distinct_commenters(comments: DataFrame) -> DataFrame:
    """Compute ``approx_authors`` and the exact ``n_comments`` per community and ``period`` (each month, plus 'all').

    Comments are scanned once; the all-time HyperLogLog sketch is the union of the monthly sketches.
    """
    with_author = comments.filter(col("author") != DELETED_AUTHOR)
    monthly = with_author.groupBy(
        "subreddit", epoch_to_month(col("created_utc")).alias("month")
    ).agg(
        count("*").alias("n_comments"),
        hll_sketch_agg(xxhash64("author"), _DISTINCT_SKETCH_BITS).alias("authors"),
    )
    periods = monthly.withColumn(
        "period", explode(array(format_month(col("month")), lit("all")))
    )
    return periods.groupBy("subreddit", "period").agg(
        *sum_columns("n_comments"),
        hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
    )


def estimate_score_quantiles(
    comments: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact ``n_comments`` and approximate score percentiles (columns such as ``p90``) per community."""
    scores = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    quantiles = (
        scores[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return comments.groupBy("subreddit").agg(count("*").alias("n_comments"), *quantiles)


def find_heavy_hitters(df: DataFrame, columns: list[str], support: float) -> DataFrame:
    """Return ``key_name``, ``key_value`` and ``n_rows`` for column values whose share of rows exceeds ``support``.

    The first pass finds at most ``1 / support`` candidates per column, with no false negatives. The second counts
    only those candidates, so the long tail of infrequent keys is never shuffled.
    """
    frequent_items = df.freqItems(columns, support).first()
    candidates = union_datasets(
        *(
            values_to_dataframe(df.sparkSession, values, "key_value").withColumn(
                "key_name", lit(name)
            )
            for name, values in zip(columns, frequent_items)
        )
    )
    matches = df.unpivot([], columns, "key_name", "key_value").join(
        broadcast(candidates), ["key_name", "key_value"]
    )
    counts = matches.groupBy("key_name", "key_value").agg(count("*").alias("n_rows"))
    return counts.filter(col("n_rows") > support * df.select(count("*")).scalar())


def estimate_audience_overlap(comments: DataFrame, subreddits: DataFrame) -> DataFrame:
    """Estimate pairwise Jaccard similarity between the listed communities' commenter sets, skipping empty sets.

    Comments are aggregated into one Theta sketch per community, so each output pair only has to combine two sketches.
    """
    with_author = filter_by_keys(comments, subreddits, "subreddit").filter(
        col("author") != DELETED_AUTHOR
    )
    sketch = theta_sketch_agg(xxhash64("author"), _OVERLAP_SKETCH_BITS)
    sketches = with_position(
        with_author.groupBy("subreddit").agg(sketch.alias("sketch")), ["subreddit"]
    )
    sketches_b = (
        sketches.filter("position > 1")
        .repartition(shuffle_partitions(sketches), "position")
        .selectExpr(
            "subreddit as subreddit_b",
            "sketch as sketch_b",
            "explode(sequence(1, position - 1)) as position",
        )
    )
    can_broadcast = (
        sketches.agg(sum_or_zero(octet_length("sketch"))).first()[0]
        <= _MAX_BROADCAST_BYTES
    )
    pairs = sketches_b.join(
        sketches.hint("broadcast" if can_broadcast else "merge"), "position"
    )

    intersection_size = theta_sketch_estimate(theta_intersection("sketch", "sketch_b"))
    # Size the union to hold both sketches in full, so that it samples authors at the same rate as the intersection.
    union_size = theta_sketch_estimate(
        theta_union("sketch", "sketch_b", _OVERLAP_SKETCH_BITS + 2)
    )
    jaccard = least(intersection_size / union_size, lit(1.0)).alias("approx_jaccard")
    return pairs.select(col("subreddit").alias("subreddit_a"), "subreddit_b", jaccard)


@dataclass(frozen=True)
class UrlSummary:
    """A split-block Bloom filter of URLs, stored as a table so that both building and probing are distributed.

    Each URL hashes to one block and sets one bit in each of the block's words. At about 2 bytes per URL, the false
    positive rate is roughly 0.1%. There are no false negatives.
    """

    blocks: DataFrame
    n_blocks: int

    WORDS_PER_BLOCK = 8
    URLS_PER_BLOCK = 32

    @classmethod
    def build(cls, articles: DataFrame, path: str) -> "UrlSummary":
        """Build a Bloom filter of all ``url_trimmed`` values and write it to a new directory."""
        n_blocks = articles.count() // cls.URLS_PER_BLOCK + 1
        block, masks = cls._place(n_blocks)
        hashed = articles.select(xxhash64("url_trimmed").alias("_hash"))
        hashed.groupBy(block).agg(
            array(*map(bit_or, masks)).alias("words")
        ).write.parquet(path)
        write_note(articles.sparkSession, f"{path}/_blocks", str(n_blocks))
        return cls.open(articles.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "UrlSummary":
        blocks = spark.read.schema("block bigint, words array<bigint>").parquet(
            escape_glob(path)
        )
        return cls(blocks, int(read_text_file(spark, f"{path}/_blocks")))

    def ask(self, urls: DataFrame) -> DataFrame:
        """Probe the filter with each row's ``url_trimmed`` and add the result as ``maybe_seen``."""
        block, masks = self._place(self.n_blocks)
        is_set = (
            col("words")[index].bitwiseAND(mask) != 0
            for index, mask in enumerate(masks)
        )
        hashed = urls.withColumn("_hash", xxhash64("url_trimmed"))
        probes = hashed.select("*", block).join(self.blocks, "block", "left")
        return probes.select(
            *urls.columns, coalesce(all_of(is_set), lit(False)).alias("maybe_seen")
        )

    @classmethod
    def _place(cls, n_blocks: int) -> tuple[Column, list[Column]]:
        """Return the block index for a row's ``_hash`` and a bit mask for each word in that block."""
        shifts = (6 * index for index in range(cls.WORDS_PER_BLOCK))
        masks = [
            expr(f"shiftleft(1L, int(shiftright(xxhash64(_hash), {shift}) & 63))")
            for shift in shifts
        ]
        return pmod("_hash", lit(n_blocks)).alias("block"), masks
