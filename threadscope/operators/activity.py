"""Activity over time: daily scores, comment bursts and awards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    floor,
    lag,
    lit,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from threadscope.functions.dates import epoch_to_day
from threadscope.functions.values import parse_json_value, string_value
from threadscope.operators.columns import sum_columns
from threadscope.sources.json_lines import allow_duplicate_keys

BURST_GAP_SECONDS = 1_800
_SLOTS_PER_STRETCH = 512


def daily_score(submissions: DataFrame, *keys: str) -> DataFrame:
    """Return ``n_submissions`` and total ``score`` per UTC ``day`` and ``keys``. Days with no posts are omitted."""
    by_day = submissions.groupBy(*keys, epoch_to_day(col("created_utc")).alias("day"))
    return by_day.agg(
        F.count("*").alias("n_submissions"), F.sum("score").alias("score")
    )


def score_moving_average(submissions: DataFrame, n: int = 7) -> DataFrame:
    """Return daily scores with a moving average over the last ``n`` rows (not days), null until there are ``n`` rows.

    The unpartitioned window runs in a single task, which is safe because there is at most one row per calendar day.
    """
    window = Window.orderBy("day").rowsBetween(1 - n, 0)
    moving_avg = when(F.count("*").over(window) == n, F.sum("score").over(window) / n)
    return daily_score(submissions).withColumn(f"avg_{n}", moving_avg)


def to_singleton_bursts(comments: DataFrame) -> DataFrame:
    """Convert each comment to a single-comment burst, as input for :func:`merge_slots`."""
    return comments.selectExpr(
        "link_id",
        "created_utc as start_utc",
        "created_utc as end_utc",
        "1L as n_comments",
        "bigint(score) as score",
    )


def merge_slots(bursts: DataFrame, gap: int = BURST_GAP_SECONDS) -> DataFrame:
    """Aggregate each thread's singleton bursts, or this function's earlier output, into slots of ``gap`` seconds.

    The aggregation can be reapplied to any union of its outputs, and partial aggregation reduces the data shuffled.
    """
    return _aggregate_bursts(
        bursts.withColumn("_slot", floor(col("start_utc") / gap)), "_slot"
    )


def merge_bursts(slots: DataFrame, gap: int = BURST_GAP_SECONDS) -> DataFrame:
    """Sessionize the output of :func:`merge_slots`, merging bursts that are at most ``gap`` seconds apart.

    Two passes keep a long thread out of a single window partition. Slots are first merged within time buckets, then
    only the bursts near a bucket boundary are merged across buckets.
    """
    bucket_seconds = gap * _SLOTS_PER_STRETCH
    bucket = floor(col("start_utc") / bucket_seconds)
    is_interior = floor((col("start_utc") - gap) / bucket_seconds) == floor(
        (col("end_utc") + gap) / bucket_seconds
    )
    return _merge_bursts_in_partition(
        _merge_bursts_in_partition(slots, bucket, gap), when(is_interior, bucket), gap
    )


def _merge_bursts_in_partition(
    bursts: DataFrame, partition_key: Column, gap: int
) -> DataFrame:
    window = Window.partitionBy("link_id", "_part").orderBy("start_utc")
    is_new_burst = col("start_utc") - lag("end_utc").over(window) > gap
    flagged = bursts.withColumn("_part", partition_key).withColumn(
        "_opens", is_new_burst
    )
    burst_id = count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return _aggregate_bursts(flagged.withColumn("_burst", burst_id), "_part", "_burst")


def _aggregate_bursts(bursts: DataFrame, *group: str) -> DataFrame:
    time_bounds = F.min("start_utc").alias("start_utc"), F.max("end_utc").alias(
        "end_utc"
    )
    return (
        bursts.groupBy("link_id", *group)
        .agg(*time_bounds, *sum_columns("n_comments", "score"))
        .drop(*group)
    )


def award_totals(items: DataFrame) -> DataFrame:
    """Count awarded posts or comments, awards given and total coins per community and ``award_id``.

    A missing or non-integer count defaults to 1, and a missing or non-integer price defaults to 0.
    """
    allow_duplicate_keys(items.sparkSession)
    parsed_awards = transform(
        parse_json_value(col("all_awardings")).try_cast("array<variant>"), _parse_award
    )
    awarded_items = items.filter(col("all_awardings").contains("{")).select(
        "subreddit", parsed_awards.alias("awards")
    )
    awards = awarded_items.selectExpr(
        "subreddit",
        "awards.award_id as ids",
        "posexplode_outer(awards) as (index, award)",
    )
    awards = awards.select("*", "award.*").filter("award_id is not null")
    # If an item lists the same award more than once, only the first occurrence counts towards n_items.
    return awards.groupBy("subreddit", "award_id").agg(
        expr("count_if(array_position(ids, award_id) = index + 1) as n_items"),
        expr("sum(count) as n_awards"),
        expr("sum(count * coin_price) as coins"),
    )


def _parse_award(item: Column) -> Column:
    award_id, count, price = (
        try_variant_get(item, f"$.{key}", "variant")
        for key in ("id", "count", "coin_price")
    )
    return struct(
        string_value(award_id).alias("award_id"),
        coalesce(to_json(count).try_cast("bigint"), lit(1)).alias("count"),
        coalesce(to_json(price).try_cast("bigint"), lit(0)).alias("coin_price"),
    )
