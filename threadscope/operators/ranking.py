"""Distributed row numbering, top-k and exact medians that avoid moving a table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    expr,
    floor,
    get,
    lit,
    log1p,
    monotonically_increasing_id,
    row_number,
    signum,
    spark_partition_id,
    when,
)

from threadscope.operators.columns import literal_array
from threadscope.workspace import checkpoint

Order = Sequence[Column | str]

# Histogram bins per factor of e. A 64-bit measure fills at most about 1,400 bins.
_BINS_PER_LOG_UNIT = 16


def with_position(
    df: DataFrame, order_by: Order, output_col: str = "position", start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in the given order. The result is sorted and ready to write.

    Rows are range-partitioned by the sort, numbered within each partition, and checkpointed so that retries cannot
    change the partition boundaries. A per-partition offset then converts local row numbers to global ones.
    """
    temp_cols = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(temp_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = start - first_row_id
        start += n_rows
    offset = literal_array(offsets, "bigint")[col("_range")]
    return sorted_df.withColumn(output_col, col("_row") + offset).drop(*temp_cols)


def first_n_rows(
    df: DataFrame, order_by: Order, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. For large ``n``, use :func:`top_k_rows` instead."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_k_rows(df: DataFrame, measure: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, sorted and with their ``position``. The measure must not be null.

    ``orderBy().limit(k)`` merges everything in one task, which does not scale to a ``k`` in the millions. Instead, a
    coarse histogram gives a threshold that at least ``k`` rows meet. That filter is pushed down to the scan, and only
    the remaining rows are ranked.
    """
    value = col(measure)
    log_bin = floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * _BINS_PER_LOG_UNIT
    )
    histogram = df.groupBy(log_bin).agg(F.min(value), count("*")).collect()
    cumulative_count = 0
    for _, bin_min, n_rows in sorted(histogram, reverse=True):
        cumulative_count += n_rows
        if cumulative_count >= k:
            df = df.filter(value >= bin_min)
            break
    return with_position(df, [value.desc(), tie_breaker]).filter(col("position") <= k)


def in_slice(row_offset: Column, offset: int, limit: int | None) -> Column:
    return (
        row_offset >= offset
        if limit is None
        else row_offset.between(offset, offset + limit - 1)
    )


def slice_rows(
    df: DataFrame, order_by: Order, offset: int, limit: int | None = None
) -> DataFrame:
    """Skip ``offset`` rows in the given order and return the next ``limit``, or all remaining rows if it is None."""
    return (
        with_position(df, order_by, "_offset", start=0)
        .filter(in_slice(col("_offset"), offset, limit))
        .drop("_offset")
    )


def paginate(df: DataFrame, order_by: Order, page_size: int) -> DataFrame:
    """Add zero-based ``row_offset`` and ``page`` columns."""
    return with_position(df, order_by, "row_offset", start=0).withColumn(
        "page", expr(f"row_offset div {page_size:d}")
    )


def exact_median(
    df: DataFrame, group_col: str, value_col: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, averaging the middle two for even counts.

    A single range-partitioned sort orders all groups, splitting large ones across tasks, and the middle rows are
    selected by position. ``spread_by`` adds sort keys so that long runs of equal values can be split as well.
    """
    values = df.select(group_col, value_col, *spread_by).filter(
        col(value_col).isNotNull()
    )
    ranked = with_position(values, values.columns)
    endpoint_sums = ranked.groupBy(group_col).agg(
        (F.min("position") + F.max("position")).alias("ends")
    )
    midpoints = endpoint_sums.selectExpr(
        "explode(array(ends div 2, (ends + 1) div 2)) as position"
    )
    return (
        ranked.join(midpoints, "position", "left_semi")
        .groupBy(group_col)
        .agg(avg(value_col).alias("median"))
    )


def bucket_index(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Count the ascending ``upper_bounds`` that are below an integer value, using binary search. Null maps to 0."""
    bounds = literal_array(upper_bounds, "bigint")
    strides = lit(
        [
            1 << level
            for level in reversed(range(max(len(upper_bounds), 1).bit_length()))
        ]
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(bounds, acc + stride - 1) < value, acc + stride
        ).otherwise(acc),
    )
