"""Partition documents into size-balanced shards, using a k-d tree to colocate documents with similar metadata.

Each leaf is a shard. The tree is built level by level on a DataFrame of points that excludes the text. All nodes in a
level are split by the same few aggregations, and only one row per node is collected. Everything runs as DataFrame
functions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    floor,
    get,
    length,
    lit,
    min_by,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from threadscope.llm.batches import materialize_join_keys, row_key, text_or_empty
from threadscope.operators.columns import literal_array, sum_or_zero
from threadscope.operators.ranking import with_position
from threadscope.operators.skew import salted_join
from threadscope.workspace import materialize, materialize_with_metrics, release

# Bytes that each row adds to a shard, excluding its text.
ROW_OVERHEAD_BYTES = 16

MAX_SHARDS = 1_000_000

# A split key is the coordinate followed by a tie-breaking hash, so rows with equal coordinates can still be split.
_COORDINATE_BITS, _TIE_BITS = 22, 40

_HISTOGRAM_BINS = 1024


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Assign each row to a shard, returning ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``slot`` is the zero-based position within the shard, ordered by id. Pass either ``target_bytes`` per shard or
    ``n_shards``. Each node is split along its widest dimension at the byte-weighted median, or at the proportional
    quantile if it has an odd number of leaves. Numeric dimensions are min-max scaled. Other dimensions are treated as
    categorical and ordered by hash.

    Identical texts share a shard unless their total size exceeds half a shard. Splits can separate tied values, so
    skew toward one source is handled. Null text is treated as empty, and null or infinite coordinates as the minimum.
    Duplicate rows stay together and each get a slot. Texts larger than a shard leave other shards undersized or empty.
    Other columns are ignored, and empty input returns no rows.
    """
    if (target_bytes is None) == (n_shards is None) or not dimensions:
        raise ValueError(
            "Give at least one dimension, and either target_bytes or n_shards."
        )
    axes = [f"axis{i}" for i in range(len(dimensions))]
    extents = {axis: array(F.min(axis), F.max(axis)) for axis in axes}
    features = _compute_doc_features(docs, dict(zip(axes, dimensions)))
    rows, metrics = materialize_with_metrics(
        features, n_bytes=sum_or_zero("size"), **extents
    )
    if n_shards is None:
        n_shards = max(-(-metrics["n_bytes"] // target_bytes), 1)
    if not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards.")

    points = _colocate_duplicates(rows, axes, metrics["n_bytes"] // (2 * n_shards))
    keys = [_split_key(axis, *metrics[axis]).alias(axis) for axis in axes]
    points = materialize(
        points.select("doc_id", "size", "text_crc32", *keys, lit(0).alias("shard"))
    )
    release(rows)

    # Each node is identified by the index of its first leaf.
    leaf_counts = {0: n_shards}
    while leaf_counts := {
        node: n_leaves for node, n_leaves in leaf_counts.items() if n_leaves > 1
    }:
        next_points = materialize(_split_nodes(points, axes, leaf_counts))
        release(points)
        points = next_points
        leaf_counts = dict(
            child
            for node, n in leaf_counts.items()
            for child in ((node, n // 2), (node + n // 2, n - n // 2))
        )

    ranked = with_position(
        points.drop(*axes), ["shard", "doc_id", "size", "text_crc32"], "slot"
    )
    shard_offsets = dict(ranked.groupBy("shard").agg(F.min("slot")).collect())
    return ranked.withColumn("slot", col("slot") - _lookup_by_node(shard_offsets))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents as Parquet to the new directory ``path``, partitioned by shard and sorted by slot.

    Any existing ``shard`` column in ``docs`` is replaced.
    """
    join_key = struct("doc_id", *_size_and_checksum_columns()).alias("identity")
    rows = docs.drop("shard").select(join_key, struct("*").alias("doc"))
    grouped_assignment = assignment.groupBy(
        struct("doc_id", "size", "text_crc32").alias("identity")
    )
    shard_lookup = materialize_join_keys(
        grouped_assignment.agg(F.min("shard").alias("shard"))
    )
    partitioned = (
        rows.join(shard_lookup, "identity")
        .repartition("shard")
        .sortWithinPartitions("shard", "identity")
    )
    partitioned.select("doc.*", "shard").write.partitionBy("shard").parquet(path)


def _size_and_checksum_columns() -> list[Column]:
    data = text_or_empty().cast("binary")
    return [
        (length(data).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(data).alias("text_crc32"),
    ]


def _compute_doc_features(
    docs: DataFrame, dimensions: Mapping[str, Column | str]
) -> DataFrame:
    coordinates = []
    for axis, dimension in dimensions.items():
        value = col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = when(value.isNotNull(), xxhash64(value))
        value = value.cast("double")
        coordinates.append(when(F.abs(value) < float("inf"), value).alias(axis))
    hashes = row_key().alias("row"), xxhash64(text_or_empty()).alias("content")
    return docs.select("doc_id", *_size_and_checksum_columns(), *coordinates, *hashes)


def _colocate_duplicates(
    rows: DataFrame, axes: Sequence[str], max_bytes: int
) -> DataFrame:
    """Give identical texts the same coordinates and ``tie`` value so that no split separates them.

    Groups larger than ``max_bytes`` are not colocated.
    """
    common_coords = (min_by(axis, "row").alias(f"common_{axis}") for axis in axes)
    groups = rows.groupBy("content").agg(
        count("*").alias("n_rows"), F.sum("size").alias("n_bytes"), *common_coords
    )
    groups = materialize(
        groups.filter((col("n_rows") > 1) & (col("n_bytes") <= max_bytes))
    )
    in_group = col("n_rows").isNotNull()
    coordinates = {
        axis: when(in_group, col(f"common_{axis}")).otherwise(col(axis))
        for axis in axes
    }
    tiebreaker = when(in_group, col("content")).otherwise(col("row"))
    return salted_join(rows, groups, "content", "row", "left").withColumns(
        {**coordinates, "tie": tiebreaker}
    )


def _split_key(axis: str, min_value: float | None, max_value: float | None) -> Column:
    scaled = (
        (col(axis) - min_value) / (max_value - min_value)
        if min_value != max_value
        else lit(0)
    )
    coordinate = coalesce(floor(scaled * ((1 << _COORDINATE_BITS) - 1)), lit(0))
    return shiftleft(coordinate, _TIE_BITS) + shiftrightunsigned("tie", 64 - _TIE_BITS)


def _split_nodes(
    points: DataFrame, axes: Sequence[str], leaf_counts: Mapping[int, int]
) -> DataFrame:
    """Split each given node in two, reassigning the points in its upper child to that child's first leaf."""
    active_points = points.filter(_lookup_by_node(leaf_counts).isNotNull())
    extents = array(*(array(F.min(axis), F.max(axis)) for axis in axes))
    split_axes, searches = {}, {}
    for node, n_bytes, bounds in (
        active_points.groupBy("shard").agg(F.sum("size"), extents).collect()
    ):
        widths = [max_key - min_key for min_key, max_key in bounds]
        split_axes[node] = widths.index(max(widths))
        searches[node] = (
            *bounds[split_axes[node]],
            n_bytes * (leaf_counts[node] // 2) // leaf_counts[node],
        )

    key = get(array(*axes), _lookup_by_node(split_axes).cast("int"))
    thresholds = _weighted_quantiles(
        active_points.select("shard", "size", key.alias("key")), searches
    )
    offset = when(
        key >= _lookup_by_node(thresholds), shiftright(_lookup_by_node(leaf_counts), 1)
    ).otherwise(0)
    return points.withColumn("shard", (col("shard") + offset).cast("int"))


def _weighted_quantiles(
    points: DataFrame, searches: Mapping[int, tuple[int, int, int]]
) -> dict[int, int]:
    """Return each node's split threshold, chosen so that the total bytes below it are closest to the target.

    ``searches`` maps each node to ``(min_key, max_key, target_bytes)``. Each pass narrows the key range to one
    histogram bin until a single key remains. The result is exact.
    """
    thresholds = {}
    while searches:
        min_key, max_key, target = (
            _lookup_by_node(dict(zip(searches, values)))
            for values in zip(*searches.values())
        )
        width = call_function("div", max_key - min_key, lit(_HISTOGRAM_BINS)) + 1
        candidates = points.filter(col("key").between(min_key, max_key))
        bins = candidates.groupBy(
            "shard", call_function("div", col("key") - min_key, width).alias("bin")
        ).agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("n_bytes"),
        )
        bytes_below = F.sum("n_bytes").over(
            Window.partitionBy("shard").orderBy("bin")
        ) - col("n_bytes")
        target_bins = (
            bins.withColumn("rest", target - bytes_below)
            .filter("0 <= rest and rest < n_bytes")
            .drop("bin")
        )
        searches = {}
        for node, low, high, n_bytes, remaining_bytes in target_bins.collect():
            if low == high:
                thresholds[node] = low + (2 * remaining_bytes > n_bytes)
            else:
                searches[node] = (low, high, remaining_bytes)
    return thresholds


def _lookup_by_node(values: Mapping[int, int]) -> Column:
    """Look up the value for each point's node, returning null if the node is not in ``values``."""
    return get(
        literal_array(map(values.get, range(max(values, default=0) + 1)), "long"),
        "shard",
    )
