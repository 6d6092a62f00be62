"""Partition sizing based on data volume. These helpers never affect query results."""

from pyspark.sql import DataFrame

# A small table may have only one or two Parquet row groups, which a scan cannot split. Below these sizes, a shuffle
# is cheaper than leaving cores idle. The first is for native parsing and matching, the second for much heavier work.
_SPREAD_BYTES = 24 << 20
_HEAVY_SPREAD_BYTES = 128 << 20
_MIN_TASK_BYTES = 256 << 10

# Scans below this size have few enough tasks that one output file per task is acceptable.
_FEW_TASKS_BYTES = 4 << 30


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on input file sizes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is within the session's broadcast threshold and can be joined without a shuffle."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, heavy: bool = False) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work. Large tables are already split by the scan."""
    n_bytes = estimated_bytes(df)
    n_partitions = min(
        n_bytes // _MIN_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    is_small = n_bytes < (_HEAVY_SPREAD_BYTES if heavy else _SPREAD_BYTES)
    return df.repartition(n_partitions) if is_small and n_partitions > 1 else df


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance the output of a large, heavily filtered scan to avoid writing one small file per task."""
    return df if estimated_bytes(df) < _FEW_TASKS_BYTES else df.hint("rebalance")
