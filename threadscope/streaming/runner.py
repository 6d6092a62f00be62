"""Write streams to stored tables with exactly-once semantics.

These jobs do not use watermarks: dumps arrive months late and out of order, and no row may be dropped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from threadscope.sources.loads import Load, LoadLog
from threadscope.workspace import scratch_scope

# Backlog batches are sized to limit reprocessing after a restart while still keeping every core busy.
_MIN_BATCH_BYTES = 64 << 30
_BATCH_BYTES_PER_CORE = 1 << 30

# Write a full snapshot after this many change batches to bound the merge-on-read cost.
CHANGES_PER_SNAPSHOT = 16


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input size of a micro-batch, in bytes."""
    return max(
        _MIN_BATCH_BYTES, _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def run_stream(
    stream: DataFrame,
    log: LoadLog,
    write_batch: Callable[[DataFrame, Load], object],
    checkpoint: str | None = None,
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Write each micro-batch as one load in ``log``, skipping committed batches that are replayed after a restart.

    By default, process all data available at the start and return. With a trigger interval such as
    ``every="10 minutes"``, keep processing new data until the query is stopped.
    """

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id[:8]}-{batch_id}"
        if log.has(label):
            # Spark commits a batch's state only after all of its rows have been consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), log.load(label) as load:
            write_batch(batch, load)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_idempotently)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", checkpoint or f"{log.root}/checkpoint"
    ).start().awaitTermination()


@dataclass(frozen=True)
class ResultTable:
    """A merge-on-read result table, stored as per-batch changes and periodic snapshots.

    ``merge`` reduces any mix of change and snapshot rows, each tagged with its ``load``, to one row per key.
    ``finish`` applies a final transformation to the merged rows on read.
    """

    log: LoadLog
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        df, _ = self._unmerged()
        return self.finish(self.merge(df).select(self.schema.names))

    def add(self, changes: DataFrame, load: Load) -> None:
        written_changes = load.written("changes", changes.select(self.schema.names))
        existing, n_change_loads = self._unmerged()
        if n_change_loads + 1 >= CHANGES_PER_SNAPSHOT:
            combined = existing.unionByName(
                written_changes.withColumn("load", lit(load.name))
            )
            load.write("snapshots", self.merge(combined).select(self.schema.names))

    def _unmerged(self) -> tuple[DataFrame, int]:
        """Return the union of the latest snapshot and subsequent change loads, and the number of those loads."""
        latest_snapshot = self.log.holding("snapshots")[-1:]
        change_loads = [
            name for name in self.log.holding("changes") if [name] > latest_snapshot
        ]
        df = self.log.read("snapshots", self.schema, latest_snapshot).union(
            self.log.read("changes", self.schema, change_loads)
        )
        return df, len(change_loads)


def merge_latest_by(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the latest row per key, for streams in update output mode."""

    def merge(df: DataFrame) -> DataFrame:
        values = struct(*df.drop(*keys, "load").columns)
        return (
            df.groupBy(*keys)
            .agg(max_by(values, "load").alias("latest"))
            .select(*keys, "latest.*")
        )

    return merge
