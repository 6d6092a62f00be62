"""Lookups for jobs that process numbered partitions sequentially, where each must see the rows added by earlier ones.

Joining every partition against the full table costs one table scan per partition. Instead, each row is routed to the
first partition that contains its key, then forwarded to the next one that does.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, array_distinct, col, explode, lag, xxhash64
from pyspark.sql.types import StructType

from threadscope.operators.columns import empty_dataframe
from threadscope.schemas import LONG, required
from threadscope.sources.files import escape_glob, path_exists

_ROUTE_SCHEMA = StructType([required("_key", LONG), required("part", LONG)])


class PartitionRouter:
    """Routes rows to the partitions containing their keys. Keys are matched by hash, so false positives can occur."""

    def __init__(self, df: DataFrame, key: Column, first_part: int, folder: str):
        """Write the routing table for rows with ``part >= first_part`` to ``folder``, which must be unused."""
        self.spark, self.folder = df.sparkSession, folder
        key_parts = (
            df.filter(col("part") >= first_part)
            .select(xxhash64(key).alias("_key"), "part")
            .distinct()
        )
        previous_part = lag("part", default=first_part - 1).over(
            Window.partitionBy("_key").orderBy("part")
        )
        key_parts.withColumn("sender", previous_part).write.partitionBy(
            "sender"
        ).parquet(f"{folder}/routes")

    def rows_for(
        self, part: int, table_name: str, df: DataFrame, *keys: Column
    ) -> DataFrame:
        """Return the rows of ``table_name`` that match one of the partition's keys, possibly with duplicates.

        Call this for each partition in order. For the first, ``df`` is the full table. After that, it is the rows
        returned for the previous partition plus the rows that partition added.
        """
        keyed = df.withColumn(
            "_key", explode(array_distinct(array(*map(xxhash64, keys))))
        )
        routed = keyed.join(
            self._read(f"routes/sender={part - 1}", _ROUTE_SCHEMA), "_key"
        ).drop("_key")
        routed.hint("rebalance", "part").write.partitionBy("part").parquet(
            f"{self.folder}/{table_name}", mode="append"
        )
        return self._read(f"{table_name}/part={part}", df.schema)

    def _read(self, relative_path: str, schema: StructType) -> DataFrame:
        path = f"{self.folder}/{relative_path}"
        if not path_exists(self.spark, path):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(escape_glob(path))
