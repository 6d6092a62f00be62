"""SparkSession factory with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Maximum number of IN-filter values pushed down to a Parquet scan as individual predicates.
MAX_PUSHDOWN_KEYS = 300

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even at the cost of an extra shuffle: one thread can contain a third of all comments.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_KEYS),
    # Prevent long-running streams from accumulating checkpoints for every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Metrics observed during a write arrive through this queue, which drops events when many tasks finish at once.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Recording the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on this configuration, so any other session also works."""
    builder = SparkSession.builder.appName("threadscope").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
