"""Plain text I/O for lists with one value per line and for uncompressed dumps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    substring_index,
)

from threadscope.sources.files import Paths, percent_decode
from threadscope.workspace import materialize


def scan_line_list(spark: SparkSession, paths: Paths, column: str) -> DataFrame:
    """Read raw lines as ``line_no`` and ``column``. Line numbering continues across files in path order."""
    return _scan_numbered_lines(spark, paths, per_file=False).select(
        "line_no", col("line").alias(column)
    )


def scan_text_dumps(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read uncompressed dumps as numbered lines. Unlike compressed dumps, these files are splittable across tasks."""
    return _scan_numbered_lines(spark, paths, per_file=True).select(
        "dump_file", "line_no", "line"
    )


def _scan_numbered_lines(
    spark: SparkSession, paths: Paths, per_file: bool
) -> DataFrame:
    """Read lines and assign absolute line numbers using a running total of the line counts per file split."""
    lines = materialize(
        spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
            percent_decode(col("_metadata.file_path")).alias("path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("local_no"),
            col("value").alias("line"),
        )
    )
    splits = lines.groupBy("path", "split").agg(
        count("*").alias("n_lines"), F.max("local_no").alias("last_no")
    )
    window = (Window.partitionBy("path") if per_file else Window).orderBy(
        "path", "split"
    )
    offsets = materialize(
        splits.withColumn("shift", F.sum("n_lines").over(window) - col("last_no"))
    )
    return lines.join(offsets, ["path", "split"]).withColumns(
        {
            "dump_file": substring_index("path", "/", -1),
            "line_no": col("local_no") + col("shift"),
        }
    )


def sink_line_list(df: DataFrame, column: str, path: str) -> None:
    """Write one value per line. For a sorted DataFrame, reading the part files in name order preserves the sort."""
    df.select(column).write.text(path)
