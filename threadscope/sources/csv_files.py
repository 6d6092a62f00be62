"""CSV I/O that preserves quotes, line breaks, backslashes and surrounding whitespace in fields of any size."""

import csv
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    when,
)
from pyspark.sql.types import StructType

from threadscope.operators.columns import empty_dataframe, union_datasets
from threadscope.schemas import LONG, optional
from threadscope.sources.files import (
    Paths,
    index_paths_by_name,
    list_files,
    escape_glob,
    open_text_in_task,
    iter_paths,
    percent_decode,
)
from threadscope.workspace import materialize

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Spark reads fields equal to nullValue as null. With a sentinel that never occurs in the data, only unquoted empty
# fields become null, and quoted ones remain empty strings.
_NO_NULL_MARKER = "\0null\0"


def scan_csv(
    spark: SparkSession, paths: Paths, schema: StructType, header: bool = True
) -> DataFrame:
    """Read CSV files whose columns and column order match ``schema``."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, header=header, multiLine=True, nullValue=_NO_NULL_MARKER
    )
    return reader.option("enforceSchema", False).csv(
        paths if isinstance(paths, str) else list(paths)
    )


def scan_csv_by_name(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str],
    include: str = "",
    exclude: str | None = None,
) -> DataFrame:
    """Read CSV files with different headers into one DataFrame of ``source_file`` and ``columns``, all as strings.

    Only files whose name contains ``include`` but not ``exclude`` are read. Empty fields and missing columns are null.
    """
    df = _scan_grouped_by_header(spark, paths, columns, include, exclude)
    return df.select(
        "source_file", *(nullif(col(name), lit("")).alias(name) for name in columns)
    )


def scan_numbered_csv(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str],
    include: str = "",
    exclude: str | None = None,
) -> DataFrame:
    """Like :func:`scan_csv_by_name`, but for ingestion: add a 1-based per-file ``row_no``; keep empty fields as ''."""
    # A file with multi-line fields is read sequentially by one task, so its generated IDs are consecutive.
    raw_df = _scan_grouped_by_header(spark, paths, columns, include, exclude)
    indexed_df = materialize(raw_df.withColumn("row_no", monotonically_increasing_id()))
    file_offsets = materialize(
        indexed_df.groupBy("source_file").agg(F.min("row_no").alias("_start"))
    )
    row_no = (col("row_no") - col("_start") + 1).cast(LONG)
    return indexed_df.join(file_offsets, "source_file").select(
        "source_file", row_no.alias("row_no"), *columns
    )


def _scan_grouped_by_header(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str],
    include: str,
    exclude: str | None,
) -> DataFrame:
    """Run one scan per distinct header and union the results, because Spark matches CSV columns by position."""
    files = list_files(spark, paths).filter(col("name").contains(include))
    if exclude is not None:
        files = files.filter(~col("name").contains(exclude))
    paths_by_header: dict[tuple[str, ...], list[str]] = {}
    for path, header in (
        files.select("path")
        .mapInArrow(_read_headers, "path string, header array<string>")
        .collect()
    ):
        paths_by_header.setdefault(tuple(header), []).append(escape_glob(path))
    index_paths_by_name(
        path for group_paths in paths_by_header.values() for path in group_paths
    )

    scans = [
        empty_dataframe(
            spark, StructType([optional(name) for name in ("source_file", *columns)])
        )
    ]
    for header, group_paths in paths_by_header.items():
        df = scan_csv(
            spark, group_paths, StructType([optional(name) for name in header])
        )
        column_exprs = (
            coalesce(col(name), lit("")).alias(name)
            for name in columns
            if name in header
        )
        scans.append(
            df.select(
                percent_decode(col("_metadata.file_name")).alias("source_file"),
                *column_exprs
            )
        )
    return union_datasets(*scans)


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in iter_paths(batches):
        with open_text_in_task(path) as source:
            header = next(csv.reader(source), None)
        if header:
            yield pa.record_batch({"path": [path], "header": [header]})


def sink_csv(
    df: DataFrame, path: str, append: bool = False, partition_by: Sequence[str] = ()
) -> None:
    """Write a directory of CSV files with headers. For a sorted DataFrame, file name order matches the sort order.

    Exports never overwrite data: writing to an existing directory fails unless ``append`` is set.
    """
    writer = df.write.mode("append" if append else "errorifexists").partitionBy(
        *partition_by
    )
    writer.options(**_CSV_OPTIONS, header=True).csv(path)


def format_copy_record(columns: Sequence[str]) -> Column:
    r"""Format a CSV record for database bulk loading, with nulls as ``\N``, newlines as ``\n`` and minimal quoting."""

    def format_field(name: str) -> Column:
        text = col(name).cast("string")
        escaped = replace(text, lit("\n"), lit("\\n"))
        quoted = concat(lit('"'), replace(escaped, lit('"'), lit('""')), lit('"'))
        needs_quotes = text.contains(",") | text.contains('"') | text.contains("\r")
        return when(text.isNull(), "\\N").when(needs_quotes, quoted).otherwise(escaped)

    return concat_ws(",", *map(format_field, columns))


def sink_copy_style(df: DataFrame, path: str) -> None:
    """Write all columns as headerless bulk-load records."""
    df.select(format_copy_record(df.columns)).write.text(path)
