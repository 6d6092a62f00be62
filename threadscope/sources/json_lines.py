"""Strict and lenient parsing of numbered JSON lines, and a sharded JSON Lines writer."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    expr,
    format_string,
    lit,
    octet_length,
    pmod,
    raise_error,
    when,
)

from threadscope.functions.values import (
    is_blank,
    is_json,
    parse_json_object,
    parse_json_value,
    string_value,
)
from threadscope.operators.columns import (
    literal_array,
    sum_or_zero,
    sum_columns,
    with_column_computed_once,
)
from threadscope.operators.sizing import shuffle_partitions
from threadscope.sources.files import escape_glob
from threadscope.workspace import materialize

DEFAULT_SHARD_BYTES = 2_000_000_000

_LINES_PER_CHUNK = 4096


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value. They are valid JSON, but Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces and tabs."""
    return lines.filter(~is_blank(col("line")))


def parse_lines(
    lines: DataFrame, keys: Sequence[str] | None = None, as_text: Sequence[str] = ()
) -> DataFrame:
    """Drop blank lines and parse each remaining line once into a ``value`` column.

    By default ``value`` is a variant, null if the line is malformed. With ``keys`` it is a struct of only those fields,
    which is faster to parse, and is null unless the line is a JSON object.
    """
    allow_duplicate_keys(lines.sparkSession)
    value = (
        parse_json_value(col("line"))
        if keys is None
        else parse_json_object(col("line"), keys, as_text)
    )
    return with_column_computed_once(drop_blank_lines(lines), "value", value)


def extract_string_fields(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep lines that are JSON objects and add a column per key, null unless the key's value is a string."""
    objects = parse_lines(lines, keys).filter(col("value").isNotNull())
    return objects.select(
        *lines.columns, *(string_value(col("value")[key]).alias(key) for key in keys)
    )


def scan_ndjson(lines: DataFrame) -> DataFrame:
    """Parse each line into a JSON ``value``. Reading a malformed line fails the job with its file and line number."""
    parse_error = raise_error(
        format_string("Line %d of %s is not valid JSON.", "line_no", "dump_file")
    )
    return (
        parse_lines(lines)
        .filter(when(col("value").isNotNull(), True).otherwise(parse_error))
        .drop("line")
    )


def scan_ndjson_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: valid lines parsed into a JSON ``value``, and the raw malformed lines."""
    parsed = parse_lines(lines)
    return parsed.filter(col("value").isNotNull()).drop("line"), parsed.filter(
        col("value").isNull()
    ).drop("value")


def sink_json_shards(
    lines: DataFrame, path: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Write each dump as JSON Lines shards of up to about ``max_bytes``, and return the output counts per dump.

    Shards go to ``output=records/dump_file=NAME`` and raw malformed lines to ``output=faulty/dump_file=NAME``.
    A shard ends with the line that reaches the size limit. Byte offsets are computed within hash buckets of line chunks
    (the ``stretch`` column), so a large dump is processed in parallel.
    """
    bucket = pmod(
        F.hash(expr(f"line_no div {_LINES_PER_CHUNK}")), lit(shuffle_partitions(lines))
    )
    line_bytes = when(~is_blank(col("line")), octet_length("line") + 1).otherwise(0)
    with_sizes = lines.withColumns({"stretch": bucket, "n_bytes": line_bytes})
    buckets = with_sizes.groupBy("dump_file", "stretch").agg(*sum_columns("n_bytes"))
    buckets = materialize(
        buckets.withColumn("start", _byte_offset(["dump_file"], "stretch"))
    )
    dump_sizes = buckets.groupBy("dump_file").agg(*sum_columns("n_bytes"))
    n_shards = {
        name: -(-n_bytes // max_bytes) for name, n_bytes in sorted(dump_sizes.collect())
    }
    if not any(n_shards.values()):
        return dump_sizes.selectExpr(
            "dump_file", "0L as n_records", "0L as n_faulty", "0L as n_shards"
        )

    shard_offsets = literal_array(accumulate(n_shards.values(), initial=0), "bigint")
    first_shard = shard_offsets[
        array_position(literal_array(n_shards), col("dump_file")) - 1
    ].alias("first_shard")
    with_offsets = with_sizes.filter("n_bytes > 0").withColumn(
        "before", _byte_offset(["dump_file", "stretch"], "line_no")
    )
    with_offsets = with_offsets.join(
        buckets.select("dump_file", "stretch", "start", first_shard),
        ["dump_file", "stretch"],
    )
    shard_id = expr(f"int(first_shard + (start + before) div {max_bytes:d})")
    output = when(is_json(col("line")), "records").otherwise("faulty")
    sharded = with_offsets.repartitionById(sum(n_shards.values()), shard_id).select(
        "line", output.alias("output"), "dump_file"
    )
    sharded.write.partitionBy("output", "dump_file").text(path)

    reader = lines.sparkSession.read.schema(
        "value string, output string, dump_file string"
    )
    line_counts = (
        reader.text(escape_glob(path), lineSep="\n")
        .groupBy("dump_file", "output", "_metadata.file_name")
        .count()
    )
    is_shard = col("output") == "records"
    return (
        dump_sizes.join(line_counts, "dump_file", "left")
        .groupBy("dump_file")
        .agg(
            sum_or_zero("count", is_shard).alias("n_records"),
            sum_or_zero("count", ~is_shard).alias("n_faulty"),
            count_if(is_shard).alias("n_shards"),
        )
    )


def _byte_offset(partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_bytes").over(window) - col("n_bytes")
