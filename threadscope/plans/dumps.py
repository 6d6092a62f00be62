"""Plans for auditing, profiling and sharding raw dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from threadscope.functions.dates import parse_dump_month
from threadscope.operators import dump_audits
from threadscope.operators.columns import union_labelled
from threadscope.operators.sizing import compact_partitions, repartition_if_small
from threadscope.sources.csv_files import sink_csv
from threadscope.sources.dumps import filter_dumps
from threadscope.sources.json_lines import (
    DEFAULT_SHARD_BYTES,
    scan_ndjson,
    sink_json_shards,
)
from threadscope.sources.store import COMMENT, SUBMISSION
from threadscope.sources.tables import Tables
from threadscope.workspace import materialize, resolve_output_folder


def select_pending_dumps(
    spark: SparkSession, data_dir: str, since: str = "2021-01-01"
) -> DataFrame:
    """List unprocessed dumps from a start month onward, selected by file name without reading line contents.

    :func:`threadscope.sources.dumps.scan_dump_range` applies the same filter to the files in a directory.
    """
    tables = Tables(spark, data_dir)
    lines = union_labelled(
        "kind", submission=tables.dump(SUBMISSION), comment=tables.dump(COMMENT)
    )
    pending = filter_dumps(
        lines, since=since, done=tables.lookup_list("done_dumps", "dump_file")
    )
    files = pending.groupBy("kind", "dump_file").agg(count("*").alias("n_lines"))
    return files.select(
        "kind",
        "dump_file",
        parse_dump_month(col("dump_file")).alias("month"),
        "n_lines",
    )


def strict_dump_scan(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report the first malformed line in each post dump, where a strict read would fail.

    If ``strict`` is set, run the strict read, which raises with the file name and number of the malformed line.
    """
    lines = Tables(spark, data_dir).dump(SUBMISSION)
    if strict:
        scan_ndjson(lines).count()
    return dump_audits.first_malformed_lines(lines)


def shard_dumps_to_json(
    spark: SparkSession,
    data_dir: str,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Split the comment dumps into size-limited JSON shards, quarantining unparseable lines."""
    return sink_json_shards(
        Tables(spark, data_dir).dump(COMMENT),
        resolve_output_folder(spark, output, "shards"),
        max_bytes,
    )


def dump_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types in each dump file to show schema drift."""
    tables = Tables(spark, data_dir)
    posts, comments = (
        dump_audits.profile_json_keys(repartition_if_small(tables.dump(spec)))
        for spec in (SUBMISSION, COMMENT)
    )
    return union_labelled("kind", submission=posts, comment=comments)


def misfiled_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records dated outside their dump's month, which an import starting at a later file would miss or load."""
    tables = Tables(spark, data_dir)
    posts, comments = (
        dump_audits.count_misfiled_records(repartition_if_small(tables.dump(spec)))
        for spec in (SUBMISSION, COMMENT)
    )
    return union_labelled("kind", submission=posts, comment=comments)


def audit_comment_link_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that each raw comment's link_id and permalink reference the same thread, and export failures by status."""
    tables = Tables(spark, data_dir)
    is_anomaly = col("status") != "match"
    diagnostic_columns = {
        name: when(is_anomaly, col(name)) for name in ("link_id", "permalink", "line")
    }
    audited = materialize(
        dump_audits.audit_link_ids(
            repartition_if_small(tables.dump(COMMENT))
        ).withColumns(diagnostic_columns)
    )
    anomalies = compact_partitions(audited.filter(is_anomaly).drop("thread"))
    sink_csv(
        anomalies,
        resolve_output_folder(spark, output, "link-audit"),
        partition_by=["status"],
    )
    return dump_audits.audit_counts(audited, tables.work_list("thread_ids", "thread"))


def reposted_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List URLs posted more than once, whose reposts would be dropped by the unique key on URL."""
    return dump_audits.reposted_urls(
        repartition_if_small(Tables(spark, data_dir).dump(SUBMISSION))
    )


def reposts_of_stored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each repost in the dumps to the stored post with the same URL, so that its comments are not lost."""
    tables = Tables(spark, data_dir)
    return dump_audits.find_rejected_reposts(
        tables.submissions, repartition_if_small(tables.dump(SUBMISSION))
    )


def repeated_comment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate comment ids, which record to keep, and whether the duplicates differ."""
    tables = Tables(spark, data_dir)
    return dump_audits.find_duplicate_ids(
        repartition_if_small(tables.dump(COMMENT)), tables.comments
    )
