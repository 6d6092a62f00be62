"""Data quality audits of raw dump lines, before any cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)

from threadscope.functions.dates import parse_dump_month, epoch_to_day
from threadscope.functions.ids import strip_id_prefix, extract_thread_id
from threadscope.functions.urls import normalize_submission_url
from threadscope.functions.values import is_blank, is_json, json_type, parse_integer
from threadscope.operators.columns import (
    with_membership_flag,
    sum_or_zero,
    with_column_computed_once,
)
from threadscope.operators.dedup import dedup_keep_first
from threadscope.operators.skew import salted_join
from threadscope.schemas import DUMP_LINEAGE_COLUMNS
from threadscope.sources.json_lines import parse_lines, extract_string_fields
from threadscope.workspace import materialize


def first_malformed_lines(lines: DataFrame) -> DataFrame:
    """Find each file's first malformed line, if any, and count the records a strict read would return before it."""
    is_non_blank = ~is_blank(col("line"))
    first_bad_line = col("first_bad_line")
    min_bad_line_no = F.min(when(is_non_blank & ~is_json(col("line")), col("line_no")))
    first_errors = materialize(
        lines.groupBy("dump_file").agg(min_bad_line_no.alias("first_bad_line"))
    )
    is_record = is_non_blank & (
        first_bad_line.isNull() | (col("line_no") < first_bad_line)
    )
    per_file = lines.join(first_errors, "dump_file").groupBy(
        "dump_file", first_bad_line.isNull().alias("passed"), first_bad_line
    )
    return per_file.agg(count_if(is_record).alias("n_records"))


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count JSON objects by file, top-level key and value type."""
    fields = explode(col("value").try_cast("map<string, variant>")).alias(
        "json_key", "field"
    )
    typed_fields = (
        parse_lines(lines)
        .select("dump_file", fields)
        .withColumn("json_type", json_type(col("field")))
    )
    return typed_fields.groupBy("dump_file", "json_key", "json_type").agg(
        count("*").alias("n_records")
    )


def audit_link_ids(comment_lines: DataFrame) -> DataFrame:
    """Add ``thread`` and ``status`` (no_link_id, no_permalink, match or mismatch) to each raw comment."""
    records = extract_string_fields(comment_lines, ["link_id", "permalink"]).withColumn(
        "thread", strip_id_prefix(col("link_id"))
    )
    status = (
        when(coalesce("thread", lit("")) == "", "no_link_id")
        .when(coalesce("permalink", lit("")) == "", "no_permalink")
        .when(col("thread") == extract_thread_id(col("permalink")), "match")
        .otherwise("mismatch")
    )
    return records.withColumn("status", status)


def audit_counts(audited: DataFrame, threads: DataFrame) -> DataFrame:
    """Count comments per file and status. ``n_listed`` counts those in ``threads`` with a link id and a permalink."""
    per_thread = audited.groupBy("dump_file", "status", "thread").count()
    is_listed_and_complete = col("is_listed") & col("status").isin("match", "mismatch")
    grouped = with_membership_flag(per_thread, threads, "thread", "is_listed").groupBy(
        "dump_file", "status"
    )
    return grouped.agg(
        F.sum("count").alias("n_comments"),
        sum_or_zero("count", is_listed_and_complete).alias("n_listed"),
    )


def count_misfiled_records(lines: DataFrame) -> DataFrame:
    """For each file with a month in its name, count records created before, in and after that month, or undated.

    ``max_days_late`` is the number of days the oldest record predates the month, or 0 if no record does.
    """
    records = parse_lines(lines, ["created_utc"]).filter("value is not null")
    epoch = nullif(
        parse_integer(col("value.created_utc").cast("string"), "bigint", max_digits=11),
        lit(0),
    )
    daily_counts = materialize(
        records.groupBy("dump_file", epoch_to_day(epoch).alias("day")).count()
    )
    daily_counts = daily_counts.withColumn(
        "month", parse_dump_month(col("dump_file"))
    ).filter("month is not null")
    return daily_counts.groupBy("dump_file", "month").agg(
        sum_or_zero("count", expr("day < month")).alias("n_earlier"),
        sum_or_zero("count", expr("day between month and last_day(month)")).alias(
            "n_in_month"
        ),
        sum_or_zero("count", expr("day > last_day(month)")).alias("n_later"),
        sum_or_zero("count", expr("day is null")).alias("n_undated"),
        expr("greatest(date_diff(month, min(day)), 0) as max_days_late"),
    )


def reposted_urls(submission_lines: DataFrame) -> DataFrame:
    """Find URLs linked by more than one post. The store keeps only the first post for each URL."""
    per_subreddit = _first_records(submission_lines).groupBy("url", "subreddit")
    per_subreddit = per_subreddit.agg(
        count("*").alias("n_posts"),
        F.min(struct(*DUMP_LINEAGE_COLUMNS, "id")).alias("first"),
    )
    per_url = per_subreddit.groupBy("url").agg(
        F.sum("n_posts").alias("n_posts"),
        count("subreddit").alias("n_subreddits"),
        F.min("first")["id"].alias("first_id"),
    )
    return per_url.filter("n_posts > 1")


def find_rejected_reposts(
    submissions: DataFrame, submission_lines: DataFrame
) -> DataFrame:
    """Find raw posts that an import rejects only because their URL is already stored, each with the stored post.

    Their comments are still imported. Mapping ``repost_id`` to ``stored_id`` joins those comments to their article.
    """
    missing_posts = _first_records(submission_lines).join(
        submissions.select("id"), "id", "left_anti"
    )
    first_stored_post = expr(
        "min(struct(id as stored_id, subreddit as stored_subreddit)) as holder"
    )
    stored_by_url = submissions.groupBy("url").agg(first_stored_post)
    reposts = salted_join(materialize(missing_posts), stored_by_url, "url", "id")
    return reposts.selectExpr("id as repost_id", "subreddit", "url", "holder.*")


def find_duplicate_ids(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Find ids that are duplicated or already stored, with their first occurrence and number of distinct versions.

    Lines are compared by SHA-256 digest to avoid shuffling their text.
    """
    records = extract_string_fields(lines, ["id"]).filter(col("id").isNotNull())
    versions = records.groupBy("id", unhex(sha2("line", 256)))
    versions = versions.agg(
        count("*").alias("n_copies"),
        F.min(struct(*DUMP_LINEAGE_COLUMNS)).alias("first"),
    )
    per_id = versions.groupBy("id").agg(
        F.sum("n_copies").alias("n_copies"),
        count("*").alias("n_versions"),
        F.min("first")["dump_file"].alias("first_file"),
        F.min("first")["line_no"].alias("first_line"),
    )
    return with_membership_flag(per_id, existing, "id", "stored").filter(
        "n_copies > 1 or stored"
    )


def _first_records(submission_lines: DataFrame) -> DataFrame:
    """Return ``id``, normalised ``url``, ``subreddit`` and lineage columns from each post's first record with a URL."""
    posts = extract_string_fields(submission_lines, ["id", "url", "subreddit"]).drop(
        "line"
    )
    posts = with_column_computed_once(
        posts, "url", normalize_submission_url(col("url"))
    )
    return dedup_keep_first(
        posts.filter("id is not null and url != ''"), "id", DUMP_LINEAGE_COLUMNS
    )
