"""Streaming jobs that use the tables in the data directory as file sources.

Each plan processes all available files and returns the stored result. Rerunning a plan with the same folder
reads only the files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from threadscope.jobs.topic_search import Topic
from threadscope.operators.joins import submissions_for_articles
from threadscope.operators.search import search_any
from threadscope.operators.sizing import repartition_if_small
from threadscope.plans.study import PANDEMIC_TOPIC
from threadscope.schemas import DUMP_LINEAGE_COLUMNS, STORED_LINEAGE_COLUMNS
from threadscope.sources.store import COMMENT, SUBMISSION, TableSpec
from threadscope.sources.tables import Tables
from threadscope.streaming import posts, threads
from threadscope.streaming.imports import ingest_incremental
from threadscope.streaming.runner import get_max_batch_bytes
from threadscope.workspace import resolve_output_folder


def stream_submission_import(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    dump_folder: str | None = None,
) -> DataFrame:
    """Incrementally ingest post dumps and return all posts ingested so far."""
    ingested_df = _ingest_dump_stream(
        Tables(spark, data_dir),
        SUBMISSION,
        resolve_output_folder(spark, store, "store"),
        dump_folder,
    )
    return ingested_df.select(
        "id",
        "url",
        "url_hash",
        "subreddit",
        "created_utc",
        "score",
        *DUMP_LINEAGE_COLUMNS,
    )


def stream_comment_import(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    dump_folder: str | None = None,
) -> DataFrame:
    """Incrementally ingest comment dumps and return all comments ingested so far."""
    ingested_df = _ingest_dump_stream(
        Tables(spark, data_dir),
        COMMENT,
        resolve_output_folder(spark, store, "store"),
        dump_folder,
    )
    return ingested_df.select(
        "id",
        "link_id",
        "subreddit_id",
        "author",
        "created_utc",
        "score",
        *DUMP_LINEAGE_COLUMNS,
    )


def stream_daily_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily post count and score for each subreddit."""
    post_stream = Tables(spark, data_dir).stream(
        "submissions", get_max_batch_bytes(spark)
    )
    return posts.track_daily_score(
        post_stream, resolve_output_folder(spark, output, "daily-score")
    ).read()


def stream_flagged_ratio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each subreddit and month where the score share of flagged domains is too high."""
    tables = Tables(spark, data_dir)
    post_stream = tables.stream("submissions", get_max_batch_bytes(spark))
    flagged_domains = tables.lookup_list("flagged_domains", "domain")
    return posts.track_flagged_ratio(
        post_stream,
        flagged_domains,
        resolve_output_folder(spark, output, "flagged-alerts"),
    ).read()


def stream_topic_comments(
    spark: SparkSession,
    data_dir: str,
    topic: Topic = PANDEMIC_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Incrementally aggregate comments on a topic's articles by thread and day."""
    tables = Tables(spark, data_dir)
    matched_articles_df = search_any(
        repartition_if_small(tables.articles), "article_text", topic.terms
    )
    topic_posts_df = submissions_for_articles(
        tables.submissions, matched_articles_df, topic.start, topic.end
    )
    comment_stream = tables.stream("thread_comments", get_max_batch_bytes(spark))
    return threads.track_discussion(
        comment_stream,
        topic_posts_df,
        resolve_output_folder(spark, output, "topic-discussion"),
    ).read()


def stream_thread_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each thread's comments into bursts using a 30-minute inactivity gap."""
    comment_stream = Tables(spark, data_dir).stream(
        "thread_comments", get_max_batch_bytes(spark)
    )
    return threads.track_bursts(
        comment_stream, resolve_output_folder(spark, output, "thread-bursts")
    ).read()


def stream_first_hour_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the post and comment streams to measure comment activity in each post's first hour."""
    tables = Tables(spark, data_dir)
    input_streams = (
        tables.stream(name, get_max_batch_bytes(spark))
        for name in ("submissions", "thread_comments")
    )
    return threads.track_early_comments(
        *input_streams, resolve_output_folder(spark, output, "first-hour")
    ).read()


def _ingest_dump_stream(
    tables: Tables, kind: TableSpec, store: str, dump_folder: str | None
) -> DataFrame:
    """Incrementally ingest compressed dumps from ``dump_folder`` if set, otherwise from the table of dump lines.

    All pending files of that table are processed in one batch, because the files do not indicate line order.
    """
    table = tables.stored(kind, store)
    ingest_incremental(dump_folder or tables.stream(f"{kind.name}_dump"), table)
    return table.rows_of(table.log.holding("rows")).withColumnsRenamed(
        dict(zip(STORED_LINEAGE_COLUMNS, DUMP_LINEAGE_COLUMNS))
    )
