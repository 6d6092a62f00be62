"""Joins between the core tables: articles join submissions on ``url_hash``, and comments join them on ``link_id``.

No broadcast hints are used; Spark broadcasts a side when it knows it is small. Joins that return comments salt the
largest threads to handle skew, and joins that only need comment counts pre-aggregate.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, left, lit, when

from threadscope.functions.dates import STORED_MONTH, date_to_epoch, partition_month
from threadscope.functions.urls import (
    strip_query,
    strip_trailing_slashes,
    normalize_path,
)
from threadscope.operators.skew import salted_inner_join, salted_join
from threadscope.session import MAX_PUSHDOWN_KEYS
from threadscope.workspace import materialize, materialize_with_metrics


def filter_time_period(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Filter to rows created between 00:00 UTC on ``start`` and 00:00 UTC on ``end``, inclusive. None is unbounded.

    The rest of the end date is excluded. On stored tables, month partitions outside the range are pruned.
    """
    for day, compare in ((start, operator.ge), (end, operator.le)):
        if day is not None:
            midnight = date_to_epoch(lit(day))
            df = df.filter(compare(col("created_utc"), midnight))
            if STORED_MONTH in df.columns:
                df = df.filter(compare(col(STORED_MONTH), partition_month(midnight)))
    return df


def filter_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on the given column, preserving column order."""
    return df.join(keys.select(on), on, "left_semi").select(df.columns)


def materialize_with_filter(
    df: DataFrame, key: str, foreign_key: str
) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and return it with a pushdown predicate on another table's ``foreign_key``.

    A join alone scans the whole other table. The predicate keeps every matching row while letting the scan skip row
    groups and pages that contain none of the keys. It is an IN list for small key sets and a min/max range otherwise.
    """
    materialized, key_stats = materialize_with_metrics(
        df, count=count("*"), lowest=F.min(key), highest=F.max(key)
    )
    if key_stats["count"] > MAX_PUSHDOWN_KEYS:
        return materialized, col(foreign_key).between(
            key_stats["lowest"], key_stats["highest"]
        )
    return materialized, col(foreign_key).isin(
        [value for (value,) in materialized.select(key).dropna().collect()]
    )


def submissions_for_articles(
    submissions: DataFrame,
    articles: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return the submissions in the date range that link to one of the articles."""
    return filter_by_keys(
        filter_time_period(submissions, start, end), articles, "url_hash"
    )


def comments_for_submissions(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return all comments on the given submissions, regardless of comment date."""
    return salted_join(
        comments,
        submissions.select(col("id").alias("link_id")),
        "link_id",
        "id",
        "left_semi",
    )


def count_thread_comments(
    comments: DataFrame, output_col: str = "n_comments"
) -> DataFrame:
    """Count the comments in each thread, keyed by submission ``id``."""
    return comments.groupBy(col("link_id").alias("id")).agg(
        count("*").alias(output_col)
    )


def with_comment_count(
    submissions: DataFrame, comments: DataFrame, output_col: str = "n_comments"
) -> DataFrame:
    """Add each submission's comment count, defaulting to 0."""
    return submissions.join(
        count_thread_comments(comments, output_col), "id", "left"
    ).fillna(0, [output_col])


def join_article_submission(articles: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join articles to their submissions, prefixing shared columns with ``article_`` or ``submission_``."""
    shared_cols = (set(articles.columns) & set(submissions.columns) | {"id"}) - {
        "url_hash"
    }
    return _prefix_columns(articles, "article", shared_cols).join(
        _prefix_columns(submissions, "submission", shared_cols), "url_hash"
    )


def join_submission_comment(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Join comments to their submissions, prefixing shared columns with ``submission_`` or ``comment_``."""
    shared_cols = set(submissions.columns) & set(comments.columns)
    comments = _prefix_columns(comments, "comment", shared_cols).withColumnRenamed(
        "link_id", "submission_id"
    )
    return salted_join(
        comments,
        _prefix_columns(submissions, "submission", shared_cols),
        "submission_id",
        "comment_id",
    )


def join_article_comments(
    articles: DataFrame, submissions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return comment, submission and article ids for every comment on a stored article. Comments are joined last."""
    pairs = join_article_submission(articles, submissions).select(
        col("submission_id").alias("id"), "article_id"
    )
    return join_submission_comment(materialize(pairs), comments).select(
        "comment_id", "submission_id", "article_id"
    )


def join_on_trimmed_url(
    submissions: DataFrame, articles: DataFrame, max_length: int | None = None
) -> DataFrame:
    """Join many-to-many on the URL string, for article tables without a usable hash.

    With ``max_length``, submission URLs are stripped of trailing slashes and truncated to match the article keys.
    """
    join_key = (
        col("url")
        if max_length is None
        else left(strip_trailing_slashes(col("url")), lit(max_length))
    )
    shared_cols = set(submissions.columns) & set(articles.columns)
    prefixed_submissions = _prefix_columns(
        submissions.withColumn("url_trimmed", join_key), "submission", shared_cols
    )
    prefixed_articles = _prefix_columns(articles, "article", shared_cols)
    return salted_inner_join(
        prefixed_submissions,
        prefixed_articles,
        "url_trimmed",
        "submission_id",
        "article_id",
    )


def find_near_url_matches(submissions: DataFrame, articles: DataFrame) -> DataFrame:
    """Pair unmatched submissions with articles whose URL differs only by query string or path normalization."""

    def select_join_keys(df: DataFrame, url: str, side: str) -> DataFrame:
        loose_key = normalize_path(strip_query(col(url))).alias("loose_key")
        return df.select(
            col("id").alias(f"{side}_id"),
            loose_key,
            col(url).contains("?").alias(f"{side}_query"),
        )

    unmatched = select_join_keys(
        submissions.join(articles.select("url_hash"), "url_hash", "left_anti"),
        "url",
        "submission",
    )
    article_keys = select_join_keys(articles, "url_trimmed", "article")
    pairs = salted_inner_join(
        unmatched.filter("loose_key != ''"),
        article_keys,
        "loose_key",
        "submission_id",
        "article_id",
    )
    cause = when(col("submission_query") | col("article_query"), "query").otherwise(
        "cleaning"
    )
    return pairs.select(
        "submission_id", "article_id", "loose_key", cause.alias("cause")
    )


def _prefix_columns(df: DataFrame, prefix: str, columns: set[str]) -> DataFrame:
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in columns})
