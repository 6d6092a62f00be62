"""Completeness and join coverage metrics for articles, submissions and comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    length,
    try_divide,
    when,
)

from threadscope.functions.dates import is_plausible_date, timestamp_to_epoch
from threadscope.operators.columns import sum_or_zero, union_datasets
from threadscope.operators.joins import count_thread_comments
from threadscope.operators.ranking import exact_median
from threadscope.operators.url_lists import filter_link_posts
from threadscope.schemas import TIMEOUT_HTML
from threadscope.workspace import materialize

# Shorter text indicates a teaser, a cookie notice or a failed extraction.
MIN_USABLE_TEXT_CHARS = 100


def article_quality_counts(articles: DataFrame) -> DataFrame:
    """Return one row of article counts: total, too short, timed out and without a URL query string."""
    return _with_quality_flags(articles).agg(
        count("*").alias("n_articles"),
        count_if(~col("is_usable")).alias("n_short"),
        count_if("is_timed_out").alias("n_timed_out"),
        count_if(~col("url_trimmed").contains("?")).alias("n_without_query"),
    )


def coverage_counts(
    articles: DataFrame,
    submissions: DataFrame,
    comments: DataFrame,
    after_utc: int,
    before_utc: int,
) -> DataFrame:
    """Count the rows of the two- and three-way joins, and the comments strictly between two epoch timestamps.

    The full joins are never built: each table is scanned once and the row counts are derived from per-key counts.
    """
    per_url = articles.groupBy("url_hash").agg(count("*").alias("n_articles"))
    posts = submissions.join(per_url, "url_hash", "left").join(
        count_thread_comments(comments), "id", "left"
    )
    join_counts = posts.agg(
        sum_or_zero("n_articles").alias("article_submission"),
        sum_or_zero("n_comments").alias("submission_comment"),
        sum_or_zero(col("n_articles") * col("n_comments")).alias(
            "article_submission_comment"
        ),
    )
    in_period = comments.filter(
        (col("created_utc") > after_utc) & (col("created_utc") < before_utc)
    )
    counts = join_counts, in_period.agg(count("*").alias("comments_in_period"))
    return union_datasets(
        *(df.unpivot([], df.columns, "measure", "n_rows") for df in counts)
    )


def reconcile_comment_counts(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Compare ``reported`` and ``stored`` comment counts per thread. ``status`` is orphan, equal, fewer or more."""
    threads = submissions.select("id", col("num_comments").alias("reported"))
    threads = threads.join(
        count_thread_comments(comments, "stored"), "id", "full"
    ).fillna(0, ["stored"])
    status = (
        when(col("reported").isNull(), "orphan")
        .when(col("stored") == col("reported"), "equal")
        .when(col("stored") < col("reported"), "fewer")
        .otherwise("more")
    )
    return threads.select(
        col("id").alias("thread_id"), "reported", "stored", status.alias("status")
    )


def scrape_coverage(submissions: DataFrame, articles: DataFrame) -> DataFrame:
    """Count scraped, usable and timed-out links per domain, with the fraction of comments on usable links."""
    pages = _with_quality_flags(articles).groupBy("url_hash")
    pages = pages.agg(
        bool_or("is_usable").alias("is_usable"),
        bool_or("is_timed_out").alias("is_timed_out"),
    )
    links = filter_link_posts(submissions).join(pages, "url_hash", "left")
    return links.groupBy("domain").agg(
        count("*").alias("n_links"),
        count("is_usable").alias("n_scraped"),
        count_if("is_usable").alias("n_usable"),
        count_if("is_timed_out").alias("n_timed_out"),
        try_divide(
            sum_or_zero("num_comments", col("is_usable")), sum_or_zero("num_comments")
        ).alias("comment_coverage"),
    )


def publish_to_post_lag(articles: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute the median and maximum publish-to-post lag per domain, in seconds. Negative lags are only counted."""
    dated = articles.filter(is_plausible_date(col("date_published"))).select(
        "url_hash", "domain", "date_published"
    )
    lag = col("created_utc") - timestamp_to_epoch(col("date_published"))
    pairs = dated.join(submissions.select("url_hash", "created_utc"), "url_hash")
    lags = materialize(
        pairs.select(
            "domain", when(lag >= 0, lag).alias("lag"), F.hash("url_hash").alias("pair")
        )
    )
    domain_stats = lags.groupBy("domain").agg(
        count("*").alias("n_pairs"),
        count_if(col("lag").isNull()).alias("n_negative"),
        F.max("lag").alias("max_lag"),
    )
    domain_stats = domain_stats.join(
        exact_median(lags, "domain", "lag", spread_by=["pair"]), "domain", "left"
    )
    return domain_stats.select(
        "domain", "n_pairs", "n_negative", col("median").alias("median_lag"), "max_lag"
    )


def _with_quality_flags(articles: DataFrame) -> DataFrame:
    is_usable = length("article_text") >= MIN_USABLE_TEXT_CHARS
    return articles.withColumns(
        {"is_usable": is_usable, "is_timed_out": col("html") == TIMEOUT_HTML}
    )
