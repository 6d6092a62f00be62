"""Plans for joining articles, posts and comments, and measuring join coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadscope.operators import coverage, joins
from threadscope.operators.sizing import compact_partitions
from threadscope.schemas import ARTICLE, SUBMISSION
from threadscope.sources.csv_files import sink_csv
from threadscope.sources.tables import Tables
from threadscope.workspace import materialize, resolve_output_folder, run_concurrently


def article_submission_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored article to the post that links to it."""
    tables = Tables(spark, data_dir)
    article_columns = (
        "article_id",
        "article_domain",
        "article_title",
        "date_published",
    )
    post_columns = (
        "submission_id",
        "submission_domain",
        "title",
        "subreddit",
        "created_utc",
        "score",
        "num_comments",
    )
    return joins.join_article_submission(tables.articles, tables.submissions).select(
        "url_hash", *article_columns, *post_columns
    )


def submission_comment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment to its post, and compute the delay between them in seconds."""
    tables = Tables(spark, data_dir)
    joined = joins.join_submission_comment(
        tables.submissions, tables.comments.drop("subreddit")
    )
    delay = (col("comment_created_utc") - col("submission_created_utc")).alias(
        "delay_seconds"
    )
    post_columns = ("submission_id", "subreddit", "domain", "submission_score")
    return joined.select(
        "comment_id", "comment_author", "comment_score", *post_columns, delay
    )


def export_article_comments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ids of all comments on stored articles, along with the posts and articles they reference."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "article-comments")
    article_comments = materialize(
        joins.join_article_comments(
            tables.articles, tables.submissions, tables.comments
        )
    )
    threads = materialize(
        article_comments.select("submission_id", "article_id").distinct()
    )
    posts = joins.filter_by_keys(
        tables.submissions, threads.selectExpr("submission_id as id"), "id"
    )
    articles = joins.filter_by_keys(
        tables.articles, threads.selectExpr("article_id as id"), "id"
    )
    run_concurrently(
        spark,
        lambda: sink_csv(article_comments, f"{output}/comments"),
        lambda: sink_csv(
            compact_partitions(posts.select(SUBMISSION.names)), f"{output}/submissions"
        ),
        lambda: sink_csv(articles.select(ARTICLE.names), f"{output}/articles"),
    )
    return article_comments


def trimmed_url_join(
    spark: SparkSession, data_dir: str, max_length: int = 100
) -> DataFrame:
    """Join posts to the legacy article table on the URL string, after trimming and truncating the post URLs."""
    tables = Tables(spark, data_dir)
    joined = joins.join_on_trimmed_url(
        tables.submissions, tables.read("legacy_articles"), max_length
    )
    return joined.select("submission_id", "article_id", "url_trimmed")


def near_miss_url_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that fail to join to their article only due to a query string or inconsistent URL normalization."""
    tables = Tables(spark, data_dir)
    return joins.find_near_url_matches(tables.submissions, tables.articles)


def coverage_counts(
    spark: SparkSession,
    data_dir: str,
    after_utc: int = 1_622_379_661,
    before_utc: int = 1_625_144_461,
) -> DataFrame:
    """Count the articles, posts and comments that join, and the comments in a period (by default about June 2021)."""
    tables = Tables(spark, data_dir)
    return coverage.coverage_counts(
        tables.articles, tables.submissions, tables.comments, after_utc, before_utc
    )


def comment_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each post's reported comment count with the stored comments, and find threads whose post is missing."""
    tables = Tables(spark, data_dir)
    return coverage.reconcile_comment_counts(tables.submissions, tables.comments)


def scrape_coverage_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per domain how many links were scraped, how many had usable text, and how much discussion those cover."""
    tables = Tables(spark, data_dir)
    return coverage.scrape_coverage(tables.submissions, tables.articles)


def publish_to_share_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between article publication and posting, per domain."""
    tables = Tables(spark, data_dir)
    return coverage.publish_to_post_lag(tables.articles, tables.submissions)
