"""Export a topic incrementally after an import, avoiding a full re-export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from threadscope.operators.columns import union_datasets
from threadscope.operators.joins import (
    comments_for_submissions,
    submissions_for_articles,
    with_comment_count,
)
from threadscope.operators.sizing import compact_partitions
from threadscope.schemas import COMMENT_EXPORT, SUBMISSION_EXPORT
from threadscope.sources.csv_files import sink_csv
from threadscope.workspace import materialize, run_concurrently


def export_topic_update(
    articles: DataFrame,
    old_posts: DataFrame,
    new_posts: DataFrame,
    old_comments: DataFrame,
    new_comments: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Export new posts linking to a topic's ``articles``, and new comments on any of the topic's posts, as CSV.

    Returns the threads that are new or have new comments, with their old and new comment counts.
    """
    all_posts = union_datasets(
        old_posts.select("id", "url_hash", lit(False).alias("is_new")),
        new_posts.select("id", "url_hash", lit(True).alias("is_new")),
    )
    threads = all_posts.join(
        articles.selectExpr("url_hash", "id as article_id"), "url_hash"
    ).drop("url_hash")
    threads = materialize(compact_partitions(threads))
    new_topic_posts = submissions_for_articles(
        new_posts.select(SUBMISSION_EXPORT.names), articles
    )
    new_topic_comments = comments_for_submissions(
        new_comments.select(COMMENT_EXPORT.names), threads
    )
    changed = with_comment_count(threads, new_topic_comments, "n_new_comments").filter(
        "is_new or n_new_comments > 0"
    )
    changed, *_ = run_concurrently(
        articles.sparkSession,
        lambda: materialize(changed),
        lambda: sink_csv(new_topic_posts, f"{output_dir}/submissions"),
        lambda: sink_csv(new_topic_comments, f"{output_dir}/comments"),
    )
    changed = with_comment_count(
        changed, comments_for_submissions(old_comments, changed), "n_old_comments"
    )
    return changed.selectExpr(
        "id as submission_id",
        "article_id",
        "is_new",
        "n_old_comments",
        "n_new_comments",
    )
