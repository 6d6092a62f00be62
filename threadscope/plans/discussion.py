"""Plans for discussion analysis: scores, awards, reply trees and the author reply graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadscope.operators import activity, replies
from threadscope.operators.audiences import cluster_communities
from threadscope.operators.columns import union_labelled
from threadscope.operators.influence import page_rank
from threadscope.sources.csv_files import format_copy_record, sink_copy_style
from threadscope.sources.tables import Tables
from threadscope.workspace import resolve_output_folder


def daily_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total post score per day and its moving average, as a baseline for topic trends."""
    return activity.score_moving_average(Tables(spark, data_dir).submissions)


def award_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the awards and coins given to posts and comments per subreddit."""
    tables = Tables(spark, data_dir)
    posts = activity.award_totals(tables.submissions)
    comments = activity.award_totals(tables.comments)
    return union_labelled("kind", submission=posts, comment=comments)


def copy_style_export(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (
        "id",
        "parent_id",
        "author",
        "author_created_utc",
        "score",
        "body",
    ),
    output: str | None = None,
) -> DataFrame:
    """Write comments as headerless CSV for a database bulk load, and return each comment's formatted record."""
    comments = Tables(spark, data_dir).comments
    sink_copy_style(
        comments.select(*columns), resolve_output_folder(spark, output, "bulk-load")
    )
    return comments.select("id", format_copy_record(columns).alias("line"))


def reply_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's depth in the reply tree and its top-level ancestor."""
    return replies.compute_reply_depths(Tables(spark, data_dir).comments)


def reply_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each comment's reply subtree to find the comments that generated the most discussion."""
    return replies.aggregate_reply_subtrees(Tables(spark, data_dir).comments)


def author_reply_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank commenters by influence, using PageRank on the reply graph."""
    ranks = page_rank(
        replies.build_reply_graph(Tables(spark, data_dir).comments), iterations
    )
    return ranks.toDF("author", "n_replies", "influence")


def subreddit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subreddits by commenter overlap."""
    return cluster_communities(Tables(spark, data_dir).comments)
