"""Comment reply trees and the author reply graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from threadscope.functions.ids import COMMENT_KIND, POST_KIND, strip_kind_prefix
from threadscope.operators.skew import salted_join
from threadscope.operators.trees import find_roots, aggregate_subtrees
from threadscope.schemas import DELETED_AUTHOR


def with_parent(comments: DataFrame) -> DataFrame:
    """Add ``parent``, the id of the parent comment, or null if the parent is not a comment."""
    return comments.withColumn(
        "parent", strip_kind_prefix(col("parent_id"), COMMENT_KIND)
    )


def compute_reply_depths(comments: DataFrame) -> DataFrame:
    """Compute each comment's ``depth`` and top-level ``root_id``. Both are null for orphans with no path to a post."""
    is_top_level = coalesce(col("parent_id").startswith(POST_KIND), lit(False))
    with_roots = find_roots(
        with_parent(comments).withColumn("is_root", is_top_level), keep_lost=True
    )
    return with_roots.select("id", "depth", col("root").alias("root_id"))


def aggregate_reply_subtrees(comments: DataFrame) -> DataFrame:
    """Compute the size, score and height of the subtree below each comment that has replies."""
    replies = (
        with_parent(comments)
        .filter("parent is not null")
        .select("id", "parent", "score")
    )
    return aggregate_subtrees(replies).join(comments, "id", "left_semi")


def build_reply_graph(comments: DataFrame) -> DataFrame:
    """Build an edge list where ``weight`` counts replies from author ``source`` to a different author ``target``."""
    with_author = with_parent(comments).filter(col("author") != DELETED_AUTHOR)
    replies = with_author.filter("parent is not null").selectExpr(
        "id", "parent", "author as source"
    )
    parents = with_author.selectExpr("id as parent", "author as target")
    edges = salted_join(replies, parents, "parent", "id").filter("source != target")
    return edges.groupBy("source", "target").agg(count("*").alias("weight"))
