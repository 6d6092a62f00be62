"""Reach metrics for phrases and topics across months, communities, domains and comments.

``hits`` is the output of the search operators: one row per article or comment and matching ``phrase``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    nullif,
    rank,
    try_divide,
)

from threadscope.functions.dates import epoch_to_month
from threadscope.operators.columns import (
    with_membership_flag,
    sum_or_zero,
    sum_columns,
    union_datasets,
)
from threadscope.operators.joins import with_comment_count
from threadscope.schemas import DELETED_AUTHOR
from threadscope.workspace import materialize_with_metrics


def monthly_engagement(
    hits: DataFrame, submissions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Aggregate submissions, distinct communities, score and comments by ``tag`` and submission ``month``."""
    posts = with_comment_count(_tagged_posts(hits, submissions), comments)
    return posts.groupBy("tag", epoch_to_month(col("created_utc")).alias("month")).agg(
        count("*").alias("n_submissions"),
        count_distinct("subreddit").alias("n_subreddits"),
        *sum_columns("score", "n_comments"),
    )


def first_posts_by_community(hits: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the first post per ``tag`` and community, with its arrival rank and lag behind the tag's earliest post."""
    first_post = expr("min(struct(created_utc as first_utc, id as first_id)) as first")
    first_posts = (
        _tagged_posts(hits, submissions).groupBy("tag", "subreddit").agg(first_post)
    )
    # Window partitions stay small: after aggregation, each tag has one row per community.
    window = Window.partitionBy("tag").orderBy("first_utc")
    return first_posts.select(
        "tag", "subreddit", "first.first_id", "first.first_utc"
    ).withColumns(
        {
            "lag_seconds": col("first_utc") - F.min("first_utc").over(window),
            "arrival": rank().over(window),
        }
    )


def flagged_share(
    hits: DataFrame, submissions: DataFrame, flagged_domains: DataFrame
) -> DataFrame:
    """Compute the article count and share of submission score that come from flagged domains, per ``tag``."""
    articles = with_membership_flag(
        hits.selectExpr("phrase as tag", "url_hash", "domain"),
        flagged_domains,
        "domain",
        "is_flagged",
    )
    scores = submissions.groupBy("url_hash").agg(*sum_columns("score"))
    tag_stats = articles.join(scores, "url_hash", "left").groupBy("tag")
    tag_stats = tag_stats.agg(
        count("*").alias("n_articles"),
        count_if("is_flagged").alias("n_flagged"),
        sum_or_zero("score").alias("total_score"),
        sum_or_zero("score", col("is_flagged")).alias("flagged_score"),
    )
    return tag_stats.withColumn(
        "flagged_share", try_divide("flagged_score", "total_score")
    )


def monthly_mentions(comment_hits: DataFrame) -> DataFrame:
    """Count matching comments, distinct threads and distinct non-deleted authors by ``phrase`` and ``month``."""
    return comment_hits.groupBy(
        "phrase", epoch_to_month(col("created_utc")).alias("month")
    ).agg(
        count("*").alias("n_comments"),
        count_distinct("link_id").alias("n_threads"),
        count_distinct(nullif("author", lit(DELETED_AUTHOR))).alias("n_authors"),
    )


def search_result_counts(
    phrases: DataFrame, hits: DataFrame, submissions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return article, submission, score and comment totals per ``phrase``, with zeros for phrases without hits."""
    engagement = with_comment_count(submissions, comments).groupBy("url_hash")
    engagement = engagement.agg(
        count("*").alias("n_submissions"), *sum_columns("score", "n_comments")
    )
    # Union in the phrase list so that phrases without hits still get a row.
    by_phrase = union_datasets(
        hits.join(engagement, "url_hash", "left"), phrases
    ).groupBy("phrase")
    return by_phrase.agg(
        count("url_hash").alias("n_articles"),
        *sum_columns("n_submissions", "score", "n_comments"),
    )


def community_topic_share(articles: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``topic_share``, the fraction of links that point to the articles, for each community with such a link.

    ``lift`` is the ratio to the overall share: above 1, a community links to the articles more than average.
    """
    community_stats = with_membership_flag(
        links, articles, "url_hash", "is_on_topic"
    ).groupBy("subreddit")
    community_stats = community_stats.agg(
        count("*").alias("n_links"),
        count_if("is_on_topic").alias("n_on_topic"),
        sum_or_zero("score", col("is_on_topic")).alias("topic_score"),
    )
    community_stats, overall = materialize_with_metrics(
        community_stats, share=F.sum("n_on_topic") / F.sum("n_links")
    )
    share = col("n_on_topic") / col("n_links")
    metric_cols = {
        "topic_share": share,
        "lift": try_divide(share, lit(overall["share"] or 0.0)),
    }
    return community_stats.filter("n_on_topic > 0").withColumns(metric_cols)


def _tagged_posts(hits: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return one row per submission and ``tag`` of its linked article."""
    return submissions.join(
        hits.selectExpr("url_hash", "phrase as tag").distinct(), "url_hash"
    )
