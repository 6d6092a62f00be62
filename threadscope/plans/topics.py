"""Plans for topic search and tag analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadscope.jobs import topic_search as search
from threadscope.jobs.topic_search import Topic, TopicResult
from threadscope.operators import reach
from threadscope.operators.activity import score_moving_average
from threadscope.operators.columns import union_datasets
from threadscope.operators.joins import filter_time_period, submissions_for_articles
from threadscope.operators.search import filter_by_tags, phrase_hits, search_any
from threadscope.operators.sizing import repartition_if_small
from threadscope.operators.url_lists import filter_link_posts
from threadscope.plans.study import ORIGIN_TAGS, PANDEMIC_TOPIC, WATCHED_PHRASES
from threadscope.sources.tables import Tables
from threadscope.workspace import resolve_output_folder

MONKEYPOX_TOPIC = Topic(terms=("monkeypox",), start="2022-12-01", end="2022-12-31")


def topic_search_export(
    spark: SparkSession,
    data_dir: str,
    topic: Topic = PANDEMIC_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Export a topic's articles, posts and comments as CSV, and return its threads with their tags and sizes."""
    return _search_and_export(
        Tables(spark, data_dir),
        topic,
        resolve_output_folder(spark, output, "topic-search"),
    ).threads()


def topic_search_comments(
    spark: SparkSession,
    data_dir: str,
    topic: Topic = MONKEYPOX_TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Export the search results for a narrow topic and return its comments."""
    return _search_and_export(
        Tables(spark, data_dir),
        topic,
        resolve_output_folder(spark, output, "topic-search"),
    ).comments


def tag_subset_export(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = ORIGIN_TAGS,
    search_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Filter search exports by tag, and return each post, article and comment with its associated post ID.

    If ``search_folder`` is omitted, the default topic is searched and exported first.
    """
    output = resolve_output_folder(spark, output, "tag-subset")
    if search_folder is None:
        _search_and_export(
            Tables(spark, data_dir), PANDEMIC_TOPIC, search_folder := f"{output}/search"
        )
    subset = search.tag_subset(TopicResult.read(spark, search_folder), tags).export(
        f"{output}/subset"
    )

    posts = subset.submissions.selectExpr("url_hash", "id as submission_id")
    return union_datasets(
        posts.selectExpr(
            "'submission' as kind", "submission_id as id", "submission_id"
        ),
        subset.articles.join(posts, "url_hash").selectExpr(
            "'article' as kind", "string(id) as id", "submission_id"
        ),
        subset.comments.selectExpr(
            "'comment' as kind", "id", "link_id as submission_id"
        ),
    )


def tag_combination_counts(
    spark: SparkSession, data_dir: str, topic: Topic = PANDEMIC_TOPIC
) -> DataFrame:
    """Count how often each combination of tags occurs among a topic's articles."""
    return search.tag_combination_counts(
        _get_posted_tagged_articles(Tables(spark, data_dir), topic)
    )


def split_by_top_tags(
    spark: SparkSession,
    data_dir: str,
    topic: Topic = PANDEMIC_TOPIC,
    n: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Write a topic's articles to a separate output for each of the top ``n`` tag combinations."""
    articles = _get_posted_tagged_articles(Tables(spark, data_dir), topic)
    exported_articles = search.sink_by_top_tags(
        articles, resolve_output_folder(spark, output, "articles-by-tags"), n
    )
    return exported_articles.select(
        col("id").alias("article_id"), "tags", "n_articles", "tag_rank"
    )


def topic_score_trend(
    spark: SparkSession,
    data_dir: str,
    topic: Topic = PANDEMIC_TOPIC,
    tags: Sequence[str] = ORIGIN_TAGS,
) -> DataFrame:
    """Compute the daily score and its moving average for posts linking to topic articles with any of ``tags``."""
    tables = Tables(spark, data_dir)
    articles = filter_by_tags(
        search.tagged_hits(tables.articles, Topic(topic.terms, tags)), tags
    )
    posts = submissions_for_articles(
        tables.submissions, articles, topic.start, topic.end
    )
    return score_moving_average(posts).drop("n_submissions")


def topic_communities(
    spark: SparkSession, data_dir: str, topic: Topic = PANDEMIC_TOPIC
) -> DataFrame:
    """Find communities whose share of links about a topic exceeds the forum-wide share."""
    tables = Tables(spark, data_dir)
    matched_articles = search_any(
        repartition_if_small(tables.articles), "article_text", topic.terms
    )
    return reach.community_topic_share(
        matched_articles,
        filter_link_posts(
            filter_time_period(tables.submissions, topic.start, topic.end)
        ),
    )


def tag_monthly_engagement(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = WATCHED_PHRASES
) -> DataFrame:
    """Aggregate monthly posts, communities, score and comments for the articles matching each phrase."""
    tables = Tables(spark, data_dir)
    return reach.monthly_engagement(
        _find_phrase_hits(tables, phrases), tables.submissions, tables.comments
    )


def tag_spread(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = WATCHED_PHRASES
) -> DataFrame:
    """Report the order and speed of each phrase's spread across communities."""
    tables = Tables(spark, data_dir)
    return reach.first_posts_by_community(
        _find_phrase_hits(tables, phrases), tables.submissions
    )


def tag_flagged_share(
    spark: SparkSession, data_dir: str, phrases: Sequence[str] = WATCHED_PHRASES
) -> DataFrame:
    """Compute the share of each phrase's coverage and score that comes from flagged domains."""
    tables = Tables(spark, data_dir)
    flagged_domains = tables.lookup_list("flagged_domains", "domain")
    return reach.flagged_share(
        _find_phrase_hits(tables, phrases), tables.submissions, flagged_domains
    )


def _search_and_export(tables: Tables, topic: Topic, output_folder: str) -> TopicResult:
    return search.topic_search(
        tables.articles, tables.submissions, tables.comments, topic
    ).export(output_folder)


def _get_posted_tagged_articles(tables: Tables, topic: Topic) -> DataFrame:
    """Return the topic's tagged articles that were posted within its date range."""
    return search.shared_hits(tables.articles, tables.submissions, topic).filter(
        col("tags").isNotNull()
    )


def _find_phrase_hits(tables: Tables, phrases: Sequence[str]) -> DataFrame:
    return phrase_hits(repartition_if_small(tables.articles), phrases)
