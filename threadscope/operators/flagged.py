"""Analyse links to flagged (known misinformation) domains and propagate flags between domains and subreddits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from threadscope.functions.urls import url_domain
from threadscope.functions.values import parse_integer
from threadscope.operators.columns import (
    with_membership_flag,
    sum_or_zero,
    sum_columns,
    union_datasets,
)
from threadscope.operators.joins import filter_by_keys
from threadscope.operators.ranking import exact_median, first_n_rows
from threadscope.operators.skew import salted_join
from threadscope.schemas import DELETED_AUTHOR
from threadscope.workspace import materialize, materialize_with_count, release

# A subreddit is suspect when its flagged-domain ratio exceeds this threshold.
SUSPECT_RATIO_THRESHOLD = 0.3

# Extracts with this marker in their file name contain only links to flagged domains.
FLAGGED_FILE_MARKER = "misinfo"

# Placeholder body of a comment removed by moderators.
_REMOVED_BODY = "[removed]"


def split_extracts(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split extracts into rows from the flagged-links files and rows from the all-links files."""
    is_flagged = col("source_file").contains(FLAGGED_FILE_MARKER)
    return extracts.filter(is_flagged), extracts.filter(~is_flagged)


def aggregate_link_scores(extracts: DataFrame) -> DataFrame:
    """Sum ``score`` by ``subreddit`` and ``domain`` over string-typed extract rows.

    Rows without a subreddit are dropped, and unparseable scores count as 0.
    """
    score = parse_integer(col("score"), "bigint", max_digits=9)
    links = extracts.filter(col("subreddit") != "")
    return links.groupBy("subreddit", url_domain(col("url")).alias("domain")).agg(
        sum_or_zero(score).alias("score")
    )


def filter_by_subreddits(links: DataFrame, subreddits: DataFrame) -> DataFrame:
    return filter_by_keys(links, subreddits, "subreddit")


def top_subreddits(links: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` subreddits by total score, with their ``position``."""
    scores = links.groupBy("subreddit").agg(F.sum("score").alias("score"))
    return first_n_rows(scores, [desc("score"), "subreddit"], n)


def flagged_score_aggregates() -> list[Column]:
    """Return aggregate expressions over ``score`` and ``is_flagged``. The ratio is null when the total score is 0."""
    flagged_score = sum_or_zero("score", col("is_flagged"))
    total_score = sum_or_zero("score")
    ratio = try_divide(flagged_score, total_score)
    return [
        flagged_score.alias("misinfo_score"),
        total_score.alias("total_score"),
        ratio.alias("misinfo_ratio"),
    ]


def flagged_ratio(links: DataFrame, flagged: DataFrame) -> DataFrame:
    """Compute the fraction of each subreddit's link score that comes from flagged domains."""
    return (
        with_membership_flag(links, flagged, "domain", "is_flagged")
        .groupBy("subreddit")
        .agg(*flagged_score_aggregates())
    )


def find_candidate_domains(
    links: DataFrame, ratios: DataFrame, threshold: float = SUSPECT_RATIO_THRESHOLD
) -> DataFrame:
    """Sum each domain's score over the subreddits whose ratio is strictly above ``threshold``."""
    suspect_links = filter_by_subreddits(
        links, ratios.filter(col("misinfo_ratio") > threshold)
    )
    return (
        suspect_links.filter(col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.sum("score").alias("score"))
    )


def extend_domain_labels(labels: DataFrame, domains: DataFrame) -> DataFrame:
    """Append unlabelled domains with the label 'unknown', leaving existing labels unchanged."""
    return union_datasets(
        labels,
        domains.join(labels, "domain", "left_anti").withColumn(
            "misinfo", lit("unknown")
        ),
    )


def find_label_conflicts(
    labels: DataFrame, flagged: DataFrame, links: DataFrame
) -> DataFrame:
    """Find domains where the labels and the flag list disagree, with the ``problem``, link count and total score.

    A domain is 'disputed' if it is labelled both yes and no, 'cleared' if it is flagged but labelled no, 'unlisted' if
    it is labelled yes but not flagged, and 'unreviewed' if it is flagged without either label.
    """
    all_labels = (
        labels.select("domain", "misinfo")
        .union(flagged.select("domain", lit(None)))
        .filter("domain != ''")
    )
    domains = all_labels.groupBy("domain").agg(
        expr("count_if(misinfo = 'yes') > 0 as is_accused"),
        expr("count_if(misinfo = 'no') > 0 as is_cleared"),
    )
    conflict_expr = """case
        when is_accused and is_cleared then 'disputed'
        when is_flagged and is_cleared then 'cleared'
        when is_accused and not is_flagged then 'unlisted'
        when is_flagged and not is_accused then 'unreviewed'
    end as problem"""
    conflicts = (
        with_membership_flag(domains, flagged, "domain", "is_flagged")
        .selectExpr("domain", conflict_expr)
        .dropna()
    )
    link_stats = links.groupBy("domain").agg(
        count("*").alias("n_links"), *sum_columns("score")
    )
    return conflicts.join(link_stats, "domain", "left").fillna(0)


def flagged_author_stats(links: DataFrame, flagged: DataFrame) -> DataFrame:
    """Compute link, domain and subreddit counts and flagged score per non-deleted ``author`` of a flagged link."""
    author_links = with_membership_flag(
        links.filter(col("author") != DELETED_AUTHOR), flagged, "domain", "is_flagged"
    )
    is_flagged = col("is_flagged")
    # Pre-aggregate each author's unflagged links into a single row before the distinct counts.
    group_keys = (
        when(is_flagged, col(name)).alias(name) for name in ("subreddit", "domain")
    )
    link_stats = author_links.groupBy("author", is_flagged, *group_keys).agg(
        count("*").alias("n_links"), *sum_columns("score")
    )
    author_stats = link_stats.groupBy("author").agg(
        *sum_columns("n_links"),
        sum_or_zero("n_links", is_flagged).alias("n_flagged"),
        count_distinct("domain").alias("n_flagged_domains"),
        count_distinct("subreddit").alias("n_subreddits"),
        sum_or_zero("score", is_flagged).alias("flagged_score"),
    )
    return author_stats.filter("n_flagged > 0")


def propagate_flags(
    links: DataFrame, flagged: DataFrame, threshold: float = SUSPECT_RATIO_THRESHOLD
) -> DataFrame:
    """Propagate flags from the flagged domains until convergence, returning ``kind``, ``name`` and ``marked_round``.

    Each iteration marks the subreddits with more than ``threshold`` of their links pointing to marked domains, then the
    domains with more than ``threshold`` of their links in marked subreddits. Iterations use pre-aggregated link counts.
    """
    link_counts = materialize(
        links.groupBy("subreddit", "domain").agg(count("*").alias("n_links"))
    )
    seeds = (
        filter_by_keys(link_counts, flagged, "domain")
        .selectExpr("domain", "0 as marked_round")
        .distinct()
    )
    domains, n_domains = materialize_with_count(seeds)
    subreddits = domains.toDF("subreddit", "marked_round").limit(0)
    prev_n_domains = None
    iteration = 0
    while n_domains != prev_n_domains:
        prev_results = (subreddits, domains)
        prev_n_domains = n_domains
        iteration = iteration + 1
        subreddits = materialize(
            _expand_marked(subreddits, domains, link_counts, threshold, iteration)
        )
        domains, n_domains = materialize_with_count(
            _expand_marked(domains, subreddits, link_counts, threshold, iteration)
        )
        release(*prev_results)
    return union_datasets(
        domains.selectExpr("'domain' as kind", "domain as name", "marked_round"),
        subreddits.selectExpr(
            "'subreddit' as kind", "subreddit as name", "marked_round"
        ),
    )


def _expand_marked(
    marked: DataFrame,
    other_marked: DataFrame,
    link_counts: DataFrame,
    threshold: float,
    iteration: int,
) -> DataFrame:
    """Extend ``marked`` with the domains or subreddits whose share of links to ``other_marked`` exceeds ``threshold``."""
    key = marked.columns[0]
    other_key = other_marked.columns[0]
    exposures = salted_join(
        link_counts,
        other_marked.selectExpr(other_key, "true as is_exposed"),
        other_key,
        key,
        "left",
    )
    exposure_ratio = expr("sum(if(is_exposed, n_links, 0)) / sum(n_links) as share")
    nodes = (
        union_datasets(exposures, marked)
        .groupBy(key)
        .agg(F.min("marked_round").alias("since"), exposure_ratio)
    )
    expanded = nodes.filter(col("since").isNotNull() | (col("share") > threshold))
    return expanded.selectExpr(key, f"coalesce(since, {iteration:d}) as marked_round")


def discussion_stats_by_flag(
    links: DataFrame, comments: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Compute comment statistics per subreddit, separately for links to flagged and unflagged domains."""
    annotated = with_membership_flag(
        links.select("id", "subreddit", "domain"), flagged, "domain", "flagged"
    )
    threads = materialize(
        annotated.select(
            col("id").alias("link_id"), struct("subreddit", "flagged").alias("side")
        )
    )
    comment_facts = comments.select(
        "id",
        "link_id",
        "author",
        "score",
        (col("body") == _REMOVED_BODY).alias("is_removed"),
    )
    thread_comments = materialize(salted_join(comment_facts, threads, "link_id", "id"))

    counts = thread_comments.groupBy("side").agg(
        count("*").alias("n_comments"),
        count_distinct(nullif("author", lit(DELETED_AUTHOR))).alias("n_commenters"),
        count_if("is_removed").alias("n_removed"),
    )
    medians = exact_median(thread_comments, "side", "score", ["id"]).withColumnRenamed(
        "median", "median_score"
    )
    group_stats = (
        threads.groupBy("side")
        .agg(count("*").alias("n_links"))
        .join(counts, "side", "left")
        .fillna(0)
    )
    return group_stats.join(medians, "side", "left").select("side.*", "*").drop("side")
