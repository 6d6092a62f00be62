"""Classify domains by the communities and authors that post them and the engagement they receive."""

from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, log1p, when

from threadscope.models.labels import fit_classifier, with_label, with_probability
from threadscope.operators.skew import salted_join
from threadscope.operators.url_lists import filter_link_posts
from threadscope.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

MIN_LINKS = 5

# Smoothing pseudo-count: each community or author starts with this many links at the global mean label.
_PRIOR_LINKS = 3
_CONTEXTS = ("subreddit", "author")


def score_domains(
    submissions: DataFrame, domain_labels: DataFrame, min_links: int = MIN_LINKS
) -> DataFrame:
    """Return ``label``, ``split`` and ``probability`` of being flagged for domains with at least ``min_links`` links."""
    links = filter_link_posts(submissions).filter(col("domain") != "")
    domains = links.groupBy("domain").agg(
        count("*").alias("n_links"),
        avg(log1p(greatest("score", lit(0)))).alias("log_score"),
        avg(log1p(greatest("num_comments", lit(0)))).alias("log_comments"),
    )
    train_label = when(col("split") == "train", col("label"))
    domains, metrics = materialize_with_metrics(
        with_label(domains, domain_labels), flagged_share=avg(train_label)
    )
    residuals = domains.select(
        "domain", (train_label - (metrics["flagged_share"] or 0.0)).alias("surprise")
    )

    features = domains.filter(col("n_links") >= min_links)
    for encoded in run_concurrently(
        links.sparkSession,
        *(partial(_leave_one_out_encode, links, residuals, name) for name in _CONTEXTS)
    ):
        features = features.join(encoded, "domain")
    features = materialize(features)
    assembler = VectorAssembler(
        inputCols=[*_CONTEXTS, "log_score", "log_comments"], outputCol="features"
    )
    scored = with_probability(
        features, fit_classifier(features, [assembler], standardize=True)
    )
    return scored.select("domain", "n_links", "label", "split", "probability")


def _leave_one_out_encode(
    links: DataFrame, surprises: DataFrame, context: str
) -> DataFrame:
    """Target-encode the ``context`` column (subreddit or author) and average the encoding over each domain's links.

    ``surprises`` holds the mean-centred training labels. A domain's own links are excluded to prevent target leakage.
    """
    counts = links.groupBy("domain", context).agg(count("*").alias("n"))
    counts = salted_join(counts, surprises, "domain", context)
    stat_exprs = (
        "if(surprise is null, 0, n) as own_n",
        "coalesce(n * surprise, 0) as own_sum",
    )
    pair_stats = materialize(counts.selectExpr("*", *stat_exprs))
    context_totals = materialize(
        pair_stats.groupBy(context).agg(
            F.sum("own_n").alias("all_n"), F.sum("own_sum").alias("all_sum")
        )
    )
    encoding = (col("all_sum") - col("own_sum")) / (
        col("all_n") - col("own_n") + _PRIOR_LINKS
    )
    by_domain = salted_join(pair_stats, context_totals, context, "domain").groupBy(
        "domain"
    )
    return by_domain.agg((F.sum(col("n") * encoding) / F.sum("n")).alias(context))
