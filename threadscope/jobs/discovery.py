"""Discover new domains to label from subreddits where already flagged domains score highly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from threadscope.operators.flagged import (
    SUSPECT_RATIO_THRESHOLD,
    find_candidate_domains,
    extend_domain_labels,
    flagged_ratio,
    aggregate_link_scores,
    filter_by_subreddits,
    split_extracts,
    top_subreddits,
)
from threadscope.operators.sizing import compact_partitions
from threadscope.schemas import DOMAIN_LABEL, SUBMISSION_RECORD
from threadscope.sources.csv_files import scan_csv, scan_csv_by_name, sink_csv
from threadscope.sources.text_files import sink_line_list
from threadscope.workspace import materialize, run_concurrently


def discover_flagged_domains(
    spark: SparkSession,
    extracts: str | DataFrame,
    labels: str | DataFrame,
    flagged_domains: DataFrame,
    output_dir: str,
    n_subreddits: int = 100,
    threshold: float = SUSPECT_RATIO_THRESHOLD,
) -> DataFrame:
    """Return the labels extended with candidate domains for review, and write each stage's result to ``output_dir``.

    ``extracts`` may be a directory of CSV files and ``labels`` a headerless CSV file. The job selects the top
    ``n_subreddits`` by flagged link score and keeps those where flagged domains account for more than ``threshold`` of
    the total score. Every domain shared in those subreddits is a candidate.
    """
    if isinstance(extracts, str):
        extracts = materialize(
            scan_csv_by_name(spark, extracts, SUBMISSION_RECORD.names)
        )
    if isinstance(labels, str):
        labels = scan_csv(spark, labels, DOMAIN_LABEL, header=False)

    flagged_links, all_links = split_extracts(extracts)
    links = filter_by_subreddits(
        all_links,
        materialize(top_subreddits(aggregate_link_scores(flagged_links), n_subreddits)),
    )
    scores = materialize(aggregate_link_scores(links))
    ratios = flagged_ratio(scores, flagged_domains)
    candidates = materialize(find_candidate_domains(scores, ratios, threshold))
    extended_labels = extend_domain_labels(labels, candidates)
    run_concurrently(
        spark,
        lambda: sink_csv(compact_partitions(links), f"{output_dir}/links"),
        lambda: sink_csv(
            ratios.orderBy(desc("misinfo_ratio"), "subreddit"), f"{output_dir}/ratios"
        ),
        lambda: sink_line_list(
            candidates.orderBy(desc("score"), "domain"),
            "domain",
            f"{output_dir}/candidates",
        ),
        lambda: sink_csv(
            extended_labels.select(DOMAIN_LABEL.names), f"{output_dir}/labels"
        ),
    )
    return extended_labels
