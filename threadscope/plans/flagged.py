"""Plans for finding subreddits that favour flagged domains, and the other domains they link to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from threadscope.jobs import discovery
from threadscope.operators import flagged
from threadscope.operators.ranking import with_position
from threadscope.operators.sizing import compact_partitions
from threadscope.operators.url_lists import filter_link_posts
from threadscope.sources.csv_files import sink_csv
from threadscope.sources.tables import Tables
from threadscope.sources.text_files import sink_line_list
from threadscope.workspace import materialize, resolve_output_folder


def discover_flagged_domains(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
    label_file: str | None = None,
) -> DataFrame:
    """Find the subreddits that favour flagged domains, and add the other domains they link to to the label table.

    Pass ``csv_folder`` to read the extracts from CSV files, and ``label_file`` to read labels from a headerless CSV.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "discovery")
    extracts = csv_folder or tables.read("link_extracts")
    labels = label_file or tables.read("domain_labels")
    return discovery.discover_flagged_domains(
        spark, extracts, labels, _load_flagged_domains(tables), output
    )


def top_flagged_subreddits(
    spark: SparkSession, data_dir: str, n: int = 100, output: str | None = None
) -> DataFrame:
    """Rank the top ``n`` subreddits by flagged link score, and export all their links."""
    flagged_links, all_links = flagged.split_extracts(
        Tables(spark, data_dir).read("link_extracts")
    )
    top = materialize(
        flagged.top_subreddits(flagged.aggregate_link_scores(flagged_links), n)
    )
    links = flagged.filter_by_subreddits(all_links, top)
    sink_csv(
        compact_partitions(links),
        resolve_output_folder(spark, output, "top-subreddit-links"),
    )
    top_with_counts = top.join(
        links.groupBy("subreddit").agg(count("*").alias("n_links")), "subreddit", "left"
    )
    return top_with_counts.fillna(0, ["n_links"]).select(
        "subreddit", "position", "score", "n_links"
    )


def links_in_watched_subreddits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter the link extracts to the watched subreddits and export them."""
    links = _load_watched_links(Tables(spark, data_dir))
    sink_csv(
        compact_partitions(links), resolve_output_folder(spark, output, "watched-links")
    )
    return links.select("source_file", "row_no", "id", "subreddit", "url", "score")


def subreddit_flagged_ratio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the share of each subreddit's total link score that comes from flagged domains."""
    tables = Tables(spark, data_dir)
    _, links = flagged.split_extracts(tables.read("link_extracts"))
    ratios = materialize(
        flagged.flagged_ratio(
            flagged.aggregate_link_scores(links), _load_flagged_domains(tables)
        )
    )
    sink_csv(
        ratios.orderBy(desc("misinfo_ratio"), "subreddit"),
        resolve_output_folder(spark, output, "flagged-ratios"),
    )
    return ratios


def candidate_domains(
    spark: SparkSession,
    data_dir: str,
    threshold: float = flagged.SUSPECT_RATIO_THRESHOLD,
    output: str | None = None,
) -> DataFrame:
    """Rank the domains linked from watched subreddits whose flagged score ratio exceeds ``threshold``."""
    tables = Tables(spark, data_dir)
    scores = materialize(flagged.aggregate_link_scores(_load_watched_links(tables)))
    candidates = flagged.find_candidate_domains(
        scores, flagged.flagged_ratio(scores, _load_flagged_domains(tables)), threshold
    )
    ranked = with_position(candidates, [desc("score"), "domain"])
    sink_line_list(
        ranked, "domain", resolve_output_folder(spark, output, "candidate-domains")
    )
    return ranked


def snowball_flagged_domains(
    spark: SparkSession,
    data_dir: str,
    threshold: float = flagged.SUSPECT_RATIO_THRESHOLD,
) -> DataFrame:
    """Iteratively discover suspect subreddits and domains until convergence."""
    tables = Tables(spark, data_dir)
    links = filter_link_posts(tables.submissions).filter("domain != ''")
    return flagged.propagate_flags(links, _load_flagged_domains(tables), threshold)


def audit_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the domains whose manual labels conflict with the flagged domain list, with the affected links."""
    tables = Tables(spark, data_dir)
    return flagged.find_label_conflicts(
        tables.read("domain_labels"),
        _load_flagged_domains(tables),
        filter_link_posts(tables.submissions),
    )


def flagged_link_discussion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discussion statistics for flagged and unflagged links within each subreddit."""
    tables = Tables(spark, data_dir)
    domains = tables.lookup_list("flagged_domains", "domain")
    return flagged.discussion_stats_by_flag(
        filter_link_posts(tables.submissions), tables.comments, domains
    )


def flagged_link_sharers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged links per author to show whether they are concentrated in a few accounts."""
    tables = Tables(spark, data_dir)
    return flagged.flagged_author_stats(
        filter_link_posts(tables.submissions), _load_flagged_domains(tables)
    )


def _load_flagged_domains(tables: Tables) -> DataFrame:
    return tables.lookup_list("flagged_domains", "domain")


def _load_watched_links(tables: Tables) -> DataFrame:
    _, links = flagged.split_extracts(tables.read("link_extracts"))
    return flagged.filter_by_subreddits(
        links, tables.lookup_list("watched_subreddits", "subreddit")
    )
