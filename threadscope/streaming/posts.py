"""Streaming aggregations over posts. State is one small row per subreddit and day or month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from threadscope.functions.dates import epoch_to_month
from threadscope.operators.activity import daily_score
from threadscope.operators.columns import with_membership_flag
from threadscope.operators.flagged import (
    SUSPECT_RATIO_THRESHOLD,
    flagged_score_aggregates,
)
from threadscope.operators.url_lists import filter_link_posts
from threadscope.sources.loads import LoadLog
from threadscope.streaming.runner import ResultTable, run_stream, merge_latest_by


def track_daily_score(
    submissions: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> ResultTable:
    """Maintain each subreddit's daily post count and score in ``output_dir``."""
    return _track_aggregates(
        daily_score(submissions, "subreddit"),
        ["subreddit", "day"],
        output_dir,
        trigger_interval,
    )


def track_flagged_ratio(
    submissions: DataFrame,
    flagged_domains: DataFrame,
    output_dir: str,
    threshold: float = SUSPECT_RATIO_THRESHOLD,
    trigger_interval: str | None = None,
) -> ResultTable:
    """Maintain flagged domains' share of link score per subreddit and month, setting ``alert`` above ``threshold``.

    A late-arriving link updates its month's totals and may clear an ``alert``.
    """
    links = with_membership_flag(
        filter_link_posts(submissions), flagged_domains, "domain", "is_flagged"
    )
    monthly_totals = links.groupBy(
        "subreddit", epoch_to_month(col("created_utc")).alias("month")
    ).agg(*flagged_score_aggregates())
    alerts = monthly_totals.withColumn(
        "alert", coalesce(col("misinfo_ratio") > threshold, lit(False))
    )
    return _track_aggregates(
        alerts, ["subreddit", "month"], output_dir, trigger_interval
    )


def _track_aggregates(
    aggregates: DataFrame,
    keys: list[str],
    output_dir: str,
    trigger_interval: str | None,
) -> ResultTable:
    result = ResultTable(
        LoadLog(aggregates.sparkSession, output_dir),
        aggregates.schema,
        merge_latest_by(keys),
    )
    run_stream(
        aggregates, result.log, result.add, output_mode="update", every=trigger_interval
    )
    return result
