"""Data quality checks and maintenance plans for the article table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit

from threadscope.functions.dates import is_plausible_date
from threadscope.jobs import upkeep
from threadscope.operators import coverage
from threadscope.operators.joins import filter_by_keys
from threadscope.operators.ranking import in_slice, paginate
from threadscope.sources.reports import write_report
from threadscope.sources.tables import Tables, write_table
from threadscope.workspace import materialize_with_metrics, resolve_output_folder


def article_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of articles with insufficient text, a download timeout, or no query string in their URL."""
    return coverage.article_quality_counts(Tables(spark, data_dir).articles)


def clean_article_fields(
    spark: SparkSession,
    data_dir: str,
    column: str = "article_text",
    limit: int = 1_000,
    output: str | None = None,
) -> DataFrame:
    """Write articles with implausible publish dates set to null and ``column`` truncated, and return change flags."""
    change_flags = {
        "date_cleared": ~coalesce(is_plausible_date(col("date_published")), lit(True)),
        "text_cut": coalesce(length(column) > limit, lit(False)),
    }
    articles = Tables(spark, data_dir).articles.withColumns(change_flags)
    cleaned = upkeep.truncate_column(
        upkeep.null_implausible_dates(articles), column, limit
    )
    write_table(
        cleaned.drop(*change_flags),
        resolve_output_folder(spark, output, "cleaned-articles"),
    )
    return cleaned.select("id", "date_published", column, *change_flags)


def repair_article_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute URL keys and deduplicate the legacy article table so it can be joined with posts."""
    legacy_articles = Tables(spark, data_dir).read("legacy_articles")
    output = resolve_output_folder(spark, output, "repaired-articles")
    repaired = upkeep.repair_articles(legacy_articles, output)
    return repaired.select(
        "id", "url", "url_trimmed", "url_hash", "article_title", "n_removed"
    )


def dedup_legacy_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the legacy article table deduplicated by its stored URLs, and report which step removed each duplicate."""
    legacy_articles = Tables(spark, data_dir).read("legacy_articles")
    output = resolve_output_folder(spark, output, "deduplicated-articles")
    is_kept = col("outcome") == "kept"
    outcomes, counts = materialize_with_metrics(
        upkeep.dedup_articles(legacy_articles),
        n_before=count("*"),
        n_after_url_trimmed=count_if(col("outcome") != "same_url_trimmed"),
        n_after_url=count_if(is_kept),
    )
    write_table(
        filter_by_keys(legacy_articles, outcomes.filter(is_kept), "id"),
        f"{output}/articles",
    )
    write_report(spark, output, **counts)
    return outcomes


def paginate_articles(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 10_000,
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Paginate articles in a stable order so processing can resume from any ``offset`` for ``limit`` rows."""
    pages = paginate(
        Tables(spark, data_dir).articles.select("id", "url_trimmed"), ["id"], page_size
    )
    return pages.filter(in_slice(col("row_offset"), offset, limit))
