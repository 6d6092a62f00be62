"""Article table maintenance. Each operation produces a separate table, so a failed run leaves the source intact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, substring, when

from threadscope.functions.dates import is_plausible_date
from threadscope.functions.urls import strip_prefixes, strip_trailing_slashes, url_hash
from threadscope.operators.columns import sum_or_zero
from threadscope.operators.dedup import find_duplicate_keys
from threadscope.operators.search import index_text
from threadscope.operators.skew import salted_join
from threadscope.schemas import LEXEME_COLUMNS
from threadscope.sources.reports import write_report
from threadscope.sources.tables import write_table
from threadscope.workspace import materialize, materialize_with_metrics


def null_implausible_dates(articles: DataFrame) -> DataFrame:
    """Set publish dates before 1900 to null. Future dates are left unchanged."""
    return articles.withColumn(
        "date_published",
        when(is_plausible_date(col("date_published")), col("date_published")),
    )


def truncate_column(df: DataFrame, column: str, max_length: int) -> DataFrame:
    """Truncate a column to ``max_length`` characters, and recompute the hash or lexemes derived from it."""
    truncated = df.withColumn(column, substring(column, 1, max_length))
    if "url_hash" in df.columns and column == (
        "url_trimmed" if "url_trimmed" in df.columns else "url"
    ):
        return truncated.withColumn("url_hash", url_hash(col(column)))
    return (
        index_text(truncated, [column])
        if LEXEME_COLUMNS.get(column) in df.columns
        else truncated
    )


def rekey_urls(articles: DataFrame, keep_prefixes: bool = False) -> DataFrame:
    """Recompute ``url_trimmed`` and ``url_hash`` from ``url``, using the same normalization as for posts.

    With ``keep_prefixes``, only trailing slashes are stripped.
    """
    url_trimmed = strip_trailing_slashes(
        col("url") if keep_prefixes else strip_prefixes(col("url"))
    )
    return articles.withColumns(
        {"url_trimmed": url_trimmed, "url_hash": url_hash(url_trimmed)}
    )


def repair_articles(articles: DataFrame, output_dir: str) -> DataFrame:
    """Write a rekeyed copy that keeps the lowest id per URL, and return it with ``n_removed`` for each retained row.

    Deduplication uses only the key columns; the wide rows are just filtered. The row count report is written last,
    after the new hashes pass a uniqueness check.
    """
    rekeyed = rekey_urls(articles)
    retained_ids = rekeyed.groupBy("url_trimmed").agg(
        F.min("id").alias("id"), (count("*") - 1).alias("n_removed")
    )
    retained_ids, metrics = materialize_with_metrics(
        retained_ids.drop("url_trimmed"),
        n_before=sum_or_zero(col("n_removed") + 1),
        n_after=count("*"),
    )
    repaired = write_table(
        rekeyed.join(retained_ids, "id", "left_semi"), f"{output_dir}/articles"
    )
    if collision := find_duplicate_keys(repaired, ["url_hash"]).first():
        raise ValueError(f"Different URLs have the hash {collision.url_hash}.")
    write_report(articles.sparkSession, output_dir, **metrics)
    return repaired.join(retained_ids, "id")


def dedup_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate by stored ``url_trimmed``, then by ``url`` among the remaining rows, keeping the lowest id.

    Returns every ``id`` with its ``outcome`` (same_url_trimmed, same_url or kept) and ``winner_id``.
    """
    # Rows with a null trimmed URL form one group. Prefixing non-null values keeps them from colliding with its key.
    dedup_key = coalesce(concat(lit("="), "url_trimmed"), lit(""))
    first_pass = materialize(
        _with_min_id(
            articles.select("id", "url", dedup_key.alias("group")), "group"
        ).drop("group")
    )
    second_pass = _with_min_id(
        first_pass.filter("id = winner_id").drop("winner_id"), "url"
    )
    removed = first_pass.filter("id != winner_id").withColumn(
        "outcome", lit("same_url_trimmed")
    )
    remaining = second_pass.withColumn(
        "outcome", when(col("id") == col("winner_id"), "kept").otherwise("same_url")
    )
    return removed.unionByName(remaining).select("id", "outcome", "winner_id")


def _with_min_id(df: DataFrame, key: str) -> DataFrame:
    return salted_join(
        df, df.groupBy(key).agg(F.min("id").alias("winner_id")), key, "id"
    )
