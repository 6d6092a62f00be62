"""Scrape URLs and store the resulting articles."""

import logging
from collections.abc import Collection, Iterator
from contextlib import closing
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from threadscope.functions.text import ENGLISH_STOP_WORDS
from threadscope.functions.urls import normalize_article_url, url_domain, url_hash
from threadscope.operators.columns import (
    empty_dataframe,
    with_membership_flag,
    union_datasets,
)
from threadscope.operators.dedup import dedup_keep_first
from threadscope.operators.extraction import build_article_rows, refresh_content
from threadscope.operators.joins import filter_by_keys
from threadscope.operators.ranking import slice_rows, with_position
from threadscope.operators.relay import PartitionRouter
from threadscope.operators.sizing import compact_partitions
from threadscope.operators.skew import salted_join
from threadscope.operators.url_lists import (
    build_scrape_queue,
    filter_unseen_urls,
    with_request_keys,
)
from threadscope.schemas import (
    CSV_LINEAGE_COLUMNS,
    LONG,
    STORED_LINEAGE_COLUMNS,
    TIMEOUT_HTML,
    required,
)
from threadscope.sources.csv_files import scan_numbered_csv
from threadscope.sources.fetchers import TIME_LIMIT_SECONDS, Fetcher, exceeds_time_limit
from threadscope.sources.loads import LoadSubset, LoadLog
from threadscope.sources.store import StoredTable
from threadscope.workspace import (
    materialize,
    materialize_with_count,
    passing_folder,
    release,
    scratch_scope,
)

logger = logging.getLogger(__name__)

# An interruption loses at most one part's downloads.
URLS_PER_PART = 100_000

# Saved HTML of this many characters or fewer is treated as an error message or a stub, and is downloaded again.
STUB_HTML_CHARS = 200

_PAGE_SCHEMA = StructType([required("url"), required("status"), required("html")])
_QUEUE_SCHEMA = StructType(
    [
        required("id"),
        required("position", LONG),
        required("url"),
        required("part", LONG),
    ]
)
_OUTCOME_SCHEMA = StructType(
    [*_QUEUE_SCHEMA[:-1], required("url_trimmed"), required("outcome")]
)
_FILE, _LINE = STORED_LINEAGE_COLUMNS
_URL_LIST = "url list"


def fetch_pages(
    urls: DataFrame,
    fetcher: Fetcher,
    cache_dir: str,
    time_limit: float | None = TIME_LIMIT_SECONDS,
    urls_per_part: int = URLS_PER_PART,
    downloaded: LoadSubset | None = None,
) -> DataFrame:
    """Add ``status`` (ok, timeout or error) and ``html`` to every row, downloading each distinct ``url`` once.

    URLs are hash-partitioned into parts, and each part's pages are committed to ``cache_dir`` before the next is
    fetched, so downstream steps and restarted jobs reuse them. Errors are not cached and are retried on the next run.
    If given, ``downloaded`` is read instead of the full cache and must include every cached page for these URLs.
    """
    log = LoadLog(urls.sparkSession, cache_dir)
    downloaded = downloaded or LoadSubset(
        log, "pages", empty_dataframe(urls.sparkSession, _PAGE_SCHEMA)
    )
    missing = urls.select("url").distinct().join(downloaded.read(), "url", "left_anti")
    missing, n_missing = materialize_with_count(missing)
    n_parts = -(-n_missing // urls_per_part)
    for part in range(n_parts):
        with scratch_scope(), log.load("download") as load:
            pages = fetcher(
                missing.filter(pmod(xxhash64("url"), lit(n_parts)) == part), time_limit
            ).select(
                "url",
                when(col("timed_out"), "timeout").otherwise("ok").alias("status"),
                when(col("timed_out"), TIMEOUT_HTML)
                .otherwise(col("html"))
                .alias("html"),
            )
            load.write("pages", pages.filter("html is not null"))
    release(missing)
    joined = salted_join(urls, downloaded.read(), "url", urls.columns, "left")
    return joined.select(
        *urls.columns, coalesce("status", lit("error")).alias("status"), "html"
    )


def ingest_articles(
    urls: DataFrame,
    table: StoredTable,
    fetcher: Fetcher,
    start: int = 0,
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
    list_name: str = _URL_LIST,
    stored: LoadSubset | None = None,
    downloaded: LoadSubset | None = None,
) -> DataFrame:
    """Download and store articles from a URL list (``line_no``, ``url``), skipping its first ``start`` entries.

    Already stored URLs are skipped. Among variants of the same URL, the first in the list that responds is stored.
    Timeouts are stored as placeholders (see :func:`retry_timed_out`); failed downloads are dropped. Returns the
    inserted articles. If the URLs have already been looked up, pass ``stored`` and ``downloaded`` to avoid full scans
    of the table and the page cache.
    """
    if start:
        urls = slice_rows(urls, ["line_no"], start)
    requests = (
        with_request_keys(urls)
        .groupBy("url", "url_trimmed")
        .agg(F.min("line_no").alias("line_no"))
    )
    unseen_urls = filter_unseen_urls(
        requests.filter(url_domain(col("url_trimmed")).isNotNull()),
        (stored or table).read(),
    )
    pages = fetch_pages(
        materialize(unseen_urls),
        fetcher,
        _get_download_dir(table),
        downloaded=downloaded,
    )
    return _store_pages(
        pages.filter("html is not null"),
        list_name,
        "line_no",
        table,
        stop_words,
        stored,
    )


def get_scraped_articles(
    table: StoredTable, list_name: str = _URL_LIST, skipped_loads: Collection[str] = ()
) -> DataFrame:
    """Return articles inserted from ``list_name`` by any run of :func:`ingest_articles`, with their ``line_no``."""
    loads = [load for load in table.log.holding("rows") if load not in skipped_loads]
    return (
        table.rows_of(loads)
        .filter(col(_FILE) == list_name)
        .withColumnRenamed(_LINE, "line_no")
    )


def scrape_posted_links(
    submissions: DataFrame,
    blocklist: DataFrame,
    table: StoredTable,
    fetcher: Fetcher,
    name: str = "posted-links",
    urls_per_part: int = URLS_PER_PART,
) -> DataFrame:
    """Queue and scrape the posts' links, most-commented first, and return the ``outcome`` of each queued post.

    The queue is persisted under ``name`` and processed in parts, each committed with its outcomes before the next
    begins. Reusing a name resumes an interrupted scrape or returns the results of a completed one. A new name queues
    the links that are still missing.
    """
    log = LoadLog(table.spark, f"{table.log.root}/scrapes/{name}")
    if not log.has("queue"):
        with log.load("queue") as load:
            queue = build_scrape_queue(
                submissions, blocklist, table.read()
            ).withColumnRenamed("request_url", "url")
            load.write(
                "queue",
                queue.selectExpr("*", f"(position - 1) div {urls_per_part:d} as part"),
            )
    queue = with_request_keys(log.read("queue", _QUEUE_SCHEMA).drop("load"))
    end_positions = dict(queue.groupBy("part").agg(F.max("position")).collect())
    pending_parts = [
        part for part in sorted(end_positions) if not log.has(f"part{part}")
    ]
    with scratch_scope(), closing(
        _iter_prior_results(queue, pending_parts, table, log)
    ) as prior_results:
        for part, end_position in sorted(end_positions.items()):
            if part in pending_parts:
                links = queue.filter(col("part") == part)
                attempted, stored, downloaded = next(prior_results)
                with scratch_scope(), log.load(f"part{part}") as load:
                    pending_urls = links.join(attempted, "url", "left_anti").selectExpr(
                        "position as line_no", "url"
                    )
                    ingest_articles(
                        pending_urls,
                        table,
                        fetcher,
                        0,
                        table.stop_words,
                        name,
                        stored,
                        downloaded,
                    )
                    # Only the first pending part can have articles already committed by an interrupted run.
                    scraped = get_scraped_articles(
                        table, name, () if part == pending_parts[0] else stored.loads
                    )
                    load.write(
                        "outcomes", _link_outcomes(links, scraped, stored.read())
                    )
            logger.info(
                "%d of %d queued links are done.",
                end_position,
                max(end_positions.values()),
            )

    content = get_scraped_articles(table, name).selectExpr(
        "line_no as position", "article_title", "article_text"
    )
    outcomes = log.read("outcomes", _OUTCOME_SCHEMA).join(content, "position", "left")
    return outcomes.select(
        "id", "position", "url_trimmed", "outcome", "article_title", "article_text"
    )


def backfill_articles(
    saved_pages: str | DataFrame,
    table: StoredTable,
    fetcher: Fetcher,
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Backfill missing articles from saved pages, given as CSV files or a DataFrame (``row_no``, ``url``, ``html``).

    Usable saved HTML is reused; other missing pages are downloaded with no timeout. Returns each distinct URL's
    ``outcome`` and, for inserted URLs, its ``html_source``.
    """
    if isinstance(saved_pages, str):
        records = scan_numbered_csv(table.spark, saved_pages, ["url", "html"])
        saved_pages = with_position(records, CSV_LINEAGE_COLUMNS, "row_no")
    classified_urls = materialize(_classify_saved_urls(saved_pages, table.read()))
    urls_to_fetch = classified_urls.filter(
        "has_domain and not is_stored and not is_saved"
    ).select("row_no", "url")
    downloads = fetch_pages(
        urls_to_fetch, fetcher, f"{table.log.root}/slow-downloads", time_limit=None
    )
    outcomes = materialize(_classify_outcomes(classified_urls, downloads))

    pages = saved_pages.selectExpr("row_no", "'saved' as html_source", "html").union(
        downloads.selectExpr("row_no", "'fetched' as html_source", "html")
    )
    _store_pages(
        pages.join(outcomes, ["row_no", "html_source"]),
        "saved pages",
        "row_no",
        table,
        stop_words,
    )
    return outcomes


def retry_timed_out(
    table: StoredTable,
    attempts: DataFrame,
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Update timed-out articles from their latest successful download. Returns ``id`` and the ``fetch_id`` used."""
    timed_out = materialize(
        compact_partitions(
            table.read().filter(col("html") == TIMEOUT_HTML).drop("html")
        )
    )
    successful = attempts.filter(
        (col("html") != "") & ~exceeds_time_limit(TIME_LIMIT_SECONDS)
    )
    latest = successful.groupBy("url").agg(F.max("fetch_id").alias("fetch_id"))
    recovered = materialize(timed_out.join(latest, "url")).join(
        attempts.select("fetch_id", "html"), "fetch_id"
    )
    lineage_cols = {_FILE: lit("download attempts"), _LINE: col("fetch_id")}
    updated = table.update(
        refresh_content(recovered, stop_words).withColumns(lineage_cols)
    )
    return updated.select("id", col(_LINE).alias("fetch_id"))


def _get_download_dir(table: StoredTable) -> str:
    return f"{table.log.root}/downloads"


def _iter_prior_results(
    queue: DataFrame, parts: list[int], table: StoredTable, log: LoadLog
) -> Iterator[tuple[DataFrame, LoadSubset, LoadSubset]]:
    """Lazily yield the attempted URLs, stored keys and downloaded pages relevant to each pending part.

    The full tables are scanned once for all parts. After that, only the rows a part received or added are forwarded.
    """
    page_log = LoadLog(table.spark, _get_download_dir(table))
    loads = frozenset(table.log.holding("rows"))
    attempted = log.read("outcomes", _OUTCOME_SCHEMA).select("url")
    articles = table.read()
    pages = page_log.read("pages", _PAGE_SCHEMA).drop("load")
    url_key = url_hash(normalize_article_url(col("url")))
    # An article's stored hash may differ from the hash of its URL, and a link can conflict with either.
    article_keys = col("url_hash"), url_hash(col("url_trimmed"))
    with passing_folder(table.spark, "relay") as temp_dir:
        router = PartitionRouter(queue, url_key, parts[0], temp_dir)
        for part in parts:
            attempted = router.rows_for(part, "tried", attempted, url_key)
            pages = router.rows_for(part, "pages", pages, url_key)
            existing_keys = router.rows_for(
                part, "taken", articles.select("url_trimmed", "url_hash"), *article_keys
            )
            existing_keys = materialize(
                union_datasets(
                    existing_keys.distinct(), articles.agg(F.max("id").alias("id"))
                )
            )
            stored = LoadSubset(table.log, "rows", existing_keys, loads)
            prior_loads = stored.other_loads()
            # Each URL is attempted in at most one part, so newly downloaded pages never need to be forwarded.
            yield attempted, stored, LoadSubset(
                page_log, "pages", pages, frozenset(page_log.finished())
            )

            attempted = attempted.distinct().union(
                queue.filter(col("part") == part).select("url")
            )
            articles = stored.read()
            # Each part adds one load. Any more means another job wrote unrouted keys, so keep reading all new loads.
            if len(new_loads := set(stored.other_loads()).difference(prior_loads)) == 1:
                loads |= new_loads


def _link_outcomes(
    links: DataFrame, scraped: DataFrame, articles: DataFrame
) -> DataFrame:
    """Classify links as if processed sequentially: one that failed before another inserted its page is an error."""
    min_position, max_position = links.agg(F.min("position"), F.max("position")).first()
    inserted = scraped.filter(col("line_no").between(min_position, max_position))
    inserted = inserted.select(
        "url_trimmed", "line_no", (col("html") == TIMEOUT_HTML).alias("timed_out")
    )
    outcome = (
        when(
            col("position") == col("line_no"),
            when(col("timed_out"), "timeout").otherwise("stored"),
        )
        .when(col("position") < col("line_no"), "error")
        .when(col("is_stored"), "known")
        .when(url_domain(col("url_trimmed")).isNull(), "no_domain")
        .otherwise("error")
    )
    stored_urls = materialize(
        filter_by_keys(articles.select("url_trimmed"), links, "url_trimmed")
    )
    flagged = with_membership_flag(links, stored_urls, "url_trimmed", "is_stored")
    return (
        flagged.join(inserted, "url_trimmed", "left")
        .withColumn("outcome", outcome)
        .select(_OUTCOME_SCHEMA.names)
    )


def _classify_saved_urls(saved_pages: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the first row per URL, without its HTML, flagged with ``is_saved``, ``is_stored`` and ``has_domain``."""
    is_saved = coalesce(length("html") > STUB_HTML_CHARS, lit(False))
    urls = saved_pages.filter("url is not null").select(
        "row_no", "url", is_saved.alias("is_saved")
    )
    unique_urls = with_request_keys(dedup_keep_first(urls, "url", ["row_no"]))
    unique_urls = unique_urls.withColumn(
        "has_domain", url_domain(col("url_trimmed")).isNotNull()
    )
    return with_membership_flag(unique_urls, articles, "url_trimmed", "is_stored")


def _classify_outcomes(rows: DataFrame, downloads: DataFrame) -> DataFrame:
    """Classify rows as if processed sequentially: once one variant of a URL is inserted, later ones are ``known``."""
    rows = materialize(
        rows.join(
            downloads.selectExpr("row_no", "html != '' as is_filled"), "row_no", "left"
        )
    )
    candidates = rows.filter("has_domain and not is_stored and (is_saved or is_filled)")
    inserted = candidates.groupBy("url_trimmed").agg(
        F.min("row_no").alias("inserted_no")
    )
    rows = salted_join(rows, materialize(inserted), "url_trimmed", "row_no", "left")
    outcome_expr = """case
        when is_stored or row_no > inserted_no then 'known'
        when not has_domain then 'no_domain'
        when row_no = inserted_no then 'inserted'
        when is_filled is null then 'download_error'
        else 'parse_error'
    end as outcome"""
    source_expr = "if(row_no = inserted_no, if(is_saved, 'saved', 'fetched'), null) as html_source"
    return rows.selectExpr("row_no", "url", "url_trimmed", outcome_expr, source_expr)


def _store_pages(
    pages: DataFrame,
    source_name: str,
    order_col: str,
    table: StoredTable,
    stop_words: frozenset[str],
    stored: LoadSubset | None = None,
) -> DataFrame:
    """Insert pages as articles, ordered by ``order_col``, and return the inserted rows."""
    now = lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
    articles = build_article_rows(
        pages.select("url", "html", col(order_col).alias(_LINE)), stop_words
    )
    inserted = table.insert(
        articles.withColumns({"date_entered": now, _FILE: lit(source_name)}),
        stored=stored,
    )
    return inserted.withColumnRenamed(_LINE, order_col)
