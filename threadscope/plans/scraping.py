"""Plans for selecting URLs to scrape, fetching pages and extracting articles.

Pages are replayed from ``fetched_pages`` in the data directory unless a custom ``fetcher`` is provided.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, md5

from threadscope import schemas
from threadscope.functions import urls
from threadscope.jobs import scraping
from threadscope.operators import extraction, url_lists
from threadscope.operators.columns import with_membership_flag
from threadscope.operators.dedup import dedup_keep_first
from threadscope.operators.ranking import top_k_rows
from threadscope.operators.sizing import repartition_if_small
from threadscope.sources.csv_files import sink_csv
from threadscope.sources.fetchers import Fetcher, RecordedFetcher
from threadscope.sources.reports import write_report
from threadscope.sources.store import ARTICLE
from threadscope.sources.tables import Tables
from threadscope.sources.text_files import scan_line_list, sink_line_list
from threadscope.workspace import materialize, resolve_output_folder

_CONTENT_COLUMNS = ("article_title", "article_text", "date_published")


def top_commented_links(
    spark: SparkSession, data_dir: str, k: int = 10_000_000, output: str | None = None
) -> DataFrame:
    """Export the URLs of the top ``k`` link posts by comment count as the seed list for scraping."""
    links = url_lists.filter_link_posts(Tables(spark, data_dir).submissions).select(
        "id", "url", "num_comments"
    )
    top_links = top_k_rows(links, "num_comments", "id", k)
    sink_csv(top_links.select("url"), resolve_output_folder(spark, output, "top-links"))
    return top_links


def top_commented_submissions(
    spark: SparkSession, data_dir: str, k: int = 500_000, output: str | None = None
) -> DataFrame:
    """Export the full rows of the top ``k`` posts by comment count, including text posts."""
    top_posts = top_k_rows(
        Tables(spark, data_dir).submissions.select(schemas.SUBMISSION.names),
        "num_comments",
        "id",
        k,
    )
    sink_csv(top_posts, resolve_output_folder(spark, output, "top-submissions"))
    return top_posts


def link_domain_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count link posts per domain, excluding blocked domains, to preview scraping coverage."""
    tables = Tables(spark, data_dir)
    counts = materialize(
        url_lists.domain_counts(
            url_lists.filter_link_posts(tables.submissions),
            _read_blocked_domains(tables),
        )
    )
    sink_csv(
        counts.orderBy(desc("n_links"), "domain"),
        resolve_output_folder(spark, output, "domain-counts"),
    )
    return counts


def url_frontier(
    spark: SparkSession,
    data_dir: str,
    url_file: str | None = None,
    blocked_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Filter the URL list to crawlable URLs. The URL list and blocklist can each be overridden with a text file."""
    tables = Tables(spark, data_dir)
    input_urls = (
        scan_line_list(spark, url_file, "url")
        if url_file
        else _read_scrape_urls(tables)
    )
    blocked_domains = (
        scan_line_list(spark, blocked_file, "domain")
        if blocked_file
        else _read_blocked_domains(tables)
    )
    crawlable_urls = materialize(
        url_lists.filter_crawlable_urls(input_urls, blocked_domains)
    )
    sink_line_list(
        crawlable_urls.orderBy("line_no"),
        "url",
        resolve_output_folder(spark, output, "frontier"),
    )
    return crawlable_urls


def scrape_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the queue of crawlable post URLs that have no stored article, most-commented first."""
    tables = Tables(spark, data_dir)
    queue = url_lists.build_scrape_queue(
        tables.submissions, _read_blocked_domains(tables), tables.articles
    )
    sink_line_list(
        queue, "request_url", resolve_output_folder(spark, output, "scrape-queue")
    )
    return queue


def unseen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input URLs with no stored article, deduplicated to the first occurrence of each ``url_trimmed``."""
    tables = Tables(spark, data_dir)
    entries = url_lists.with_request_keys(_read_scrape_urls(tables)).select(
        "url_trimmed", "url", "line_no"
    )
    unique_urls = dedup_keep_first(
        entries, "url_trimmed", ["line_no"], count_as="n_entries"
    )
    return url_lists.filter_unseen_urls(
        unique_urls.filter(col("url_trimmed") != ""), tables.articles
    )


def url_key_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all normalized forms of each input URL to show where post and article join keys differ."""
    url_col = col("url")
    return _read_scrape_urls(Tables(spark, data_dir)).select(
        "line_no",
        urls.normalize_submission_url(url_col).alias("submission_url"),
        urls.normalize_article_url(url_col).alias("article_url"),
        urls.url_hash(urls.normalize_submission_url(url_col)).alias("url_hash"),
        urls.url_domain(url_col).alias("domain"),
        urls.minimal_url(url_col).alias("minimal_url"),
        urls.ensure_scheme(url_col).alias("request_url"),
        urls.strip_query(url_col).alias("without_query"),
    )


def attach_pages(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fetch every input URL with a timeout, save the pages, and record the page or failure for each entry."""
    tables = Tables(spark, data_dir)
    requests = url_lists.with_request_keys(_read_scrape_urls(tables)).select(
        "line_no", "url"
    )
    return scraping.fetch_pages(
        requests,
        fetcher or _build_recorded_fetcher(tables),
        resolve_output_folder(spark, output, "pages"),
    )


def download_health_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures and timeouts per domain to identify blocklist candidates that slow down scraping."""
    tables = Tables(spark, data_dir)
    return url_lists.download_stats_by_domain(
        tables.read("fetched_pages"), _read_blocked_domains(tables)
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, main text and publish date of every downloaded page."""
    pages = Tables(spark, data_dir).read("fetched_pages").filter("html is not null")
    return extraction.extract_articles(repartition_if_small(pages, heavy=True)).select(
        "fetch_id", *_CONTENT_COLUMNS
    )


def summarize_articles(
    spark: SparkSession, data_dir: str, n: int = extraction.SUMMARY_SENTENCES
) -> DataFrame:
    """Build an extractive summary of each article from its top ``n`` sentences."""
    tables = Tables(spark, data_dir)
    summaries = extraction.summarize_articles(
        repartition_if_small(tables.articles, heavy=True), n, tables.stop_words()
    )
    return summaries.select("id", "n_sentences", "n_chosen", "summary")


def ingest_articles(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    start: int = 0,
    fetcher: Fetcher | None = None,
    url_file: str | None = None,
) -> DataFrame:
    """Ingest articles from the URL list or a text file of URLs, and return the inserted rows."""
    tables = Tables(spark, data_dir)
    table = tables.stored(ARTICLE, resolve_output_folder(spark, store, "store"))
    input_urls = (
        scan_line_list(spark, url_file, "url")
        if url_file
        else _read_scrape_urls(tables)
    )
    inserted = scraping.ingest_articles(
        input_urls,
        table,
        fetcher or _build_recorded_fetcher(tables),
        start,
        tables.stop_words(),
    )
    key_columns = ("url_trimmed", "line_no", "url", "url_hash", "domain")
    return inserted.select(
        *key_columns,
        "html",
        "article_title",
        "article_text",
        "article_summary",
        "date_published",
    )


def scrape_posted_links(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    fetcher: Fetcher | None = None,
    urls_per_part: int = scraping.URLS_PER_PART,
) -> DataFrame:
    """Scrape the links of all stored posts in resumable batches, and report the outcome for each link."""
    tables = Tables(spark, data_dir)
    table = tables.stored(ARTICLE, resolve_output_folder(spark, store, "store"))
    fetcher = fetcher or _build_recorded_fetcher(tables)
    posts = tables.submissions
    blocked_domains = _read_blocked_domains(tables)
    return scraping.scrape_posted_links(
        posts, blocked_domains, table, fetcher, urls_per_part=urls_per_part
    )


def comment_cited_urls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract URLs from comments, add ``flagged`` and ``has_article``, and export those that still need scraping."""
    tables = Tables(spark, data_dir)
    cited_urls = url_lists.extract_cited_urls(tables.comments)
    cited_urls = with_membership_flag(
        cited_urls, tables.lookup_list("flagged_domains", "domain"), "domain", "flagged"
    )
    cited_urls = materialize(
        with_membership_flag(cited_urls, tables.articles, "url_trimmed", "has_article")
    )
    sink_line_list(
        cited_urls.filter("not has_article"),
        "url_trimmed",
        resolve_output_folder(spark, output, "cited-urls"),
    )
    return cited_urls


def backfill_articles(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    fetcher: Fetcher | None = None,
    output: str | None = None,
    saved_csv: str | None = None,
) -> DataFrame:
    """Backfill missing articles from ``saved_pages`` or a CSV file, and report the outcome for each URL."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "backfill")
    table = tables.stored(ARTICLE, store or f"{output}/store")
    fetcher = fetcher or _build_recorded_fetcher(tables)
    outcomes = scraping.backfill_articles(
        saved_csv or tables.read("saved_pages"), table, fetcher, tables.stop_words()
    )
    write_report(spark, output, **dict(outcomes.groupBy("outcome").count().collect()))
    return outcomes


def retry_timed_out_articles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge successful downloads into timed-out articles, then return the MD5 hash of every article's HTML."""
    tables = Tables(spark, data_dir)
    table = tables.stored(ARTICLE, resolve_output_folder(spark, store, "store"))
    updated = scraping.retry_timed_out(table, tables.read("fetched_pages"))
    page_hashes = table.read().select("id", "url_hash", md5("html").alias("html_md5"))
    return page_hashes.join(updated, "id", "left").select(
        "id", "url_hash", "fetch_id", "html_md5"
    )


def spot_check_articles(
    spark: SparkSession, data_dir: str, n: int = 100, pool: int = 50_000
) -> DataFrame:
    """Return a deterministic sample of input URLs with their stored articles for manual review."""
    tables = Tables(spark, data_dir)
    return url_lists.spot_check_articles(
        _read_scrape_urls(tables), tables.articles, n, pool
    )


def _read_scrape_urls(tables: Tables) -> DataFrame:
    return tables.work_list("scrape_urls", "url")


def _read_blocked_domains(tables: Tables) -> DataFrame:
    return tables.lookup_list("blocked_domains", "domain")


def _build_recorded_fetcher(tables: Tables) -> Fetcher:
    return RecordedFetcher(tables.read("fetched_pages"))
