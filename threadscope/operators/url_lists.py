"""URL filtering, prioritization and statistics for scraping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    md5,
    regexp_extract_all,
    rtrim,
    substring,
    transform,
)

from threadscope.functions.urls import (
    ensure_scheme,
    has_extension,
    normalize_article_url,
    url_domain,
)
from threadscope.operators.columns import (
    with_membership_flag,
    sum_columns,
    with_column_computed_once,
)
from threadscope.operators.joins import materialize_with_filter
from threadscope.operators.ranking import with_position
from threadscope.operators.sampling import DEFAULT_SEED
from threadscope.sources.fetchers import TIME_LIMIT_SECONDS, exceeds_time_limit
from threadscope.workspace import materialize

_SPOT_CHECK_HTML_CHARS = 500

# A URL in free text ends at whitespace, a double quote or a bracket.
_CITED_URL_PATTERN = r'https?://[^\s"()\[\]<>]*'


def filter_link_posts(submissions: DataFrame) -> DataFrame:
    """Return link posts, excluding text posts."""
    return submissions.filter(~col("is_self"))


def with_request_keys(urls: DataFrame) -> DataFrame:
    """Ensure ``url`` has a scheme, and add ``url_trimmed``, the normalized key its article would be stored under."""
    request_urls = urls.withColumn("url", ensure_scheme(col("url")))
    return request_urls.withColumn("url_trimmed", normalize_article_url(col("url")))


def drop_blocked_domains(urls: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Drop URLs whose domain exactly matches a blocklist ``domain``. Subdomains and URLs without a domain are kept."""
    with_domain = urls.withColumn("_domain", url_domain(col("url")))
    return with_domain.join(
        blocklist.select(col("domain").alias("_domain")), "_domain", "left_anti"
    ).drop("_domain")


def filter_url_extension(urls: DataFrame) -> DataFrame:
    """Drop URLs that appear to have a file extension."""
    return urls.filter(~has_extension(col("url")))


def filter_crawlable_urls(urls: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return candidate article URLs: those with no blocked domain and no file extension."""
    return drop_blocked_domains(filter_url_extension(urls), blocklist)


def filter_unseen_urls(
    urls: DataFrame, articles: DataFrame, on: str = "url_trimmed"
) -> DataFrame:
    """Anti-join URLs against stored articles on the given column. Empty and timed-out articles count as seen."""
    return urls.join(articles.select(on), on, "left_anti").select(urls.columns)


def domain_counts(urls: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return ``n_links`` for each domain that is not in the blocklist."""
    domains = with_column_computed_once(urls, "domain", url_domain(col("url"))).filter(
        "domain is not null"
    )
    counts = domains.groupBy("domain").agg(count("*").alias("n_links"))
    return counts.join(blocklist.select("domain"), "domain", "left_anti")


def extract_cited_urls(comments: DataFrame) -> DataFrame:
    """Return each ``url_trimmed`` cited in comments, with its ``domain`` and its comment and thread counts.

    Trailing punctuation is stripped, and URLs without a domain are dropped.
    """

    def normalize_citation(citation: Column) -> Column:
        return normalize_article_url(rtrim(citation, lit(".,;:!?")))

    citations = array_distinct(
        transform(
            regexp_extract_all("body", lit(_CITED_URL_PATTERN), 0), normalize_citation
        )
    )
    cited_urls = comments.filter(col("body").contains("://")).select(
        "link_id", explode(citations).alias("url_trimmed")
    )
    counts = count("*").alias("n_comments"), count_distinct("link_id").alias(
        "n_threads"
    )
    urls = cited_urls.groupBy("url_trimmed").agg(*counts)
    urls = with_column_computed_once(
        urls, "domain", url_domain(col("url_trimmed"))
    ).filter("domain is not null")
    return urls.select("url_trimmed", "domain", "n_comments", "n_threads")


def download_stats_by_domain(attempts: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Aggregate download outcomes per domain, including the share of URLs that never returned a page in time."""
    is_timed_out = exceeds_time_limit(TIME_LIMIT_SECONDS)
    has_html = coalesce(col("html") != "", lit(False))
    urls = attempts.groupBy("url").agg(
        count("*").alias("n_attempts"),
        count_if(is_timed_out).alias("n_timed_out"),
        count_if(~is_timed_out & ~has_html).alias("n_failed"),
    )
    urls = with_column_computed_once(urls, "domain", url_domain(col("url"))).filter(
        "domain is not null"
    )
    domains = urls.groupBy("domain").agg(
        count("*").alias("n_urls"),
        *sum_columns("n_attempts", "n_timed_out", "n_failed"),
        expr(
            "count_if(n_timed_out + n_failed = n_attempts) / count(*) as unreachable_share"
        ),
    )
    return with_membership_flag(domains, blocklist, "domain", "is_blocked")


def build_scrape_queue(
    submissions: DataFrame, blocklist: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return the links pending download, with a ``position`` ordered by descending comment count."""
    links = filter_crawlable_urls(
        filter_link_posts(submissions).select("id", "url", "num_comments"), blocklist
    )
    pending = filter_unseen_urls(
        with_request_keys(links.withColumn("domain", url_domain(col("url")))), articles
    )
    queue = pending.select(
        "id", col("url").alias("request_url"), "domain", "num_comments"
    )
    return with_position(queue, [desc("num_comments"), "id"])


def spot_check_articles(
    urls: DataFrame,
    articles: DataFrame,
    n: int = 100,
    pool_size: int = 50_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deterministically sample ``n`` of the first ``pool_size`` URLs, each with a preview of its stored HTML."""
    sample_key = md5(concat(lit(str(seed)), "url"))
    sample = materialize(
        with_request_keys(
            urls.orderBy("line_no")
            .limit(pool_size)
            .orderBy(sample_key, "line_no")
            .limit(n)
        )
    )
    # Look up the article ids first, so that the scan can skip the HTML of almost all other articles.
    matches = (
        articles.join(sample, "url_trimmed")
        .groupBy("line_no")
        .agg(F.min("id").alias("article_id"))
    )
    sample_with_ids, id_filter = materialize_with_filter(
        sample.join(matches, "line_no", "left"), "article_id", "id"
    )
    previews = articles.filter(id_filter).select(
        col("id").alias("article_id"),
        "article_title",
        "article_summary",
        substring("html", 1, _SPOT_CHECK_HTML_CHARS).alias("html_start"),
    )
    return sample_with_ids.join(previews, "article_id", "left").select(
        "line_no", "url_trimmed", *previews.columns
    )
