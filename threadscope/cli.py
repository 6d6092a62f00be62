"""Command-line interface: ``python -m threadscope COMMAND ...``."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from threadscope.jobs import scraping, upkeep
from threadscope.jobs.discovery import discover_flagged_domains
from threadscope.jobs.importing import (
    build_store,
    import_csv,
    import_dumps,
    get_import_progress,
)
from threadscope.jobs.thread_extract import extract_listed_threads
from threadscope.jobs.topic_search import (
    Topic,
    TopicResult,
    sink_by_top_tags,
    tag_subset,
    topic_search,
)
from threadscope.operators.activity import score_moving_average
from threadscope.operators.search import search_any
from threadscope.operators.url_lists import build_scrape_queue, filter_crawlable_urls
from threadscope.plans.catalog import discover_plans
from threadscope.session import build_session
from threadscope.sources.csv_files import sink_csv
from threadscope.sources.fetchers import Fetcher, HttpFetcher, RecordedFetcher
from threadscope.sources.store import (
    ARTICLE,
    COMMENT,
    SUBMISSION,
    StoredTable,
    TableSpec,
)
from threadscope.sources.text_files import scan_line_list, sink_line_list
from threadscope.streaming.imports import ingest_incremental

# If a command returns a DataFrame, its first rows are printed.
Command = Callable[[SparkSession, Namespace], DataFrame | None]
Argument = tuple[str, dict[str, Any]]

_parser = argparse.ArgumentParser(prog="threadscope")
_commands = _parser.add_subparsers(required=True, metavar="command")


def argument(name: str, description: str, **options: Any) -> Argument:
    return name, {"help": description, **options}


def command(name: str, *arguments: Argument) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand, using its docstring as the help text."""

    def register(function: Command) -> Command:
        parser = _commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        parser.set_defaults(command=function)
        for flag, options in arguments:
            parser.add_argument(flag, **options)
        return function

    return register


_DUMP_KINDS = {"submissions": SUBMISSION, "comments": COMMENT}

_KIND_ARG = argument("kind", "what the dumps hold", choices=list(_DUMP_KINDS))
_DUMPS_ARG = argument("dumps", "folder of compressed dumps")
_STORE_ARG = argument("store", "folder of the core tables")
_OUTPUT_ARG = argument("output", "new folder to write to")
_URLS_ARG = argument("urls", "text file with one URL per line")
_BLOCKED_ARG = argument(
    "blocked", "text file with one domain per line that is never scraped"
)
_EXTRACTS_ARG = argument(
    "extracts", "folder of CSV extracts of posts, each with a header"
)
_SEARCH_ARG = argument("search", "folder that the search command wrote")
_STRICT_ARG = argument(
    "--strict",
    "fail on an invalid record instead of keeping it aside",
    action="store_true",
)
_CRAWL_ARG = argument(
    "--crawl", "Parquet table of download attempts to use instead of the network"
)


@command("create-tables", _STORE_ARG)
def _create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create the submission, comment and article tables if they do not exist."""
    for spec in (SUBMISSION, COMMENT, ARTICLE):
        StoredTable(spark, args.store, spec)


@command(
    "import-dumps",
    _KIND_ARG,
    _DUMPS_ARG,
    _STORE_ARG,
    argument("--first-file", "name of the dump to start from"),
    _STRICT_ARG,
)
def _import_dumps(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a folder of compressed dumps, skipping files that are already fully imported."""
    table = StoredTable(spark, args.store, _DUMP_KINDS[args.kind])
    import_dumps(args.dumps, table, args.first_file, args.strict)
    return get_import_progress(table).orderBy("origin_file")


@command(
    "build-store",
    argument("posts", "folder of post dumps"),
    argument("comments", "folder of comment dumps"),
    _STORE_ARG,
)
def _build_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the post and comment tables from their dumps, one file at a time."""
    return build_store(spark, args.posts, args.comments, args.store)


@command(
    "watch-dumps",
    _KIND_ARG,
    _DUMPS_ARG,
    _STORE_ARG,
    argument("--every", "keep watching at an interval such as '10 minutes'"),
)
def _watch_dumps(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import compressed dumps as they are moved into a folder."""
    table = StoredTable(spark, args.store, _DUMP_KINDS[args.kind])
    ingest_incremental(args.dumps, table, every=args.every)
    return get_import_progress(table).orderBy("origin_file")


@command(
    "import-csv",
    _EXTRACTS_ARG,
    _STORE_ARG,
    argument("--exclude", "skip files whose name contains this"),
    _STRICT_ARG,
)
def _import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import posts from a folder of CSV extracts."""
    table = StoredTable(spark, args.store, SUBMISSION)
    import_csv(args.extracts, table, args.exclude, args.strict)
    return get_import_progress(table).orderBy("origin_file")


@command("queue", _STORE_ARG, _BLOCKED_ARG, _OUTPUT_ARG)
def _queue(spark: SparkSession, args: Namespace) -> None:
    """List the URLs pending download, ordered by comment count descending."""
    posts, articles = _read_store(spark, args.store, SUBMISSION, ARTICLE)
    queue = build_scrape_queue(
        posts, scan_line_list(spark, args.blocked, "domain"), articles
    )
    sink_line_list(queue, "request_url", args.output)


@command("filter-urls", _URLS_ARG, _BLOCKED_ARG, _OUTPUT_ARG)
def _filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Drop blocked domains and links to files from a URL list."""
    crawlable_urls = filter_crawlable_urls(
        scan_line_list(spark, args.urls, "url"),
        scan_line_list(spark, args.blocked, "domain"),
    )
    sink_line_list(crawlable_urls.orderBy("line_no"), "url", args.output)


@command(
    "scrape",
    _URLS_ARG,
    _STORE_ARG,
    argument("--start", "number of list entries to skip", type=int, default=0),
    _CRAWL_ARG,
)
def _scrape(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download the pages in a URL list and store them as articles."""
    urls = scan_line_list(spark, args.urls, "url")
    new_articles = scraping.ingest_articles(
        urls,
        StoredTable(spark, args.store, ARTICLE),
        _create_fetcher(spark, args),
        args.start,
    )
    return new_articles.select("id", "url", "article_title")


@command(
    "scrape-posts",
    _STORE_ARG,
    _BLOCKED_ARG,
    argument(
        "--name",
        "the scrape to continue; a new name starts a new one",
        default="posted-links",
    ),
    _CRAWL_ARG,
)
def _scrape_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download the links in all stored posts and store them as articles, checkpointing progress across restarts."""
    [posts] = _read_store(spark, args.store, SUBMISSION)
    blocked_domains = scan_line_list(spark, args.blocked, "domain")
    table = StoredTable(spark, args.store, ARTICLE)
    outcomes = scraping.scrape_posted_links(
        posts, blocked_domains, table, _create_fetcher(spark, args), args.name
    )
    return outcomes.groupBy("outcome").count()


@command(
    "backfill",
    argument("saved", "CSV file with the columns url and html"),
    _STORE_ARG,
    _CRAWL_ARG,
)
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing articles from a CSV file of saved pages."""
    outcomes = scraping.backfill_articles(
        args.saved,
        StoredTable(spark, args.store, ARTICLE),
        _create_fetcher(spark, args),
    )
    return outcomes.groupBy("outcome").count()


@command("retry", argument("crawl", "Parquet table of download attempts"), _STORE_ARG)
def _retry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update timed-out articles with their latest successful download."""
    return scraping.retry_timed_out(
        StoredTable(spark, args.store, ARTICLE), spark.read.parquet(args.crawl)
    )


@command("repair", argument("articles", "Parquet table of articles"), _OUTPUT_ARG)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of a legacy article table with recomputed URL keys."""
    upkeep.repair_articles(spark.read.parquet(args.articles), args.output)


@command(
    "find",
    _STORE_ARG,
    argument(
        "field",
        "the part of the articles to search",
        choices=["title", "text", "summary"],
    ),
    argument("terms", "an article must contain one of these", nargs="+"),
    argument("--output", "new folder for all hits as CSV"),
)
def _find(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find articles that match any of the given terms, using only the stored index."""
    [articles] = _read_store(spark, args.store, ARTICLE)
    hits = search_any(
        articles,
        f"article_{args.field}",
        args.terms,
        StoredTable(spark, args.store, ARTICLE).stop_words,
    )
    hits = hits.select("id", "url_hash", "url")
    if args.output:
        sink_csv(hits, args.output)
    return hits


@command(
    "search",
    _STORE_ARG,
    _OUTPUT_ARG,
    argument(
        "--terms", "an article must contain one of these", nargs="+", required=True
    ),
    argument(
        "--phrases",
        "articles are tagged with those of these that they contain",
        nargs="*",
        default=[],
    ),
    argument(
        "--start-date", "keep posts from midnight UTC of this day on, as YYYY-MM-DD"
    ),
    argument(
        "--end-date",
        "keep posts up to the midnight UTC that begins this day, as YYYY-MM-DD",
    ),
)
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the articles on a topic, the posts that shared them in a date range, and those threads' comments."""
    tables = _read_store(spark, args.store, ARTICLE, SUBMISSION, COMMENT)
    result = topic_search(
        *tables, Topic(args.terms, args.phrases, args.start_date, args.end_date)
    )
    return result.export(args.output).threads()


@command(
    "subset",
    _SEARCH_ARG,
    _OUTPUT_ARG,
    argument("--tags", "an article must carry one of these", nargs="+", required=True),
)
def _subset(spark: SparkSession, args: Namespace) -> None:
    """Filter exported search results to articles with any of the given tags."""
    tag_subset(TopicResult.read(spark, args.search), args.tags).export(args.output)


@command(
    "split",
    _SEARCH_ARG,
    _OUTPUT_ARG,
    argument("--top", "number of tag combinations to keep", type=int, default=8),
)
def _split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the articles from a search to one output per top tag combination."""
    top_tag_articles = sink_by_top_tags(
        TopicResult.read(spark, args.search).articles, args.output, args.top
    )
    return top_tag_articles.groupBy("tag_rank", "tags").count().orderBy("tag_rank")


@command("trend", _SEARCH_ARG, _OUTPUT_ARG)
def _trend(spark: SparkSession, args: Namespace) -> None:
    """Write the daily score of a search's posts, with its moving average, as CSV."""
    sink_csv(
        score_moving_average(TopicResult.read(spark, args.search).submissions).orderBy(
            "day"
        ),
        args.output,
    )


@command(
    "discover",
    _EXTRACTS_ARG,
    argument("flagged", "text file with one flagged domain per line"),
    argument("labels", "CSV file of domains and their labels, without a header"),
    _OUTPUT_ARG,
)
def _discover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find new domains to label in subreddits where flagged domains score highly."""
    flagged_domains = scan_line_list(spark, args.flagged, "domain")
    return discover_flagged_domains(
        spark, args.extracts, args.labels, flagged_domains, args.output
    ).filter("score is not null")


@command(
    "extract-threads",
    argument("files", "folder of files that each hold one JSON array of comments"),
    argument("threads", "text file with one post id per line"),
    argument("export", "folder of the CSV export to add to"),
)
def _extract_threads(spark: SparkSession, args: Namespace) -> None:
    """Extract the listed threads' comments from JSON array files and append them to a CSV export."""
    extract_listed_threads(
        args.files, scan_line_list(spark, args.threads, "thread"), args.export
    )


@command(
    "run",
    argument(
        "plan", "one of: %(choices)s", choices=sorted(discover_plans()), metavar="plan"
    ),
    argument("data", "folder with one Parquet table per input"),
    argument("--output", "new folder for the files that the plan writes"),
    argument("--store", "folder of the core tables, for plans that change them"),
    argument(
        "--options",
        "further arguments of the plan, as a JSON object",
        type=json.loads,
        default={},
    ),
    argument("--result", "new folder for the result as Parquet"),
)
def _run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named plan over a data folder, and show its result or write it as Parquet."""
    plan = discover_plans()[args.plan]
    plan_params = inspect.signature(plan).parameters
    options = {
        name: getattr(args, name) for name in ("output", "store") if name in plan_params
    } | args.options
    if "topic" in options:
        options["topic"] = Topic(**options["topic"])
    result = plan(spark, args.data, **options)
    if args.result is None:
        return result
    result.write.parquet(args.result)
    return None


def _read_store(
    spark: SparkSession, store_path: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the given tables. Raise if none exist, so that a mistyped path is not treated as an empty store."""
    if not any(StoredTable.exists(spark, store_path, spec) for spec in specs):
        raise FileNotFoundError(f"There is no store in {store_path}.")
    return [StoredTable(spark, store_path, spec).read() for spec in specs]


def _create_fetcher(spark: SparkSession, args: Namespace) -> Fetcher:
    return (
        RecordedFetcher(spark.read.parquet(args.crawl)) if args.crawl else HttpFetcher()
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("threadscope").setLevel(logging.INFO)
    summary = args.command(SparkSession.getActiveSession() or build_session(), args)
    if summary is not None:
        summary.show(truncate=60)
