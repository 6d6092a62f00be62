"""All sites and pages in this module are synthetic, and no test accesses the network."""

import re
from itertools import count
from pathlib import Path
from urllib.error import URLError

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    make_article,
    column,
    create_df,
    md5,
    make_post,
    read_csv,
    read_lines,
    rows,
    write_csv,
)
from threadscope import schemas
from threadscope.functions.pages import parse_page
from threadscope.jobs import scraping
from threadscope.operators.search import search_any
from threadscope.plans import scraping as plans
from threadscope.sources.fetchers import HttpFetcher, to_ascii_url, http_get
from threadscope.sources.loads import LoadLog
from threadscope.sources.reports import read_report
from threadscope.sources.store import ARTICLE, StoredTable, sink_core_table
from threadscope.sources.tables import Tables


class CountingFetcher:
    """Fake fetcher that records requests and returns a page containing each URL, except for www.down URLs."""

    def __init__(self, stop_at_call=None):
        self.asked = []
        self.calls = count(1)
        self.stop_at_call = stop_at_call

    def __call__(self, urls_df, time_limit):
        if next(self.calls) == self.stop_at_call:
            raise InterruptedError
        self.asked += column(urls_df, "url")
        urls_df = urls_df.filter("url not like '%www.down%'")
        return urls_df.selectExpr(
            "url", "false as timed_out", "concat('<p>Comets at ', url) as html"
        )


def create_urls_df(spark, *urls):
    return create_df(spark, enumerate(urls, 1), "line_no bigint, url string")


def test_failed_download_does_not_abort_batch(spark, tmp_path):
    def fake_get(url, time_limit):
        failures = {
            "slow": TimeoutError(),
            "silent": URLError(TimeoutError()),
            "broken": ValueError(),
        }
        if url in failures:
            raise failures[url]
        return f"page within {time_limit}"

    urls_df = create_urls_df(spark, "fine", "slow", "silent", "broken", "fine")
    pages_df = scraping.fetch_pages(
        urls_df, HttpFetcher(tasks=2, get=fake_get), str(tmp_path)
    )
    ok_result = ("ok", "page within 10")
    timeout_result = ("timeout", schemas.TIMEOUT_HTML)
    assert [row[2:] for row in rows(pages_df)] == [
        ok_result,
        timeout_result,
        timeout_result,
        ("error", None),
        ok_result,
    ]


def test_http_get_decodes_response_and_enforces_timeout(tmp_path):
    (tmp_path / "page.html").write_bytes("é".encode() + b"\xff")
    assert http_get((tmp_path / "page.html").as_uri(), None) == "é�"
    with pytest.raises(TimeoutError):
        http_get((tmp_path / "page.html").as_uri(), 1e-9)


def test_url_is_encoded_as_ascii():
    assert (
        to_ascii_url("https://münchen.example/é %20?q=a&b#c")
        == "https://xn--mnchen-3ya.example/%C3%A9%20%20?q=a&b#c"
    )


def test_ingestion_downloads_and_inserts_each_url_once(spark, tmp_path, monkeypatch):
    table = sink_core_table(
        create_df(spark, [make_article(41, "a.example/old")], schemas.ARTICLE),
        str(tmp_path),
        ARTICLE,
    )
    urls_df = create_urls_df(
        spark,
        "a.example/skipped",
        "www.a.example/old/",
        "a.example/new",
        "a.example/new",
    )
    fetcher = CountingFetcher()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(StoredTable, "insert")
        scraping.ingest_articles(urls_df, table, fetcher, start=1)
    [inserted_row] = scraping.ingest_articles(
        urls_df, table, fetcher, start=1
    ).collect()
    assert scraping.ingest_articles(urls_df, table, fetcher, start=1).isEmpty()

    assert fetcher.asked == ["https://a.example/new"]
    assert (inserted_row.id, inserted_row.line_no) == (
        42,
        3,
    ) and inserted_row.date_entered is not None
    assert column(search_any(table.read(), "article_text", ["comet"]), "id") == [42]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_ingest_articles_matches_sequential_reference(request, spark, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    attempts = rows(
        tables.read("fetched_pages"), "fetch_id", "url", "elapsed_ms", "html"
    )
    responses = {
        url: schemas.TIMEOUT_HTML if (elapsed_ms or 0) > 10_000 else page
        for _, url, elapsed_ms, page in reversed(attempts)
    }
    stored_urls = set(column(tables.articles, "url_trimmed"))
    expected = []
    for line_no, entry in rows(tables.work_list("scrape_urls", "url")):
        url = entry if entry.startswith("http") else f"https://{entry}"
        url_trimmed = (
            re.sub(r"^(http://)?(https://)?(www\.)?", "", url)
            .replace("/./", "/")
            .strip("/: ")
        )
        host_match = re.match(
            r"(?:https?://)?(?:www\.)?((?:[\w-]+\.)+\w+)", url_trimmed
        )
        if (
            host_match
            and url_trimmed not in stored_urls
            and responses.get(url) is not None
        ):
            stored_urls.add(url_trimmed)
            page = responses[url].replace("\0", "�")
            expected.append(
                (
                    url_trimmed,
                    line_no,
                    url,
                    md5(url_trimmed),
                    host_match[1],
                    page,
                    *parse_page(page),
                )
            )
    assert rows(
        plans.ingest_articles(spark, tables.folder).drop("article_summary")
    ) == sorted(expected)


def test_resumed_download_skips_completed_batches(spark, tmp_path):
    urls_df = create_urls_df(spark, *(f"a.example/{n}" for n in range(30)))
    fetcher = CountingFetcher(stop_at_call=3)
    with pytest.raises(InterruptedError):
        scraping.fetch_pages(urls_df, fetcher, str(tmp_path), urls_per_part=10)
    assert 0 < len(fetcher.asked) < 30
    assert (
        column(scraping.fetch_pages(urls_df, fetcher, str(tmp_path)), "status")
        == ["ok"] * 30
    )
    assert sorted(fetcher.asked) == column(urls_df, "url")


def test_interrupted_scrape_resumes_and_reports_every_link_outcome(
    spark, tmp_path, caplog
):
    urls = [
        "www.down.example/story",
        "down.example/story",
        "down.example/./story",
        "nowhere",
        "b.example/story",
    ]
    posts_df = create_df(
        spark,
        [make_post(str(n), url, num_comments=9 - n) for n, url in enumerate(urls)],
        schemas.SUBMISSION,
    )
    table = StoredTable(spark, str(tmp_path), ARTICLE)
    fetcher = CountingFetcher(stop_at_call=2)
    args = (posts_df, create_df(spark, [], "domain string"), table, fetcher)
    with caplog.at_level("INFO", "threadscope"), pytest.raises(InterruptedError):
        scraping.scrape_posted_links(*args, urls_per_part=2)
    assert "2 of 5 queued links" in caplog.text and table.read().count() == 1
    assert rows(
        scraping.scrape_posted_links(*args), "position", "outcome", "article_text"
    ) == [
        (1, "error", None),
        (2, "stored", f"Comets at https://{urls[1]}"),
        (3, "known", None),
        (4, "no_domain", None),
        (5, "stored", f"Comets at https://{urls[4]}"),
    ]
    assert len(fetcher.asked) == 3 and column(table.read(), "id") == [1, 2]


def scrape(table, fetcher, urls, urls_per_part):
    """Scrape one post per URL, queued in the given order, and return the outcomes. All posts share the same id."""
    posts = [
        make_post("p", "", num_comments=-n) | {"url": url} for n, url in enumerate(urls)
    ]
    posts = create_df(table.spark, posts, schemas.SUBMISSION)
    blocklist_df = create_df(table.spark, [], "domain string")
    outcomes_df = scraping.scrape_posted_links(
        posts, blocklist_df, table, fetcher, urls_per_part=urls_per_part
    )
    return [outcome for _, outcome in rows(outcomes_df, "position", "outcome")]


def test_scrape_batches_do_not_scan_full_table_or_other_batch_outputs(
    spark, tmp_path, monkeypatch
):
    table = sink_core_table(
        create_df(spark, [make_article(41)], schemas.ARTICLE), str(tmp_path), ARTICLE
    )
    sources_per_write = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        sources_per_write.append(
            {
                str(Path(file.split("/load=")[-1]).parts[0])
                for file in writer._df.inputFiles()
            }
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert (
        scrape(table, CountingFetcher(), [f"a.example/story{n}" for n in range(4)], 1)
        == ["stored"] * 4
    )
    subdirs = {"rows": "", "pages": "downloads", "outcomes": "scrapes/posted-links"}
    read_counts = {}
    for part, subdir in subdirs.items():
        loads = LoadLog(spark, f"{table.log.root}/{subdir}").holding(part)
        read_counts[part] = [
            sum(load in sources for sources in sources_per_write) for load in loads
        ]
    assert (
        max(read_counts["rows"]) <= 3
        and len(set(read_counts["pages"])) == 1
        and not any(read_counts["outcomes"])
    )


def test_scrape_handles_dirty_rows_and_deduplicates_across_batches(
    spark, tmp_path, join_strategy
):
    base_rows = [
        make_article(7, "a.example/other", url_hash=md5("a.example/clash")),
        make_article(7, "a.example/other", url_hash=md5("a.example/clash")),
        make_article(8) | {"url_trimmed": None, "url_hash": None, "html": None},
    ]
    nullable_schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schemas.ARTICLE
    )
    create_df(spark, base_rows, nullable_schema).write.parquet(str(tmp_path / "base"))
    table = StoredTable(spark, str(tmp_path), ARTICLE, str(tmp_path / "base"))
    fetcher = CountingFetcher()
    batches = [
        {
            "www.down.example/story": "error",
            "a.example/first": "stored",
            "": "no_domain",
        },
        {
            "down.example/story": "stored",
            "a.example/clash": "error",
            "www.down.example/never": "error",
        },
        {
            "a.example/./first": "known",
            "www.down.example/story": "known",
            "a.example/clash/": "error",
        },
        {
            "a.example/first": "known",
            "www.down.example/never": "error",
            "a.example/last-one": "stored",
        },
    ]
    urls = [url for batch in batches for url in batch]
    assert scrape(table, fetcher, [None, *urls], 3) == [
        outcome for batch in batches for outcome in batch.values()
    ]
    assert sorted(fetcher.asked) == sorted(
        {f"https://{url}" for url in urls if url and "/./" not in url}
    )
    expected_inserts = [
        (9, "a.example/first"),
        (10, "down.example/story"),
        (11, "a.example/last-one"),
    ]
    assert rows(table.read().filter("id > 8"), "id", "url_trimmed") == expected_inserts


def test_scrape_reuses_pages_and_articles_from_interrupted_runs_and_other_jobs(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path), ARTICLE)
    fetcher = CountingFetcher()
    urls = [f"a.example/story{n}" for n in range(6)]
    scraping.fetch_pages(
        create_urls_df(spark, f"https://{urls[5]}"),
        fetcher,
        f"{table.log.root}/downloads",
    )
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(scraping, "_link_outcomes")
        scrape(table, fetcher, urls, 2)
    stale_article = make_article(20, urls[3], url_hash="stale")
    sink_core_table(
        create_df(spark, [stale_article], schemas.ARTICLE), str(tmp_path), ARTICLE
    )

    def fetch_with_concurrent_write(urls_df, time_limit):
        sink_core_table(
            create_df(spark, [make_article(30, urls[4])], schemas.ARTICLE),
            str(tmp_path),
            ARTICLE,
        )
        return fetcher(urls_df, time_limit)

    assert scrape(table, fetch_with_concurrent_write, urls, 2) == ["stored"] * 3 + [
        "known"
    ] * 2 + ["stored"]
    assert fetcher.asked == [f"https://{urls[n]}" for n in (5, 0, 1, 2)]
    assert column(table.read(), "id") == [1, 2, 20, 30, 31, 32]


@pytest.mark.parametrize("urls_per_part", [scraping.URLS_PER_PART, 150])
def test_scrape_posted_links_matches_sequential_reference(
    spark, data_dir, urls_per_part
):
    attempts = rows(
        Tables(spark, data_dir).read("fetched_pages"),
        "fetch_id",
        "url",
        "elapsed_ms",
        "html",
    )
    responses = {
        url: schemas.TIMEOUT_HTML if (elapsed_ms or 0) > 10_000 else page
        for _, url, elapsed_ms, page in reversed(attempts)
    }
    stored_urls, expected = set(), []
    for position, post_id, url in rows(
        plans.scrape_queue(spark, data_dir), "position", "id", "request_url"
    ):
        url_trimmed = (
            re.sub(r"^(http://)?(https://)?(www\.)?", "", url)
            .replace("/./", "/")
            .strip("/: ")
        )
        page = responses.get(url)
        skip_reasons = {
            "known": url_trimmed in stored_urls,
            "no_domain": not re.match(r"[\w-]+\.\w", url_trimmed),
            "error": page is None,
        }
        if any(skip_reasons.values()):
            expected.append(
                (
                    post_id,
                    position,
                    url_trimmed,
                    max(skip_reasons, key=skip_reasons.get),
                    None,
                    None,
                )
            )
        else:
            stored_urls.add(url_trimmed)
            outcome = "timeout" if page == schemas.TIMEOUT_HTML else "stored"
            expected.append(
                (post_id, position, url_trimmed, outcome, *parse_page(page)[:2])
            )
    assert rows(
        plans.scrape_posted_links(spark, data_dir, urls_per_part=urls_per_part)
    ) == sorted(expected)


def test_csv_backfill_reuses_saved_pages_above_stub_size(spark, tmp_path):
    pages = {
        "a.example/stub": "<p>".ljust(200, "x"),
        "a.example/kept": "<p>".ljust(201, "x"),
        "a.example/big": "\n" * 300_000,
    }
    csv_path = write_csv(tmp_path / "saved.csv", [("url", "html"), *pages.items()])
    table = StoredTable(spark, str(tmp_path / "store"), ARTICLE)
    fetcher = CountingFetcher()
    assert rows(
        scraping.backfill_articles(csv_path, table, fetcher), "row_no", "html_source"
    ) == [
        (1, "fetched"),
        (2, "saved"),
        (3, "saved"),
    ]
    assert (
        column(scraping.backfill_articles(csv_path, table, fetcher), "outcome")
        == ["known"] * 3
    )
    assert fetcher.asked == ["https://a.example/stub"]
    assert rows(table.read(), "id", "article_summary") == [
        (1, "Comets at https://a.example/stub"),
        (2, "x" * 198),
        (3, ""),
    ]


def test_backfill_reports_outcome_counts(spark, awkward_dir, tmp_path):
    plans.backfill_articles(spark, awkward_dir, output=str(tmp_path))
    assert read_report(spark, str(tmp_path)) == {
        "known": 2,
        "no_domain": 2,
        "download_error": 1,
        "parse_error": 1,
        "inserted": 2,
    }


def test_retry_preserves_article_id_and_is_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    table = sink_core_table(tables.articles, str(tmp_path), ARTICLE)
    assert rows(scraping.retry_timed_out(table, tables.read("fetched_pages"))) == [
        (5, 9)
    ]
    assert rows(table.read().filter("id = 5"), "article_summary", "text_lexemes") == [
        ("covid�", " covid ")
    ]
    assert scraping.retry_timed_out(table, tables.read("fetched_pages")).isEmpty()
    assert table.read().count() == tables.articles.count()


def test_url_lists_are_written_in_order(spark, data_dir, tmp_path):
    queue_df = plans.scrape_queue(spark, data_dir, output=str(tmp_path / "queue"))
    assert read_lines(tmp_path / "queue") == [
        url for _, url in rows(queue_df, "position", "request_url")
    ]
    top_df = plans.top_commented_links(
        spark, data_dir, k=25, output=str(tmp_path / "top")
    )
    assert (
        read_csv(tmp_path / "top")
        == [{"url": url} for _, url in rows(top_df, "position", "url")]
        and top_df.count() == 25
    )
