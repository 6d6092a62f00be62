"""End-to-end tests that chain CLI commands as a user would. All sites, pages and records are synthetic."""

from datetime import datetime

import pyarrow.parquet
import pytest

from tests.support import (
    create_arrow_table,
    comment_line,
    post_line,
    read_csv,
    read_lines,
    write_csv,
    write_dumps,
)
from threadscope.cli import main
from threadscope.schemas import FETCH_ATTEMPT


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_from_dumps_to_topic_export(run, tmp_path):
    urls = {
        "a": "https://a.example/comet-story",
        "b": "https://blocked.example/comet-story",
        "c": "https://a.example/other-story",
    }
    pages = ["<p>Comets hit a lab, leaking", "<p>Comets", "<p>Nothing"]
    attempts = [
        (i, url, datetime(2023, 1, 1), 5, page)
        for i, (url, page) in enumerate(zip(urls.values(), pages))
    ]
    pyarrow.parquet.write_table(
        create_arrow_table(attempts, FETCH_ATTEMPT), tmp_path / "crawl.parquet"
    )
    write_dumps(
        tmp_path / "posts",
        {"RS_2021-06.zst": [post_line(post_id, url) for post_id, url in urls.items()]},
    )
    write_dumps(
        tmp_path / "comments",
        {
            "RC_2021-06.zst": [
                comment_line(f"on_{post_id}", post_id) for post_id in urls
            ]
        },
    )
    (tmp_path / "blocked.txt").write_text("blocked.example\n")

    run("create-tables @store")
    run("import-dumps submissions @posts @store")
    run("watch-dumps comments @comments @store")
    run("queue @store @blocked.txt @queue")
    run("scrape @queue @store --crawl @crawl.parquet")
    run(
        "search @store @found --terms comet --phrases lab-leak 5g --start-date 2021-01-01 --end-date 2022-01-01"
    )
    run("subset @found @narrowed --tags lab-leak")
    run("split @found @by_tags --top 1")
    run("trend @found @trend")
    run(
        'run topic_communities @store --options {"topic":{"terms":["comet"]}} --result @focus'
    )

    assert read_lines(tmp_path / "queue") == [urls["a"], urls["c"]]
    assert [row["tags"] for row in read_csv(tmp_path / "narrowed/articles")] == [
        "lab-leak"
    ]
    assert [row["id"] for row in read_csv(tmp_path / "narrowed/comments")] == ["on_a"]
    assert read_csv(tmp_path / "by_tags/tag_rank=1") == read_csv(
        tmp_path / "found/articles"
    )
    assert [
        (row["day"], row["n_submissions"]) for row in read_csv(tmp_path / "trend")
    ] == [("2021-06-01", "1")]
    [community] = pyarrow.parquet.read_table(tmp_path / "focus").to_pylist()
    assert (
        community["subreddit"],
        community["n_links"],
        community["n_on_topic"],
        community["lift"],
    ) == ("news", 3, 1, 1.0)


def test_pipeline_from_csv_extracts_to_new_labels(run, tmp_path):
    header = ("subreddit", "url", "score")
    links = [
        ("fringe", "bad.example/1", 4),
        ("fringe", "new.example/2", 6),
        ("edge", "bad.example/3", 3),
        ("edge", "x.example", 7),
    ]
    write_csv(tmp_path / "extracts/links.csv", [header, *links])
    write_csv(tmp_path / "extracts/misinfo.csv", [header, links[0], links[2]])
    write_csv(tmp_path / "labels.csv", [("bad.example", "yes")])
    (tmp_path / "flagged.txt").write_text("bad.example")

    run("discover @extracts @flagged.txt @labels.csv @out")

    assert len(read_csv(tmp_path / "out/links")) == 4
    assert [
        (row["subreddit"], row["misinfo_ratio"])
        for row in read_csv(tmp_path / "out/ratios")
    ] == [
        ("fringe", "0.4"),
        ("edge", "0.3"),
    ]
    assert read_lines(tmp_path / "out/candidates") == ["new.example", "bad.example"]
    assert sorted(tuple(row.values()) for row in read_csv(tmp_path / "out/labels")) == [
        ("bad.example", "yes"),
        ("new.example", "unknown"),
    ]


def test_filter_urls_drops_blocked_domains_and_images(run, tmp_path):
    (tmp_path / "urls.txt").write_text(
        "b.example/second\nblocked.example/story\na.example/x.jpg\na.example/first\n"
    )
    (tmp_path / "blocked.txt").write_text("blocked.example\n")
    run("filter-urls @urls.txt @blocked.txt @kept")
    assert read_lines(tmp_path / "kept") == ["b.example/second", "a.example/first"]


def test_runs_plan_by_name(run, spark, awkward_dir, tmp_path):
    run(f"run link_domain_counts {awkward_dir} --output @counts --result @result")
    assert (
        len(read_csv(tmp_path / "counts"))
        == spark.read.parquet(str(tmp_path / "result")).count()
        == 2
    )


def test_missing_store_raises_and_is_not_created(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="no store"):
        run("search @stoer @found --terms comet")
    assert list(tmp_path.iterdir()) == []
