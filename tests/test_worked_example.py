"""End-to-end tests on a small synthetic forum dataset with hand-computed expected results and exports."""

import json
import math
from datetime import date

import pytest

from tests.support import (
    JUNE_2021,
    make_article,
    make_comment,
    comment_line,
    number_lines,
    make_post,
    post_line,
    read_csv,
    read_lines,
    rows,
    write_data_dir,
)
from threadscope.plans import (
    discussion,
    dumps,
    flagged,
    imports,
    links,
    scraping,
    topics,
)

SECONDS_PER_DAY = 86_400
BAD = "bad.example/1"
GOOD = "good.example/2"
UNPOSTED = "good.example/3"


@pytest.fixture(scope="module")
def forum(tmp_path_factory):
    def make_link_extract(
        row_no: int, file: str, subreddit: str, url: str, score: str
    ) -> dict:
        return dict(
            source_file=file,
            row_no=row_no,
            id=f"e{row_no}",
            subreddit=subreddit,
            url=url,
            score=score,
        )

    awards = [
        {"id": "gold", "coin_price": 500, "count": 2},
        {"id": "hug"},
        {"name": "no id"},
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("forum"),
        articles=[
            make_article(1, BAD, "covid covid news"),
            make_article(2, GOOD, "weather"),
            make_article(3, UNPOSTED, "covid jabs"),
        ],
        submissions=[
            make_post("p1", BAD, score=7, all_awardings=json.dumps(awards)),
            make_post("p2", GOOD, score=1, all_awardings=json.dumps(awards[:1])),
            make_post("p3", "bad.example/9", score=3, author="[deleted]"),
        ],
        thread_comments=[
            make_comment(
                "c1",
                "p1",
                score=4,
                body=f"See https://{BAD}. Or (http://www.{BAD}/), not https://nohost",
            ),
            make_comment("c2", "p1", score=-1, body="[removed]", author="[deleted]"),
            make_comment(
                "c3", "gone", body=f'"https://{BAD}" and https://new.example/x?!'
            ),
        ],
        submission_dump=number_lines(
            {
                "RS_2021-06.zst": [
                    post_line("p4", UNPOSTED),
                    post_line("p5", BAD, subreddit="copy"),
                    "{cut off",
                ],
                "RS_2021-07.zst": [
                    post_line(
                        "p4",
                        "other.example/4",
                        created_utc=JUNE_2021 + 27 * SECONDS_PER_DAY,
                    ),
                    " ",
                ],
            }
        ),
        comment_dump=number_lines(
            {
                "RC_2021-05.zst": [comment_line("c4", "p1")],
                "RC_2021-06.zst": [
                    comment_line("c1", "p1"),
                    comment_line("c4", "p1", permalink="/r/a/comments/p2/"),
                ],
                "RC_odd.zst": ['{"id": 1}', '{"id": "x", "tags": []}', '{"id": 2.5}'],
            }
        ),
        link_extracts=[
            make_link_extract(1, "links.csv", "news", BAD, "6"),
            make_link_extract(2, "links.csv", "news", GOOD, "2.0"),
            make_link_extract(3, "links.csv", "calm", GOOD, "5"),
            make_link_extract(4, "misinfo.csv", "news", BAD, "6"),
        ],
        fetched_pages=[
            {
                "fetch_id": 1,
                "url": f"https://{BAD}",
                "elapsed_ms": 10_001,
                "html": "late",
            },
            {
                "fetch_id": 2,
                "url": f"https://{BAD}",
                "elapsed_ms": 10_000,
                "html": "page",
            },
            {"fetch_id": 3, "url": "https://bad.example/9"},
        ],
        work_lists=number_lines({"thread_ids": ["p1"]}),
        lookup_lists=number_lines(
            {"flagged_domains": ["bad.example"] * 2, "watched_subreddits": ["news"]}
        ),
    )


def read_csv_columns(path, *columns: str) -> list[str]:
    return [" ".join(record[name] for name in columns) for record in read_csv(path)]


EXPECTED_RESULTS = {
    discussion.award_totals: [
        ("submission", "news", "gold", 2, 4, 2_000),
        ("submission", "news", "hug", 1, 1, 0),
    ],
    dumps.reposts_of_stored_links: [("p5", "copy", BAD, "p1", "news")],
    dumps.misfiled_dump_records: [
        ("comment", "RC_2021-05.zst", date(2021, 5, 1), 0, 0, 1, 0, 0),
        ("comment", "RC_2021-06.zst", date(2021, 6, 1), 0, 2, 0, 0, 0),
        ("submission", "RS_2021-06.zst", date(2021, 6, 1), 0, 2, 0, 0, 0),
        ("submission", "RS_2021-07.zst", date(2021, 7, 1), 1, 0, 0, 0, 3),
    ],
    flagged.flagged_link_sharers: [("ann", 2, 1, 1, 1, 7)],
    flagged.flagged_link_discussion: [
        ("news", False, 1, 0, 0, 0, None),
        ("news", True, 2, 2, 1, 1, 1.5),
    ],
    scraping.download_health_by_domain: [("bad.example", 2, 3, 1, 1, 0.5, False)],
}


@pytest.mark.parametrize("plan", EXPECTED_RESULTS)
def test_plan_returns_expected_rows(spark, forum, plan):
    assert rows(plan(spark, forum)) == EXPECTED_RESULTS[plan]


def test_key_profile_counts_each_json_type(spark, forum):
    profile_df = (
        dumps.dump_key_profile(spark, forum)
        .filter("dump_file = 'RC_odd.zst'")
        .drop("kind", "dump_file")
    )
    assert rows(profile_df) == [
        ("id", "number", 2),
        ("id", "string", 1),
        ("tags", "array", 1),
    ]


def test_resumed_import_does_not_deduplicate_against_skipped_files(spark, forum):
    assert rows(
        imports.resume_dump_import(
            spark, forum, None, "RS_2021-07.zst", "RC_2021-06.zst"
        )
    ) == [
        ("comment", "RC_2021-06.zst", 2, 1, 1, 0),
        ("comment", "RC_odd.zst", 3, 0, 0, 3),
        ("submission", "RS_2021-07.zst", 1, 1, 0, 0),
    ]


def test_topic_update_exports_only_new_records(spark, forum, tmp_path):
    threads_df = imports.topic_update_after_import(spark, forum, output=str(tmp_path))
    assert rows(threads_df) == [("p1", 1, False, 2, 1), ("p4", 3, True, 0, 0)]
    assert read_csv_columns(tmp_path / "submissions", "id") == [
        "p4"
    ] and read_csv_columns(tmp_path / "comments", "id") == ["c4"]


def test_topic_search_counts_comments_from_export(spark, forum, tmp_path):
    threads_df = topics.topic_search_export(spark, forum, output=str(tmp_path))
    assert rows(threads_df, "submission_id", "n_comments") == [
        ("p1", 2)
    ] and read_csv_columns(tmp_path / "articles", "id") == ["1"]
    assert not any("thread_comments" in path for path in threads_df.inputFiles())


def test_link_audit_exports_comments_with_mismatched_or_missing_link_id(
    spark, forum, tmp_path
):
    assert rows(dumps.audit_comment_link_ids(spark, forum, str(tmp_path / "out"))) == [
        ("RC_2021-05.zst", "match", 1, 1),
        ("RC_2021-06.zst", "match", 1, 1),
        ("RC_2021-06.zst", "mismatch", 1, 1),
        ("RC_odd.zst", "no_link_id", 3, 0),
    ]
    assert read_csv_columns(
        tmp_path / "out/status=mismatch", "link_id", "permalink"
    ) == ["t3_p1 /r/a/comments/p2/"]
    assert sorted(read_csv_columns(tmp_path / "out/status=no_link_id", "line_no")) == [
        "1",
        "2",
        "3",
    ]


def test_export_article_comments(spark, forum, tmp_path):
    links.export_article_comments(spark, forum, str(tmp_path))
    assert sorted(
        read_csv_columns(
            tmp_path / "comments", "submission_id", "article_id", "comment_id"
        )
    ) == ["p1 1 c1", "p1 1 c2"]
    assert (
        read_csv_columns(tmp_path / "submissions", "url")
        == read_csv_columns(tmp_path / "articles", "url_trimmed")
        == [BAD]
    )


@pytest.mark.parametrize(
    "plan", [flagged.top_flagged_subreddits, flagged.links_in_watched_subreddits]
)
def test_exports_links_for_selected_subreddits(spark, forum, tmp_path, plan):
    plan(spark, forum, output=str(tmp_path / "out"))
    assert sorted(read_csv_columns(tmp_path / "out", "id", "url", "score")) == [
        f"e1 {BAD} 6",
        f"e2 {GOOD} 2.0",
    ]


def test_flagged_ratio_and_candidate_domain_exports_are_sorted(spark, forum, tmp_path):
    flagged.subreddit_flagged_ratio(spark, forum, str(tmp_path / "ratios"))
    assert read_csv_columns(tmp_path / "ratios", "subreddit", "misinfo_ratio") == [
        "news 0.75",
        "calm 0.0",
    ]
    flagged.candidate_domains(spark, forum, output=str(tmp_path / "candidates"))
    assert read_lines(tmp_path / "candidates") == ["bad.example", "good.example"]


def test_cited_urls_without_an_article_are_listed_for_scraping(spark, forum, tmp_path):
    cited_df = scraping.comment_cited_urls(spark, forum, str(tmp_path / "out"))
    assert rows(cited_df) == [
        (BAD, "bad.example", 2, 2, True, True),
        ("new.example/x", "new.example", 1, 1, False, False),
    ]
    assert read_lines(tmp_path / "out") == ["new.example/x"]
