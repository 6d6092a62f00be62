"""A small dataset of edge cases. All data, including the malformed lines, is synthetic."""

from datetime import datetime
from pathlib import Path

from tests.support import (
    JUNE_2021,
    make_article,
    make_comment,
    comment_line,
    number_lines,
    make_post,
    post_line,
    write_data_dir,
)
from threadscope.functions.text import ENGLISH_STOP_WORDS
from threadscope.schemas import SUBMISSION_RECORD, TIMEOUT_HTML

_LAST_MIDNIGHT_EPOCH = 1_672_444_800
_FILLER_TEXT = " Plain words fill the rest." * 50
_PAGE = f"<title>Saved</title><p>{_FILLER_TEXT}</p>"

_ARTICLES = [
    make_article(
        -5,
        "a.example/one",
        "COVID-19: the Lab-leaks and 5G.\nFlu like, state in play" + _FILLER_TEXT,
        date_published=datetime(2021, 5, 31, 23, 59, 59, 500_000),
        date_entered=datetime(2023, 1, 31, 23, 59),
    ),
    make_article(
        2,
        "a.example/two",
        "coronaviruses? bio weapons, lab the leak, state play; vaccine trial covid",
        date_published=datetime(1969, 12, 31, 23, 59, 59, 250_000),
    ),
    make_article(
        3,
        "bad.example/three",
        "covid19 corona virus bioweapons monkeypox İstanbul ΟΔΟΣ.Α café_5g",
        date_published=datetime(1899, 12, 31),
        article_title="Covid",
    ),
    make_article(
        4,
        "bad.example/four?x=1",
        "covid event 201 exaggerating flu" + "🙂" * 1_200,
        date_published=datetime(2099, 1, 1),
    ),
    make_article(
        5,
        "a.example/x/five",
        "",
        html=TIMEOUT_HTML,
        date_published=datetime(1900, 1, 1),
    ),
    make_article(
        2**40,
        "lonely.example/six",
        "microchips depopulation, prices in energy",
        html=TIMEOUT_HTML,
    ),
]

_AWARDS = '[{"id":"g","count":2,"coin_price":5},{"id":"g"},{"id":7},3,{"id":"s","count":"4","coin_price":1.5}]'

_POSTS = [
    make_post(
        "10e001", "a.example/one", score=3, num_comments=7, all_awardings=_AWARDS
    ),
    make_post(
        "p2",
        "a.example/two",
        score=7,
        num_comments=7,
        created_utc=_LAST_MIDNIGHT_EPOCH + 1,
        all_awardings="[{broken",
    ),
    make_post(
        "p3",
        "bad.example/three",
        score=5,
        subreddit="fringe",
        created_utc=_LAST_MIDNIGHT_EPOCH,
        all_awardings='{"id":"g"}',
    ),
    make_post(
        "p4", "bad.example/four?x=1", score=-5, num_comments=-1, subreddit="fringe"
    ),
    make_post("p5", "a.example/x/./five:", score=2**31 - 1, subreddit="Ünï"),
    make_post(
        "p6", "bad.example/four?y=2", score=2**31 - 1, subreddit="Ünï", created_utc=-1
    ),
    make_post("p7", "/r/news/comments/p7", is_self=True),
    make_post("p8", "HTTP://UP.example:80/" + "long/" * 40, domain=""),
    make_post("p9", "blocked.example/nine/page", subreddit=""),
    make_post("", "", domain="new.example", subreddit="fringe"),
]

_PARENT_IDS = {
    "top": "t3_10e001",
    "kid": "t1_top",
    "grandkid": "t1_kid",
    "lost": "t1_absent",
    "under_lost": "t1_lost",
    "none": None,
    "under_none": "t1_none",
    "odd": "top",
    "self": "t1_self",
    "under_self": "t1_self",
    "ring1": "t1_ring2",
    "ring2": "t1_ring3",
    "ring3": "t1_ring1",
    "tail": "t1_ring1",
    "tail2": "t1_tail",
}
_DELAYS = (-1, 0, 0, 1_800, 3_600, 3_601, 5_402, 86_400 * 700)

_COMMENTS = [
    make_comment(
        comment_id,
        ("10e001", "10e001", "p3", "orphan")[index % 4],
        parent_id=parent_id,
        created_utc=JUNE_2021 + _DELAYS[index % len(_DELAYS)],
        score=index - 4,
        author=("ann", "bob", "[deleted]", "", "Ann")[index % 5],
        subreddit=("news", "fringe", "Ünï")[index % 3],
        body=('lab, "leak"\r\n5g', "", " \\N ", "micro\nchip microchip\t")[index % 4],
        all_awardings=_AWARDS if index < 2 else None,
    )
    for index, (comment_id, parent_id) in enumerate(_PARENT_IDS.items())
] + [
    make_comment("alone", "p4", subreddit="island", author="zoe"),
    make_comment("gone", "p4", subreddit="void", author="[deleted]"),
]

_INVALID_LINES = [
    "",
    " \t",
    "null",
    "[]",
    '"moved"',
    "{bad",
    '{"id":"x"} trailing',
    '{"id":"x"}{"id":"y"}',
    "1,2",
    "{}",
]

_POST_DUMPS = {
    "RS_2020-13.zst": [post_line("early", "u/early"), post_line("a", "u/0")],
    "RS_2023-02.zst": [
        post_line("a", "u/1"),
        post_line("b", "http://https://www.u/1//", subreddit="other"),
        post_line(
            "b",
            "u/2",
            score="12.0",
            created_utc="1622505600",
            upvote_ratio="0.5",
            media={"b": 1, "a": [2]},
        ),
        post_line("c", "u/2"),
        "  "
        + post_line(
            "c",
            "u/3",
            title="a\0b",
            author_created_utc=0,
            gildings={},
            pinned=None,
            gilded="",
        )
        + "\t",
        *_INVALID_LINES,
        post_line("p2", "u/4"),
        post_line(
            "10e5", "https://lonely.example/six/", title="true", author_created_utc="0"
        ),
        post_line("d", "https://a.example/one"),
    ],
    "RS_late.zst": [
        post_line("e", "https://"),
        post_line("f", None, score="n/a"),
        post_line("g", score=2**31),
        post_line("h", author=5),
        post_line("i", title=...),
        post_line("j", title=7),
        post_line("k", pinned="true"),
        post_line("l", created_utc=0),
        post_line("m", score=1.5),
        post_line("n", "u/4", created_utc=1622505600.0),
    ],
    "RS_void.zst": [""],
}

_COMMENT_DUMPS = {
    "RC_2021-01.zst": [comment_line("n1", "10e001"), comment_line("top", "10e001")],
    "RC_2023-06.zst": [
        comment_line("n1", "10e001", score=9),
        comment_line("n2", "p2", subreddit_id="T5_n"),
        comment_line(
            "n2", "p2", body="[deleted]", permalink="/r/nocomments/comments/p2/t/n2/"
        ),
        *[comment_line("n3", "p4", permalink="/r/news/comments/other/")] * 2,
        comment_line("n4", link_id=5),
        comment_line("n5", link_id="t3_", permalink=""),
        comment_line("n6", "p2", permalink=...),
        *_INVALID_LINES,
    ],
}


def _make_extract_row(post_id: str, url: str | None, **overrides: str | None) -> dict:
    defaults = dict.fromkeys(SUBMISSION_RECORD.names, "") | {
        "id": post_id,
        "url": url,
        "created_utc": "0",
        "subreddit": "fringe",
    }
    return defaults | overrides


_EXTRACTS = {
    "links_2020_q1.csv": [
        _make_extract_row(
            "x1",
            "https://www.bad.example/a",
            score="3.0",
            pinned="TRUE",
            media="{'a': 1}",
            gildings="{}",
        ),
        _make_extract_row("x2", "https://www.bad.example/a", score="n/a"),
        _make_extract_row(
            "x2", "fresh.example/b", score="6", title='a\0 "b"\n', upvote_ratio=None
        ),
        _make_extract_row("x3", "", score="1234567890", subreddit="edge"),
        _make_extract_row(
            "x4", "bad.example/c", score="3", subreddit="edge", is_self="yes"
        ),
        _make_extract_row("x5", "a.example/one", score="7", subreddit="edge"),
        _make_extract_row("x6", "bad.example/d", score="5", subreddit="even"),
        _make_extract_row("x7", None, score="-5", subreddit="even"),
        _make_extract_row("x8", "bad.example/e", score="9", subreddit=None),
    ],
    "misinfo_2020_q1.csv": [
        _make_extract_row("x1", "bad.example/a", subreddit=name)
        for name in ("fringe", "edge", "even", "gone", "")
    ],
}

_URLS = [
    "",
    "https://",
    "www.a.example/one/",
    "new.example/failing",
    "http://new.example/failing",
    "new.example/failing/",
    "new.example/slowly",
    "new.example/slowly",
    "new.example/./emptied:",
    "/r/x/comments/abc/",
    "blocked.example/article",
    "m.blocked.example/article",
    "a.example/p.html",
    "HTTP://A.example",
    "münchen.example/artikel?x=1#top",
    "www.example",
]

_FETCH_ATTEMPTS = [
    ("https://new.example/failing", 5, None),
    ("https://new.example/failing", 5, _PAGE),
    ("http://new.example/failing", 10_000, "<p>a\0b"),
    ("https://new.example/failing/", None, _PAGE),
    ("https://new.example/slowly", 10_001, None),
    ("https://new.example/./emptied:", None, ""),
    ("https:///r/x/comments/abc/", 1, _PAGE),
    ("https://www.a.example/one/", 1, _PAGE),
    ("https://a.example/x/five", None, _PAGE),
    ("https://a.example/x/five", 10_000, "<p>covid\0"),
    ("https://a.example/x/five", 10_001, _PAGE),
    ("https://lonely.example/six", 1, ""),
]

_SAVED_PAGES = [
    (None, _PAGE),
    ("", _PAGE),
    ("a.example/one", _PAGE),
    ("new.example/failing", "x" * 200),
    ("new.example/failing", _PAGE),
    ("new.example/failing/", None),
    ("www.new.example/failing", None),
    ("new.example/./emptied:", None),
    ("other.example/kept", "x" * 201),
    ("nohost", _PAGE),
]

_LOOKUP_TABLES = {
    "blocked_domains": ["", "blocked.example", "blocked.example", "A.example"],
    "flagged_domains": ["bad.example", "bad.example", "a.example ", ""],
    "watched_subreddits": [
        "fringe",
        "fringe",
        "edge",
        "even",
        "news",
        "island",
        "void",
        "NEWS",
    ],
    "stop_words": sorted(ENGLISH_STOP_WORDS),
    "saved_searches": [
        "",
        "the",
        "the lab leak of",
        "covid",
        "covid",
        "STATE of play",
        "café",
        "İstanbul",
        "fill the rest",
    ],
    "done_dumps": ["RC_2021-01.zst", "RC_2021-01.zst", "RC_1999-01.zst"],
}


def write_edge_case_tables(output_dir: Path) -> str:
    sparse_numbering = {"first": 2**33, "step": 2**32 + 7}
    return write_data_dir(
        output_dir,
        submissions=_POSTS,
        thread_comments=_COMMENTS,
        articles=_ARTICLES,
        legacy_articles=[
            make_article(1, "a.example/one"),
            make_article(2, "a.example/one", url="http://www.a.example/one//"),
            make_article(3, "stale", url="https://a.example/one"),
            make_article(4, url="https://", url_hash=None) | {"url_trimmed": None},
            make_article(5, url="") | {"url_trimmed": None},
            make_article(6, "", url=""),
            make_article(7, _POSTS[7]["url"][:100]),
        ],
        submission_dump=number_lines(_POST_DUMPS, **sparse_numbering)[::-1],
        comment_dump=number_lines(_COMMENT_DUMPS, **sparse_numbering)[::-1],
        link_extracts=[
            row | {"source_file": name, "row_no": row_no}
            for name, row_no, row in number_lines(_EXTRACTS, **sparse_numbering)
        ],
        fetched_pages=[
            (index, url, datetime(2023, 1, 1), elapsed, html)
            for index, (url, elapsed, html) in enumerate(_FETCH_ATTEMPTS)
        ][::-1],
        saved_pages=[
            (index, url, html) for index, (url, html) in enumerate(_SAVED_PAGES)
        ][::-1],
        work_lists=number_lines(
            {"scrape_urls": _URLS, "thread_ids": ["10e001", "10e001", "p4", ""]},
            **sparse_numbering,
        ),
        lookup_lists=number_lines(_LOOKUP_TABLES),
        domain_labels=[
            ("domain", "misinfo"),
            (None, "yes"),
            ("bad.example", "yes"),
            ("bad.example", "yes"),
            ("a.example", None),
        ],
    )
