"""Tests for record cleaning and validation. All records, including the malformed ones, are synthetic."""

from decimal import Decimal

import pytest

from tests.support import comment_line, create_dump_lines_df, create_df, post_line, rows
from threadscope.operators.cleaning import (
    InvalidRecordError,
    clean_comments,
    clean_csv_submissions,
    clean_submissions,
    raise_on_rejects,
    validate_rows,
)
from threadscope.schemas import CSV_LINEAGE_COLUMNS, LINK_EXTRACT, SUBMISSION_RECORD

# Each case is (field, raw value in the dump, expected stored value). ``...`` marks a missing field.
VALID_CASES = [
    ("score", ..., 0),
    ("score", "-12.0", -12),
    ("score", [], 0),
    ("created_utc", 1.6e9, 1_600_000_000),
    ("created_utc", 1e17, 10**17),
    ("author_created_utc", 0, None),
    ("author_created_utc", "0", 0),
    ("upvote_ratio", "0.97", Decimal("0.97")),
    ("upvote_ratio", None, Decimal(0)),
    ("pinned", None, False),
    ("pinned", True, True),
    ("gildings", {}, None),
    ("gildings", "{}", '"{}"'),
    ("media", {"a": ["é"]}, '{"a":["é"]}'),
    ("title", "a\0b", "ab"),
    ("title", "", ""),
    ("title", False, ""),
    ("title", "[1]", "[1]"),
    ("id", "10e001", "10e001"),
    ("author", "[deleted]", "[deleted]"),
    ("author", "5", "5"),
    ("url", "http://www.a.com/x/\0", "a.com/x/"),
]

INVALID_CASES = [
    ("url", None, "no_url"),
    ("url", "https://www.//", "no_url"),
    ("url", 5, "bad_value"),
    ("score", "n/a", "bad_value"),
    ("score", True, "bad_value"),
    ("score", 2**31, "bad_value"),
    ("upvote_ratio", 1000, "bad_value"),
    ("pinned", 1, "bad_value"),
    ("title", {"a": 1}, "bad_value"),
    ("author_created_utc", "soon", "bad_value"),
    ("author", 5, "missing_value"),
    ("created_utc", "", "missing_value"),
    ("domain", None, "missing_value"),
]


def clean_post_cases(spark, cases):
    lines_df = create_dump_lines_df(
        spark, {"f": [post_line("p", **{field: value}) for field, value, _ in cases]}
    )
    return clean_submissions(lines_df).orderBy("line_no").collect()


def test_valid_values_are_accepted_and_normalized(spark):
    actual = [
        (row.reason, row.line, row[field])
        for row, (field, _, _) in zip(clean_post_cases(spark, VALID_CASES), VALID_CASES)
    ]
    assert actual == [(None, None, expected) for _, _, expected in VALID_CASES]


def test_invalid_values_are_rejected_with_reason_and_raw_line(spark):
    expected = [
        (reason, post_line("p", **{field: value}))
        for field, value, reason in INVALID_CASES
    ]
    assert [
        (row.reason, row.line) for row in clean_post_cases(spark, INVALID_CASES)
    ] == expected


def test_duplicate_json_key_uses_last_value(spark):
    line = post_line("p")[:-1] + ', "score": 4, "media": {"a": 1, "a": 2}}'
    assert rows(
        clean_submissions(create_dump_lines_df(spark, {"f": [line]})), "score", "media"
    ) == [(4, '{"a":2}')]


def test_clean_comments_strips_id_prefixes_except_parent_id(spark):
    lines = [
        comment_line("c"),
        " \t",
        comment_line("d", link_id="abc", score="n/a"),
        "[]",
        "{",
    ]
    valid_df, rejected_df = validate_rows(
        clean_comments(create_dump_lines_df(spark, {"f": lines}))
    )
    assert rows(valid_df, "id", "link_id", "subreddit_id", "parent_id") == [
        ("c", "p", "n", "t3_p")
    ]
    assert rows(rejected_df, "line_no", "reason") == [
        (3, "bad_prefix"),
        (4, "not_object"),
        (5, "malformed"),
    ]


def test_strict_validation_reports_first_reject_and_ignores_missing_urls(spark):
    _, rejected_df = validate_rows(
        clean_submissions(
            create_dump_lines_df(spark, {"f": [post_line("a", ""), "{", "[]"]})
        )
    )
    raise_on_rejects(rejected_df.filter("line_no = 1"))
    with pytest.raises(InvalidRecordError, match="f, line 2: malformed"):
        raise_on_rejects(rejected_df)


def test_csv_values_are_parsed_and_validated(spark):
    defaults = dict.fromkeys(SUBMISSION_RECORD.names, "") | {
        "source_file": "f",
        "created_utc": "0",
    }
    valid_values = {
        "row_no": 1,
        "url": "https://a.com/",
        "score": "1\0.0",
        "pinned": "tRUE",
        "media": "{'a': 1}",
        "gildings": "[ ]",
    }
    raw_df = create_df(
        spark,
        [defaults | valid_values, defaults | {"row_no": 2, "is_self": "1"}],
        LINK_EXTRACT,
    )
    valid_df, rejected_df = validate_rows(
        clean_csv_submissions(raw_df), CSV_LINEAGE_COLUMNS
    )
    columns = (
        "url",
        "created_utc",
        "score",
        "pinned",
        "media",
        "gildings",
        "all_awardings",
    )
    assert rows(valid_df, *columns) == [
        ("https://a.com/", 0, 1, True, '''"{'a': 1}"''', "[ ]", None)
    ]
    [(reason, line)] = rows(rejected_df, "reason", "line")
    assert reason == "bad_value" and '"is_self":"1"' in line
