import json
from datetime import date, datetime

from pyspark.sql.functions import col

from tests.support import evaluate
from threadscope.functions import dates, ids, values

# Synthetic fragments used to build valid and malformed JSON lines.
RECORD = '{"a": [1, {"b": "x\\"}"}], "c": {"d": null}, "e": -1.5e3}'
LINES = [
    *(RECORD[:end] for end in range(len(RECORD) + 1)),
    *(RECORD[start:] for start in range(len(RECORD))),
    *(RECORD + suffix for suffix in (" \t", " x", "]", "}", ",", RECORD, f",{RECORD}")),
    *(
        "null",
        "true",
        "01",
        "1 2",
        "[1,]",
        "{'a': 1}",
        '{"a": 1, "a": 2}',
        '"tab\there"',
        '{"z": "\\q"}',
        "[]",
        "{}",
    ),
]


def parsed(line: str) -> list:
    try:
        return [json.loads(line)]
    except ValueError:
        return []


def test_json_validation_matches_strict_parser(spark):
    line = col("value")
    actual = evaluate(
        spark,
        LINES,
        values.is_json(line),
        values.parse_json_object(line, ["c"]).isNotNull(),
    )
    assert actual == [
        (bool(items), any(isinstance(item, dict) for item in items))
        for items in map(parsed, LINES)
    ]


def test_non_finite_numbers_are_invalid_json(spark):
    assert (
        evaluate(spark, ["NaN", '{"a": Infinity}', None], values.is_json(col("value")))
        == [False] * 3
    )


def test_json_type_detection_and_string_extraction(spark):
    value = values.parse_json_value(col("value"))
    actual = evaluate(
        spark,
        ["null", "true", "5", "5.5", "1e9", '"5"', "[]", "{}"],
        values.json_type(value),
        values.string_value(value),
    )
    assert [kind for kind, _ in actual] == [
        "null",
        "boolean",
        "number",
        "number",
        "number",
        "string",
        "array",
        "object",
    ]
    assert [text for _, text in actual if text is not None] == ["5"]


def test_parse_integer_accepts_only_whole_numbers_in_range(spark):
    cases = {
        "12": 12,
        "-12.0": -12,
        "2147483648": None,
        "12.5": None,
        "12\n": None,
        " 1": None,
        "1e3": None,
        "": None,
    }
    assert evaluate(spark, cases, values.parse_integer(col("value"), "int")) == list(
        cases.values()
    )


def test_date_conversions_use_utc(spark):
    assert evaluate(spark, ["2022-12-31"], dates.date_to_epoch(col("value"))) == [
        1_672_444_800
    ]
    days = evaluate(
        spark,
        [-1, 0, 86_399, 2**62],
        dates.epoch_to_day(col("value")),
        data_type="bigint",
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), None]


def test_timestamp_to_epoch_floors_fractional_seconds(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2021, 9, 26, 2, 30, 0, 5),
    ]
    epochs = evaluate(
        spark,
        timestamps,
        dates.timestamp_to_epoch(col("value")),
        data_type="timestamp_ntz",
    )
    assert epochs == [-1, 1_632_623_400]


def test_partition_month_clamps_out_of_range_epochs(spark):
    months = evaluate(
        spark,
        [-(2**60), 1_672_444_800, 2**60],
        dates.partition_month(col("value")),
        data_type="bigint",
    )
    assert months == ["1970-01", "2022-12", "2100-01"]


def test_parses_dump_month_from_file_name(spark):
    names = ["RS_2021-03.zst", "x_2021-03_2022-04", "RS_2021-13.zst", "RS_late.zst"]
    assert evaluate(spark, names, dates.parse_dump_month(col("value"))) == [
        date(2021, 3, 1),
        date(2021, 3, 1),
        None,
        None,
    ]


def test_extracts_thread_ids_from_prefixed_ids_and_permalinks(spark):
    assert evaluate(
        spark,
        ["t3_abc", "T3_abc", "abc", "t3_"],
        ids.strip_kind_prefix(col("value"), "t3_"),
    ) == ["abc", None, None, ""]
    permalinks = ["/r/nocomments/comments/abc/t/c1/", "/user/x/comments/abc/", ""]
    assert evaluate(spark, permalinks, ids.extract_thread_id(col("value"))) == [
        "abc",
        None,
        None,
    ]
