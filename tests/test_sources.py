"""All file contents in these tests, including the corrupted files, are synthetic."""

import json
from collections import Counter
from datetime import datetime

import pyarrow.parquet
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import to_json
from pyspark.sql.types import StructType

from tests.support import (
    create_arrow_table,
    column,
    compress,
    configured,
    create_dump_lines_df,
    create_df,
    read_csv,
    read_lines,
    rows,
    write_csv,
    write_dumps,
)
from threadscope.jobs.thread_extract import extract_listed_threads
from threadscope.plans.dumps import shard_dumps_to_json
from threadscope.plans.estimates import block_sample_store, block_sample_submissions
from threadscope.sources import csv_files, dumps, json_arrays, json_lines, text_files
from threadscope.sources.blocks import sample_row_groups
from threadscope.sources.tables import Tables

EDGE_CASE_TEXTS = [
    'say "hi", \\',
    " outer ",
    "two\nlines",
    "crlf\r\nend",
    "lone\rreturn",
    "",
    None,
    "#1",
    "é🙂",
    "x" * 300_000,
]


def test_reads_multi_frame_long_window_dumps_line_by_line(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dumps, "_READ_BYTES", 7)
    lines = ["é" * 200_000, "", "a\rb c", *map(str, range(300)), "no final newline"]
    data = "\n".join(lines).encode()
    (tmp_path / "RC 100%.zst").write_bytes(compress(data[:101]) + compress(data[101:]))
    assert rows(dumps.scan_zst_dumps(spark, str(tmp_path))) == [
        ("RC 100%.zst", line_no, line) for line_no, line in enumerate(lines, 1)
    ]


def test_preserves_line_numbers_across_blocks_and_replaces_invalid_utf8(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dumps, "_BLOCK_BYTES", 2)
    chunks = [b"a\n", b"\n\n", b"b", b"c\nd\xff\n", b"\n"]
    (tmp_path / "f.zst").write_bytes(b"".join(map(compress, chunks)))
    expected = list(enumerate(["a", "", "", "bc", "d\N{REPLACEMENT CHARACTER}", ""], 1))
    assert (
        rows(dumps.scan_zst_dumps(spark, str(tmp_path)), "line_no", "line") == expected
    )


def test_truncated_dump_raises(spark, tmp_path):
    (tmp_path / "cut.zst").write_bytes(compress(b"line\n" * 1_000)[:-4])
    with pytest.raises(PySparkException, match="cut.zst ends in the middle"):
        dumps.scan_zst_dumps(spark, str(tmp_path)).collect()


def test_out_of_range_dumps_are_not_opened(spark, tmp_path):
    dump_dir = write_dumps(tmp_path, {"RS_2021-02.zst": ["wanted"]})
    for name in ("RS_2020-12.zst", "RS_2021-03.zst", "RS_late.zst"):
        (tmp_path / name).write_text("not compressed")
    processed_df = create_df(spark, [("RS_2021-03.zst",)], "dump_file string")
    assert column(
        dumps.scan_dump_range(spark, dump_dir, since="2021-01-01", done=processed_df),
        "line",
    ) == ["wanted"]
    assert dumps.scan_dump_range(spark, dump_dir, since="2030-01-01").isEmpty()
    with pytest.raises(FileNotFoundError):
        dumps.scan_dump_range(spark, dump_dir, first_file="RS_2021-01.zst")


def test_malformed_ndjson_is_quarantined_or_raises_in_strict_mode(spark):
    lines_df = create_dump_lines_df(spark, {"f.zst": ['{"a": 1}', "", "{bad", "null"]})
    valid_df, quarantined_df = json_lines.scan_ndjson_quarantine(lines_df)
    assert rows(valid_df.select("line_no", to_json("value"))) == [
        (1, '{"a":1}'),
        (4, "null"),
    ]
    assert rows(quarantined_df) == [("f.zst", 3, "{bad")]
    assert json_lines.scan_ndjson(lines_df.filter("line_no != 3")).count() == 2
    with pytest.raises(PySparkException, match="Line 3 of f.zst"):
        json_lines.scan_ndjson(lines_df).count()


def test_sharding_bounds_file_size_and_preserves_all_records(spark, tmp_path):
    records = [json.dumps({"n": n % 90, "text": "x" * 40}) for n in range(100)] + [
        " 42\r"
    ]
    lines_df = create_dump_lines_df(
        spark, {"2021": [*records, " {bad ", "\t"], "a=b/c": ["{"], "blank": [""]}
    )
    counts = rows(
        json_lines.sink_json_shards(lines_df, str(tmp_path / "out"), max_bytes=300)
    )
    shard_dir = tmp_path / "out/output=records/dump_file=2021"
    assert counts == [
        ("2021", 101, 1, len(list(shard_dir.glob("part-*")))),
        ("a=b/c", 0, 1, 0),
        ("blank", 0, 0, 0),
    ]
    assert sorted(read_lines(shard_dir)) == sorted(records)
    assert max(path.stat().st_size for path in shard_dir.glob("part-*")) <= 330
    assert read_lines(tmp_path / "out/output=faulty/dump_file=2021") == [" {bad "]


def test_sharding_bounds_file_size_with_skewed_line_lengths(spark, tmp_path):
    records = [json.dumps("x" * 4_997)] * 100 + ["1"] * 10_000
    json_lines.sink_json_shards(
        create_dump_lines_df(spark, {"a": records, "b": records}),
        str(tmp_path / "out"),
        20_000,
    )
    sizes = [path.stat().st_size for path in tmp_path.glob("out/*/*/part-*")]
    assert max(sizes) < 25_000 and sum(sizes) == 2 * 520_000 and len(sizes) == 52


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_sharded_record_counts_match_strict_json_parser(request, spark, folder):
    tables = Tables(spark, request.getfixturevalue(folder))
    expected = {}
    for name, line in rows(tables.read("comment_dump"), "dump_file", "line"):
        counts = expected.setdefault(name, Counter())
        try:
            json.loads(line)
            counts["records"] += 1
        except ValueError:
            counts["faulty"] += bool(line.strip(" \t"))
    actual = rows(
        shard_dumps_to_json(spark, tables.folder), "dump_file", "n_records", "n_faulty"
    )
    assert actual == [
        (name, counts["records"], counts["faulty"]) for name, counts in expected.items()
    ]


def test_reads_json_arrays_across_buffer_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_arrays, "_READ_CHARS", 3)
    items = [
        {"a": "x], {", "b": 0},
        12345,
        {"a": {"z": [1, "é"], "y": 12.0}, "b": True},
        {},
    ]
    (tmp_path / "one.json").write_text(json.dumps(items, indent=2))
    (tmp_path / "none.json").write_text("[    ]")
    expected = [("", ""), ("x], {", ""), ('{"z":[1,"é"],"y":12.0}', "true")]
    assert (
        rows(json_arrays.scan_json_array(spark, str(tmp_path), ["a", "b"])) == expected
    )


def test_truncated_json_array_raises(spark, tmp_path):
    (tmp_path / "cut.json").write_text('[{"a": 1}, {"a": 2}')
    with pytest.raises(PySparkException, match="not one JSON array"):
        json_arrays.scan_json_array(spark, str(tmp_path), ["a"]).collect()


def test_extract_listed_threads_appends_to_export(spark, join_strategy, tmp_path):
    raw = [
        {"id": "c", "link_id": "t3_p"},
        {"id": "d", "link_id": "t3_q"},
        {"id": "e"},
        {"id": "f", "link_id": 12345},
    ]
    (tmp_path / "raw.json").write_text(json.dumps(raw))
    threads_df = create_df(spark, [("p",), ("p",), ("",), ("45",)], "thread string")
    for _ in range(2):
        extract_listed_threads(
            str(tmp_path / "raw.json"), threads_df, str(tmp_path / "export")
        )
    assert [
        (record["id"], record["link_id"]) for record in read_csv(tmp_path / "export")
    ] == [("c", "t3_p")] * 2


def test_csv_round_trip_preserves_values(spark, tmp_path):
    records = [
        (i, text, datetime(1753, 1, 1, 0, 0, 0, i))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = create_df(spark, records, "no int, text string, moment timestamp_ntz")
    csv_files.sink_csv(df.orderBy("no"), str(tmp_path / "out"))
    assert rows(csv_files.scan_csv(spark, str(tmp_path / "out"), df.schema)) == records
    assert [record["text"] for record in read_csv(tmp_path / "out")] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_csv_export_does_not_overwrite_existing_directory(spark, tmp_path):
    with pytest.raises(PySparkException, match="already exists"):
        csv_files.sink_csv(spark.range(1), str(tmp_path))


def test_unions_csv_files_by_column_name(spark, tmp_path):
    write_csv(
        tmp_path / "links [a+b].csv", [("id", "title"), ("10e001", 'a\n"b"'), ("2", "")]
    )
    write_csv(tmp_path / "links_c.csv", [("score", "id", "other"), ("12.0", "3", "x")])
    write_csv(tmp_path / "links_skip.csv", [("id",), ("4",)])
    write_csv(tmp_path / "unrelated.csv", [("id",), ("5",)])
    args = (spark, str(tmp_path), ["id", "title", "score"], "links", "skip")
    assert rows(csv_files.scan_csv_by_name(*args)) == [
        ("links [a+b].csv", "10e001", 'a\n"b"', None),
        ("links [a+b].csv", "2", None, None),
        ("links_c.csv", "3", None, "12.0"),
    ]
    assert rows(csv_files.scan_numbered_csv(*args), "id", "row_no", "title") == [
        ("10e001", 1, 'a\n"b"'),
        ("2", 2, ""),
        ("3", 1, None),
    ]


def test_copy_style_export_encodes_nulls_and_special_characters(spark, tmp_path):
    df = create_df(
        spark, [(None, ""), (-1, 'a,"b"\nc\\'), (2, " \r")], "number int, text string"
    )
    csv_files.sink_copy_style(df, str(tmp_path / "out"))
    assert read_lines(tmp_path / "out") == ["\\N,", '-1,"a,""b""\\nc\\"', '2," \r"']


def test_text_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"entry {n} " if n % 7 else "" for n in range(1, 400)]
    (tmp_path / "a b.txt").write_text("".join(f"{line}\n" for line in lines))
    (tmp_path / "c.txt").write_text("last")
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert rows(text_files.scan_line_list(spark, str(tmp_path), "url")) == list(
            enumerate([*lines, "last"], 1)
        )
        assert rows(text_files.scan_text_dumps(spark, str(tmp_path)))[-2:] == [
            ("a b.txt", 399, ""),
            ("c.txt", 1, "last"),
        ]


def test_block_sample_contains_complete_row_groups(spark, tmp_path):
    schema = StructType.fromDDL("n bigint")
    for part in range(2):
        table = create_arrow_table(zip(range(500 * part, 500 * part + 500)), schema)
        pyarrow.parquet.write_table(
            table, tmp_path / f"{part}.parquet", row_group_size=10
        )
    sample = rows(sample_row_groups(spark, str(tmp_path), schema, percent=4))
    assert len(sample) == 40 and len({n // 10 for n, _ in sample}) == 4
    assert sum(weight for _, weight in sample) == 1_000
    assert rows(sample_row_groups(spark, str(tmp_path), schema, percent=4)) == sample


def test_block_sample_reads_at_least_one_row_group_and_skips_unsampled_groups(
    spark, tmp_path
):
    schema = StructType.fromDDL("n bigint")
    path = tmp_path / "all.parquet"
    pyarrow.parquet.write_table(
        create_arrow_table(zip(range(3_000)), schema), path, row_group_size=1_000
    )
    sample = rows(sample_row_groups(spark, str(tmp_path), schema, percent=1))
    assert sample == [(sample[0][0] + n, 3) for n in range(1_000)]

    data = bytearray(path.read_bytes())
    footer = pyarrow.parquet.read_metadata(path)
    for group in {0, 1, 2} - {sample[0][0] // 1_000}:
        chunk = footer.row_group(group).column(0)
        start = chunk.dictionary_page_offset
        size = chunk.total_compressed_size
        data[start : start + size] = bytes(size)
    path.write_bytes(data)
    assert rows(sample_row_groups(spark, str(tmp_path), schema, percent=1)) == sample


def test_store_block_sample_includes_imported_posts_and_excludes_uncommitted_loads(
    spark, awkward_dir, tmp_path
):
    sample = rows(
        block_sample_store(spark, awkward_dir, store=str(tmp_path)).drop(
            "sample_weight"
        )
    )
    source_df = Tables(spark, awkward_dir).submissions
    stored_df = Tables(spark, str(tmp_path)).submissions
    source_df.write.parquet(str(tmp_path / "submission/rows/load=unfinished"))
    all_rows = rows(
        block_sample_submissions(spark, str(tmp_path), percent=100).drop(
            "sample_weight"
        )
    )
    assert (
        all_rows == rows(stored_df, *source_df.columns)
        and len(all_rows) > source_df.count()
    )
    assert set() < set(sample) < set(all_rows)
