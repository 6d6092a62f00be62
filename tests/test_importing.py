"""All dumps in this module, including the malformed lines, are synthetic test data."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    JUNE_2021,
    column,
    comment_line,
    configured,
    create_dump_lines_df,
    get_final_plan,
    post_line,
    rows,
    write_csv,
    write_dumps,
)
from threadscope.jobs.importing import (
    build_store,
    import_csv,
    import_dumps,
    get_import_progress,
    get_rejected_records,
)
from threadscope.operators.cleaning import InvalidRecordError
from threadscope.plans.dumps import strict_dump_scan
from threadscope.plans.imports import dump_quarantine
from threadscope.sources.loads import Load
from threadscope.sources.store import COMMENT, SUBMISSION, StoredTable

COMMENT_DUMPS = {
    "RC_1.zst": [comment_line("a"), "{cut off", comment_line("a", score=5)],
    "RC_2.zst": [comment_line("b"), comment_line("a"), "[]"],
    "RC_3.zst": [""],
}
EXPECTED_PROGRESS = [
    ("RC_1.zst", 3, 1, 1, 1),
    ("RC_2.zst", 3, 1, 1, 1),
    ("RC_3.zst", 0, 0, 0, 0),
]
EXPECTED_REJECTS = [
    ("RC_1.zst", 2, "malformed", "{cut off"),
    ("RC_2.zst", 3, "not_object", "[]"),
]


@pytest.fixture
def comments(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "store"), COMMENT)


@pytest.fixture
def row_plans(monkeypatch):
    """Capture the query plan that selects the new rows of each imported file."""
    original_write, plans = Load.write, []

    def spy_write(load, part, df, *args):
        if part == "rows":
            plans.append(get_final_plan(df))
        return original_write(load, part, df, *args)

    monkeypatch.setattr(Load, "write", spy_write)
    return plans


def test_imports_folder_and_skips_completed_files_on_rerun(comments, tmp_path):
    dump_dir = write_dumps(tmp_path / "dumps", COMMENT_DUMPS)
    assert rows(import_dumps(dump_dir, comments), "id", "score", "dump_file") == [
        ("a", 0, "RC_1.zst"),
        ("b", 0, "RC_2.zst"),
    ]
    (tmp_path / "dumps/RC_1.zst").write_text("no longer readable")
    assert import_dumps(dump_dir, comments).isEmpty()
    assert rows(get_import_progress(comments)) == EXPECTED_PROGRESS
    assert rows(get_rejected_records(comments)) == EXPECTED_REJECTS


def test_import_resumed_after_mid_file_failure_matches_uninterrupted_run(
    spark, comments, monkeypatch
):
    original_write = Load.write

    def fail_on_second_file(load, part, *args):
        if part == "progress" and load.log.finished():
            raise InterruptedError
        return original_write(load, part, *args)

    lines_df = create_dump_lines_df(spark, COMMENT_DUMPS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Load, "write", fail_on_second_file)
        import_dumps(lines_df, comments)
    assert (
        column(comments.read(), "id") == ["a"]
        and rows(get_import_progress(comments)) == EXPECTED_PROGRESS[:1]
    )

    import_dumps(lines_df, comments)
    assert column(comments.read(), "id") == ["a", "b"]
    assert (
        rows(get_import_progress(comments)) == EXPECTED_PROGRESS
        and rows(get_rejected_records(comments)) == EXPECTED_REJECTS
    )


def test_each_dump_is_committed_and_scratch_released_before_reading_next(
    spark, comments, tmp_path
):
    dump_dir = write_dumps(tmp_path / "dumps", COMMENT_DUMPS)
    (tmp_path / "dumps/RC_2.zst").write_text("not readable yet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("*/table-*/part-*"))
    with pytest.raises(Exception, match="zstd"):
        import_dumps(dump_dir, comments)
    assert (
        rows(get_import_progress(comments)) == EXPECTED_PROGRESS[:1]
        and set(checkpoint_dir.glob("*/table-*/part-*")) <= files_before
    )

    write_dumps(tmp_path / "dumps", COMMENT_DUMPS)
    post_dumps = {
        "RS_1.zst": [post_line("a", created_utc=5), post_line("b", created_utc=9)],
        "RS_2.zst": [post_line("a")],
    }
    assert rows(
        build_store(
            spark,
            write_dumps(tmp_path / "posts", post_dumps),
            dump_dir,
            str(tmp_path / "store"),
        )
    ) == [
        ("comment", "RC_1.zst", 1, JUNE_2021, JUNE_2021, 1),
        ("comment", "RC_2.zst", 1, JUNE_2021, JUNE_2021, 2),
        ("comment", "RC_3.zst", 0, None, None, 2),
        ("submission", "RS_1.zst", 2, 5, 9, 2),
        ("submission", "RS_2.zst", 0, None, None, 2),
    ]


def test_rejects_duplicate_file_names(spark, tmp_path):
    for subdir in "ab":
        write_dumps(tmp_path / subdir, {"RS_2021-01.zst": [post_line("p")]})
        write_csv(tmp_path / f"csv-{subdir}/links.csv", [["id"], ["p"]])
    posts = StoredTable(spark, str(tmp_path / "store"), SUBMISSION)
    with pytest.raises(ValueError, match="named RS_2021-01.zst"):
        import_dumps(str(tmp_path / "[ab]"), posts)
    with pytest.raises(ValueError, match="named links.csv"):
        import_csv(str(tmp_path / "csv-*"), posts)


def test_missing_first_file_raises(spark, comments):
    with pytest.raises(FileNotFoundError, match="RC_15.zst"):
        import_dumps(
            create_dump_lines_df(spark, COMMENT_DUMPS), comments, first_file="RC_15.zst"
        )


def test_strict_import_writes_no_rows_from_invalid_file(spark, comments):
    with pytest.raises(InvalidRecordError, match="RC_1.zst, line 2"):
        import_dumps(create_dump_lines_df(spark, COMMENT_DUMPS), comments, strict=True)
    assert comments.read().isEmpty()


def test_strict_validation_raises_on_invalid_record(spark, awkward_dir):
    with pytest.raises(InvalidRecordError):
        dump_quarantine(spark, awkward_dir, strict=True)


def test_strict_scan_error_includes_file_and_line_number(spark, awkward_dir):
    with pytest.raises(PySparkException, match=r"Line \d+ of RS_2023-02.zst"):
        strict_dump_scan(spark, awkward_dir, strict=True)


def test_dump_and_csv_imports_share_dedup_keys_and_id_sequence(spark, tmp_path):
    posts = StoredTable(spark, str(tmp_path / "store"), SUBMISSION)
    import_dumps(
        create_dump_lines_df(
            spark,
            {
                "RS_1.zst": [
                    post_line("z", "u1"),
                    post_line("y", "u1"),
                    post_line("y", "u2"),
                ]
            },
        ),
        posts,
    )
    header = "id url domain title created_utc subreddit_id subreddit author".split()
    other_fields = ("", "t" * 200_000, 1, "", "", "")
    write_csv(
        tmp_path / "csv/links.csv",
        [header, ("x", "u2", *other_fields), ("x", "https://u2", *other_fields)],
    )
    write_csv(tmp_path / "csv/skip.csv", [header, ("w", "u3", *other_fields)])
    assert rows(
        import_csv(str(tmp_path / "csv"), posts, exclude="skip"),
        "source_file",
        "row_no",
    ) == [("links.csv", 2)]
    assert rows(posts.read(), "db_id", "id", "url") == [
        (1, "z", "u1"),
        (2, "y", "u2"),
        (3, "x", "https://u2"),
    ]


@pytest.mark.parametrize(
    "kind, line",
    [(SUBMISSION, post_line), (COMMENT, comment_line)],
    ids=["posts", "comments"],
)
def test_import_above_broadcast_threshold_does_not_broadcast_per_file(
    spark, tmp_path, row_plans, kind, line
):
    ids = [f"k{n:04d}" for n in range(3_000)]
    lines_df = create_dump_lines_df(
        spark,
        {"1.zst": [line("a"), line("a")], "2.zst": [line(key) for key in ids * 2]},
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        inserted_df = import_dumps(
            lines_df, StoredTable(spark, str(tmp_path / "store"), kind)
        )
    assert rows(inserted_df, "id", "line_no") == [
        ("a", 1),
        *((key, n) for n, key in enumerate(ids, 1)),
    ]
    assert ["Broadcast" in plan for plan in row_plans] == [False, False]


def test_small_import_broadcasts_keys_not_full_rows(spark, tmp_path, row_plans):
    lines_df = create_dump_lines_df(
        spark,
        {
            "1.zst": [post_line("a")],
            "2.zst": [post_line(f"k{n}") for n in range(3_000)],
        },
    )
    inserted_df = import_dumps(
        lines_df, StoredTable(spark, str(tmp_path / "store"), SUBMISSION)
    )
    assert column(inserted_df, "db_id") == list(range(1, 3_002))
    assert [re.findall("Build(Left|Right)", plan) for plan in row_plans] == [
        ["Right"],
        ["Right"],
    ]
