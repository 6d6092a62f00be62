"""Streaming results must match batch results with out-of-order input, multiple runs and micro-batch replay."""

import os
import random
import shutil
import time
from pathlib import Path

import pyarrow.parquet
import pytest

from tests.support import (
    assert_matches_sql,
    column,
    make_comment,
    comment_line,
    configured,
    create_dump_lines_df,
    create_df,
    make_post,
    rows,
    write_dumps,
)
from threadscope import schemas
from threadscope.jobs.importing import (
    import_dumps,
    get_import_progress,
    get_rejected_records,
)
from threadscope.plans import sql, streams
from threadscope.sources import loads
from threadscope.sources.store import COMMENT, StoredTable
from threadscope.sources.tables import SCHEMAS
from threadscope.streaming import runner
from threadscope.streaming.imports import ingest_incremental
from threadscope.streaming.threads import (
    read_exported_comments,
    track_bursts,
    track_early_comments,
    read_pending_comments,
)


def backdate_file(path: Path, years: int) -> None:
    os.utime(path, (time.time() - years * 365 * 86_400,) * 2)


def simulate_file_arrivals(
    source_dir: str,
    target_dir: Path,
    streamed: list[str],
    in_order: bool = False,
    n_parts: int = 2,
):
    """Set up a data directory and add one part file to each streamed table before every yield.

    Each part is backdated one year more than the previous one to simulate late-arriving files with old mtimes.
    """
    target_dir.mkdir()
    tables = {}
    for name in SCHEMAS:
        if name in streamed:
            table = pyarrow.parquet.read_table(f"{source_dir}/{name}.parquet")
            sort_keys = [("dump_file", "ascending"), ("line_no", "ascending")]
            shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
            tables[name] = (
                table.sort_by(sort_keys) if in_order else table.take(shuffled_indices)
            )
            (target_dir / f"{name}.parquet").mkdir()
        else:
            shutil.copyfile(
                f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet"
            )
    for part in range(n_parts):
        for name, table in tables.items():
            size = len(table) // n_parts + 1
            pyarrow.parquet.write_table(
                table.slice(part * size, size),
                target_dir / f"{name}.parquet/{part}.parquet",
            )
            backdate_file(target_dir / f"{name}.parquet/{part}.parquet", years=part)
        yield str(target_dir)


def inject_failure_once(monkeypatch, run_stream, after_finishing: bool) -> None:
    """Fail a run just before or after its load is committed, so that Spark replays the micro-batch."""
    original_write_note = loads.write_note

    def failing_write_note(*args):
        if after_finishing:
            original_write_note(*args)
        raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(loads, "write_note", failing_write_note)
        run_stream()


@pytest.mark.parametrize(
    ("plan", "streamed"),
    [
        (streams.stream_daily_score, ["submissions"]),
        (streams.stream_flagged_ratio, ["submissions"]),
        (streams.stream_thread_bursts, ["thread_comments"]),
        (streams.stream_topic_comments, ["thread_comments"]),
        (streams.stream_first_hour_comments, ["submissions", "thread_comments"]),
    ],
)
def test_stream_matches_batch_with_out_of_order_input_and_failures(
    spark, data_dir, tmp_path, monkeypatch, plan, streamed
):
    output = str(tmp_path / "out")
    for part, input_dir in enumerate(
        simulate_file_arrivals(data_dir, tmp_path / "data", streamed)
    ):
        inject_failure_once(
            monkeypatch,
            lambda: plan(spark, input_dir, output=output),
            after_finishing=not part,
        )
        result_df = plan(spark, input_dir, output=output)
    assert_matches_sql(result_df, sql.load_statements()[plan.__name__], data_dir)
    if plan is streams.stream_topic_comments:
        exported_ids = column(
            read_exported_comments(loads.LoadLog(spark, output)), "id"
        )
        assert (
            len(set(exported_ids))
            == len(exported_ids)
            == sum(column(result_df, "n_comments"))
        )


def test_incremental_post_import_matches_batch_import(spark, data_dir, tmp_path):
    for input_dir in simulate_file_arrivals(
        data_dir, tmp_path / "data", ["submission_dump"], in_order=True
    ):
        inserted_df = streams.stream_submission_import(
            spark, input_dir, str(tmp_path / "store")
        )
    assert_matches_sql(
        inserted_df, sql.load_statements()["stream_submission_import"], data_dir
    )


def test_new_dumps_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    """The malformed line is synthetic test data."""
    table = StoredTable(spark, str(tmp_path / "store"), COMMENT)
    dump_dir = write_dumps(
        tmp_path / "dumps", {"RC_2.zst": [comment_line("a"), "{cut off"]}
    )
    inject_failure_once(
        monkeypatch, lambda: ingest_incremental(dump_dir, table), after_finishing=True
    )
    write_dumps(
        tmp_path / "dumps",
        {"RC_1.zst": [comment_line("a", score=9), comment_line("b")]},
    )
    backdate_file(tmp_path / "dumps/RC_1.zst", years=1)
    ingest_incremental(dump_dir, table)
    assert rows(table.read(), "id", "score") == [("a", 0), ("b", 0)]
    assert rows(get_import_progress(table)) == [
        ("RC_1.zst", 2, 1, 1, 0),
        ("RC_2.zst", 2, 1, 0, 1),
    ]
    assert column(get_rejected_records(table), "line") == ["{cut off"]


def test_pending_dumps_are_ingested_in_name_order_regardless_of_mtime_and_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "_MIN_BATCH_BYTES", 1)
    monkeypatch.setattr(runner, "_BATCH_BYTES_PER_CORE", 0)
    dump_dir = write_dumps(
        tmp_path / "dumps",
        {f"RC_{n}.zst": [comment_line("a", score=n)] for n in (1, 2)},
    )
    backdate_file(tmp_path / "dumps/RC_2.zst", years=1)
    table = StoredTable(spark, str(tmp_path / "store"), COMMENT)
    ingest_incremental(dump_dir, table)
    assert (
        column(table.read(), "score") == [1] and len(table.log.holding("progress")) == 2
    )


def test_comment_is_buffered_only_until_its_post_arrives(spark, tmp_path):
    def make_comment_at(created_utc: int, thread_id: str) -> dict:
        return make_comment(
            f"{thread_id}{created_utc}",
            thread_id,
            created_utc=created_utc,
            score=created_utc,
        )

    batches = [
        (
            [],
            [
                make_comment_at(10, "p"),
                make_comment_at(9_000, "p"),
                make_comment_at(20, "q"),
            ],
            ["p10", "p9000", "q20"],
        ),
        ([make_post("p", created_utc=0)], [], ["q20"]),
        ([make_post("q", created_utc=20)], [make_comment_at(50_000, "p")], []),
    ]
    for posts, comments, expected_pending_ids in batches:
        sources = []
        for name, records, schema in (
            ("posts", posts, schemas.SUBMISSION),
            ("comments", comments, schemas.COMMENT),
        ):
            create_df(spark, records, schema).write.parquet(
                str(tmp_path / name), "append"
            )
            sources.append(
                spark.readStream.schema(schema).parquet(str(tmp_path / name))
            )
        result = track_early_comments(*sources, str(tmp_path / "out"))
        assert column(read_pending_comments(result.log), "id") == expected_pending_ids
    assert rows(result.read()) == [("p", 1, 10, 10), ("q", 1, 20, 0)]


def test_incremental_ingest_skips_dumps_completed_by_batch_import(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "store"), COMMENT)
    import_dumps(create_dump_lines_df(spark, {"RC_1.zst": [comment_line("a")]}), table)
    dump_dir = write_dumps(tmp_path / "dumps", {"RC_2.zst": [comment_line("b")]})
    (tmp_path / "dumps/RC_1.zst").write_text("not readable")
    ingest_incremental(dump_dir, table)
    assert rows(get_import_progress(table)) == [
        ("RC_1.zst", 1, 1, 0, 0),
        ("RC_2.zst", 1, 1, 0, 0),
    ]


def test_incremental_ingest_does_not_load_entire_dump_into_memory(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "store"), COMMENT)
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        ingest_incremental(
            write_dumps(tmp_path / "dumps", {"RC_1.zst": [comment_line("a")]}), table
        )
    assert column(table.read(), "id") == ["a"]


def test_late_comment_merges_two_bursts_across_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "CHANGES_PER_SNAPSHOT", 2)
    bursts_per_run = []
    for created_utc in (0, 3_600, 1_800):
        batch_df = create_df(
            spark,
            [make_comment(str(created_utc), "p", created_utc=created_utc)],
            schemas.COMMENT,
        )
        batch_df.write.parquet(str(tmp_path / "in"), "append")
        stream_df = spark.readStream.schema(schemas.COMMENT).parquet(
            str(tmp_path / "in")
        )
        result = track_bursts(stream_df, str(tmp_path / "out"))
        bursts_per_run.append(rows(result.read(), "start_utc", "end_utc", "n_comments"))
    assert bursts_per_run[1:] == [[(0, 0, 1), (3_600, 3_600, 1)], [(0, 3_600, 3)]]
    assert len(result.log.holding("snapshots")) == 1


def test_streaming_from_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="submissions.parquet"):
        streams.stream_daily_score(spark, str(tmp_path))
