"""Streaming aggregations over comment threads.

There are far too many threads to keep in streaming state indefinitely. Instead, each micro-batch is reduced to partial
aggregates, which are persisted and can be merged in any order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, when
from pyspark.sql.types import StructType

from threadscope.functions.dates import epoch_to_day
from threadscope.operators.activity import (
    BURST_GAP_SECONDS,
    to_singleton_bursts,
    merge_bursts,
    merge_slots,
)
from threadscope.operators.columns import sum_columns, union_datasets
from threadscope.operators.joins import comments_for_submissions
from threadscope.operators.sizing import compact_partitions
from threadscope.operators.skew import salted_join
from threadscope.schemas import COMMENT_EXPORT, COUNTER, LONG, required
from threadscope.sources.csv_files import scan_csv, sink_csv
from threadscope.sources.files import escape_glob
from threadscope.sources.loads import Load, LoadLog
from threadscope.streaming.runner import ResultTable, run_stream
from threadscope.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

FIRST_HOUR_SECONDS = 3_600

_THREAD_DAY_SCHEMA = "submission_id string, day date, n_comments bigint, score bigint"
_EARLY_TOTALS_SCHEMA = (
    "submission_id string, n_comments bigint, score bigint, first_delay bigint"
)
_PENDING_COMMENT_SCHEMA = StructType(
    [
        required("id"),
        required("submission_id"),
        required("created_utc", LONG),
        required("score", COUNTER),
    ]
)


def track_bursts(
    comments: DataFrame,
    output_path: str,
    gap: int = BURST_GAP_SECONDS,
    trigger_interval: str | None = None,
) -> ResultTable:
    """Incrementally update each thread's comment bursts in ``output_path``. A late comment may merge two bursts."""
    singleton_bursts = to_singleton_bursts(comments)
    merge = partial(merge_slots, gap=gap)
    finalize = partial(merge_bursts, gap=gap)
    result = ResultTable(
        LoadLog(comments.sparkSession, output_path),
        singleton_bursts.schema,
        merge,
        finalize,
    )
    run_stream(
        singleton_bursts,
        result.log,
        lambda batch, load: result.add(merge(batch), load),
        every=trigger_interval,
    )
    return result


def track_discussion(
    comments: DataFrame,
    submissions: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
) -> ResultTable:
    """Stream comments on the given submissions to CSV and incrementally update their totals per thread and day."""
    spark = comments.sparkSession
    result = ResultTable(
        LoadLog(spark, output_path),
        StructType.fromDDL(_THREAD_DAY_SCHEMA),
        _aggregate_thread_days,
    )
    submission_ids = materialize(compact_partitions(submissions.select("id")))

    def write_batch(batch: DataFrame, load: Load) -> None:
        batch = materialize(
            compact_partitions(comments_for_submissions(batch, submission_ids))
        )
        day = epoch_to_day(col("created_utc")).alias("day")
        comment_metrics = batch.select(
            col("link_id").alias("submission_id"),
            day,
            lit(1).alias("n_comments"),
            "score",
        )
        run_concurrently(
            spark,
            lambda: sink_csv(batch, load.folder("comments")),
            lambda: result.add(result.merge(comment_metrics), load),
        )

    run_stream(
        comments.select(COMMENT_EXPORT.names),
        result.log,
        write_batch,
        every=trigger_interval,
    )
    return result


def read_exported_comments(load_log: LoadLog) -> DataFrame:
    """Read the comments exported by :func:`track_discussion`. Each comment appears once."""
    paths = [
        escape_glob(Load(load_log, name).folder("comments"))
        for name in load_log.holding("comments")
    ]
    return scan_csv(load_log.spark, paths, COMMENT_EXPORT)


def track_early_comments(
    submissions: DataFrame,
    comments: DataFrame,
    output_path: str,
    window_seconds: int = FIRST_HOUR_SECONDS,
    trigger_interval: str | None = None,
) -> ResultTable:
    """Incrementally aggregate the comments made within ``window_seconds`` of each post, regardless of arrival order.

    A stream-stream join without a watermark would keep every comment in state indefinitely and send a whole thread to
    one task. Instead, only post timestamps and pending comments (those whose post has not arrived) are stored, as
    tables. Both are filtered by time so that scans can skip older data. Once a post matches any comment in a stored
    pending batch, that batch is retired and its unmatched comments are carried forward. Post IDs must be unique.
    """
    load_log = LoadLog(comments.sparkSession, output_path)
    result = ResultTable(
        load_log, StructType.fromDDL(_EARLY_TOTALS_SCHEMA), _aggregate_early_comments
    )
    delay = col("created_utc") - col("posted_utc")

    def write_batch(batch: DataFrame, load: Load) -> None:
        batch, time_ranges = materialize_with_metrics(
            batch, posts=_time_range("is_post"), comments=_time_range("not is_post")
        )
        batch_posts = batch.filter("is_post").selectExpr(
            "submission_id", "created_utc as posted_utc"
        )
        new_posts = load.written("posts", batch_posts)
        all_posts = new_posts.unionByName(
            load_log.read("posts", new_posts.schema).drop("load")
        )
        is_recent = _in_time_range(
            "posted_utc", time_ranges["comments"], before=window_seconds
        )
        new_comments = salted_join(
            batch.filter("not is_post"),
            all_posts.filter(is_recent),
            "submission_id",
            "id",
            "left",
        )
        new_comments = materialize(
            new_comments.filter(delay.isNull() | delay.between(0, window_seconds))
        )
        unmatched = new_comments.filter(delay.isNull()).select(
            _PENDING_COMMENT_SCHEMA.names
        )
        unmatched_post_ids = unmatched.select("submission_id").distinct()
        out_of_range_posts = materialize(
            all_posts.filter(~is_recent).join(unmatched_post_ids, "submission_id")
        )
        unmatched = salted_join(
            unmatched, out_of_range_posts, "submission_id", "id", "left_anti"
        )

        pending = read_pending_comments(load_log).filter(
            _in_time_range("created_utc", time_ranges["posts"], after=window_seconds)
        )
        matched_pending = materialize(
            salted_join(pending, new_posts, "submission_id", "id")
        )
        retired_loads = load.written(
            "retired", matched_pending.select(col("load").alias("name")).distinct()
        )
        retired_comments = load_log.read(
            "waiting",
            _PENDING_COMMENT_SCHEMA,
            [row.name for row in retired_loads.collect()],
        ).drop("load")
        load.write(
            "waiting",
            unmatched.union(
                salted_join(
                    retired_comments, all_posts, "submission_id", "id", "left_anti"
                )
            ),
        )

        early_comments = union_datasets(new_comments, matched_pending).filter(
            delay.between(0, window_seconds)
        )
        result.add(
            _aggregate_early_comments(
                early_comments.withColumns({"n_comments": lit(1), "first_delay": delay})
            ),
            load,
        )

    events = union_datasets(
        submissions.selectExpr(
            "id", "id as submission_id", "created_utc", "true as is_post"
        ),
        comments.selectExpr(
            "id", "link_id as submission_id", "created_utc", "score", "false as is_post"
        ),
    )
    run_stream(events, load_log, write_batch, every=trigger_interval)
    return result


def read_pending_comments(load_log: LoadLog) -> DataFrame:
    """Read the comments whose post :func:`track_early_comments` has not yet seen, with their source ``load``."""
    retired_loads = {
        row.name
        for row in load_log.read("retired", StructType([required("name")])).collect()
    }
    return load_log.read(
        "waiting",
        _PENDING_COMMENT_SCHEMA,
        [name for name in load_log.holding("waiting") if name not in retired_loads],
    )


def _time_range(condition: str) -> Column:
    event_time = when(expr(condition), col("created_utc"))
    return array(F.min(event_time), F.max(event_time))


def _in_time_range(
    column: str, time_range: Sequence[int | None], before: int = 0, after: int = 0
) -> Column:
    start, end = time_range
    return (
        lit(False)
        if start is None
        else col(column).between(start - before, end + after)
    )


def _aggregate_thread_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("submission_id", "day").agg(*sum_columns("n_comments", "score"))


def _aggregate_early_comments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("submission_id").agg(
        *sum_columns("n_comments", "score"), F.min("first_delay").alias("first_delay")
    )
