"""Manage intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage in a way that tolerates executor loss. It also gives Spark accurate
size statistics, so a later join broadcasts the result only if it really is small.
"""

import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from threadscope.sources.files import escape_glob, resolve_hadoop_path

log = logging.getLogger(__name__)

_SCRATCH_PREFIX = "threadscope-scratch-"

_lock = threading.RLock()
_scratch_roots: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_written_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_tables_in_scope: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on a single machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        # :func:`checkpoint` may have set this to a scratch directory, where outputs would be deleted on exit.
        return checkpoint_dir.split(f"/{_SCRATCH_PREFIX}")[0].rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for temporary files that are deleted when the application exits."""
    with _lock:
        if spark.sparkContext not in _scratch_roots:
            _scratch_roots[spark.sparkContext] = _make_temporary_folder(
                spark, get_shared_folder(spark)
            )
        return f"{_scratch_roots[spark.sparkContext]}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it when the block exits."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, label: str
) -> str:
    """Return ``output_path`` if given, otherwise a unique path under the shared directory."""
    path = (
        output_path
        or f"{get_shared_folder(spark)}/threadscope-output/{label}-{uuid.uuid4().hex[:12]}"
    )
    log.info("%s writes to %s", label, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet files and return a DataFrame that reads them back."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    table = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    _written_tables[table] = path
    _tables_in_scope.get([]).append(table)
    return table


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics computed during the write."""
    observed_df, observation = observed(df, **metrics)
    return materialize(observed_df), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    table, metrics = materialize_with_metrics(df, n_rows=count("*"))
    return table, metrics["n_rows"]


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables created by :func:`materialize`. Other DataFrames are ignored."""
    for table in tables:
        path = _written_tables.pop(table, None)
        if path is not None:
            file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all tables materialized in the block on exit, so they do not accumulate in long-running jobs."""
    tables: list[DataFrame] = []
    token = _tables_in_scope.set(tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        release(*tables)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Unlike :func:`materialize`, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    with _lock:
        path = new_scratch_path(df.sparkSession, "checkpoints")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
    return df.checkpoint()


def observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with running_ahead(spark, actions, len(actions)) as results:
        return list(results)


@contextmanager
def running_ahead(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int
) -> Iterator[Iterator[Any]]:
    """Run actions in a thread pool and yield an ordered iterator of results. Queued actions are cancelled on exit."""
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        yield (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def _make_temporary_folder(spark: SparkSession, parent_dir: str) -> str:
    """Create a unique temporary directory that is deleted when the application exits."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{parent_dir}/{_SCRATCH_PREFIX}{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()
