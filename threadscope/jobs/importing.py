"""Import dumps and CSV extracts into the store.

Files are processed in name order. Each file's records are cleaned, invalid records are quarantined, and rows without
a key conflict are appended. A file's rows, rejects and progress form one load, and loads are committed in order. An
interrupted and resumed import therefore produces exactly the same result as an uninterrupted one.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from threadscope.operators.cleaning import (
    clean_comments,
    clean_csv_submissions,
    clean_submissions,
    raise_on_rejects,
    validate_rows,
)
from threadscope.operators.columns import (
    values_to_dataframe,
    with_membership_flag,
    sum_columns,
    union_datasets,
    union_labelled,
)
from threadscope.operators.sizing import compact_partitions, repartition_if_small
from threadscope.schemas import (
    CSV_LINEAGE_COLUMNS,
    DUMP_LINEAGE_COLUMNS,
    LONG,
    STORED_LINEAGE_COLUMNS,
    SUBMISSION_RECORD,
    required,
)
from threadscope.sources.csv_files import scan_numbered_csv
from threadscope.sources.dumps import list_dumps, scan_zst_dumps
from threadscope.sources.files import Paths
from threadscope.sources.loads import Load, label_of
from threadscope.sources.store import COMMENT, SUBMISSION, StoredTable
from threadscope.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    running_ahead,
    scratch_scope,
)

CLEANERS = {"submission": clean_submissions, "comment": clean_comments}

_MAX_CONCURRENT_FILES = 4
_IMPORT = "import"
_FILE, _LINE = STORED_LINEAGE_COLUMNS
_COUNT_COLUMNS = ("n_lines", "n_added", "n_conflicts", "n_invalid")
_PROGRESS_SCHEMA = StructType(
    [required(_FILE), *(required(name, LONG) for name in _COUNT_COLUMNS)]
)
_REJECTED_SCHEMA = StructType(
    [required(_FILE), required(_LINE, LONG), required("reason"), required("line")]
)


def import_dumps(
    source: Paths | DataFrame,
    table: StoredTable,
    first_file: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Import compressed dumps, or a DataFrame of their numbered lines, and return the rows inserted by this run.

    The import starts at ``first_file``, which must exist. Already imported files are skipped, and each compressed dump
    is committed before the next is opened. With ``strict``, an invalid record fails the run instead of being
    quarantined.
    """
    clean_fn = CLEANERS[table.kind.name]
    if isinstance(source, DataFrame):
        return _import_table(
            source, DUMP_LINEAGE_COLUMNS, clean_fn, table, first_file, strict
        )
    load_names = []
    for file_name, path in list_dumps(
        table.spark, source, first_file, done=get_imported_dumps(table)
    ).items():
        records = clean_fn(scan_zst_dumps(table.spark, path)).withColumnsRenamed(
            dict(zip(DUMP_LINEAGE_COLUMNS, STORED_LINEAGE_COLUMNS))
        )
        [load] = table.log.begin([_IMPORT])
        _commit_load(load, file_name, _write_records(records, table, load, strict))
        load_names.append(load.name)
    return table.rows_of(load_names).withColumnsRenamed(
        dict(zip(STORED_LINEAGE_COLUMNS, DUMP_LINEAGE_COLUMNS))
    )


def import_micro_batch(lines: DataFrame, table: StoredTable, batch_id: str) -> None:
    """Import one micro-batch of streamed dump lines, with one load per dump. A dump may span multiple batches."""
    lines = materialize(lines)
    file_names = sorted(
        name for (name,) in lines.select("dump_file").distinct().collect()
    )
    committed = set(map(label_of, table.log.finished()))
    labels = {
        name: label
        for i, name in enumerate(file_names)
        if (label := f"{batch_id}-{i}") not in committed
    }
    _import_files(
        labels,
        lines,
        DUMP_LINEAGE_COLUMNS,
        CLEANERS[table.kind.name],
        table,
        strict=False,
    )


def import_csv(
    source: str | DataFrame,
    table: StoredTable,
    exclude: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Import posts from a CSV directory or its numbered rows, skipping files whose name contains ``exclude``."""
    if isinstance(source, str):
        source = scan_numbered_csv(
            table.spark, source, SUBMISSION_RECORD.names, exclude=exclude
        )
    elif exclude is not None:
        source = source.filter(~col("source_file").contains(exclude))
    return _import_table(
        source, CSV_LINEAGE_COLUMNS, clean_csv_submissions, table, None, strict
    )


def get_import_progress(table: StoredTable) -> DataFrame:
    """Return each imported file's counts of non-blank lines, inserted rows, key conflicts and invalid records."""
    return (
        table.log.read("progress", _PROGRESS_SCHEMA)
        .groupBy(_FILE)
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )


def compute_table_growth(table: StoredTable) -> DataFrame:
    """Compute each imported file's row count, timestamp range and running total from the stored rows."""
    rows = table.rows_of(table.log.holding("rows")).select(
        col(_FILE).alias("dump_file"), "created_utc"
    )
    rows_by_file = union_datasets(rows, get_imported_dumps(table)).groupBy("dump_file")
    file_stats = rows_by_file.agg(
        count("created_utc").alias("n_added"),
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"),
    )
    return file_stats.selectExpr(
        "*", "sum(n_added) over (order by dump_file) as n_stored"
    )


def build_store(
    spark: SparkSession, submission_dumps: str, comment_dumps: str, store_path: str
) -> DataFrame:
    """Import post and comment dump directories into a store, and return :func:`compute_table_growth` for both."""
    growth_by_kind = {}
    for kind, dump_dir in ((SUBMISSION, submission_dumps), (COMMENT, comment_dumps)):
        table = StoredTable(spark, store_path, kind)
        import_dumps(dump_dir, table)
        growth_by_kind[kind.name] = compute_table_growth(table)
    return union_labelled("kind", **growth_by_kind)


def get_imported_dumps(table: StoredTable) -> DataFrame:
    """Return the name of every imported ``dump_file``."""
    return table.log.read("progress", _PROGRESS_SCHEMA).select(
        col(_FILE).alias("dump_file")
    )


def get_rejected_records(table: StoredTable) -> DataFrame:
    """Return every rejected record with its raw line and rejection reason."""
    return table.log.read("rejected", _REJECTED_SCHEMA).drop("load")


def _import_table(
    df: DataFrame,
    lineage_cols: Sequence[str],
    clean_fn: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    first_file: str | None,
    strict: bool,
) -> DataFrame:
    file_col = col(lineage_cols[0])
    file_names = (
        df.filter(file_col >= (first_file or ""))
        .select(file_col.alias(_FILE))
        .distinct()
    )
    import_status = dict(
        with_membership_flag(
            file_names, get_import_progress(table), _FILE, "is_done"
        ).collect()
    )
    if first_file is not None and first_file not in import_status:
        raise FileNotFoundError(f"There is no dump named {first_file}.")

    pending_files = sorted(
        name for name, is_done in import_status.items() if not is_done
    )
    load_names = _import_files(
        dict.fromkeys(pending_files, _IMPORT), df, lineage_cols, clean_fn, table, strict
    )
    return table.rows_of(load_names).withColumnsRenamed(
        dict(zip(STORED_LINEAGE_COLUMNS, lineage_cols))
    )


def _import_files(
    labels: Mapping[str, str],
    df: DataFrame,
    lineage_cols: Sequence[str],
    clean_fn: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    strict: bool,
) -> list[str]:
    """Import files from ``df`` in order, one load per file. ``labels`` maps file names to load labels.

    Unlike a compressed dump, a DataFrame can be read twice, so key conflicts are resolved up front in one pass over
    all files. The files are then independent, and the next few can be written while the current one is committed.
    """
    if not labels:
        return []
    # Repartition small inputs only for the all-files pass. Per-file passes saturate the cores by running concurrently.
    renames = dict(zip(lineage_cols, STORED_LINEAGE_COLUMNS))
    repartitioned, records = (
        clean_fn(source).withColumnsRenamed(renames)
        for source in (repartition_if_small(df), df)
    )
    loads = dict(zip(labels, table.log.begin(labels.values())))
    with scratch_scope():
        decisions = table.judge(
            validate_rows(
                repartitioned.filter(col(_FILE).isin(*labels)), STORED_LINEAGE_COLUMNS
            )[0]
        )
        decision_counts = dict(decisions.groupBy(_FILE).count().collect())

        def write_file(name: str) -> list[int]:
            file_records, file_decisions = (
                frame.filter(col(_FILE) == name) for frame in (records, decisions)
            )
            return _write_records(
                file_records,
                table,
                loads[name],
                strict,
                file_decisions,
                decision_counts.get(name, 0),
            )

        with running_ahead(
            table.spark,
            (partial(write_file, name) for name in loads),
            _MAX_CONCURRENT_FILES,
        ) as results:
            for (name, load), counts in zip(loads.items(), results):
                _commit_load(load, name, counts)
    return [load.name for load in loads.values()]


def _write_records(
    records: DataFrame,
    table: StoredTable,
    load: Load,
    strict: bool,
    decisions: DataFrame | None = None,
    n_decisions: int = 0,
) -> list[int]:
    """Write one file's rows and rejects, release their scratch space, and return its ``_COUNT_COLUMNS`` values."""
    with scratch_scope():
        records, metrics = materialize_with_metrics(
            records, n_lines=count("*"), n_invalid=count("reason")
        )
        valid, rejected = validate_rows(records, STORED_LINEAGE_COLUMNS)
        if strict:
            raise_on_rejects(rejected, STORED_LINEAGE_COLUMNS)
        inserted, _ = run_concurrently(
            table.spark,
            lambda: table.insert(valid, load=load, decisions=decisions),
            lambda: load.write("rejected", compact_partitions(rejected)),
        )
    n_lines = metrics["n_lines"]
    n_invalid = metrics["n_invalid"]
    n_added = (
        inserted.count()
        if decisions is None
        else table.n_admitted(n_lines - n_invalid, n_decisions)
    )
    return [n_lines, n_added, n_lines - n_invalid - n_added, n_invalid]


def _commit_load(load: Load, file_name: str, counts: Sequence[int]) -> None:
    progress = values_to_dataframe(load.log.spark, [file_name], _FILE)
    load.write(
        "progress",
        progress.selectExpr(
            "*", *(f"{n:d}L as {column}" for n, column in zip(counts, _COUNT_COLUMNS))
        ),
    )
    load.log.finish(load)
