"""Incremental ingestion of dumps."""

from pyspark.sql import DataFrame

from threadscope.jobs.importing import import_micro_batch, import_dumps
from threadscope.sources.dumps import stream_dump_paths
from threadscope.sources.files import escape_glob
from threadscope.sources.loads import Load, LoadLog, label_of
from threadscope.sources.store import StoredTable
from threadscope.streaming.runner import run_stream


def ingest_incremental(
    source: str | DataFrame,
    table: StoredTable,
    checkpoint: str | None = None,
    every: str | None = None,
) -> None:
    """Ingest compressed dumps moved into a landing directory, or a stream of their numbered lines.

    Available dumps are imported one at a time in name order, regardless of size or modification time. Keys are
    checked against the table itself rather than against streaming state, so they are unique across all history,
    including batch imports. After a restart, only files that were not fully imported are read.
    """

    def import_batch(batch: DataFrame, load: Load) -> None:
        if not isinstance(source, str):
            import_micro_batch(batch, table, label_of(load.name))
        elif paths := [escape_glob(file.path) for file in batch.collect()]:
            import_dumps(paths, table)

    stream = (
        stream_dump_paths(table.spark, source) if isinstance(source, str) else source
    )
    batch_log = LoadLog(table.spark, f"{table.log.root}/arrivals")
    run_stream(
        stream,
        batch_log,
        import_batch,
        checkpoint or f"{table.log.root}/checkpoint",
        every=every,
    )
