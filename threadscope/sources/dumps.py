"""Read monthly dump files as a table of numbered lines: ``dump_file``, ``line_no``, ``line``.

Dumps are not splittable and use zstd windows of up to 2 GiB, which exceeds the limit of Spark's built-in codec. Each
file is therefore streamed by a single task that only decompresses it into blocks of complete lines. The blocks are
then shuffled so that line processing is evenly distributed, regardless of the size of any one dump.
"""

import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadscope.functions.dates import parse_dump_month
from threadscope.schemas import DUMP_LINE
from threadscope.sources.files import (
    NO_MAX_FILE_AGE_OPTIONS,
    Paths,
    index_paths_by_name,
    list_files,
    escape_glob,
    open_in_task,
    iter_paths,
)

MAX_WINDOW_BYTES = 2**31
_BLOCK_BYTES = 1 << 20

# Keep reads small, because repetitive text can expand 30,000x when decompressed.
_READ_BYTES = 1 << 12


def scan_zst_dumps(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read all lines, including blank and malformed ones, numbered from 1 per file. Truncated files raise an error."""
    files = list_files(spark, paths).select("path")
    index_paths_by_name(files.inputFiles())
    blocks = files.mapInArrow(
        _read_dump_batches, "dump_file string, first_no bigint, text binary"
    )
    # Sorting clusters lines by dump file, which enables data skipping when reading the staged table.
    sorted_blocks = blocks.repartition("dump_file", "first_no").sortWithinPartitions(
        "dump_file", "first_no"
    )
    lines = sorted_blocks.selectExpr(
        "dump_file",
        "first_no",
        r"posexplode(split(string(text), '\n')) as (index, line)",
    )
    return lines.selectExpr("dump_file", "first_no + index as line_no", "line")


def stream_dump_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each dump's ``path``, with all new files in one batch. Files must be moved into ``folder`` atomically."""
    reader = spark.readStream.format("binaryFile").options(
        pathGlobFilter="*.zst", **NO_MAX_FILE_AGE_OPTIONS
    )
    files = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    ).load(folder)
    return files.select("path")


def filter_dumps(
    rows: DataFrame,
    first_file: str | None = None,
    since: str | None = None,
    done: DataFrame | None = None,
) -> DataFrame:
    """Filter to rows with ``dump_file >= first_file`` and a dump month on or after ``since``, excluding ``done``."""
    if first_file is not None:
        rows = rows.filter(col("dump_file") >= first_file)
    if since is not None:
        rows = rows.filter(
            parse_dump_month(col("dump_file")) >= lit(since).cast("date")
        )
    return (
        rows
        if done is None
        else rows.join(done.select("dump_file"), "dump_file", "left_anti")
    )


def list_dumps(
    spark: SparkSession,
    paths: Paths,
    first_file: str | None = None,
    since: str | None = None,
    done: DataFrame | None = None,
) -> dict[str, str]:
    """Map the name of each dump selected by :func:`filter_dumps` to its glob-escaped path, in name order."""
    files = list_files(spark, paths).withColumnRenamed("name", "dump_file")
    paths_by_name = index_paths_by_name(file.path for file in files.collect())
    # Require first_file to exist, since a typo would silently skip or reprocess months.
    if first_file is not None and first_file not in paths_by_name:
        raise FileNotFoundError(f"There is no dump named {first_file}.")
    selected_names = {
        file.dump_file
        for file in filter_dumps(files, first_file, since, done).collect()
    }
    return {
        name: escape_glob(path)
        for name, path in paths_by_name.items()
        if name in selected_names
    }


def scan_dump_range(
    spark: SparkSession,
    folder: str,
    first_file: str | None = None,
    since: str | None = None,
    done: DataFrame | None = None,
) -> DataFrame:
    """Read lines from the dumps selected by :func:`filter_dumps`. Other files are never opened."""
    return scan_zst_dumps(
        spark, list(list_dumps(spark, folder, first_file, since, done).values())
    )


def stage_dumps(lines: DataFrame, path: str) -> DataFrame:
    """Write numbered lines to a new, splittable Parquet table and return it."""
    lines.write.parquet(path)
    return lines.sparkSession.read.schema(DUMP_LINE).parquet(escape_glob(path))


def _read_dump_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in iter_paths(batches):
        name, first_line_no = path.rsplit("/", 1)[-1], 1
        with io.BufferedReader(open_in_task(path), 8 * _BLOCK_BYTES) as source:
            for block in _iter_line_blocks(_decompress(source, name)):
                yield pa.record_batch(
                    {"dump_file": [name], "first_no": [first_line_no], "text": [block]}
                )
                first_line_no += block.count(b"\n") + 1


def _decompress(source: BinaryIO, name: str) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor(max_window_size=MAX_WINDOW_BYTES)
    frame = None
    while data := source.read(_READ_BYTES):
        while data:
            if frame is None or frame.eof:
                frame = decompressor.decompressobj()
            yield frame.decompress(data)
            data = frame.unused_data if frame.eof else b""
    if frame is not None and not frame.eof:
        raise EOFError(f"{name} ends in the middle of a compressed frame.")


def _iter_line_blocks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Buffer chunks into blocks of complete lines, yielding each block without its trailing newline."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= _BLOCK_BYTES and b"\n" in chunk:
            block, _, buffer = buffer.rpartition(b"\n")
            yield bytes(block)
    if buffer:
        yield bytes(buffer.removesuffix(b"\n"))
