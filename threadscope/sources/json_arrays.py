"""Reader for files that each contain a single JSON array of records.

Spark's multi-line JSON reader loads a file's whole array into memory. These files can be several gigabytes, so they
are parsed incrementally instead.
"""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import Any, TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadscope.schemas import required
from threadscope.sources.files import Paths, list_files, open_text_in_task, iter_paths

_READ_CHARS = 1 << 20
_MAX_RECORD_CHARS = 1 << 28
_RECORDS_PER_BATCH = 5_000
_DELIMITER = re.compile(r"\s*([\[,\]])\s*")


def scan_json_array(
    spark: SparkSession,
    paths: Paths,
    keys: Sequence[str],
    string_key: str | None = None,
) -> DataFrame:
    """Read one row per JSON object, with a string column for each key.

    Missing or falsy values become '', strings are unchanged, and other values are serialized as compact JSON.
    If ``string_key`` is set, only objects with a string value for that key are kept.
    """

    def is_valid_record(item: Any) -> bool:
        return isinstance(item, dict) and (
            string_key is None or isinstance(item.get(string_key), str)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in iter_paths(batches):
            with open_text_in_task(path) as source:
                objects = filter(is_valid_record, _iter_array_items(source, path))
                while records := list(islice(objects, _RECORDS_PER_BATCH)):
                    columns = (
                        [_encode_value(record.get(key)) for record in records]
                        for key in keys
                    )
                    yield pa.record_batch(
                        [pa.array(values, pa.string()) for values in columns],
                        names=list(keys),
                    )

    return (
        list_files(spark, paths)
        .select("path")
        .mapInArrow(read_partition, StructType([required(key) for key in keys]))
    )


def _encode_value(value: Any) -> bytes:
    if not value:
        return b""
    text = (
        str(value)
        if type(value) in (str, int)
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )
    return text.encode(errors="replace")


def _iter_array_items(source: TextIO, path: str) -> Iterator[Any]:
    """Yield the items of a JSON array, buffering input until a trailing delimiter confirms each item is complete."""
    decoder = json.JSONDecoder()
    buffer = ""
    pos = 0
    expected_delimiters = "["
    while True:
        delimiter = _DELIMITER.match(buffer, pos)
        if delimiter and delimiter[1] in expected_delimiters:
            if delimiter[1] == "]" or (
                delimiter[1] == "[" and buffer.startswith("]", delimiter.end())
            ):
                return
            try:
                item, end = decoder.raw_decode(buffer, delimiter.end())
            except json.JSONDecodeError:
                end = None
            if end is not None and _DELIMITER.match(buffer, end):
                yield item
                pos, expected_delimiters = end, ",]"
                continue
        chunk = source.read(max(_READ_CHARS, len(buffer) - pos))
        if not chunk or len(buffer) - pos > _MAX_RECORD_CHARS:
            raise ValueError(
                f"{path} is not one JSON array; see {buffer[pos : pos + 60]!r}."
            )
        buffer, pos = buffer[pos:] + chunk, 0
