"""Batch text processing within a Spark task: size-bounded chunking, byte access and tokenization on Arrow arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, lit, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from threadscope.operators.sizing import repartition_if_small
from threadscope.workspace import materialize_with_count

BATCH_BYTES = 8 << 20
MAX_BROADCAST_KEYS = 2_000_000

# A chunk's intermediate arrays are about 20x the size of its text, and are fastest when they fit in the CPU cache.
CHUNK_BYTES = 512 << 10

# The Fibonacci hashing multiplier, which mixes a 64-bit value into its high bits.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def prepare_for_udf(docs: DataFrame) -> DataFrame:
    """Prepare documents for a Python UDF by repartitioning small inputs and capping the Arrow batch size.

    Several copies of each batch are held outside the JVM heap, so this lowers the session's Arrow batch size limit
    if it exceeds ``BATCH_BYTES``. Results are unaffected.
    """
    spark = docs.sparkSession
    if spark._jconf.arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return repartition_if_small(docs)


def map_texts(
    text: Column | str,
    map_fn: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text with an Arrow UDF.

    ``map_fn`` receives whole texts in chunks of about ``chunk_bytes``, with nulls replaced by empty strings.
    """

    def analyse_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts, chunk_bytes):
                yield map_fn(texts[chunk]).cast(return_type)

    return arrow_udf(analyse_texts, from_arrow_type(return_type))(text_or_empty(text))


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def row_key() -> Column:
    """Return a compact, non-null document join key that distinguishes different texts with the same id."""
    return xxhash64("doc_id", text_or_empty())


def row_identity(key: Column) -> Column:
    """Pair ``key`` with ``doc_id`` for joins that remove documents, since hashes collide across billions of rows."""
    return struct("doc_id", key.alias("key"))


def materialize_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize row keys for a join with the documents, broadcasting them if within ``MAX_BROADCAST_KEYS``.

    Broadcasting even a large key set is far cheaper than shuffling the texts, which is required above that limit.
    """
    keys, n_keys = materialize_with_count(keys)
    return broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split texts into slices of about ``chunk_bytes``. A per-row overhead bounds row counts even for empty texts."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 64, chunk_bytes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into contiguous slices, each exceeding ``limit`` by less than the size of its last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*chunk_starts, len(sizes)])]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], int],
    min_size: int,
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until they reach ``min_size``, using the system pool so NumPy can reuse the memory."""
    buffered, total_size = [], 0
    for batch in batches:
        buffered.append(batch)
        total_size += size_fn(batch)
        if total_size >= min_size:
            merged = pa.concat_batches(buffered, pa.system_memory_pool())
            buffered = []
            total_size = 0
            yield merged
    if buffered:
        yield pa.concat_batches(buffered, pa.system_memory_pool())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the last item's end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def make_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, and the value offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`get_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class Words:
    """A batch of tokenized, ASCII-lowercased texts. The words of text ``i`` are ``values[first[i] : first[i + 1]]``."""

    values: pa.Array
    first: np.ndarray
    _bounds: np.ndarray
    _text_starts: np.ndarray
    _continuations: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, digits: bool) -> "Words":
        """Tokenize texts into runs of ASCII letters, non-ASCII characters and, if ``digits`` is set, digits."""
        data, offsets = get_bytes_and_offsets(
            pc.ascii_lower(
                pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
            )
        )
        is_word_byte = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
        if digits:
            is_word_byte |= data - np.uint8(ord("0")) < 10
        bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2)
        values = from_bytes(
            data[is_word_byte], sizes_to_offsets(bounds[:, 1] - bounds[:, 0])
        )
        return cls(
            values,
            np.searchsorted(bounds[:, 0], offsets),
            bounds,
            offsets,
            np.flatnonzero(data >> 6 == 2),
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def extent(self, first_words: np.ndarray, last_words: np.ndarray) -> np.ndarray:
        """Return the start and exclusive end offsets of word spans, in code points relative to their texts."""
        text_starts = self._text_starts[self.text_of(first_words)]
        offsets = np.stack(
            [text_starts, self._bounds[first_words, 0], self._bounds[last_words, 1]]
        )
        offsets -= np.searchsorted(self._continuations, offsets)
        return offsets[1:] - offsets[0]


class Vocabulary:
    """A per-task cache of word ids, so that expensive work runs roughly once per distinct word.

    The cache is direct-mapped: each word hashes to one slot, which stores its bytes and id. A word that was evicted,
    or is too long for a slot, is a cache miss. Unlike a dict, it supports vectorized lookups over an array of words.
    """

    _FIRST_PLACES, _MOST_PLACES, _WORD_BYTES = 1 << 19, 1 << 21, 24

    def __init__(self) -> None:
        self._places = np.zeros((self._FIRST_PLACES, 4), np.int64)
        self._n_learned = 0
        # Pad words with 0xFF, which never occurs in UTF-8.
        self._filling = np.triu(
            np.full((self._WORD_BYTES + 1, self._WORD_BYTES), 0xFF, np.uint8)
        ).view(np.int64)

    def number(
        self, words: pa.Array, assign_ids: Callable[[pa.Array], np.ndarray]
    ) -> np.ndarray:
        """Return the id of each word. ``assign_ids`` receives the distinct uncached words and returns their ids."""
        data, offsets = get_bytes_and_offsets(words)
        sizes = np.diff(offsets)
        windows = np.ndarray(
            len(data) + 1,
            f"V{self._WORD_BYTES}",
            np.pad(data, (0, self._WORD_BYTES)),
            strides=(1,),
        )
        keys = windows[offsets[:-1]].view(np.int64).reshape(-1, 3) | self._filling.take(
            sizes, axis=0, mode="clip"
        )
        slots = self._place_of(keys)

        entries = self._places.take(slots, axis=0)
        misses = sizes >= self._WORD_BYTES
        for key_part, cached in zip(keys.T, entries.T):
            misses |= key_part != cached
        word_ids = entries[:, 3].copy()
        misses = misses.nonzero()[0]
        new_words = words.take(misses).dictionary_encode()
        word_ids[misses] = assign_ids(new_words.dictionary)[
            new_words.indices.to_numpy()
        ]
        cacheable = misses[sizes[misses] < self._WORD_BYTES]
        self._places[slots[cacheable]] = np.column_stack(
            [keys[cacheable], word_ids[cacheable]]
        )
        self._n_learned += len(new_words.dictionary)
        if len(self._places) < min(2 * self._n_learned, self._MOST_PLACES):
            cached = self._places[self._places[:, 2] != 0]
            self._places = np.zeros((self._MOST_PLACES, 4), np.int64)
            self._places[self._place_of(cached[:, :3])] = cached
        return word_ids

    def _place_of(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.view(np.uint64).T:
            hashes = (hashes ^ (hashes >> 32) ^ key_part) * GOLDEN_RATIO
        return (hashes >> (65 - len(self._places).bit_length())).view(np.int64)
