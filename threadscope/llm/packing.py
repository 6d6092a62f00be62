"""Pack documents into training sequences with best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost. With attention masked at document
boundaries, the attention cost is the sum of the squared piece lengths.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from threadscope.llm.batches import (
    get_bytes_and_offsets,
    prepare_for_udf,
    from_bytes,
    materialize_join_keys,
    sizes_to_offsets,
    concat_ranges,
    text_or_empty,
)
from threadscope.llm.tokenizing import make_row_encoder
from threadscope.operators.sizing import shuffle_partitions
from threadscope.workspace import materialize_with_count

_PLACEMENT_COLUMNS = ("sequence_id", "offset")

# Maximum number of identical rows that may share a shuffle key. Larger groups are salted to avoid skewed pools.
_MAX_DUPLICATE_RUN = 64


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence, and the weight of each remaining capacity in the best-fit score.

    ``attention`` is a fraction of the attention cost of a single full-length piece.
    """

    tokens: int = 1024
    documents: int = 64
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("Every capacity must be positive.")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = SequenceCapacity.tokens,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split only the documents that exceed ``max_tokens``.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    The first piece holds the remainder and all others are full-length. A null or empty text yields only ``end_id``.
    Each row is treated as a separate document, even if its id is duplicated. Other columns are ignored.
    """
    encode_rows = make_row_encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode_rows(batches):
            data, offsets = get_bytes_and_offsets(batch["ids"])
            n_full, remainder = np.divmod(np.diff(offsets) // 4 - 1, max_tokens)
            doc_index = np.repeat(np.arange(len(batch)), n_full + 1)
            piece_index = concat_ranges(np.zeros_like(n_full), n_full + 1)
            length = np.where(piece_index == 0, remainder[doc_index] + 1, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": remainder[doc_index]
                    + 1
                    + piece_index * max_tokens
                    - length,
                    "length": length,
                    "ids": from_bytes(data, 4 * sizes_to_offsets(length)).cast(
                        pa.binary()
                    ),
                }
            )

    texts = prepare_for_udf(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    return texts.mapInArrow(
        split_documents, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = 16_384,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, based on its ``length``.

    Pieces are hash-partitioned on the whole row into pools of about ``pool_size``, which are packed in parallel. Each
    pool is thus a representative sample of the lengths, and the result is independent of the input partitioning.
    Heavily duplicated rows do not skew the pool sizes.

    Other columns pass through; existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are all
    packed. A null length counts as 0. A piece that exceeds a capacity limit on its own gets a dedicated sequence.
    Empty input returns no rows.
    """
    pieces, n_pieces = materialize_with_count(pieces.drop(*_PLACEMENT_COLUMNS))

    # Before packing, sequence_id holds the pool id and offset holds the tie-breaker for pieces of equal length.
    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("offset", "ascending")])
        sequence_ids, offsets = pack_best_fit(
            pool["length"].fill_null(0).to_numpy(), capacity
        )
        sequence_ids += pool["sequence_id"][0].as_py() << 32
        passthrough = pool.drop_columns(_PLACEMENT_COLUMNS)
        return passthrough.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    n_pools = n_pieces // pool_size + 1
    pooled = _assign_shuffle_keys(pieces, pool_size).selectExpr(
        "piece.*", f"pmod(draw, {n_pools:d}) as sequence_id", "draw as offset"
    )
    schema = StructType(
        [
            *pieces.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return pooled.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``lengths`` in offset order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return the sequence id and offset of each.

    Among the sequences where it fits all three limits, a piece goes to the one left with the smallest weighted norm of
    remaining capacity. Ties go to the earliest sequence. If none fits, a new sequence is opened.
    """
    limits = np.array(
        [
            capacity.tokens,
            capacity.documents,
            int(capacity.attention * capacity.tokens**2),
        ]
    )
    scale = np.array(capacity.weights) / np.maximum(limits, 1).astype(float) ** 2
    lengths = lengths.astype(np.int64)
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_open = 0
    for piece_index, demand in enumerate(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    ):
        sequence_id = n_open
        candidates = (remaining[0, :n_open] >= demand[0]).nonzero()[0]
        if len(candidates):
            residual = remaining.take(candidates, axis=1) - demand[:, None]
            norms = np.where(
                residual.min(axis=0) >= 0,
                (scale[:, None] * residual * residual).sum(axis=0),
                np.inf,
            )
            best = norms.argmin()
            if norms[best] < np.inf:
                sequence_id = candidates[best]
        sequence_ids[piece_index], offsets[piece_index] = (
            sequence_id,
            capacity.tokens - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
        n_open = max(n_open, sequence_id + 1)
    return sequence_ids, offsets


def _assign_shuffle_keys(pieces: DataFrame, chunk_size: int) -> DataFrame:
    """Return each row as a ``piece`` struct with a deterministic pseudo-random shuffle key, ``draw``.

    Identical rows hash to the same key, so heavily duplicated rows are salted. Each group is shuffled as one row with
    a count, then exploded again with the copy index as the salt, in chunks that are spread across tasks.
    """
    keyed = pieces.select(xxhash64("*").alias("draw"), struct("*").alias("piece"))
    hot_keys = materialize_join_keys(
        keyed.groupBy("draw")
        .count()
        .filter(col("count") > _MAX_DUPLICATE_RUN)
        .select("draw")
    )
    if hot_keys.isEmpty():
        return keyed
    duplicate_counts = (
        keyed.join(hot_keys, "draw", "left_semi").groupBy("draw", "piece").count()
    )
    chunks = duplicate_counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {chunk_size:d})) as first"
    )
    chunks = chunks.repartition(shuffle_partitions(pieces), "draw", "first")
    copies = chunks.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {chunk_size:d}, count) - 1)) as copy",
    )
    return keyed.join(hot_keys, "draw", "left_anti").union(
        copies.select(xxhash64("draw", "copy"), "piece")
    )
