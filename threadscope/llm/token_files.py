"""Read and write a corpus as compressed token ids, sorted by ascending ``doc_id``.

The files are Parquet, so they work with Spark's commit protocol and any file system it supports. Each file is a shard,
and each row is a frame of complete documents:

- ``shard`` and ``start``: the shard index and the frame's token offset within the shard
- ``doc_ids`` and ``lengths``: the id and token count of each document
- ``blocks``: the concatenated token ids, encoded in the block format of :mod:`threadscope.llm.range_coder`
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    percentile_approx,
    spark_partition_id,
)

from threadscope.llm.batches import (
    get_bytes_and_offsets,
    chunk_by_size,
    prepare_for_udf,
    from_bytes,
    coalesce_batches,
    make_list_array,
    sizes_to_offsets,
    text_or_empty,
)
from threadscope.llm.range_coder import (
    IDS_PER_BLOCK,
    IDS_PER_BATCH,
    decode_blocks,
    encode_blocks,
)
from threadscope.llm.tokenizing import make_row_encoder
from threadscope.operators.columns import literal_array
from threadscope.operators.ranking import bucket_index
from threadscope.operators.sizing import estimated_bytes, shuffle_partitions
from threadscope.operators.skew import Salt
from threadscope.sources.files import escape_glob

FRAME_SCHEMA = "shard int, start long, doc_ids array<long>, lengths array<long>, blocks array<binary>"

_IDS_PER_FRAME = 4 * IDS_PER_BLOCK
_MIN_SHARD_BYTES = 1 << 20

# Frames are large and already compressed. Small row groups limit the batch size on read.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    n_shards: int | None = None,
) -> None:
    """Tokenize each text without truncation, append ``end_id``, and write the token ids to the new directory ``path``.

    A null or empty text produces only ``end_id``, and a very long text spans multiple blocks. Every row is written:
    a null ``doc_id`` sorts as the minimum long, and rows with the same ``doc_id`` are sorted by text within a shard. A
    skewed ``doc_id`` whose rows fill several shards is salted across them by a hash of the text. Other columns are
    ignored. Empty input produces a directory with no frames.
    """
    encode_rows = make_row_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for rows in coalesce_batches(encode_rows(batches), _count_ids, IDS_PER_BATCH):
            yield _to_frames(rows, start)
            start += _count_ids(rows)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    n_shards = n_shards or min(
        estimated_bytes(docs) // _MIN_SHARD_BYTES + 1, shuffle_partitions(docs)
    )
    frames = _partition_by_shard(texts, n_shards).mapInArrow(
        encode_frames, FRAME_SCHEMA.removeprefix("shard int, ")
    )
    frames.select(spark_partition_id().alias("shard"), "*").write.options(
        **_FILE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block fails the read.
    """
    frames = spark.read.schema(FRAME_SCHEMA).parquet(escape_glob(path))
    frame_length = aggregate(
        "lengths", lit(0).cast("long"), lambda total, length: total + length
    )
    sizes = dict(frames.groupBy("shard").agg(F.sum(frame_length)).collect())
    shard_starts = sizes_to_offsets(
        np.array(
            [sizes.get(shard, 0) for shard in range(max(sizes, default=0))], np.int64
        )
    )
    rebased = frames.withColumn(
        "start",
        col("start") + literal_array(shard_starts.tolist(), "long")[col("shard")],
    )
    return rebased.mapInArrow(
        _read_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _partition_by_shard(texts: DataFrame, n_shards: int) -> DataFrame:
    """Repartition the texts into one sorted partition per shard.

    Bounds are computed from the ids alone, because Spark's range partitioning would scan all texts an extra time.
    """
    texts = texts.withColumn("key", coalesce("doc_id", lit(-(2**63))))
    quantiles = percentile_approx(
        "key", [shard / n_shards for shard in range(1, n_shards + 1)], 20 * n_shards
    )
    upper_bounds = texts.agg(quantiles).first()[0] or []
    salt = Salt(
        texts.schema["key"],
        {key: count for key, count in Counter(upper_bounds).items() if count > 1},
        "part",
    )
    shard = bucket_index(col("key"), upper_bounds[:-1]) + col("part")
    shards = salt.spread(prepare_for_udf(texts), "text").repartitionById(
        n_shards, shard
    )
    return shards.select("doc_id", "text").sortWithinPartitions("doc_id", "text")


def _count_ids(rows: pa.RecordBatch) -> int:
    return len(get_bytes_and_offsets(rows["ids"])[0]) // 4


def _to_frames(rows: pa.RecordBatch, start: int) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(rows["ids"])
    ids, offsets = data.view("<u4"), offsets // 4
    lengths = np.diff(offsets)
    frame_bounds = np.array(
        [frame.start for frame in chunk_by_size(lengths, _IDS_PER_FRAME)] + [len(rows)]
    )
    frames = np.split(ids, offsets[frame_bounds[1:-1]])
    blocks = [
        np.split(frame, range(IDS_PER_BLOCK, len(frame), IDS_PER_BLOCK))
        for frame in frames
    ]
    encoded = pa.array(
        encode_blocks([block for frame in blocks for block in frame]), pa.binary()
    )
    return pa.record_batch(
        {
            "start": start + offsets[frame_bounds[:-1]],
            "doc_ids": make_list_array(frame_bounds, rows["doc_id"]),
            "lengths": make_list_array(frame_bounds, lengths),
            "blocks": make_list_array(
                sizes_to_offsets(np.array([len(frame) for frame in blocks])), encoded
            ),
        }
    )


def _read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_slices = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for frames in coalesce_batches(
        row_slices,
        lambda frame: pc.sum(frame["lengths"].flatten()).as_py(),
        IDS_PER_BATCH,
    ):
        ids = np.concatenate(decode_blocks(frames["blocks"].flatten().to_pylist()))
        lengths = frames["lengths"].flatten().to_numpy()
        n_docs = pc.list_value_length(frames["lengths"]).to_numpy()
        offsets = sizes_to_offsets(lengths)
        offset_deltas = (
            frames["start"].to_numpy() - offsets[sizes_to_offsets(n_docs)[:-1]]
        )
        yield pa.record_batch(
            {
                "doc_id": frames["doc_ids"].flatten(),
                "start": offsets[:-1] + np.repeat(offset_deltas, n_docs),
                "n_tokens": lengths,
                "ids": from_bytes(ids, 4 * offsets).cast(pa.binary()),
            }
        )
