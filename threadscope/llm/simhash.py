"""Near-duplicate clustering with 64-bit SimHash fingerprints and bit-sliced Hamming distance comparisons."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
)

from threadscope.llm.batches import (
    chunk_by_size,
    prepare_for_udf,
    materialize_join_keys,
    map_texts,
    concat_ranges,
    row_identity,
    row_key,
)
from threadscope.operators.columns import union_datasets
from threadscope.operators.components import connected_components
from threadscope.operators.dedup import dedup_keep_first
from threadscope.operators.skew import salted_join
from threadscope.workspace import materialize, materialize_with_count

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 14
_BLOCKS_PER_BATCH = 1 << 14
_ALL_LANES = np.uint64(2**64 - 1)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles. Words are split on
    ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words`` words is a single shingle. A text
    that is null or has no words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )

    return map_texts(text, hash_batch, pa.int64())


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``, with no false negatives. Null and empty
    texts are treated like any other text with fingerprint 0, and long texts are not truncated. Duplicate rows each
    produce an output row. Rows with null ids are clustered too, but ``component_id`` is null only if all ids in the
    cluster are null. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, radius)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(members, component_ids, "component", "row").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each :func:`cluster_by_simhash` cluster, with all its columns.

    Ties on id are broken by a hash of the text. Exact duplicates are reduced to one row.
    """
    members = _assign_components(docs, shingle_words, radius)
    first_row = min_by("row", struct(isnull("doc_id"), "row")).alias("first")
    clusters = (
        members.groupBy("component")
        .agg(first_row, count("*").alias("size"))
        .filter("size > 1")
    )
    dup_keys = (
        salted_join(members, clusters, "component", "row")
        .groupBy("row", "first")
        .count()
    )
    dup_keys = materialize_join_keys(
        dup_keys.filter("row != first or count > 1").selectExpr(
            "row", "row = first as repeats"
        )
    )

    rows = docs.select(row_identity(row_key()).alias("row"), struct("*").alias("doc"))
    rows = rows.join(dup_keys, "row", "left")
    deduplicated = rows.filter("repeats is null")
    if not dup_keys.filter("repeats").isEmpty():
        deduplicated = deduplicated.union(
            dedup_keep_first(rows.filter("repeats"), "row", ["row"])
        )
    return deduplicated.select("doc.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = 3, max_bucket: int = 8192
) -> DataFrame:
    """Return edges between distinct fingerprints that span each near-duplicate cluster.

    The edges give the same connected components as linking every pair within Hamming distance ``radius``.

    When the bits are divided into ``radius + 1`` bands, near-duplicates match on at least one band and therefore share
    a bucket. Buckets larger than ``max_bucket`` are split recursively on the bits that still vary within them.
    """
    if not 0 <= radius < max_bucket.bit_length():
        raise ValueError(
            "Buckets can only be split down to max_bucket if that is at least 2 to the power of radius."
        )
    pending = (
        fingerprints.toDF("fingerprint")
        .distinct()
        .selectExpr("fingerprint", "0L as bucket", "-1L as varying")
    )
    pending, finalized = materialize(pending), []
    while True:
        members = _split_buckets(pending, radius + 1)
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        sizes = members.groupBy("bucket").agg(varying_bits, count("*").alias("size"))
        oversized, n_oversized = materialize_with_count(
            sizes.filter(col("size") > max_bucket).drop("size")
        )
        if not n_oversized:
            break
        members = materialize(
            salted_join(members, oversized, "bucket", "fingerprint", "left")
        )
        finalized.append(members.filter("varying is null").drop("varying"))
        pending = members.filter("varying is not null")

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, values in _iter_complete_buckets(batches):
            roots = _find_bucket_roots(buckets, values.view(np.uint64), radius)
            has_parent = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"fingerprint": values[has_parent], "other": values[roots[has_parent]]}
            )

    buckets = (
        union_datasets(*finalized, members)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
    )
    return buckets.mapInArrow(generate_edges, "fingerprint long, other long")


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return the ``doc_id``, ``row`` key, ``fingerprint`` and ``component`` of every row."""
    texts = prepare_for_udf(docs.select("doc_id", "text"))
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        texts.select("doc_id", row_identity(row_key()).alias("row"), fingerprint)
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints.select("fingerprint"), radius)
    )
    members = salted_join(
        fingerprints,
        components.toDF("fingerprint", "component"),
        "fingerprint",
        "row",
        "left",
    )
    return materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[offset : offset + _SHINGLES_PER_BATCH]
            for offset in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _split_buckets(members: DataFrame, n_bands: int) -> DataFrame:
    """Assign the ``varying`` bits to bands round-robin, and hash each fingerprint into one bucket per band."""
    bits = "filter(transform(sequence(0, 63), place -> varying & shiftleft(1L, place)), bit -> bit != 0) as bits"
    mask = f"aggregate(filter(bits, (bit, rank) -> rank % {n_bands:d} = part), 0L, (mask, bit) -> mask | bit)"
    exploded = members.selectExpr("*", bits).select(
        "*", explode(lit(list(range(n_bands)))).alias("part")
    )
    return exploded.selectExpr(
        "fingerprint", f"xxhash64(bucket, part, fingerprint & {mask}) as bucket"
    )


def _iter_complete_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield bucket ids and fingerprints from sorted batches, rechunked so that no bucket spans two chunks."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if n_complete := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :n_complete]
            buffer = buffer[:, n_complete:]
    if buffer.size:
        yield buffer


def _find_bucket_roots(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return, for each fingerprint, the lowest index in its connected component within its bucket.

    Word ``b`` of plane ``p`` holds bit ``p`` of the 64 fingerprints in block ``b``. Each fingerprint is compared with
    the blocks that hold the later fingerprints in its bucket.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )

    roots = np.arange(len(fingerprints))
    ends = np.searchsorted(buckets, buckets, side="right")
    queries = np.flatnonzero(roots + 1 < ends)
    first_block = (queries + 1) // 64
    n_blocks = (ends[queries] - 1) // 64 - first_block + 1
    for chunk in chunk_by_size(n_blocks, _BLOCKS_PER_BATCH):
        query = queries[chunk].repeat(n_blocks[chunk])
        block = concat_ranges(first_block[chunk], n_blocks[chunk])
        skip_lo, skip_hi = np.maximum(
            [query + 1 - 64 * block, 64 * (block + 1) - ends[query]], 0
        ).astype(np.uint64)
        bucket_mask = (_ALL_LANES << skip_lo) & (_ALL_LANES >> skip_hi)
        hits, lanes = _within_radius(
            planes, fingerprints[query], block, bucket_mask, radius
        )
        hit, lane = (
            np.unpackbits(lanes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .nonzero()
        )
        roots = _union_roots(roots, query[hits[hit]], 64 * block[hits[hit]] + lane)
    return roots


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query fingerprint with the selected lanes of its block.

    Returns the indices of the comparisons that have a match within ``radius``, and their masks of matching lanes.

    Each comparison tracks 64 Hamming distances in vertical counters, one word per counter bit. The counters are
    initialized to overflow when a distance exceeds the radius, which masks out that lane. Comparisons with no active
    lanes are pruned early.
    """
    n_bits = max(radius.bit_length(), 1)
    counters = [
        np.full_like(lanes, 0 if radius >> i & 1 else _ALL_LANES) for i in range(n_bits)
    ]
    indices = np.arange(len(queries))
    for plane in range(0, 64, 2):
        diff_lo, diff_hi = (
            planes[bit].take(blocks) ^ -((queries >> bit) & 1)
            for bit in (plane, plane + 1)
        )
        # Use a carry-save adder to process two bit planes at once.
        partial = counters[0] ^ diff_lo
        carry, counters[0] = (counters[0] & diff_lo) | (
            partial & diff_hi
        ), partial ^ diff_hi
        for i in range(1, n_bits):
            carry, counters[i] = counters[i] & carry, counters[i] ^ carry
        lanes = lanes & ~carry
        if plane % 8 == 6:
            active = lanes.nonzero()[0]
            indices, queries, blocks, lanes = (
                indices[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            counters = [counter[active] for counter in counters]
    return indices, lanes


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach each edge's larger root to its smaller root, then compress paths."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
