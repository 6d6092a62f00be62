"""Document fingerprints that embed edit distance into Hamming distance using shared random walks (CGK embedding).

At each step, a walk emits its current character, and a random bit that depends only on the step and the character
determines whether it advances. When an edit misaligns two texts, their walks drift until they realign and then stay in
sync (Chakraborty, Goldenberg and Koucký, 2016). A fingerprint stores a few sampled steps from several walks. Texts that
match on a full band of samples become candidate pairs, which are verified by their exact edit distance.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import count
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    col,
    explode,
    lit,
    md5,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from threadscope.llm.batches import (
    to_code_points,
    map_texts,
    sizes_to_offsets,
    text_or_empty,
)
from threadscope.operators.columns import with_column_computed_once
from threadscope.operators.sizing import repartition_if_small
from threadscope.operators.skew import salted_inner_join, salted_join
from threadscope.workspace import materialize

# Use large chunks, since the step count per chunk depends on its longest text. Chunks need two bytes per character.
_CHUNK_BYTES = 24 << 20
_STEPS_PER_ROUND = 128
_MAX_STEPS = 1 << 33


@dataclass(frozen=True)
class EditEmbedding:
    """Edit distance embedding that takes ``samples`` one-byte samples from each of ``walks`` random walks.

    Samples are grouped into LSH bands of ``band_samples``. Fingerprints are comparable only if their settings match.
    """

    walks: int = 6
    samples: int = 24
    band_samples: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.samples % self.band_samples:
            raise ValueError("The samples of a walk must divide into whole bands.")

    def fingerprint(self, text: Column | str) -> Column:
        """Fingerprint a text of any length by sampling uniformly over each walk. Null or empty text yields zeros."""
        return map_texts(text, self._embed, pa.binary(), _CHUNK_BYTES)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching samples in two fingerprints (1 minus the normalised Hamming distance)."""
        positions = sequence(lit(1), lit(self.walks * self.samples))
        matches = F.filter(
            positions, lambda pos: substring(left, pos, 1) == substring(right, pos, 1)
        )
        return size(matches) / size(positions)

    def bands(self, fingerprint: Column) -> Column:
        """Return an array with one hash per fingerprint band."""
        starts = range(1, self.walks * self.samples + 1, self.band_samples)
        return array(
            *(
                xxhash64(lit(pos), substring(fingerprint, pos, self.band_samples))
                for pos in starts
            )
        )

    def verified_distance(
        self,
        texts: tuple[Column, Column],
        fingerprints: tuple[Column, Column],
        max_edits: int,
    ) -> Column:
        """Return the edit distance, or null if the fingerprints share no band or the distance exceeds ``max_edits``."""
        is_candidate = arrays_overlap(*map(self.bands, fingerprints))
        return edit_distance(
            *(when(is_candidate, text_or_empty(text)) for text in texts), max_edits
        )

    def _sampled_steps(self) -> dict[int, list[tuple[int, int]]]:
        """Map each step to the (walk, sample) slots it overwrites.

        Step ``n`` replaces a sample with probability ``1 / (n + 1)``, as in reservoir sampling, but all texts share the
        same random draws. Walks of similar length therefore sample mostly the same steps.
        """
        rng = Random(self.seed)
        slots_by_step = defaultdict(list)
        for slot in np.ndindex(self.walks, self.samples):
            step = 0
            while step < _MAX_STEPS:
                slots_by_step[step].append(slot)
                step = int((step + 1) / (1 - rng.random()))
        return slots_by_step

    def _embed(self, texts: pa.Array) -> pa.Array:
        # Encode characters as odd numbers and end each text with a 0 sentinel, which a walk never advances past.
        offsets = sizes_to_offsets(np.array([len(text.as_py()) + 1 for text in texts]))
        symbols = np.zeros(offsets[-1], np.uint16)
        for text, start, end in zip(texts, offsets, offsets[1:]):
            symbols[start : end - 1] = 2 * to_code_points(text.as_py()) + 1

        rng = np.random.PCG64(self.seed)
        slots_by_step = self._sampled_steps()
        salts = np.tile(rng.random_raw(self.walks).astype(np.uint16) | 1, len(texts))
        fingerprints = np.zeros((self.walks, self.samples, len(texts)), np.uint8)
        active_rows = np.arange(len(texts))
        positions = offsets[:-1].repeat(self.walks)
        steps = count()
        top_bit = np.uint16(15)
        while len(active_rows):
            salts = salts[: len(positions)]
            for multiplier, step in zip(
                rng.random_raw(_STEPS_PER_ROUND).astype(np.uint16) | 1, steps
            ):
                hashes = symbols.take(positions)
                hashes *= salts
                hashes *= multiplier
                for walk, sample in slots_by_step.get(step, ()):
                    walk_hashes = hashes[walk :: self.walks]
                    fingerprints[walk, sample, active_rows[walk_hashes != 0]] = (
                        walk_hashes[walk_hashes != 0] >> 8
                    )
                hashes >>= top_bit
                positions += hashes
            positions = positions.reshape(-1, self.walks)
            is_active = symbols[positions].any(axis=1)
            active_rows = active_rows[is_active]
            positions = positions[is_active].ravel()
        return pa.array(
            [row.tobytes() for row in fingerprints.reshape(-1, len(texts)).T],
            pa.binary(),
        )


def search_edited_copies(
    queries: DataFrame,
    docs: DataFrame,
    max_edits: int = 32,
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Find documents within ``max_edits`` edits of each query, returning ``query_id``, ``doc_id`` and ``distance``.

    Both inputs need ``doc_id`` and ``text`` columns; other columns are ignored. Each input is deduplicated by text,
    keeping the smallest id, so duplicates cause no join fan-out. Null texts are treated as empty strings.

    Reported distances are exact, and identical texts are always found. Near-duplicates are found only if they share a
    band, which is more likely with fewer edits per character. The result is empty if either input is empty.
    """

    def build_index(df: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
        deduplicated = df.groupBy(text_or_empty().alias("text")).agg(
            F.min("doc_id").alias(f"{side}_id")
        )
        fingerprinted = repartition_if_small(deduplicated).withColumns(
            {side: md5("text"), "print": embedding.fingerprint("text")}
        )
        fingerprinted = materialize(
            fingerprinted.withColumnRenamed("text", f"{side}_text")
        )
        return fingerprinted.drop("print"), fingerprinted.select(
            side, explode(embedding.bands(col("print"))).alias("band")
        )

    (query_texts, query_bands), (doc_texts, doc_bands) = build_index(
        queries, "query"
    ), build_index(docs, "doc")
    pairs = materialize(
        salted_inner_join(query_bands, doc_bands, "band", "query", "doc")
        .drop("band")
        .distinct()
    )
    pairs = salted_join(
        salted_join(pairs, query_texts, "query", "doc"), doc_texts, "doc", "query"
    )
    pairs = with_column_computed_once(
        pairs, "distance", edit_distance(col("query_text"), col("doc_text"), max_edits)
    )
    return pairs.filter("distance is not null").select("query_id", "doc_id", "distance")


def edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Compute the Levenshtein distance over code points in linear time.

    Returns null if either text is null or the distance exceeds ``max_edits``.
    """

    def compute_distances(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = (
            (left_text.as_py(), right_text.as_py())
            for left_text, right_text in zip(left_texts, right_texts)
        )
        return pa.array(
            [
                None if None in pair else _bounded_levenshtein(*pair, max_edits)
                for pair in pairs
            ],
            pa.int32(),
        )

    return arrow_udf(compute_distances, "int")(left, right)


def _bounded_levenshtein(left: str, right: str, max_edits: int) -> int | None:
    """Compute the edit distance by tracking the furthest-reaching point on each diagonal, or None above ``max_edits``."""
    target_diagonal = len(right) - len(left)
    # Length and bigram count filters: each edit removes at most two bigrams and adds at most two.
    if (
        abs(target_diagonal) > max_edits
        or np.abs(_count_hashed_bigrams(left) - _count_hashed_bigrams(right)).sum()
        > 4 * max_edits
    ):
        return None
    furthest = {0: -1}
    for n_edits in range(max_edits + 1):
        previous, furthest = furthest, {}
        for diagonal in range(max(-n_edits, -len(left)), min(n_edits, len(right)) + 1):
            start = max(
                previous.get(diagonal, -1) + 1,
                previous.get(diagonal + 1, -1) + 1,
                previous.get(diagonal - 1, 0),
            )
            end = min(len(left), len(right) - diagonal)
            pos, stride = min(start, end), 1
            while stride := min(stride, end - pos):
                if (
                    left[pos : pos + stride]
                    == right[pos + diagonal : pos + diagonal + stride]
                ):
                    pos, stride = pos + stride, 2 * stride
                else:
                    stride //= 2
            furthest[diagonal] = pos
        if furthest.get(target_diagonal) == len(left):
            return n_edits
    return None


def _count_hashed_bigrams(text: str) -> np.ndarray:
    code_points = to_code_points(text)
    return np.bincount((code_points[:-1] * 31 + code_points[1:]) & 1023, minlength=1024)
