"""Language identification for mixed-language texts.

Each word's script determines its candidate languages, which are scored using character n-grams. Viterbi decoding over
the words, with a penalty for each language switch, segments the text into spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadscope.llm.batches import (
    GOLDEN_RATIO,
    Words,
    to_code_points,
    prepare_for_udf,
    make_list_array,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    chunk_texts,
)
from threadscope.operators.columns import with_column_computed_once

UNDETERMINED = "und"

# The model needs about 0.5 MB per language, regardless of corpus size.
MAX_LANGUAGES = 256

# Unicode ranges for each script (end exclusive). All other letters are grouped into one catch-all script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02B0), (0x1E00, 0x1F00)],
    "Greek": [(0x0370, 0x0400), (0x1F00, 0x2000)],
    "Cyrillic": [(0x0400, 0x0530)],
    "Armenian": [(0x0530, 0x0590)],
    "Hebrew": [(0x0590, 0x0600)],
    "Arabic": [(0x0600, 0x0700), (0x0750, 0x0780), (0xFB50, 0xFE00), (0xFE70, 0xFF00)],
    "Devanagari": [(0x0900, 0x0980)],
    "Bengali": [(0x0980, 0x0A00)],
    "Tamil": [(0x0B80, 0x0C00)],
    "Telugu": [(0x0C00, 0x0C80)],
    "Thai": [(0x0E00, 0x0E80)],
    "Georgian": [(0x10A0, 0x1100)],
    "Hangul": [(0x1100, 0x1200), (0x3130, 0x3190), (0xAC00, 0xD7B0)],
    "Ethiopic": [(0x1200, 0x1380)],
    "Kana": [(0x3040, 0x3100), (0xFF66, 0xFFA0)],
    "Han": [(0x3400, 0xA000), (0xF900, 0xFB00), (0x20000, 0x323B0)],
}

_N_SCRIPTS = len(SCRIPTS) + 1
_ORDERS, _GRAM_BITS = 4, 17
_NGRAM_BUCKETS = 1 << _GRAM_BITS

# A language is a candidate for a script if at least this fraction of its letters use that script.
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = -1e4
_UNSEEN_NGRAM_PROB = 1e-6

_CHUNK_BYTES, _LATTICE_CELLS = 1 << 20, 8 << 20

_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors, n-gram log scores and a per-script candidate mask, with one column per language."""

    languages: tuple[str, ...]
    prior: np.ndarray
    gram_scores: np.ndarray
    candidates: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from hashed character n-gram and script counts.

    Rows with a null ``lang`` or no letters in ``text`` are ignored.
    """
    labelled = docs.select(col("lang").cast("string"), "text").dropna()
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    partial_counts = prepare_for_udf(labelled).mapInArrow(
        _count_features, "lang string, feature int, n double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((_NGRAM_BUCKETS + _N_SCRIPTS, len(languages)))
    lang_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    counts[totals["feature"].to_numpy(), lang_indices.to_numpy()] = totals[
        "n"
    ].to_numpy()
    ngram_counts = counts[:_NGRAM_BUCKETS]
    script_counts = counts[_NGRAM_BUCKETS:]
    # Each character appears in n-grams of every order, so divide by the number of orders to avoid overcounting it.
    ngram_scores = (
        np.log(ngram_counts / ngram_counts.sum(axis=0) + _UNSEEN_NGRAM_PROB) / _ORDERS
    ).astype(np.float32)
    n_letters = script_counts.sum(axis=0)
    candidates = script_counts >= _MIN_SCRIPT_SHARE * n_letters
    return LanguageModel(
        tuple(languages), np.log(n_letters / n_letters.sum()), ngram_scores, candidates
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    column: str = "language",
) -> DataFrame:
    """Add a struct ``column`` with the languages detected in each row, based only on its full ``text``.

    - ``spans``: the ``lang``, ``start`` and exclusive ``end`` of each single-language span, in code points
    - ``lang``: the dominant language by letter count, with ties broken alphabetically
    - ``score``: the fraction of letters assigned to ``lang`` times the probability of that assignment, from 0 to 1

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages. Letters
    in a script that no language uses do not add to the score. All rows and columns are preserved, except that an
    existing ``column`` is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    chunk_bytes = min(_CHUNK_BYTES, _LATTICE_CELLS // max(len(model.languages), 1))

    def identify(texts: pa.Array) -> pa.Array:
        return _identify_batch(
            texts, LanguageModel(**broadcast_model.value), switch_penalty
        )

    return with_column_computed_once(
        prepare_for_udf(docs),
        column,
        map_texts("text", identify, _RESULT_TYPE, chunk_bytes),
    )


def viterbi_decode(
    scores: np.ndarray, text_offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Run Viterbi decoding on a batch of texts and return the label of each word.

    ``scores`` has one row per word, and ``text_offsets`` marks the text boundaries within those rows. Words are
    reordered by position, longest text first, so each step processes one contiguous slice across all texts.
    """
    lengths = np.diff(text_offsets)
    n_active = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    text_indices = np.argsort(-lengths, kind="stable")[
        concat_ranges(np.zeros_like(n_active), n_active)
    ]
    word_order = text_offsets[text_indices] + np.arange(len(n_active)).repeat(n_active)
    starts = sizes_to_offsets(n_active).tolist()
    steps = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, (start, stop) in zip(starts, pairwise(starts[1:]))
    ]

    lattice = np.ascontiguousarray(scores.take(word_order, axis=0).T)
    for previous, current in steps:
        prev_scores = lattice[:, previous]
        lattice[:, current] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -switch_penalty
        )
    path = lattice.argmax(axis=0)
    keep_label = lattice >= lattice.max(axis=0) - switch_penalty
    positions = np.arange(len(path))
    for previous, current in reversed(steps):
        np.copyto(
            path[previous],
            path[current],
            where=keep_label[path[current], positions[previous]],
        )
    labels = np.empty_like(path)
    labels[word_order] = path
    return labels


class _PaddedWords:
    """Code points of distinct words, padded with a space on each side for n-gram extraction."""

    def __init__(self, words: pa.Array) -> None:
        self._points = to_code_points(
            b" ".join([b"", *words.to_numpy(zero_copy_only=False), b""])
            .decode()
            .lower()
        )
        self._is_space = self._points == ord(" ")
        self._word = self._is_space.cumsum() - 1

        script_lookup = np.full(
            max(end for blocks in SCRIPTS.values() for _, end in blocks) + 1,
            len(SCRIPTS),
            np.uint8,
        )
        for script, blocks in enumerate(SCRIPTS.values()):
            for start, end in blocks:
                script_lookup[start:end] = script
        is_letter = np.strings.isalpha(self._points.view("<U1"))
        flat_indices = self._word[is_letter] * _N_SCRIPTS + script_lookup.take(
            self._points[is_letter], mode="clip"
        )
        self.letters = np.bincount(
            flat_indices, minlength=len(words) * _N_SCRIPTS
        ).reshape(-1, _N_SCRIPTS)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and hash buckets of all n-grams, one order at a time."""
        hashes = np.zeros(len(self._points), np.uint64)
        within_word = np.ones(len(self._points), bool)
        for offset in range(_ORDERS):
            n_ngrams = max(len(self._points) - offset, 0)
            hashes = (hashes[:n_ngrams] + self._points[offset:]) * GOLDEN_RATIO
            within_word = within_word[:n_ngrams]
            if offset > 1:
                within_word &= ~self._is_space[offset - 1 : -1]
            valid_starts = np.flatnonzero(within_word if offset else ~self._is_space)
            yield self._word.take(valid_starts), (
                hashes.take(valid_starts) >> (64 - _GRAM_BITS)
            ).view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(_NGRAM_BUCKETS + _N_SCRIPTS)
            for rows in chunk_texts(texts):
                words, frequencies = (
                    Words.of(texts[rows], digits=False).values.value_counts().flatten()
                )
                padded_words = _PaddedWords(words)
                weights = frequencies.to_numpy() * padded_words.letters.any(axis=1)
                counts[_NGRAM_BUCKETS:] += weights @ padded_words.letters
                for word_indices, buckets in padded_words.grams():
                    np.add.at(counts, buckets, weights.astype(float).take(word_indices))
            features = counts.nonzero()[0].astype(np.int32)
            lang_names = pa.repeat(language, len(features))
            yield pa.record_batch(
                {"lang": lang_names, "feature": features, "n": counts[features]}
            )


def _score_words(
    words: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-language scores, letter count and known-script flag of each distinct word."""
    padded_words = _PaddedWords(words)
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    for word_indices, buckets in padded_words.grams():
        for lang_scores, ngram_scores in zip(
            scores.T, model.gram_scores.take(buckets, axis=0).T
        ):
            lang_scores += np.bincount(word_indices, ngram_scores, len(words))
    candidates = model.candidates[padded_words.letters.argmax(axis=1)]
    is_known = candidates.any(axis=1)
    scores = np.where(candidates, scores, -np.inf)
    scores[~is_known] = 0
    return (
        np.maximum(scores - scores.max(axis=1, keepdims=True), _EXCLUDED_SCORE),
        padded_words.letters.sum(axis=1),
        is_known,
    )


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    if not model.languages:
        return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _RESULT_TYPE)
    words = Words.of(texts, digits=False)
    encoded = words.values.dictionary_encode()
    scores, n_letters, is_known = _score_words(encoded.dictionary, model)
    valid_positions = n_letters.take(encoded.indices).nonzero()[0]
    word_ids = encoded.indices.to_numpy().take(valid_positions)
    scores = scores.take(word_ids, axis=0)
    n_letters = n_letters.take(word_ids)
    is_known = is_known.take(word_ids)
    text_offsets = np.searchsorted(valid_positions, words.first)
    text_starts = text_offsets[:-1][np.diff(text_offsets) > 0]
    scores[text_starts] += model.prior
    labels = viterbi_decode(scores, text_offsets, switch_penalty)

    span_starts = np.union1d(text_starts, np.diff(labels).nonzero()[0] + 1)
    text_indices = words.text_of(valid_positions[span_starts])
    span_labels = labels[span_starts]
    letter_counts, known_counts, log_scores = np.zeros(
        (3, len(texts), len(model.languages))
    )
    np.add.at(
        letter_counts,
        (text_indices, span_labels),
        np.add.reduceat(n_letters, span_starts),
    )
    np.add.at(
        known_counts,
        (text_indices, span_labels),
        np.add.reduceat(n_letters * is_known, span_starts),
    )
    top_labels = letter_counts.argmax(axis=1)
    np.add.at(
        log_scores,
        text_indices,
        np.add.reduceat(scores, span_starts)
        * (span_labels == top_labels[text_indices])[:, None],
    )
    odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    confidence = (
        (known_counts * odds)[np.arange(len(texts)), top_labels]
        / odds.sum(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1)
    )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    span_bounds = words.extent(
        valid_positions[span_starts],
        valid_positions[np.append(span_starts, len(labels))[1:] - 1],
    )
    spans = pa.StructArray.from_arrays(
        [lang_names.take(span_labels), *span_bounds], fields=list(_SPAN_TYPE)
    )
    spans = make_list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
    )
    language = lang_names.take(
        np.where(letter_counts.any(axis=1), top_labels, len(model.languages))
    )
    return pa.StructArray.from_arrays(
        [language, confidence, spans], fields=list(_RESULT_TYPE)
    )
