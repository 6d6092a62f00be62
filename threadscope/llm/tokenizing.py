"""Encode texts as token ids without truncation, using a tokenizer file from the ``tokenizers`` library."""

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from threadscope.llm.batches import (
    Vocabulary,
    get_bytes_and_offsets,
    from_bytes,
    sizes_to_offsets,
    concat_ranges,
    chunk_texts,
)

Batches = Iterable[pa.RecordBatch]

MAX_TOKENIZER_BYTES = 64 << 20

# A task clears its word cache when the cached token ids use about this much memory.
_REMEMBERED_BYTES = 96 << 20

# Tokenizer pipeline steps that never depend on context across a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOCAL_NORMALIZERS = ({"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_WHITESPACE)

# Latin-1 letters are already NFC-normalized and lowercase independently, so such words reach the BPE model unsplit.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CHAR = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_row_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[Batches], Batches]:
    """Wrap :meth:`Encoder.encode_rows` for Spark tasks. The tokenizer is broadcast, so executors need no local file."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer.")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )

    def encode_rows(batches: Batches) -> Batches:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], end_id)
        return worker_state["encoder"].encode_rows(batches)

    return encode_rows


class Encoder:
    """A caching encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` plus ``end_id``.

    Most words in a corpus are repeats. If tokens cannot span word boundaries, texts are split into words and the ids
    are cached per word, which avoids most tokenizer calls. Other tokenizers receive the full text.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _splits_at_word_boundaries(config)
        self._lower_case = {"type": "Lowercase"} in _get_pipeline_steps(
            config, "normalizer"
        )
        self._drops_spaces = _WORD_SPLIT in _get_pipeline_steps(config, "pre_tokenizer")
        self._end_id = end_id
        # Disable the model's own cache: it only receives unseen words, so every lookup would miss.
        if self._by_word and hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._forget()

    def encode_rows(self, batches: Batches) -> Batches:
        """Encode batches of ``doc_id`` and ``text`` as ``doc_id`` and ``ids`` (little-endian 32-bit integers)."""
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                ids, offsets = self.encode(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "ids": from_bytes(ids, 4 * offsets),
                    }
                )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if 4 * len(self._ids) + 8 * len(self._bounds) > _REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = get_bytes_and_offsets(texts)
        if self._by_word and self._drops_spaces and self._lower_case:
            data = _normalize_word_starts(data)
        is_boundary = (
            _mark_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        word_entries = self._words.number(from_bytes(data, word_offsets), self._learn)

        # Cache entry 0 is reserved for the end-of-text token.
        text_ends = np.searchsorted(word_offsets, text_offsets)
        entries = np.insert(word_entries, text_ends[1:], 0)
        bounds = np.frombuffer(self._bounds, np.int64)
        starts = bounds.take(entries)
        sizes = bounds[1:].take(entries) - starts
        ids = np.frombuffer(self._ids, np.uint32).take(concat_ranges(starts, sizes))
        return ids, sizes_to_offsets(sizes)[text_ends + np.arange(len(text_ends))]

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize distinct words, cache their ids, and return the cache entry index of each word."""
        words = words.cast(pa.large_string())
        is_plain = (
            pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self._by_word
        )
        words, entries = words.to_numpy(zero_copy_only=False), np.empty(
            len(words), np.int64
        )
        entries[np.argsort(~is_plain, kind="stable")] = (
            np.arange(len(words)) + len(self._bounds) - 1
        )

        plain_text = "\0".join(words[is_plain])
        plain_text = plain_text.lower() if self._lower_case else plain_text
        plain_text = plain_text.replace(" ", "") if self._drops_spaces else plain_text
        byte_chars, _ = codecs.charmap_decode(plain_text.encode(), None, _BYTE_TO_CHAR)
        ids, bounds = self._ids, self._bounds
        for tokens in map(
            self._tokenizer.model.tokenize,
            byte_chars.split(_BYTE_TO_CHAR[0]) if plain_text else (),
        ):
            ids.fromlist([token.id for token in tokens])
            bounds.append(len(ids))
        for word in words[~is_plain]:
            ids.fromlist(self._tokenizer.encode(word, add_special_tokens=False).ids)
            bounds.append(len(ids))
        return entries

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            Vocabulary(),
            array("I", [self._end_id]),
            array("q", [0, 1]),
        )


def _normalize_word_starts(data: np.ndarray) -> np.ndarray:
    """Replace line feeds with spaces and lowercase A-Z after a space to improve the cache hit rate.

    Only valid for tokenizers that ignore these differences. An uppercase letter is preserved if a combining accent may
    follow, because the two cases do not always compose with it in the same way.
    """
    data = data + (data == ord("\n")).view(np.uint8) * (ord(" ") - ord("\n"))
    is_initial = (
        (data[:-2] == ord(" "))
        & (data[1:-1] - np.uint8(ord("A")) < 26)
        & (data[2:] < 0xCC)
    )
    data[1:-1] += is_initial.view(np.uint8) * (ord("a") - ord("A"))
    return data


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets where a text can safely be split.

    Boundaries fall before a space or line feed that follows a visible character, after such a line feed if a visible
    character follows, and between a Latin-1 letter and a character from ``!`` to ``/``. A missed boundary only produces
    a longer word, so only ASCII and two-byte characters from U+00C0 onward count as visible.
    """
    is_visible = data - np.uint8(0x21) < 0x5E
    is_lead_byte = data - np.uint8(0xC3) < 0x1D
    is_visible |= is_lead_byte
    is_visible[1:] |= is_lead_byte[:-1]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    next_bytes = data[1:]
    is_letter[1:] |= (data[:-1] == 0xC3) & (next_bytes | 0x20 != 0xB7)
    is_line_end = is_visible[:-1] & (next_bytes == ord("\n"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_line_end | is_visible[:-1] & (next_bytes == ord(" "))
    is_boundary[1:-1] |= (
        is_letter[:-1] & (next_bytes >= ord("!")) & (next_bytes <= ord("/"))
    )
    is_boundary[2:-1] |= is_line_end[:-1] & is_visible[2:]
    return is_boundary


def _get_pipeline_steps(config: dict, name: str) -> list[dict]:
    step = config.get(name)
    return step.get(name.replace("_", "") + "s", [step]) if step else []


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is known to start a new token at every :func:`_mark_word_boundaries` boundary."""
    *splits, last_step = _get_pipeline_steps(config, "pre_tokenizer") or [{}]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _get_pipeline_steps(config, "normalizer")
        )
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splits == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and (
            bool(splits)
            or _COLLAPSE_WHITESPACE not in _get_pipeline_steps(config, "normalizer")
        )
        and all(
            re.fullmatch(r"<[^\n -/]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
