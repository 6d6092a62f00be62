"""Detect and mask personal data (PII) with a skip-chain conditional random field (CRF).

Regex patterns detect fixed-format PII, and the CRF treats those labels as observed. It classifies the remaining
capitalised words and long numbers from shape and context features. Skip edges link each repeated mention to its first
occurrence, so "Dr. Okafor" in one paragraph identifies "Okafor" in another, and "+1 555 0100 123" identifies "0100123".
All other words are never labelled as PII and are excluded from the graph.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from threadscope.llm.batches import prepare_for_udf, map_texts
from threadscope.llm.personal_examples import (
    CUE_WORDS,
    GIVEN_NAMES,
    generate_synthetic_examples,
)
from threadscope.llm.personal_patterns import (
    PATTERN_KINDS,
    TextSpan,
    extract_digits,
    has_digit,
    is_card,
    is_phone,
    find_pattern_spans,
)
from threadscope.llm.skip_chain import CHAIN, SKIP, TokenGraph, SkipChain
from threadscope.operators.columns import with_column_computed_once

LABELS = ("none", *PATTERN_KINDS, "name", "id")

_LABEL_BITS = {label: 1 << index for index, label in enumerate(LABELS)}
_WORD_LABEL_MASK = _LABEL_BITS["none"] | _LABEL_BITS["name"]
_NUMBER_LABEL_MASK = (
    _LABEL_BITS["none"] | _LABEL_BITS["card"] | _LABEL_BITS["phone"] | _LABEL_BITS["id"]
)

# Numbers that share this many trailing digits are mentions of the same entity. Shorter numbers are never PII.
_KEY_DIGITS = 7

_CAPITALS = "".join(letter for letter in map(chr, range(0x530)) if letter.isupper())
_WORD_PATTERN = re.compile(
    rf"[{_CAPITALS}](?<!\w.)[^\W\d_]*+(?:['’-][{_CAPITALS}][^\W\d_]*+)*(?!\w)"
)
_NUMBER_PATTERN = re.compile(
    r"(?<![\w.])\+?(?:[0-9]{9,}+|(?:\(?[0-9]{1,8}+\)?[ ./-]){0,5}[0-9]{1,8}+)(?!\w)"
)
_CUES = {
    word: cue for cue, words in CUE_WORDS.items() for word in words.split()
} | dict.fromkeys(GIVEN_NAMES, "given")
_LINKING_WORDS = frozenset({"is", "ist", "est", "es"})
_PUNCTUATION = ".,:;!?\"'()#"
_N_FEATURES = 6

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)

# (start, end, bitmask of allowed labels, key shared by all mentions of the token)
_Token = tuple[int, int, int, str]


@dataclass(frozen=True)
class Tagger:
    feature_numbers: dict[str, int]
    field: SkipChain

    @classmethod
    def fit(cls, examples: Iterable[str]) -> "Tagger":
        """Train on at most a few thousand texts in which all PII is annotated as ``[kind|text]``."""
        texts, annotations = zip(*map(_parse_example, examples))
        tokens = [_tokenize(text, find_pattern_spans(text)) for text in texts]
        feature_ids = defaultdict(count(1).__next__, {"": 0})
        graph = _build_graph(texts, tokens, feature_ids.__getitem__)
        labels = [
            (
                LABELS.index(
                    next(
                        (
                            span.kind
                            for span in gold_spans
                            if span.start <= start < span.end
                        ),
                        "none",
                    )
                )
                if label_mask & _LABEL_BITS["none"]
                else label_mask.bit_length() - 1
            )
            for doc_tokens, gold_spans in zip(tokens, annotations)
            for start, _, label_mask, _ in doc_tokens
        ]
        return cls(
            dict(feature_ids), SkipChain.fit(graph, np.array(labels), len(LABELS))
        )

    def find(self, texts: Sequence[str]) -> Iterator[list[tuple[str, int, int, bool]]]:
        """Yield the PII spans of each text as a list of ``(kind, start, end, by_pattern)`` tuples."""
        pattern_spans = [find_pattern_spans(text) for text in texts]
        tokens = [_tokenize(text, spans) for text, spans in zip(texts, pattern_spans)]
        graph = _build_graph(
            texts, tokens, defaultdict(int, self.feature_numbers).__getitem__
        )
        labels = self.field.marginals(graph).argmax(axis=0) * (
            graph.allowed & _LABEL_BITS["none"]
        )
        for text, spans, doc_tokens, doc_labels in zip(
            texts,
            pattern_spans,
            tokens,
            np.split(labels, np.cumsum([*map(len, tokens)])),
        ):
            predicted: list[TextSpan] = []
            for token_index in doc_labels.nonzero()[0]:
                kind, (start, end, *_) = (
                    LABELS[doc_labels[token_index]],
                    doc_tokens[token_index],
                )
                if (
                    predicted
                    and kind == predicted[-1].kind == "name"
                    and text[predicted[-1].end : start] == " "
                ):
                    start = predicted.pop().start
                predicted.append(TextSpan(kind, start, end))
            all_spans = [(*span, True) for span in spans] + [
                (*span, False) for span in predicted
            ]
            yield sorted(all_spans, key=lambda span: (span[1], LABELS.index(span[0])))


@cache
def built_in_tagger() -> Tagger:
    """Return the default tagger, trained on synthetic examples.

    It detects a name only if one of its mentions has a cue word or a common given name. Train on real examples for
    better recall.
    """
    return Tagger.fit(generate_synthetic_examples())


def find_personal_data(
    docs: DataFrame, tagger: Tagger | None = None, column: str = "personal_data"
) -> DataFrame:
    """Add ``column`` with the PII spans in the full ``text``: ``kind``, ``start`` and exclusive ``end`` in code points.

    ``by_pattern`` distinguishes regex matches, which are always kept, from additional CRF predictions. Spans are sorted
    by start, then in ``LABELS`` order. Null and empty texts have no spans. All rows and columns are preserved, except
    that an existing ``column`` is replaced.
    """
    tagger = tagger or built_in_tagger()
    return_type = pa.list_(_SPAN_TYPE)
    spans = map_texts(
        "text",
        lambda texts: pa.array(tagger.find(texts.to_pylist()), return_type),
        return_type,
    )
    return with_column_computed_once(prepare_for_udf(docs), column, spans)


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the kind of the first. Texts without spans (including nulls)
    and all other columns are unchanged, and no rows are dropped.
    """
    tagger = tagger or built_in_tagger()

    def mask_or_null(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        return pa.array(
            [
                _mask_spans(*pair) if pair[1] else None
                for pair in zip(texts, tagger.find(texts))
            ],
            pa.string(),
        )

    masked = coalesce(map_texts("text", mask_or_null, pa.string()), "text")
    return with_column_computed_once(prepare_for_udf(docs), "text", masked)


def _mask_spans(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _parse_example(example: str) -> tuple[str, list[TextSpan]]:
    text, *parts = re.split(r"\[(\w+)\|([^]]*)\]", example)
    spans = []
    for kind, span_text, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append(TextSpan(kind, len(text), len(text) + len(span_text)))
        text += span_text + trailing_text
    return text, spans


def _tokenize(text: str, pattern_spans: Sequence[TextSpan]) -> list[_Token]:
    """Return tokens for the regex matches and for the candidate words and numbers in the rest of the text."""
    tokens = []
    if pattern_spans:
        masked_chars = list(text)
        for kind, start, end in pattern_spans:
            key = (
                extract_digits(text[start:end])[-_KEY_DIGITS:]
                if _LABEL_BITS[kind] & _NUMBER_LABEL_MASK
                else text[start:end]
            )
            tokens.append((start, end, _LABEL_BITS[kind], key))
            masked_chars[start:end] = "*" * (end - start)
        text = "".join(masked_chars)
    tokens += [
        (*match.span(), _WORD_LABEL_MASK, match[0].lower())
        for match in _WORD_PATTERN.finditer(text)
    ]
    if has_digit(text):
        keyed_matches = (
            (match, extract_digits(match[0])[-_KEY_DIGITS:])
            for match in _NUMBER_PATTERN.finditer(text)
        )
        tokens += [
            (*match.span(), _NUMBER_LABEL_MASK, key)
            for match, key in keyed_matches
            if len(key) == _KEY_DIGITS
        ]
    return sorted(tokens)


def _build_graph(
    texts: Sequence[str],
    tokens: Sequence[Sequence[_Token]],
    get_feature_id: Callable[[str], int],
) -> TokenGraph:
    """Build the CRF token graph. Only first mentions get shape features, so repetition alone adds no evidence."""
    features: list[str] = []
    label_masks: list[int] = []
    edges: tuple[list[int], list[int]] = ([], [])
    for text, doc_tokens in zip(texts, tokens):
        first_mentions: dict[str, int] = {}
        prev_word_end = None
        for node, (start, end, label_mask, key) in enumerate(
            doc_tokens, len(label_masks)
        ):
            first_node = first_mentions.setdefault(key, node)
            if first_node != node:
                edges[SKIP].extend((first_node, node))
            if label_mask == _WORD_LABEL_MASK:
                if start - 1 == prev_word_end and text[prev_word_end] == " ":
                    edges[CHAIN].extend((node - 1, node))
                prev_word_end = end + (len(key) == 1 and text[end : end + 1] == ".")
            features += (
                _extract_shape_features(text[start:end], key, label_mask)
                if first_node == node
                else ("", "", "")
            )
            features += _extract_context_features(text, start, end, label_mask)
            label_masks.append(label_mask)
    return TokenGraph(
        np.fromiter(map(get_feature_id, features), np.intp, len(features)).reshape(
            -1, _N_FEATURES
        ),
        np.array(label_masks, np.uint8),
        tuple(np.array(pairs, np.intp).reshape(-1, 2).T for pairs in edges),
    )


def _extract_shape_features(
    token: str, key: str, label_mask: int
) -> tuple[str, str, str]:
    if label_mask == _WORD_LABEL_MASK:
        return (
            "word",
            "capitals" if token.isupper() else "",
            f"is {_CUES[key]}" if key in _CUES else "",
        )
    number_class = (
        "luhn"
        if is_card(token)
        else "long" if len(extract_digits(token)) > 12 else "short"
    )
    shape = "" if token.isdigit() else re.sub("[0-9]", "#", token)
    return (
        "number",
        "international" if token[0] == "+" and is_phone(token) else number_class,
        shape,
    )


def _extract_context_features(
    text: str, start: int, end: int, label_mask: int
) -> tuple[str, str, str]:
    """Return features for the nearest cue in the previous three words, its separator, and a following speech cue."""
    next_words = text[end : end + 16].split(None, 1)
    speech_feature = (
        "said"
        if next_words and _CUES.get(next_words[0].strip(_PUNCTUATION)) == "speech"
        else ""
    )
    prev_words = (
        text[start - 48 if start > 48 else 0 : start].lower().rsplit(None, 3)[-3:]
    )
    for distance, word in enumerate(reversed(prev_words)):
        if cue := _CUES.get(word.strip(_PUNCTUATION)):
            # The period after an abbreviation is not a sentence boundary.
            window = prev_words[
                len(prev_words) - distance - (cue not in ("title", "phone")) :
            ]
            if any(part[-1] in ".!?" for part in window):
                break
            if label_mask != _WORD_LABEL_MASK:
                return f"number after {cue}", "", speech_feature
            is_adjacent = (
                distance == 0
                or distance == 1
                and prev_words[-1] in _LINKING_WORDS
                and cue == "naming"
            )
            return (
                f"{'right' if is_adjacent else 'soon'} after {cue}",
                f"{cue}," if word[-1] == "," else "",
                speech_feature,
            )
    return "", "", speech_feature
