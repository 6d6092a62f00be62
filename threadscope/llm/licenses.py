"""Detect license statements using a word-level generalised suffix automaton built from license templates.

A single pass over a text computes its matching statistics: the longest template substring that ends at each word.
Long matches that occur in the same order in the text and a template are chained, so a notice is still detected when
names are filled in, comment markers separate its lines or a sentence is omitted.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadscope.llm.batches import Words, prepare_for_udf, make_list_array, map_texts
from threadscope.llm.license_texts import TEMPLATES, Template
from threadscope.operators.columns import with_column_computed_once

# Limits the size of the automaton, which is serialised with each task and has fewer than two states per word.
MAX_TEMPLATE_WORDS = 200_000

_POSITION_FIELDS = dict.fromkeys(
    ("first_word", "last_word", "start", "end"), pa.int64()
)
_SPAN_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int64(),
        **_POSITION_FIELDS,
        "coverage": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.5,
    column: str = "licenses",
) -> DataFrame:
    """Add a struct ``column`` with the word count (``n_words``) and template matches (``spans``) of each full ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each span contains the template's
    ``label`` and index (``template``), the zero-based ``first_word`` and ``last_word``, the ``start`` and exclusive
    ``end`` in code points, and the fraction of template words matched (``coverage``).

    Every occurrence of a phrase produces a span. A notice requires matches of at least ``min_match`` words, at most
    ``max_gap`` words apart, that together reach ``min_coverage``. When notices overlap, the best match is kept, with
    ties broken by template order.

    Null and empty texts have no words or spans. All rows and columns are preserved, except that an existing ``column``
    is overwritten.
    """
    scanner = _LicenseScanner(templates, min_match, max_gap, min_coverage)
    return with_column_computed_once(
        prepare_for_udf(docs), column, map_texts("text", scanner.scan, _RESULT_TYPE)
    )


class SuffixAutomaton:
    """Generalised suffix automaton that recognises every substring of the given token sequences.

    For each state, ``ends`` lists the (sequence index, position) pairs where its substrings end.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        last_state = 0
        for sequence_id, sequence in enumerate(sequences):
            for pos, token in enumerate(sequence):
                last_state = self._extend(last_state, token)
                self.ends[last_state].append((sequence_id, pos))
            # Append a unique separator token so that matches cannot cross sequence boundaries.
            last_state = self._extend(last_state, -1 - sequence_id)
        for state in reversed(self.shortest_first()):
            self.ends[self.links[state]] += self.ends[state]

    def shortest_first(self) -> list[int]:
        """Return the non-root states sorted by length, so that each comes after its suffix link."""
        return sorted(range(1, len(self.lengths)), key=self.lengths.__getitem__)

    def matching_statistics(
        self, tokens: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) for the longest match ending at each (position, token) pair.

        A gap in the positions resets the current match.
        """
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = expected_pos = 0
        for pos, token in tokens:
            if pos != expected_pos:
                state = length = 0
            while state and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            expected_pos = pos + 1
            yield pos, state, length

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        self.ends.append([])
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        new_state = self._add_state(self.lengths[state] + 1, 0, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state < 0:
            return new_state
        suffix_link = target = self.moves[state][token]
        if self.lengths[target] > self.lengths[state] + 1:
            suffix_link = self._add_state(
                self.lengths[state] + 1, self.links[target], dict(self.moves[target])
            )
            self.links[target] = suffix_link
            while state >= 0 and self.moves[state][token] == target:
                self.moves[state][token] = suffix_link
                state = self.links[state]
        self.links[new_state] = suffix_link
        return new_state


class _MatchChain(NamedTuple):
    """Ordered matches of one template, with their word range in the text, matched word count and end in the template."""

    first: int
    last: int
    template: int
    covered: int
    template_end: int


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        self._templates = templates
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        words = Words.of(
            pa.array([template.text for template in templates], pa.string()),
            digits=True,
        )
        self._sizes = np.diff(words.first).tolist()
        if not all(self._sizes) or not 0 < sum(self._sizes) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Every template needs a word, and all together may have {MAX_TEMPLATE_WORDS}."
            )
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        tokens = encoded.indices.to_numpy().astype(np.int64)
        sequences = [
            sequence.tolist() for sequence in np.split(tokens, words.first[1:-1])
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = [
            size if t.is_phrase else min(size, min_match)
            for t, size in zip(templates, self._sizes)
        ]
        self._pairs = np.unique(self._pair_codes(tokens))

        # Each state inherits the end positions of its shorter suffixes, with the match length capped at the suffix length.
        self._endings: list[dict[tuple[int, int], int]] = [{}] * len(automaton.lengths)
        for state in automaton.shortest_first():
            length = automaton.lengths[state]
            lengths_by_end = {
                end: length
                for end in automaton.ends[state]
                if length >= self._shortest[end[0]]
            }
            self._endings[state] = (
                self._endings[automaton.links[state]] | lengths_by_end
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, digits=True)
        tokens = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        positions = self._worth_reading(tokens)
        stream = list(zip(positions.tolist(), tokens[positions].tolist()))
        offsets = np.searchsorted(positions, words.first)
        chains = [
            chain
            for start, end in zip(offsets, offsets[1:])
            for chain in self._spans(stream[start:end])
        ]

        first, last, template_ids, n_covered, _ = (
            np.array(chains, np.int64).reshape(-1, len(_MatchChain._fields)).T
        )
        labels = pa.array([template.label for template in self._templates]).take(
            template_ids
        )
        columns = [
            labels,
            template_ids,
            first,
            last,
            *words.extent(first, last),
            n_covered / np.take(self._sizes, template_ids),
        ]
        columns[2:4] = [
            pos - words.first[words.text_of(first)] for pos in (first, last)
        ]
        spans = make_list_array(
            np.searchsorted(first, words.first),
            pa.StructArray.from_arrays(columns, fields=list(_SPAN_TYPE)),
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.first), spans], fields=list(_RESULT_TYPE)
        )

    def _pair_codes(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1] * len(self._vocabulary) + tokens[1:]

    def _worth_reading(self, tokens: np.ndarray) -> np.ndarray:
        """Return the positions of tokens that could be part of a sufficiently long match.

        Other tokens would only reset the automaton, so they can be skipped.
        """
        known_positions = np.flatnonzero(tokens >= 0)
        if min(self._shortest) < 2:
            return known_positions
        is_known_bigram = (np.diff(known_positions) == 1) & np.isin(
            self._pair_codes(tokens[known_positions]), self._pairs
        )
        return np.union1d(
            known_positions[:-1][is_known_bigram], known_positions[1:][is_known_bigram]
        )

    def _spans(self, tokens: Sequence[tuple[int, int]]) -> list[_MatchChain]:
        matches: dict[int, dict[tuple[int, int], _MatchChain]] = defaultdict(dict)
        for pos, state, length in self._automaton.matching_statistics(tokens):
            for (template_id, end), max_length in self._endings[state].items():
                size = min(length, max_length)
                if size >= self._shortest[template_id]:
                    matches[template_id][pos - size, end - size] = _MatchChain(
                        pos - size + 1, pos, template_id, size, end
                    )

        spans, notices, used_positions = [], [], set()
        for template_id, template_matches in matches.items():
            if self._templates[template_id].is_phrase:
                spans += template_matches.values()
            else:
                min_covered = self._min_coverage * self._sizes[template_id]
                notices += [
                    chain
                    for chain in self._chained(template_matches.values())
                    if chain.covered >= min_covered
                ]
        notices.sort(
            key=lambda chain: (
                -(chain.covered**2) / self._sizes[chain.template],
                chain.template,
            )
        )
        for chain in notices:
            if used_positions.isdisjoint(
                word_range := range(chain.first, chain.last + 1)
            ):
                used_positions.update(word_range)
                spans.append(chain)
        return sorted(spans)

    def _chained(self, matches: Iterable[_MatchChain]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match."""
        chains: list[_MatchChain] = []
        for match in sorted(matches, key=lambda match: match.last):
            best = match
            for chain in reversed(chains):
                if match.first - chain.last > self._max_gap + 1:
                    break
                template_delta = match.template_end - chain.template_end
                gain = min(match.covered, match.last - chain.last, template_delta)
                if (
                    gain > 0
                    and template_delta - match.covered <= self._max_gap
                    and chain.covered + gain > best.covered
                ):
                    best = match._replace(
                        first=chain.first, covered=chain.covered + gain
                    )
            chains.append(best)
        return chains
