"""English text analysis for full-text search.

A word is a maximal run of Unicode letters and digits. A *lexeme string* holds the stems of a text's lowercased words,
in order, with a space on both sides of each and stop words replaced by ``_``::

    "The Labs leaked"  ->  " _ lab leak "

This format reduces phrase search to a substring match, which Spark compiles to native code.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    concat_ws,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType

from threadscope.functions.stemming import get_surface_prefix, stem

# Standard English stop words for full-text search.
ENGLISH_STOP_WORDS = frozenset("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself
    it its itself they them their theirs themselves what which who whom this that these those am is are was were be
    been being have has had having do does did doing a an the and but if or because as until while of at by for with
    about against between into through during before after above below to from up down in out on off over under
    again further then once here there when where why how all any both each few more most other some such no nor not
    only own same so than too very s t can will just don should now
    """.split())

STOP_WORD_PLACEHOLDER = "_"
WORD_PATTERN = re.compile(r"[^\W_]+")

# Character classes that match WORD_PATTERN's definition of a word in Spark regular expressions.
WORD_CHAR = r"[\p{L}\p{N}]"
SEPARATOR = r"[^\p{L}\p{N}]"

# Only a batch's distinct whitespace-delimited tokens are analyzed; each task caches this many across batches.
_TOKEN_CACHE_SIZE = 1 << 18


def analyze(text: str, stop_words: frozenset[str]) -> list[str]:
    lowercase_words = (word.lower() for word in WORD_PATTERN.findall(text))
    return [
        STOP_WORD_PLACEHOLDER if word in stop_words else stem(word)
        for word in lowercase_words
    ]


def extract_lexemes(
    text: Column, stop_words: frozenset[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Convert a full text to a lexeme string. Null is treated as empty."""
    return extract_passage_lexemes(array(text), stop_words)


def extract_passage_lexemes(
    passages: Column, stop_words: frozenset[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Convert a passage array to a lexeme string. Two spaces separate passages, so phrases cannot span them."""

    @arrow_udf(StringType())
    def stem_passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_TOKEN_CACHE_SIZE)
        def analyze_token(token: str) -> str:
            return "".join(f"{lexeme} " for lexeme in analyze(token, stop_words))

        for batch in batches:
            tokens = pc.ascii_split_whitespace(batch.flatten())
            encoded_tokens = tokens.flatten().dictionary_encode()
            vocabulary = pa.array(
                map(analyze_token, encoded_tokens.dictionary.to_pylist()), pa.string()
            )
            passage_lexemes = _concat_per_list(
                tokens, vocabulary.take(encoded_tokens.indices)
            )
            yield _concat_per_list(
                batch, pc.binary_join_element_wise(" ", passage_lexemes, "")
            )

    return stem_passages(passages)


def _concat_per_list(lists: pa.ListArray, strings: pa.Array) -> pa.Array:
    """Concatenate ``strings`` per list, given one string per list element. A null list yields an empty string."""
    end_offsets = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(np.insert(end_offsets, 0, 0), strings), ""
    )


def split_lexemes(lexemes: Column) -> Column:
    """Split a lexeme string into an array in word order, keeping stop word placeholders."""
    return array_remove(split(lexemes, " "), "")


def content_stems(lexemes: Column) -> Column:
    """Split a lexeme string into an array in word order, dropping stop word placeholders."""
    return array_remove(split_lexemes(lexemes), STOP_WORD_PLACEHOLDER)


def format_lexeme_positions(lexemes: Column) -> Column:
    """Format lexemes for display as ``position:stem`` pairs with 1-based positions, omitting stop words."""
    items = transform(
        split(lexemes, " "),
        lambda item, position: when(
            ~item.isin("", STOP_WORD_PLACEHOLDER), concat_ws(":", position, item)
        ),
    )
    return array_join(items, " ")


def word_count(lexemes: Column) -> Column:
    """Count the words in a full text from its lexeme string."""
    return octet_length(lexemes) - octet_length(replace(lexemes, lit(" "))) - 1


@dataclass(frozen=True)
class Phrase:
    """A query for consecutive words. Inner stop words match any single word; leading and trailing ones are dropped."""

    stems: tuple[str, ...]

    @classmethod
    def of(cls, text: str, stop_words: frozenset[str] = ENGLISH_STOP_WORDS) -> "Phrase":
        """Build a phrase from plain text. No characters are interpreted as query syntax."""
        return cls(
            tuple(
                " ".join(analyze(text, stop_words))
                .strip(f"{STOP_WORD_PLACEHOLDER} ")
                .split()
            )
        )

    def found_in(self, lexemes: Column) -> Column:
        """Return whether the lexeme string contains the phrase. An empty phrase never matches."""
        if not self.stems:
            return lit(False)
        return (
            lexemes.rlike(self._pattern())
            if STOP_WORD_PLACEHOLDER in self.stems
            else lexemes.contains(f" {' '.join(self.stems)} ")
        )

    def count_in(self, lexemes: Column) -> Column:
        return regexp_count(lexemes, lit(self._pattern())) if self.stems else lit(0)

    def _pattern(self) -> str:
        return (
            "".join(
                " [^ ]+" if item == STOP_WORD_PLACEHOLDER else f" {item}"
                for item in self.stems
            )
            + "(?= )"
        )


def extract_candidate_passages(text: Column, phrases: Iterable[Phrase]) -> Column:
    """Extract all passages that could match one of the phrases, based on word prefixes.

    Spark scans the full text natively, so only the candidate passages need stemming. When two phrases start at the
    same word, the longer match is extracted, and it contains the shorter one.
    """
    phrase_stems = sorted(
        {phrase.stems for phrase in phrases if phrase.stems},
        key=lambda stems: (-len(stems), stems),
    )
    if not phrase_stems:
        return array().cast("array<string>")
    first_chars = "".join(sorted({stems[0][0] for stems in phrase_stems}))
    alternatives = "|".join(
        f"{SEPARATOR}++".join(map(_build_word_pattern, stems)) for stems in phrase_stems
    )
    pattern = f"(?iu)(?=[{first_chars}])(?<!{WORD_CHAR})(?=({alternatives}))"
    return array_distinct(regexp_extract_all(text, lit(pattern), 1))


def _build_word_pattern(item: str) -> str:
    if item == STOP_WORD_PLACEHOLDER:
        return f"{WORD_CHAR}++"
    # Lowercasing a dotted capital I adds a combining mark that is not in the source text, so cut the prefix before it.
    return f"{WORD_PATTERN.match(get_surface_prefix(item))[0]}{WORD_CHAR}*+"
