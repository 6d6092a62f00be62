"""Trigram inverted index and conversion of regular expressions to Boolean trigram queries that every match satisfies.

A trigram is three consecutive ASCII characters of the lowercased text. Indexing and search use DataFrame functions.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    lower,
    map_from_entries,
    pmod,
    struct,
)

from threadscope.llm.batches import row_key
from threadscope.operators.columns import with_column_computed_once

# Maximum number of exact strings to enumerate for a subpattern.
_MAX_EXACT_STRINGS = 12

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR of trigrams and nested queries."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    @property
    def trigrams(self) -> set[str]:
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams)
        }


# Query for a pattern with no required trigrams.
MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that any text matching the pattern satisfies. The pattern must be valid in both Python and Java."""
    return _analyse_sequence(syntax.parse(pattern))[1]


def can_match_empty(pattern: str) -> bool:
    return syntax.parse(pattern).getwidth()[0] == 0


def build_index(
    docs: DataFrame, trigrams: Collection[str] | None = None, segment_docs: int = 8192
) -> DataFrame:
    """Build the ``postings`` (document row keys) for each ``trigram``, optionally restricted to ``trigrams``.

    Documents are hashed into segments of about ``segment_docs``. Each ``segment`` has its own posting lists, so list
    size stays bounded as the corpus grows, even for common trigrams.
    """
    texts = with_column_computed_once(
        docs.select(row_key().alias("row"), "text"),
        "bytes",
        lower("text").cast("binary"),
    )
    positions = texts.filter("length(bytes) >= 3").selectExpr(
        "*", "explode(sequence(1, length(bytes) - 2)) as at"
    )
    doc_trigrams = positions.selectExpr(
        "row", "string(substring(bytes, at, 3)) as trigram"
    )
    should_index = (
        col("trigram").rlike(r"^[\x00-\x7F]{3}")
        if trigrams is None
        else col("trigram").isin(sorted(trigrams))
    )
    segment = pmod("row", lit(docs.count() // segment_docs + 1)).alias("segment")
    return (
        doc_trigrams.filter(should_index)
        .distinct()
        .groupBy(segment, "trigram")
        .agg(collect_list("row").alias("postings"))
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching ``row`` with the ``names`` of the queries it satisfies. No query may be ``MATCH_ALL``."""
    query_trigrams = sorted(
        {trigram for query in queries.values() for trigram in query.trigrams}
    )
    postings_map = map_from_entries(collect_list(struct("trigram", "postings")))
    segments = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("segment")
        .agg(postings_map.alias("lists"))
    )
    results = [
        struct(lit(name).alias("name"), _postings(query).alias("rows"))
        for name, query in queries.items()
    ]
    hits = segments.select(inline(array(*results))).select(
        "name", explode("rows").alias("row")
    )
    return hits.groupBy("row").agg(collect_list("name").alias("names"))


def _postings(query: Query | str) -> Column:
    if isinstance(query, str):
        return coalesce(col("lists")[query], array())
    return reduce(
        array_intersect if query.needs_all else array_union, map(_postings, query.parts)
    )


def _analyse_sequence(sequence: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact strings a parsed sequence matches (None if not enumerable) and its trigram query."""
    exact_strings, required, is_exact = {""}, [], True
    for opcode, argument in sequence:
        suffixes, query = _analyse_item(opcode, argument)
        if (
            suffixes is not None
            and len(exact_strings) * len(suffixes) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in suffixes
            }
        else:
            required += [_exact_strings_query(exact_strings), query]
            exact_strings, is_exact = suffixes or {""}, False
    return exact_strings if is_exact else None, _all_of(
        [*required, _exact_strings_query(exact_strings)]
    )


def _analyse_item(opcode: int, argument) -> tuple[set[str] | None, Query]:
    if opcode is syntax.LITERAL and argument < 0x80:
        return {chr(argument).lower()}, MATCH_ALL
    if opcode is syntax.RANGE and argument[1] < 0x80:
        return {
            chr(code_point).lower()
            for code_point in range(argument[0], argument[1] + 1)
        }, MATCH_ALL
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode is syntax.IN:
        return _merge_alternatives([_analyse_item(*member) for member in argument])
    if opcode is syntax.BRANCH:
        return _merge_alternatives(
            [_analyse_sequence(branch) for branch in argument[1]]
        )
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = argument
        if (min_repeats, max_repeats) == (0, 1):
            return _merge_alternatives([({""}, MATCH_ALL), _analyse_sequence(body)])
        exact_strings, query = _analyse_sequence(list(body) * min(min_repeats, 3))
        return exact_strings if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _merge_alternatives(
    branches: list[tuple[set[str] | None, Query]],
) -> tuple[set[str] | None, Query]:
    branch_strings, queries = zip(*branches)
    exact_strings = None if None in branch_strings else set().union(*branch_strings)
    return (
        exact_strings
        if exact_strings and len(exact_strings) <= _MAX_EXACT_STRINGS
        else None
    ), _any_of(queries)


def _exact_strings_query(exact_strings: set[str]) -> Query:
    return _any_of(
        [
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in sorted(exact_strings)
        ]
    )


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Collection[Query]) -> Query:
    return (
        MATCH_ALL if MATCH_ALL in parts else Query(False, tuple(dict.fromkeys(parts)))
    )
