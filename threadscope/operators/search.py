"""Full-text search. Terms and phrases are plain text, never query syntax.

Searches use a table's stored lexemes when available (see :func:`index_text`), which avoids Python UDFs entirely.
If there is no index, or it dropped a query term as a stop word, the text is scanned for candidate passages and only
those are stemmed. Both paths return the same rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    avg,
    btrim,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    nullif,
    posexplode,
    size,
    split,
    when,
)

from threadscope.functions.stemming import stem
from threadscope.functions.text import (
    ENGLISH_STOP_WORDS,
    STOP_WORD_PLACEHOLDER,
    Phrase,
    analyze,
    extract_candidate_passages,
    content_stems,
    split_lexemes,
    extract_lexemes,
    extract_passage_lexemes,
    word_count,
)
from threadscope.operators.columns import all_of, any_of, with_column_computed_once
from threadscope.operators.skew import salted_join
from threadscope.schemas import LEXEME_COLUMNS
from threadscope.workspace import materialize, materialize_with_metrics

TAG_SEPARATOR = ","

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75


def index_text(
    articles: DataFrame,
    columns: Sequence[str] = tuple(LEXEME_COLUMNS),
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Add or refresh the lexemes of the given columns. When stored with the table, they serve as its search index."""
    index_cols = {
        LEXEME_COLUMNS[name]: extract_lexemes(col(name), stop_words) for name in columns
    }
    return with_index_metadata(
        articles.withColumns(index_cols), list(index_cols), stop_words
    )


def with_index_metadata(
    articles: DataFrame, lexeme_columns: Sequence[str], stop_words: frozenset[str]
) -> DataFrame:
    """Record the stop words used to build the lexeme columns in their column metadata."""
    for name in lexeme_columns:
        articles = articles.withMetadata(name, {"stop_words": sorted(stop_words)})
    return articles


def search_any(
    df: DataFrame,
    column: str,
    terms: Sequence[str],
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return rows where ``column`` matches at least one term. Multi-word terms are matched as phrases."""
    phrases = [Phrase.of(term, stop_words) for term in terms]
    candidates = _with_lexemes(df, column, phrases, stop_words, keep_hopeless=False)
    return candidates.filter(
        any_of(phrase.found_in(col("_lexemes")) for phrase in phrases)
    ).drop("_lexemes")


def search_phrase(
    df: DataFrame,
    column: str,
    phrase: str,
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return rows where ``column`` contains the phrase's words consecutively."""
    return search_any(df, column, [phrase], stop_words)


def search_all(
    df: DataFrame,
    column: str,
    query: str,
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return rows where ``column`` contains every query word, in any order. Stop-word-only queries match nothing."""
    phrases = [
        Phrase((term,))
        for term in sorted(set(analyze(query, stop_words)) - {STOP_WORD_PLACEHOLDER})
    ] or [Phrase(())]
    candidates = _with_lexemes(df, column, phrases, stop_words, keep_hopeless=False)
    return candidates.filter(
        all_of(phrase.found_in(col("_lexemes")) for phrase in phrases)
    ).drop("_lexemes")


def tag_phrases(
    df: DataFrame,
    phrases: Sequence[str],
    column: str = "article_text",
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Add ``tags``, the matching phrases comma-separated in their input order and spelling, or null if none match."""
    if any(TAG_SEPARATOR in phrase for phrase in phrases):
        raise ValueError(
            f"A tag cannot contain {TAG_SEPARATOR!r}; punctuation plays no part in matching anyway."
        )
    if not phrases:
        return df.withColumn("tags", lit(None).cast("string"))
    analyzed = {text: Phrase.of(text, stop_words) for text in phrases}
    docs = _with_lexemes(
        df, column, list(analyzed.values()), stop_words, keep_hopeless=True
    )
    return docs.withColumn(
        "tags",
        nullif(concat_ws(TAG_SEPARATOR, *_phrase_match_columns(analyzed)), lit("")),
    ).drop("_lexemes")


def phrase_hits(
    df: DataFrame,
    phrases: Sequence[str],
    column: str = "article_text",
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Return one row per input row and matching ``phrase``, in a single pass over the text."""
    analyzed = {text: Phrase.of(text, stop_words) for text in phrases}
    candidates = _with_lexemes(
        df, column, list(analyzed.values()), stop_words, keep_hopeless=False
    )
    hits = candidates.withColumn(
        "phrase", explode(array(*_phrase_match_columns(analyzed)).cast("array<string>"))
    )
    return hits.filter(col("phrase").isNotNull()).drop("_lexemes")


def split_tags(tags: Column) -> Column:
    return split(tags, TAG_SEPARATOR)


def filter_by_tags(articles: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return articles with an exact match for at least one of the tags."""
    return articles.filter(
        any_of(array_contains(split_tags(col("tags")), tag) for tag in tags)
    )


def match_phrase_table(
    df: DataFrame,
    keys: Sequence[str],
    phrases: DataFrame,
    column: str = "article_text",
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Match a ``phrase`` table of any size, returning one row per phrase and matching document's ``keys``.

    Positional postings are joined to phrase terms by stem. A phrase matches when all of its terms align on the same
    start position.
    """
    stems = split_lexemes(
        btrim(
            extract_lexemes(col("phrase"), stop_words), lit(f"{STOP_WORD_PLACEHOLDER} ")
        )
    )
    analyzed = phrases.select("phrase").distinct().withColumn("stems", stems)
    n_terms = size(array_remove("stems", STOP_WORD_PLACEHOLDER)).alias("n_wanted")
    terms = analyzed.select(
        "phrase", n_terms, posexplode("stems").alias("offset", "stem")
    )
    terms = materialize(terms.filter(col("stem") != STOP_WORD_PLACEHOLDER))

    postings = df.select(
        *keys,
        posexplode(split(_get_full_lexemes(df, column, stop_words), " ")).alias(
            "at", "stem"
        ),
    )
    # Single-term phrases need no position, so their occurrences aggregate to one row per document before the shuffle.
    start = when(col("n_wanted") > 1, col("at") - col("offset")).alias("start")
    match_counts = (
        salted_join(postings, terms, "stem", keys)
        .groupBy("phrase", "n_wanted", *keys, start)
        .count()
    )
    return match_counts.filter("count >= n_wanted").select("phrase", *keys).distinct()


def match_any_term_table(
    df: DataFrame,
    key: str,
    queries: DataFrame,
    column: str = "article_text",
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Find the documents containing any stem of each ``search`` query. ``n_terms`` counts distinct matching stems."""

    def explode_distinct_stems(lexemes: Column) -> Column:
        return explode(array_distinct(content_stems(lexemes))).alias("stem")

    queries = queries.select("search").distinct()
    analyzed = with_column_computed_once(
        queries, "_lexemes", extract_lexemes(col("search"), stop_words)
    )
    terms = materialize(
        analyzed.select("search", explode_distinct_stems(col("_lexemes")))
    )
    postings = df.select(
        key, explode_distinct_stems(_get_full_lexemes(df, column, stop_words))
    )
    hits = salted_join(postings, terms, "stem", key)
    return hits.groupBy("search", key).agg(count("*").cast("int").alias("n_terms"))


def rank_by_relevance(
    df: DataFrame,
    key: str,
    terms: Sequence[str],
    column: str = "article_text",
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Compute BM25 ``relevance`` and ``n_terms`` for rows matching any term. Document length includes stop words."""
    phrases = list(dict.fromkeys(Phrase.of(term, stop_words) for term in terms))
    term_freqs = {
        f"count_{index}": phrase.count_in(col("_lexemes"))
        for index, phrase in enumerate(phrases)
    }
    docs = with_column_computed_once(
        df, "_lexemes", _get_full_lexemes(df, column, stop_words, phrases)
    )
    docs, corpus_stats = materialize_with_metrics(
        docs.withColumns({"n_words": word_count(col("_lexemes")), **term_freqs}).select(
            key, "n_words", *term_freqs
        ),
        n_texts=count("*"),
        mean_words=avg("n_words"),
        **{name: count_if(col(name) > 0) for name in term_freqs},
    )
    length_norm = _SATURATION * (
        1
        - _LENGTH_WEIGHT
        + _LENGTH_WEIGHT * col("n_words") / (corpus_stats["mean_words"] or 1)
    )
    n_terms, relevance = lit(0), lit(0.0)
    for name in term_freqs:
        idf = math.log(
            1
            + (corpus_stats["n_texts"] - corpus_stats[name] + 0.5)
            / (corpus_stats[name] + 0.5)
        )
        n_terms += (col(name) > 0).cast("int")
        relevance += idf * (_SATURATION + 1) * col(name) / (col(name) + length_norm)
    return docs.select(
        key, n_terms.alias("n_terms"), relevance.alias("relevance")
    ).filter("n_terms > 0")


def _phrase_match_columns(phrases: dict[str, Phrase]) -> list[Column]:
    return [
        when(phrase.found_in(col("_lexemes")), text) for text, phrase in phrases.items()
    ]


def _is_indexed(
    df: DataFrame,
    column: str,
    stop_words: frozenset[str],
    phrases: Sequence[Phrase] | None = None,
) -> bool:
    """Check for stored lexemes compatible with ``stop_words``, either fully or for the terms in ``phrases``."""
    if LEXEME_COLUMNS.get(column) not in df.columns:
        return False
    metadata = df.schema[LEXEME_COLUMNS[column]].metadata
    mismatched = {
        stem(word)
        for word in stop_words.symmetric_difference(
            metadata.get("stop_words", stop_words)
        )
    }
    return (
        not mismatched
        or phrases is not None
        and all(mismatched.isdisjoint(phrase.stems) for phrase in phrases)
    )


def _get_full_lexemes(
    df: DataFrame,
    column: str,
    stop_words: frozenset[str],
    phrases: Sequence[Phrase] | None = None,
) -> Column:
    is_indexed = _is_indexed(df, column, stop_words, phrases)
    return (
        col(LEXEME_COLUMNS[column])
        if is_indexed
        else extract_lexemes(col(column), stop_words)
    )


def _with_lexemes(
    df: DataFrame,
    column: str,
    phrases: Sequence[Phrase],
    stop_words: frozenset[str],
    keep_hopeless: bool,
) -> DataFrame:
    """Add ``_lexemes``, which contains each phrase if and only if the column's full lexemes do."""
    if _is_indexed(df, column, stop_words, phrases):
        return df.withColumn("_lexemes", col(LEXEME_COLUMNS[column]))
    docs = with_column_computed_once(
        df, "_passages", extract_candidate_passages(col(column), phrases)
    )
    if not keep_hopeless:
        docs = docs.filter(size("_passages") > 0)
    return with_column_computed_once(
        docs, "_lexemes", extract_passage_lexemes(col("_passages"), stop_words)
    ).drop("_passages")
