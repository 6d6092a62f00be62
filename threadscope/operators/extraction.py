"""Extract article rows from downloaded pages. All transformations are row-wise, so none needs a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    least,
    lit,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.types import StringType

from threadscope.functions.pages import extract_page_content
from threadscope.functions.text import ENGLISH_STOP_WORDS, SEPARATOR
from threadscope.functions.urls import normalize_article_url, url_domain, url_hash
from threadscope.functions.values import REPLACEMENT_CHAR, replace_nul_chars

SUMMARY_SENTENCES = 5

# Matches a newline with any surrounding spaces, or the spaces after sentence-ending punctuation.
_SENTENCE_BREAK = r"(?=[ \n])(?:(?:(?<! ) ++)?\n *|(?<=[.?!]) +)"

_ARTICLES_PER_BATCH = 500
_IDEAL_SENTENCE_WORDS = 20
_TITLE_WEIGHT = 0.35
_KEYWORD_WEIGHT = 0.35
_LENGTH_WEIGHT = 0.15
_POSITION_WEIGHT = 0.15


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add or replace ``article_title``, ``article_text`` and ``date_published``, parsed from ``html``."""
    content_columns = {
        name: col("_content")[name]
        for name in ("article_title", "article_text", "date_published")
    }
    return (
        pages.withColumn("_content", extract_page_content(col("html")))
        .withColumns(content_columns)
        .drop("_content")
    )


def summarize_articles(
    articles: DataFrame,
    n: int = SUMMARY_SENTENCES,
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Add ``n_sentences``, ``n_chosen`` and ``summary``: the top ``n`` sentences in original order, one per line."""
    sentences = array_remove(split(trim("article_text"), _SENTENCE_BREAK), "")
    articles = articles.withColumn("_sentences", sentences)
    n_sentences = size("_sentences")
    top_sentences = _select_top_sentences(
        col("article_title"), when(n_sentences > n, col("_sentences")), n, stop_words
    )
    summary_columns = {
        "n_sentences": n_sentences,
        "n_chosen": least(n_sentences, lit(n)),
        "summary": coalesce(top_sentences, array_join("_sentences", "\n")),
    }
    return articles.withColumns(summary_columns).drop("_sentences")


def build_article_rows(
    pages: DataFrame, stop_words: frozenset[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Build article rows, without id or entry time, from ``url`` and ``html``. URLs without a domain are dropped."""
    url_trimmed = normalize_article_url(col("url"))
    keyed_pages = pages.withColumns(
        {
            "url_trimmed": url_trimmed,
            "url_hash": url_hash(url_trimmed),
            "domain": url_domain(url_trimmed),
        }
    )
    return refresh_content(keyed_pages.filter(col("domain").isNotNull()), stop_words)


def refresh_content(
    articles: DataFrame, stop_words: frozenset[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Replace NUL characters in ``html`` for storage, then derive the title, text, summary and publish date from it."""
    extracted = extract_articles(
        articles.withColumn("html", replace_nul_chars(col("html"), REPLACEMENT_CHAR))
    )
    summarized = summarize_articles(extracted, stop_words=stop_words).withColumn(
        "article_summary", col("summary")
    )
    return summarized.drop("summary", "n_sentences", "n_chosen")


def _select_top_sentences(
    title: Column, sentences: Column, n: int, stop_words: frozenset[str]
) -> Column:
    @arrow_udf(StringType())
    def choose_sentences(titles: pa.Array, sentence_lists: pa.Array) -> pa.Array:
        batches = [
            slice(start, start + _ARTICLES_PER_BATCH)
            for start in range(0, len(sentence_lists), _ARTICLES_PER_BATCH)
        ]
        summaries = pa.concat_arrays(
            [
                _select_sentences_batch(
                    titles[batch], sentence_lists[batch], n, stop_words
                )
                for batch in batches
            ]
        )
        return pc.if_else(sentence_lists.is_valid(), summaries, None)

    return choose_sentences(coalesce(title, lit("")), sentences)


def _select_sentences_batch(
    titles: pa.Array, sentence_lists: pa.ListArray, n: int, stop_words: frozenset[str]
) -> pa.Array:
    """Return the top ``n`` sentences of each article, scoring the whole batch in one vectorised pass.

    The score is a weighted sum of four features in [0, 1]: title overlap, keyword frequency, length and position.
    Ties go to the earlier sentence.
    """
    sentences = sentence_lists.flatten()
    n_sentences = sentence_lists.value_lengths().fill_null(0).to_numpy()
    article_idx = np.arange(len(sentence_lists)).repeat(n_sentences)
    position = (
        np.arange(len(sentences)) - (n_sentences.cumsum() - n_sentences)[article_idx]
    )
    text_idx, word_ids, is_keyword = _encode_words(
        pa.concat_arrays([titles, sentences]), stop_words
    )
    n_words = np.bincount(text_idx, minlength=len(titles) + len(sentences))[
        len(titles) :
    ]

    # Sorting by (word id, text index) makes a keyword's occurrences in an article contiguous, in sentence order.
    n_texts = len(titles) + len(sentences)
    pair_keys, pair_counts = np.unique(
        (word_ids * n_texts + text_idx)[is_keyword[word_ids]], return_counts=True
    )
    word_ids, text_idx = np.divmod(pair_keys, n_texts)
    in_title = text_idx < len(titles)
    term_keys = (
        word_ids * len(titles)
        + np.concatenate([np.arange(len(titles)), article_idx])[text_idx]
    )
    sentence_idx = text_idx[~in_title] - len(titles)
    title_term_keys = term_keys[in_title]
    term_keys = term_keys[~in_title]
    run_ids = np.diff(term_keys, prepend=-1).astype(bool).cumsum()
    term_freq = np.bincount(run_ids, pair_counts[~in_title])[run_ids]

    keyword_score = np.bincount(sentence_idx, term_freq, len(sentences)) / np.maximum(
        n_words, _IDEAL_SENTENCE_WORDS
    )
    max_keyword_score = np.zeros(len(titles))
    np.maximum.at(max_keyword_score, article_idx, keyword_score)
    title_overlap = np.bincount(
        sentence_idx[np.isin(term_keys, title_term_keys, kind="table")],
        minlength=len(sentences),
    )
    n_title_keywords = np.bincount(text_idx[in_title], minlength=len(titles))
    score = (
        _TITLE_WEIGHT * title_overlap / np.maximum(n_title_keywords, 1)[article_idx]
        + _KEYWORD_WEIGHT
        * keyword_score
        / np.where(max_keyword_score > 0, max_keyword_score, 1)[article_idx]
        + _LENGTH_WEIGHT
        * np.maximum(1 - np.abs(n_words / _IDEAL_SENTENCE_WORDS - 1), 0)
        + _POSITION_WEIGHT * (1 - position / n_sentences[article_idx])
    )
    selected_idx = np.sort(np.lexsort((-score, article_idx))[position < n])
    offsets = np.insert(np.minimum(n_sentences, n).cumsum(), 0, 0)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, sentences.take(selected_idx)), "\n"
    )


def _encode_words(
    texts: pa.Array, stop_words: frozenset[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and word id of each word occurrence, plus a non-stop-word mask indexed by word id.

    Whitespace-delimited tokens are dictionary-encoded first, so only distinct tokens are split into words.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded_tokens = tokens.flatten().dictionary_encode()
    token_words = pc.split_pattern_regex(
        pc.utf8_lower(encoded_tokens.dictionary), f"{SEPARATOR}+"
    )
    encoded_words = token_words.flatten().dictionary_encode()
    token_word_ids = pa.ListArray.from_arrays(
        token_words.offsets, encoded_words.indices
    ).take(encoded_tokens.indices)
    text_idx = (
        pc.list_parent_indices(tokens).to_numpy().repeat(token_word_ids.value_lengths())
    )
    word_ids = token_word_ids.flatten().to_numpy()
    is_non_empty = (
        pc.binary_length(encoded_words.dictionary).to_numpy().take(word_ids) > 0
    )
    is_stop_word = pc.is_in(
        encoded_words.dictionary, pa.array(stop_words, pa.string())
    ).to_numpy(zero_copy_only=False)
    return (
        text_idx[is_non_empty],
        word_ids[is_non_empty].astype(np.int64),
        ~is_stop_word,
    )
