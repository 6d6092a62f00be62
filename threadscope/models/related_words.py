"""Find words that are distributionally similar to given terms, based on co-occurrence in the corpus.

Each word is represented as a vector of positive pointwise mutual information (PPMI) weights over its context words.
Words are compared only with the few query terms, never with each other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    map_from_arrays,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    trim,
)

from threadscope.functions.text import (
    STOP_WORD_PLACEHOLDER,
    WORD_CHAR,
    analyze,
    content_stems,
    extract_lexemes,
)
from threadscope.operators.columns import (
    literal_array,
    values_to_dataframe,
    sum_columns,
)
from threadscope.operators.skew import salted_join
from threadscope.workspace import materialize, materialize_with_metrics

# Maximum distance between co-occurring words, ignoring stop words.
CONTEXT_WINDOW = 2

# A rare word can resemble a term by chance, so its similarity is shrunk. It is halved at this co-occurrence count.
_SHRINKAGE_COUNT = 20

# Smoothing exponent for context frequencies, which reduces PMI's bias towards rare context words.
_SMOOTHING = 0.75


def find_related_words(
    texts: DataFrame, terms: Sequence[str], stop_words: frozenset[str], n: int = 20
) -> DataFrame:
    """Return the ``n`` stems in the ``text`` column most similar to each ``term``, with ``similarity`` and ``rank``.

    ``word`` is the stem and ``spelling`` is its most frequent surface form, which can be used as a search term. A
    multi-word term is represented by all of its stems. A term with no similar words, such as one absent from the
    texts, gets a single row of nulls. Raises ``ValueError`` if a term contains only stop words.
    """
    stems_by_term = {
        term: sorted(set(analyze(term, stop_words)) - {STOP_WORD_PLACEHOLDER})
        for term in terms
    }
    if empty_terms := [term for term, stems in stems_by_term.items() if not stems]:
        raise ValueError(f"There is no word to compare in {empty_terms}.")
    terms_df = values_to_dataframe(texts.sparkSession, stems_by_term, "term")
    stems_map = map_from_arrays(
        literal_array(stems_by_term),
        literal_array(stems_by_term.values(), "array<string>"),
    )
    similarities = _compute_similarities(
        _cooccurrence_weights(texts, stop_words),
        terms_df.withColumn("own", stems_map[col("term")]),
    )

    rank = row_number().over(
        Window.partitionBy("term").orderBy(desc("similarity"), "word")
    )
    top_words = similarities.withColumn("rank", rank).filter(col("rank") <= n)
    with_spellings = terms_df.join(top_words, "term", "left").join(
        most_frequent_spellings(texts, stop_words), "word", "left"
    )
    return with_spellings.select(
        "term",
        "word",
        coalesce("spelling", "word").alias("spelling"),
        "similarity",
        "rank",
    )


def most_frequent_spellings(texts: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    """Return the most frequent lowercase ``spelling`` of each stem (``word``). Only distinct words are stemmed."""
    token_counts = (
        texts.selectExpr("explode_outer(split(text, ' ')) as piece")
        .groupBy("piece")
        .count()
    )
    words = regexp_extract_all(lower("piece"), lit(f"{WORD_CHAR}+"), 0)
    spelling_counts = (
        token_counts.select(explode(words).alias("spelling"), "count")
        .groupBy("spelling")
        .agg(*sum_columns("count"))
    )
    by_stem = spelling_counts.withColumn(
        "word", trim(extract_lexemes(col("spelling"), stop_words))
    ).groupBy("word")
    return by_stem.agg(expr("min(struct(-count, spelling)).spelling as spelling"))


def _compute_similarities(weights: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute mean cosine similarity between each term's stems (``own``) and other words, shrunk for rare words."""
    norms = materialize(
        weights.groupBy("word", "n").agg(expr("sqrt(sum(weight * weight)) as length"))
    )
    term_stems = materialize(
        terms.withColumn("word", explode("own")).join(norms.drop("n"), "word")
    )
    term_vectors = salted_join(weights, term_stems, "word", "neighbour")
    term_vectors = materialize(
        term_vectors.selectExpr(
            "term", "own", "neighbour", "weight / length / size(own) as unit_weight"
        )
    )
    shared_contexts = salted_join(weights, term_vectors, "neighbour", "word").filter(
        "not array_contains(own, word)"
    )
    dot_products = shared_contexts.groupBy("term", "word").agg(
        expr("sum(weight * unit_weight) as product")
    )
    similarity = f"product / length * n / (n + {_SHRINKAGE_COUNT}) as similarity"
    return dot_products.join(norms, "word").selectExpr("term", "word", similarity)


def _cooccurrence_weights(texts: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    stems = texts.select(
        content_stems(extract_lexemes(col("text"), stop_words)).alias("stems")
    )
    tokens = stems.select("stems", posexplode_outer("stems").alias("at", "word"))
    right_context = array(
        *(
            get("stems", col("at") + distance)
            for distance in range(1, CONTEXT_WINDOW + 1)
        )
    )
    cooccurrences = tokens.select("word", explode(right_context).alias("next")).filter(
        col("word") != col("next")
    )
    pair_counts = materialize(
        cooccurrences.groupBy(
            least("word", "next").alias("a"), greatest("word", "next").alias("b")
        ).count()
    )
    symmetric_counts = pair_counts.selectExpr(
        "stack(2, a, b, b, a) as (word, neighbour)", "count"
    )

    marginals = symmetric_counts.groupBy("word").agg(F.sum("count").alias("n"))
    marginals, metrics = materialize_with_metrics(
        marginals, smoothed=F.sum(col("n") ** _SMOOTHING)
    )
    expected_count = (
        col("n") * col("neighbour_n") ** _SMOOTHING / (metrics["smoothed"] or 1.0)
    )
    counts = materialize(salted_join(symmetric_counts, marginals, "word", "neighbour"))
    counts = salted_join(
        counts, marginals.toDF("neighbour", "neighbour_n"), "neighbour", "word"
    )
    # Discount rare pairs: one or two co-occurrences are weak evidence, however high the PMI.
    weight = log(col("count") / expected_count) * col("count") / (col("count") + 1)
    return materialize(
        counts.select("word", "n", "neighbour", weight.alias("weight")).filter(
            "weight > 0"
        )
    )
