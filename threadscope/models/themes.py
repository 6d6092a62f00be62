"""Unsupervised topic modelling with latent Dirichlet allocation (LDA). No search terms are required."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, expr, unwrap_udt, when

from threadscope.functions.text import content_stems, extract_lexemes
from threadscope.operators.columns import literal_array
from threadscope.operators.sampling import DEFAULT_SEED
from threadscope.operators.sizing import repartition_if_small
from threadscope.workspace import materialize

WORDS_PER_TOPIC = 8

# Stems are hashed into this many buckets, so model size is independent of vocabulary size.
_N_HASH_BUCKETS = 1 << 16

# Each optimiser iteration uses the whole corpus.
_N_ITERATIONS = 20


def extract_article_stems(articles: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    """Return each article's ``id`` and the ``stems`` of its title and full text."""
    stems = content_stems(
        extract_lexemes(concat_ws(" ", "article_title", "article_text"), stop_words)
    )
    return repartition_if_small(
        materialize(
            repartition_if_small(articles, heavy=True).select(
                "id", stems.alias("stems")
            )
        ),
        heavy=True,
    )


def fit_topic_model(
    corpus: DataFrame, n_topics: int, seed: int = DEFAULT_SEED
) -> PipelineModel | None:
    """Fit an LDA model on the whole corpus, or return None if it contains no stems.

    Each stem is weighted by the fraction of articles that lack it, since ubiquitous words do not distinguish topics.
    """
    if corpus.filter("size(stems) > 0").isEmpty():
        return None
    hasher = HashingTF(
        numFeatures=_N_HASH_BUCKETS, inputCol="stems", outputCol="counts"
    )
    idf_model = IDF(inputCol="counts").fit(hasher.transform(corpus))
    term_weights = 1 - np.exp(-idf_model.idf.toArray()) + 1 / (idf_model.numDocs + 1)
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(term_weights), inputCol="counts", outputCol="features"
    )
    lda = LDA(
        k=n_topics,
        maxIter=_N_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
        seed=seed,
        topicDistributionCol="mix",
    )
    return PipelineModel(
        [hasher, scaler, lda.fit(scaler.transform(hasher.transform(corpus)))]
    )


def theme_words(corpus: DataFrame, model: PipelineModel) -> list[str]:
    """Return each topic's top stems: those that are frequent in the topic and much rarer in the others.

    Each hash bucket is mapped back to its most frequent stem in the corpus.
    """
    hasher, _, lda = model.stages
    weights = lda.topicsMatrix().toArray()
    topic_word_probs = weights / weights.sum(axis=0)
    marginal_probs = weights.sum(axis=1, keepdims=True) / weights.sum()
    top_buckets = np.argsort(
        -topic_word_probs * np.log(topic_word_probs / marginal_probs), axis=0
    )[:WORDS_PER_TOPIC].T

    vocabulary = corpus.select(explode("stems").alias("stem")).groupBy("stem").count()
    hashed = hasher.transform(vocabulary.withColumn("stems", array("stem")))
    buckets = hashed.withColumn("bucket", unwrap_udt("counts")["indices"][0])
    by_bucket = buckets.filter(
        col("bucket").isin(top_buckets.ravel().tolist())
    ).groupBy("bucket")
    stem_by_bucket = dict(
        by_bucket.agg(expr("min(struct(-count, stem)).stem")).collect()
    )
    return [
        " ".join(stem_by_bucket[bucket] for bucket in topic if bucket in stem_by_bucket)
        for topic in top_buckets.tolist()
    ]


def get_topic_distributions(
    corpus: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Return ``share`` and ``theme_words`` per article and topic (``theme``). Each article's shares sum to 1."""
    if model is None:
        return corpus.selectExpr("id", "0 as theme", "1d as share", "'' as theme_words")
    words = theme_words(corpus, model)
    distributions = model.transform(corpus).select(
        "id", vector_to_array(col("mix")).alias("mix")
    )
    shares = distributions.selectExpr(
        "id",
        "array_max(mix) > 0 as has_words",
        "posexplode_outer(mix) as (theme, share)",
    )
    share = when(col("has_words"), col("share")).otherwise(1 / len(words))
    return shares.select(
        "id",
        "theme",
        share.alias("share"),
        literal_array(words)[col("theme")].alias("theme_words"),
    )
