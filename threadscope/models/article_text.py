"""Text classifier that identifies articles from flagged domains."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.sql import DataFrame

from threadscope.functions.text import WORD_CHAR
from threadscope.models.labels import fit_classifier

# Words are hashed into this many features, so the model's size does not grow with the corpus.
N_FEATURES = 1 << 16

_WORDS = f"regexp_extract_all(lower(concat_ws(' ', article_title, article_text)), r'{WORD_CHAR}+', 0)"


def fit_article_classifier(labelled_articles: DataFrame) -> PipelineModel:
    """Fit a classifier on binary bag-of-words features from ``article_title`` and ``article_text`` only."""
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {_WORDS} AS words FROM __THIS__"),
        HashingTF(
            inputCol="words", outputCol="has_word", numFeatures=N_FEATURES, binary=True
        ),
        Normalizer(inputCol="has_word", outputCol="features"),
    ]
    return fit_classifier(labelled_articles, feature_stages, standardize=False)
