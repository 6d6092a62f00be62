"""Fit an MLlib estimator on the output of a fixed list of feature stages."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from threadscope.workspace import new_scratch_path


def fit_pipeline(
    df: DataFrame,
    feature_stages: Sequence[Transformer],
    estimator: Estimator,
    label_col: str,
) -> PipelineModel:
    """Materialise the features, fit the estimator on them, and return a pipeline model that accepts raw rows.

    A fitted model references its SparkSession, which is serialised with it to the executors. A session that has
    observed metrics is no longer serialisable, so the features are read back in a new session.
    """
    examples = (
        PipelineModel(list(feature_stages)).transform(df).select(label_col, "features")
    )
    examples.write.parquet(path := new_scratch_path(df.sparkSession, "examples"))
    model = estimator.fit(
        df.sparkSession.newSession().read.schema(examples.schema).parquet(path)
    )
    return PipelineModel([*feature_stages, model])


def constant_model(output_col: str, value: float) -> PipelineModel:
    """Return a model that always predicts ``value``, as a fallback for degenerate training data."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double({value}) AS {output_col} FROM __THIS__"
            )
        ]
    )
