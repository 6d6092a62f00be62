"""Predict a post's comment volume from features available at submission time."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, log1p, sqrt

from threadscope.models.training import constant_model, fit_pipeline

# Communities and domains are hashed into this many features, so unseen values need no special handling.
N_FEATURES = 1 << 17

# Ridge penalty, expressed as the post count at which a community's or domain's observed effect is shrunk by half.
_PRIOR_POSTS = 8

_FEATURE_EXPRS = {
    "hour": "string(pmod(created_utc div 3600, 24))",
    "weekday": "string(pmod(created_utc div 86400, 7))",
    "is_question": "contains(title, '?')",
    "title_size": "string(floor(log2(1 + length(title))))",
}


def with_log_comment_count(submissions: DataFrame) -> DataFrame:
    """Add ``actual``, the log1p of the comment count. The log scale keeps a few huge threads from dominating."""
    return submissions.withColumn("actual", log1p(greatest("num_comments", lit(0))))


def fit_volume_model(posts: DataFrame) -> tuple[PipelineModel, float]:
    """Fit a ridge regression that adds ``predicted``. Return the model and the mean of ``actual`` as a baseline."""
    n_posts, mean = posts.agg(count("*"), coalesce(avg("actual"), lit(0.0))).first()
    if not mean:
        return constant_model("predicted", mean), mean
    feature_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items()
    )
    input_cols = [
        "subreddit",
        "domain",
        "is_self",
        "is_video",
        "over_18",
        *_FEATURE_EXPRS,
    ]
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        FeatureHasher(
            inputCols=input_cols, outputCol="features", numFeatures=N_FEATURES
        ),
    ]
    ridge = LinearRegression(
        labelCol="actual",
        predictionCol="predicted",
        standardization=False,
        maxIter=30,
        tol=1e-3,
    )
    return (
        fit_pipeline(
            posts, feature_stages, ridge.setRegParam(_PRIOR_POSTS / n_posts), "actual"
        ),
        mean,
    )


def compute_rmse(scored: DataFrame, baseline: float) -> dict[str, float | None]:
    """Compute the root mean squared error of the model and of a constant baseline prediction."""
    predictions = {"rmse": col("predicted"), "baseline_rmse": lit(baseline)}
    rmse_exprs = (
        sqrt(avg((col("actual") - pred) ** 2)).alias(name)
        for name, pred in predictions.items()
    )
    return scored.agg(count("*").alias("n_scored"), *rmse_exprs).first().asDict()
