"""Train and evaluate classifiers on manually labelled domains."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, md5, substring, when

from threadscope.models.training import constant_model, fit_pipeline

# Hold out the 25% of domains whose MD5 starts with one of these digits. Splitting by domain rather than by row
# prevents a model from scoring well just by memorising a site.
_TEST_SPLIT_DIGITS = ("0", "1", "2", "3")


def with_label(df: DataFrame, domain_labels: DataFrame) -> DataFrame:
    """Add the ``label`` of each row's domain (1 flagged, 0 not, null if unknown or conflicting) and its ``split``."""
    labels_by_domain = domain_labels.filter(col("misinfo").isin("yes", "no")).groupBy(
        "domain"
    )
    label = when(
        F.min("misinfo") == F.max("misinfo"), (F.max("misinfo") == "yes").cast("int")
    )
    is_held_out = substring(md5("domain"), 1, 1).isin(*_TEST_SPLIT_DIGITS)
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return df.join(
        labels_by_domain.agg(label.alias("label")), "domain", "left"
    ).withColumn("split", split)


def fit_classifier(
    df: DataFrame, feature_stages: Sequence[Transformer], standardize: bool
) -> PipelineModel:
    """Fit a logistic regression on the train split. Fall back to a constant model if either class is missing."""
    train = df.filter(col("split") == "train")
    n_rows, n_flagged = train.agg(count("*"), count_if(col("label") == 1)).first()
    if n_flagged in (0, n_rows):
        return constant_model("probability", (n_flagged + 1) / (n_rows + 2))
    regression = LogisticRegression(
        regParam=1 / n_rows,
        standardization=standardize,
        maxIter=40,
        tol=1e-3,
        probabilityCol="probabilities",
    )
    return fit_pipeline(train, feature_stages, regression, "label")


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's ``probability`` of label 1."""
    scored = model.transform(df)
    if "probabilities" in scored.columns:
        scored = scored.withColumn(
            "probability", vector_to_array(col("probabilities"))[1]
        )
    return scored.select(*df.columns, "probability")


def evaluate_classifier(scored: DataFrame) -> dict[str, float | None]:
    """Return row counts and ROC AUC for the test split. The AUC is None if either class is missing."""
    test = scored.filter(col("split") == "test")
    n_rows, n_flagged = test.agg(count("*"), count_if(col("label") == 1)).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = evaluator.evaluate(test) if 0 < n_flagged < n_rows else None
    return {"n_test": n_rows, "n_test_flagged": n_flagged, "area_under_roc": roc_auc}
