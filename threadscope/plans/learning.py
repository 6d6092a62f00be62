"""Plans that train models, save them with an evaluation report, and return their scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, length, lit

from threadscope.functions.dates import date_to_epoch
from threadscope.models import comment_volume, themes
from threadscope.models.article_text import fit_article_classifier
from threadscope.models.domain_company import score_domains
from threadscope.models.labels import evaluate_classifier, with_label, with_probability
from threadscope.models.related_words import find_related_words
from threadscope.operators.coverage import MIN_USABLE_TEXT_CHARS
from threadscope.operators.sizing import repartition_if_small
from threadscope.plans.study import PANDEMIC_TOPIC
from threadscope.sources.csv_files import sink_csv
from threadscope.sources.reports import write_report
from threadscope.sources.tables import Tables
from threadscope.workspace import materialize, resolve_output_folder, run_concurrently


def classify_flagged_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a flagged-article classifier using the domain labels, and score every article with usable text."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "article-classifier")
    usable = tables.articles.filter(length("article_text") >= MIN_USABLE_TEXT_CHARS)
    usable = repartition_if_small(usable, heavy=True).select(
        "id", "domain", "article_title", "article_text"
    )
    articles = with_label(usable, tables.read("domain_labels"))
    model = fit_article_classifier(articles)
    scores = with_probability(articles, model).select(
        "id", "label", "split", "probability"
    )
    scores, _ = run_concurrently(
        spark, lambda: materialize(scores), lambda: model.save(f"{output}/model")
    )
    write_report(spark, output, **evaluate_classifier(scores))
    return scores


def suggest_domain_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest labels for unlabelled domains based on the subreddits and authors that link to them."""
    tables = Tables(spark, data_dir)
    output = resolve_output_folder(spark, output, "suggested-labels")
    scores = materialize(
        score_domains(tables.submissions, tables.read("domain_labels"))
    )
    unlabelled = scores.filter(col("split") == "unlabelled").select(
        "domain", "n_links", "probability"
    )
    sink_csv(unlabelled.orderBy(desc("probability"), "domain"), f"{output}/domains")
    write_report(spark, output, **evaluate_classifier(scores))
    return scores


def predict_comment_volume(
    spark: SparkSession,
    data_dir: str,
    train_before: str = "2022-01-01",
    output: str | None = None,
) -> DataFrame:
    """Train a comment volume model on posts created before ``train_before``, and predict for all later posts."""
    output = resolve_output_folder(spark, output, "comment-volume")
    posts = comment_volume.with_log_comment_count(Tables(spark, data_dir).submissions)
    is_train = col("created_utc") < date_to_epoch(lit(train_before))
    model, baseline = comment_volume.fit_volume_model(posts.filter(is_train))
    scores = model.transform(posts.filter(~is_train)).select(
        "id", "actual", "predicted"
    )
    scores, _ = run_concurrently(
        spark, lambda: materialize(scores), lambda: model.save(f"{output}/model")
    )
    write_report(spark, output, **comment_volume.compute_rmse(scores, baseline))
    return scores


def article_topic_model(
    spark: SparkSession, data_dir: str, n_themes: int = 10, output: str | None = None
) -> DataFrame:
    """Fit an unsupervised topic model on the corpus, and return each article's topic distribution."""
    tables = Tables(spark, data_dir)
    corpus = themes.extract_article_stems(tables.articles, tables.stop_words())
    if model := themes.fit_topic_model(corpus, n_themes):
        model.save(resolve_output_folder(spark, output, "themes"))
    return themes.get_topic_distributions(corpus, model)


def related_search_terms(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = (*PANDEMIC_TOPIC.terms, "vaccine"),
    n: int = 20,
) -> DataFrame:
    """Find words used in similar contexts to the search terms in articles and comments, for query expansion."""
    tables = Tables(spark, data_dir)
    articles = repartition_if_small(tables.articles, heavy=True)
    comments = repartition_if_small(tables.comments)
    texts = articles.select("article_text").union(comments.select("body")).toDF("text")
    return find_related_words(texts, terms, tables.stop_words(), n)
