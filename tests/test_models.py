"""Models are evaluated on held-out rows. The corpora built here are synthetic, with known topics and synonyms."""

import math
import random

import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    make_article,
    column,
    make_comment,
    create_df,
    number_lines,
    read_csv,
    rows,
    write_data_dir,
)
from threadscope.models.labels import with_label, with_probability
from threadscope.plans import learning
from threadscope.sources.reports import read_report
from threadscope.sources.tables import Tables

HEALTH = "fever clinic nurse cough ward dose".split()
SPORT = "goal match coach pitch league score".split()


def area_under_roc(scores_df) -> float:
    test_rows = rows(scores_df.filter("split = 'test'"), "label", "probability")
    negatives, positives = (
        [probability for label, probability in test_rows if label == target]
        for target in (0, 1)
    )
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )


def test_conflicting_and_unknown_domain_labels_are_null(spark):
    labels = [
        ("a", "yes"),
        ("a", "unknown"),
        ("b", "no"),
        ("b", "no"),
        ("c", "yes"),
        ("c", "no"),
        ("d", "Yes"),
        (None, "no"),
    ]
    labelled_df = with_label(
        create_df(spark, zip("abcde"), "domain string"),
        create_df(spark, labels, "domain string, misinfo string"),
    )
    assert rows(labelled_df) == [
        ("a", 1, "test"),
        ("b", 0, "train"),
        *((domain, None, "unlabelled") for domain in "cde"),
    ]


def test_article_classifier_generalises_to_held_out_domains_and_saved_model_matches(
    spark, large_data_dir, tmp_path
):
    scores_df = learning.classify_flagged_articles(spark, large_data_dir, str(tmp_path))
    assert area_under_roc(scores_df) > 0.7
    assert read_report(spark, str(tmp_path))["area_under_roc"] == pytest.approx(
        area_under_roc(scores_df), abs=0.01
    )
    articles_df = Tables(spark, large_data_dir).articles.filter(
        "length(article_text) >= 100"
    )
    articles_df = articles_df.select("id", "article_title", "article_text")
    rescored_df = with_probability(
        articles_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert rows(rescored_df, "id", "probability") == rows(
        scores_df, "id", "probability"
    )


def test_probability_is_constant_when_a_class_is_missing(spark, awkward_dir):
    [probability] = set(
        column(learning.classify_flagged_articles(spark, awkward_dir), "probability")
    )
    assert 0 < probability < 1


def test_label_suggestions_identify_held_out_flagged_domains(
    spark, large_data_dir, tmp_path
):
    scores_df = learning.suggest_domain_labels(spark, large_data_dir, str(tmp_path))
    assert area_under_roc(scores_df) > 0.75 and min(column(scores_df, "n_links")) >= 5
    exported_probabilities = [
        float(row["probability"]) for row in read_csv(tmp_path / "domains")
    ]
    assert (
        exported_probabilities
        == column(scores_df.filter("split = 'unlabelled'"), "probability")[::-1]
    )


def test_comment_volume_model_beats_mean_baseline_on_later_posts(
    spark, large_data_dir, tmp_path
):
    predictions = rows(
        learning.predict_comment_volume(spark, large_data_dir, output=str(tmp_path)),
        "actual",
        "predicted",
    )
    train_counts = column(
        Tables(spark, large_data_dir).submissions.filter("created_utc < 1640995200"),
        "num_comments",
    )
    train_mean = sum(map(math.log1p, train_counts)) / len(train_counts)
    actual, predicted = zip(*predictions)
    rmse_ratio = math.dist(actual, predicted) / math.dist(
        actual, [train_mean] * len(actual)
    )
    report = read_report(spark, str(tmp_path))
    assert rmse_ratio < 0.92 and report["rmse"] / report[
        "baseline_rmse"
    ] == pytest.approx(rmse_ratio)
    assert PipelineModel.load(str(tmp_path / "model")).stages


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rng = random.Random(4)

    def generate_text(vocabulary: list[str]) -> str:
        return " the ".join(rng.choices(vocabulary, k=40))

    articles = [
        make_article(n, text=generate_text(SPORT if n % 2 else HEALTH))
        for n in range(60)
    ] + [make_article(60)]
    comments = [
        make_comment(
            str(n), "p", body=generate_text([*HEALTH[:3], ("covid", "plague")[n % 2]])
        )
        for n in range(60)
    ]
    lookup_lists = number_lines({"stop_words": ["the"]})
    return write_data_dir(
        tmp_path_factory.mktemp("planted"),
        articles=articles,
        thread_comments=comments,
        lookup_lists=lookup_lists,
    )


def test_topic_model_recovers_synthetic_topics(spark, planted_dir):
    topics_df = learning.article_topic_model(spark, planted_dir, n_themes=2)
    assert column(topics_df.groupBy("id").sum("share"), "sum(share)") == pytest.approx(
        [1] * 61
    )
    top_words = [
        (key, set(words.split()[:4]))
        for key, words in rows(topics_df.filter("share > 0.9"), "id", "theme_words")
    ]
    assert len(top_words) == 60 and all(
        (words <= {*SPORT, "leagu"}) == bool(key % 2) for key, words in top_words
    )


def test_word_with_same_context_ranks_first_without_cooccurrence(spark, planted_dir):
    related_df = learning.related_search_terms(spark, planted_dir, terms=["COVID"], n=1)
    assert rows(related_df, "term", "word", "rank") == [("COVID", "plagu", 1)]
    assert column(related_df, "spelling") == ["plague"]


def test_every_search_term_returns_a_row_or_raises(spark, tmp_path):
    context_by_word = {"lab leak": "a", "plot": "a", "vaccine": "b", "jab": "b"}
    texts = [
        f"{context}{n} {word} {n}{context}"
        for word, context in context_by_word.items()
        for n in range(3)
    ]
    corpus_dir = write_data_dir(
        tmp_path, articles=[make_article(n, text=text) for n, text in enumerate(texts)]
    )
    related_df = learning.related_search_terms(
        spark, corpus_dir, ["lab leak", "unheardof", "vaccine", "vaccines"], n=1
    )
    expected = [
        ("lab leak", "plot"),
        ("unheardof", None),
        ("vaccine", "jab"),
        ("vaccines", "jab"),
    ]
    assert rows(related_df, "term", "word") == expected
    with pytest.raises(ValueError, match="no word"):
        learning.related_search_terms(spark, corpus_dir, ["covid", "?!"])


def test_topic_model_finds_topic_outside_12000_most_frequent_words(spark, tmp_path):
    common_texts = [
        " ".join(f"w{group}x{n}" for n in range(6_000)) for group in range(2)
    ]
    texts = [*common_texts * 4, *[" ".join(SPORT * 500)] * 3]
    corpus_dir = write_data_dir(
        tmp_path, articles=[make_article(n, text=text) for n, text in enumerate(texts)]
    )
    topics_df = learning.article_topic_model(spark, corpus_dir)
    assert column(
        topics_df.filter("share > 0.9 and theme_words like '%goal%'"), "id"
    ) == [8, 9, 10]
