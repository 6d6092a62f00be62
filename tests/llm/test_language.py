import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    read_documents,
    generate_text,
    create_docs_df,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import create_df, rows
from threadscope.llm import plans
from threadscope.llm.batches import sizes_to_offsets
from threadscope.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)

# Synthetic languages, each with its own alphabet.
LETTERS = {"aa": "aeioubdgkl", "bb": "aeioumnprs", "cy": "абвгдежзик"}


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (lang, generate_text(2_000, 1, alphabet)) for lang, alphabet in LETTERS.items()
    ]
    docs += [
        (None, "unlabelled"),
        ("no text", None),
        ("no letters", "123 … 456"),
        ("no words", ""),
    ]
    return train_language_model(create_df(spark, docs, "lang string, text string"))


def predict_languages(spark, model, texts):
    return [
        prediction
        for _, prediction in rows(
            identify_languages(create_docs_df(spark, enumerate(texts)), model),
            "doc_id",
            "language",
        )
    ]


def test_viterbi_decode_matches_brute_force():
    offsets = sizes_to_offsets(np.array([3, 0, 7, 1, 7, 5, 0]))
    scores = np.random.default_rng(1).normal(0, 2, (offsets[-1], 3))
    labels = viterbi_decode(scores, offsets, 1.5)
    for start, stop in pairwise(offsets):
        paths = product(range(3), repeat=stop - start)
        path_scores = {
            path: scores[range(start, stop), path].sum()
            - 1.5 * np.count_nonzero(np.diff(path))
            for path in paths
        }
        assert tuple(labels[start:stop]) == max(path_scores, key=path_scores.get)


def test_splits_mixed_text_at_language_boundaries(spark, model):
    segments = [
        ("aa", f"{generate_text(60, 2, LETTERS['aa'])} dalk"),
        ("bb", f"rasp {generate_text(20, 3, LETTERS['bb'])}"),
        ("cy", "ДА"),
    ]
    text = "🙂 " + ". ".join(segment for _, segment in segments)
    mixed, with_loanword = predict_languages(
        spark, model, [text, f"{segments[0][1]} ram {segments[0][1]}"]
    )
    assert [(lang, text[start:end]) for lang, start, end in mixed.spans] == segments
    assert mixed.lang == "aa" and 0.65 < mixed.score < 0.85
    assert (len(with_loanword.spans), with_loanword.score) == (1, pytest.approx(1))


def test_falls_back_to_script_for_unseen_letters(spark, model):
    cyrillic, greek = predict_languages(spark, model, ["щуф", "λόγος"])
    assert model.languages == tuple(LETTERS)
    assert (
        (cyrillic.lang, cyrillic.score) == ("cy", 1)
        and greek.lang in LETTERS
        and greek.score == 0
    )


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, model
):
    docs = with_edge_case_rows([generate_text(60_000, 4, LETTERS["bb"])])
    actual = rows(
        identify_languages(create_docs_df(spark, docs), model),
        "text",
        "language.lang",
        "language.score",
        "spans",
    )
    assert len(actual) == len(docs)
    for text, lang, score, passthrough in actual:
        assert (
            (lang == "und") == (not any(map(str.isalpha, text or "")))
            and 0 <= score <= 1
            and passthrough == "theirs"
        )


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(
        create_docs_df(spark, [(1, "text")]).withColumn("lang", lit(None))
    )
    assert predict_languages(spark, empty_model, ["text"]) == [("und", 0, [])]


def test_held_out_documents_are_identified_without_their_labels(
    spark, data_dir, tmp_path
):
    ground_truth = {
        doc_id: (text, lang) for doc_id, text, lang, *_ in read_documents(data_dir)
    }
    held_out_ids = {
        doc_id for doc_id in ground_truth if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    docs = [
        (doc_id, text, "hidden" if doc_id in held_out_ids else lang)
        for doc_id, (text, lang) in ground_truth.items()
    ]
    predictions_df = plans.language_predictions(spark, write_corpus(tmp_path, docs))
    predicted = dict(rows(predictions_df.filter("held_out"), "doc_id", "lang_pred"))
    assert set(predicted) == held_out_ids
    assert sum(
        lang == ground_truth[doc_id][1] for doc_id, lang in predicted.items()
    ) > 0.98 * len(held_out_ids)
