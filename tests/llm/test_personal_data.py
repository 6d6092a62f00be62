"""Tests for personal data detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    read_documents,
    sort_rows,
    create_docs_df,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import rows
from threadscope.llm import plans
from threadscope.llm.personal_data import Tagger, built_in_tagger, mask_personal_data
from threadscope.llm.personal_examples import generate_synthetic_examples
from threadscope.llm.skip_chain import SKIP, TokenGraph, SkipChain


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(extract_digits(str(digit << i % 2)))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(4)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def found_in(text: str, tagger: Tagger | None = None) -> list[tuple[str, str]]:
    [spans] = (tagger or built_in_tagger()).find([text])
    return [(kind, text[start:end]) for kind, start, end, _ in spans]


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([(0, 2), (0, 4)], 1e-5), ([(0, 2), (1, 3), (0, 4)], 0.03)]
)
def test_marginals_are_exact_on_trees_and_approximate_with_cycles(skips, tolerance):
    rng = np.random.default_rng(1)
    edges = ([(0, 1), (2, 3)], skips)
    crf = SkipChain(
        *(rng.normal(0, 0.7, shape).astype(np.float32) for shape in ((3, 5), (2, 3, 3)))
    )
    graph = TokenGraph(
        np.arange(5)[:, None],
        np.array([7, 7, 7, 7, 5], np.uint8),
        tuple(np.array(e).T for e in edges),
    )
    exact = np.zeros((3, 5))
    for labels in product(*[range(3)] * 4, (0, 2)):
        pairwise_score = sum(
            crf.couplings[kind, labels[a], labels[b]]
            for kind in range(2)
            for a, b in edges[kind]
        )
        exact[labels, range(5)] += np.exp(
            crf.weights[labels, range(5)].sum() + pairwise_score
        )
    assert crf.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_skip_edges_propagate_label_to_all_mentions():
    text = (
        "Okafor left early. " * 150
        + "We met Dr. Okafor in Lagos. "
        + "far " * 5_000
        + "Then OKAFOR won."
    )
    assert found_in(text) == [("name", "Okafor")] * 151 + [("name", "OKAFOR")]
    tagger = built_in_tagger()
    couplings = tagger.field.couplings.copy()
    couplings[SKIP] = 0
    no_skip_tagger = Tagger(
        tagger.feature_numbers, SkipChain(tagger.field.weights, couplings)
    )
    assert found_in("Okafor left early. We met Dr. Okafor.", no_skip_tagger) == [
        ("name", "Okafor")
    ]


def test_tags_bare_number_similar_to_detected_phone_number():
    assert found_in("0100123 and 0100999") == []
    assert found_in("0100123 and 0100999 or +1 555 010-0123") == [
        ("phone", "0100123"),
        ("phone", "+1 555 010-0123"),
    ]


def test_separates_adjacent_numbers_missed_by_regex_rules():
    phone = "+1 (555) 010-0123"
    card = "4111111111111111"
    assert found_in(f"at {phone} {card}") == [("phone", phone), ("card", card)]


def test_repetition_alone_does_not_trigger_name_tag():
    assert (
        found_in(
            "Green Valley.\n" * 2_000
            + "The Board said order 1234567890 left on 2021-03-04."
        )
        == []
    )


def test_tags_match_annotations_on_unseen_examples():
    examples = generate_synthetic_examples(240, seed=99)
    annotation_re = re.compile(r"\[(\w+)\|([^]]*)\]")

    def get_char_labels(spans):
        return [(kind, char) for kind, text in spans for char in text if char.isalnum()]

    n_correct = sum(
        get_char_labels(found_in(annotation_re.sub(r"\2", text)))
        == get_char_labels(annotation_re.findall(text))
        for text in examples
    )
    # One in ten synthetic order numbers passes the Luhn check by chance, so the regex rule tags it as a card.
    assert n_correct > 0.85 * len(examples)


def test_masking_changes_only_detected_spans(spark):
    masked_by_text = {
        "Mr. Vance: +1.2.3.4.5.6.7.8.9@host.example! Vance": "Mr. [NAME]: [EMAIL]! [NAME]",
        "é 10.0.0.1": "é [IP]",
    }
    docs = with_edge_case_rows(list(masked_by_text))
    masked_df = mask_personal_data(create_docs_df(spark, docs))
    assert rows(masked_df) == rows(
        create_docs_df(
            spark, [(doc_id, masked_by_text.get(text, text)) for doc_id, text in docs]
        )
    )


def test_long_character_runs_take_linear_time():
    assert (
        found_in(
            "a" * 500_000
            + " @ "
            + "1" * 500_000
            + ".1.1.1 +"
            + "1 " * 200_000
            + "A-" * 100_000
        )
        is not None
    )


def test_personal_data_report_matches_regex_reference(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        *"@@..+-_( ) é🙂",
        "ab",
        "a.b",
        "0",
        "25",
        "256",
        "007",
        ".1",
        ".1",
        "4111",
        "1111 1111",
    ]
    docs = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=120)) for _ in range(1_000)]
    )
    report = rows(
        plans.personal_data_report(spark, write_corpus(tmp_path, docs)).drop("spans")
    )
    assert report == sort_rows(reference_report(*doc) for doc in docs)
    assert all(sum(row[i] for row in report) > 10 for i in range(1, 5))


def test_crf_has_no_false_positives_on_clean_documents(spark, data_dir):
    report = rows(plans.personal_data_report(spark, data_dir))
    assert [row[:-1] for row in report] == sort_rows(
        reference_report(*doc[:2]) for doc in read_documents(data_dir)
    )
    assert all(any(row[1:5]) == bool(row[-1]) for row in report)
