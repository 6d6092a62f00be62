import random
import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    read_documents,
    sort_rows,
    generate_text,
    create_docs_df,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import rows
from threadscope.llm import plans
from threadscope.llm.license_texts import NOTICES, Template
from threadscope.llm.licenses import SuffixAutomaton, scan_licenses

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICE_TEXTS = {notice.label: notice.text for notice in NOTICES}


def get_license_spans(spark, texts, templates=NOTICES):
    scanned_df = scan_licenses(create_docs_df(spark, enumerate(texts)), templates)
    return [spans for _, spans in rows(scanned_df, "doc_id", "licenses.spans")]


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    ngrams = (
        (pos, " ".join(words[pos : pos + size]))
        for size in (2, 3)
        for pos in range(len(words) - size + 1)
    )
    matches = {pos: PHRASES[ngram] for pos, ngram in ngrams if ngram in PHRASES}
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_equal_brute_force(templates, text):
    automaton = SuffixAutomaton([template.encode() for template in templates])
    for pos, state, length in automaton.matching_statistics(enumerate(text.encode())):
        suffixes = (text[start : pos + 1] for start in range(pos + 1))
        longest = next(
            (
                suffix
                for suffix in suffixes
                if any(suffix in template for template in templates)
            ),
            "",
        )
        ends = [
            (i, end)
            for i, template in enumerate(templates)
            for end in range(len(template))
        ]
        assert length == len(longest)
        assert sorted(automaton.ends[state]) == [
            (i, end) for i, end in ends if templates[i][: end + 1].endswith(longest)
        ]


def test_distinguishes_similar_notices(spark):
    texts = [
        f"{generate_text(50, 1)}\n# " + notice_text.upper().replace("\n", "\n# ")
        for notice_text in NOTICE_TEXTS.values()
    ]
    actual = [
        [(span.label, span.coverage) for span in spans]
        for spans in get_license_spans(spark, texts)
    ]
    assert actual == [[(label, 1.0)] for label in NOTICE_TEXTS]


def test_chains_matches_across_small_edits_only(spark):
    words = NOTICE_TEXTS["mit"].rstrip(".").split()
    edited = " ".join([*words[:20], "by Made Up Ltd", *words[20:40], *words[46:]])
    scattered = f" {generate_text(40, 2)} ".join(
        " ".join(words[pos : pos + 20]) for pos in range(0, len(words), 20)
    )
    reordered = " ".join(
        " ".join(words[pos : pos + 10]) for pos in reversed(range(0, len(words), 10))
    )
    texts = [f"🙂 é {edited} {generate_text(30, 3)} {edited}", scattered, reordered]
    [first, second], *other_spans = get_license_spans(spark, texts)
    assert (first.label, first.first_word, first.coverage) == ("mit", 2, 80 / 87)
    assert texts[0][first.start : first.end] == texts[0][
        second.start : second.end
    ] == edited and other_spans == [[], []]


def test_custom_phrases_can_overlap_or_be_single_words(spark):
    [spans] = get_license_spans(
        spark,
        ["la la la WTFPL"],
        [Template("song", "la la", True), Template("short", "wtfpl", True)],
    )
    assert [(span.label, span.first_word) for span in spans] == [
        ("song", 0),
        ("song", 1),
        ("short", 3),
    ]


def test_license_report_matches_brute_force_reference(spark, data_dir, tmp_path):
    rng = random.Random(6)
    fragments = [
        "CC",
        "by",
        "nc",
        "GNU General",
        "public",
        "License",
        "all rights",
        "reserved",
        "é",
        *" -_\n " * 3,
    ]
    texts = [
        "Released under the MIT License, not CC",
        "BY",
        f"{generate_text(150_000, 1)} cc-by",
        *NOTICE_TEXTS.values(),
    ]
    texts += ["".join(rng.choices(fragments, k=200)) for _ in range(300)]
    docs = with_edge_case_rows(
        texts + [text for _, text, *_ in read_documents(data_dir)]
    )
    report = rows(plans.license_report(spark, write_corpus(tmp_path, docs)))
    assert [row[:6] for row in report] == sort_rows(
        reference_report(*doc) for doc in docs
    )
    assert [row[6:] for row in report[2:4]] == [
        ("mit", 1.0, "mit:19:30"),
        ("", 0.0, ""),
    ]
