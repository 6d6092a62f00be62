"""Tests for secret scanning. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    read_documents,
    sort_rows,
    create_docs_df,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import rows
from threadscope.llm import plans
from threadscope.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretRule,
    scan_secrets,
)
from threadscope.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_index,
    search_index,
    build_trigram_query,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"=: '\"\n🙂éİ",
    "token",
    "PassWd",
    "API_KEY",
    "apikey",
    "toKen",
    "AKIA",
    "EXAMPLE1",
    "0123456789ab",
]
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xx",
    "bearer": "Bearer " + "x" * 20,
    "url_password": "://nobody:nothing@",
}


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def reference_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span for *_, span in spans)
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.mark.parametrize(
    "pattern",
    "ab(cd|e+f)?gh (abc){2,}d*ef a[b-d]e[^x]fgh (ab|cde|)fgé.hij x{4}y{2}(zzz)* (abc.|de)fg a{0}bcd".split(),
)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    queries = {
        rule.kind: build_trigram_query(rule.pattern)
        for rule in GENERIC_RULES + FORMAT_RULES
    }
    assert [
        kind
        for kind, query in queries.items()
        if matches_query("pass the word, a second ret", query)
    ] == ["hex"]
    assert queries["hex"] == MATCH_ALL and queries["access"].trigrams == {"aki", "kia"}
    with pytest.raises(ValueError, match="empty"):
        SecretRule("anything", "a*")


def test_multi_segment_index_candidates_are_verified_by_rule(spark):
    docs = create_docs_df(
        spark, enumerate(["é ABCD", "bcd abc", "abc", "xyz", "abcd"] * 10)
    )
    index = build_index(docs, segment_docs=8)
    assert search_index(index, {"word": build_trigram_query("abcd")}).count() == 30
    matches_df = scan_secrets(docs, [SecretRule("word", "abcd")], index).filter(
        "size(secrets) > 0"
    )
    assert rows(matches_df) == [
        (doc_id, [("word", 0, 4)]) for doc_id in range(4, 50, 5)
    ]


def test_detects_known_secret_formats(spark):
    docs = create_docs_df(
        spark, enumerate(f"🙂 {secret} end" for secret in SAMPLE_SECRETS.values())
    )
    expected = [[(kind, 2, 2 + len(secret))] for kind, secret in SAMPLE_SECRETS.items()]
    assert rows(scan_secrets(docs)) == list(enumerate(expected))


def test_secret_report_matches_regex_reference(
    spark, join_strategy, data_dir, tmp_path
):
    rng = random.Random(5)
    texts = ["token: token: abcdefg", ("0123456789ab" * 2 + " é") * 20_000]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(500)]
    docs = with_edge_case_rows(
        [text for _, text, *_ in read_documents(data_dir)] + texts
    )
    assert rows(plans.secret_report(spark, write_corpus(tmp_path, docs))) == sort_rows(
        reference_report(*doc) for doc in docs
    )
