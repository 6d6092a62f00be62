import random

import pytest
from pyspark.sql.functions import col

from tests.support import (
    make_article,
    column,
    evaluate,
    get_final_plan,
    create_df,
    rows,
)
from threadscope.functions.text import (
    ENGLISH_STOP_WORDS,
    STOP_WORD_PLACEHOLDER,
    analyze,
    extract_lexemes,
    format_lexeme_positions,
    word_count,
)
from threadscope.operators import search
from threadscope.schemas import ARTICLE
from threadscope.workspace import materialize

TEXTS = {
    1: "Microchips and LAB-leaks",
    2: "leak lab; lab the leak",
    3: "The state in\nplay, 5G",
    4: "state play: a laboratory leakage",
    5: "",
    6: "he will go",
    7: "last wills of İstanbul",
}


@pytest.fixture(scope="module", params=["plain", "indexed"])
def articles(request, spark):
    df = create_df(
        spark, [make_article(key, text=text) for key, text in TEXTS.items()], ARTICLE
    )
    return materialize(search.index_text(df)) if request.param == "indexed" else df


def test_lexemes_preserve_positions(spark):
    lexemes = extract_lexemes(col("value"))
    actual = evaluate(
        spark,
        ["The Labs leaked", "--", None, "don't_stop"],
        lexemes,
        format_lexeme_positions(lexemes),
        word_count(lexemes),
    )
    assert actual == [
        (" _ lab leak ", "2:lab 3:leak", 3),
        (" ", "", 0),
        (" ", "", 0),
        (" _ _ stop ", "3:stop", 3),
    ]


@pytest.mark.parametrize(
    ("terms", "expected"),
    [
        (["microchip", "5g"], [1, 3]),
        (["the"], []),
        ([], []),
        (["wills"], [7]),
        (["İSTANBUL"], [7]),
        (["') | .* --"], []),
    ],
)
def test_search_any_term(articles, terms, expected):
    assert column(search.search_any(articles, "article_text", terms), "id") == expected


@pytest.mark.parametrize(
    ("query", "expected"),
    [("leaking the labs lab", [1, 2]), ("lab play", []), ("the of", [])],
)
def test_search_all_words(articles, query, expected):
    assert column(search.search_all(articles, "article_text", query), "id") == expected


@pytest.mark.parametrize(
    ("phrase", "expected"),
    [("the lab leak", [1]), ("state of play", [3]), ("lab of leak", [2])],
)
def test_search_phrase(articles, phrase, expected):
    assert (
        column(search.search_phrase(articles, "article_text", phrase), "id") == expected
    )


def test_tagging_preserves_phrase_order_and_untagged_rows(articles):
    tagged_df = search.tag_phrases(articles, ["lab leak", "5g", "Microchip", "5g"])
    assert rows(tagged_df, "id", "tags")[:4] == [
        (1, "lab leak,Microchip"),
        (2, None),
        (3, "5g"),
        (4, None),
    ]
    assert column(search.filter_by_tags(tagged_df, ["lab", "Microchip"]), "id") == [1]
    assert set(column(search.tag_phrases(articles, []), "tags")) == {None}


def test_rejects_tag_containing_separator(articles):
    with pytest.raises(ValueError, match="cannot contain"):
        search.tag_phrases(articles, ["lab, leak"])


def test_all_phrase_matchers_agree_with_brute_force_search(spark):
    rng = random.Random(1)
    vocabulary = "lab Labs laboratory leak leaking happy happiness the of will wills dying die été ÉTÉ 5 55".split()

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", ", ", "-", "\n", "🙂"])
            for _ in range(n_words)
        )

    def contains_phrase(text: str, phrase: str) -> bool:
        text_tokens = analyze(text, ENGLISH_STOP_WORDS)
        phrase_tokens = [
            (offset, token)
            for offset, token in enumerate(analyze(phrase, ENGLISH_STOP_WORDS))
            if token != STOP_WORD_PLACEHOLDER
        ]
        token_positions = set(enumerate(text_tokens))
        return bool(phrase_tokens) and any(
            all(
                (start + offset, token) in token_positions
                for offset, token in phrase_tokens
            )
            for start in range(-4, len(text_tokens))
        )

    texts = [generate_text(rng.randrange(30)) for _ in range(150)]
    phrases = [generate_text(rng.randrange(1, 5)) for _ in range(40)]
    expected = sorted(
        {
            (phrase, key)
            for phrase in phrases
            for key, text in enumerate(texts)
            if contains_phrase(text, phrase)
        }
    )
    df = create_df(spark, enumerate(texts), "id bigint, article_text string")
    assert rows(search.phrase_hits(df, phrases), "phrase", "id") == expected
    assert (
        rows(
            search.phrase_hits(search.index_text(df, ["article_text"]), phrases),
            "phrase",
            "id",
        )
        == expected
    )
    assert (
        rows(
            search.match_phrase_table(
                df, ["id"], create_df(spark, zip(phrases), "phrase string")
            )
        )
        == expected
    )


def test_finds_phrase_at_end_of_very_long_text(spark):
    df = create_df(
        spark, [(1, "label " * 200_000 + "lab leak")], "id bigint, article_text string"
    )
    assert column(search.search_phrase(df, "article_text", "lab leak"), "id") == [1]


def test_text_analysis_runs_once_and_is_skipped_when_indexed(articles):
    plan = get_final_plan(
        search.search_any(articles, "article_text", ["lab", "5g"]).select("id")
    )
    is_indexed = "text_lexemes" in articles.columns
    assert plan.count("ArrowEvalPython") == (0 if is_indexed else 1)
    assert not (is_indexed and "article_text" in plan)
