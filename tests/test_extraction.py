"""Tests for article extraction and summarization. The inline pages, including the malformed ones, are synthetic."""

import html
import re
from datetime import UTC, datetime

import pytest

from tests.support import create_df, rows
from threadscope.functions.pages import parse_page
from threadscope.operators.extraction import summarize_articles
from threadscope.plans import scraping
from threadscope.sources.tables import Tables

TEXT_CASES = {
    "<P class='a>b'>one<BR/>two <b>three</b></P>between<p> </p><p>four": "one two three\n\nfour",
    "<div><p>one<span>two</div>outside<p>three<p>four": "onetwo\n\nthree\n\nfour",
    "<p>a<div><p>b</div>outside": "a\n\nb",
    "<div><p>a<div>b</div>c</i>d</div>outside": "abcd",
    '<script>var t = "</p><p>no";</script><style>p{}</style><!-- <p>no</p> --><p>a<!-- no -->b</p>': "ab",
    "<nav><nav></nav><p>no</p></nav><p>a<footer>no<p>no</footer>b</p>": "ab",
    "<p>&amp;lt; &#x27;é&nbsp;\t\n x\0 1 < 2</p><pre>no</pre>": "&lt; 'é\xa0 x� 1 < 2",
    "<p>cut <a href='x": "cut",
    "<p>a<script>never closed<p>no": "a",
    "%DOC \0 stream": "",
    "": "",
}

DATE_CASES = {
    "2021-03-04": datetime(2021, 3, 4),
    "2021-03-04T05:06:07.5Z": datetime(2021, 3, 4, 5, 6, 7, 500_000),
    "2021-03-04T01:00:00+02:00": datetime(2021, 3, 3, 23),
    "2021-03-04T05:06": datetime(2021, 3, 4, 5, 6),
    "0001-01-01T00:00:00+05:00": None,
    "2021-02-30": None,
    "2021-03-04x05:06": None,
    "yesterday": None,
}


@pytest.mark.parametrize(
    ("page", "text"), TEXT_CASES.items(), ids=range(len(TEXT_CASES))
)
def test_parse_page_extracts_paragraph_text(page, text):
    assert parse_page(page) == ("", text, None)


def test_parse_page_uses_first_title():
    assert (
        parse_page(
            "<!--<title>no</title>--><TITLE> A &amp;\n<i>B</i> </TITLE><title>no</title>"
        )[0]
        == "A & B"
    )


@pytest.mark.parametrize(("content", "moment"), DATE_CASES.items())
def test_parse_page_uses_first_publish_date(content, moment):
    page = "".join(
        f"<META content='{value}' property=article:published_time />"
        for value in (content, "1999-01-01")
    )
    assert (
        parse_page(f'<meta name="article:published_time" content="2000-01-01">{page}')[
            2
        ]
        == moment
    )


def test_parse_page_handles_many_unclosed_elements_in_linear_time():
    assert parse_page("<div>" * 100_000 + "</i>" * 100_000 + "<p>end")[1] == "end"


def test_extracted_articles_match_regex_reference(spark, data_dir):
    """Paragraph nesting in the crawled pages is simple enough for regexes to find where each paragraph ends."""

    def strip_html(markup: str) -> str:
        text = html.unescape(
            re.sub("<[^>]*>", "", markup.replace("<br>", " "))
        ).replace("\0", "�")
        return re.sub("[ \t\r\n\f]+", " ", text).strip(" ")

    def parse_with_regex(page: str) -> tuple:
        page = re.sub(r"(?is)<!--.*?-->|<(script|style|nav|footer)>.*?</\1>", "", page)
        paragraphs = map(
            strip_html,
            re.findall(
                r"(?is)<p(?: [^>]*)?>(.*?)(?=</?p[ >]|</article>|</body>|\Z)", page
            ),
        )
        date_match = re.search(r'<meta [^>]*content="(\d[^"]*)"', page)
        try:
            published_at = datetime.fromisoformat(date_match[1] if date_match else "")
            published_at = (
                published_at.astimezone(UTC).replace(tzinfo=None)
                if published_at.tzinfo
                else published_at
            )
        except ValueError:
            published_at = None
        title = strip_html("".join(re.findall("(?s)<title>(.*?)</title>", page)))
        return title, "\n\n".join(filter(None, paragraphs)), published_at

    pages = rows(
        Tables(spark, data_dir).read("fetched_pages").filter("html is not null"),
        "fetch_id",
        "html",
    )
    assert rows(scraping.extract_articles(spark, data_dir)) == [
        (fetch_id, *parse_with_regex(page)) for fetch_id, page in pages
    ]


def split_sentences(text: str) -> list[str]:
    return list(
        filter(
            None,
            (sentence.strip(" ") for sentence in re.split(r"\n|(?<=[.?!]) ", text)),
        )
    )


def test_summaries_contain_article_sentences_in_original_order(spark, data_dir):
    texts_by_id = dict(rows(Tables(spark, data_dir).articles, "id", "article_text"))
    summaries = rows(scraping.summarize_articles(spark, data_dir))
    assert [article_id for article_id, *_ in summaries] == list(texts_by_id)
    for article_id, n_sentences, n_selected, summary in summaries:
        sentences, selected = split_sentences(texts_by_id[article_id]), (
            summary.split("\n") if summary else []
        )
        assert (n_sentences, n_selected, len(selected)) == (
            len(sentences),
            min(5, len(sentences)),
            n_selected,
        )
        remaining = iter(sentences)
        assert all(sentence in remaining for sentence in selected)


def test_summary_splits_sentences_and_favors_title_overlap(spark):
    irregular_text = " One.Two?  Three! \n \n\tFour\r\n. "
    text_with_filler = (
        "Dull one. Flat two. Grey three. The comet struck the harbour. Bland five."
    )
    articles_df = create_df(
        spark,
        [("", irregular_text), ("Comet in harbour", text_with_filler), ("", "")],
        "article_title string, article_text string",
    )
    assert rows(summarize_articles(articles_df, n=9), "summary")[2] == (
        "\n".join(split_sentences(irregular_text)),
    )
    assert rows(summarize_articles(articles_df, n=1), "summary")[2] == (
        "The comet struck the harbour.",
    )


def test_trailing_slash_in_unquoted_attribute_does_not_self_close_tag():
    assert parse_page("<nav data-u=/a/><p>menu</p></nav><p>text")[1] == "text"
    assert parse_page('<nav data-u="/a/"/><nav hidden/><nav a=b /><p>text')[1] == "text"
