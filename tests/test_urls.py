import re
from itertools import product

from pyspark.sql.functions import col

from tests.support import column, evaluate, create_df
from threadscope.functions import urls
from threadscope.operators.url_lists import drop_blocked_domains, filter_unseen_urls

# URL -> (normalized submission URL, normalized article URL, domain, has extension).
URL_CASES = {
    "https://www.a.com/story/": ("a.com/story", "a.com/story", "a.com", False),
    "http://a.com/x/./story:": ("a.com/x/./story:", "a.com/x/story", "a.com", False),
    "a.com/././story": ("a.com/././story", "a.com/./story", "a.com", False),
    "https://m.a.com/p?x=1#top": (
        "m.a.com/p?x=1#top",
        "m.a.com/p?x=1#top",
        "m.a.com",
        False,
    ),
    "a.com:80/page.html": ("a.com:80/page.html", "a.com:80/page.html", "a.com", True),
    "HTTP://A.com": ("HTTP://A.com", "HTTP://A.com", None, True),
    "/r/x/comments/abc/": ("/r/x/comments/abc", "r/x/comments/abc", None, False),
    "münchen.de/artikel": (
        "münchen.de/artikel",
        "münchen.de/artikel",
        "münchen.de",
        False,
    ),
    "http://https://www.a.com/story/\n": (
        "a.com/story/\n",
        "a.com/story/\n",
        None,
        False,
    ),
    "https://": ("", "", None, False),
    "": (None, None, None, False),
    None: (None, None, None, None),
}


def test_url_normalization_and_parsing(spark):
    url_funcs = (
        urls.normalize_submission_url,
        urls.normalize_article_url,
        urls.url_domain,
        urls.has_extension,
    )
    assert evaluate(
        spark, URL_CASES, *(func(col("value")) for func in url_funcs)
    ) == list(URL_CASES.values())


def test_domain_is_longest_sequence_of_dot_separated_labels(spark):
    texts = [
        "".join(parts)
        for parts in product(
            ["", "http://", "www.", "é_", "-", ".", "b.", "/"], repeat=5
        )
    ]
    matches = [
        re.match(r"(?:https?://)?(?:www\.)?((?:[\w-]+\.)+\w+)", text) for text in texts
    ]
    expected = [
        (match[1], match.string[match.start(1) :]) if match else (None, None)
        for match in matches
    ]
    assert (
        evaluate(
            spark, texts, urls.url_domain(col("value")), urls.minimal_url(col("value"))
        )
        == expected
    )


def test_host_with_many_labels_does_not_cause_stack_overflow(spark):
    host = "a." * 100_000 + "com"
    assert evaluate(spark, [f"{host}/x"], urls.url_domain(col("value"))) == [host]


def test_blocklist_filter_keeps_subdomains_and_urls_without_domain(spark):
    urls_df = create_df(
        spark, [("a.com/1",), ("m.a.com/1",), ("localhost",)], "url string"
    )
    blocklist_df = create_df(
        spark, [("a.com",), ("a.com",), ("",), (None,)], "domain string"
    )
    assert column(drop_blocked_domains(urls_df, blocklist_df), "url") == [
        "localhost",
        "m.a.com/1",
    ]


def test_filter_unseen_urls_joins_on_trimmed_or_raw_url(spark):
    schema = "url string, url_trimmed string"
    urls_df = create_df(spark, [("http://a.com", "a.com")], schema)
    stored_df = create_df(spark, [("https://a.com", "a.com")], schema)
    assert filter_unseen_urls(urls_df, stored_df).isEmpty()
    assert column(filter_unseen_urls(urls_df, stored_df, on="url"), "url") == [
        "http://a.com"
    ]
