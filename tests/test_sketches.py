from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, count_if, lit

from tests.support import JUNE_2021, column, rows, run_sql
from threadscope.operators import sketches
from threadscope.plans import estimates
from threadscope.sources.tables import Tables


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return two months of comments with author cardinality far above the sketch size.

    Subreddit a has authors 0 to 199,999, and b has authors 100,000 to 299,999.
    """
    numbers_df = spark.range(800_000).selectExpr(
        "id % 200000 as n", "id div 200000 as part"
    )
    return numbers_df.selectExpr(
        "if(part < 2, 'a', 'b') as subreddit",
        "string(n + if(part < 2, 0, 100000)) as author",
        f"{JUNE_2021} + part % 2 * 86400 * 31 as created_utc",
    )


def test_approx_distinct_commenters_is_accurate_for_small_groups(spark, folder):
    statement = """
        SELECT subreddit, period, count(*), count(DISTINCT author)
        FROM (
            SELECT *, unnest(['all', strftime(make_timestamp(created_utc * 1000000), '%Y-%m')]) AS period
            FROM thread_comments
        )
        WHERE author <> '[deleted]' GROUP BY ALL ORDER BY ALL
    """
    actual, (_, expected) = rows(
        estimates.approx_distinct_commenters(spark, folder)
    ), run_sql(statement, folder)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03
    )


def test_author_active_in_multiple_months_is_counted_once(crowd):
    assert column(
        sketches.estimate_distinct_commenters(crowd), "approx_authors"
    ) == pytest.approx([200_000] * 6, rel=0.04)


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, folder):
    scores = dict(
        run_sql(
            "SELECT subreddit, list(score ORDER BY score) FROM thread_comments GROUP BY 1",
            folder,
        )[1]
    )
    actual = rows(estimates.approx_score_quantiles(spark, folder))
    assert {subreddit: n for subreddit, n, *_ in actual} == {
        subreddit: len(values) for subreddit, values in scores.items()
    }
    for subreddit, n, *quantiles in actual:
        for probability, score in zip((0.5, 0.9, 0.99), quantiles):
            assert score in scores[subreddit]
            assert (
                bisect_left(scores[subreddit], score) <= (probability + 0.005) * n + 1
            )
            assert (
                bisect_right(scores[subreddit], score) >= (probability - 0.005) * n - 1
            )


def test_audience_overlap_approximates_jaccard_for_all_watched_subreddit_pairs(
    spark, folder
):
    statement = """
        SELECT subreddit, list(author) FROM thread_comments
        WHERE author <> '[deleted]'
          AND subreddit IN (SELECT entry FROM lookup_lists WHERE list_name = 'watched_subreddits')
        GROUP BY 1 ORDER BY 1
    """
    pairs = combinations(
        (
            (subreddit, set(authors))
            for subreddit, authors in run_sql(statement, folder)[1]
        ),
        2,
    )
    expected = [
        (a, b, pytest.approx(len(x & y) / len(x | y), abs=0.02))
        for (a, x), (b, y) in pairs
    ]
    assert rows(estimates.approx_audience_overlap(spark, folder)) == expected


def test_audience_overlap_is_accurate_at_high_cardinality(crowd):
    assert rows(
        sketches.estimate_audience_overlap(crowd, crowd.select("subreddit").distinct())
    ) == [("a", "b", pytest.approx(1 / 3, abs=0.015))]


def test_saved_url_summary_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    urls_df = spark.range(100_000).select(
        "id", concat(lit("a.example/"), "id").alias("url_trimmed")
    )
    sketches.UrlSummary.build(urls_df.filter("id < 50000"), str(tmp_path / "seen"))
    membership_df = sketches.UrlSummary.open(spark, str(tmp_path / "seen")).ask(urls_df)
    false_positives, true_positives = rows(
        membership_df.groupBy(col("id") < 50_000).agg(count_if("maybe_seen"))
    )
    assert true_positives == (True, 50_000) and false_positives[1] < 250
    assert (
        sum(path.stat().st_size for path in (tmp_path / "seen").iterdir()) < 3 * 50_000
    )


def test_approx_seen_urls_marks_stored_urls_as_seen(spark, folder):
    stored_urls = set(column(Tables(spark, folder).articles, "url_trimmed"))
    maybe_seen = dict(rows(estimates.approx_seen_urls(spark, folder)))
    assert (
        stored_urls & set(maybe_seen)
        and all(maybe_seen[url] for url in stored_urls & set(maybe_seen))
        and "" not in maybe_seen
    )
    assert sum(maybe_seen[url] for url in set(maybe_seen) - stored_urls) <= 3
