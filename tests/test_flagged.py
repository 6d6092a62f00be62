"""Tests for flagged-domain analysis. All domains, communities and labels are synthetic."""

from tests.support import create_df, rows
from threadscope.operators import flagged

LINK_SCHEMA = "subreddit string, domain string, score int"


def create_domains_df(spark, *domains):
    return create_df(spark, zip(domains), "domain string")


def test_no_candidates_when_ratio_equals_threshold_or_total_is_zero(spark):
    scores = [
        ("edge", "bad", 3),
        ("edge", "a", 7),
        ("clean", "b", 5),
        ("even", "bad", 5),
        ("even", None, -5),
    ]
    links_df = create_df(spark, scores, LINK_SCHEMA)
    ratios_df = flagged.flagged_ratio(links_df, create_domains_df(spark, "bad", "bad"))
    assert rows(ratios_df) == [
        ("clean", 0, 5, 0.0),
        ("edge", 3, 10, 0.3),
        ("even", 5, 0, None),
    ]
    assert flagged.find_candidate_domains(links_df, ratios_df).isEmpty()


def test_flags_propagate_until_ratio_falls_below_threshold(spark):
    links = [
        ("s1", "bad"),
        ("s1", "d1"),
        ("s2", "d1"),
        ("s2", "d2"),
        ("s3", "d2"),
        *[("s3", "far")] * 3,
    ]
    flagged_df = flagged.propagate_flags(
        create_df(spark, links, "subreddit string, domain string"),
        create_domains_df(spark, "bad", "unused"),
    )
    assert rows(flagged_df, "name", "marked_round") == [
        ("bad", 0),
        ("d1", 1),
        ("d2", 2),
        ("s1", 1),
        ("s2", 2),
    ]


def test_finds_conflicts_between_labels_and_flagged_domains(spark):
    labels = [
        ("agreed", "yes"),
        ("a", "yes"),
        ("a", "no"),
        ("b", "no"),
        ("c", "yes"),
        ("d", "unknown"),
        (None, "yes"),
    ]
    labels_df = create_df(spark, labels, "domain string, misinfo string")
    links_df = create_df(
        spark, [("s", "a", 2), ("s", "a", 3), ("s", "agreed", 1)], LINK_SCHEMA
    )
    assert rows(
        flagged.find_label_conflicts(
            labels_df, create_domains_df(spark, "agreed", "b", "d", ""), links_df
        )
    ) == [
        ("a", "disputed", 2, 5),
        ("b", "cleared", 0, 0),
        ("c", "unlisted", 0, 0),
        ("d", "unreviewed", 0, 0),
    ]
