import random
import statistics

import pytest
from pyspark.sql.functions import desc, floor, least, lit, sqrt

from tests.support import column, configured, create_df, read_csv, rows
from threadscope.operators import ranking
from threadscope.operators.sampling import sample_rows
from threadscope.sources.csv_files import sink_csv

RNG = random.Random(2)
SCORED_ROWS = [
    (key, RNG.choice([0, 0, RNG.randrange(-50, 10**6)])) for key in range(600)
]
KEYS_BY_SCORE_DESC = [
    key for key, _ in sorted(SCORED_ROWS, key=lambda row: (-row[1], row[0]))
]


@pytest.fixture
def scored(spark):
    """Yield scored rows with AQE partition coalescing disabled, so they span multiple range partitions."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield create_df(spark, SCORED_ROWS, "id int, score int")


@pytest.mark.parametrize("k", [0, 37, 400, 10**7])
def test_top_k_rows_handles_ties_at_cutoff(scored, k):
    assert rows(ranking.top_k_rows(scored, "score", "id", k), "position", "id") == list(
        enumerate(KEYS_BY_SCORE_DESC[:k], 1)
    )


def test_ranked_rows_are_written_in_order_across_part_files(scored, tmp_path):
    sink_csv(ranking.top_k_rows(scored, "score", "id", 500), str(tmp_path / "out"))
    assert [
        int(record["id"]) for record in read_csv(tmp_path / "out")
    ] == KEYS_BY_SCORE_DESC[:500]
    assert len(list((tmp_path / "out").glob("part-*"))) > 1


def test_slice_rows_applies_offset_and_limit(scored):
    order_by = [desc("score"), "id"]
    assert column(ranking.slice_rows(scored, order_by, 150, 100), "id") == sorted(
        KEYS_BY_SCORE_DESC[150:250]
    )
    assert column(ranking.slice_rows(scored, order_by, 590), "id") == sorted(
        KEYS_BY_SCORE_DESC[590:]
    )


def test_pagination_covers_every_row_once(scored):
    assert rows(ranking.paginate(scored, ["id"], 250), "id", "row_offset", "page") == [
        (n, n, n // 250) for n in range(600)
    ]


def test_exact_median_handles_groups_spanning_range_partitions(scored):
    grouped_df = scored.withColumn("group", least(floor(sqrt("id")), lit(6)))
    scores_by_group = {
        group: [score for key, score in SCORED_ROWS if min(int(key**0.5), 6) == group]
        for group in range(7)
    }
    assert rows(ranking.exact_median(grouped_df, "group", "score")) == [
        (group, statistics.median(scores)) for group, scores in scores_by_group.items()
    ]


def test_samples_are_nested_and_independent_of_partitioning(scored):
    small_sample, large_sample = (
        column(sample_rows(scored, "id", percent), "id") for percent in (10, 30)
    )
    assert set(small_sample) < set(large_sample) and 140 < len(large_sample) < 220
    assert column(sample_rows(scored.repartition(5), "id", 10), "id") == small_sample
    assert column(sample_rows(scored, "id", 10, seed=1), "id") != small_sample
