import random

import pytest

from tests.support import JUNE_2021, make_comment, create_df, make_post, rows
from threadscope import schemas
from threadscope.operators import activity


def reference_bursts(timestamps: list[int], gap: int) -> list[tuple[int, int, int]]:
    bursts: list[list[int]] = []
    for timestamp in sorted(timestamps):
        if not bursts or timestamp - bursts[-1][-1] > gap:
            bursts.append([])
        bursts[-1].append(timestamp)
    return [(burst[0], burst[-1], len(burst)) for burst in bursts]


@pytest.mark.parametrize("slots_per_stretch", [1, 4, 512])
def test_bursts_match_reference_regardless_of_time_partitioning(
    spark, monkeypatch, slots_per_stretch
):
    monkeypatch.setattr(activity, "_SLOTS_PER_STRETCH", slots_per_stretch)
    timestamps = [
        *random.Random(6).choices(range(-2_000, 2_000), k=900),
        *range(3_000, 9_000, 5),
    ]
    comments = [
        make_comment(str(n), "p", created_utc=timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    singletons_df = activity.to_singleton_bursts(
        create_df(spark, comments, schemas.COMMENT)
    )
    bursts_df = activity.merge_bursts(activity.merge_slots(singletons_df, gap=5), gap=5)
    assert rows(bursts_df, "start_utc", "end_utc", "n_comments") == reference_bursts(
        timestamps, gap=5
    )


def test_moving_average_window_uses_rows_not_calendar_days(spark):
    posts = [
        make_post(str(n), score=n, created_utc=JUNE_2021 + n * n * 86_400)
        for n in range(1, 9)
    ]
    trend_df = activity.score_moving_average(
        create_df(spark, posts, schemas.SUBMISSION)
    )
    assert [mean for _, mean in rows(trend_df, "day", "avg_7")] == [None] * 6 + [
        4.0,
        5.0,
    ]
