"""Scalability tests for skew handling, partitioning, query plans and intermediate storage."""

import re
import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import NO_BROADCAST_CONF, column, configured, get_final_plan, rows
from threadscope import workspace
from threadscope.operators.sizing import repartition_if_small
from threadscope.operators.skew import Salt, salted_inner_join, salted_join
from threadscope.plans.catalog import discover_plans
from threadscope.sources.tables import Tables


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, join_strategy, how):
    fact_df = spark.range(6_000).selectExpr(
        "id", "case id % 3 when 0 then 7 when 1 then id end as key"
    )
    dim_df = spark.range(3_000).selectExpr("id as key", "-id as partner")
    joined_df = salted_join(fact_df, dim_df, "key", "id", how)
    assert rows(joined_df) == rows(fact_df.join(dim_df, "key", how), *joined_df.columns)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 7, id) as key")
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = salted_join(skewed_df, spark.range(90_000).toDF("key"), "key", "id")
        partition_sizes = column(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 1.6 * 90_000 / len(
        partition_sizes
    )


def test_only_hot_keys_are_salted_in_proportion_to_frequency(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert Salt.of(spark.range(1_000_000), "id").parts == {}
    skewed_df = spark.range(1_000_000).selectExpr(
        "if(id % 2 = 0, -1, if(id % 8 = 1, -2, id)) as key"
    )
    assert Salt.of(skewed_df, "key").parts == pytest.approx({-1: 32, -2: 8}, abs=1)


def test_salted_inner_join_is_correct_and_balanced_with_skew_on_either_or_both_sides(
    spark,
):
    left_df = spark.range(3_000).selectExpr(
        "id as left_id", "case id % 3 when 0 then 7 when 1 then -1 else id end as key"
    )
    right_df = spark.range(3_000).selectExpr(
        "id as right_id", "if(id % 3 = 0, 8, if(id % 10 = 0, -1, id)) as key"
    )
    with configured(spark, NO_BROADCAST_CONF):
        joined_df = salted_inner_join(left_df, right_df, "key", "left_id", "right_id")
        partition_sizes = column(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
        assert joined_df.exceptAll(left_df.join(right_df, "key")).isEmpty()
    assert sum(partition_sizes) == left_df.join(right_df, "key").count()
    assert max(partition_sizes) < 3 * sum(partition_sizes) / 8


def test_repartition_if_small_splits_small_tables_and_skips_tiny_and_large(spark):
    tiny_df, small_df, large_df = (
        spark.range(n_rows, numPartitions=1) for n_rows in (10, 10**6, 10**9)
    )
    assert (
        repartition_if_small(tiny_df) is tiny_df
        and repartition_if_small(large_df) is large_df
    )
    n_partitions = (
        repartition_if_small(small_df).select(spark_partition_id()).distinct().count()
    )
    assert n_partitions == min(spark.sparkContext.defaultParallelism, 30)


@pytest.mark.parametrize(
    "name", ["tag_combination_counts", "topic_score_trend", "tag_spread"]
)
def test_search_plans_prune_html_column(spark, data_dir, name):
    assert not re.search(
        r"\bhtml\b", get_final_plan(discover_plans()[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "submission_comment_join",
        "coverage_counts",
        "near_miss_url_matches",
        "award_totals",
        "reposted_urls",
    ],
)
def test_plans_run_without_python_udfs_broadcasts_or_cartesian_products(
    spark, data_dir, name
):
    with configured(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Python|InArrow|Broadcast|Cartesian",
            get_final_plan(discover_plans()[name](spark, data_dir)),
        )


def test_each_json_line_is_parsed_once(spark, data_dir):
    assert (
        get_final_plan(discover_plans()["reposted_urls"](spark, data_dir)).count(
            "from_json"
        )
        == 1
    )


def test_materialize_uses_checkpoint_dir_and_release_preserves_source_tables(
    spark, awkward_dir
):
    source_df = Tables(spark, awkward_dir).articles
    materialized_df = workspace.materialize(source_df)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    workspace.release(source_df, materialized_df)
    assert source_df.count() == 6


def test_checkpoint_uses_shared_storage_not_executor_storage(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.glob("*/rdd-*/part-*"))
    checkpointed_df = workspace.checkpoint(spark.range(10, numPartitions=2))
    assert len(set(checkpoint_dir.glob("*/rdd-*/part-*")) - files_before) == 2
    assert column(checkpointed_df, "id") == list(range(10))


def test_scratch_scope_releases_only_its_own_tables_across_threads(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        [scoped_df] = workspace.run_concurrently(
            spark, lambda: workspace.materialize(outer_df)
        )
        files = [Path(urlparse(uri).path) for uri in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_default_output_dir_is_outside_scratch_dir_deleted_on_exit():
    for checkpoint_dir in (
        None,
        f"file:{tempfile.gettempdir()}/threadscope-scratch-1/checkpoints-2/3",
    ):
        context = SimpleNamespace(
            master="local[2]", getCheckpointDir=lambda: checkpoint_dir
        )
        output_dir = workspace.resolve_output_folder(
            SimpleNamespace(sparkContext=context, conf={}), None, "store"
        )
        assert output_dir.startswith(
            f"file:{tempfile.gettempdir()}/threadscope-output/store-"
        )
