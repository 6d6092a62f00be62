"""Tests for the corpus pipeline. The corpus, including its email address, is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.corpus import (
    generate_text,
    create_docs_df,
    with_edge_case_rows,
    write_corpus,
)
from tests.support import column, get_final_plan, rows
from threadscope.llm import plans

NATIVE_PLANS = [plans.secret_report, plans.benchmark_leaks, plans.shard_assignment]
OTHER_PLANS = [
    plans.license_report,
    plans.personal_data_report,
    plans.token_file_index,
    plans.language_predictions,
    plans.near_duplicate_classes,
    plans.sequence_packing,
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    item = generate_text(30, 1)
    long_text = generate_text(3_000, 2)
    texts = [
        long_text,
        "λόγος",
        None,
        f"{long_text} more",
        f"{generate_text(90, 3)} {item}",
    ]
    texts += [f"{generate_text(9, 4)} x@host.example", generate_text(5, 5)]
    docs = [
        (doc_id, text, None if doc_id == 1 else "xx", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, docs, [item]), str(tmp_path / "out")
    )
    stage_outputs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [column(df, "doc_id") for df in stage_outputs] == [
        [0, 3, 4, 5, 6],
        [0, 4, 5, 6],
        [0, 5, 6],
        [0, 5, 6],
    ]
    assert all(
        df.schema == plans.documents(spark, str(tmp_path)).schema
        for df in stage_outputs
    )
    masked_text = f"{generate_text(9, 4)} [EMAIL]"
    assert rows(stage_outputs[-1]) == [
        docs[0],
        (5, masked_text, "xx", "web", len(masked_text)),
        docs[6],
    ]
    assert rows(packed_df) == rows(plans.build_packing_plan(stage_outputs[-1]))


@pytest.mark.parametrize("label", ["'xx'", "string(null)"])
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_clean_rows(spark, tmp_path, stage, label):
    docs = create_docs_df(
        spark, with_edge_case_rows([generate_text(40, 1), generate_text(40, 2)])
    ).selectExpr("*", f"{label} as lang")
    result_df = stage(spark, docs, write_corpus(tmp_path, [], [generate_text(20, 3)]))
    assert result_df.columns == docs.columns and set(
        rows(docs.where("doc_id < 2"))
    ) <= set(rows(result_df)) <= set(rows(docs))


@pytest.mark.parametrize("plan", [*NATIVE_PLANS, *OTHER_PLANS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, plan):
    assert plan(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("plan", NATIVE_PLANS)
def test_native_plans_avoid_python_udfs_and_cross_joins(
    spark, data_dir, monkeypatch, plan
):
    original_write = DataFrameWriter.parquet
    physical_plans = []

    def capture_plan_and_write(writer, *args):
        physical_plans.append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    physical_plans.append(get_final_plan(plan(spark, data_dir)))
    assert len(physical_plans) > 1 and not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(physical_plans)
    )
