import zlib
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    read_documents,
    sort_rows,
    generate_text,
    create_docs_df,
    with_edge_case_rows,
)
from tests.support import column, rows
from threadscope.llm import plans
from threadscope.llm.sharding import assign_shards, write_shards


def test_partitions_grid_along_widest_dimension(spark):
    grid_df = spark.range(256).selectExpr(
        "id as doc_id",
        "lpad(id, 4, '0') as text",
        "id % 16 as x",
        "id div 16 * 1000 as y",
    )
    shards_df = assign_shards(grid_df, ["x", "y"], target_bytes=16 * 20)
    assert (
        shards_df.selectExpr("shard", "doc_id % 16 div 4", "doc_id div 64")
        .distinct()
        .count()
        == 16
    )
    assert rows(shards_df, "shard", "slot") == [
        (shard, slot) for shard in range(16) for slot in range(16)
    ]


def test_splits_evenly_with_skewed_source_and_duplicate_texts(spark, join_strategy):
    docs = spark.range(7_000).selectExpr(
        "id as doc_id",
        "lpad(if(id % 3 = 0, 0, id), 5, '0') as text",
        "if(id % 2 = 0, 'hot', string(id % 5)) as source",
    )
    assert (
        column(
            assign_shards(docs, ["source"], n_shards=7).groupBy("shard").count(),
            "count",
        )
        == [1_000] * 7
    )


def test_assigns_and_writes_edge_case_rows_and_coordinates(spark, tmp_path):
    docs = with_edge_case_rows([generate_text(20, seed) for seed in range(20)])
    weight_expr = "case doc_id when 1 then double('nan') when 2 then double('inf') else doc_id end as weight"
    input_df = create_docs_df(spark, docs).selectExpr(
        "*", weight_expr, "string(null) as lang"
    )
    shards_df = assign_shards(input_df, ["weight", "lang", "size"], n_shards=3)
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert rows(shards_df.drop("shard", "slot")) == sort_rows(
        (doc_id, len(raw) + 16, zlib.crc32(raw)) for doc_id, raw in encoded_docs
    )
    write_shards(input_df, shards_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == sort_rows(docs)
    assert rows(written_df, "doc_id", "shard") == rows(shards_df, "doc_id", "shard")


def test_requires_either_shard_count_or_target_bytes(spark):
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_docs_df(spark, []), ["size"])


def test_shards_are_balanced_with_contiguous_slots_and_colocated_duplicates(
    spark, large_data_dir
):
    texts = {doc_id: text for doc_id, text, *_ in read_documents(large_data_dir)}
    sizes_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in plans.shard_assignment(spark, large_data_dir).orderBy("slot").collect():
        assert (row.slot, row.law, row.grown_shard) == (
            len(sizes_by_shard[row.shard]),
            "bytes",
            None,
        )
        sizes_by_shard[row.shard].append(row.size)
        shards_by_text[texts.pop(row.doc_id)].add(row.shard)
    totals = [sum(sizes_by_shard[shard]) for shard in range(40)]
    assert totals == pytest.approx([sum(totals) / 40] * 40, rel=0.15)
    assert not texts and {len(shards) for shards in shards_by_text.values()} == {1}
