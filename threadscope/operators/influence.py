"""Weighted PageRank.

Links are partitioned once and cached for all iterations; only ranks and partial sums are shuffled or broadcast.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, monotonically_increasing_id

from threadscope.operators.sizing import shuffle_partitions
from threadscope.operators.skew import Salt, salted_join
from threadscope.workspace import (
    checkpoint,
    materialize,
    materialize_with_count,
    observed,
    release,
)

# Ranks (two numbers per node) are broadcast for up to this many nodes and shuffled beyond that. Every broadcast
# passes through the driver, so the limit applies to the node count multiplied by the number of iterations.
MAX_BROADCAST_NODES = 1_000_000

_MIN_LINKS_PER_TASK = 20_000


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``rank`` and incoming weight (``weight_in``) per ``node`` from (``source``, ``target``, ``weight``) edges.

    Dangling nodes (no outgoing edges) distribute their rank uniformly to all nodes. Ranks sum to 1, so the uniform base
    rank is derived from the mass not propagated along edges, using a metric observed as each iteration is checkpointed.
    """
    edges, n_edges = materialize_with_count(edges)
    nodes, n_nodes = materialize_with_count(_assign_node_ids(edges))
    ranks = nodes.select("number", lit(1 / max(n_nodes, 1)).alias("rank"))
    if n_nodes:
        materialized_links = materialize(_build_transition_links(edges, nodes))
        links, join_ranks = _partition_and_cache_links(
            materialized_links, n_edges, n_nodes * iterations
        )
        for _ in range(iterations):
            contributions = (
                join_ranks(ranks)
                .groupBy("target")
                .agg(expr("sum(rank * share) as amount"))
            )
            contributions, observation = observed(contributions, moved=F.sum("amount"))
            checkpointed = checkpoint(contributions)
            base_rank = (1 - damping * observation.get["moved"]) / n_nodes
            ranks = checkpointed.select(
                "target", base_rank + damping * col("amount")
            ).toDF("number", "rank")
        links.unpersist()
        release(edges, materialized_links)
    return nodes.join(ranks, "number").select("node", "weight_in", "rank")


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    """Sum each node's edge weights and assign it a numeric id, which is much faster to join and group on than a name.

    The ids are stable only once the result is materialized.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) as (node, weight_out, weight_in)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight_out").alias("weight_out"), F.sum("weight_in").alias("weight_in")
    )
    return nodes.withColumn("number", monotonically_increasing_id())


def _build_transition_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from node ``number`` to node ``target``.

    Each node also gets a zero-weight self-loop, so nodes without incoming edges stay in the ranks table.
    """
    links = salted_join(
        edges,
        nodes.selectExpr("node as source", "number", "weight_out"),
        "source",
        "target",
    )
    links = salted_join(
        links,
        nodes.selectExpr("node as target", "number as target_number"),
        "target",
        "source",
    )
    links = links.selectExpr(
        "number", "target_number as target", "weight / weight_out as share"
    )
    return links.union(nodes.selectExpr("number", "number", "0d"))


def _partition_and_cache_links(
    links: DataFrame, n_links: int, n_ranks: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Partition and cache the links for iteration. Return the cached links and a function that joins ranks to them.

    ``n_ranks`` is the total number of rank rows joined across all iterations.
    """
    n_partitions = min(n_links // _MIN_LINKS_PER_TASK + 1, shuffle_partitions(links))
    if n_ranks <= MAX_BROADCAST_NODES:
        # Partitioning by target keeps each sum within one task. Skew is bounded, as in-degree is at most the node count.
        join_keys, prepare_ranks = ["number"], broadcast
        partitioned = links.repartition(n_partitions, "target")
    else:
        salt = Salt.of(links, "number")
        # Hint a sort-merge join, or Spark would rebroadcast a side it estimates to be small in every iteration.
        join_keys, prepare_ranks = ["number", salt.name], lambda ranks: salt.copy(
            ranks
        ).hint("merge")
        partitioned = (
            salt.spread(links, "target")
            .repartition(n_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
        )
    # Spark only knows a cached DataFrame's partitioning once the cache is populated.
    partitioned.persist().count()
    return partitioned, lambda ranks: partitioned.join(prepare_ranks(ranks), join_keys)
