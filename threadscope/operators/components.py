"""Connected components by randomised contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from threadscope.operators.skew import salted_join
from threadscope.workspace import materialize, materialize_with_count, release

_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column edge list. A component's id is one of its nodes.

    Each iteration labels every node with the lowest-hash node among itself and its neighbours, then merges nodes that
    share a label. This shrinks the graph by a constant factor, so even a long path needs only a logarithmic number of
    iterations. Adjacency lists are never collected, and joins are salted to handle high-degree nodes.
    """
    edges, n_edges = materialize_with_count(edges.toDF("node", "other"))
    label_maps = []
    while n_edges:
        # Coalesce as the graph shrinks, or later iterations would write one tiny file per shuffle partition.
        n_partitions = max(
            n_edges // _EDGES_PER_TASK,
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        label_maps.append(
            materialize(
                _min_neighbour_labels(edges, seed=len(label_maps)).coalesce(
                    n_partitions
                )
            )
        )
        contracted, n_edges = materialize_with_count(
            _relabel_edges(edges, label_maps[-1]).coalesce(n_partitions)
        )
        release(edges)
        edges = contracted

    labels = label_maps.pop() if label_maps else edges
    for label_map in reversed(label_maps):
        joined = salted_join(
            label_map, labels.toDF("name", "component"), "name", "node", "left"
        )
        resolved = materialize(
            joined.select("node", coalesce("component", "name").alias("component"))
        )
        release(label_map, labels)
        labels = resolved
    return labels.toDF("node", "component")


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, node, node, node, other, other, node, other, other) as (node, name)"
    )
    return neighbours.groupBy("node").agg(
        min_by("name", xxhash64(lit(seed), "name")).alias("name")
    )


def _relabel_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    swapped = salted_join(edges, label_map, "node", "other").selectExpr(
        "other as node", "name as other", "node as was"
    )
    relabelled = salted_join(swapped, label_map, "node", "was").filter("name != other")
    return relabelled.selectExpr(
        "least(name, other) as node", "greatest(name, other) as other"
    ).distinct()
