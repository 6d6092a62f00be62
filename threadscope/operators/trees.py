"""Traversal and aggregation of arbitrarily deep trees using pointer jumping.

Every node points to an ancestor, and each iteration replaces that pointer with the ancestor's own. This multiplies the
distance covered, so a chain of depth d takes about log(d) iterations, and only nodes that are deep enough stay active
for the next one. No tree is ever collected into one task, and the children of a high-fanout node span many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from threadscope.operators.columns import sum_columns, union_datasets
from threadscope.operators.sizing import fits_broadcast
from threadscope.operators.skew import salted_join
from threadscope.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Jumps per iteration once the pointer table is small enough to broadcast, so that extra jumps need no shuffle.
_BROADCAST_JUMPS = 5


def find_roots(nodes: DataFrame, keep_lost: bool = False) -> DataFrame:
    """Return the ``root`` and ``depth`` (1 for a root) of each node in (``id``, ``parent``, ``is_root``).

    Nodes whose parent chain is broken or leads into a cycle are dropped, or get nulls if ``keep_lost`` is set.
    """
    # ``up`` is the ancestor ``steps`` levels above a node. Once ``done``, ``up`` is its root and ``steps`` its depth.
    pointers = nodes.selectExpr(
        "id",
        "if(is_root, id, parent) as up",
        "1 as steps",
        "is_root or parent is null as done",
    )
    resolved, n_pending, n_previous = [], None, -1
    while n_pending not in (0, n_previous):
        resolved.append(pointers.filter("done"))
        pointers, metrics = materialize_with_metrics(
            _advance_pointers(pointers), waiting=expr("count_if(not done)")
        )
        n_pending, n_previous = metrics["waiting"], n_pending

    # Nodes still pending after an iteration that resolved none are in a cycle or descend from one.
    is_rooted = "done and up is not null"
    roots = union_datasets(*resolved, pointers).selectExpr(
        "id",
        f"if({is_rooted}, up, null) as root",
        f"if({is_rooted}, steps, null) as depth",
    )
    return roots if keep_lost else roots.filter("root is not null")


def aggregate_subtrees(edges: DataFrame) -> DataFrame:
    """Aggregate the descendants of each parent in (``id``, ``parent``, ``score``).

    Returns ``id``, ``n_children``, ``n_descendants``, ``descendant_score`` and ``height``. A node in a cycle is
    treated as having no parent.
    """
    # An active node holds the totals for itself and its descendants fewer than ``stride`` levels below, and ``up`` is
    # exactly ``stride`` levels above. Propagating in multiples of ``stride`` counts each node once per ancestor.
    active = materialize(
        edges.selectExpr(
            "id", "parent as up", "1L as size", "bigint(score) as score", "0 as span"
        )
    )
    partial_totals = []
    stride = 1
    n_active = None
    n_previous = -1
    while n_active not in (0, n_previous):
        n_jumps = _jumps_per_pass(active.select("id", "up"))
        ancestor_totals, next_active = _propagate_to_ancestors(active, stride, n_jumps)
        partial_totals.append(ancestor_totals)
        stride = stride * (n_jumps + 1)
        n_previous = n_active
        active, n_active = materialize_with_count(next_active)

    result = union_datasets(*partial_totals).groupBy("id")
    result = result.agg(
        *sum_columns("n_children", "n_descendants", "descendant_score"),
        F.max("height").alias("height"),
    )
    if not n_active:
        return result
    # Nodes that are still active are in a cycle or descend from one. Re-aggregate them without the cycle edges.
    acyclic_edges = edges.join(active, "id", "left_semi").join(
        _find_cycle_nodes(active, n_active), "id", "left_anti"
    )
    return result.join(active, "id", "left_anti").unionByName(
        aggregate_subtrees(acyclic_edges)
    )


def _jumps_per_pass(pointers: DataFrame) -> int:
    return _BROADCAST_JUMPS if fits_broadcast(pointers) else 1


def _advance_pointers(pointers: DataFrame) -> DataFrame:
    """Advance the pointers of pending nodes, applying the final jump only where it resolves a node.

    Any node still pending afterwards therefore points to a node that was also pending, so the next iteration only
    needs this iteration's output.
    """
    targets = pointers.toDF("target", "target_up", "target_steps", "target_done")
    n_jumps = _jumps_per_pass(targets)
    nodes = pointers.filter("not done")
    for _ in range(n_jumps):
        nodes = _pointer_jump(nodes, targets, "not done")
    if n_jumps == 1:
        # The final jump first scans these nodes for skewed join keys. Materialize to avoid repeating the shuffle.
        nodes = materialize(nodes)
    return _pointer_jump(nodes, targets, "not done and coalesce(target_done, true)")


def _pointer_jump(nodes: DataFrame, targets: DataFrame, condition: str) -> DataFrame:
    # Resolved nodes join on their own id, because joining on the root would skew the join for large threads.
    joined = salted_join(
        nodes.selectExpr("*", "if(done, id, up) as target"),
        targets,
        "target",
        "id",
        "left",
    )
    return joined.selectExpr(
        "id",
        f"if({condition}, target_up, up) as up",
        f"if({condition}, steps + target_steps, steps) as steps",
        "done or coalesce(target_done, true) as done",
    )


def _propagate_to_ancestors(
    active: DataFrame, stride: int, n_jumps: int
) -> tuple[DataFrame, DataFrame]:
    """Propagate each node's totals to its ancestors at the first ``n_jumps`` multiples of ``stride``.

    Returns the partial totals per ancestor, and the nodes that also have an ancestor at the next multiple.
    """
    next_pointers = active.selectExpr("id as up", "up as next_up")
    nodes = active.withColumn("ancestors", array("up"))
    for _ in range(n_jumps - 1):
        nodes = nodes.join(next_pointers, "up", "left").selectExpr(
            "id",
            "next_up as up",
            "size",
            "score",
            "span",
            "array_append(ancestors, next_up) as ancestors",
        )

    contributions = nodes.selectExpr(
        "*", "posexplode(ancestors) as (jump, ancestor)"
    ).filter("ancestor is not null")
    contributions = contributions.selectExpr(
        "ancestor as id", "size", "score", "span", f"(jump + 1) * {stride} as distance"
    )
    ancestor_totals = materialize(
        contributions.groupBy("id").agg(
            expr("count_if(distance = 1) as n_children"),
            expr("sum(size) as n_descendants"),
            expr("sum(score) as descendant_score"),
            expr("max(span + distance) as height"),
        )
    )
    next_active = salted_join(nodes, next_pointers, "up", "id").join(
        ancestor_totals, "id", "left"
    )
    return ancestor_totals, next_active.selectExpr(
        "id",
        "next_up as up",
        "size + coalesce(n_descendants, 0) as size",
        "score + coalesce(descendant_score, 0) as score",
        "greatest(span, height) as span",
    )


def _find_cycle_nodes(pointers: DataFrame, n_nodes: int) -> DataFrame:
    """Repeatedly prune nodes with no incoming pointer and apply pointer doubling until only cycle nodes remain."""
    n_previous = None
    while n_nodes != n_previous:
        targets = pointers.join(
            pointers.selectExpr("up as id").distinct(), "id", "left_semi"
        ).select("id", "up")
        doubled = salted_join(
            targets, pointers.selectExpr("id as up", "up as next_up"), "up", "id"
        )
        n_previous = n_nodes
        pointers, n_nodes = materialize_with_count(
            doubled.selectExpr("id", "next_up as up")
        )
    return pointers
