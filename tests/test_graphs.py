import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import configured, get_final_plan, create_df, rows
from threadscope.operators.audiences import find_nearest_communities
from threadscope.operators.components import connected_components
from threadscope.operators.influence import page_rank
from threadscope.operators.trees import find_roots, aggregate_subtrees
from threadscope.workspace import observed

RNG = random.Random(3)

# Covers a deep rooted chain, a long cycle, a self-loop and an orphaned chain, plus random replies to all of them.
PARENTS = {
    0: None,
    **{n: n - 1 for n in range(1, 70)},
    **{n: 70 + (n + 1) % 13 for n in range(70, 83)},
    83: 83,
    84: -1,
}
PARENTS |= {n: RNG.randrange(n) for n in range(85, 400)}


def get_ancestors(node: int, parents: dict) -> list[int]:
    ancestors = []
    while (node := parents.get(node)) is not None and node not in ancestors:
        ancestors.append(node)
    return ancestors


def test_find_roots_matches_ancestor_traversal(spark, join_strategy):
    nodes_df = create_df(spark, PARENTS.items(), "id int, parent int").selectExpr(
        "*", "parent is null as is_root"
    )
    expected = [
        (node, 0, len(get_ancestors(node, PARENTS)) + 1)
        for node in PARENTS
        if 0 in (node, *get_ancestors(node, PARENTS))
    ]
    assert rows(find_roots(nodes_df)) == expected


def test_aggregate_subtrees_matches_ancestor_traversal(spark, join_strategy):
    forest = {
        node: parent
        for node, parent in PARENTS.items()
        if node not in get_ancestors(node, PARENTS)
    }
    descendants_by_node: dict[int, list[tuple[int, int]]] = {}
    for node in forest:
        for depth, ancestor in enumerate(get_ancestors(node, forest), 1):
            descendants_by_node.setdefault(ancestor, []).append((depth, node - 100))
    expected = [
        (
            node,
            sum(depth == 1 for depth, _ in descendants),
            len(descendants),
            sum(score for _, score in descendants),
            max(descendants)[0],
        )
        for node, descendants in sorted(descendants_by_node.items())
    ]
    edges_df = (
        create_df(spark, PARENTS.items(), "id int, parent int")
        .filter("parent is not null")
        .selectExpr("*", "id - 100 as score")
    )
    assert rows(aggregate_subtrees(edges_df)) == expected


def test_page_rank_matches_power_iteration(spark, join_strategy, monkeypatch):
    if join_strategy == "shuffled":
        monkeypatch.setattr("threadscope.operators.influence.MAX_BROADCAST_NODES", 0)
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (3, 0, 2), (1, 0, 5)]
    transitions = np.zeros((4, 4))
    for source, target, weight in edges:
        transitions[source, target] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = 0.15 / 4 + 0.85 * transitions / transitions.sum(axis=1, keepdims=True)
    ranks = rows(
        page_rank(
            create_df(spark, edges, "source int, target int, weight bigint"),
            iterations=7,
        )
    )
    assert [weight for _, weight, _ in ranks] == [7, 3, 2, 0]
    assert [rank for *_, rank in ranks] == pytest.approx(
        np.full(4, 0.25) @ np.linalg.matrix_power(transitions, 7), rel=1e-12
    )


@pytest.mark.parametrize("iterations, is_broadcast", [(2, True), (3, False)])
def test_page_rank_broadcast_limit_is_cumulative_across_iterations(
    spark, monkeypatch, iterations, is_broadcast
):
    n_nodes, plans = 1_000, []

    def spy_observed(df, **metrics):
        plans.append(get_final_plan(df))
        return observed(df, **metrics)

    monkeypatch.setattr(
        "threadscope.operators.influence.MAX_BROADCAST_NODES", 2 * n_nodes
    )
    monkeypatch.setattr("threadscope.operators.influence.observed", spy_observed)
    edges = [
        *((0, n, n) for n in range(1, n_nodes)),
        *((n, 0, 1) for n in range(1, n_nodes, 2)),
    ]
    ranks = rows(
        page_rank(
            create_df(spark, edges, "source int, target int, weight bigint"), iterations
        )
    )
    assert ["Broadcast" in plan for plan in plans] == [is_broadcast] * iterations

    transitions = np.zeros((n_nodes, n_nodes))
    for source, target, weight in edges:
        transitions[source, target] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions = 0.15 / n_nodes + 0.85 * transitions / transitions.sum(
        axis=1, keepdims=True
    )
    expected = np.linalg.matrix_power(transitions, iterations).mean(axis=0)
    assert [rank for *_, rank in ranks] == pytest.approx(expected, rel=1e-12)


def test_nearest_communities_with_many_blocks_and_skewed_author(spark):
    audiences = {
        f"s{n}": {"bot", *(f"a{RNG.randrange(60)}" for _ in range(n % 9))}
        for n in range(40)
    } | {"apart": {"z"}}

    def find_nearest_by_jaccard(subreddit: str) -> str | None:
        authors = audiences[subreddit]
        candidates = [
            (
                -len(authors & other_authors) / len(authors | other_authors),
                other_subreddit,
            )
            for other_subreddit, other_authors in audiences.items()
            if other_subreddit != subreddit and authors & other_authors
        ]
        return min(candidates)[1] if candidates else None

    members = [
        (subreddit, author)
        for subreddit, authors in audiences.items()
        for author in authors
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        members = create_df(spark, members, "subreddit string, author string")
        actual = rows(find_nearest_communities(members, block_size=7, max_paired=3))
    assert actual == [
        (subreddit, find_nearest_by_jaccard(subreddit))
        for subreddit in sorted(audiences)
    ]


def test_connected_components_of_path_star_and_self_loop(spark, join_strategy):
    edges = [
        *((n, n + 1) for n in range(40)),
        *((100, n) for n in range(101, 2_000)),
        (50, 50),
        (1, 0),
    ]
    by_component = connected_components(
        create_df(spark, edges, "one bigint, other bigint")
    ).groupBy("component")
    assert rows(by_component.agg(F.min("node"), count("*")).drop("component")) == [
        (0, 41),
        (50, 1),
        (100, 1_900),
    ]
