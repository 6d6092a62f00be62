from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import column, create_df, rows
from threadscope.operators import dedup

SCHEMA = "arrival int, id int, url int"


def reference_insert_if_absent(
    existing: list[tuple], incoming: list[tuple], key_positions: list[int]
) -> list[tuple]:
    table = list(existing)
    for row in sorted(incoming):
        if not any(
            row[i] == stored_row[i] for stored_row in table for i in key_positions
        ):
            table.append(row)
    return table[len(existing) :]


def run_insert_if_absent(spark, existing, incoming, keys):
    return rows(
        dedup.insert_if_absent(
            create_df(spark, existing, SCHEMA),
            create_df(spark, incoming, SCHEMA),
            keys,
            ["arrival"],
        )
    )


rows_strategy = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 9), st.integers(0, 9)), max_size=30
)


@settings(max_examples=4)
@given(existing=rows_strategy.map(lambda records: records[:2]), incoming=rows_strategy)
@example(existing=[], incoming=[(1, 1, 1), (2, 2, 1), (3, 2, 2), (3, 2, 2), (4, 5, 5)])
def test_insert_if_absent_matches_sequential_reference(spark, existing, incoming):
    assert run_insert_if_absent(
        spark, existing, incoming, ["id", "url"]
    ) == reference_insert_if_absent(existing, incoming, [1, 2])


def test_insert_if_absent_deduplicates_on_single_key(spark, join_strategy):
    incoming = [(3, 1, 30), (2, 1, 20), (2, 1, 20), (1, 2, 10), (4, 3, 40)]
    assert run_insert_if_absent(spark, [(0, 2, 0)], incoming, ["id"]) == [
        (2, 1, 20),
        (4, 3, 40),
    ]


def test_insert_if_absent_is_idempotent(spark):
    incoming = [(1, 1, 1), (2, 2, 1), (3, 2, 2)]
    assert (
        run_insert_if_absent(
            spark,
            reference_insert_if_absent([], incoming, [1, 2]),
            incoming,
            ["id", "url"],
        )
        == []
    )


def test_conflict_chain_exceeding_task_limit_is_resolved_in_batches(spark, monkeypatch):
    monkeypatch.setattr(dedup, "SEQUENTIAL_CLAIMS", 70)
    chain_rows = [(n, (n + 1) // 2, n // 2) for n in range(200)]
    skewed_rows = [(n, n, -1) for n in range(200, 300)]
    assert run_insert_if_absent(
        spark, [], chain_rows + skewed_rows, ["id", "url"]
    ) == reference_insert_if_absent([], chain_rows + skewed_rows, [1, 2])


def test_independent_conflict_chains_are_resolved_in_parallel(spark, monkeypatch):
    monkeypatch.setattr(dedup, "SEQUENTIAL_CLAIMS", 70)
    original_in_sequence = dedup._in_sequence
    group_sizes = []

    def spy_in_sequence(candidates_df, keys):
        group_sizes.extend(column(candidates_df.groupBy("_group").count(), "count"))
        return original_in_sequence(candidates_df, keys)

    monkeypatch.setattr(dedup, "_in_sequence", spy_in_sequence)
    chain_rows = [
        (30 * n + chain_id, 100 * chain_id + (n + 1) // 2, 100 * chain_id + n // 2)
        for chain_id in range(30)
        for n in range(9)
    ]
    assert run_insert_if_absent(
        spark, [], chain_rows, ["id", "url"]
    ) == reference_insert_if_absent([], chain_rows, [1, 2])
    assert group_sizes == [7] * 30


def test_skewed_key_keeps_next_full_row_when_first_is_rejected(spark, join_strategy):
    incoming = [
        (0, 0, 5, "other"),
        *((n, n - 1, -1, f"repost {n}") for n in range(1, 2_000)),
    ]
    df = create_df(spark, incoming, f"{SCHEMA}, title string")
    assert rows(
        dedup.insert_if_absent(df.limit(0), df, ["id", "url"], ["arrival"])
    ) == [incoming[0], incoming[2]]


def test_dedup_keep_first_counts_duplicates_and_groups_null_keys(spark):
    df = create_df(spark, [(2, None, 1), (1, None, 2), (3, 7, 3)], SCHEMA)
    assert rows(dedup.dedup_keep_first(df, "id", ["arrival"], count_as="n")) == [
        (1, None, 2, 2),
        (3, 7, 3, 1),
    ]
