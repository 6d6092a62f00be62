"""Unique keys: the first row to claim a key keeps it.

A *claim* is a row cut down to its order and key columns, in that sequence.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from threadscope.operators.columns import union_datasets
from threadscope.operators.components import connected_components
from threadscope.operators.skew import salted_join
from threadscope.workspace import materialize, materialize_with_count, release

# The most contested claims that one task settles one after the other.
SEQUENTIAL_CLAIMS = 200_000

# How a key value clashes: it repeats among the incoming rows or, worse, it is stored already.
_CONTESTED, _TAKEN = 1, 2


def dedup_keep_first(
    df: DataFrame, key: str, order: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """The earliest row of each key, optionally with the number of rows that had the key.

    As an aggregate this keeps one row per key in every task before the shuffle, however many copies there are.
    """
    first = min_by(struct(*df.drop(key).columns), struct(*order)).alias("_first")
    grouped = (
        df.groupBy(key).agg(first, count("*").alias("_count")).select("*", "_first.*")
    )
    counted = [col("_count").alias(count_as)] if count_as else []
    return grouped.select(*df.columns, *counted)


def find_duplicate_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The combinations of the columns that several rows have, with their ``count``."""
    return rows.groupBy(*columns).count().filter("count > 1")


def dedup_if_needed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row for each combination of the columns. Whole rows are shuffled only if some combination does repeat."""
    return (
        rows
        if find_duplicate_keys(rows, columns).isEmpty()
        else rows.dropDuplicates(list(columns))
    )


def candidate_columns(keys: Sequence[str], order: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*order, *keys]))


def insert_if_absent(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The incoming rows that are added when each is inserted in turn unless one of its keys is taken.

    Every key is unique on its own, and a row that is turned away blocks nothing: of ``(a, u1) (b, u1) (b, u2)`` the
    first and the third are added. Keys and order must not be null.

    Clashes are found on the key columns alone. They are usually few, and then the other rows are never shuffled.
    """
    clashes, n_clashes = materialize_with_count(
        union_datasets(
            *(_find_conflicting_keys(existing, incoming, key) for key in keys)
        )
    )
    if not n_clashes:
        return incoming
    marked = incoming
    marks = {key: f"_{key}_clash" for key in keys}
    for key, mark in marks.items():
        marked = salted_join(
            marked, clashes.select(key, col("_clash").alias(mark)), key, order, "left"
        )
    worst_clash = array_max(array(*marks.values()))
    free = marked.filter(worst_clash.isNull()).select(incoming.columns)

    # Of the rows that contest exactly the same values only the earliest can win, which disposes of any crowd of copies.
    columns = candidate_columns(keys, order)
    stakes = struct(
        *(when(col(mark).isNotNull(), col(key)) for key, mark in marks.items())
    )
    contested = marked.filter(worst_clash == _CONTESTED).select(
        *incoming.columns, stakes.alias("_stakes")
    )
    rivals = dedup_keep_first(contested, "_stakes", columns).drop("_stakes")
    if len(keys) == 1:
        return free.unionByName(rivals)

    rivals, n_rivals = materialize_with_count(rivals)
    winners = _resolve_conflicts(rivals.select(columns), n_rivals, keys)
    return free.unionByName(
        winners
        if rivals.columns == columns
        else rivals.join(winners, columns, "left_semi")
    )


def select_insertable_candidates(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The claims of the rows that :func:`insert_if_absent` adds."""
    claims = incoming.select(candidate_columns(keys, order))
    if len(keys) == 1:
        return _drop_conflicting(
            dedup_keep_first(claims, keys[0], order), existing, keys
        )
    return insert_if_absent(existing, claims, keys, order)


def _find_conflicting_keys(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """The incoming values of a key that repeat or are stored already.

    The join is an inner one, so that a small batch is sent to the stored keys instead of all of them being shuffled.
    """
    values = incoming.filter(col(key).isNotNull()).groupBy(key).count()
    repeated = values.filter("count > 1").select(key, lit(_CONTESTED).alias("_clash"))
    # Every count is positive. Testing it makes both branches read the same shuffle.
    taken = (
        existing.select(key)
        .join(values.filter("count > 0"), key)
        .select(key, lit(_TAKEN))
    )
    return repeated.union(taken).groupBy(key).agg(F.max("_clash").alias("_clash"))


def _resolve_conflicts(
    claims: DataFrame, n_claims: int, keys: Sequence[str]
) -> DataFrame:
    """The winners among distinct claims on several keys.

    A claim that comes first on all its keys wins, and whatever shares a key with a winner loses. One such pass settles
    everything but chains, in which each claim's fate hangs on the one before it. Claims that no chain connects cannot
    affect each other, so the connected groups are settled side by side, each in sequence. Only a single group that is
    too long for one task is worked off from its start, a bounded number of claims at a time.
    """
    if not n_claims:
        return claims
    winners = []
    while n_claims > SEQUENTIAL_CLAIMS:
        winners.append(materialize(_select_first_on_all_keys(claims, keys)))
        grouped = _with_conflict_groups(
            materialize(_drop_conflicting(claims, winners[-1], keys)), keys
        )
        winners.append(
            materialize(
                _in_sequence(grouped.filter("_is_long is null").drop("_is_long"), keys)
            )
        )
        long_chains = grouped.filter("_is_long").select(claims.columns)
        earliest = long_chains.orderBy(claims.columns).limit(SEQUENTIAL_CLAIMS)
        winners.append(
            materialize(_in_sequence(earliest.withColumn("_group", lit(0)), keys))
        )
        rest, n_claims = materialize_with_count(
            _drop_conflicting(long_chains, winners[-1], keys)
        )
        release(claims, grouped)
        claims = rest
    return union_datasets(
        *winners, materialize(_in_sequence(claims.withColumn("_group", lit(0)), keys))
    )


def _with_conflict_groups(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each claim's connected ``_group``, and whether that ``_is_long``. Colliding hashes only merge groups."""
    first, *others = (xxhash64(lit(key), key) for key in keys)
    groups = connected_components(claims.select(first, explode(array(*others)))).toDF(
        "_node", "_group"
    )
    grouped = materialize(
        salted_join(
            claims.withColumn("_node", first), groups, "_node", claims.columns
        ).drop("_node")
    )
    long = grouped.groupBy("_group").count().filter(col("count") > SEQUENTIAL_CLAIMS)
    long = materialize(long.select("_group", lit(True).alias("_is_long")))
    return materialize(salted_join(grouped, long, "_group", claims.columns, "left"))


def _drop_conflicting(
    claims: DataFrame, holders: DataFrame, keys: Sequence[str]
) -> DataFrame:
    remaining = claims
    for key in keys:
        remaining = remaining.join(holders.select(key), key, "left_anti")
    return remaining.select(claims.columns)


def _select_first_on_all_keys(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    earliest = F.min(struct(*claims.columns)).alias("claim")
    firsts = union_datasets(
        *(claims.groupBy(key).agg(earliest).select("claim.*") for key in keys)
    )
    return (
        firsts.groupBy(claims.columns)
        .count()
        .filter(col("count") == len(keys))
        .select(claims.columns)
    )


def _in_sequence(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The winners when the claims of each ``_group`` are taken one after the other."""

    def keep_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, taken = None, set()
        for batch in batches:
            wins = []
            for group, *values in zip(
                *(batch[name].to_pylist() for name in ("_group", *keys))
            ):
                if group != current:
                    current, taken = group, set()
                wanted = set(zip(keys, values))
                wins.append(taken.isdisjoint(wanted))
                if wins[-1]:
                    taken |= wanted
            yield batch.filter(pa.array(wins, pa.bool_()))

    lined_up = claims.repartition("_group").sortWithinPartitions(
        "_group", *claims.columns
    )
    return lined_up.mapInArrow(keep_winners, claims.schema).drop("_group")
