"""Salted joins for skewed data, where a few hot keys account for a large share of the rows."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from threadscope.operators.sizing import fits_broadcast, shuffle_partitions

# A key is hot if its share of the rows would fill a shuffle partition. That threshold is clamped to these bounds, so
# there are at most 1,000 hot keys. Milder skew is left to adaptive query execution (AQE).
_MIN_HOT_SHARE, _MAX_HOT_SHARE = 0.001, 0.02

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.02

# Minimum number of occurrences in the sample for a key to count as hot, regardless of its share.
_MIN_SAMPLE_COUNT = 4

# Salt buckets are hash-partitioned, so the load is balanced only if each partition gets several.
_SLICES_PER_PARTITION = 8


@dataclass(frozen=True)
class Salt:
    """An extra join key that splits each hot key into the number of buckets given in ``parts``. Other keys get 0."""

    key: StructField
    parts: Mapping[Any, int]
    name: str

    @classmethod
    def of(cls, df: DataFrame, key: str, name: str = "_salt") -> "Salt":
        """Detect hot keys from a sample and allocate salt buckets in proportion to their frequency."""
        n_partitions = shuffle_partitions(df)
        hot_threshold = min(max(1 / n_partitions, _MIN_HOT_SHARE), _MAX_HOT_SHARE)
        counts = (
            df.select(key)
            .dropna()
            .sample(_SAMPLE_FRACTION, seed=0)
            .rollup(key)
            .agg(F.count("*").alias("_seen"))
        )
        frequent_keys = counts.filter(col("_seen") >= _MIN_SAMPLE_COUNT).orderBy(
            desc("_seen")
        )
        key_counts = dict(frequent_keys.take(int(1 / hot_threshold) + 1))
        sample_size = key_counts.pop(None, 0)
        buckets_per_key = {
            value: math.ceil(
                min(
                    _SLICES_PER_PARTITION * n_partitions / sample_size,
                    1 / _SAMPLE_FRACTION,
                )
                * count
            )
            for value, count in key_counts.items()
            if count >= hot_threshold * sample_size
        }
        return cls(df.schema[key], buckets_per_key, name)

    def spread(self, df: DataFrame, salt_by: str | Sequence[str]) -> DataFrame:
        """Assign each row a salt bucket by hashing the ``salt_by`` columns, which should vary within a key."""
        columns = [salt_by] if isinstance(salt_by, str) else salt_by
        return df.withColumn(self.name, pmod(F.hash(*columns), self._n_parts()))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per salt bucket of its key."""
        return df.withColumn(self.name, explode(sequence(lit(0), self._n_parts() - 1)))

    def _n_parts(self) -> Column:
        if not self.parts:
            return lit(1)
        key = col(self.key.name)
        hot_keys = list(self.parts)
        buckets_per_key = map_from_arrays(
            lit(hot_keys).cast(ArrayType(self.key.dataType)),
            lit(list(self.parts.values())),
        )
        return when(key.isin(hot_keys), buckets_per_key[key]).otherwise(1)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one join, salting hot keys to distribute their rows across shuffle partitions.

    ``how`` may be any join type that drops unmatched rows of ``lookup_df``. If ``lookup_df`` is small enough for Spark
    to broadcast, there is no shuffle and hot key detection is skipped.
    """
    if fits_broadcast(lookup_df) or not (salt := Salt.of(skewed_df, key)).parts:
        joined = skewed_df.join(lookup_df, key, how)
    else:
        joined = (
            salt.spread(skewed_df, salt_by)
            .join(salt.copy(lookup_df), [key, salt.name], how)
            .drop(salt.name)
        )
    return joined.select(*skewed_df.columns, *joined.columns[len(skewed_df.columns) :])


def salted_inner_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Inner-join, salting hot keys on either or both sides. ``left_id`` and ``right_id`` must name unique columns."""
    left_salt = Salt.of(left, key, "_left_salt")
    right_salt = Salt.of(right, key, "_right_salt")
    if not left_salt.parts and not right_salt.parts:
        return left.join(right, key)
    join_keys = [key, left_salt.name, right_salt.name]
    left = right_salt.copy(left_salt.spread(left, left_id))
    right = left_salt.copy(right_salt.spread(right, right_id))
    # Force a sort-merge join if a key is hot on both sides: a broadcast would build its pairs in just a few scan tasks.
    if left_salt.parts.keys() & right_salt.parts.keys():
        left = left.hint("merge")
    return left.join(right, join_keys).drop(*join_keys[1:])
