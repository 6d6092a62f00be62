"""Deterministic hash-based sampling. Unlike ``DataFrame.sample``, it is independent of partitioning and other rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, explode, lit, md5, substring

DEFAULT_SEED = 123


def draw(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Hash the seed and key to a deterministic value in [0, 1)."""
    digest = md5(concat(lit(str(seed)), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def sample_rows(
    df: DataFrame, key: str, percent: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row with the given percent probability. For one seed, smaller samples are subsets of larger ones."""
    return df.filter(draw(col(key), seed) * 100 < percent)


def nested_samples(
    df: DataFrame, key: str, per_mille_rates: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample at several rates in one scan. Each row appears once for every ``per_mille`` rate that includes it."""
    largest_sample = df.filter(draw(col(key), seed) * 1000 < max(per_mille_rates))
    exploded = largest_sample.withColumn(
        "per_mille", explode(lit(list(per_mille_rates)))
    )
    return exploded.filter(draw(col(key), seed) * 1000 < col("per_mille"))
