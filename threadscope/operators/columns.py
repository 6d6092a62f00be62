"""Column and DataFrame helpers."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, from_json, lit, when
from pyspark.sql.types import StructType


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a regular column's expression into every filter it pushes down. It cannot push a filter through
    a generator, so the value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, explode(array(value)))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value``, optionally only where ``condition`` holds, returning 0 instead of null."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def sum_columns(*names: str) -> list[Column]:
    """Return a :func:`sum_or_zero` aggregate for each column, aliased to the column's name."""
    return [sum_or_zero(name).alias(name) for name in names]


def union_datasets(*datasets: DataFrame) -> DataFrame:
    """Union the datasets by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), datasets
    )


def union_labelled(label: str, **datasets: DataFrame) -> DataFrame:
    """Union like :func:`union_datasets`, prepending a ``label`` column with the name of each row's source dataset."""
    return union_datasets(
        *(df.select(lit(name).alias(label), "*") for name, df in datasets.items())
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns, cast_exprs = set(df.columns), []
    for field in schema:
        source = f"`{field.name}`" if field.name in existing_columns else "null"
        cast_exprs.append(
            f"cast({source} as {field.dataType.simpleString()}) as `{field.name}`"
        )
    return df.selectExpr(*cast_exprs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it are optimised away."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build a constant array from a single JSON literal rather than one literal per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def values_to_dataframe(
    spark: SparkSession, values: Iterable[str], name: str
) -> DataFrame:
    """Create a single-column DataFrame from parameter values."""
    return spark.range(1, numPartitions=1).select(
        explode(literal_array(values)).alias(name)
    )


def with_membership_flag(
    df: DataFrame, lookup: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column for whether each row's key is in ``lookup``. Duplicate lookup keys do not fan out rows."""
    lookup_keys = lookup.select(key).distinct().withColumn(name, lit(True))
    return df.join(lookup_keys, key, "left").select(
        *df.columns, col(name).isNotNull().alias(name)
    )
