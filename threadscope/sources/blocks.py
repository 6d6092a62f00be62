"""Block sampling for Parquet tables, reading only the sampled row groups."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadscope.operators.ranking import slice_rows
from threadscope.operators.sampling import DEFAULT_SEED, draw
from threadscope.sources.files import Paths, list_files, open_in_task, iter_paths
from threadscope.workspace import materialize_with_count

_ROW_GROUP_SCHEMA = "path string, row_group bigint"
_ROWS_PER_BATCH = 10_000


def sample_row_groups(
    spark: SparkSession,
    paths: Paths,
    schema: StructType,
    percent: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Deterministically sample ``percent`` of the row groups (at least one), reading only footers for the rest.

    ``sample_weight`` is the inverse of the sampling fraction, so weighted sums estimate full-table totals.
    Rows within a row group are correlated, which makes this less precise than row-level sampling.
    """
    if not 0 < percent <= 100:
        raise ValueError("The sample must be above 0 and at most 100 percent.")
    files = list_files(spark, paths).select("path")
    row_groups, n_row_groups = materialize_with_count(
        files.mapInArrow(_list_row_groups, _ROW_GROUP_SCHEMA)
    )
    n_sampled = max(math.ceil(n_row_groups * percent / 100), 1)
    sample_key = draw(
        concat_ws("#", substring_index("path", "/", -2), "row_group"), seed
    )
    sampled_groups = slice_rows(
        row_groups, [sample_key, *row_groups.columns], 0, n_sampled
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_pylist():
                yield from _read_row_group(arrow_schema, **group)

    sample_df = sampled_groups.repartition(n_sampled).mapInArrow(read_partition, schema)
    return sample_df.withColumn("sample_weight", lit(n_row_groups / n_sampled))


def _list_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in iter_paths(batches):
        with open_in_task(path) as source:
            footer = pyarrow.parquet.read_metadata(source)
        if non_empty_groups := [
            index
            for index in range(footer.num_row_groups)
            if footer.row_group(index).num_rows
        ]:
            yield pa.record_batch(
                {"path": [path] * len(non_empty_groups), "row_group": non_empty_groups}
            )


def _read_row_group(
    schema: pa.Schema, path: str, row_group: int
) -> Iterator[pa.RecordBatch]:
    with open_in_task(path) as source:
        for batch in pyarrow.parquet.ParquetFile(source).iter_batches(
            _ROWS_PER_BATCH, [row_group], schema.names
        ):
            yield batch.cast(schema)
