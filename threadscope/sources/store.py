"""Parquet storage for the three core tables, with the unique and not-null constraints that Parquet does not enforce.

Rows are partitioned by month, sorted by join key, and carry their source file and line as lineage. A table may be
layered over an existing Parquet table, its *base*, whose rows are treated as already stored and are never rewritten.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring
from pyspark.sql.types import StructType

from threadscope import schemas
from threadscope.functions.dates import STORED_MONTH, format_month, partition_month
from threadscope.functions.text import ENGLISH_STOP_WORDS
from threadscope.functions.urls import url_hash
from threadscope.operators.columns import conform_to_schema
from threadscope.operators.dedup import (
    candidate_columns,
    insert_if_absent,
    select_insertable_candidates,
    dedup_if_needed,
)
from threadscope.operators.ranking import with_position
from threadscope.operators.search import index_text, with_index_metadata
from threadscope.operators.sizing import fits_broadcast
from threadscope.schemas import LONG, STORED_LINEAGE_COLUMNS, optional, required
from threadscope.sources.files import path_exists, read_text_file, write_note
from threadscope.sources.loads import LoadSubset, Load, LoadLog, label_of
from threadscope.workspace import materialize, run_concurrently, scratch_scope

_TABLE_METADATA_FILE = "table.json"
_UPDATE = "update"


@dataclass(frozen=True)
class TableSpec:
    """Schema, keys and storage layout of a core table."""

    name: str
    schema: StructType
    # Each column has its own unique constraint; this is not a composite key.
    keys: tuple[str, ...]
    # The join key, used to sort the rows within each file.
    sorted_by: str
    # The month partition expression, and a secondary key that parallelizes writes within a month.
    month: Callable[[], Column] = lambda: partition_month(col("created_utc"))
    key_range: Callable[[], Column] = lambda: lit("")
    # The auto-increment column, the source column for ``url_hash``, and the search index columns.
    serial: str | None = None
    hashed_url: str | None = None
    lexeme_columns: tuple[str, ...] = ()

    @property
    def natural_keys(self) -> list[str]:
        return [key for key in self.keys if key != self.serial]

    @property
    def stored_schema(self) -> StructType:
        file_col, line_col = STORED_LINEAGE_COLUMNS
        lexeme_fields = map(optional, self.lexeme_columns)
        return StructType(
            [
                *self.schema,
                *lexeme_fields,
                optional(file_col),
                optional(line_col, LONG),
                required(STORED_MONTH),
            ]
        )


SUBMISSION = TableSpec(
    "submission",
    schemas.SUBMISSION,
    keys=("id", "url_hash"),
    sorted_by="url_hash",
    serial="db_id",
    hashed_url="url",
)
COMMENT = TableSpec("comment", schemas.COMMENT, keys=("id",), sorted_by="link_id")
ARTICLE = TableSpec(
    "article",
    schemas.ARTICLE,
    keys=("id", "url_hash"),
    sorted_by="url_hash",
    month=lambda: coalesce(format_month(col("date_entered").cast("date")), lit("none")),
    # New articles all land in one month, so also split by the hash's first digit to parallelize the expensive indexing.
    key_range=lambda: substring("url_hash", 1, 1),
    serial="id",
    hashed_url="url_trimmed",
    lexeme_columns=tuple(schemas.LEXEME_COLUMNS.values()),
)


class StoredTable:
    """A core table in a store. Supports concurrent readers and a single writer."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        kind: TableSpec,
        base: str | None = None,
        stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
    ):
        """Open the table in the ``store`` directory, creating it if it does not exist.

        The base path and search index stop words are saved in the table metadata at creation and reused afterwards.
        """
        self.spark, self.kind = spark, kind
        self.log = LoadLog(spark, f"{store}/{kind.name}")
        metadata_path = f"{self.log.root}/{_TABLE_METADATA_FILE}"
        if not self.exists(spark, store, kind):
            index_config = (
                {"stop_words": sorted(stop_words)} if kind.lexeme_columns else {}
            )
            write_note(
                spark,
                metadata_path,
                json.dumps(
                    {"schema": kind.schema.simpleString(), "base": base, **index_config}
                ),
            )
        metadata = json.loads(read_text_file(spark, metadata_path))
        if metadata["schema"] != kind.schema.simpleString() or base not in (
            None,
            metadata["base"],
        ):
            raise ValueError(
                f"{self.log.root} was created with another schema or base."
            )
        self.base = metadata["base"]
        self.stop_words = frozenset(metadata.get("stop_words", ENGLISH_STOP_WORDS))

    @staticmethod
    def exists(spark: SparkSession, store: str, kind: TableSpec) -> bool:
        return path_exists(spark, f"{store}/{kind.name}/{_TABLE_METADATA_FILE}")

    def read(self) -> DataFrame:
        """Read the latest version of each row with its month and lexeme columns, derived lazily for base rows."""
        load_names = self.log.holding("rows")
        df = self.rows_of(load_names)
        if self.base:
            base = self.spark.read.schema(self.kind.schema).parquet(self.base)
            base = base.withColumns({STORED_MONTH: self.kind.month(), "load": lit("")})
            df = self._indexed(base).unionByName(df.drop(*STORED_LINEAGE_COLUMNS))
        if update_loads := [name for name in load_names if label_of(name) == _UPDATE]:
            latest_loads = (
                self.rows_of(update_loads)
                .groupBy("id")
                .agg(F.max("load").alias("latest"))
            )
            df = (
                df.join(latest_loads, "id", "left")
                .filter("latest is null or load = latest")
                .drop("latest")
            )
        return with_index_metadata(
            df.drop("load", *STORED_LINEAGE_COLUMNS),
            self.kind.lexeme_columns,
            self.stop_words,
        )

    def paths(self) -> list[str]:
        """Return the paths of the base and all committed loads. These include superseded versions of updated rows."""
        load_paths = [
            Load(self.log, name).folder("rows") for name in self.log.holding("rows")
        ]
        return [self.base, *load_paths] if self.base else load_paths

    def rows_of(self, load_names: Sequence[str]) -> DataFrame:
        """Read the rows written by the named loads, including their lineage columns."""
        return self.log.read("rows", self.kind.stored_schema, load_names)

    def insert(
        self,
        df: DataFrame,
        order_by: Sequence[str] = STORED_LINEAGE_COLUMNS,
        load: Load | None = None,
        decisions: DataFrame | None = None,
        stored: LoadSubset | None = None,
    ) -> DataFrame:
        """Insert rows in ``order_by`` order, skipping unique key conflicts, and return the rows written.

        Each row must have distinct lineage. A missing URL hash is derived, and a missing serial column is generated
        starting after the highest stored value. A null in a non-nullable column fails the insert. With ``load``, the
        rows become visible when that load commits. With ``decisions`` from :meth:`judge`, existing keys are not read.
        ``stored`` is read instead of the table and must contain all conflicting keys and the highest serial value.
        """
        if load is None:
            with scratch_scope(), self.log.load("insert") as load:
                return self.insert(df, order_by, load, decisions, stored)
        df = self._checked(df)
        serial_col = self.kind.serial
        if decisions is None:
            if serial_col is None or serial_col in df.columns:
                return self._write(
                    insert_if_absent(
                        (stored or self).read(), df, self.kind.keys, order_by
                    ),
                    load,
                )
            if order_by != STORED_LINEAGE_COLUMNS:
                df = dedup_if_needed(
                    df, candidate_columns(self.kind.natural_keys, order_by)
                )
            decisions = self.judge(df, order_by, stored)
        # Without a hint, Spark broadcasts every batch that is small on disk, sending all rows through the driver.
        # Decisions filtered to one batch keep the unfiltered size estimate, which bounds the total broadcast size.
        decisions = decisions.hint(
            "broadcast" if fits_broadcast(decisions) else "merge"
        )
        accepted = df.join(
            decisions,
            candidate_columns(self.kind.natural_keys, order_by),
            "inner" if serial_col else "left_anti",
        )
        return self._write(accepted, load)

    def judge(
        self,
        df: DataFrame,
        order_by: Sequence[str] = STORED_LINEAGE_COLUMNS,
        stored: LoadSubset | None = None,
    ) -> DataFrame:
        """Resolve key conflicts with one scan of the existing keys, for rows later inserted in ordered batches.

        For a table with a serial column, return the ordering columns, keys and serial values of the accepted rows.
        Otherwise list the rejected rows, which are usually few enough to anti-join without a shuffle.
        """
        existing = (stored or self).read()
        keys = self.kind.natural_keys
        serial_col = self.kind.serial
        candidates = materialize(
            self._checked(df, keys).select(candidate_columns(keys, order_by))
        )
        if serial_col is None:
            return materialize(
                candidates.join(
                    select_insertable_candidates(existing, candidates, keys, order_by),
                    candidates.columns,
                    "left_anti",
                )
            )
        accepted, max_serial = run_concurrently(
            self.spark,
            lambda: with_position(
                select_insertable_candidates(existing, candidates, keys, order_by),
                candidates.columns,
                serial_col,
            ),
            lambda: existing.agg(F.max(serial_col)).first()[0] or 0,
        )
        return materialize(
            accepted.withColumn(serial_col, col(serial_col) + max_serial)
        )

    def n_admitted(self, n_rows: int, n_decisions: int) -> int:
        """Return a batch's inserted row count, given how many of its rows :meth:`judge` returned."""
        return n_decisions if self.kind.serial else n_rows - n_decisions

    def update(self, df: DataFrame) -> DataFrame:
        """Append new versions of rows, with unchanged keys, and return the rows written. No other row is rewritten."""
        with self.log.load(_UPDATE) as load:
            return self._write(self._checked(df), load)

    def _indexed(self, df: DataFrame) -> DataFrame:
        return (
            index_text(df, stop_words=self.stop_words)
            if self.kind.lexeme_columns
            else df
        )

    def _checked(
        self, df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        if self.kind.hashed_url:
            existing_hash = [col("url_hash")] if "url_hash" in df.columns else []
            df = df.withColumn(
                "url_hash",
                coalesce(*existing_hash, url_hash(col(self.kind.hashed_url))),
            )
        required_cols = columns or [
            field.name for field in self.kind.schema if not field.nullable
        ]
        if self.kind.serial not in df.columns:
            required_cols = [name for name in required_cols if name != self.kind.serial]
        null_check_template = (
            "coalesce({0}, raise_error('{1}.{0} must not be null.')) as {0}"
        )
        null_checks = {
            name: null_check_template.format(name, self.kind.name)
            for name in required_cols
        }
        return df.selectExpr(
            *({name: f"`{name}`" for name in df.columns} | null_checks).values()
        )

    def _write(self, df: DataFrame, load: Load) -> DataFrame:
        # The rebalance hint lets AQE coalesce small month partitions and split large ones across tasks.
        df = df.withColumns(
            {STORED_MONTH: self.kind.month(), "_range": self.kind.key_range()}
        )
        df = df.hint("rebalance", STORED_MONTH, "_range")
        df = df.sortWithinPartitions(STORED_MONTH, self.kind.sorted_by)
        return load.written(
            "rows",
            conform_to_schema(self._indexed(df), self.kind.stored_schema),
            [STORED_MONTH],
        )


def sink_core_table(
    df: DataFrame,
    store: str,
    kind: TableSpec,
    stop_words: frozenset[str] = ENGLISH_STOP_WORDS,
) -> StoredTable:
    """Create a core table if it does not exist and insert new rows, ordered by the serial column when present."""
    table = StoredTable(df.sparkSession, store, kind, stop_words=stop_words)
    order_col = next(
        name for name in (kind.serial, "id", kind.hashed_url) if name in df.columns
    )
    table.insert(df, [order_col])
    return table
