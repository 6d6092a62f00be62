"""Atomic appends to Parquet directories.

A *load* writes any number of parts, such as rows, rejects and progress, each to a new directory ``PART/load=NAME``, and
then commits by creating the empty marker file ``finished/NAME``. Readers see only committed loads, so an interrupted
job never exposes a partial write. No file is ever renamed, overwritten or deleted.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadscope.operators.columns import empty_dataframe
from threadscope.schemas import required
from threadscope.sources.files import list_names, escape_glob, write_note


def label_of(load_name: str) -> str:
    return load_name.split("-", 2)[2]


@dataclass(frozen=True)
class LoadLog:
    spark: SparkSession
    root: str

    def finished(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return list_names(self.spark, f"{self.root}/finished")

    def has(self, label: str) -> bool:
        return label in map(label_of, self.finished())

    def holding(self, part: str) -> list[str]:
        """Return the names of the committed loads that wrote the given part."""
        load_dirs = set(list_names(self.spark, f"{self.root}/{part}"))
        return [name for name in self.finished() if f"load={name}" in load_dirs]

    def read(
        self, part: str, schema: StructType, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read one part of the named loads (default: all committed loads), including the ``load`` column."""
        names = self.holding(part) if names is None else names
        schema = StructType([*schema, required("load")])
        if not names:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{part}"
        )
        return reader.parquet(
            *(escape_glob(Load(self, name).folder(part)) for name in names)
        ).select(schema.names)

    @contextmanager
    def load(self, label: str) -> Iterator["Load"]:
        """Begin a load and commit it if the block exits without an error. Concurrent writers are not supported."""
        [load] = self.begin([label])
        yield load
        self.finish(load)

    def begin(self, labels: Iterable[str]) -> list["Load"]:
        """Begin one load per label. They may be written concurrently, but must be committed in this order."""
        numbered_labels = enumerate(labels, len(self.finished()))
        return [
            Load(self, f"{seq_no:08d}-{uuid.uuid4().hex[:8]}-{label}")
            for seq_no, label in numbered_labels
        ]

    def finish(self, load: "Load") -> None:
        if not load.name.startswith(f"{len(self.finished()):08d}-"):
            raise RuntimeError(
                f"Another job wrote to {self.root} meanwhile; this load was left unfinished."
            )
        write_note(self.spark, f"{self.root}/finished/{load.name}")


@dataclass(frozen=True)
class Load:
    log: LoadLog
    name: str

    def folder(self, part: str) -> str:
        return f"{self.log.root}/{part}/load={self.name}"

    def write(self, part: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        df.write.partitionBy(*partition_by).parquet(self.folder(part))

    def written(
        self, part: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one part and return a DataFrame that reads the written files."""
        self.write(part, df, partition_by)
        return self.log.read(part, df.schema, [self.name]).drop("load")


@dataclass(frozen=True)
class LoadSubset:
    """Prefiltered ``rows`` from one part of the given ``loads``, so a job can avoid rescanning those loads."""

    log: LoadLog
    part: str
    rows: DataFrame
    loads: frozenset[str] = frozenset()

    def other_loads(self) -> list[str]:
        return [name for name in self.log.holding(self.part) if name not in self.loads]

    def read(self) -> DataFrame:
        """Union the prefiltered rows with all rows of the other committed loads, projected to the same columns."""
        return self.rows.unionByName(
            self.log.read(self.part, self.rows.schema, self.other_loads()).drop("load")
        )
