"""Access to a data directory with one Parquet file or directory per table, each read with a fixed schema.

The directory may also be a store. Its core tables are then read in place, with their month partitions and search index.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadscope import schemas
from threadscope.functions.text import ENGLISH_STOP_WORDS
from threadscope.sources.files import NO_MAX_FILE_AGE_OPTIONS, escape_glob, path_exists
from threadscope.sources.store import (
    ARTICLE,
    COMMENT,
    SUBMISSION,
    StoredTable,
    TableSpec,
)

SCHEMAS = {
    "submissions": schemas.SUBMISSION,
    "thread_comments": schemas.COMMENT,
    "articles": schemas.ARTICLE,
    "legacy_articles": schemas.LEGACY_ARTICLE,
    "submission_dump": schemas.DUMP_LINE,
    "comment_dump": schemas.DUMP_LINE,
    "link_extracts": schemas.LINK_EXTRACT,
    "fetched_pages": schemas.FETCH_ATTEMPT,
    "saved_pages": schemas.SAVED_PAGE,
    "work_lists": schemas.LIST_ENTRY,
    "lookup_lists": schemas.LIST_ENTRY,
    "domain_labels": schemas.DOMAIN_LABEL,
}

_CORE_TABLES = {
    "submission": "submissions",
    "comment": "thread_comments",
    "article": "articles",
}

# Stop words are serialized with every task, so the size of the list is capped.
MAX_STOP_WORDS = 50_000


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        if not path_exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"There is no table {self.path(name)} to watch.")
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **NO_MAX_FILE_AGE_OPTIONS
        )
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # File streams require a directory or a glob, and a glob also matches single-file tables.
        return reader.parquet(f"{escape_glob(str(self.folder))}/{{{name}.parquet}}")

    @property
    def submissions(self) -> DataFrame:
        return self.core(SUBMISSION)

    @property
    def comments(self) -> DataFrame:
        return self.core(COMMENT)

    @property
    def articles(self) -> DataFrame:
        return self.core(ARTICLE)

    def core(self, spec: TableSpec) -> DataFrame:
        if StoredTable.exists(self.spark, self.folder, spec):
            return StoredTable(self.spark, self.folder, spec).read()
        return self.read(_CORE_TABLES[spec.name])

    def dump(self, spec: TableSpec) -> DataFrame:
        """Read the numbered dump lines staged for import into a core table."""
        return self.read(f"{spec.name}_dump")

    def stored(self, spec: TableSpec, store: str) -> StoredTable:
        """Open a writable core table that starts from this directory's table and writes changes to ``store``."""
        if store == self.folder and StoredTable.exists(self.spark, store, spec):
            return StoredTable(self.spark, store, spec)
        return StoredTable(
            self.spark,
            store,
            spec,
            self.path(_CORE_TABLES[spec.name]),
            self.index_stop_words(spec),
        )

    def core_paths(self, spec: TableSpec) -> list[str]:
        """Return the paths of a core table's Parquet files and directories."""
        if StoredTable.exists(self.spark, self.folder, spec):
            return StoredTable(self.spark, self.folder, spec).paths()
        return [self.path(_CORE_TABLES[spec.name])]

    def work_list(self, list_name: str, column: str) -> DataFrame:
        """Read a list of work items as ``line_no`` and ``column``."""
        entries = self.read("work_lists").filter(col("list_name") == list_name)
        return entries.select("line_no", col("entry").alias(column))

    def lookup_list(self, list_name: str, column: str) -> DataFrame:
        """Read a manually maintained lookup list as one column. It may contain duplicates."""
        return (
            self.read("lookup_lists")
            .filter(col("list_name") == list_name)
            .select(col("entry").alias(column))
        )

    def index_stop_words(self, spec: TableSpec) -> frozenset[str]:
        """Return the stop words for a new stored table, or an empty set if it has no search index."""
        return self.stop_words() if spec.lexeme_columns else frozenset()

    def stop_words(self) -> frozenset[str]:
        """Return stop words from ``lookup_lists`` if it exists, else from the article store or the English defaults."""
        if not path_exists(self.spark, self.path("lookup_lists")):
            is_store = StoredTable.exists(self.spark, self.folder, ARTICLE)
            return (
                StoredTable(self.spark, self.folder, ARTICLE).stop_words
                if is_store
                else ENGLISH_STOP_WORDS
            )
        words = self.lookup_list("stop_words", "word").take(MAX_STOP_WORDS + 1)
        if len(words) > MAX_STOP_WORDS:
            raise ValueError(
                f"The stop word list has more than {MAX_STOP_WORDS} entries."
            )
        return frozenset(row.word for row in words)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads the written files."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
