"""Helpers for listing, reading and writing files on the session's configured file system."""

import io
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode

Paths = str | Sequence[str]

# By default a file stream skips files a week older than the newest it has seen, and moving a file preserves its mtime.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def percent_decode(encoded_path: Column) -> Column:
    """Decode a percent-encoded file name or path from a scan's ``_metadata`` column."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Recursively list the ``path`` and ``name`` of every non-empty file, without reading its content.

    Rows are partitioned by file size, so a downstream task reads either one large file or a few small ones.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(paths if isinstance(paths, str) else list(paths))
    return files.select("path", substring_index("path", "/", -1).alias("name"))


def index_paths_by_name(paths: Iterable[str]) -> dict[str, str]:
    """Map file names to paths, sorted by name. Names must be unique because row lineage omits the directory."""
    paths_by_name: dict[str, str] = {}
    for name, path in sorted((path.rsplit("/", 1)[-1], path) for path in paths):
        if name in paths_by_name:
            raise ValueError(
                f"Two files are named {name}: {paths_by_name[name]} and {path}."
            )
        paths_by_name[name] = path
    return paths_by_name


def iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    """Yield the paths in one partition of a file listing."""
    for batch in batches:
        yield from batch["path"].to_pylist()


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path, in which spaces and percent signs are unescaped."""
    scheme, authority, file_path = re.fullmatch(
        r"(?:([\w+.-]+):)?(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return pyarrow.fs.LocalFileSystem(), file_path
    file_system, root = pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return file_system, root.rstrip("/") + file_path


def open_in_task(path: str) -> pa.NativeFile:
    """Open a file from Python code running in an executor task."""
    file_system, arrow_path = resolve_arrow_path(path)
    return file_system.open_input_file(arrow_path)


def open_text_in_task(path: str) -> io.TextIOWrapper:
    """Open a file as UTF-8 text with :func:`open_in_task`, preserving line endings."""
    return io.TextIOWrapper(
        open_in_task(path), "utf-8-sig", errors="replace", newline=""
    )
