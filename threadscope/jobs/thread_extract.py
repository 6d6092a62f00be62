"""Extract selected threads from raw comment files without importing them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadscope.functions.ids import strip_id_prefix
from threadscope.operators.sizing import fits_broadcast
from threadscope.operators.skew import salted_join
from threadscope.schemas import COMMENT
from threadscope.sources.csv_files import sink_csv
from threadscope.sources.files import Paths
from threadscope.sources.json_arrays import scan_json_array
from threadscope.workspace import materialize

# The stored comment columns, plus three fields that exist only in the raw files.
EXTRACT_KEYS = (
    *COMMENT.names,
    "author_fullname",
    "controversiality",
    "top_awarded_type",
)


def extract_listed_threads(
    paths: Paths,
    threads: DataFrame,
    output_path: str,
    keys: Sequence[str] = EXTRACT_KEYS,
) -> DataFrame:
    """Append each listed ``thread``'s comments from JSON array files to a CSV export, as strings, and return them."""
    comments = scan_json_array(threads.sparkSession, paths, keys, string_key="link_id")
    comments = comments.withColumn("thread", strip_id_prefix(col("link_id")))
    threads = threads.select("thread").filter("thread != ''")
    if not fits_broadcast(threads):
        # Without a broadcast, the join first scans the comments for skewed keys. Materialize to avoid parsing twice.
        comments = materialize(comments)
    matched_comments = materialize(
        salted_join(comments, threads, "thread", keys, "left_semi").drop("thread")
    )
    sink_csv(matched_comments, output_path, append=True)
    return matched_comments
