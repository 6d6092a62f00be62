"""Column expressions for forum IDs, which encode their type as a prefix."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, substr, when

# Type prefixes for comment, post and subreddit IDs.
COMMENT_KIND = "t1_"
POST_KIND = "t3_"
SUBREDDIT_KIND = "t5_"


def strip_id_prefix(full_id: Column) -> Column:
    """Strip the first three characters of an ID without validating them."""
    return substr(full_id, lit(len(POST_KIND) + 1))


def strip_kind_prefix(full_id: Column, prefix: str) -> Column:
    """Strip the expected type prefix from an ID; null if the prefix does not match."""
    return when(full_id.startswith(prefix), strip_id_prefix(full_id))


def extract_thread_id(permalink: Column) -> Column:
    """Extract THREAD from ``/r/NAME/comments/THREAD/...``, even if NAME ends in "comments"; null if no match."""
    return nullif(
        regexp_extract(permalink, r"^/r/[^/]*/comments/([\p{L}\p{N}_]+)", 1), lit("")
    )
