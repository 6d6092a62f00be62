"""Explicit schemas for all tables. Inference is never used, as it would parse an ID like ``10e001`` as a number."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNTER = IntegerType()
LONG = LongType()
FLAG = BooleanType()
RATIO = DecimalType(9, 6)
TIME = TimestampNTZType()

# String columns containing nested values serialized as JSON.
JSON_COLUMNS = ("media", "gildings", "all_awardings")

# Lineage columns for dumps, CSV extracts and the store. They identify each row's source and define ingestion order.
DUMP_LINEAGE_COLUMNS = ("dump_file", "line_no")
CSV_LINEAGE_COLUMNS = ("source_file", "row_no")
STORED_LINEAGE_COLUMNS = ("origin_file", "origin_line")

# The forum's placeholder author name for all deleted accounts.
DELETED_AUTHOR = "[deleted]"

# Sentinel stored in an article's html column when its download timed out.
TIMEOUT_HTML = "timelimit error"

# Maps each searchable article column to its lexeme column.
LEXEME_COLUMNS = {
    "article_title": "title_lexemes",
    "article_text": "text_lexemes",
    "article_summary": "summary_lexemes",
}


def required(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=False)


def optional(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=True)


def select_fields(schema: StructType, names: str) -> StructType:
    return StructType([schema[name] for name in names.split()])


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


SUBMISSION = StructType(
    [
        required("id"),
        required("db_id", LONG),
        required("url"),
        required("url_hash"),
        required("domain"),
        required("title"),
        optional("permalink"),
        required("created_utc", LONG),
        optional("url_overridden_by_dest"),
        required("subreddit_id"),
        required("subreddit"),
        required("author"),
        optional("author_created_utc", LONG),
        required("upvote_ratio", RATIO),
        required("score", COUNTER),
        required("gilded", COUNTER),
        required("num_comments", COUNTER),
        required("num_crossposts", COUNTER),
        required("pinned", FLAG),
        required("stickied", FLAG),
        required("over_18", FLAG),
        required("is_created_from_ads_ui", FLAG),
        required("is_self", FLAG),
        required("is_video", FLAG),
        optional("media"),
        optional("gildings"),
        optional("all_awardings"),
    ]
)

COMMENT = StructType(
    [
        required("id"),
        optional("parent_id"),
        required("link_id"),
        required("body"),
        required("permalink"),
        required("created_utc", LONG),
        required("subreddit_id"),
        optional("subreddit_type"),
        required("total_awards_received", COUNTER),
        required("subreddit"),
        required("author"),
        optional("author_created_utc", LONG),
        required("score", COUNTER),
        required("gilded", COUNTER),
        required("stickied", FLAG),
        required("is_submitter", FLAG),
        optional("gildings"),
        optional("all_awardings"),
    ]
)

ARTICLE = StructType(
    [
        required("id", LONG),
        optional("date_entered", TIME),
        optional("date_published", TIME),
        required("url"),
        required("url_trimmed"),
        required("url_hash"),
        required("domain"),
        required("html"),
        required("article_title"),
        required("article_text"),
        required("article_summary"),
    ]
)

# Article schema from before URL keys were maintained, so those columns are nullable.
LEGACY_ARTICLE = StructType(
    [
        optional(field.name) if field.name in ("url_trimmed", "url_hash") else field
        for field in ARTICLE
    ]
)

# Source fields of a post; the store adds the ingestion sequence number and URL hash.
SUBMISSION_RECORD = drop_fields(SUBMISSION, "db_id", "url_hash")

# Schemas for the three topic search exports.
SUBMISSION_EXPORT = select_fields(
    SUBMISSION,
    "id url url_hash domain title permalink created_utc subreddit upvote_ratio score gilded num_comments "
    "num_crossposts is_self is_video gildings all_awardings",
)
ARTICLE_EXPORT = select_fields(
    StructType([*ARTICLE, optional("tags")]),
    "id tags date_published url_trimmed url_hash domain article_text article_title article_summary",
)
COMMENT_EXPORT = COMMENT

DUMP_LINE = StructType(
    [required("dump_file"), required("line_no", LONG), required("line")]
)

LINK_EXTRACT = StructType(
    [
        required("source_file"),
        required("row_no", LONG),
        *(optional(name) for name in SUBMISSION_RECORD.names),
    ]
)

FETCH_ATTEMPT = StructType(
    [
        required("fetch_id", LONG),
        required("url"),
        required("fetched_at", TIME),
        optional("elapsed_ms", COUNTER),
        optional("html"),
    ]
)

SAVED_PAGE = StructType([required("row_no", LONG), optional("url"), optional("html")])

LIST_ENTRY = StructType(
    [required("list_name"), required("line_no", LONG), required("entry")]
)

DOMAIN_LABEL = StructType([optional("domain"), optional("misinfo")])
