"""Parse and validate raw dump lines and CSV cells into typed rows.

Each ``clean_*`` function returns every non-blank input row with its lineage columns, typed columns and a reject
``reason``, which is null for valid rows. Rejected rows also keep their source text in ``line``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, lit, when
from pyspark.sql.types import DataType, StructType

from threadscope.functions.ids import POST_KIND, SUBREDDIT_KIND, strip_kind_prefix
from threadscope.functions.urls import normalize_submission_url
from threadscope.functions.values import (
    is_json,
    ensure_json,
    may_be_no_string,
    parse_json_object,
    replace_nul_chars,
)
from threadscope.operators.columns import with_column_computed_once
from threadscope.schemas import (
    COMMENT,
    COUNTER,
    CSV_LINEAGE_COLUMNS,
    DUMP_LINEAGE_COLUMNS,
    FLAG,
    JSON_COLUMNS,
    LONG,
    RATIO,
    SUBMISSION_RECORD,
    TEXT,
)
from threadscope.sources.json_lines import parse_lines

# Reject reasons, in order of precedence.
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
NO_URL = "no_url"
BAD_PREFIX = "bad_prefix"
BAD_VALUE = "bad_value"
MISSING_VALUE = "missing_value"

# Defaults for empty flags, counters and ratios. Empty epochs and nested values become null.
_DEFAULTS = {FLAG: "false", COUNTER: "0", RATIO: "0.0"}


@dataclass(frozen=True)
class _ValueFormat:
    """SQL expressions that parse a file format's values from the string ``v``. Readers return null on invalid input."""

    is_empty: str
    readers: Mapping[DataType, str]


def _build_numeric_parsers(integer_expr: str, decimal_expr: str) -> dict[DataType, str]:
    exprs = {COUNTER: integer_expr, LONG: integer_expr, RATIO: decimal_expr}
    return {
        data_type: f"try_cast({expr} as {data_type.simpleString()})"
        for data_type, expr in exprs.items()
    }


_INTEGER = r"-?\d+(\.0)?"
_DECIMAL = r"-?(\d+\.?\d*|\.\d+)([eE][-+]?\d{1,3})?"

_CSV = _ValueFormat(
    is_empty="coalesce(v, '') = ''",
    readers={
        **_build_numeric_parsers(
            rf"if(v rlike r'^{_INTEGER}\z', substring_index(v, '.', 1), null)",
            rf"if(v rlike r'^{_DECIMAL}\z', v, null)",
        ),
        FLAG: "case lower(v) when 'false' then false when 'true' then true end",
        TEXT: "v",
    },
)

# JSON numbers may be quoted, and Spark prints large whole numbers in scientific notation. Flags must be JSON booleans.
_JSON = _ValueFormat(
    is_empty="""coalesce(v, 'null') in ('false', '0', 'null', '[]', '{}', '""', '0.0', '-0.0')""",
    readers={
        **_build_numeric_parsers(
            rf"""case
                when v rlike r'^"?{_INTEGER}"?\z' then substring_index(replace(v, '"'), '.', 1)
                when contains(v, 'E') and try_cast(v as double) % 1 = 0 then string(try_cast(double(v) as bigint))
            end""",
            rf"""if(v rlike r'^"?{_DECIMAL}"?\z', replace(v, '"'), null)""",
        ),
        FLAG: "if(v = 'true', true, null)",
        TEXT: "v",
    },
)


class InvalidRecordError(ValueError):
    """Raised when a job in strict mode encounters an invalid record."""


def clean_submissions(lines: DataFrame) -> DataFrame:
    """Parse posts from numbered dump lines and normalise their URLs."""
    posts = fill_falsy_defaults(
        project_known_keys(lines, SUBMISSION_RECORD), SUBMISSION_RECORD
    )
    posts = posts.withColumn(
        "url", replace_nul_chars(normalize_submission_url(col("url")))
    )
    no_url = when(F.expr("url is null or url = ''"), NO_URL)
    return _with_reject_reason(
        posts, SUBMISSION_RECORD, DUMP_LINEAGE_COLUMNS, "line", [col("reason"), no_url]
    )


def clean_comments(lines: DataFrame) -> DataFrame:
    """Parse comments from numbered dump lines, stripping thread and community id prefixes so they join with posts."""
    comments = fill_falsy_defaults(
        project_known_keys(lines, COMMENT), COMMENT
    ).withColumns(
        {
            "subreddit_id": strip_kind_prefix(col("subreddit_id"), SUBREDDIT_KIND),
            "link_id": strip_kind_prefix(col("link_id"), POST_KIND),
        }
    )
    bad_prefix = when(F.expr("subreddit_id is null or link_id is null"), BAD_PREFIX)
    return _with_reject_reason(
        comments, COMMENT, DUMP_LINEAGE_COLUMNS, "line", [col("reason"), bad_prefix]
    )


def clean_csv_submissions(rows: DataFrame) -> DataFrame:
    """Parse posts from all-string CSV rows. URLs are not normalised, and invalid JSON cells become JSON strings."""
    records = rows.withColumns(
        {
            "value": F.expr(f"struct({', '.join(SUBMISSION_RECORD.names)})"),
            "_unfit": lit(False),
        }
    )
    posts = _with_typed_columns(
        records, SUBMISSION_RECORD, _CSV, as_text=_strip_nul_chars("v")
    )
    posts = posts.withColumns({name: ensure_json(col(name)) for name in JSON_COLUMNS})
    return _with_reject_reason(
        posts, SUBMISSION_RECORD, CSV_LINEAGE_COLUMNS, "to_json(value)"
    )


def validate_rows(
    cleaned: DataFrame, lineage_cols: Sequence[str] = DUMP_LINEAGE_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Split cleaned rows into valid rows and rejects. Rejects keep the lineage columns, ``reason`` and ``line``."""
    valid = cleaned.filter("reason is null").drop("reason", "line")
    return valid, cleaned.filter("reason is not null").select(
        *lineage_cols, "reason", "line"
    )


def raise_on_rejects(
    rejected: DataFrame, lineage_cols: Sequence[str] = DUMP_LINEAGE_COLUMNS
) -> None:
    """Raise on the first rejected row. Posts without a URL are expected and are ignored even in strict mode."""
    first_reject = (
        rejected.filter(col("reason") != NO_URL)
        .select(*lineage_cols, "reason")
        .orderBy(*lineage_cols)
        .first()
    )
    if first_reject is not None:
        file, line_no, reason = first_reject
        raise InvalidRecordError(f"{file}, line {line_no}: {reason}")


def project_known_keys(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``value`` struct with the schema's fields, and a reject ``reason`` for lines that are not JSON objects."""
    reason = when(is_json(col("line")), NOT_OBJECT).otherwise(MALFORMED)
    records = parse_lines(lines, schema.names, as_text=_text_column_names(schema))
    return records.withColumn("reason", when(col("value").isNull(), reason))


def fill_falsy_defaults(records: DataFrame, schema: StructType) -> DataFrame:
    """Convert the fields of ``value`` to typed columns. Falsy values get defaults; ``_unfit`` flags invalid values."""
    return _with_typed_columns(
        _with_text_columns(records, _text_column_names(schema)),
        schema,
        _JSON,
        as_text="to_json(v)",
    )


def _with_text_columns(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the plain text columns, reparsing only the rare lines where one of them may hold a non-string value.

    A non-string author becomes null. In other columns, false, 0, [] and {} become empty strings, and any other
    non-string value is flagged as invalid in ``_unfit``.
    """
    non_author_cols = [name for name in names if name != "author"]
    needs_reparse = exists(F.expr(_struct_to_array("value", names)), may_be_no_string)
    records = records.withColumn(
        "_typed", when(needs_reparse, parse_json_object(col("line"), names))
    )

    raw_values = _struct_to_array("value", non_author_cols)
    json_values = (
        f"transform({_struct_to_array('_typed', non_author_cols)}, v -> to_json(v))"
    )
    cleaned_values = f"zip_with({raw_values}, {json_values}, (text, v) -> if(text is not null and {_JSON.is_empty}, '', text))"
    records = records.selectExpr(
        "*",
        "if(_typed is null or schema_of_variant(_typed.author) = 'STRING', value.author, null) as author",
        f"if(_typed is null, {raw_values}, {cleaned_values}) as _texts",
        f"""_typed is not null and exists({json_values}, v -> not ({_JSON.is_empty} or startswith(v, '"'))) as _unfit""",
    )
    return records.withColumns(_array_to_columns("_texts", non_author_cols))


def _with_typed_columns(
    records: DataFrame, schema: StructType, value_format: _ValueFormat, as_text: str
) -> DataFrame:
    """Convert the fields of ``value`` other than plain text to typed columns, flagging invalid values in ``_unfit``.

    Fields of the same type are converted as one array. With an expression per field, codegen would produce a method
    too large for the JVM to compile.
    """
    names_by_type: dict[DataType, list[str]] = {}
    for field in schema:
        if field.name not in _text_column_names(schema):
            names_by_type.setdefault(field.dataType, []).append(field.name)

    array_exprs = []
    columns = {}
    invalid_conditions = ["_unfit"]
    for data_type, names in names_by_type.items():
        array_col = f"_{data_type.typeName()}s"
        text_values = f"transform({_struct_to_array('value', names)}, v -> {as_text})"
        parse_expr = f"if({value_format.is_empty}, {_DEFAULTS.get(data_type, 'null')}, {value_format.readers[data_type]})"
        array_exprs.append(
            f"transform({text_values}, v -> {parse_expr}) as {array_col}"
        )
        columns |= _array_to_columns(array_col, names)
        if data_type in _DEFAULTS:
            invalid_conditions += [f"{name} is null" for name in names]

    # Epochs have no default, so a null epoch is invalid only if its source text was non-empty.
    unparsed_epochs = ", ".join(
        f"if({name} is null, value.{name}, null)" for name in names_by_type[LONG]
    )
    invalid_conditions.append(
        f"exists(transform(array({unparsed_epochs}), v -> {as_text}), v -> not {value_format.is_empty})"
    )
    return (
        records.selectExpr("*", *array_exprs)
        .withColumns(columns)
        .withColumn("_unfit", F.expr(" or ".join(invalid_conditions)))
    )


def _with_reject_reason(
    rows: DataFrame,
    schema: StructType,
    lineage_cols: Sequence[str],
    source_expr: str,
    priority_reasons: Sequence[Column] = (),
) -> DataFrame:
    is_incomplete = F.expr(
        " or ".join(f"{field.name} is null" for field in schema if not field.nullable)
    )
    reason = coalesce(
        *priority_reasons,
        when(col("_unfit"), BAD_VALUE).when(is_incomplete, MISSING_VALUE),
    )
    columns = [
        (
            f"{_strip_nul_chars(name)} as {name}"
            if name in _text_column_names(schema)
            else name
        )
        for name in schema.names
    ]
    line_expr = f"if(reason is null, null, {source_expr}) as line"
    return with_column_computed_once(rows, "reason", reason).selectExpr(
        *lineage_cols, *columns, "reason", line_expr
    )


def _text_column_names(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if field.dataType == TEXT and field.name not in JSON_COLUMNS
    ]


def _strip_nul_chars(expr: str) -> str:
    return f"replace({expr}, chr(0))"


def _struct_to_array(struct_col: str, names: Sequence[str]) -> str:
    return "array(" + ", ".join(f"{struct_col}.{name}" for name in names) + ")"


def _array_to_columns(array_col: str, names: Sequence[str]) -> dict[str, Column]:
    return {name: F.expr(f"{array_col}[{index}]") for index, name in enumerate(names)}
