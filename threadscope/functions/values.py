"""Parse typed values from JSON and CSV strings. Invalid input yields null instead of raising an error."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    ltrim,
    replace,
    schema_of_variant,
    substring,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON parsers ignore anything after the first value. To detect trailing content, the input is wrapped in an
# array with this sentinel as its second element: extra content either invalidates the array or displaces the sentinel.
_END_SENTINEL = "end_of_text_728104593617"


def replace_nul_chars(text: Column, replacement: str = "") -> Column:
    """Replace U+0000, which many downstream tools cannot store."""
    return replace(text, lit("\0"), lit(replacement))


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return ltrim(line, lit(" \t")) == ""


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type."""
    return get(
        _parse_with_sentinel(text, f'"{_END_SENTINEL}"', "string"), 1
    ).eqNullSafe(_END_SENTINEL)


def parse_json_value(text: Column) -> Column:
    """Parse the text as a variant; null unless it is exactly one JSON value."""
    elements = _parse_with_sentinel(text, f'"{_END_SENTINEL}"', "variant")
    return _get_first_if_sentinel_follows(
        elements, lambda element: element.cast("string") == _END_SENTINEL
    )


def parse_json_object(
    text: Column, keys: Sequence[str], string_keys: Sequence[str] = ()
) -> Column:
    """Parse the text into a struct with one variant field per key; null unless it is exactly one JSON object.

    Missing keys yield null fields. Keys in ``string_keys`` are parsed as strings instead, which is faster but loses
    their JSON type: see :func:`may_be_no_string`.
    """
    fields = ", ".join(
        f"`{key}`: {'string' if key in string_keys else 'variant'}" for key in keys
    )
    elements = _parse_with_sentinel(
        text,
        f'{{"{_END_SENTINEL}":true}}',
        f"struct<{fields}, {_END_SENTINEL}: boolean>",
    )
    return _get_first_if_sentinel_follows(
        elements, lambda element: element[_END_SENTINEL]
    )


def may_be_no_string(text: Column) -> Column:
    """Return whether a value parsed as a string could have been a JSON boolean, number, object or array."""
    return text.rlike(
        r"""^(?:(?:true|false|-?[0-9][-+.eE0-9]*)\z|\{|\[\s*[-0-9"{\[\]tfn])"""
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    types_by_prefix = expr(
        "map('ST', 'string', 'BO', 'boolean', 'VO', 'null', 'AR', 'array', 'OB', 'object')"
    )
    schema_prefix = substring(schema_of_variant(value), 1, 2)
    return coalesce(try_element_at(types_by_prefix, schema_prefix), lit("number"))


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def ensure_json(text: Column) -> Column:
    """Encode non-JSON text as a JSON string, leaving valid JSON and nulls unchanged."""
    is_null_or_json = text.isNull() | text.isin("{}", "[]") | is_json(text)
    return when(is_null_or_json, text).otherwise(to_json(text.cast("variant")))


def parse_integer(
    text: Column, data_type: DataType | str, max_digits: int | None = None
) -> Column:
    """Parse decimal digits with an optional minus sign and ``.0`` suffix; null if invalid or out of range."""
    is_integer = text.rlike(rf"^-?[0-9]{{1,{max_digits or ''}}}(?:\.0)?\z")
    return when(is_integer, substring_index(text, ".", 1).try_cast(data_type))


def _parse_with_sentinel(text: Column, sentinel_json: str, element_type: str) -> Column:
    return from_json(
        concat(lit("["), text, lit(f",{sentinel_json}]")),
        f"array<{element_type}>",
        _STRICT_JSON_OPTIONS,
    )


def _get_first_if_sentinel_follows(
    elements: Column, is_sentinel: Callable[[Column], Column]
) -> Column:
    # Bind the parsed array to a lambda variable so that the sentinel check does not parse the JSON again.
    return transform(
        array(elements),
        lambda parsed: when(is_sentinel(get(parsed, 1)), get(parsed, 0)),
    )[0]
