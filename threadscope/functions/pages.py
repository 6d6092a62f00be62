"""Extract the title, paragraphs and publish date from HTML pages, tolerating malformed markup.

An unclosed paragraph ends with its parent element, so parsing requires a stack of open elements. Spark has no built-in
expression for that, so this is the only per-page step that runs in Python, as an Arrow UDF.
"""

import html
import re
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from threadscope.functions.values import REPLACEMENT_CHAR
from threadscope.schemas import TIME, optional

_CONTENT_SCHEMA = StructType(
    [
        optional("article_title"),
        optional("article_text"),
        optional("date_published", TIME),
    ]
)
_PUBLISHED_TIME_PROPERTY = "article:published_time"

# Boilerplate elements hold no article content; void elements have no end tag.
_BOILERPLATE_TAGS = frozenset(("nav", "footer"))
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Matches a comment, a whole script or style element, a tag (end-tag slash, name, attributes), or a declaration.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Validate the format first, because datetime.fromisoformat accepts any separator between the date and the time.
_ISO_DATETIME_PATTERN = re.compile(
    r"\d{4}-?(?:\d\d-?\d\d|W\d\d-?\d)(?:[Tt ]\d[\d:.,]*(?:Z|[+-][\d:]+)?)?", re.ASCII
)


def extract_page_content(page_html: Column) -> Column:
    """Return a struct of ``article_title``, ``article_text`` and ``date_published``. Missing values are '' or null."""

    @arrow_udf(_CONTENT_SCHEMA)
    def parse_pages(pages: pa.Array) -> pa.Array:
        fields = zip(
            _CONTENT_SCHEMA.names, (pa.string(), pa.string(), pa.timestamp("us"))
        )
        return pa.array(
            [parse_page(page or "") for page in pages.to_pylist()], pa.struct(fields)
        )

    return parse_pages(page_html)


def parse_page(page_html: str) -> tuple[str, str, datetime | None]:
    """Parse an HTML page into its title, text and publish date."""
    parser = _PageParser()
    tokens = _MARKUP_PATTERN.split(page_html)
    for is_end_tag, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add(text)
    paragraphs = filter(None, map(_normalize_text, parser.paragraphs))
    return (
        _normalize_text(parser.title or []),
        "\n\n".join(paragraphs),
        _parse_utc_datetime(parser.published or ""),
    )


class _PageParser:
    """Tracks open elements and collects the text fragments of the title and paragraphs."""

    def __init__(self):
        self.title: list[str] | None = None
        self.paragraphs: list[list[str]] = []
        self.published: str | None = None
        self._stack: list[str] = []
        self._n_open: defaultdict[str, int] = defaultdict(int)
        # Stack depth of the current boilerplate, title or paragraph element; None when not inside one.
        self._furniture_at = self._title_at = self._paragraph_at = None

    def start(self, tag: str, attributes: str) -> None:
        is_content = self._furniture_at is None
        if tag == "p" and is_content:
            self._paragraph_at = len(self._stack)
            self.paragraphs.append([])
        elif tag == "br":
            self.add(" ")
        elif (
            tag == "meta"
            and is_content
            and self.published is None
            and _PUBLISHED_TIME_PROPERTY in attributes
        ):
            self.published = _extract_published_time(attributes)
        elif tag not in _VOID_TAGS and not _is_self_closing(attributes):
            if is_content and tag in _BOILERPLATE_TAGS:
                self._furniture_at = len(self._stack)
            elif is_content and tag == "title" and self.title is None:
                self.title, self._title_at = [], len(self._stack)
            self._stack.append(tag)
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        """Close an element and any unclosed descendants. Unmatched end tags are ignored."""
        if tag == "p" and self._furniture_at is None:
            while (
                self._paragraph_at is not None and len(self._stack) > self._paragraph_at
            ):
                self._close_innermost()
            self._paragraph_at = None
        elif self._n_open[tag]:
            while self._close_innermost() != tag:
                pass

    def add(self, text: str) -> None:
        if self._furniture_at is None:
            if self._paragraph_at is not None:
                self.paragraphs[-1].append(text)
            if self._title_at is not None:
                self.title.append(text)

    def _close_innermost(self) -> str:
        if len(self._stack) == self._paragraph_at:
            self._paragraph_at = None
        tag = self._stack.pop()
        self._n_open[tag] -= 1
        if len(self._stack) == self._furniture_at:
            self._furniture_at = None
        if len(self._stack) == self._title_at:
            self._title_at = None
        return tag


def _normalize_text(pieces: list[str]) -> str:
    text = html.unescape("".join(pieces)).replace("\0", REPLACEMENT_CHAR)
    for whitespace_char in "\t\n\f\r":
        text = text.replace(whitespace_char, " ")
    text = text.strip(" ")
    return " ".join(filter(None, text.split(" "))) if "  " in text else text


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends with a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and all(
        match.end() < len(attributes)
        for match in _ATTRIBUTE_PATTERN.finditer(attributes)
    )


def _extract_published_time(attributes: str) -> str | None:
    """Extract the publish time from a meta tag's attributes, using the first occurrence of a duplicate attribute."""
    values = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }
    return (
        html.unescape(values.get("content", ""))
        if values.get("property") == _PUBLISHED_TIME_PROPERTY
        else None
    )


def _parse_utc_datetime(text: str) -> datetime | None:
    if not _ISO_DATETIME_PATTERN.fullmatch(text.strip()):
        return None
    try:
        timestamp = datetime.fromisoformat(text.strip())
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
    except (ValueError, OverflowError):
        return None
