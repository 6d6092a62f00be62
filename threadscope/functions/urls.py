"""URL normalization and parsing for join keys and filters. All expressions are case-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    rtrim,
    substr,
    substring_index,
    when,
)

_PREFIX_PATTERN = r"^(?:http://)?(?:https://)?(?:www\.)?"

# Matches a dotted host after an optional scheme and "www.". Java's \w is ASCII-only, hence the explicit classes. Labels
# are matched by one character class, because a repeated group recurses once per dot and can overflow the stack.
_WORD_CHARS = r"\p{L}\p{N}_"
_HOST_PATTERN = rf"^((?:https?://)?(?:www\.)?)([{_WORD_CHARS}-][{_WORD_CHARS}.-]*\.[{_WORD_CHARS}]+)"

# A dot within this many trailing characters is assumed to start a file extension.
_EXTENSION_WINDOW_CHARS = 6


def strip_prefixes(url: Column) -> Column:
    """Remove a leading ``http://``, then ``https://``, then ``www.``."""
    return regexp_replace(url, _PREFIX_PATTERN, "")


def strip_trailing_slashes(url: Column) -> Column:
    return rtrim(url, lit("/"))


def strip_query(url: Column) -> Column:
    """Return the part of the URL before the first ``?``."""
    return substring_index(url, "?", 1)


def normalize_path(url: Column) -> Column:
    """Replace ``/./`` with ``/`` in one pass, then trim slashes, colons and spaces from both ends."""
    return btrim(replace(url, lit("/./"), lit("/")), lit("/: "))


def normalize_submission_url(url: Column) -> Column:
    """Normalize a post URL for storage, preserving the query string and fragment; null for an empty URL."""
    return when(url != "", strip_trailing_slashes(strip_prefixes(url)))


def normalize_article_url(url: Column) -> Column:
    """Normalize an article URL for storage; null for an empty URL.

    This trims more than :func:`normalize_submission_url`, so a few posts fail to join to their article. Stored hashes
    depend on both normalizations.
    """
    return when(url != "", normalize_path(strip_prefixes(url)))


def ensure_scheme(url: Column) -> Column:
    """Build the request URL by prepending ``https://`` unless it already starts with ``http``."""
    return when(url.startswith("http"), url).otherwise(concat(lit("https://"), url))


def url_hash(url: Column) -> Column:
    """Hash a URL into the fixed-width join key for posts and articles."""
    return md5(url)


def _extract_host_group(url: Column, group: int) -> Column:
    """Extract a ``_HOST_PATTERN`` group, stopping at the first ``..`` because host labels cannot be empty."""
    return regexp_extract(substring_index(url, "..", 1), _HOST_PATTERN, group)


def url_domain(url: Column) -> Column:
    """Extract the leading dotted host, including subdomains but not the scheme, ``www.`` or port; null if missing."""
    return nullif(_extract_host_group(url, 2), lit(""))


def minimal_url(url: Column) -> Column:
    """Strip everything before the domain; null if the URL has no domain."""
    return when(
        url_domain(url).isNotNull(),
        substr(url, length(_extract_host_group(url, 1)) + 1),
    )


def has_extension(url: Column) -> Column:
    """Return whether the URL appears to end in a file extension. Also true for ``.html`` pages and bare hosts."""
    return right(url, lit(_EXTENSION_WINDOW_CHARS)).contains(".")
