"""Conversions between epoch seconds and UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    greatest,
    hour,
    least,
    lit,
    minute,
    regexp_extract,
    second,
    substring,
    substring_index,
    trunc,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400

# Pages report placeholder dates such as 0001-01-01 or 1753-01-01, so dates before this cutoff are treated as invalid.
EARLIEST_PLAUSIBLE_DATE = "1900-01-01"

# Partition column for stored tables.
STORED_MONTH = "stored_month"

# 2100-01-01 in epoch seconds.
_MAX_PARTITION_EPOCH = 4_102_444_800


def date_to_epoch(date: Column) -> Column:
    """Convert a date or ``YYYY-MM-DD`` string to epoch seconds at midnight UTC."""
    return unix_date(date.cast("date")).cast("long") * SECONDS_PER_DAY


def timestamp_to_epoch(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch seconds. Fractional seconds are floored."""
    return (
        date_to_epoch(timestamp)
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )


def epoch_to_day(epoch: Column) -> Column:
    return date_from_unix_date(floor(epoch / SECONDS_PER_DAY).try_cast("int"))


def epoch_to_month(epoch: Column) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return trunc(epoch_to_day(epoch), "month")


def format_month(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def partition_month(epoch: Column) -> Column:
    """Return a row's month partition value. Out-of-range epochs are clamped to limit the number of partitions."""
    clamped_epoch = least(greatest(epoch, lit(0)), lit(_MAX_PARTITION_EPOCH))
    return format_month(epoch_to_day(clamped_epoch))


def parse_dump_month(file_name: Column) -> Column:
    """Parse the first ``YYYY-MM`` in a file name as the first day of that month; null if missing or invalid."""
    month = regexp_extract(file_name, r"[0-9]{4}-[0-9]{2}", 0)
    return when(
        substring(month, 6, 2).between("01", "12"),
        concat(month, lit("-01")).cast("date"),
    )


def is_plausible_date(timestamp: Column) -> Column:
    return timestamp >= lit(EARLIEST_PLAUSIBLE_DATE).cast("timestamp_ntz")
