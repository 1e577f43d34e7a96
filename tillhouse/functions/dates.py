"""Date and ``timestamp_ntz`` helpers. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MONTH = "unknown"


def to_date(timestamp_col: str) -> Column:
    """Cast the named timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def date_key(day: Column) -> Column:
    """Return the date as an integer key in YYYYMMDD format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def format_month(day: Column) -> Column:
    """Format the date as ``YYYY-MM``, preserving nulls."""
    return F.substring(day.cast("string"), 1, 7)


def month_partition(day: Column) -> Column:
    """Return the month partition value: ``YYYY-MM``, or ``unknown`` for a null date."""
    return F.coalesce(format_month(day), F.lit(UNKNOWN_MONTH))


def month_index(day: Column) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def week_start(day: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))


def is_weekend(day: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def time_literal(text: str | None) -> Column:
    """Create a ``timestamp_ntz`` literal.

    Takes a string because a Python ``datetime`` would be shifted by the session time zone.
    """
    return F.lit(text).cast("timestamp_ntz")


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval from the Unix epoch to the timestamp."""
    return timestamp - time_literal("1970-01-01")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds. Avoids ``timestampdiff``, which uses the session time zone."""
    return interval.cast("bigint")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the timestamp's bucket index, for buckets of the given width in seconds."""
    return F.floor(interval_to_seconds(interval_since_epoch(timestamp)) / seconds)
