"""Parse exported strings into typed values. Invalid values become null.

Each parser validates the format before casting. Spark's casts are too permissive (``2024`` would
parse as a timestamp) and incur the cost of an exception for every rejected value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = DATE_PATTERN + r"[ T]\d\d:\d\d:\d\d"
INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Strings parsed as true; all other values are false.
TRUE_VALUES = ("1", "t", "true", "y", "yes")


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``, ignoring surrounding spaces."""
    return text.rlike(rf"^ *+{pattern} *+\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(matches_pattern(text, pattern), text.try_cast(data_type))


def read_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` as ``timestamp_ntz``, allowing ``T`` and fractional seconds."""
    return _cast_if_matches(text, TIME_PATTERN + r"(?:\.\d++)?", "timestamp_ntz")


def read_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a date."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a number as the given decimal type, rounding ties away from zero."""
    # Cast extreme exponents via double, which gives 0 or infinity; decimal would expand every digit.
    number = F.when(
        text.rlike(r"[eE][+-]?0*+\d{5}"), text.try_cast("double").try_cast(data_type)
    )
    return F.when(
        matches_pattern(text, NUMBER_PATTERN),
        number.otherwise(text.try_cast(data_type)),
    )


def read_flag(text: Column) -> Column:
    """Parse a boolean flag, treating null and unrecognized values as false."""
    return F.coalesce(F.lower(F.trim(text)).isin(*TRUE_VALUES), F.lit(False))


def is_non_empty(text: Column) -> Column:
    """Check whether the string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")
