"""Exact distinct counts and range checks on integer keys, using bitmaps instead of a row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_counts(
    df: DataFrame, group_by: Sequence[str], keys: Mapping[str, str]
) -> DataFrame:
    """Count distinct non-null integers per group; ``keys`` maps output names to input columns.

    Keys are packed into 64-bit bitmaps, so a task holds and shuffles up to 64 times fewer rows than
    with ``count_distinct``, and never more.
    """
    exploded = df.select(
        *group_by, F.posexplode(F.array(*keys.values())).alias("_column", "_key")
    )
    bit_counts = exploded.groupBy(*group_by, "_column", F.shiftright("_key", 6)).agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(_key & 63))"))).alias("_keys")
    )
    return bit_counts.groupBy(*group_by).agg(
        *(
            F.zeroifnull(
                F.sum(F.when(F.col("_column") == index, F.col("_keys")))
            ).alias(name)
            for index, name in enumerate(keys)
        )
    )


def contiguous_range(df: DataFrame, key: str) -> tuple[int, int] | None:
    """Return the (min, max) of an integer column, or ``None`` if it is empty or has gaps."""
    low, high = df.agg(F.min(key), F.max(key)).first()
    (count,) = distinct_counts(df, [], {"count": key}).first()
    return (low, high) if count and count == high - low + 1 else None
