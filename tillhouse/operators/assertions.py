"""Generic data quality checks. Each returns its violations, so an empty result means it passed."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillhouse.operators.joins import broadcast_or_shuffle
from tillhouse.operators.key_sets import contiguous_range
from tillhouse.operators.sizes import input_bytes, broadcast_threshold

_CELL_COLUMNS = ["column_name", "column_value"]


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return (
        df.dropna(subset=[column])
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _as_findings(value_counts: DataFrame, column: str) -> DataFrame:
    return value_counts.select(
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("column_value"),
        "occurrences",
    )


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``column_value``, dropping nulls."""
    stack_args = (
        expr for name in columns for expr in (F.lit(name), F.col(name).cast("string"))
    )
    return df.select(
        F.stack(F.lit(len(columns)), *stack_args).alias(*_CELL_COLUMNS)
    ).dropna()


def orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Run the :func:`orphan_values` check for several foreign keys in a single scan.

    Each key must have the same name in its parent table. If ``df`` is large and a parent's keys
    are contiguous, a range check replaces the join.
    """
    is_large = input_bytes(df) > broadcast_threshold(df.sparkSession)
    parent_keys = []
    for key, parent in parents.items():
        is_bigint_key = (
            df.schema[key].dataType == parent.schema[key].dataType == LongType()
        )
        if is_large and is_bigint_key and (key_range := contiguous_range(parent, key)):
            df = df.withColumn(key, F.when(~F.col(key).between(*key_range), F.col(key)))
        else:
            parent_keys.append(unpivot_columns(parent, [key]))
    key_counts = (
        unpivot_columns(df, list(parents))
        .groupBy(*_CELL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    if not parent_keys:
        return key_counts
    return key_counts.join(
        broadcast_or_shuffle(reduce(DataFrame.union, parent_keys)),
        _CELL_COLUMNS,
        "left_anti",
    )


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once."""
    return _as_findings(
        _count_occurrences(df, column).filter(F.col("occurrences") > 1), column
    )


def unexpected_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Return the non-null values that are not in ``accepted``."""
    return _as_findings(
        _count_occurrences(df.filter(~F.col(column).isin(*accepted)), column), column
    )


def orphan_values(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null values missing from ``parent``, aggregating first to avoid join skew."""
    parent_keys = broadcast_or_shuffle(parent.select(F.col(parent_key).alias(column)))
    return _as_findings(
        _count_occurrences(df, column).join(parent_keys, column, "left_anti"), column
    )


def null_cells(
    df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row per null in ``columns``, identified by ``column_name``, in a single scan."""
    has_null = reduce(operator.or_, (F.isnull(name) for name in columns))
    null_cols = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    return df.filter(has_null).select(
        *passthrough_cols, F.explode(null_cols).alias("column_name")
    )
