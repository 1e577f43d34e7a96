"""Single-scan profiling of raw string columns: statistics, type inference and drift detection."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import cleaning, metrics
from tillhouse.functions.parsing import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    TIME_PATTERN,
    matches_pattern,
)
from tillhouse.sources.constants import constant_rows
from tillhouse.sources.scratch import materialize

KINDS = ("missing", "integer", "decimal", "date", "timestamp", "text")

# Candidate types in order of precedence, mapped to the value kinds each can represent.
TYPES = {
    "integer": ("integer",),
    "decimal": ("integer", "decimal"),
    "date": ("date",),
    "timestamp": ("date", "timestamp"),
}

# Payment columns monitored for distribution drift, mapped to their cleaning functions.
DRIFT_COLUMNS = {
    "country_code": cleaning.country_code,
    "currency": cleaning.code,
    "status": cleaning.status,
    "payment_method": cleaning.payment_method,
}

_DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.\d++)?(?:[eE]{INTEGER_PATTERN})?"


def _list_columns(tables: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    return [(table, column) for table, df in tables.items() for column in df.columns]


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot cells into rows of ``weight`` 1, plus a zero-weight row per column so none is lost.

    Rows carry only a column index; :func:`_with_column_names` restores the names at the end.
    """
    column_indexes = {
        column: index for index, column in enumerate(_list_columns(tables))
    }
    unpivoted_dfs = []
    for table, df in tables.items():
        stack_args = (
            arg
            for name in df.columns
            for arg in (F.lit(column_indexes[table, name]), name)
        )
        unpivoted_dfs.append(
            df.select(F.stack(F.lit(len(df.columns)), *stack_args), F.lit(1))
        )
    placeholders_df = constant_rows(
        unpivoted_dfs[0].sparkSession,
        [(index, None, 0) for index in column_indexes.values()],
        "column_no int, value string, weight int",
    )
    return reduce(DataFrame.union, unpivoted_dfs, placeholders_df)


def _with_column_names(
    stats_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    table_names, column_names = map(list, zip(*_list_columns(tables)))
    return stats_df.select(
        F.get(F.lit(table_names), "column_no").alias("table_name"),
        F.get(F.lit(column_names), "column_no").alias("column_name"),
        *stats_df.drop("column_no").columns,
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, exact distinct values and characters per column to validate a load."""
    value_counts_df = (
        _unpivot_tables(tables)
        .groupBy("column_no", "value")
        .agg(F.sum("weight").alias("rows"))
    )
    row_count = F.col("rows")
    stats_df = value_counts_df.groupBy("column_no").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(F.isnull("value"), row_count)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.zeroifnull(F.sum(row_count * F.length("value"))).alias("total_chars"),
    )
    return _with_column_names(stats_df, tables)


def classify_value(value: Column) -> Column:
    """Return the narrowest of :data:`KINDS` that fits a string, ignoring surrounding spaces."""
    first_char_code = F.ascii(F.ltrim(value))
    # The first character identifies most text values, which avoids regex matching.
    may_be_typed = first_char_code.between(ord("+"), ord("9"))
    return (
        F.when(value.isNull() | (F.ltrim(value) == ""), "missing")
        .when(~may_be_typed, "text")
        .when(matches_pattern(value, INTEGER_PATTERN), "integer")
        .when(matches_pattern(value, _DECIMAL_PATTERN), "decimal")
        .when(
            matches_pattern(value, DATE_PATTERN) & value.try_cast("date").isNotNull(),
            "date",
        )
        .when(
            matches_pattern(value, TIME_PATTERN)
            & value.try_cast("timestamp_ntz").isNotNull(),
            "timestamp",
        )
        .otherwise("text")
    )


def column_types(
    tables: Mapping[str, DataFrame], min_coverage_pct: int = 95
) -> DataFrame:
    """Count each column's values by kind and infer the first type meeting ``min_coverage_pct``."""
    by_kind = _unpivot_tables(tables).groupBy(
        "column_no", classify_value(F.col("value")).alias("kind")
    )
    counts_df = (
        by_kind.agg(F.sum("weight").alias("rows"))
        .groupBy("column_no")
        .pivot("kind", list(KINDS))
        .sum("rows")
        .fillna(0)
        .withColumnsRenamed({kind: f"{kind}_count" for kind in KINDS})
    )

    def sum_counts(kinds: tuple[str, ...]) -> Column:
        return sum(F.col(f"{kind}_count") for kind in kinds)

    non_missing = sum_counts(KINDS[1:])
    type_candidates = (
        F.when(
            (non_missing > 0)
            & (100 * sum_counts(kinds) >= min_coverage_pct * non_missing),
            name,
        )
        for name, kinds in TYPES.items()
    )
    return _with_column_names(counts_df, tables).withColumn(
        "inferred_type", F.coalesce(*type_candidates, F.lit("text"))
    )


def delivery_drift(
    export: DataFrame, deliveries: DataFrame, max_drift: float = 0.1
) -> DataFrame:
    """Compare each delivery's value distribution with the full export's, per monitored column.

    ``drift`` is the total variation distance: the fraction of the delivery's rows that would need
    to change for the distributions to match. It detects issues that error counts miss, such as a
    country absent from a delivery. ``unseen_rows`` counts rows whose value is not in the export.
    """
    # Wrap values in a struct to make the join null-safe.
    cleaned_cols = [
        F.struct(clean(F.col(name))).alias(name)
        for name, clean in DRIFT_COLUMNS.items()
    ]
    counts_df = materialize(
        deliveries.unionByName(export, allowMissingColumns=True)
        .select("delivered_on", *cleaned_cols)
        .unpivot("delivered_on", list(DRIFT_COLUMNS), "column_name", "value")
        .groupBy("delivered_on", "column_name", "value")
        .count()
    )
    delivery_counts_df = counts_df.dropna(subset=["delivered_on"])
    baseline_counts_df = counts_df.filter(F.isnull("delivered_on")).select(
        "column_name", "value", F.col("count").alias("usual_count")
    )
    group_keys = ["delivered_on", "column_name"]
    sizes_df = delivery_counts_df.groupBy(*group_keys).agg(
        F.sum("count").alias("row_count")
    )

    # Compare proportions over a common denominator to keep the result exact.
    delivery_size = F.col("row_count").cast("decimal(18)")
    baseline_size = F.lit(export.count()).cast("decimal(18)")
    overlap = F.least(
        F.col("count") * baseline_size, F.zeroifnull("usual_count") * delivery_size
    )
    return (
        delivery_counts_df.join(baseline_counts_df, ["column_name", "value"], "left")
        .join(sizes_df, group_keys)
        .groupBy(*group_keys, "row_count")
        .agg(
            F.sum(F.nvl2("usual_count", F.lit(0), "count")).alias("unseen_rows"),
            metrics.rate(
                delivery_size * baseline_size - F.sum(overlap),
                delivery_size * baseline_size,
            ).alias("drift"),
        )
        .withColumn("drifted", F.coalesce(F.col("drift") > max_drift, F.lit(False)))
    )
