"""Running aggregates that avoid sorting a whole table or a skewed group in a single task.

A plain window processes each of its partitions in one task. Here the rows are first
range-partitioned into roughly equal ranges, one per task. Each range is aggregated independently
and then combined with an offset computed from the per-range totals. Unlike with
``repartitionByRange``, the bounds are literals in the plan, so a retried task gets the same rows.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillhouse.operators.sizes import ROWS_PER_TASK

# Target one range per core, adjusted so that ranges are neither very small nor very large.
MIN_ROWS_PER_RANGE = 25_000
MAX_ROWS_PER_RANGE = ROWS_PER_TASK
MAX_RANGES = 2**17
SAMPLES_PER_RANGE = 200
MAX_SAMPLES = 1_000_000

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = F.asc

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(self.direction, order_by)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum the preceding rows, or return 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def min_before(value: Column) -> RunningAggregate:
    """Return the minimum non-null value over the preceding rows."""
    return RunningAggregate(value, F.min, F.least)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum non-null value over the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Return the minimum non-null value over the following rows."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def with_running(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add one column per running aggregate, in ascending order with nulls first.

    Rows that tie on all partition and sort columns go to one task in nondeterministic order, so end
    ``order_by`` with a unique tiebreaker. Range bounds are sampled eagerly. If ``df`` is expensive
    to compute, pass a materialized DataFrame with a similar key distribution as ``sample_from``.
    """
    key = F.struct(*partition_by, *order_by)
    keyed = df.withColumn("_key", key)
    bounds = _sample_range_bounds(df if sample_from is None else sample_from, key)
    ranged = _with_range(keyed, bounds)
    window_keys = [*partition_by, "_range"]
    partials = ranged.repartitionById(len(bounds) + 1, "_range").withColumns(
        {
            name: agg.over(agg.value, window_keys, order_by)
            for name, agg in aggregates.items()
        }
    )
    bounds_array = _bounds_literal(bounds, keyed.schema["_key"].dataType)
    offsets = F.broadcast(
        _compute_range_offsets(ranged, aggregates, partition_by, bounds_array)
    )
    return partials.join(
        offsets, F.struct(*window_keys) == F.col("_piece"), "left"
    ).select(
        *df.columns,
        *(
            agg.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_dense_key(
    df: DataFrame,
    name: str,
    order_by: str,
    after: int = 0,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at ``after + 1``."""
    counted = with_running(
        df, {name: count_before()}, [order_by], sample_from=sample_from
    )
    return counted.select((F.col(name) + (after + 1)).alias(name), *df.columns)


def join_with_dense_key(
    df: DataFrame, name: str, order_by: str, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``join_fn(with_dense_key(df, name, order_by))``, where ``join_fn`` is a left join.

    The join runs first, so no task holds the join's other side while sorting a range, and the
    result is ordered even if the join shuffles. Range sizes are counted on the materialized ``df``.
    """
    key = F.struct(order_by)
    bounds = _sample_range_bounds(df, key)
    range_counts = (
        _with_range(df.select(key.alias("_key")), bounds).groupBy("_range").count()
    )
    offset = F.zeroifnull(count_before().over(F.col("count"), [], ["_range"]))
    offsets = F.broadcast(range_counts.select("_range", offset.alias("_earlier")))

    # The row id gives duplicate input rows separate keys, while one row's join matches share a key.
    joined = join_fn(df.withColumn("_row", F.monotonically_increasing_id()))
    rank_in_range = F.dense_rank().over(
        Window.partitionBy("_range").orderBy(order_by, "_row")
    )
    return (
        _with_range(joined.withColumn("_key", key), bounds)
        .repartitionById(len(bounds) + 1, "_range")
        .withColumn(name, rank_in_range)
        .join(offsets, "_range", "left")
        .select(
            (F.col("_earlier") + F.col(name)).alias(name), *joined.drop("_row").columns
        )
    )


def _sample_range_bounds(df: DataFrame, key: Column) -> list[str]:
    """Sample sorted boundary keys that split the rows into a power-of-two number of ranges.

    The keys are serialized as JSON so that every type round-trips through the driver exactly.
    """
    row_count = max(df.count(), 1)
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_ranges = max(
        2, min(cores, row_count / MIN_ROWS_PER_RANGE), row_count / MAX_ROWS_PER_RANGE
    )
    num_ranges = min(2 ** math.ceil(math.log2(target_ranges)), MAX_RANGES)
    sample_size = min(SAMPLES_PER_RANGE * num_ranges, MAX_SAMPLES)

    keys = df.select(key.alias("key"))
    sampled = keys.sample(min(1.0, sample_size / row_count), seed=0).limit(
        2 * sample_size
    )
    # This unpartitioned window sees only the capped sample, and only the bounds are collected.
    tiled = sampled.withColumn("tile", F.ntile(num_ranges).over(Window.orderBy("key")))
    tile_mins = (
        tiled.groupBy("tile").agg(F.to_json(F.min("key"), _JSON_OPTIONS)).collect()
    )
    lower_bounds = [key_json for _, key_json in sorted(tile_mins)] or ["{}"]
    return lower_bounds[1:] + lower_bounds[-1:] * (num_ranges - len(lower_bounds))


def _bounds_literal(bounds: Sequence[str], key_type: DataType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(bounds)}]"), ArrayType(key_type), _JSON_OPTIONS
    )


def _with_range(keyed: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Replace ``_key`` with its ``_range`` by binary search, one compiled projection per step.

    Each step embeds only the bounds it can reach, so every bound appears in the plan once.
    """
    key_type = keyed.schema["_key"].dataType
    node = F.col("_node")
    search_df = keyed.withColumn("_node", F.lit(0))
    stride = len(bounds) + 1
    while stride := stride // 2:
        pivots = _bounds_literal(bounds[stride - 1 :: 2 * stride], key_type)
        goes_right = (F.col("_key") >= F.get(pivots, node)).cast("int")
        search_df = search_df.withColumn("_node", 2 * node + goes_right)
    # The explode prevents the optimizer from inlining the steps into a single expression.
    return search_df.withColumn("_range", F.explode(F.array(node))).drop(
        "_key", "_node"
    )


def _compute_range_offsets(
    ranged: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    partition_by: Sequence[str],
    bounds: Column,
) -> DataFrame:
    """Compute the offset of each (group, range) pair, ``_piece``, from the group's other ranges.

    Only groups that span a range bound need offsets, so there are at most ``2 * MAX_RANGES`` rows.
    """
    if partition_by:
        group = F.struct(*partition_by)
        bounds_df = ranged.sparkSession.range(0, 1, 1, 1).select(F.inline(bounds))
        boundary_groups = F.broadcast(bounds_df.select(group.alias("_group")))
        ranged = ranged.join(boundary_groups, group == F.col("_group"), "left_semi")
    totals = ranged.groupBy(*partition_by, "_range").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    return totals.select(
        F.struct(*partition_by, "_range").alias("_piece"),
        *(
            agg.over(F.col(name), partition_by, ["_range"]).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
