"""Joins that broadcast inputs measured to be small and otherwise salt hot keys to handle skew."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizes import is_compact, is_small, estimate_num_partitions
from tillhouse.sources.scratch import materialize

ROWS_PER_SALT = 100_000
SAMPLED_ROWS_PER_SALT = 50
MAX_SALTS = 100_000
MAX_HOT_KEYS = 10_000
# A broadcast id/key pair takes about 130 bytes as a row but under 40 as a map entry.
MAX_UNPACKED_IDS = 100_000
IDS_PER_MAP = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise return it unchanged."""
    return F.broadcast(df) if is_small(df) else df


def broadcast_or_shuffle(dimension: DataFrame) -> DataFrame:
    """Broadcast a small dimension; sort-merge a large one that compact files could make look small."""
    if is_small(dimension):
        return F.broadcast(dimension)
    return dimension.hint("merge") if is_compact(dimension) else dimension


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: str,
    where: Column | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join a dimension to facts whose join key may be arbitrarily skewed.

    A small dimension is broadcast; a large one uses :func:`salted_lookup`. ``where`` is an
    additional join condition.
    """
    if is_small(dimension):
        return _left_join(facts, F.broadcast(dimension), on, where)
    sample_from = facts if sample_from is None else sample_from
    # By default Spark picks the join strategy by file size and would broadcast millions of keys.
    num_partitions = (
        estimate_num_partitions(sample_from, dimension)
        if is_compact(dimension)
        else None
    )
    return salted_lookup(
        facts, dimension, on, spread_by, where, sample_from, num_partitions
    )


def lookup_key(
    facts: DataFrame, keys: DataFrame, spread_by: str, sample_from: DataFrame
) -> DataFrame:
    """Like :func:`lookup`, for a materialized two-column ``keys`` table of (id, surrogate key).

    Every task holds the full broadcast, so large id sets are hash-bucketed into small maps.
    """
    (id_col, key_col), num_keys = keys.columns, keys.count()
    if not is_small(keys, num_keys):
        num_partitions = estimate_num_partitions(sample_from, keys)
        return salted_lookup(
            facts, keys, [id_col], spread_by, None, sample_from, num_partitions
        )
    if num_keys <= MAX_UNPACKED_IDS:
        return _left_join(facts, F.broadcast(keys), [id_col], None)

    bucket = F.pmod(F.xxhash64(id_col), F.lit(num_keys // IDS_PER_MAP + 1))
    # Map keys must be unique, so each duplicate id goes into a separate map and still matches.
    occurrence = F.row_number().over(
        Window.partitionBy("_bucket", id_col).orderBy(key_col)
    )
    maps = (
        keys.filter(F.col(id_col).isNotNull())
        .withColumn("_bucket", bucket)
        .repartition(estimate_num_partitions(keys), "_bucket")
        .withColumn("_repeat", occurrence)
        .groupBy("_bucket", "_repeat")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(id_col, key_col))).alias("_keys")
        )
        .drop("_repeat")
    )
    has_id = F.map_contains_key("_keys", F.col(id_col))
    joined = _left_join(
        facts.withColumn("_bucket", bucket), F.broadcast(maps), ["_bucket"], has_id
    )
    return joined.select(
        *facts.columns, F.try_element_at("_keys", id_col).alias(key_col)
    )


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: str,
    where: Column | None = None,
    sample_from: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Left-join with a shuffle, salting the hot keys of the facts to avoid skew.

    Facts with a hot key are salted by a hash of ``spread_by``, and the matching dimension rows are
    replicated per salt. Pass ``sample_from`` to detect hot keys when the facts are streaming or
    expensive to recompute. ``num_partitions`` forces a shuffle hash join, so each task holds only
    its partition of the dimension and the facts are not sorted; otherwise Spark picks the strategy.
    """
    hot_keys = F.broadcast(
        find_hot_keys(facts if sample_from is None else sample_from, on)
    )
    salted = _add_salt(facts, hot_keys, on, spread_by)
    replicated = _replicate_per_salt(dimension, hot_keys, on)
    join_keys = [*on, "_salt"]
    if num_partitions:
        salted = salted.repartition(num_partitions, *join_keys)
        replicated = replicated.repartition(num_partitions, *join_keys).hint(
            "shuffle_hash"
        )
    return _left_join(salted, replicated, join_keys, where).drop("_salt")


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two tables whose join key may be skewed on either or both sides.

    A small side is broadcast. Otherwise hot keys are salted on both sides, by ``left_id`` and
    ``right_id``, and each side is replicated across the other's salts so that every matching pair
    is joined exactly once. The tables must share no columns other than the join keys.
    """
    if is_small(right):
        return left.join(F.broadcast(right), list(on))
    if is_small(left):
        return F.broadcast(left).join(right, list(on))
    left_hot_keys, right_hot_keys = (
        F.broadcast(find_hot_keys(side, on)) for side in (left, right)
    )
    left = _add_salt(left, left_hot_keys, on, left_id).withColumnRenamed(
        "_salt", "_line"
    )
    right = _replicate_per_salt(right, left_hot_keys, on).withColumnRenamed(
        "_salt", "_line"
    )
    left, right = _replicate_per_salt(left, right_hot_keys, on), _add_salt(
        right, right_hot_keys, on, right_id
    )
    return left.join(right, [*on, "_line", "_salt"]).drop("_line", "_salt")


def _left_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], where: Column | None
) -> DataFrame:
    key_aliases = {key: f"_dimension_{key}" for key in on}
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    join_condition = reduce(operator.and_, conditions)
    joined = facts.join(
        dimension.withColumnsRenamed(key_aliases), join_condition, "left"
    )
    return joined.drop(*key_aliases.values())


def find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the most frequent keys and the number of salts (``_salts``) each one needs.

    Sampling affects only how rows are distributed, never the join result. The output is
    materialized so that both sides of a join see the same hot keys. A key dropped by the limit
    accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    num_salts = F.least(
        F.ceil(F.col("count") / SAMPLED_ROWS_PER_SALT), F.lit(MAX_SALTS)
    )
    return materialize(
        facts.select(*on)
        .sample(min(1.0, SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT), seed=0)
        .dropna()
        .groupBy(*on)
        .count()
        .filter(num_salts > 1)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(*on, num_salts.alias("_salts"))
    )


def _add_salt(
    facts: DataFrame, hot_keys: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    # Null keys never match, so their rows can go to any partition.
    has_null = reduce(operator.or_, (F.col(key).isNull() for key in on))
    num_salts = F.when(has_null, MAX_SALTS).otherwise(F.coalesce("_salts", F.lit(1)))
    salt = F.pmod(F.xxhash64(spread_by), num_salts)
    return facts.join(hot_keys, list(on), "left").select(
        *facts.columns, salt.alias("_salt")
    )


def _replicate_per_salt(
    dimension: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    salts = F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)
    return dimension.join(hot_keys, list(on), "left").select(
        *dimension.columns, F.explode(salts).alias("_salt")
    )
