"""OLAP cube over the star schema by month, weekend flag, merchant category and VIP level."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates, metrics, money
from tillhouse.functions.cleaning import SUCCESS
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.sizes import ROWS_PER_TASK
from tillhouse.sources.scratch import materialize

# The bit each dimension sets in ``rollup_level`` when it is rolled up.
GROUPING_BITS = {"created_month": 8, "is_weekend": 4, "category": 2, "vip_level": 1}
_ADDITIVE_MEASURES = ("payments", "success_payments", "gmv_usd")


def gmv_cube(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute payment counts, exact distinct paying users and GMV for all 16 grouping sets.

    A plain ``cube`` with a distinct count would shuffle every payment 16 times. Instead, additive
    measures are pre-aggregated to the finest grain before cubing, and distinct users are counted
    separately with one extra shuffle.
    """
    created_date = dates.to_date("created_at")
    merchant_categories = merchants.select("merchant_id", "category")
    per_user = materialize(
        lookup(
            payments,
            merchant_categories,
            ["merchant_id"],
            "payment_id",
            sample_from=sample_from,
        )
        .groupBy(
            "user_id",
            F.trunc(created_date, "month").alias("created_month"),
            dates.is_weekend(created_date).alias("is_weekend"),
            "category",
        )
        .agg(
            metrics.payments().alias("payments"),
            metrics.payments(SUCCESS).alias("success_payments"),
            metrics.gmv().alias("gmv_usd"),
        )
        .join(
            broadcast_if_small(users.select("user_id", "vip_level")), "user_id", "left"
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in _ADDITIVE_MEASURES]
    totals = (
        per_user.groupBy(*GROUPING_BITS)
        .agg(*sum_exprs)
        .cube(*GROUPING_BITS)
        .agg(F.grouping_id().cast("int").alias("rollup_level"), *sum_exprs)
    )
    return (
        totals.unionByName(_count_paying_users(per_user), allowMissingColumns=True)
        .groupBy("rollup_level", *GROUPING_BITS)
        .agg(
            *sum_exprs[:2],
            F.zeroifnull(F.sum("paying_users")).alias("paying_users"),
            money.zero_if_null(F.sum("gmv_usd")).alias("gmv_usd"),
        )
        .withColumn("created_month", dates.format_month(F.col("created_month")))
    )


def _count_paying_users(per_user: DataFrame) -> DataFrame:
    """Return partial counts that sum to the distinct paying user count of each cube cell."""
    payers = per_user.filter(F.isnotnull("vip_level") & (F.col("success_payments") > 0))
    # Co-locate each user's few rows first, so exploding and deduplicating needs no further shuffle.
    base_grain = payers.select(
        "user_id", *GROUPING_BITS, F.lit(0).alias("rollup_level")
    )
    # Spark would size partitions by shuffle bytes, which do not account for the explode.
    levels = range(0, 16, 2)
    parallelism = per_user.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(payers.count() * len(levels) / ROWS_PER_TASK)
    )
    counts_by_tier = (
        _roll_up(base_grain.repartition(num_partitions, "user_id"), levels)
        .distinct()
        .groupBy("rollup_level", *GROUPING_BITS)
        .agg(F.count(F.lit(1)).alias("paying_users"))
    )
    # Each user has one VIP tier, so distinct counts are additive across tiers.
    return _roll_up(counts_by_tier, (0, GROUPING_BITS["vip_level"]))


def _roll_up(df: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Explode each row into one row per level, setting the rolled-up dimensions to null."""
    level = F.col("rollup_level") + F.col("added")
    masked_dims = {
        name: F.when(level.bitwiseAND(bit) == 0, F.col(name))
        for name, bit in GROUPING_BITS.items()
    }
    exploded = df.withColumn("added", F.explode(F.lit(list(levels))))
    return exploded.withColumns({"rollup_level": level, **masked_dims}).drop("added")
