"""Approximate aggregates using fixed-size, mergeable sketches to avoid a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import metrics, money
from tillhouse.functions.cleaning import SUCCESS
from tillhouse.functions.parsing import is_non_empty
from tillhouse.layers import gold, marts
from tillhouse.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
QUANTILE_SKETCH_SIZE = 4_096


def rolling_paying_users(
    payments: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct paying users over rolling windows of ``periods`` days ending on each date.

    One HyperLogLog sketch is built per day, and each window is the union of its daily sketches.
    """
    payer_id = F.when(
        metrics.has_status(SUCCESS) & is_non_empty(F.col("user_id")), F.col("user_id")
    )
    daily_sketches = materialize(
        payments.groupBy(marts.created_day()).agg(
            F.hll_sketch_agg(payer_id, HLL_PRECISION).alias("sketch")
        )
    )

    def estimate_users(window_days: int) -> Column:
        merged_sketch = F.hll_union_agg(
            F.when(F.col("age") < window_days, F.col("sketch"))
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"users_{window_days}d")

    estimates = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
        )
        .groupBy(F.date_add("date_day", "age").alias("date_day"))
        .agg(*map(estimate_users, periods))
    )
    return (
        gold.build_date_spine(daily_sketches)
        .join(estimates, "date_day", "left")
        .fillna(0)
    )


def amount_quantiles(
    payments: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of successful payment amounts in USD per country.

    The sketch stores integer cents rather than doubles, so each estimate is an exact input value.
    """
    cents = (F.col("amount_usd") * 100).cast("bigint")
    sketch = F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE)

    def estimate_quantile(percentile: int) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint(sketch, F.lit(percentile / 100))
        return (
            (estimate.cast("decimal(18)") / 100)
            .cast(money.AMOUNT_TYPE)
            .alias(f"p{percentile}_usd")
        )

    return (
        payments.filter(metrics.has_status(SUCCESS) & F.isnotnull("amount_usd"))
        .groupBy("country_code")
        .agg(metrics.payments().alias("payments"), *map(estimate_quantile, percents))
    )


def heavy_merchants(raw: DataFrame, one_in: int = 200) -> DataFrame:
    """Find heavy hitters: merchants with at least ``1 / one_in`` of the raw rows with a merchant ID.

    ``freqItems`` returns a bounded candidate set with no false negatives. A second scan counts
    only those candidates, removing false positives without shuffling the long tail.
    """
    merchant_id = F.col("merchant_id")
    non_null_ids = raw.select(merchant_id).dropna()
    (candidates,) = non_null_ids.stat.freqItems(
        ["merchant_id"], support=0.8 / one_in
    ).first()
    candidate_id = F.when(merchant_id.isin(candidates), merchant_id).alias(
        "merchant_id"
    )
    counts = materialize(
        non_null_ids.groupBy(candidate_id).agg(
            F.count(F.lit(1)).alias("estimated_rows")
        )
    )
    return (
        counts.dropna()
        .withColumn("total_rows", counts.agg(F.sum("estimated_rows")).scalar())
        .filter(F.col("estimated_rows") * one_in >= F.col("total_rows"))
    )
