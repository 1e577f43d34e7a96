"""Forecast each country's daily GMV as the baseline for volatility alerts."""

import datetime
import math
from collections.abc import Mapping
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates, metrics, money
from tillhouse.sources.scratch import materialize

# Half-life of the exponential recency weights used to estimate a country's level.
HALF_LIFE_DAYS = 21
# Lags in weeks; the growth rate is estimated from every pair of days at these lags.
GROWTH_WEEKS = range(4, 13)


def estimate_trend_and_seasonality(
    daily_totals: Mapping[int, float], day_offset: Column
) -> Column:
    """Return the GMV multiplier for ``day_offset`` from exponential trend and weekly seasonality.

    ``daily_totals`` is the historical GMV across all countries. Both components are estimated
    with medians, which makes them robust to sales spikes and outages.
    """
    log_totals = {day: math.log(total) for day, total in daily_totals.items()}
    slopes = [
        (log_totals[day + 7 * weeks] - log_totals[day]) / (7 * weeks)
        for day in log_totals
        for weeks in GROWTH_WEEKS
        if day + 7 * weeks in log_totals
    ]
    growth_rate = median(slopes or [0.0])
    detrended = {day: value - growth_rate * day for day, value in log_totals.items()}
    baseline = median(detrended.values() or [0.0])
    seasonality = [
        median(
            [value - baseline for day, value in detrended.items() if day % 7 == weekday]
            or [0.0]
        )
        for weekday in range(7)
    ]
    return F.exp(
        F.get(F.lit(seasonality), F.pmod(day_offset, F.lit(7)))
        + growth_rate * day_offset
    )


def forecast_gmv(
    payments: DataFrame, cutoff: datetime.date, horizon_days: int = 14
) -> DataFrame:
    """Train on all days before ``cutoff`` and return forecast and actual GMV over the horizon.

    Trend and weekly seasonality are pooled across countries, since small ones have too little data
    to estimate their own. A country's series starts at its first payment, and its level is the
    recency-weighted median of its daily GMV after adjusting for trend and seasonality.
    """
    day_offset = F.col("day_no")
    gmv = F.col("gmv").cast("double")
    daily_gmv = materialize(
        payments.groupBy(
            "country_code",
            F.datediff(dates.to_date("created_at"), F.lit(cutoff)).alias("day_no"),
        ).agg(metrics.gmv_or_zero().alias("gmv"))
    )
    series = (
        daily_gmv.filter(day_offset < 0)
        .groupBy("country_code")
        .agg(F.sequence(F.min(day_offset), F.lit(horizon_days - 1)).alias("days"))
        .select("country_code", F.explode("days").alias("day_no"))
        .join(daily_gmv, ["country_code", "day_no"], "left")
        .withColumn("gmv", money.zero_if_null("gmv"))
    )
    history = series.filter(day_offset < 0)

    # Normalize each day's total by its countries' average GMV, so new countries don't look like growth.
    daily_totals = (
        history.withColumn("usual", F.avg(gmv).over(Window.partitionBy("country_code")))
        .groupBy(day_offset)
        .agg(F.try_divide(F.sum(gmv), F.sum("usual")).alias("total"))
        .filter(F.col("total") > 0)
    )
    multiplier = estimate_trend_and_seasonality(
        dict(daily_totals.collect()), day_offset
    )
    weight = F.floor(1e9 * F.pow(2, day_offset / HALF_LIFE_DAYS)) + 1
    level = F.percentile(F.try_divide(gmv, multiplier), 0.5, weight).alias("level")
    return (
        series.filter(day_offset >= 0)
        .join(history.groupBy("country_code").agg(level), "country_code")
        .select(
            "country_code",
            F.date_add(F.lit(cutoff), day_offset).alias("date_day"),
            F.col("gmv").alias("actual_gmv_usd"),
            F.greatest(F.col("level") * multiplier, F.lit(0.0)).alias(
                "forecast_gmv_usd"
            ),
        )
    )
