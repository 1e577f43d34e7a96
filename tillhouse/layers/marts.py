"""Mart layer: pre-aggregated business metrics, so reports do not need to scan the fact table.

``payments`` is the fact table or any DataFrame with the same measures. Marts aggregate by the join
key before joining a dimension, so the join sees one row per key regardless of skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import cleaning, dates, metrics, money
from tillhouse.functions.cleaning import FAILED, REFUNDED, STATUSES, SUCCESS
from tillhouse.functions.parsing import is_non_empty, read_time
from tillhouse.layers import rates
from tillhouse.operators.joins import broadcast_if_small, broadcast_or_shuffle


def created_day() -> Column:
    """Return the payment creation date as ``date_day``, the date metrics are attributed to."""
    return dates.to_date("created_at").alias("date_day")


def daily_payment_summary(payments: DataFrame) -> DataFrame:
    """Aggregate counts, success rate, GMV, refunds and net GMV by day, country and currency."""
    return payments.groupBy(created_day(), "country_code", "currency").agg(
        *metrics.status_counts(),
        metrics.success_rate().alias("success_rate"),
        metrics.gmv().alias("gmv_usd"),
        metrics.refunds().alias("refund_amount_usd"),
        metrics.net_gmv().alias("net_gmv_usd"),
    )


def daily_kpi(payments: DataFrame) -> DataFrame:
    """Compute daily KPIs with a GMV moving average and day-over-day and week-over-week changes.

    The lags are row-based (one and seven rows), so days without payments shift the comparisons.
    Null dates sort last.
    """
    daily_metrics = payments.groupBy(created_day()).agg(
        *metrics.status_counts(),
        metrics.gmv().alias("gmv_usd"),
        metrics.success_rate().alias("success_rate"),
    )
    return _with_trend_metrics(daily_metrics)


def daily_kpi_from_summary(summary: DataFrame) -> DataFrame:
    """Roll up :func:`daily_kpi` from the daily summary without scanning payments."""
    count_columns = (
        "total_payments",
        "success_payments",
        "failed_payments",
        "refund_payments",
    )
    daily_metrics = summary.groupBy("date_day").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        money.total("gmv_usd").alias("gmv_usd"),
        metrics.rate(F.sum("success_payments"), F.sum("total_payments")).alias(
            "success_rate"
        ),
    )
    return _with_trend_metrics(daily_metrics)


def _with_trend_metrics(daily_metrics: DataFrame) -> DataFrame:
    # An unpartitioned window is safe: there is one row per day regardless of payment volume.
    date_window = Window.orderBy(F.asc_nulls_last("date_day"))
    gmv = F.col("gmv_usd")
    gmv_prev_day = F.lag(gmv, 1).over(date_window)
    gmv_prev_week = F.lag(gmv, 7).over(date_window)
    return daily_metrics.withColumns(
        {
            "gmv_7d_avg": metrics.average_amount(
                F.sum(gmv).over(date_window.rowsBetween(-6, 0)), F.lit(7)
            ),
            "gmv_prev_day": gmv_prev_day,
            "gmv_dod_pct": money.relative_change(gmv, gmv_prev_day),
            "gmv_prev_week": gmv_prev_week,
            "gmv_wow_pct": money.relative_change(gmv, gmv_prev_week),
        }
    )


def payment_funnel(payments: DataFrame) -> DataFrame:
    """Aggregate payment count and USD amount by status."""
    return payments.groupBy("status").agg(
        metrics.payments().alias("payments"),
        money.total("amount_usd").alias("amount_usd"),
    )


def channel_failure_rate(payments: DataFrame) -> DataFrame:
    """Compute the failure rate for each payment method."""
    return payments.groupBy("payment_method").agg(
        metrics.payments().alias("total_payments"),
        metrics.payments(FAILED).alias("failed_payments"),
        metrics.failure_rate().alias("failure_rate"),
    )


def gmv_by_country(payments: DataFrame) -> DataFrame:
    """Aggregate GMV, refunds and net GMV by payment country."""
    return payments.groupBy("country_code").agg(
        metrics.payments().alias("payments"),
        metrics.gmv().alias("gmv_usd"),
        metrics.refunds().alias("refund_amount_usd"),
        metrics.net_gmv().alias("net_gmv_usd"),
    )


def gmv_by_country_from_summary(summary: DataFrame) -> DataFrame:
    """Roll up :func:`gmv_by_country` from the daily summary without scanning payments."""
    gmv = money.total("gmv_usd")
    refunds = money.total("refund_amount_usd")
    return summary.groupBy("country_code").agg(
        F.sum("total_payments").alias("payments"),
        gmv.alias("gmv_usd"),
        refunds.alias("refund_amount_usd"),
        money.difference(gmv, refunds).alias("net_gmv_usd"),
    )


def refund_rate_by_merchant_category(
    payments: DataFrame, merchants: DataFrame, key: str = "merchant_key"
) -> DataFrame:
    """Compute refunds per successful payment by category; unmatched merchants group under null."""
    per_merchant = payments.groupBy(key).agg(
        metrics.payments(REFUNDED).alias("refunds"),
        metrics.payments(SUCCESS).alias("successes"),
        metrics.refunds().alias("refunded_usd"),
    )
    categories = broadcast_or_shuffle(merchants.select(key, "category"))
    refund_count = F.sum("refunds")
    success_count = F.sum("successes")
    return (
        per_merchant.join(categories, key, "left")
        .groupBy("category")
        .agg(
            refund_count.alias("refund_payments"),
            success_count.alias("success_payments"),
            metrics.rate(refund_count, success_count).alias("refund_rate"),
            money.total("refunded_usd").alias("refund_amount_usd"),
        )
    )


def vip_gmv_summary(
    payments: DataFrame, users: DataFrame, key: str = "user_key"
) -> DataFrame:
    """Aggregate users, payments and GMV by VIP level; unmatched users group under null.

    A paying user is one with at least one payment attempt, regardless of status.
    """
    per_user = payments.groupBy(key).agg(
        metrics.payments().alias("attempts"), metrics.gmv().alias("spent_usd")
    )
    vip_levels = broadcast_or_shuffle(users.select(key, "vip_level"))
    paying_users = F.count("vip_level")
    gmv = money.total("spent_usd")
    return (
        per_user.join(vip_levels, key, "left")
        .groupBy("vip_level")
        .agg(
            paying_users.alias("paying_users"),
            F.sum("attempts").alias("payments"),
            gmv.alias("gmv_usd"),
            metrics.average_amount(gmv, paying_users).alias("gmv_per_user"),
        )
    )


def aggregate_daily_settlements(
    payments: DataFrame, periods: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate successful payments by currency and paid date.

    Returns the count, local currency amount and any ``extra_aggs``. Daily rates are joined after
    aggregation to keep the join small; multiplying the sums by the rate is still exact.
    """
    daily_totals = (
        payments.filter(metrics.has_status(SUCCESS))
        .groupBy("currency", dates.to_date("paid_at").alias("paid_day"))
        .agg(
            metrics.payments().alias("payments"),
            money.total("amount").alias("amount"),
            *extra_aggs,
        )
    )
    return rates.with_daily_rate(
        daily_totals, periods, F.col("paid_day"), spread_by="paid_day"
    )


def currency_rate_impact(
    payments: DataFrame, currencies: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute total GMV under each rate strategy, rounding only after aggregation.

    The fixed strategy includes successful payments whose currency is in the master table; the
    daily strategy includes all successful payments. Included payments with no rate are counted
    but do not contribute to GMV.
    """

    def build_strategy_struct(name: str, rate_col: str, is_included: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rate_strategy"),
            F.col(rate_col).alias("rate"),
            is_included.alias("taken"),
        )

    strategies = F.array(
        build_strategy_struct(
            rates.FIXED_LATEST, "fixed_rate", F.col("currency_key").isNotNull()
        ),
        build_strategy_struct(rates.DAILY_RATE, "to_usd_rate", F.lit(True)),
    )
    return (
        aggregate_daily_settlements(payments, periods)
        .join(broadcast_if_small(rates.get_fixed_rates(currencies)), "currency", "left")
        .select("payments", "amount", F.inline(strategies))
        .filter("taken")
        .groupBy("rate_strategy")
        .agg(
            money.sum_converted(F.col("amount"), F.col("rate")).alias("gmv_usd"),
            F.sum("payments").alias("success_payments"),
        )
    )


def quality_issue_counts() -> dict[str, Column]:
    """Return aggregates counting the raw payments with each data quality issue cleaning fixes."""
    is_valid_status = F.coalesce(
        cleaning.word(F.col("status")).isin(*STATUSES), F.lit(False)
    )
    created_at = read_time(F.col("created_at"))
    paid_at = read_time(F.col("paid_at"))
    return {
        "null_country_fixed": F.count_if(~is_non_empty(F.col("country_code"))),
        "null_amount_filled": F.count_if(F.col("amount").isNull()),
        "illegal_status_normalized": F.count_if(~is_valid_status),
        "out_of_order_fixed": F.count_if(
            cleaning.is_paid_before_created(created_at, paid_at)
        ),
    }


def dirty_rows_pct() -> Column:
    """Compute data quality issues per 100 raw rows. A row with two issues is counted twice."""
    return money.percent(sum(quality_issue_counts().values()), metrics.payments(), 3)


def data_quality_audit(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Summarize duplicates removed and issues fixed in one row. ``payments`` is only counted."""
    issue_counts = quality_issue_counts()
    layer_counts = raw.agg(
        metrics.payments().alias("bronze_rows"),
        *(count.alias(name) for name, count in issue_counts.items()),
        dirty_rows_pct().alias("dirty_rows_pct"),
    ).unionByName(
        payments.agg(metrics.payments().alias("silver_rows")), allowMissingColumns=True
    )
    combined_counts = layer_counts.agg(
        *(F.max(name).alias(name) for name in layer_counts.columns)
    )
    duplicate_count = F.col("bronze_rows") - F.col("silver_rows")
    return combined_counts.select(
        "bronze_rows",
        duplicate_count.alias("duplicate_rows_removed"),
        *issue_counts,
        "silver_rows",
        money.percent(duplicate_count, F.col("bronze_rows"), 3).alias(
            "duplicate_rate_pct"
        ),
        "dirty_rows_pct",
    )
