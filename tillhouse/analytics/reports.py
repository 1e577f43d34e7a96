"""Short management reports computed from the materialized marts alone."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import metrics, money
from tillhouse.layers.rates import DAILY_RATE, FIXED_LATEST

# Stored tables are unordered, so marts are sorted for display. A "-" prefix means descending.
MART_SORT_COLUMNS = {
    "daily_payment_summary": ("date_day", "country_code", "currency"),
    "daily_kpi": ("date_day",),
    "payment_funnel": ("-payments", "status"),
    "channel_failure_rate": ("-failure_rate", "payment_method"),
    "refund_rate_by_merchant_category": ("-refund_rate", "category"),
    "gmv_by_country": ("-net_gmv_usd", "country_code"),
    "vip_gmv_summary": ("vip_level",),
    "currency_rate_impact": ("rate_strategy",),
}


def get_sort_order(mart_name: str) -> list[Column]:
    """Return the sort expressions used to display a mart, with nulls last."""
    return [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in MART_SORT_COLUMNS[mart_name]
    ]


def _rank_rows(
    mart: DataFrame, order_by: Sequence[Column | str], limit: int | None = None
) -> DataFrame:
    """Add ``rank_no`` to a small mart, optionally keeping only the top ``limit`` rows."""
    df = mart if limit is None else mart.orderBy(*order_by).limit(limit)
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.select(rank.alias("rank_no"), "*")


def layer_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def raw_and_fact_counts(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Return row counts for the raw payments and the payments fact table."""
    return layer_counts({"bronze.raw_payments": raw, "gold.fct_payments": fact})


def latest_kpi(kpi: DataFrame, days: int = 3) -> DataFrame:
    """Return the most recent days of ``daily_kpi``, including the final partial day."""
    report_df = kpi.select("date_day", "gmv_usd", "success_rate", "gmv_wow_pct")
    return _rank_rows(report_df, [F.desc_nulls_last("date_day")], days)


def channel_ranking(channels: DataFrame) -> DataFrame:
    """Rank payment methods by failure rate, highest first."""
    report_df = channels.select("payment_method", "total_payments", "failure_rate")
    return _rank_rows(report_df, get_sort_order("channel_failure_rate"))


def top_countries(countries: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` countries by net GMV."""
    report_df = countries.select("country_code", "gmv_usd", "net_gmv_usd")
    return _rank_rows(report_df, get_sort_order("gmv_by_country"), count)


def audit_and_fx(audit: DataFrame, rate_impact: DataFrame) -> DataFrame:
    """Summarize source data quality and the rate strategy's impact on GMV in a single row."""

    def get_gmv(strategy: str) -> Column:
        return (
            rate_impact.filter(F.col("rate_strategy") == strategy)
            .select("gmv_usd")
            .scalar()
        )

    fixed_gmv = F.col("fixed_gmv_usd")
    daily_gmv = F.col("daily_gmv_usd")
    return audit.select(
        "bronze_rows",
        "duplicate_rows_removed",
        "dirty_rows_pct",
        get_gmv(FIXED_LATEST).alias("fixed_gmv_usd"),
        get_gmv(DAILY_RATE).alias("daily_gmv_usd"),
    ).withColumn(
        "fx_difference_pct",
        money.percent(money.difference(fixed_gmv, daily_gmv), fixed_gmv, 2),
    )


def daily_country_gmv(summary: DataFrame) -> DataFrame:
    """Roll up the daily summary across currencies, recomputing ratios from the totals."""
    total_count = F.sum("total_payments")
    success_count = F.sum("success_payments")
    gmv = money.zero_if_null(F.sum("gmv_usd"))
    return summary.groupBy("date_day", "country_code").agg(
        total_count.alias("total_payments"),
        success_count.alias("success_payments"),
        gmv.alias("gmv_usd"),
        metrics.rate(success_count, total_count).alias("success_rate"),
        metrics.average_amount(gmv, success_count).alias("avg_order_value_usd"),
    )


# Maps each report name to its function and input models.
REPORTS = {
    "layer_counts": (raw_and_fact_counts, ("bronze_payments", "fct_payments")),
    "latest_kpi": (latest_kpi, ("daily_kpi",)),
    "channel_ranking": (channel_ranking, ("channel_failure_rate",)),
    "top_countries": (top_countries, ("gmv_by_country",)),
    "audit_and_fx": (audit_and_fx, ("data_quality_audit", "currency_rate_impact")),
    "daily_country_gmv": (daily_country_gmv, ("daily_payment_summary",)),
}
