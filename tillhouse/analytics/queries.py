"""Entry points that each compute one report or analysis from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    cube,
    customers,
    estimates,
    exchange,
    merchants,
    orders,
    reports,
    trends,
)
from tillhouse.layers import queries as built
from tillhouse.plans.models import Models
from tillhouse.session import run_concurrently


def _read_models(
    spark: SparkSession, data_dir: str, *model_names: str
) -> list[DataFrame]:
    return Models.over(spark, data_dir).get(*model_names)


def report_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw payments and the materialized fact table."""
    models = built.build_star_schema(spark, data_dir)
    return reports.raw_and_fact_counts(*models.get("bronze_payments", "fct_payments"))


def report_latest_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for the three most recent days."""
    return reports.latest_kpi(built.daily_kpi(spark, data_dir))


def report_channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment methods by failure rate."""
    return reports.channel_ranking(built.channel_failure_rate(spark, data_dir))


def report_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries by net GMV."""
    return reports.top_countries(built.gmv_by_country(spark, data_dir))


def report_audit_and_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data quality audit and the exchange rate comparison."""
    builders = (built.data_quality_audit, built.currency_rate_impact)
    return reports.audit_and_fx(
        *run_concurrently(spark, lambda builder: builder(spark, data_dir), builders)
    )


def daily_country_gmv_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily GMV and average order value per country from the materialized summary mart."""
    return reports.daily_country_gmv(built.daily_payment_summary(spark, data_dir))


def daily_country_gmv_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily GMV per country at settlement-date rates, without materialized models."""
    lookup_models = (
        "silver_users",
        "silver_merchants",
        "dim_currency",
        "dim_currency_rate",
    )
    raw_payments, *inputs = _read_models(
        spark, data_dir, "bronze_payments", "silver_payments", *lookup_models
    )
    return exchange.daily_country_gmv(*inputs, sample_from=raw_payments)


def monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all KPIs per month."""
    return trends.monthly_kpi(*_read_models(spark, data_dir, "priced_payments"))


def daily_kpi_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily GMV with calendar-based day-over-day and week-over-week changes."""
    return trends.calendar_kpi(*_read_models(spark, data_dir, "priced_payments"))


def monthly_gmv_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each country's monthly GMV change to traffic, conversion and order value."""
    return trends.gmv_bridge(*_read_models(spark, data_dir, "priced_payments"))


def fx_unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful payments with no exchange rate for their settlement date."""
    inputs = _read_models(spark, data_dir, "silver_payments", "dim_currency_rate")
    return exchange.unmatched_payments(*inputs)


def fx_impact_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of rate strategy and rounding on each currency's GMV."""
    inputs = _read_models(
        spark, data_dir, "priced_payments", "dim_currency", "dim_currency_rate"
    )
    return exchange.compute_fx_impact_by_currency(*inputs)


def star_gmv_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GMV by month, weekend flag, merchant category and tier, with all subtotals."""
    lookup_models = ("silver_users", "silver_merchants")
    raw_payments, *inputs = _read_models(
        spark, data_dir, "bronze_payments", "priced_payments", *lookup_models
    )
    return cube.gmv_cube(*inputs, sample_from=raw_payments)


def top_merchants_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by net GMV in each country."""
    return merchants.top_by_country(
        *_read_models(spark, data_dir, "priced_payments", "silver_merchants")
    )


def merchant_gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchants by GMV and compute their cumulative share."""
    return merchants.concentration(
        *_read_models(spark, data_dir, "priced_payments", "silver_merchants")
    )


def merchant_weekly_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a merchant's GMV fell by more than 30% week over week."""
    return merchants.weekly_drops(
        *_read_models(spark, data_dir, "priced_payments", "silver_merchants")
    )


def merchant_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's daily sales, refunds and running balance."""
    return merchants.daily_ledger(
        *_read_models(spark, data_dir, "priced_payments", "silver_merchants")
    )


def cross_border_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by user home country and payment country."""
    return customers.cross_border_flows(
        *_read_models(spark, data_dir, "priced_payments", "silver_users")
    )


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly paying users and GMV for each registration cohort."""
    return customers.cohort_retention(
        *_read_models(spark, data_dir, "priced_payments", "silver_users")
    )


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned paying users per month."""
    return customers.growth_accounting(
        *_read_models(spark, data_dir, "silver_payments")
    )


def user_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's recency, frequency, spend and preferred payment method."""
    return customers.payment_profiles(
        *_read_models(spark, data_dir, "priced_payments", "silver_users")
    )


def vip_gmv_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GMV by the user's tier at payment time and their current tier."""
    models = Models.over(spark, data_dir).build(["dim_user_history"])
    return customers.tier_gmv_then_and_now(
        *models.get("priced_payments", "dim_user_history")
    )


def order_payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders paid on the first attempt, paid later, unpaid and refunded, by first method."""
    return orders.order_funnel(*_read_models(spark, data_dir, "silver_payments"))


def pending_payment_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pending amounts by payment method and age band."""
    return orders.pending_ageing(*_read_models(spark, data_dir, "priced_payments"))


def refund_original_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original payment."""
    return orders.match_refunds(*_read_models(spark, data_dir, "silver_payments"))


def settlement_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact settlement time percentiles per payment method."""
    return orders.settlement_percentiles(
        *_read_models(spark, data_dir, "silver_payments")
    )


def approx_rolling_paying_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying users per day and over the trailing 7 and 30 days."""
    return estimates.rolling_paying_users(
        *_read_models(spark, data_dir, "silver_payments")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of successful payment amounts in USD per country."""
    return estimates.amount_quantiles(*_read_models(spark, data_dir, "priced_payments"))


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which merchants account for at least 0.5% of raw payment rows."""
    return estimates.heavy_merchants(*_read_models(spark, data_dir, "bronze_payments"))
