"""Build a single model from the raw tables in a data directory, write it and read it back.

Only the model's dependencies are computed: marts aggregate the USD-converted payments directly,
without first assigning surrogate keys to the fact table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import bronze, marts, rates
from tillhouse.plans.catalog import STAR
from tillhouse.plans.models import Models


def bronze_parse_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payment files line by line, quarantining malformed lines."""
    models = Models.over(spark, data_dir)
    lines = bronze.land_payment_files(models.warehouse, models["payment_files"])
    return lines.drop("rejected_text")


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, deduplicated payments table with audit flags."""
    return Models.over(spark, data_dir).store("silver_payments")


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned user master table."""
    return Models.over(spark, data_dir).store("silver_users")


def silver_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned merchant master table."""
    return Models.over(spark, data_dir).store("silver_merchants")


def silver_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned currency master table with fixed exchange rates."""
    return (
        Models.over(spark, data_dir)
        .store("silver_currencies")
        .drop("currency_code_raw")
    )


def silver_currency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned exchange rate snapshots table."""
    return Models.over(spark, data_dir).store("silver_currency_rates")


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension."""
    return Models.over(spark, data_dir).store("dim_user")


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension."""
    return Models.over(spark, data_dir).store("dim_merchant")


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency dimension."""
    return Models.over(spark, data_dir).store("dim_currency")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension."""
    return Models.over(spark, data_dir).store("dim_date")


def dim_currency_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods from the exchange rate snapshots."""
    return Models.over(spark, data_dir).store("dim_currency_rate")


def dim_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of user VIP levels."""
    return Models.over(spark, data_dir).store("dim_user_history")


def build_star_schema(
    spark: SparkSession, data_dir: str, rate_strategy: str = rates.FIXED_LATEST
) -> Models:
    """Build a new warehouse with cleaned payments, the fact table and its keyed dimensions."""
    return Models.over(spark, data_dir, rate_strategy=rate_strategy).build(STAR)


def build_star_schema_with_dim_date(spark: SparkSession, data_dir: str) -> Models:
    """Build the same tables as :func:`build_star_schema`, plus ``dim_date``."""
    return Models.over(spark, data_dir).build([*STAR, "dim_date"])


def fct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table using fixed exchange rates."""
    return build_star_schema(spark, data_dir).read("fct_payments")


def fct_payments_daily_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table using the exchange rate in effect on each paid date."""
    return build_star_schema(spark, data_dir, rates.DAILY_RATE).read("fct_payments")


def _build_priced_mart(
    spark: SparkSession, data_dir: str, build_mart: Callable[..., DataFrame]
) -> DataFrame:
    models = Models.over(spark, data_dir)
    return models.store(build_mart.__name__, build_mart(models["priced_payments"]))


def daily_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment counts and amounts by day, country and currency."""
    return _build_priced_mart(spark, data_dir, marts.daily_payment_summary)


def daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs with a GMV moving average and period-over-period changes."""
    return _build_priced_mart(spark, data_dir, marts.daily_kpi)


def payment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count and USD amount by status."""
    return _build_priced_mart(spark, data_dir, marts.payment_funnel)


def gmv_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GMV, refunds and net GMV by country."""
    return _build_priced_mart(spark, data_dir, marts.gmv_by_country)


def channel_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate for each payment method."""
    models = Models.over(spark, data_dir)
    mart = marts.channel_failure_rate(models["silver_payments"])
    return models.store("channel_failure_rate", mart)


def refund_rate_by_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refund rate for each merchant category."""
    models = Models.over(spark, data_dir)
    inputs = models.get("priced_payments", "silver_merchants")
    mart = marts.refund_rate_by_merchant_category(*inputs, key="merchant_id")
    return models.store("refund_rate_by_merchant_category", mart)


def vip_gmv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, payments and GMV by VIP level."""
    models = Models.over(spark, data_dir)
    mart = marts.vip_gmv_summary(
        *models.get("priced_payments", "silver_users"), key="user_id"
    )
    return models.store("vip_gmv_summary", mart)


def currency_rate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total GMV at fixed exchange rates and at the rates in effect on each paid date."""
    return Models.over(spark, data_dir).store("currency_rate_impact")


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicates removed and data quality issues fixed when cleaning raw payments."""
    models = Models.over(spark, data_dir)
    raw_payments = models["bronze_payments"]
    mart = marts.data_quality_audit(
        raw_payments, raw_payments.select("payment_id").distinct()
    )
    return models.store("data_quality_audit", mart)
