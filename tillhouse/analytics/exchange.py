"""Exchange rate impact on GMV and payments with no matching rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates, metrics, money
from tillhouse.functions.cleaning import SUCCESS
from tillhouse.layers import marts, rates
from tillhouse.operators.joins import broadcast_if_small, lookup


def daily_country_gmv(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    currencies: DataFrame,
    periods: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute GMV per day and country at settlement-date rates, without precomputed tables.

    Also counts successful payments that have no rate, and those whose user, merchant or currency
    is missing from the master data.
    """
    successful_payments = payments.filter(metrics.has_status(SUCCESS))
    sample_from = successful_payments if sample_from is None else sample_from
    for master_df, entity in ((users, "user"), (merchants, "merchant")):
        master_keys = master_df.select(
            f"{entity}_id", F.lit(True).alias(f"has_{entity}")
        )
        successful_payments = lookup(
            successful_payments,
            master_keys,
            [f"{entity}_id"],
            "payment_id",
            sample_from=sample_from,
        )
    paid_day = dates.to_date("paid_at").alias("paid_day")
    daily_totals = (
        successful_payments.groupBy(
            marts.created_day(), "country_code", "currency", paid_day
        )
        .agg(
            metrics.payments().alias("payments"),
            F.count_if(F.isnull("has_user") | F.isnull("has_merchant")).alias(
                "strangers"
            ),
            money.total("amount").alias("amount"),
        )
        .join(broadcast_if_small(rates.get_fixed_rates(currencies)), "currency", "left")
    )
    payment_count = F.col("payments")
    rate = F.col("to_usd_rate")
    unresolved_count = F.when(F.isnull("currency_key"), payment_count).otherwise(
        F.col("strangers")
    )
    return (
        rates.with_daily_rate(
            daily_totals, periods, F.col("paid_day"), spread_by="paid_day"
        )
        .groupBy("date_day", "country_code")
        .agg(
            F.sum(payment_count).alias("success_payments"),
            F.sum(F.when(rate.isNull(), payment_count).otherwise(0)).alias(
                "unrated_payments"
            ),
            F.sum(unresolved_count).alias("unresolved_payments"),
            money.zero_if_null(money.sum_converted(F.col("amount"), rate)).alias(
                "gmv_usd"
            ),
        )
    )


def unmatched_payments(payments: DataFrame, periods: DataFrame) -> DataFrame:
    """Return successful payments silently excluded from daily-rate GMV, with a reason code."""
    successful_payments = payments.filter(metrics.has_status(SUCCESS))
    payments_with_rates = rates.with_daily_rate(
        successful_payments, periods, dates.to_date("paid_at"), "payment_id"
    )
    first_rate_dates = periods.groupBy(F.col("currency_code").alias("currency")).agg(
        F.min("rate_date").alias("first_rate_date")
    )
    reason = (
        F.when(F.isnull("paid_at"), "no_paid_at")
        .when(F.isnull("first_rate_date"), "no_snapshots")
        .when(F.isnull("rate_date"), "before_first_snapshot")
        .otherwise("null_rate")
    )
    unmatched_df = payments_with_rates.filter(F.isnull("to_usd_rate"))
    enriched_df = lookup(
        unmatched_df,
        first_rate_dates,
        ["currency"],
        "payment_id",
        sample_from=successful_payments,
    )
    return enriched_df.select(
        "payment_id", "currency", "amount", reason.alias("reason")
    )


def compute_fx_impact_by_currency(
    payments: DataFrame, currencies: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compare each currency's fact table GMV with its GMV at the fixed, daily and latest rates.

    The fact table rounds each payment to cents; the other three round only after aggregation.
    """
    rate_columns = {
        "fixed": "fixed_rate",
        "daily": "to_usd_rate",
        "latest": "latest_rate",
    }
    fact_total_usd = money.total("amount_usd").alias("amount_usd")
    return (
        marts.aggregate_daily_settlements(payments, periods, fact_total_usd)
        .join(broadcast_if_small(rates.get_fixed_rates(currencies)), "currency", "left")
        .join(broadcast_if_small(rates.get_latest_rates(periods)), "currency", "left")
        .groupBy("currency")
        .agg(
            F.sum("payments").alias("success_payments"),
            money.total("amount").alias("amount_local"),
            money.total("amount_usd").alias("gmv_fact_usd"),
            *(
                money.sum_converted(F.col("amount"), F.col(rate_col)).alias(
                    f"gmv_{strategy}_usd"
                )
                for strategy, rate_col in rate_columns.items()
            ),
        )
    )
