"""Exchange rate lookups for payments: fixed, as of the payment date, or latest available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates, money
from tillhouse.operators.joins import lookup

FIXED_LATEST, DAILY_RATE = RATE_STRATEGIES = ("fixed_latest", "daily_rate")


def get_fixed_rates(dim_currency: DataFrame) -> DataFrame:
    """Return the lowest ``currency_key`` and its ``fixed_rate`` for each ``currency``."""
    return dim_currency.groupBy(F.col("currency_code").alias("currency")).agg(
        F.min("currency_key").alias("currency_key"),
        F.min_by("to_usd_rate", "currency_key").alias("fixed_rate"),
    )


def get_latest_rates(periods: DataFrame) -> DataFrame:
    """Return ``latest_rate`` and ``latest_date`` for each ``currency``, ignoring null rates."""
    return (
        periods.filter(F.col("to_usd_rate").isNotNull())
        .groupBy(F.col("currency_code").alias("currency"))
        .agg(
            F.max_by("to_usd_rate", "rate_date").alias("latest_rate"),
            F.max("rate_date").alias("latest_date"),
        )
    )


def with_daily_rate(
    df: DataFrame,
    periods: DataFrame,
    as_of_date: Column,
    spread_by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``rate_date`` and ``to_usd_rate`` from the rate period in effect on ``as_of_date``.

    Both are null if the date is null or no period matches. A currency's periods do not overlap,
    so the join cannot duplicate rows. Closed periods are exploded by month, so each row is compared
    only with one month's periods and the open period, regardless of the length of the history.
    """
    start_date = F.col("rate_date")
    end_date = F.col("next_rate_date")
    currency = F.col("currency_code").alias("currency")
    period = F.struct(start_date, "to_usd_rate")
    months = F.explode(
        F.sequence(dates.month_index(start_date), dates.month_index(end_date))
    )
    closed_periods = periods.filter(end_date.isNotNull()).select(
        currency, period.alias("ended"), end_date, months.alias("rate_month")
    )
    open_periods = periods.filter(end_date.isNull()).select(
        currency, period.alias("open")
    )

    is_in_period = (F.col("ended.rate_date") <= as_of_date) & (as_of_date < end_date)
    sample_from = df if sample_from is None else sample_from
    joined_df = df
    for lookup_df, join_condition in (
        (
            closed_periods,
            (dates.month_index(as_of_date) == F.col("rate_month")) & is_in_period,
        ),
        (open_periods, F.col("open.rate_date") <= as_of_date),
    ):
        joined_df = lookup(
            joined_df, lookup_df, ["currency"], spread_by, join_condition, sample_from
        )
    return joined_df.withColumn("period", F.coalesce("ended", "open")).select(
        *df.columns, "period.*"
    )


def priced_payments(
    payments: DataFrame, dim_currency: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add ``currency_key`` and the fixed-rate ``amount_usd`` to cleaned payments.

    This gives the fact table's measures by natural key, for queries that need no surrogate keys.
    """
    rates = get_fixed_rates(dim_currency)
    joined_df = lookup(
        payments, rates, ["currency"], "payment_id", sample_from=sample_from
    )
    amount_usd = money.to_usd(F.col("amount"), F.col("fixed_rate"))
    return joined_df.withColumn("amount_usd", amount_usd).drop("fixed_rate")


def convert_at_daily_rates(
    payments: DataFrame, periods: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Compute ``amount_usd`` at the payment date's rate, adding that rate and its ``rate_date``."""
    joined_df = with_daily_rate(
        payments, periods, dates.to_date("paid_at"), "payment_id", sample_from
    )
    return joined_df.withColumn(
        "amount_usd", money.to_usd(F.col("amount"), F.col("to_usd_rate"))
    )


def daily_priced_payments(
    payments: DataFrame, dim_currency: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return :func:`priced_payments` with ``amount_usd`` converted at the payment date's rate."""
    priced_df = priced_payments(payments, dim_currency)
    return convert_at_daily_rates(priced_df, periods, payments).select(
        priced_df.columns
    )
