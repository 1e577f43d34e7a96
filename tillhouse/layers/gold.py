"""Gold layer: a star schema consisting of the payment fact table and its dimensions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import cleaning, dates
from tillhouse.layers import rates
from tillhouse.operators.joins import lookup_key
from tillhouse.operators.running import (
    count_before,
    join_with_dense_key,
    max_before,
    min_after,
    with_dense_key,
    with_running,
)
from tillhouse.operators.sizes import input_bytes, broadcast_threshold
from tillhouse.sources.scratch import materialize

FACT_COLUMNS = (
    "payment_key",
    "payment_id",
    "user_key",
    "merchant_key",
    "date_key",
    "currency_key",
    "order_id",
    "country_code",
    "currency",
    "amount",
    "amount_usd",
    "status",
    "payment_method",
    "created_at",
    "paid_at",
)
MONTH_COLUMN = "created_month"
# Daily-rate fact tables only: date of the last delivery that changed a stored payment's rate.
REPRICED_ON_COLUMN = "repriced_on"


def dim_user(users: DataFrame) -> DataFrame:
    """Build the current-state user dimension, with surrogate keys ordered by ``user_id``."""
    return with_dense_key(users, "user_key", "user_id")


def dim_merchant(merchants: DataFrame) -> DataFrame:
    """Build the merchant dimension, with surrogate keys ordered by ``merchant_id``."""
    return with_dense_key(merchants, "merchant_key", "merchant_id")


def dim_currency(currencies: DataFrame) -> DataFrame:
    """Build the currency dimension, with fixed rates and surrogate keys ordered by code."""
    # The number of currencies is small and bounded, so an unpartitioned window is safe.
    row_number = F.row_number().over(
        Window.orderBy("currency_code", "currency_code_raw")
    )
    return currencies.select(
        row_number.cast("bigint").alias("currency_key"),
        "currency_code",
        "currency_name",
        "to_usd_rate",
    )


def dim_currency_rate(snapshots: DataFrame) -> DataFrame:
    """Build exchange rate validity periods, ``[rate_date, next_rate_date)``, per currency.

    Multiple rates for a day are deduplicated by keeping the highest. A snapshot with an invalid
    rate still starts a new period, so that a stale rate is not carried forward.
    """
    currency_window = Window.partitionBy("currency_code").orderBy("rate_date")
    return (
        snapshots.dropna(subset=["currency_code", "rate_date"])
        .groupBy("currency_code", "rate_date")
        .agg(F.max("to_usd_rate").alias("to_usd_rate"))
        .select(
            "currency_code",
            "rate_date",
            F.lead("rate_date").over(currency_window).alias("next_rate_date"),
            "to_usd_rate",
        )
    )


def build_date_spine(days: DataFrame) -> DataFrame:
    """Generate every date from the earliest to the latest ``date_day``; empty if all are null."""
    date_range = days.agg(
        F.sequence(F.min("date_day"), F.max("date_day")).alias("span")
    )
    return date_range.select(F.explode("span").alias("date_day"))


def build_date_attributes(days: DataFrame) -> DataFrame:
    """Derive date dimension attributes for each ``date_day``. ``day_of_week`` is 0 for Sunday."""
    day = F.col("date_day")
    return days.select(
        dates.date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter"),
        F.dayofmonth(day).alias("day_of_month"),
        (F.dayofweek(day) - 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        dates.is_weekend(day).alias("is_weekend"),
        (F.dayofmonth(day) == 1).alias("is_month_start"),
        (day == F.last_day(day)).alias("is_month_end"),
    )


def dim_date(payments: DataFrame) -> DataFrame:
    """Build a contiguous date dimension spanning all payment creation dates."""
    days = payments.select(dates.to_date("created_at").alias("date_day"))
    return build_date_attributes(build_date_spine(days))


def dim_user_history(users: DataFrame, raw_changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of user VIP levels, valid from ``valid_from`` until ``valid_to``.

    The master record is the initial version, with a null ``valid_from`` for an unbounded start.
    Timestamp ties are broken by the highest ``change_id``. A new version is created only when the
    VIP level changes.
    """
    changes = raw_changes.groupBy(
        "user_id", F.col("changed_at").alias("valid_from")
    ).agg(
        F.max_by(cleaning.vip_level(F.col("vip_level")), "change_id").alias("vip_level")
    )
    initial_states = users.select("user_id", "vip_level")
    states = materialize(changes.unionByName(initial_states, allowMissingColumns=True))

    lag_exprs = {"previous": max_before(F.struct("valid_from", "vip_level"))}
    versions = materialize(
        with_running(states, lag_exprs, ["valid_from"], ["user_id"])
        .filter(~F.col("vip_level").eqNullSafe(F.col("previous.vip_level")))
        .drop("previous")
    )
    version_exprs = {
        "earlier": count_before(),
        "valid_to": min_after(F.col("valid_from")),
    }
    return with_running(versions, version_exprs, ["valid_from"], ["user_id"]).select(
        "user_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "vip_level",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def fct_payments(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    currencies: DataFrame,
    rate_periods: DataFrame | None = None,
    rate_strategy: str = rates.FIXED_LATEST,
) -> DataFrame:
    """Build one fact row per cleaned payment, with surrogate keys ordered by ``payment_id``.

    Key assignment scans the IDs up front, so ``payments`` should be a materialized table.
    """
    add_dimension_keys = partial(
        _with_user_and_merchant_keys,
        users=users,
        merchants=merchants,
        sample_from=payments,
    )
    df = join_with_dense_key(payments, "payment_key", "payment_id", add_dimension_keys)
    return convert_to_usd(
        _with_date_key(df), currencies, rate_periods, rate_strategy, payments
    )


def build_fact_rows(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    currencies: DataFrame,
    rate_periods: DataFrame | None = None,
    rate_strategy: str = rates.FIXED_LATEST,
    sample_from: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add dimension keys and USD amounts to payments that already have a ``payment_key``.

    Unmatched lookups produce a null foreign key; no payments are dropped. The date dimension
    covers every payment, so ``date_key`` is computed without a join. Columns in ``keep`` are
    passed through.
    """
    sample_from = payments if sample_from is None else sample_from
    df = _with_user_and_merchant_keys(
        _with_date_key(payments), users, merchants, sample_from
    )
    return convert_to_usd(
        df, currencies, rate_periods, rate_strategy, sample_from, keep
    )


def _with_date_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date_key", dates.date_key(dates.to_date("created_at")))


def _with_user_and_merchant_keys(
    rows: DataFrame, users: DataFrame, merchants: DataFrame, sample_from: DataFrame
) -> DataFrame:
    for dimension, name in ((users, "user"), (merchants, "merchant")):
        keys = dimension.select(f"{name}_id", f"{name}_key")
        if 2 * input_bytes(keys) > broadcast_threshold(keys.sparkSession):
            # Materialize only the keys: they may still fit a broadcast, avoiding a payments shuffle.
            keys = materialize(keys, compact=True)
        rows = lookup_key(rows, keys, "payment_id", sample_from)
    return rows


def convert_to_usd(
    facts: DataFrame,
    currencies: DataFrame,
    rate_periods: DataFrame | None,
    rate_strategy: str,
    sample_from: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute ``amount_usd`` using the given rate strategy, overwriting any existing value.

    The ``daily_rate`` strategy also adds the rate in effect on the paid date and its ``rate_date``.
    """
    if rate_strategy not in rates.RATE_STRATEGIES:
        raise ValueError(f"rate_strategy must be one of {rates.RATE_STRATEGIES}")
    if rate_strategy == rates.DAILY_RATE and rate_periods is None:
        raise ValueError(f"{rates.DAILY_RATE} needs rate_periods")
    priced = rates.priced_payments(facts.drop("currency_key"), currencies, sample_from)
    df = priced.select(*FACT_COLUMNS, *keep)
    if rate_strategy == rates.FIXED_LATEST:
        return df
    df = rates.convert_at_daily_rates(df, rate_periods, sample_from)
    return df.withColumn(REPRICED_ON_COLUMN, F.lit(None).cast("date"))


def with_month_partition(
    rows: DataFrame, timestamp_col: str = "created_at"
) -> DataFrame:
    """Add the month partition column, derived from ``timestamp_col``."""
    return rows.withColumn(
        MONTH_COLUMN, dates.month_partition(dates.to_date(timestamp_col))
    )
