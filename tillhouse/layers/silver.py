"""Silver: typed, standardized and deduplicated rows, with flags for values changed by cleaning."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import cleaning
from tillhouse.functions.parsing import read_date, read_flag, read_time
from tillhouse.functions.reuse import built_once
from tillhouse.operators.dedup import first_per_key, repartition_by_key
from tillhouse.sources.schemas import PAYMENT_COLUMNS

CleaningRule = Callable[[Column], Column]


@built_once
def _clean_column(name: str, rule: CleaningRule) -> Column:
    return rule(F.col(name))


def _apply_rules(raw: DataFrame, **rules: CleaningRule) -> DataFrame:
    return raw.withColumns(
        {name: _clean_column(name, rule) for name, rule in rules.items()}
    )


def with_created_time(raw: DataFrame) -> DataFrame:
    """Parse ``created_at`` into ``created_time``, which deduplication and cleaning both use."""
    return raw.withColumn("created_time", _clean_column("created_at", read_time))


@built_once
def precedence() -> tuple[Column, ...]:
    """Return the sort order for deduplicating payments: earliest first, then smallest values.

    Every column acts as a tiebreaker, so the result does not depend on input order.
    """
    return tuple(
        F.asc_nulls_last(name) for name in ("created_time", *PAYMENT_COLUMNS[1:])
    )


def deduplicate_payments(
    raw: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Keep the first raw row per ``payment_id`` by :func:`precedence`, adding ``created_time``."""
    key_cols = ["payment_id"]
    return first_per_key(
        with_created_time(repartition_by_key(raw, key_cols, num_partitions)),
        key_cols,
        precedence(),
    )


@built_once
def _cleaned_payment_columns() -> tuple[Column | str, ...]:
    raw = {name: F.col(name) for name in PAYMENT_COLUMNS}
    status = cleaning.status(raw["status"])
    created_at = F.col("created_time")
    paid_at = F.col("paid_time")
    is_paid_before_created = cleaning.is_paid_before_created(created_at, paid_at)
    return (
        "payment_id",
        "order_id",
        "user_id",
        "merchant_id",
        cleaning.country_code(raw["country_code"]).alias("country_code"),
        cleaning.code(raw["currency"]).alias("currency"),
        cleaning.amount(raw["amount"]).alias("amount"),
        cleaning.payment_method(raw["payment_method"]).alias("payment_method"),
        status.alias("status"),
        raw["status"].alias("status_raw"),
        (~status.eqNullSafe(raw["status"])).alias("status_normalized"),
        created_at.alias("created_at"),
        F.when(is_paid_before_created, created_at).otherwise(paid_at).alias("paid_at"),
        is_paid_before_created.alias("paid_at_corrected"),
        cleaning.is_blank(raw["country_code"]).alias("country_filled"),
        raw["amount"].isNull().alias("amount_filled"),
    )


def standardize_payments(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Clean each raw payment column and append ``extra_cols``. Requires ``created_time``."""
    parsed_df = df.withColumn("paid_time", _clean_column("paid_at", read_time))
    return parsed_df.select(*_cleaned_payment_columns(), *extra_cols)


def silver_payments(raw: DataFrame) -> DataFrame:
    """Return one cleaned row per payment."""
    return standardize_payments(deduplicate_payments(raw))


def silver_users(raw: DataFrame) -> DataFrame:
    """Parse and clean the user master data. Extra columns, such as CDC metadata, pass through."""
    return _apply_rules(
        raw,
        country_code=cleaning.country_code,
        vip_level=cleaning.vip_level,
        registered_at=read_time,
        is_active=read_flag,
    )


def silver_merchants(raw: DataFrame) -> DataFrame:
    """Parse and clean the merchant master data, leaving IDs and names unchanged."""
    return _apply_rules(
        raw,
        category=cleaning.category,
        country_code=cleaning.country_code,
        created_at=read_time,
        is_active=read_flag,
    )


def silver_currencies(raw: DataFrame) -> DataFrame:
    """Parse and clean currencies. ``currency_code_raw`` breaks ties between equal cleaned codes."""
    df = raw.withColumn("currency_code_raw", F.col("currency_code"))
    return _apply_rules(
        df, currency_code=cleaning.code, to_usd_rate=cleaning.exchange_rate
    )


def silver_currency_rates(raw: DataFrame) -> DataFrame:
    """Parse and clean the rate snapshots, keeping duplicate and unparseable rows."""
    return _apply_rules(
        raw,
        currency_code=cleaning.code,
        rate_date=read_date,
        to_usd_rate=cleaning.exchange_rate,
    )
