"""Business rules for the payments warehouse. Each returns the rows that violate it."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.cleaning import UNKNOWN_COUNTRY
from tillhouse.functions.parsing import is_non_empty
from tillhouse.layers import marts, silver
from tillhouse.operators.assertions import orphan_keys
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.joins import lookup
from tillhouse.sources.schemas import RATE_COLUMNS
from tillhouse.sources.scratch import materialize

# Alert thresholds: data-quality issues per 100 raw rows, and the week-over-week drop in GMV.
MAX_DIRTY_PCT = 5
MAX_WEEKLY_DROP_PCT = 30


def is_negative() -> Column:
    """Return whether a payment's local or USD amount is negative."""
    return (F.col("amount") < 0) | (F.col("amount_usd") < 0)


def negative_amounts(payments: DataFrame) -> DataFrame:
    """Return payments with a negative local or USD amount. Even refunds are stored as positive."""
    return payments.filter(is_negative()).select("payment_id", "amount", "amount_usd")


def unresolved_payments(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return fact rows with a null or orphaned foreign key, flagging which keys are affected.

    ``dimensions`` maps each key column, such as ``user_key``, to its dimension.
    """
    orphans_df = materialize(orphan_keys(fact, dimensions))
    flagged_df, flags = flag_unresolved(
        fact.select("payment_id", *dimensions), dimensions, orphans_df
    )
    flag_cols = (
        flag.alias(key.replace("_key", "_missing"))
        for key, flag in zip(dimensions, flags)
    )
    return flagged_df.filter(reduce(operator.or_, flags)).select(
        "payment_id", *flag_cols
    )


def flag_unresolved(
    fact: DataFrame, keys: Iterable[str], orphans_df: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Return the fact rows and a flag per key, set if it is null or in the stored ``orphans_df``.

    The join is skipped for keys with no orphaned values, which is the usual case.
    """
    flagged_df = fact
    flags = {key: F.isnull(key) for key in keys}
    for (key,) in orphans_df.select("column_name").distinct().collect():
        orphan_values_df = orphans_df.filter(F.col("column_name") == key).select(
            F.col("column_value").cast(fact.schema[key].dataType).alias(key),
            F.lit(True).alias(f"{key}_dangles"),
        )
        flagged_df = lookup(
            flagged_df, orphan_values_df, [key], "payment_id", sample_from=fact
        )
        flags[key] |= F.isnotnull(f"{key}_dangles")
    return flagged_df, list(flags.values())


def is_impossible_rate() -> Column:
    """Return whether a row's ``success_rate`` is outside the range [0, 1]."""
    return ~F.col("success_rate").between(0, 1)


def impossible_success_rates(summary: DataFrame) -> DataFrame:
    """Return summary rows whose success rate is outside the range [0, 1]."""
    return summary.filter(is_impossible_rate())


def weekly_gmv_drops(
    kpi: DataFrame, max_drop_pct: float = MAX_WEEKLY_DROP_PCT
) -> DataFrame:
    """Return days with an excessive week-over-week GMV drop, except the incomplete latest day."""
    # An unpartitioned window is safe here: the mart has only one row per day.
    latest_day = F.max("date_day").over(Window.partitionBy())
    return (
        kpi.withColumn("latest", latest_day)
        .filter(
            (F.col("date_day") < F.col("latest"))
            & (F.col("gmv_wow_pct") < -max_drop_pct / 100)
        )
        .select("date_day", "gmv_wow_pct")
    )


def exceeds_dirty_threshold(max_dirty_pct: float = MAX_DIRTY_PCT) -> Column:
    """Return whether ``dirty_rows_pct`` exceeds the threshold; false for an empty table."""
    return F.coalesce(F.col("dirty_rows_pct") > max_dirty_pct, F.lit(False))


def excessive_dirt(audit: DataFrame, max_dirty_pct: float = MAX_DIRTY_PCT) -> DataFrame:
    """Return the audit row if the source's dirty row percentage exceeds the threshold."""
    return audit.filter(exceeds_dirty_threshold(max_dirty_pct))


def unusual_currencies(payments: DataFrame) -> DataFrame:
    """Return payments that are not in their country's most common currency.

    Payments without a known country or a currency are excluded. Ties are broken by lowest code.
    """
    eligible_df = materialize(
        payments.filter(
            (F.col("country_code") != UNKNOWN_COUNTRY) & is_non_empty(F.col("currency"))
        ).select("payment_id", "country_code", "currency")
    )
    counts_df = eligible_df.groupBy(
        "country_code", F.col("currency").alias("usual_currency")
    ).count()
    top_currency_df = first_per_key(
        counts_df, ["country_code"], [F.desc("count"), "usual_currency"]
    )
    joined_df = lookup(
        eligible_df,
        materialize(top_currency_df.drop("count")),
        ["country_code"],
        "payment_id",
    )
    return joined_df.filter(F.col("currency") != F.col("usual_currency"))


def premature_payments(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return payments created before their user registered or their merchant was created.

    This indicates a wrong timestamp or id. An unknown party or timestamp never causes a failure.
    """
    sample_from = payments if sample_from is None else sample_from
    df = payments.select("payment_id", "user_id", "merchant_id", "created_at")
    for accounts_df in (
        users.select("user_id", F.col("registered_at").alias("user_since")),
        merchants.select("merchant_id", F.col("created_at").alias("merchant_since")),
    ):
        df = lookup(
            df,
            accounts_df,
            accounts_df.columns[:1],
            "payment_id",
            sample_from=sample_from,
        )
    return df.filter(F.col("created_at") < F.greatest("user_since", "merchant_since"))


def doubtful_rates(
    payments: DataFrame,
    periods: DataFrame,
    raw_snapshots: DataFrame,
    max_jump_pct: int = 5,
    max_age_days: int = 7,
) -> DataFrame:
    """Return suspect rate snapshots, with totals of the successful payments that used each.

    A raw row whose code, date or rate cannot be parsed is ``unreadable`` and includes its raw text.
    It has payments only if it starts a period for which no other row supplies a rate. A period with
    a rate is a ``jump`` if it moved more than ``max_jump_pct`` from the last parsed rate, or else
    ``stale`` if it was used to convert a payment when older than ``max_age_days``.
    """
    rate = F.col("to_usd_rate")
    usage_df = (
        marts.aggregate_daily_settlements(payments, periods)
        .groupBy(F.col("currency").alias("currency_code"), "rate_date")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("amount").alias("amount"),
            F.max(F.datediff("paid_day", "rate_date")).alias("max_age_days"),
        )
    )
    window = Window.partitionBy("currency_code").orderBy("rate_date")
    previous_rate = F.last(rate, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_jump = 100 * F.abs(rate - F.col("previous_rate")) > max_jump_pct * F.abs(
        "previous_rate"
    )
    problem = F.when(is_jump, "jump").when(
        F.col("max_age_days") > max_age_days, "stale"
    )
    period_keys = ["currency_code", "rate_date"]
    period_usage_df = materialize(
        periods.withColumn("previous_rate", previous_rate).join(
            usage_df, period_keys, "left"
        )
    )

    raw_cols = {f"raw_{name}": F.col(name) for name in RATE_COLUMNS}
    unparseable_df = (
        silver.silver_currency_rates(raw_snapshots.withColumns(raw_cols))
        .filter(
            ~is_non_empty(F.col("currency_code"))
            | F.isnull("rate_date")
            | rate.isNull()
        )
        .join(
            period_usage_df.filter(rate.isNull()).drop("to_usd_rate"),
            period_keys,
            "left",
        )
        .withColumn("problem", F.lit("unreadable"))
    )
    return (
        period_usage_df.filter(rate.isNotNull())
        .withColumn("problem", problem)
        .dropna(subset=["problem"])
        .unionByName(unparseable_df, allowMissingColumns=True)
        .select(
            *period_keys,
            "problem",
            rate,
            "previous_rate",
            "max_age_days",
            F.zeroifnull("payments").alias("success_payments"),
            money.zero_if_null("amount").alias("amount_local"),
            *raw_cols,
        )
    )
