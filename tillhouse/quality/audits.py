"""Audits of payment cleaning, and reconciliation of the live feed against the batch export."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates, metrics, money
from tillhouse.functions.cleaning import SUCCESS
from tillhouse.functions.parsing import is_non_empty, parse_decimal
from tillhouse.layers import marts, silver
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.running import max_before, with_running
from tillhouse.operators.sizes import is_small
from tillhouse.sources.schemas import PAYMENT_COLUMNS
from tillhouse.sources.scratch import materialize

CLEANING_FLAGS = (
    "country_filled",
    "amount_filled",
    "status_normalized",
    "paid_at_corrected",
)


def _duplicate_ids(raw: DataFrame) -> DataFrame:
    counts_df = raw.groupBy("payment_id").agg(F.count(F.lit(1)).alias("copies"))
    return materialize(counts_df.filter(F.col("copies") > 1))


def cleaning_by_day(raw: DataFrame) -> DataFrame:
    """Count rows removed, filled and corrected by cleaning, by the retained row's creation date.

    Also count unparseable amounts, which default to 0.00 without setting a flag.
    """
    amount = F.col("amount")
    is_unparseable = (
        amount.isNotNull() & parse_decimal(amount, money.AMOUNT_TYPE).isNull()
    )
    cleaned_df = silver.standardize_payments(
        silver.deduplicate_payments(raw), is_unparseable.alias("unreadable")
    )
    return (
        cleaned_df.join(broadcast_if_small(_duplicate_ids(raw)), "payment_id", "left")
        .groupBy(marts.created_day())
        .agg(
            metrics.payments().alias("silver_rows"),
            F.sum(F.coalesce("copies", F.lit(1)) - 1).alias("duplicate_rows_removed"),
            *(F.count_if(flag).alias(f"{flag}_rows") for flag in CLEANING_FLAGS),
            F.count_if("unreadable").alias("amount_unreadable_rows"),
        )
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Report each duplicated payment's conflicting columns and any tie on the earliest timestamp.

    Rows are aggregated by version, then by timestamp, then by payment. Each stage uses partial
    aggregation, so no task ever holds all the duplicates of one payment.
    """
    value_cols = PAYMENT_COLUMNS[1:]
    # Prefilter unique ids only by broadcast: a shuffle join would send an id's rows to one task.
    if is_small(duplicate_ids_df := _duplicate_ids(raw)):
        raw = raw.join(F.broadcast(duplicate_ids_df), "payment_id", "left_semi")
    versions_df = raw.groupBy(*PAYMENT_COLUMNS).count()
    by_timestamp_df = (
        silver.with_created_time(versions_df)
        .groupBy("payment_id", "created_time")
        .agg(
            F.sum("count").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            # Wrap values in a struct so that min and max do not skip nulls.
            *(F.min(F.struct(name)).alias(f"least_{name}") for name in value_cols),
            *(F.max(F.struct(name)).alias(f"greatest_{name}") for name in value_cols),
        )
    )
    differing_cols = (
        F.when(F.min(f"least_{c}") != F.max(f"greatest_{c}"), c) for c in value_cols
    )
    earliest = F.min(F.struct(F.isnull("created_time"), "created_time", "versions"))
    by_payment_df = by_timestamp_df.groupBy("payment_id").agg(
        F.sum("copies").alias("copies"),
        F.sum("versions").alias("versions"),
        F.concat_ws(",", *differing_cols).alias("differing_columns"),
        F.min("created_time").alias("earliest_created_at"),
        (earliest["versions"] > 1).alias("tied_at_earliest"),
    )
    return by_payment_df.filter(F.col("copies") > 1)


def double_charges(payments: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Find suspected double charges: successful payments repeated within ``within_seconds``.

    Deduplication misses these because each has its own id. Each is paired with the previous
    successful payment that has the same user, merchant, currency and positive amount.
    """
    charge_keys = ["user_id", "merchant_id", "currency", "amount"]
    has_party_ids = is_non_empty(F.col("user_id")) & is_non_empty(F.col("merchant_id"))
    charges_df = materialize(
        payments.filter(
            metrics.has_status(SUCCESS) & has_party_ids & (F.col("amount") > 0)
        )
        .select("payment_id", *charge_keys, "created_at")
        .dropna()
    )
    order_by = ["created_at", "payment_id"]
    seconds_apart = dates.interval_to_seconds(
        F.col("created_at") - F.col("previous.created_at")
    )
    return (
        with_running(
            charges_df,
            {"previous": max_before(F.struct(*order_by))},
            order_by,
            charge_keys,
        )
        .filter(seconds_apart <= within_seconds)
        .select(
            *charges_df.columns,
            F.col("previous.payment_id").alias("previous_payment_id"),
            seconds_apart.alias("seconds_apart"),
        )
    )


def feed_breaks(
    payments: DataFrame, messages: DataFrame, feed_start: datetime.date
) -> DataFrame:
    """Reconcile the cleaned export with the parsed feed and return each break with its type.

    Feed values come from a payment's first accepted message. A payment created before
    ``feed_start``, or at an unknown time, is not expected in the feed.
    """
    value_cols = ("status", "currency", "amount")
    feed_df = (
        messages.filter("accepted")
        .select("payment_id", "published_at", "message_id", *value_cols)
        .distinct()
        .groupBy("payment_id")
        .agg(
            F.count(F.lit(1)).alias("feed_messages"),
            F.min_by(
                F.struct(*value_cols), F.struct("published_at", "message_id")
            ).alias("feed"),
        )
    )
    batch_df = payments.select(
        "payment_id", "created_at", F.struct(*value_cols).alias("batch")
    )
    is_expected = dates.to_date("created_at") >= F.lit(feed_start)
    break_type = (
        F.when(F.isnull("batch"), "missing_in_batch")
        .when(F.isnull("feed") & is_expected, "missing_in_feed")
        .when(F.col("batch") != F.col("feed"), "values_differ")
        .when(F.col("feed_messages") > 1, "repeated_in_feed")
    )
    return (
        batch_df.join(feed_df, "payment_id", "full")
        .select(
            "payment_id",
            break_type.alias("break_type"),
            F.zeroifnull("feed_messages").alias("feed_messages"),
            *(
                F.col(f"{side}.{column}").alias(f"{side}_{column}")
                for column in ("status", "amount")
                for side in ("batch", "feed")
            ),
        )
        .dropna(subset=["break_type"])
    )


def stratified_sample(
    payments: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample payments for a manual audit, stratified by country and status.

    Payments are ranked by a hash of their id, so the sample is uniform and deterministic
    regardless of row order. A different ``seed`` gives a different sample.
    """
    strata_cols = ["country_code", "status"]
    candidates_df = materialize(payments.select("payment_id", *strata_cols, "amount"))
    hash_order = [F.xxhash64(F.lit(seed), "payment_id"), "payment_id"]
    sample_df = top_per_key(
        candidates_df, strata_cols, hash_order, per_stratum, "draw_no"
    )
    sizes_df = candidates_df.groupBy(*strata_cols).agg(
        F.count(F.lit(1)).alias("stratum_size")
    )
    return sample_df.join(sizes_df, strata_cols).select(
        *candidates_df.columns, "stratum_size"
    )
