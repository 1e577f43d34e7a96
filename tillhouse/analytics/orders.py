"""Order lifecycle analytics: payment attempts, settlement and refunds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates, metrics, money
from tillhouse.functions.cleaning import PENDING, REFUNDED, SUCCESS
from tillhouse.functions.parsing import is_non_empty
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import sum_before, with_running
from tillhouse.sources.scratch import materialize


def order_funnel(payments: DataFrame) -> DataFrame:
    """Summarize order outcomes by first payment method. Refunds do not count as attempts."""
    is_attempt = ~metrics.has_status(REFUNDED)
    sort_keys = (F.isnull("created_at"), "created_at", "payment_id")
    attempt = F.struct(*sort_keys, "payment_method", "status")
    orders = (
        payments.filter(is_non_empty(F.col("order_id")))
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_attempt, attempt)).alias("first"),
            F.count_if(is_attempt).alias("tries"),
            (metrics.payments(SUCCESS) > 0).alias("paid"),
            (metrics.payments(REFUNDED) > 0).alias("refunded"),
        )
        .filter(F.col("tries") > 0)
    )
    is_paid = F.col("paid")
    is_paid_first_try = F.col("first.status") == SUCCESS
    order_count = F.count(F.lit(1))
    return orders.groupBy(F.col("first.payment_method").alias("first_method")).agg(
        order_count.alias("order_count"),
        F.sum("tries").alias("attempts"),
        F.count_if(is_paid_first_try).alias("paid_first_try"),
        F.count_if(is_paid & ~is_paid_first_try).alias("paid_later"),
        F.count_if(~is_paid).alias("unpaid"),
        F.count_if(is_paid & F.col("refunded")).alias("refunded_orders"),
        metrics.rate(F.count_if(is_paid), order_count).alias("conversion_rate"),
    )


def pending_ageing(
    payments: DataFrame, bands: Sequence[int] = (0, 2, 8, 31, 91)
) -> DataFrame:
    """Aggregate pending payments by method and age band, labelled by its lower bound in days.

    Age is relative to the latest payment date in the data; undated payments get a null band. A
    payment is superseded when another attempt has paid its order: it should be cancelled before
    it also settles, and its amount is excluded from the outstanding total.
    """
    is_pending = metrics.has_status(PENDING)
    projected_payments = materialize(
        payments.select(
            F.nullif("order_id", F.lit("")).alias("order_id"),
            "status",
            "payment_method",
            dates.to_date("created_at").alias("date_day"),
            F.when(is_pending, F.col("amount_usd")).alias("amount_usd"),
        )
    )
    pending_totals = (
        projected_payments.filter(is_pending)
        .groupBy("order_id", "payment_method", "date_day")
        .agg(metrics.payments().alias("payments"), F.sum("amount_usd").alias("usd"))
    )
    paid_orders = projected_payments.filter(metrics.has_status(SUCCESS)).select(
        "order_id", F.lit(True).alias("paid")
    )
    age_days = F.datediff(
        projected_payments.agg(F.max("date_day")).scalar(), "date_day"
    )
    age_band = F.array_max(
        F.filter(F.lit(list(bands)), lambda min_age: min_age <= F.col("age"))
    )
    return (
        pending_totals.join(paid_orders.distinct(), "order_id", "left")
        .withColumn("age", age_days)
        .groupBy("payment_method", age_band.alias("min_age_days"))
        .agg(
            F.sum("payments").alias("pending_payments"),
            F.sum(F.nvl2("paid", "payments", F.lit(0))).alias("superseded_payments"),
            money.zero_if_null(F.sum(F.nvl2("paid", F.lit(0), "usd"))).alias(
                "outstanding_usd"
            ),
        )
    )


def match_refunds(payments: DataFrame) -> DataFrame:
    """Match refunds to their original payments and flag cumulative refunds above the amount paid.

    The original is the latest successful payment with the same order and currency created at or
    before the refund. Unmatched refunds have only their own id and amount populated.
    """
    is_original_candidate = (
        metrics.has_status(SUCCESS)
        & is_non_empty(F.col("order_id"))
        & is_non_empty(F.col("currency"))
        & F.isnotnull("created_at")
    )
    is_refund = metrics.has_status(REFUNDED)
    refunds_and_candidates = materialize(
        payments.filter(is_refund | is_original_candidate).select(
            "order_id", "currency", "created_at", "payment_id", "amount", "status"
        )
    )
    refunds = refunds_and_candidates.filter(is_refund)
    # Few orders have a refund, and only their successful payments need sorting for the as-of join.
    refunded_orders = materialize(refunds.groupBy("order_id").count())
    candidates = lookup(
        refunds_and_candidates.filter(~is_refund),
        refunded_orders,
        ["order_id"],
        "payment_id",
    )
    originals = candidates.dropna(subset=["count"]).drop("count")
    matched_refunds = materialize(
        as_of_join(
            refunds,
            originals,
            ["order_id", "currency"],
            "created_at",
            "payment_id",
            "paid",
        ).select(
            F.col("payment_id").alias("refund_payment_id"),
            F.col("amount").alias("refund_amount"),
            F.col("paid.payment_id").alias("original_payment_id"),
            F.col("paid.amount").alias("original_amount"),
            F.datediff(
                dates.to_date("created_at"), dates.to_date("paid.created_at")
            ).alias("days_to_refund"),
            "created_at",
        )
    )
    refund_amount = F.col("refund_amount")
    refunds_with_totals = with_running(
        matched_refunds,
        {"refunded_before": sum_before(refund_amount)},
        order_by=["created_at", "refund_payment_id"],
        partition_by=["original_payment_id"],
    )
    cumulative_refunded = F.when(
        F.isnotnull("original_payment_id"), F.col("refunded_before") + refund_amount
    )
    return refunds_with_totals.withColumns(
        {
            "refunded_so_far": cumulative_refunded.cast(money.TOTAL_TYPE),
            "over_refunded": cumulative_refunded > F.col("original_amount"),
        }
    ).drop("created_at", "refunded_before")


def settlement_percentiles(
    payments: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the seconds from creation to settlement, per payment method.

    Uses a cumulative histogram with one-second buckets, so no single task holds all of a method's
    payments. Successful payments with missing or corrected timestamps are excluded.
    """
    latency = F.col("wait")
    bucket_count = F.col("count")
    seconds_to_settle = dates.interval_to_seconds(
        F.col("paid_at") - F.col("created_at")
    )
    histogram = materialize(
        payments.filter(metrics.has_status(SUCCESS) & ~F.col("paid_at_corrected"))
        .dropna(subset=["created_at", "paid_at"])
        .groupBy("payment_method", seconds_to_settle.alias("wait"))
        .count()
    )
    method_totals = histogram.groupBy("payment_method").agg(
        F.sum(bucket_count).alias("payments")
    )
    cumulative_histogram = with_running(
        histogram, {"faster": sum_before(bucket_count)}, ["wait"], ["payment_method"]
    )
    cumulative_count = F.col("faster") + bucket_count
    total_count = F.col("payments")
    return (
        lookup(
            cumulative_histogram,
            method_totals,
            ["payment_method"],
            "wait",
            sample_from=histogram,
        )
        .groupBy("payment_method", total_count)
        .agg(
            *(
                F.min(
                    F.when(100 * cumulative_count >= percent * total_count, latency)
                ).alias(f"p{percent}_seconds")
                for percent in percents
            ),
            F.max(latency).alias("max_seconds"),
        )
    )
