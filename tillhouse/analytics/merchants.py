"""Merchant rankings, alerts and ledgers. Payments are aggregated before any join or sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates, metrics, money
from tillhouse.functions.cleaning import REFUNDED, SUCCESS
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.running import count_before, sum_before, with_running
from tillhouse.quality.rules import MAX_WEEKLY_DROP_PCT
from tillhouse.sources.scratch import materialize


def top_by_country(
    payments: DataFrame, merchants: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` known merchants by net GMV in each payment country."""
    merchant_totals = payments.groupBy("country_code", "merchant_id").agg(
        metrics.payments().alias("payments"),
        metrics.net_gmv_or_zero().alias("net_gmv_usd"),
    )
    merchant_details = merchants.select("merchant_id", "merchant_name", "category")
    enriched_totals = merchant_totals.join(
        broadcast_if_small(merchant_details), "merchant_id"
    )
    order_by = [F.desc("net_gmv_usd"), "merchant_id"]
    return top_per_key(
        enriched_totals, ["country_code"], order_by, count, "rank_no"
    ).select(
        "country_code", "rank_no", *merchant_details.columns, "payments", "net_gmv_usd"
    )


def concentration(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rank all merchants by GMV and compute the cumulative share of total GMV at each rank."""
    merchant_gmv = payments.groupBy("merchant_id").agg(metrics.gmv().alias("gmv_usd"))
    gmv = F.col("gmv_usd")
    merchant_totals = materialize(
        merchants.select("merchant_id")
        .join(merchant_gmv, "merchant_id", "left")
        .withColumn("gmv_usd", money.zero_if_null(gmv))
    )
    running_aggs = {"merchants_ahead": count_before(), "gmv_ahead": sum_before(gmv)}
    ranked_merchants = with_running(
        merchant_totals.withColumn("falling", -gmv),
        running_aggs,
        ["falling", "merchant_id"],
    )
    cumulative_gmv = (F.col("gmv_ahead") + gmv).cast(money.TOTAL_TYPE)
    total_gmv = merchant_totals.agg(F.sum(gmv).cast("double")).scalar()
    return ranked_merchants.select(
        "merchant_id",
        (F.col("merchants_ahead") + 1).alias("rank_no"),
        gmv,
        cumulative_gmv.alias("cumulative_gmv_usd"),
        F.try_divide(cumulative_gmv.cast("double"), total_gmv).alias(
            "cumulative_share"
        ),
    )


def weekly_drops(
    payments: DataFrame,
    merchants: DataFrame,
    max_drop_pct: int = MAX_WEEKLY_DROP_PCT,
    min_successes: int = 5,
) -> DataFrame:
    """Find weeks in which a known merchant's GMV fell by more than ``max_drop_pct`` percent.

    Only complete weeks are compared, and the baseline week must have positive GMV and at least
    ``min_successes`` successful payments. Each baseline week looks ahead to the next, so drops
    to zero are detected without generating rows for inactive weeks.
    """
    created_date = dates.to_date("created_at")
    weekly_totals = materialize(
        payments.dropna(subset=["created_at"])
        .groupBy("merchant_id", dates.week_start(created_date).alias("monday"))
        .agg(
            metrics.payments(SUCCESS).alias("successes"),
            metrics.gmv_or_zero().alias("gmv"),
            F.min(created_date).alias("first_day"),
            F.max(created_date).alias("last_day"),
        )
    )
    week_start = F.col("monday")
    gmv = F.col("gmv")
    next_gmv = F.col("next_gmv")
    # Each window partition holds one row per week, regardless of the merchant's payment volume.
    next_week_window = (
        Window.partitionBy("merchant_id")
        .orderBy(F.unix_date(week_start))
        .rangeBetween(7, 7)
    )
    known_merchants = broadcast_if_small(merchants.select("merchant_id"))
    return (
        weekly_totals.withColumn(
            "next_gmv", money.zero_if_null(F.max(gmv).over(next_week_window))
        )
        .filter((F.col("successes") >= min_successes) & (gmv > 0))
        .filter(next_gmv * 100 < gmv * (100 - max_drop_pct))
        .filter(week_start >= weekly_totals.agg(F.min("first_day")).scalar())
        .filter(
            F.date_add(week_start, 13) <= weekly_totals.agg(F.max("last_day")).scalar()
        )
        .join(known_merchants, "merchant_id")
        .select(
            "merchant_id",
            F.date_add(week_start, 7).alias("week_start"),
            next_gmv.alias("gmv_usd"),
            gmv.alias("gmv_prev_week"),
            money.relative_change(next_gmv, gmv).alias("gmv_wow_pct"),
        )
    )


def daily_ledger(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute daily sales, refunds and the closing balance for each known merchant.

    Funds move at settlement, so entries are dated by ``paid_at``, falling back to ``created_at``
    when it is null. A negative balance means the merchant owes money.
    """
    booked_on = F.coalesce(dates.to_date("paid_at"), dates.to_date("created_at"))
    known_merchants = broadcast_if_small(merchants.select("merchant_id"))
    # Each window partition holds one row per day, regardless of the merchant's payment volume.
    cumulative_window = Window.partitionBy("merchant_id").orderBy("booked_on")
    return (
        payments.filter(F.col("status").isin(SUCCESS, REFUNDED) & booked_on.isNotNull())
        .groupBy("merchant_id", booked_on.alias("booked_on"))
        .agg(
            metrics.payments().alias("entries"),
            F.count_if(F.isnull("amount_usd")).alias("unrated_entries"),
            metrics.gmv_or_zero().alias("gmv_usd"),
            metrics.refunds_or_zero().alias("refund_amount_usd"),
            metrics.net_gmv_or_zero().alias("net_gmv_usd"),
        )
        .withColumn("balance_usd", F.sum("net_gmv_usd").over(cumulative_window))
        .join(known_merchants, "merchant_id")
    )
