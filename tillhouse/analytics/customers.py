"""Customer analytics: payment profiles, cohorts, VIP tier history and cross-border flows.

Payments are aggregated per user before joining the user dimension to avoid skew from heavy users.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates, metrics, money
from tillhouse.functions.cleaning import FAILED, SUCCESS, UNKNOWN_COUNTRY
from tillhouse.functions.parsing import is_non_empty
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources.scratch import materialize


def payment_profiles(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Return recency, frequency, spend and preferred payment method for each user in ``users``.

    Recency is relative to the latest date with any payment, not the current date.
    """
    succeeded_at = F.when(metrics.has_status(SUCCESS), F.col("created_at"))
    per_method = payments.groupBy("user_id", "payment_method").agg(
        metrics.payments().alias("attempts"),
        metrics.payments(SUCCESS).alias("successes"),
        metrics.gmv().alias("spent"),
        metrics.refunds().alias("refunded"),
        F.min(succeeded_at).alias("first_success"),
        F.max(succeeded_at).alias("last_success"),
        F.max("created_at").alias("last_attempt"),
    )
    successes = F.col("successes")
    top_method = F.min(F.when(successes > 0, F.struct(-successes, "payment_method")))
    per_user = materialize(
        per_method.groupBy("user_id").agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "successes", "spent", "refunded")
            ),
            F.min("first_success").alias("first_success_at"),
            F.max("last_success").alias("last_success_at"),
            F.max("last_attempt").alias("last_attempt"),
            top_method["payment_method"].alias("preferred_method"),
        )
    )
    as_of_date = per_user.agg(F.max(dates.to_date("last_attempt"))).scalar()
    return users.join(per_user, "user_id", "left").select(
        "user_id",
        "vip_level",
        F.zeroifnull("attempts").alias("payments"),
        F.zeroifnull(successes).alias("success_payments"),
        money.zero_if_null("spent").alias("gmv_usd"),
        money.zero_if_null("refunded").alias("refund_amount_usd"),
        "first_success_at",
        "last_success_at",
        F.datediff(as_of_date, dates.to_date("last_success_at")).alias("recency_days"),
        "preferred_method",
    )


def cohort_retention(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Compute monthly paying-user retention and GMV per cohort, from its registration month on."""
    user_cohorts = users.dropna(subset=["registered_at"]).select(
        "user_id",
        F.trunc(dates.to_date("registered_at"), "month").alias("cohort_month"),
    )
    monthly_spend = (
        payments.filter(metrics.has_status(SUCCESS))
        .groupBy(
            "user_id", dates.month_index(dates.to_date("created_at")).alias("month")
        )
        .agg(F.sum("amount_usd").alias("spent"))
    )
    cohort_activity = (
        monthly_spend.join(broadcast_if_small(user_cohorts), "user_id")
        .withColumn(
            "months_since", F.col("month") - dates.month_index(F.col("cohort_month"))
        )
        .filter(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("paying_users"), F.sum("spent").alias("spent"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_users")
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_users",
        "paying_users",
        metrics.rate(F.col("paying_users"), F.col("cohort_users")).alias(
            "retention_rate"
        ),
        money.zero_if_null("spent").alias("gmv_usd"),
    )


def growth_accounting(payments: DataFrame) -> DataFrame:
    """Count new, retained, returned and lost (churned) paying users per month.

    A user with a successful payment is new, retained from the previous month, or returned after
    a gap. Each month's paying users equal the previous month's, plus new and returned, minus lost.
    The output extends to the latest month with any payment, even if none succeeded that month.
    """
    month = F.col("month_start")
    payer_id = F.when(
        metrics.has_status(SUCCESS) & is_non_empty(F.col("user_id")), F.col("user_id")
    )
    user_months = materialize(
        payments.dropna(subset=["created_at"])
        .select(
            payer_id.alias("user_id"), F.trunc(dates.to_date("created_at"), "month")
        )
        .toDF("user_id", "month_start")
        .distinct()
    )
    active_user_months = user_months.dropna()
    # The data is already deduplicated to one row per user and month.
    previous_active_month = F.lag(month).over(
        Window.partitionBy("user_id").orderBy(month)
    )
    month_gap = F.col("pause")
    monthly_counts = (
        active_user_months.withColumn(
            "pause", dates.month_index(month) - dates.month_index(previous_active_month)
        )
        .groupBy(month)
        .agg(
            F.count(F.lit(1)).alias("paying_users"),
            F.count_if(month_gap.isNull()).alias("new_users"),
            F.count_if(month_gap == 1).alias("retained_users"),
            F.count_if(month_gap > 1).alias("returned_users"),
        )
    )
    monthly_counts = materialize(monthly_counts)
    previous_month_counts = monthly_counts.filter(
        month < user_months.agg(F.max(month)).scalar()
    ).select(
        F.add_months(month, 1).alias("month_start"),
        F.col("paying_users").alias("users_before"),
    )
    return (
        monthly_counts.join(previous_month_counts, "month_start", "full")
        .fillna(0)
        .withColumn("lost_users", F.col("users_before") - F.col("retained_users"))
        .drop("users_before")
    )


def cross_border_flows(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Compute payment count, failure rate and GMV by home country and payment country."""
    per_user = payments.groupBy(
        "user_id", F.col("country_code").alias("payment_country")
    ).agg(
        metrics.payments().alias("attempts"),
        metrics.payments(FAILED).alias("failures"),
        metrics.gmv().alias("spent"),
    )
    user_countries = broadcast_if_small(
        users.select("user_id", F.col("country_code").alias("home_country"))
    )
    home_country = F.col("home_country")
    payment_country = F.col("payment_country")
    both_known = (home_country != UNKNOWN_COUNTRY) & (
        payment_country != UNKNOWN_COUNTRY
    )
    return (
        per_user.join(user_countries, "user_id", "left")
        .fillna(UNKNOWN_COUNTRY, ["home_country"])
        .groupBy(home_country, payment_country)
        .agg(
            F.when(both_known, home_country != payment_country).alias(
                "is_cross_border"
            ),
            F.sum("attempts").alias("payments"),
            metrics.rate(F.sum("failures"), F.sum("attempts")).alias("failure_rate"),
            money.zero_if_null(F.sum("spent")).alias("gmv_usd"),
        )
    )


def tier_gmv_then_and_now(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate GMV by the user's VIP tier as of payment time and their current tier."""
    payment_events = payments.select(
        "payment_id",
        "user_id",
        "created_at",
        F.when(metrics.has_status(SUCCESS), F.col("amount_usd")).alias("spent"),
    )
    tier_versions = history.select(
        "user_id", F.col("valid_from").alias("created_at"), "vip_level"
    )
    per_user = (
        as_of_join(
            payment_events,
            tier_versions,
            ["user_id"],
            "created_at",
            "payment_id",
            "version",
        )
        .groupBy("user_id", F.col("version.vip_level").alias("vip_level_then"))
        .agg(metrics.payments().alias("attempts"), F.sum("spent").alias("spent"))
    )
    current_tiers = history.filter("is_current").select(
        "user_id", F.col("vip_level").alias("vip_level_now")
    )
    return (
        per_user.join(broadcast_if_small(current_tiers), "user_id", "left")
        .groupBy("vip_level_then", "vip_level_now")
        .agg(
            F.sum("attempts").alias("payments"),
            F.count("vip_level_now").alias("paying_users"),
            money.zero_if_null(F.sum("spent")).alias("gmv_usd"),
        )
    )
