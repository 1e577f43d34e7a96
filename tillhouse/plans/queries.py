"""Queries that run one maintenance job on a fresh warehouse and return the result."""

import datetime
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import jobs
from tillhouse.functions import metrics, money
from tillhouse.layers import marts, rates
from tillhouse.layers.gold import MONTH_COLUMN, REPRICED_ON_COLUMN
from tillhouse.layers.queries import build_star_schema
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.key_sets import distinct_counts
from tillhouse.plans import (
    changes,
    daily_run,
    deliveries,
    incremental,
    maintenance,
    payment_files,
)
from tillhouse.plans.catalog import DIMENSIONS, FULL_BUILD, MARTS, STAR
from tillhouse.plans.incremental import FACT
from tillhouse.plans.models import Models
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

_GOLD = (*DIMENSIONS, "dim_date", "fct_payments")
# Marts that summarize a daily run, mapped to their grouping key and payment count column.
_DAILY_FIGURES = {
    "daily_kpi": ("date_day", "total_payments"),
    "gmv_by_country": ("country_code", "payments"),
    "vip_gmv_summary": ("vip_level", "payments"),
    "currency_rate_impact": ("rate_strategy", "success_payments"),
}
# Marts and analyses used to measure the impact of switching the rate strategy.
_GMV_REPORTS = (
    "daily_payment_summary",
    "daily_kpi",
    "gmv_by_country",
    "vip_gmv_summary",
    "cross_border_flows",
    "monthly_kpi",
    "user_payment_profile",
    "user_cohort_retention",
    "merchant_gmv_concentration",
)


def _prepare_for_merge(
    spark: SparkSession,
    data_dir: str,
    names: Collection[str],
    rate_strategy: str | None = None,
) -> Models:
    return changes.build_for_merging(
        Models.over(spark, data_dir, None, rate_strategy), names
    )


def _usd(name: str) -> Column:
    return money.zero_if_null(F.sum("amount_usd")).alias(name)


def warehouse_rebuild_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GMV by country before and after refreshing fixed rates from the latest snapshots."""
    models = Models.over(spark, data_dir).build()
    before_df = materialize(models["gmv_by_country"]).alias("before")
    maintenance.refresh_fixed_rates(models)
    after_df = models["gmv_by_country"].alias("after")
    return after_df.join(before_df, "country_code").select(
        "country_code",
        "after.payments",
        *(
            F.col(f"{side}.{metric}").alias(f"{metric}_{side}")
            for metric in ("gmv_usd", "net_gmv_usd")
            for side in ("before", "after")
        ),
    )


def fct_monthly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each monthly partition of the fact table."""
    fact_df = build_star_schema(spark, data_dir).warehouse.read(FACT)
    party_keys = {"distinct_users": "user_key", "distinct_merchants": "merchant_key"}
    totals_df = fact_df.groupBy(MONTH_COLUMN).agg(
        metrics.payments().alias("payments"),
        _usd("amount_usd"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return totals_df.join(
        distinct_counts(fact_df, [MONTH_COLUMN], party_keys), MONTH_COLUMN
    ).select(
        MONTH_COLUMN,
        "payments",
        *party_keys,
        "amount_usd",
        "first_created_at",
        "last_created_at",
    )


def fct_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all daily deliveries into the fact table and return it."""
    models = _prepare_for_merge(spark, data_dir, _GOLD)
    deliveries.land_deliveries(models.warehouse, models["raw_payment_batches"])
    incremental.merge_into_fact(models)
    return models.warehouse.read(FACT)


def fct_incremental_merge_daily_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table at daily rates after merging all payments and late-arriving rates."""
    models = _prepare_for_merge(
        spark, data_dir, [*_GOLD, "dim_currency_rate"], rates.DAILY_RATE
    )
    deliveries.land_deliveries(models.warehouse, models["raw_payment_batches"])
    deliveries.land_rate_deliveries(models.warehouse, models["raw_rate_batches"])
    incremental.merge_into_fact(models)
    return models.warehouse.read(FACT).select(
        *models["fct_payments"].columns, MONTH_COLUMN, REPRICED_ON_COLUMN
    )


def delivery_rollback(
    spark: SparkSession,
    data_dir: str,
    delivery_date: datetime.date = datetime.date(2024, 5, 3),
) -> DataFrame:
    """Merge all deliveries, roll one back and return the outcome for each of its payments."""
    models = _prepare_for_merge(spark, data_dir, _GOLD)
    deliveries.land_deliveries(models.warehouse, models["raw_payment_batches"])
    incremental.merge_into_fact(models)
    return maintenance.withdraw_delivery(
        models.build(["daily_payment_summary"]), delivery_date
    )


def payment_files_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming files into the fact table and report the outcome of each file's lines."""
    models = _prepare_for_merge(spark, data_dir, _GOLD)
    return payment_files.load_files(models, models["payment_files"])


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every delivery date and return payments and GMV from four marts."""
    models = _prepare_for_merge(spark, data_dir, set(FULL_BUILD) - {"silver_payments"})
    daily_run.run_days(models, *models.get("raw_payment_batches", "raw_user_changes"))
    mart_dfs = (
        models.read(mart).select(
            F.lit(mart).alias("model_name"),
            F.col(key_col).cast("string").alias("group_value"),
            F.col(count_col).alias("payments"),
            "gmv_usd",
        )
        for mart, (key_col, count_col) in _DAILY_FIGURES.items()
    )
    return reduce(DataFrame.union, mart_dfs)


def warehouse_fx_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and GMV of nine reports before and after switching to daily rates."""
    initial_models = Models.over(spark, data_dir).build()

    def summarize_reports() -> DataFrame:
        models = Models.over(spark, data_dir, initial_models.warehouse.root)

        def aggregate_report(name: str) -> DataFrame:
            report_df = (
                models.read(name) if name in MARTS else jobs.run_analysis(models, name)
            )
            return report_df.agg(
                F.lit(models.rate_strategy).alias("rate_strategy"),
                F.lit(name).alias("report_name"),
                F.count(F.lit(1)).alias("row_count"),
                money.zero_if_null(F.sum("gmv_usd")).alias("gmv_usd"),
            )

        return materialize(
            reduce(
                DataFrame.union, run_concurrently(spark, aggregate_report, _GMV_REPORTS)
            )
        )

    before_df = summarize_reports()
    maintenance.switch_rate_strategy(initial_models, rates.DAILY_RATE)
    return before_df.union(summarize_reports())


def daily_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply all daily deliveries to the stored daily summary and return it."""
    models = _prepare_for_merge(spark, data_dir, ["dim_currency"])
    models.store(
        "daily_payment_summary", marts.daily_payment_summary(models["priced_payments"])
    )
    deliveries.land_deliveries(models.warehouse, models["raw_payment_batches"])
    incremental.refresh_summary(models)
    return models.read("daily_payment_summary")


def delivery_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserted and updated payment counts and the GMV delta for each daily delivery."""
    models = Models.over(spark, data_dir)
    deliveries.land_deliveries(models.warehouse, models["raw_payment_batches"])
    return changes.change_report(models)


def fct_month_restatement(
    spark: SparkSession, data_dir: str, month: str = "2024-03"
) -> DataFrame:
    """Compare USD by month and currency before and after restating a month at its closing rates."""
    models = build_star_schema(spark, data_dir)

    def aggregate_fact(*agg_exprs: Column) -> DataFrame:
        totals_df = (
            models.warehouse.read(FACT)
            .groupBy(MONTH_COLUMN, "currency")
            .agg(*agg_exprs)
        )
        return totals_df.select(
            F.struct(MONTH_COLUMN, "currency").alias("group"), *totals_df.columns[2:]
        )

    before_df = materialize(aggregate_fact(_usd("amount_usd_before")))
    maintenance.restate_month(models, month)
    after_df = aggregate_fact(
        metrics.payments().alias("payments"), _usd("amount_usd_after")
    )
    return after_df.join(before_df, "group").select(
        "group.*", "payments", "amount_usd_before", "amount_usd_after"
    )


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land or quarantine each daily delivery based on its data quality, and report the outcome."""
    models = Models.over(spark, data_dir)
    return deliveries.land_or_quarantine_deliveries(
        models.warehouse, models["raw_payment_batches"]
    )


def dim_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all user changes into the user dimension and return it."""
    models = Models.over(spark, data_dir).build(["dim_user"])
    return maintenance.upsert_users(models, models["raw_user_changes"]).drop(
        "last_change_id"
    )


def fct_late_user_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill keys for late-arriving users and return the payments that had no user key."""
    models = Models.over(spark, data_dir).build(STAR)
    maintenance.upsert_users(models, models["raw_user_changes"])
    orphans_df = broadcast_if_small(maintenance.repair_user_keys(models))
    return (
        models["fct_payments"]
        .join(orphans_df, "payment_id")
        .select("payment_id", "payment_key", "user_id", "user_key")
        .withColumn("repaired", F.col("user_key").isNotNull())
    )
