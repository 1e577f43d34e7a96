"""Run one check or audit on the raw tables in a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import cleaning
from tillhouse.layers import marts
from tillhouse.layers import queries as built
from tillhouse.plans.catalog import STAR
from tillhouse.plans.models import Models
from tillhouse.quality import audits, profiling, rules, suite
from tillhouse.sources.schemas import EXPORT_TABLES, read_table
from tillhouse.streaming.messages import parse_messages


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse's 52 data-quality checks and return the result of each."""
    return suite.run_checks(
        Models.over(spark, data_dir).build(suite.CHECKED_MODELS)
    ).results


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in columns that should be unique, including raw payment ids."""
    models = Models.over(spark, data_dir).build(suite.UNIQUE_COLUMNS)
    return suite.duplicate_keys(
        models, {"raw_payments": ("payment_id",), **suite.UNIQUE_COLUMNS}
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a null in a required column of the silver or fact table."""
    models = Models.over(spark, data_dir).build(STAR)
    return suite.missing_values(
        models, ("silver_payments", "fct_payments"), "payment_id"
    )


def check_accepted_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and silver statuses outside the four accepted values, with their cleaned form."""
    models = Models.over(spark, data_dir)
    return suite.unexpected_statuses(
        models, ("raw_payments", "silver_payments")
    ).select(
        "model_name",
        F.col("column_value").alias("status_value"),
        "occurrences",
        cleaning.status(F.col("column_value")).alias("cleaned_status"),
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver natural keys and fact foreign keys that are missing from their dimension."""
    models = Models.over(spark, data_dir).build([*STAR, "dim_date"])
    natural_keys = {
        "user_id": ("dim_user", "user_id"),
        "merchant_id": ("dim_merchant", "merchant_id"),
        "currency": ("dim_currency", "currency_code"),
    }
    return (
        suite.orphan_references(models, "silver_payments", natural_keys)
        .union(suite.orphan_fact_keys(models))
        .withColumnRenamed("occurrences", "payments")
    )


def check_amounts_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a negative amount."""
    return rules.negative_amounts(Models.over(spark, data_dir)["priced_payments"])


def check_foreign_keys_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with an unresolved foreign key to any of the four dimensions."""
    models = built.build_star_schema_with_dim_date(spark, data_dir)
    return suite.rule_failures(models, "check_foreign_keys_resolve")


def check_success_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every success rate in the daily summary is between 0 and 1.

    Failing rows are stored in the warehouse's ``quality`` namespace.
    """
    models = Models.over(spark, data_dir)
    mart = "daily_payment_summary"
    summary_df = models.store(
        mart, marts.daily_payment_summary(models["priced_payments"])
    )
    suite.store_failures(models, suite.Check(mart, "check_success_rate_range", None))
    failure_count = F.count_if(rules.is_impossible_rate())
    return summary_df.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        failure_count.alias("failures"),
        F.min("success_rate").alias("min_success_rate"),
        F.max("success_rate").alias("max_success_rate"),
        (failure_count == 0).alias("passed"),
    )


def check_gmv_weekly_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which GMV fell more than 30% week over week."""
    return rules.weekly_gmv_drops(built.daily_kpi(spark, data_dir))


def check_dirty_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at most 5% of the raw payments are dirty."""
    return (
        read_table(spark, data_dir, "raw_payments")
        .agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            marts.dirty_rows_pct().alias("dirty_rows_pct"),
        )
        .withColumn("passed", ~rules.exceeds_dirty_threshold())
    )


def check_mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored mart's payment count and GMV against the fact table."""
    return suite.mart_totals(
        built.build_star_schema(spark, data_dir).build(suite.ADDITIVE_MARTS)
    )


def check_country_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that are not in their country's most common currency."""
    return rules.unusual_currencies(Models.over(spark, data_dir)["silver_payments"])


def check_party_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments that predate their user's or merchant's account."""
    models = Models.over(spark, data_dir)
    input_dfs = models.get("silver_payments", "silver_users", "silver_merchants")
    return rules.premature_payments(*input_dfs, sample_from=models["bronze_payments"])


def check_rate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable, sharply changed or stale rate snapshots, with affected payment totals."""
    model_names = "silver_payments", "dim_currency_rate", "bronze_currency_rates"
    return rules.doubtful_rates(*Models.over(spark, data_dir).get(*model_names))


def raw_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every raw column and count its values by kind."""
    tables = {name: read_table(spark, data_dir, name) for name in EXPORT_TABLES}
    return profiling.column_types(tables)


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each delivery's distribution drift in country, currency, status and method."""
    export_df = read_table(spark, data_dir, "raw_payments")
    return profiling.delivery_drift(
        export_df, read_table(spark, data_dir, "raw_payment_batches")
    )


def cleaning_audit_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the rows removed, filled and corrected by cleaning."""
    return audits.cleaning_by_day(read_table(spark, data_dir, "raw_payments"))


def duplicate_payment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which duplicated payments are exact duplicates and which have conflicting values."""
    return audits.duplicate_conflicts(read_table(spark, data_dir, "raw_payments"))


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful payments that repeat an earlier one under a new id within ten minutes."""
    return audits.double_charges(Models.over(spark, data_dir)["silver_payments"])


def feed_batch_reconciliation(
    spark: SparkSession,
    data_dir: str,
    feed_start: datetime.date = datetime.date(2024, 4, 1),
) -> DataFrame:
    """Return the reconciliation breaks between the live feed and the batch export."""
    models = Models.over(spark, data_dir)
    messages_df = parse_messages(models["payment_messages"])
    return audits.feed_breaks(models["silver_payments"], messages_df, feed_start)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 payments per country and status."""
    return audits.stratified_sample(Models.over(spark, data_dir)["silver_payments"])
