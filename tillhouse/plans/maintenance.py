"""Warehouse maintenance: rate changes, delivery withdrawals, user updates and late-arriving users."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.layers import gold, rates, silver
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.operators.running import with_dense_key
from tillhouse.plans import changes, deliveries
from tillhouse.plans.catalog import table_of
from tillhouse.plans.incremental import (
    FACT,
    run_incremental_update,
    merge_into_fact,
    refresh_summary,
)
from tillhouse.plans.models import STRATEGY_TAG_PREFIX, Models
from tillhouse.sources.schemas import SCHEMAS, USER_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import partition_values

USER_CHANGES = "bronze.raw_user_changes"


def rebuild_downstream(models: Models, name: str) -> list[str]:
    """Rebuild downstream models and return their names, preserving merged payments and keys."""
    stale_models = models.stale_after(name)
    overrides = {}
    if "fct_payments" not in stale_models:
        return models.rebuild_dependents(name)

    def build_fact_with_existing_keys() -> DataFrame:
        payments, *dimensions = models.get(*models.catalog["fct_payments"].inputs)
        keys = materialize(
            models.read("fct_payments").select("payment_id", "payment_key")
        )
        options = {"rate_strategy": models.rate_strategy, "sample_from": payments}
        return gold.build_fact_rows(
            payments.join(keys, "payment_id"), *dimensions, **options
        )

    preserve_merges = (
        changes.logged_steps(models.warehouse) and "silver_payments" not in stale_models
    )
    if preserve_merges and models.is_stored("fct_payments"):
        merge_into_fact(models)
        overrides["fct_payments"] = build_fact_with_existing_keys
    run_incremental_update(models.build(stale_models, instead=overrides))
    return stale_models


def switch_rate_strategy(models: Models, rate_strategy: str) -> Models:
    """Reprice the fact table with a new strategy, rebuild its marts and return the new models.

    All keys are preserved and no other table is modified. The strategy is tagged on the fact table,
    so all subsequent merges, reports and analyses use it.
    """
    updated_models = models.with_strategy(rate_strategy)
    currency_dimensions = models.get("dim_currency", "dim_currency_rate")

    def replace_strategy_tag(tags: list[str]) -> list[str]:
        return [
            STRATEGY_TAG_PREFIX + rate_strategy,
            *(tag for tag in tags if not tag.startswith(STRATEGY_TAG_PREFIX)),
        ]

    def reprice(facts: DataFrame) -> DataFrame:
        return gold.with_month_partition(
            gold.convert_to_usd(facts, *currency_dimensions, rate_strategy)
        )

    models.warehouse.rewrite(FACT, reprice, replace_strategy_tag, keep_copy=False)
    updated_models.rebuild_dependents("fct_payments")
    return updated_models


def withdraw_delivery(models: Models, day: datetime.date) -> DataFrame:
    """Roll back a delivery from silver, the fact table and the daily summary, and report the impact.

    Each payment reverts to its highest-precedence remaining version, keeping its key, or is deleted
    if none remains. Returns the delivery's payments that were in the fact table, each with an
    ``outcome``: removed, changed or unchanged. The withdrawal is recorded first, so the delivery is
    never merged again and a later merge completes an interrupted rollback.
    """
    warehouse = models.warehouse
    warehouse.create(
        deliveries.DELIVERIES, SCHEMAS["raw_payment_batches"], "delivered_on"
    )
    delivery = warehouse.read_partitions(deliveries.DELIVERIES, [str(day)])
    payment_ids = broadcast_if_small(
        materialize(delivery.select("payment_id").distinct())
    )

    def snapshot_facts(alias: str) -> DataFrame:
        matching_facts = warehouse.read(FACT).join(
            payment_ids, "payment_id", "left_semi"
        )
        partition_rows = warehouse.read_partitions(
            FACT, partition_values(matching_facts, gold.MONTH_COLUMN)
        )
        facts = partition_rows.drop(gold.MONTH_COLUMN, gold.REPRICED_ON_COLUMN).join(
            payment_ids, "payment_id", "left_semi"
        )
        return materialize(facts.select("payment_id", F.struct("*").alias(alias)))

    before = snapshot_facts("before")
    deliveries.mark_withdrawn(warehouse, str(day))
    merge_into_fact(models)
    refresh_summary(models)
    outcome = (
        F.when(F.isnull("after"), "removed")
        .when(F.col("before") == F.col("after"), "unchanged")
        .otherwise("changed")
    )
    return before.join(snapshot_facts("after"), "payment_id", "left").select(
        "payment_id",
        "before.payment_key",
        outcome.alias("outcome"),
        F.col("before.amount_usd").alias("amount_usd_before"),
        *(
            F.col(f"after.{column}").alias(f"{column}_after")
            for column in ("status", "created_at", "amount_usd")
        ),
    )


def refresh_fixed_rates(models: Models) -> list[str]:
    """Set fixed rates to the latest snapshots, rebuild downstream models and return their names.

    A currency without a valid snapshot keeps its current rate.
    """
    latest_rates = rates.get_latest_rates(models["dim_currency_rate"])

    def apply_latest_rates(currencies: DataFrame) -> DataFrame:
        return (
            currencies.join(
                latest_rates, F.col("currency_code") == F.col("currency"), "left"
            )
            .withColumn("to_usd_rate", F.coalesce("latest_rate", "to_usd_rate"))
            .select(*currencies.columns)
        )

    models.warehouse.rewrite(table_of("silver_currencies"), apply_latest_rates)
    return rebuild_downstream(models, "silver_currencies")


def restate_month(models: Models, month: str) -> None:
    """Restate the payments created in ``month`` (``YYYY-MM``) at month-end closing rates.

    Only that fact partition is read and overwritten. A payment whose currency has no rate as of
    month end keeps its USD amount. The marts reflect the new amounts once they are rebuilt.
    """
    month_start = datetime.date.fromisoformat(f"{month}-01")
    is_effective_by_month_end = F.col("rate_date") <= F.last_day(F.lit(month_start))
    closing_rates = rates.get_latest_rates(
        models["dim_currency_rate"].filter(is_effective_by_month_end)
    )

    payments = models.warehouse.read_partitions(FACT, [month])
    rate = F.col("latest_rate")
    restated = lookup(payments, closing_rates, ["currency"], "payment_id").withColumn(
        "amount_usd",
        F.when(rate.isNull(), F.col("amount_usd")).otherwise(
            money.to_usd(F.col("amount"), rate)
        ),
    )
    if models.rate_strategy == rates.DAILY_RATE:
        restated = restated.withColumns(
            {
                "rate_date": F.coalesce("latest_date", "rate_date"),
                "to_usd_rate": F.coalesce(rate, "to_usd_rate"),
            }
        )
    models.warehouse.replace_partitions(FACT, restated, [month])


def apply_user_changes(models: Models, raw_changes: DataFrame) -> None:
    """Ingest a delivery of user changes, then rebuild the user history and VIP GMV summary."""
    ingest_user_changes(models, raw_changes)
    models.build(["dim_user_history", "vip_gmv_summary"])


def ingest_user_changes(models: Models, raw_changes: DataFrame) -> None:
    """Land user changes in bronze, upsert ``dim_user`` and backfill late-arriving users' keys."""
    models.warehouse.create(USER_CHANGES, raw_changes.schema)
    new_changes = raw_changes.distinct().join(
        models.warehouse.read(USER_CHANGES), "change_id", "left_anti"
    )
    models.warehouse.append(USER_CHANGES, new_changes)
    upsert_users(models, raw_changes)
    repair_user_keys(models)


def upsert_users(models: Models, raw_changes: DataFrame) -> DataFrame:
    """Upsert a delivery of user changes into ``dim_user`` and return the updated dimension.

    Surrogate keys never change, and new users get the next keys in ID order. The dimension tracks
    each user's latest change, so an out-of-order change never overwrites a newer one.
    """
    user_changes = silver.silver_users(raw_changes).withColumnsRenamed(
        {"changed_at": "last_changed_at", "change_id": "last_change_id"}
    )
    sequence_columns = ("last_changed_at", "last_change_id")
    latest_record = F.max(F.struct(*sequence_columns, *USER_COLUMNS[1:]))

    def merge_changes(users: DataFrame) -> DataFrame:
        new_user_ids = (
            user_changes.select("user_id")
            .distinct()
            .join(users, "user_id", "left_anti")
        )
        new_keys = with_dense_key(
            materialize(new_user_ids), "user_key", "user_id", users.count()
        )
        return (
            users.unionByName(user_changes, allowMissingColumns=True)
            .unionByName(new_keys, allowMissingColumns=True)
            .groupBy("user_id")
            .agg(F.max("user_key").alias("user_key"), latest_record.alias("newest"))
            .select("user_key", "user_id", "newest.*")
            .select("user_key", *USER_COLUMNS, *sequence_columns)
        )

    return models.warehouse.rewrite(table_of("dim_user"), merge_changes)


def repair_user_keys(models: Models) -> DataFrame:
    """Backfill null ``user_key`` values in the fact table for late-arriving users.

    Only month partitions with a repairable row are rewritten. Returns ``payment_id`` and
    ``user_id`` for all payments whose key was null before the backfill.
    """
    warehouse = models.warehouse
    is_orphan = F.isnull("user_key")
    orphan_ids = materialize(
        warehouse.read(FACT).filter(is_orphan).select("payment_id", gold.MONTH_COLUMN)
    )
    payment_users = models["silver_payments"].select("payment_id", "user_id")
    orphans = materialize(
        payment_users.join(broadcast_if_small(orphan_ids), "payment_id")
    )

    users = models["dim_user"].select("user_id", "user_key")
    matched = lookup(orphans, users, ["user_id"], "payment_id").dropna(
        subset=["user_key"]
    )
    if months := partition_values(matched, gold.MONTH_COLUMN):
        # Keep the join small by including only rows with a null key.
        existing_facts = warehouse.read_partitions(FACT, months)
        keys = broadcast_if_small(matched.select("payment_id", "user_key"))
        repaired = (
            existing_facts.filter(is_orphan)
            .drop("user_key")
            .join(keys, "payment_id", "left")
        )
        warehouse.replace_partitions(
            FACT, existing_facts.filter(~is_orphan).unionByName(repaired), months
        )
    return orphans.drop(gold.MONTH_COLUMN)
