"""Incrementally update the fact table and marts, one delivery at a time.

Each table is tagged with the change log steps and rate deliveries already applied to it,
so a restarted job resumes from the next pending one.
"""

import logging
import operator
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.layers import gold, marts, rates, silver
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.running import with_dense_key
from tillhouse.plans import catalog, changes
from tillhouse.plans.catalog import table_of
from tillhouse.plans.changes import INSERTED, RETIRED, UPDATED, is_change
from tillhouse.plans.deliveries import RATE_DELIVERIES
from tillhouse.plans.models import MERGED_TAG_PREFIX, Models
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, partition_values

log = logging.getLogger(__name__)

FACT = table_of("fct_payments")
SUMMARY = table_of("daily_payment_summary")
PERIODS = table_of("dim_currency_rate")

_RATES_TAG_PREFIX = f"{MERGED_TAG_PREFIX}rates-"
_LAST_KEY_TAG_PREFIX = "last-key-"


def run_incremental_update(models: Models) -> list[str]:
    """Update silver, the fact table and all marts; return the names of the newly merged steps."""
    merged_steps = merge_into_fact(models)
    refresh_summary(models)
    if merge_count := sum(
        tag.startswith(MERGED_TAG_PREFIX) for tag in models.warehouse.tags(FACT)
    ):
        refresh_marts(models, run_id=f"after-{merge_count}-merges")
    return merged_steps


def refresh_marts(models: Models, run_id: str) -> None:
    """Fully refresh the marts that span all dates, once per ``run_id``.

    The daily KPIs and GMV by country are rolled up from the daily summary. The others aggregate a
    few columns directly from the stored payments.
    """
    build_with_merges(models, set(catalog.MARTS) - {"daily_payment_summary"}, run_id)


def build_with_merges(
    models: Models, names: Iterable[str] | None, run_id: str | None = None
) -> None:
    """Build models, with the data quality audit covering all raw rows processed into silver."""

    def build_audit() -> DataFrame:
        return marts.data_quality_audit(
            changes.all_raw_payments(models), models["silver_payments"]
        )

    models.build(names, run_id, instead={"data_quality_audit": build_audit})


def merge_into_fact(models: Models) -> list[str]:
    """Merge pending steps and rate deliveries into the fact table and return the step names.

    New payments get the next surrogate keys in ID order, and updated payments keep theirs even when
    they change month partition. The date dimension is extended to cover new dates. Payments and
    rates delivered on the same day are merged together. Silver is updated concurrently.
    """
    changes.log_new_steps(models)
    jobs = partial(_merge_pending, models), partial(
        changes.update_silver, models.warehouse
    )
    return run_concurrently(models.spark, operator.call, jobs)[0]


def _merge_pending(models: Models) -> list[str]:
    warehouse = models.warehouse
    steps = changes.pending_steps(warehouse, FACT)
    if steps:
        _extend_date_dimension(models, changes.read_changes(warehouse, list(steps)))
    for step, name in steps.items():
        pending_rate_days = [
            day for day in _pending_rate_deliveries(warehouse, FACT) if day <= name
        ]
        # Complete an interrupted step from its staged changes before merging anything else.
        pending_rate_days = (
            [] if warehouse.has_staged(FACT, f"{name}-{step}") else pending_rate_days
        )
        for day in (day for day in pending_rate_days if day < name):
            _merge(models, day, None, with_rates=True)
        _merge(models, name, step, with_rates=name in pending_rate_days)
    for day in _pending_rate_deliveries(warehouse, FACT):
        _merge(models, day, None, with_rates=True)
    return list(steps.values())


def refresh_summary(models: Models) -> list[str]:
    """Apply pending steps to the stored daily summary and return their names.

    Only dates with added, removed or repriced payments are recomputed, and only their month
    partitions are read. Payments come from the fact table if it already includes the step, which
    keeps the two tables consistent, and from silver otherwise.
    """
    warehouse = models.warehouse
    changes.log_changes(models)
    steps = changes.pending_steps(warehouse, SUMMARY)
    for step, name in steps.items():
        _refresh_days(
            models, changes.read_changes(warehouse, [step]), MERGED_TAG_PREFIX + name
        )
    if models.rate_strategy == rates.DAILY_RATE:
        for day in _pending_rate_deliveries(warehouse, SUMMARY):
            if _RATES_TAG_PREFIX + day in warehouse.tags(FACT):
                repriced = warehouse.read(FACT).filter(
                    F.col(gold.REPRICED_ON_COLUMN) >= day
                )
                _refresh_days(models, repriced, _RATES_TAG_PREFIX + day)
    return list(steps.values())


def _refresh_days(models: Models, changed: DataFrame, tag: str) -> None:
    warehouse = models.warehouse
    # Safe to collect: there is at most one row per calendar day.
    month_by_day = dict(
        changed.select(marts.created_day(), gold.MONTH_COLUMN).distinct().collect()
    )
    months = set(month_by_day.values())
    day = F.col("date_day")
    is_affected = F.coalesce(day.isin(list(filter(None, month_by_day))), F.lit(False))
    is_affected |= day.isNull() & F.lit(None in month_by_day)
    if tag in warehouse.tags(FACT):
        payments = warehouse.read_partitions(FACT, months)
    else:
        pricing_model = models.catalog["priced_payments"]
        silver_payments = warehouse.read_partitions(changes.SILVER, months)
        payments = pricing_model.build(
            silver_payments, *models.get(*pricing_model.inputs[1:])
        )

    recomputed = marts.daily_payment_summary(
        payments.select("*", marts.created_day()).filter(is_affected)
    )
    unchanged = warehouse.read_partitions(SUMMARY, months).filter(~is_affected)
    summary = unchanged.unionByName(
        gold.with_month_partition(recomputed, "date_day")
    ).hint("rebalance", gold.MONTH_COLUMN)
    warehouse.replace_partitions(SUMMARY, summary, months)
    warehouse.tag(SUMMARY, tag)


def _pending_rate_deliveries(warehouse: Warehouse, table: str) -> list[str]:
    tags = warehouse.tags(table)
    return [
        day
        for day in warehouse.tags(RATE_DELIVERIES)
        if _RATES_TAG_PREFIX + day not in tags
    ]


def _merge(models: Models, name: str, step: int | None, with_rates: bool) -> None:
    """Apply a change log step, the rates delivered on date ``name``, or both, to the fact table."""
    warehouse = models.warehouse
    day = F.lit(name).try_cast("date")
    changed = changes.read_changes(warehouse, [step] if step else [])
    change_builders = [partial(_to_fact_rows, models, changed, day)] if step else []
    if with_rates:
        snapshots = silver.silver_currency_rates(
            warehouse.read_partitions(RATE_DELIVERIES, [name])
        )
        _extend_rate_periods(models, snapshots)
        if models.rate_strategy == rates.DAILY_RATE:
            change_builders.append(
                partial(_get_repricing_changes, models, snapshots, changed, day)
            )

    def build_change_set() -> DataFrame:
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        return gold.with_month_partition(
            reduce(union_by_name, (build() for build in change_builders))
        )

    if change_builders:
        applied_changes = changes.apply_changes(
            warehouse, FACT, f"{name}-{step}", build_change_set
        )
        _record_last_key(warehouse, applied_changes)
    # Write the rates tag last, because applying rates is idempotent.
    for tag in [MERGED_TAG_PREFIX + name] * bool(step) + [
        _RATES_TAG_PREFIX + name
    ] * with_rates:
        warehouse.tag(FACT, tag)
    log.info("merged %s into %s", name, FACT)


def _to_fact_rows(models: Models, changed: DataFrame, day: Column) -> DataFrame:
    """Convert a change log step to the fact table's schema."""
    warehouse = models.warehouse
    retired = changed.filter(is_change(RETIRED))
    inserts = changed.filter(is_change(INSERTED))
    keyed_inserts = with_dense_key(
        inserts, "payment_key", "payment_id", _get_last_key(warehouse)
    )
    existing_facts = warehouse.read_partitions(
        FACT, partition_values(retired, gold.MONTH_COLUMN)
    )
    uses_daily_rates = models.rate_strategy == rates.DAILY_RATE
    old_rate_columns = [
        _rate_struct().alias("old_rate"),
        F.col(gold.REPRICED_ON_COLUMN).alias("old_day"),
    ] * uses_daily_rates
    keyed_updates = existing_facts.select(
        "payment_id", "payment_key", *old_rate_columns
    ).join(broadcast_if_small(changed.filter(is_change(UPDATED))), "payment_id")

    facts = gold.build_fact_rows(
        keyed_inserts.unionByName(keyed_updates, allowMissingColumns=True),
        *models.get(*models.catalog["fct_payments"].inputs[1:]),
        rate_strategy=models.rate_strategy,
        sample_from=changed,
        keep=["change", *["old_rate", "old_day"] * uses_daily_rates],
    )
    if uses_daily_rates:
        repriced_on = F.coalesce(
            F.when(_rate_struct() != F.col("old_rate"), day), "old_day"
        )
        facts = facts.withColumn(gold.REPRICED_ON_COLUMN, repriced_on).drop(
            "old_rate", "old_day"
        )
    deletes = retired.select("payment_id", "created_at", "change")
    return facts.unionByName(deletes, allowMissingColumns=True)


def _get_repricing_changes(
    models: Models, snapshots: DataFrame, changed: DataFrame, day: Column
) -> DataFrame:
    """Return retired/updated row pairs for repriced payments, excluding those in ``changed``."""
    (min_rate_date,) = snapshots.agg(F.min("rate_date").cast("string")).first()
    is_candidate = F.col("paid_at") >= F.lit(min_rate_date).cast("timestamp_ntz")
    # Parquet has no predicate pushdown for timestamp_ntz, so scan only that column to prune months.
    months = partition_values(
        models.warehouse.read(FACT).filter(is_candidate), gold.MONTH_COLUMN
    )
    candidates = models.warehouse.read_partitions(FACT, months).filter(is_candidate)
    with_old_rates = candidates.select(
        *gold.FACT_COLUMNS, _rate_struct().alias("old_rate")
    )
    # Avoid an anti join: Spark would push it below the rate filter and shuffle every candidate.
    changed_ids = changed.select("payment_id", F.lit(True).alias("is_changed"))
    return (
        rates.convert_at_daily_rates(with_old_rates, models["dim_currency_rate"])
        .filter(_rate_struct() != F.col("old_rate"))
        .join(changed_ids, "payment_id", "left")
        .filter(F.isnull("is_changed"))
        .drop("old_rate", "is_changed")
        .withColumn(gold.REPRICED_ON_COLUMN, day)
        .withColumn("change", F.explode(F.lit([RETIRED, UPDATED])))
    )


def _rate_struct() -> Column:
    return F.struct("rate_date", "to_usd_rate")


def _get_last_key(warehouse: Warehouse) -> int:
    """Return the highest surrogate key ever assigned. Only the first merge scans the fact table."""
    tags = (tag for tag in warehouse.tags(FACT) if tag.startswith(_LAST_KEY_TAG_PREFIX))
    keys = [int(tag.removeprefix(_LAST_KEY_TAG_PREFIX)) for tag in tags]
    return max(keys) if keys else _record_last_key(warehouse, warehouse.read(FACT))


def _record_last_key(warehouse: Warehouse, facts: DataFrame) -> int:
    """Record the highest key in a tag and return it, so withdrawn payments' keys are never reused."""
    max_key = facts.agg(F.max("payment_key")).first()[0] or 0
    warehouse.tag(FACT, f"{_LAST_KEY_TAG_PREFIX}{max_key}")
    return max_key


def _extend_rate_periods(models: Models, snapshots: DataFrame) -> None:
    def merge_snapshots(periods: DataFrame) -> DataFrame:
        return gold.dim_currency_rate(
            periods.unionByName(snapshots, allowMissingColumns=True)
        )

    if not models.warehouse.can_rewrite(PERIODS):
        models.store("dim_currency_rate")
    models.warehouse.rewrite(PERIODS, merge_snapshots)


def _extend_date_dimension(models: Models, payments: DataFrame) -> None:
    existing_dates = models.read("dim_date").select("date_day")
    date_spine = gold.build_date_spine(
        existing_dates.union(payments.select(marts.created_day()))
    )
    missing_dates = materialize(
        date_spine.join(existing_dates, "date_day", "left_anti")
    )
    if not missing_dates.isEmpty():
        models.warehouse.append(
            table_of("dim_date"), gold.build_date_attributes(missing_dates)
        )
