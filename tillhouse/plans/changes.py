"""Change data capture for payments: derive change sets from new raw rows and apply them to tables.

The change log has one step per daily delivery, file landing or withdrawal. It records the changes
since ``silver_payments`` was built, and resets when that table is rebuilt.
"""

import operator
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates, metrics, money
from tillhouse.functions.cleaning import SUCCESS
from tillhouse.layers import bronze, gold, rates, silver
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.plans import deliveries
from tillhouse.plans.catalog import dependents, table_of
from tillhouse.plans.deliveries import DELIVERIES, WITHDRAWAL_PREFIX
from tillhouse.plans.models import MERGED_TAG_PREFIX, Models
from tillhouse.plans.versions import PaymentVersions
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import PAYMENT_COLUMNS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# Change types: a new payment, an update's post-image, and a superseded or withdrawn pre-image.
INSERTED = "inserted"
UPDATED = "updated"
RETIRED = "retired"

CHANGE_LOG = "silver.payment_changes"
VERSIONS = "silver.payment_versions"
SILVER = table_of("silver_payments")
EXPORT = "export"


def is_change(kind: str) -> Column:
    """Return a predicate matching rows with the given change type."""
    return F.col("change") == kind


def payment_changes(candidates: DataFrame) -> DataFrame:
    """Return the raw rows that become current or are retired, with the ``step`` of each change.

    Deliveries are ordered by ``step``, starting at 1; existing rows for the delivered payments have
    step 0. A row takes effect only if it outranks all of its payment's rows from earlier steps
    under the silver precedence rule, so redelivered duplicates change nothing. Input already
    bucketed by ``payment_id`` is not shuffled.
    """
    deduped = first_per_key(candidates, ["payment_id", "step"], silver.precedence())

    # After deduplication, each payment has at most one row per step.
    window = Window.partitionBy("payment_id").orderBy(*silver.precedence(), "step")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    step = F.col("step")
    superseded_at = F.col("beaten_at")
    effective = deduped.withColumns(
        {
            "beaten_at": F.min(step).over(window.rowsBetween(start, -1)),
            "first_step": F.min(step).over(window.rowsBetween(start, end)),
        }
    ).filter(superseded_at.isNull() | (superseded_at > step))

    change_type = F.when(step == F.col("first_step"), INSERTED).otherwise(UPDATED)
    events = F.stack(F.lit(2), change_type, step, F.lit(RETIRED), superseded_at).alias(
        "change", "step"
    )
    return effective.select(*PAYMENT_COLUMNS, "created_time", events).filter(step > 0)


def withdrawal_changes(versions: DataFrame, source: str) -> DataFrame:
    """Retire a source's current rows and restore each payment's next version by precedence."""
    is_withdrawn = F.col("is_withdrawn")
    flagged = versions.withColumn("is_withdrawn", F.col("source") == source)
    deduped = first_per_key(
        flagged, ["payment_id", "is_withdrawn"], silver.precedence()
    )
    # After deduplication, each payment has at most two rows.
    window = Window.partitionBy("payment_id").orderBy(
        *silver.precedence(), is_withdrawn
    )
    change_type = F.when(is_withdrawn, RETIRED).otherwise(UPDATED).alias("change")
    return (
        deduped.withColumn("loses_its_row", F.first(is_withdrawn).over(window))
        .filter("loses_its_row")
        .select(*PAYMENT_COLUMNS, "created_time", change_type)
    )


def apply_changes(
    warehouse: Warehouse, table: str, step: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Upsert a change set into a month-partitioned payments table and return the change set.

    Only partitions with retired rows are rewritten; the rest are appended to. A step retried after
    a crash rewrites all its partitions, since it may already have appended to them.
    """
    is_retry = warehouse.has_staged(table, step)
    changes = warehouse.stage(table, step, compute)
    needs_rewrite = F.lit(is_retry) | is_change(RETIRED)
    # Safe to collect: there is only one row per calendar month.
    rewrite_by_month = dict(
        changes.groupBy(gold.MONTH_COLUMN).agg(F.bool_or(needs_rewrite)).collect()
    )
    rewrite_months = [
        month for month, should_rewrite in rewrite_by_month.items() if should_rewrite
    ]
    upserts = changes.filter(~is_change(RETIRED)).select(warehouse.schema(table).names)
    in_rewrite_month = F.col(gold.MONTH_COLUMN).isin(rewrite_months)
    if rewrite_months:
        stale_ids = broadcast_if_small(
            materialize(changes.filter(needs_rewrite).select("payment_id"))
        )
        unchanged = warehouse.read_partitions(table, rewrite_months).join(
            stale_ids, "payment_id", "left_anti"
        )
        warehouse.replace_partitions(
            table,
            unchanged.unionByName(upserts.filter(in_rewrite_month)),
            rewrite_months,
        )
    if len(rewrite_months) < len(rewrite_by_month):
        warehouse.append(table, upserts.filter(~in_rewrite_month))
    return changes


def store_silver_for_merging(models: Models) -> Models:
    """Write ``silver_payments`` and the versions table used by merges, deduplicating only once.

    Otherwise the first merge after a build must deduplicate the export again to get the versions.
    """
    versions = _get_export_versions(models)
    models.store("silver_payments", silver.standardize_payments(versions.read()))
    models.warehouse.tag(VERSIONS, _base_version(models.warehouse))
    return models


def build_for_merging(models: Models, names: Collection[str]) -> Models:
    """Run :func:`store_silver_for_merging` alongside independent models, then build the rest."""
    downstream = set(names) & set(dependents("silver_payments", models.catalog))
    jobs = partial(store_silver_for_merging, models), partial(
        models.build, set(names) - downstream
    )
    run_concurrently(models.spark, operator.call, jobs)
    return models.build(downstream)


def get_payment_versions(models: Models) -> PaymentVersions:
    """Return the payment versions from the export and all logged sources."""
    warehouse = models.warehouse
    if _base_version(warehouse) not in warehouse.tags(VERSIONS):
        _get_export_versions(models)
        warehouse.tag(VERSIONS, _base_version(warehouse))
    return PaymentVersions(warehouse, VERSIONS)


def log_changes(models: Models) -> list[str]:
    """Log new bronze withdrawals and sources, and apply them to the silver table.

    Returns the names of all logged steps, starting at step 1. Deliveries are named by date.
    """
    log_new_steps(models)
    update_silver(models.warehouse)
    return logged_steps(models.warehouse)


def log_new_steps(models: Models) -> None:
    """Log new bronze withdrawals and sources without applying them."""
    warehouse = models.warehouse
    if not warehouse.has(CHANGE_LOG):
        change_cols = {"change": F.lit(INSERTED), "step": F.lit(0)}
        template = silver.with_created_time(models["bronze_payments"]).withColumns(
            change_cols
        )
        warehouse.create(CHANGE_LOG, _standardize_changes(template).schema, "step")
    logged = logged_steps(warehouse)
    withdrawn = deliveries.withdrawn_deliveries(warehouse)
    pending = [source for source in _list_sources(warehouse) if source not in logged]

    for day in withdrawn:
        logged = logged_steps(warehouse)
        excluded = [
            name
            for name in withdrawn
            if name not in logged or WITHDRAWAL_PREFIX + name in logged
        ]
        if day not in excluded:
            versions = get_payment_versions(models).of_payments(
                _read_source_rows(warehouse, day), pending + excluded
            )
            reversals = withdrawal_changes(versions, day).withColumn(
                "step", F.lit(len(logged) + 1)
            )
            _append_to_log(warehouse, [WITHDRAWAL_PREFIX + day], reversals)

    if pending:
        versions = get_payment_versions(models)
        source_dfs = []
        for source in pending:
            versions.add(source, source_df := _read_source_rows(warehouse, source))
            source_dfs.append(source_df)
        steps = {
            name: step
            for step, name in enumerate(pending, len(logged_steps(warehouse)) + 1)
        }
        candidates = versions.contestants(
            reduce(DataFrame.union, source_dfs), steps, withdrawn
        )
        _append_to_log(warehouse, pending, payment_changes(candidates))


def logged_steps(warehouse: Warehouse) -> list[str]:
    """Return the names of the change log's steps, in order."""
    version = _base_version(warehouse)
    return [
        tag.partition("_")[2]
        for tag in warehouse.tags(CHANGE_LOG)
        if tag.startswith(version)
    ]


def pending_steps(warehouse: Warehouse, table: str) -> dict[int, str]:
    """Return the numbers and names of the logged steps not yet merged into a table."""
    tags = warehouse.tags(table)
    steps = enumerate(logged_steps(warehouse), 1)
    return {step: name for step, name in steps if MERGED_TAG_PREFIX + name not in tags}


def read_changes(warehouse: Warehouse, steps: Sequence[int]) -> DataFrame:
    """Read the logged changes for the given steps, adding the month partition each one affects."""
    return gold.with_month_partition(
        warehouse.read_partitions(CHANGE_LOG, map(str, steps))
    )


def all_raw_payments(models: Models) -> DataFrame:
    """Return the raw input of ``silver_payments``: the export and merged, non-withdrawn sources."""
    warehouse = models.warehouse
    df = models["bronze_payments"]
    steps = logged_steps(warehouse)
    merged = [name for name in steps if WITHDRAWAL_PREFIX + name not in steps]
    if warehouse.has(DELIVERIES):
        df = df.union(
            warehouse.read_partitions(DELIVERIES, merged).select(*PAYMENT_COLUMNS)
        )
    if warehouse.has(bronze.FILE_LINES_TABLE):
        df = df.union(_read_file_rows(warehouse, merged))
    return df


def change_report(models: Models) -> DataFrame:
    """Summarize each landed delivery: payments inserted and updated, and GMV change at fixed rates.

    ``earliest_day`` is the earliest payment date affected, which shows which reports are stale.
    """
    warehouse = models.warehouse
    step_names = log_changes(models)
    by_delivery = warehouse.read(DELIVERIES).groupBy("delivered_on")
    changes = read_changes(warehouse, range(1, len(step_names) + 1))
    priced_changes = rates.priced_payments(changes, models["dim_currency"])
    delivered_on = F.get(
        F.lit(step_names).cast("array<string>"), F.col("step") - 1
    ).try_cast("date")
    sign = F.when(is_change(RETIRED), -1).otherwise(1)
    change_stats = priced_changes.groupBy(delivered_on.alias("delivered_on")).agg(
        F.count_if(is_change(INSERTED)).alias("new_payments"),
        F.count_if(is_change(UPDATED)).alias("replaced_payments"),
        F.min(dates.to_date("created_at")).alias("earliest_day"),
        F.sum(F.when(metrics.has_status(SUCCESS), sign * F.col("amount_usd"))).alias(
            "moved"
        ),
    )
    return (
        by_delivery.agg(F.count(F.lit(1)).alias("row_count"))
        .join(change_stats, "delivered_on", "left")
        .fillna(0, ["new_payments", "replaced_payments"])
        .withColumn("gmv_change_usd", money.zero_if_null("moved"))
        .drop("moved")
    )


def _get_export_versions(models: Models) -> PaymentVersions:
    versions = PaymentVersions(models.warehouse, VERSIONS)
    export = models["bronze_payments"]
    versions.start_over(export.count())
    versions.add(EXPORT, export)
    return versions


def _list_sources(warehouse: Warehouse) -> list[str]:
    return deliveries.landed_deliveries(warehouse) + bronze.list_landings(warehouse)


def _read_source_rows(warehouse: Warehouse, source: str) -> DataFrame:
    if source in bronze.list_landings(warehouse):
        return _read_file_rows(warehouse, [source])
    return warehouse.read_partitions(DELIVERIES, [source]).select(*PAYMENT_COLUMNS)


def _read_file_rows(warehouse: Warehouse, landings: list[str]) -> DataFrame:
    lines = bronze.read_accepted_lines(warehouse).filter(
        F.col("landing").isin(landings)
    )
    return lines.filter(F.isnotnull("payment_id")).select(*PAYMENT_COLUMNS)


def _append_to_log(
    warehouse: Warehouse, step_names: Sequence[str], changes: DataFrame
) -> None:
    steps = dict(enumerate(step_names, len(logged_steps(warehouse)) + 1))
    warehouse.replace_partitions(
        CHANGE_LOG, _standardize_changes(changes), map(str, steps)
    )
    for step, name in steps.items():
        warehouse.tag(CHANGE_LOG, f"{_base_version(warehouse)}-{step:06}_{name}")


def _standardize_changes(changes: DataFrame) -> DataFrame:
    return silver.standardize_payments(changes, "change", "step")


def update_silver(warehouse: Warehouse) -> None:
    """Apply all pending steps in one batch, as silver has no surrogate keys to assign in order."""

    def compute_net_changes() -> DataFrame:
        changes = read_changes(warehouse, list(steps))
        latest = first_per_key(
            changes, ["payment_id"], [F.desc("step"), is_change(RETIRED)]
        )
        # After a crash, any row version from these steps may already have been written.
        stale = changes if is_retry else changes.filter(is_change(RETIRED))
        return latest.filter(~is_change(RETIRED)).union(
            stale.withColumn("change", F.lit(RETIRED))
        )

    if warehouse.has(SILVER) and (steps := pending_steps(warehouse, SILVER)):
        is_retry = f"begun-{min(steps)}" in warehouse.tags(SILVER)
        for step in steps:
            warehouse.tag(SILVER, f"begun-{step}")
        apply_changes(
            warehouse, SILVER, f"steps-{min(steps)}-{max(steps)}", compute_net_changes
        )
        for name in steps.values():
            warehouse.tag(SILVER, MERGED_TAG_PREFIX + name)


def _base_version(warehouse: Warehouse) -> str:
    return warehouse.version(SILVER) if warehouse.has(SILVER) else "derived"
