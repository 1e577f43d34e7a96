"""Ingest daily deliveries of raw payments and rates, with quarantine and withdrawal support."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.layers.marts import dirty_rows_pct
from tillhouse.quality.rules import MAX_DIRTY_PCT
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, partition_values

DELIVERIES = "bronze.raw_payment_deliveries"
RATE_DELIVERIES = "bronze.raw_rate_deliveries"
QUARANTINED_DELIVERIES = "quarantine.held_payment_deliveries"

WITHDRAWAL_PREFIX = "withdrawal-"


def land_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append deliveries to bronze without validation, partitioned by ``delivered_on``."""
    _append_deliveries(
        warehouse, DELIVERIES, deliveries, partition_values(deliveries, "delivered_on")
    )


def land_rate_deliveries(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Append rate snapshot deliveries to bronze, partitioned by ``delivered_on``."""
    _append_deliveries(
        warehouse,
        RATE_DELIVERIES,
        snapshots,
        partition_values(snapshots, "delivered_on"),
    )


def landed_deliveries(warehouse: Warehouse) -> list[str]:
    """Return the dates of deliveries fully loaded into bronze and not withdrawn, oldest first."""
    tags = warehouse.tags(DELIVERIES)
    return [
        tag
        for tag in tags
        if not tag.startswith(WITHDRAWAL_PREFIX) and WITHDRAWAL_PREFIX + tag not in tags
    ]


def withdrawn_deliveries(warehouse: Warehouse) -> list[str]:
    """Return the dates of withdrawn deliveries."""
    tags = warehouse.tags(DELIVERIES)
    return [tag for tag in tags if WITHDRAWAL_PREFIX + tag in tags]


def mark_withdrawn(warehouse: Warehouse, day: str) -> None:
    """Tag a landed delivery as withdrawn without deleting its rows from bronze."""
    if day in warehouse.tags(DELIVERIES):
        warehouse.tag(DELIVERIES, WITHDRAWAL_PREFIX + day)


def land_or_quarantine_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, max_dirty_pct: float = MAX_DIRTY_PCT
) -> DataFrame:
    """Route each entire delivery to bronze or quarantine based on its percentage of dirty rows.

    Returns each delivery's validation result and row counts in both tables; a date is never in both.
    A quarantined delivery does not block later ones and is replaced by a redelivery for its date.
    Dates already in bronze are never overwritten and are reported from their stored rows.
    """
    for table in (DELIVERIES, QUARANTINED_DELIVERIES):
        warehouse.create(table, deliveries.schema, "delivered_on")
    incoming_days = partition_values(deliveries, "delivered_on")
    loaded_days = set(incoming_days) & set(warehouse.tags(DELIVERIES))
    validation_results = materialize(
        deliveries.filter(~_is_delivered_on(loaded_days))
        .unionByName(warehouse.read_partitions(DELIVERIES, loaded_days))
        .groupBy("delivered_on")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            dirty_rows_pct().alias("dirty_rows_pct"),
        )
        .withColumn(
            "accepted",
            _is_delivered_on(loaded_days) | (F.col("dirty_rows_pct") <= max_dirty_pct),
        )
    )
    accepted_days = partition_values(
        validation_results.filter("accepted"), "delivered_on"
    )
    if quarantine_days := set(incoming_days) - (
        set(accepted_days) - set(warehouse.partitions(QUARANTINED_DELIVERIES))
    ):
        warehouse.replace_partitions(
            QUARANTINED_DELIVERIES,
            deliveries.filter(~_is_delivered_on(accepted_days)),
            quarantine_days,
        )
    _append_deliveries(warehouse, DELIVERIES, deliveries, accepted_days)

    report = validation_results
    for table, count_column in (
        (DELIVERIES, "rows_loaded"),
        (QUARANTINED_DELIVERIES, "rows_held"),
    ):
        rows_by_day = warehouse.read_partitions(table, incoming_days).groupBy(
            "delivered_on"
        )
        row_counts = rows_by_day.agg(F.count(F.lit(1)).alias(count_column))
        report = report.join(row_counts, "delivered_on", "left").fillna(
            0, [count_column]
        )
    return report


def _is_delivered_on(days: Iterable[str]) -> Column:
    return F.col("delivered_on").isin([F.to_date(F.lit(day)) for day in days])


def _append_deliveries(
    warehouse: Warehouse, table: str, deliveries: DataFrame, days: Iterable[str]
) -> None:
    warehouse.create(table, deliveries.schema, "delivered_on")
    new_days = sorted(set(days) - set(warehouse.tags(table)))
    if new_days:
        warehouse.replace_partitions(
            table, deliveries.filter(_is_delivered_on(new_days)), new_days
        )
    for day in new_days:
        warehouse.tag(table, day)
