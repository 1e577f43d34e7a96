"""Incrementally upsert incoming raw files into a cleaned payments table.

Streaming deduplication would keep the first row to arrive, whereas the warehouse keeps the
earliest created. Each batch is therefore landed in bronze, then deduplicated against the known
versions of the same payments using the silver rule. Rows are never dropped for arriving late.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.layers import gold, silver
from tillhouse.plans.changes import apply_changes, payment_changes
from tillhouse.plans.versions import PaymentVersions
from tillhouse.sources.schemas import SCHEMAS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import runtime

ARRIVALS_TABLE = "bronze.raw_payment_arrivals"
PAYMENTS_TABLE = "silver.streamed_payments"
VERSIONS_TABLE = "silver.streamed_payment_versions"


def start_silver_payments(
    warehouse: Warehouse,
    source: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start upserting the raw payments that arrive as Parquet at ``source``."""
    stream = runtime.read_parquet_stream(
        warehouse.spark, source, SCHEMAS["raw_payments"], files_per_batch
    )
    warehouse.create(ARRIVALS_TABLE, stream.withColumn("step", F.lit(0)).schema, "step")
    warehouse.create(
        PAYMENTS_TABLE,
        _clean_payments(silver.with_created_time(stream)).schema,
        gold.MONTH_COLUMN,
    )
    if not warehouse.has(VERSIONS_TABLE):
        PaymentVersions(warehouse, VERSIONS_TABLE).start_over()
    return runtime.start(
        stream, warehouse, PAYMENTS_TABLE, partial(upsert_batch, warehouse), every
    )


def upsert_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Insert new payments and update existing ones where the incoming version takes precedence."""
    step = batch_id + 1
    warehouse.replace_partitions(
        ARRIVALS_TABLE, batch.withColumn("step", F.lit(step)), [str(step)]
    )
    incoming_df = warehouse.read_partitions(ARRIVALS_TABLE, [str(step)])
    source_id = f"batch-{step}"
    versions = PaymentVersions(warehouse, VERSIONS_TABLE)
    versions.add(source_id, incoming_df)

    def compute_changes() -> DataFrame:
        return _clean_payments(
            payment_changes(versions.contestants(incoming_df, {source_id: step})),
            "change",
        )

    apply_changes(warehouse, PAYMENTS_TABLE, source_id, compute_changes)


def read_payments(warehouse: Warehouse) -> DataFrame:
    """Return the current payments with the ``silver_payments`` schema."""
    return warehouse.read(PAYMENTS_TABLE).drop(gold.MONTH_COLUMN)


def _clean_payments(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    return gold.with_month_partition(
        silver.standardize_payments(df, *passthrough_columns)
    )
