"""Ingest the live feed into one append-only table that all other feed jobs read as a stream.

Redeliveries are detected against the table rather than streaming state. A duplicate has the same
timestamps as the original, so only a narrow time range is scanned, no state grows with volume,
and duplicates are detected no matter how late they arrive.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import dates
from tillhouse.sources.schemas import PAYMENT_COLUMNS, SCHEMAS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import runtime
from tillhouse.streaming.messages import parse_messages

FEED_TABLE = "silver.feed_messages"
# Partition column: the creation date for on-time events, otherwise the publication date.
EVENT_DAY = "event_day"


def start_landing(
    warehouse: Warehouse,
    source: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start parsing, cleaning and storing the messages that arrive as Parquet at ``source``."""
    spark = warehouse.spark
    source_schema = SCHEMAS["payment_messages"]
    table_schema = _prepare_landing_batch(
        spark.createDataFrame([], source_schema), batch_id=0
    ).schema
    warehouse.create(FEED_TABLE, table_schema, EVENT_DAY)
    stream = runtime.read_parquet_stream(spark, source, source_schema, files_per_batch)
    return runtime.start(
        stream, warehouse, FEED_TABLE, partial(land_batch, warehouse), every
    )


def land_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Append one row per message in the batch, flagging previously seen ones as ``redelivered``.

    Rows already written by a previous attempt of the same batch are skipped.
    """
    incoming_df = _prepare_landing_batch(batch, batch_id)
    if not warehouse.partitions(FEED_TABLE):
        warehouse.append(FEED_TABLE, incoming_df.hint("rebalance", EVENT_DAY))
        return
    with runtime.cached(incoming_df):
        existing_ids = (
            _read_deduplication_candidates(warehouse, incoming_df)
            .join(incoming_df.select("message_id"), "message_id", "left_semi")
            .groupBy("message_id")
            .agg(F.bool_or(F.col("batch_id") == batch_id).alias("in_this_batch"))
        )
        output_df = (
            incoming_df.join(existing_ids, "message_id", "left")
            .filter(~F.col("in_this_batch").eqNullSafe(True))
            .withColumn("redelivered", F.isnotnull("in_this_batch"))
        )
        warehouse.append(FEED_TABLE, output_df.hint("rebalance", EVENT_DAY))


def _read_deduplication_candidates(
    warehouse: Warehouse, incoming_df: DataFrame
) -> DataFrame:
    """Read only the partitions and time range that could contain duplicates of these messages."""
    days, *time_bounds = incoming_df.agg(
        F.collect_set(F.col(EVENT_DAY).cast("string")),
        F.min("published_at").cast("string"),
        F.max("published_at").cast("string"),
    ).first()
    is_in_range = F.col("published_at").between(*map(dates.time_literal, time_bounds))
    return warehouse.read_partitions(FEED_TABLE, days).filter(is_in_range)


def _prepare_landing_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    deduplicated_df = batch.groupBy(*batch.columns).agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    created_day = F.when(F.col("on_time"), dates.to_date("created_at"))
    return parse_messages(deduplicated_df).withColumns(
        {
            "payload": F.when(~F.col("accepted"), F.col("payload")),
            "redelivered": F.lit(False),
            "batch_id": F.lit(batch_id).cast("bigint"),
            "landed_at": F.current_timestamp(),
            EVENT_DAY: created_day.otherwise(dates.to_date("published_at")),
        }
    )


def read_landed_messages(warehouse: Warehouse) -> DataFrame:
    """Return deduplicated messages, with cleaned payment columns for the accepted ones."""
    return (
        warehouse.read(FEED_TABLE)
        .filter(~F.col("redelivered"))
        .select("message_id", "published_at", "accepted", "on_time", *PAYMENT_COLUMNS)
    )


def rejected_messages(warehouse: Warehouse) -> DataFrame:
    """Return the messages that failed validation, with their raw payloads."""
    return (
        warehouse.read(FEED_TABLE)
        .filter(~F.col("redelivered") & ~F.col("accepted"))
        .select("message_id", "published_at", "payload")
    )


def read_feed_stream(warehouse: Warehouse) -> DataFrame:
    """Read the landing table as a stream."""
    return runtime.read_parquet_stream(
        warehouse.spark, warehouse.path(FEED_TABLE), warehouse.schema(FEED_TABLE)
    )


def filter_live_events(feed: DataFrame) -> DataFrame:
    """Filter to the rows used by live metrics: on-time messages, excluding redeliveries."""
    return feed.filter(F.col("on_time") & ~F.col("redelivered"))
