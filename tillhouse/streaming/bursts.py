"""Real-time risk monitoring: detect runs of rapid payment attempts by the same user.

Runs are stored in an append-only log instead of session windows. A run is visible as soon as it
reaches the threshold, without waiting for a watermark, and any late event can still merge two runs.

Runs only grow. Each batch appends the runs it updated, and an entry is superseded once another
covers its time range. Nothing is rewritten, and replaying a batch does not change the results.
"""

import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import dates, metrics
from tillhouse.functions.cleaning import FAILED
from tillhouse.functions.parsing import is_non_empty
from tillhouse.plans.models import Models
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import runtime
from tillhouse.streaming.landing import FEED_TABLE, read_feed_stream, filter_live_events

RUN_LOG_TABLE = "live.user_run_log"
# Maximum gap between consecutive attempts in the same run.
MAX_GAP = datetime.timedelta(minutes=5)


def start_user_runs(models: Models, every: str | None = None) -> StreamingQuery:
    """Start a stream that sessionizes live events into per-user runs."""
    warehouse = models.warehouse
    schema = _merge_runs(
        _aggregate_partial_runs(warehouse.read_partitions(FEED_TABLE, []), batch_id=0)
    ).schema
    warehouse.create(RUN_LOG_TABLE, schema, "last_day")
    events = filter_live_events(read_feed_stream(warehouse)).filter(
        is_non_empty(F.col("user_id"))
    )
    attempts = events.select("user_id", "created_at", "status")
    return runtime.start(
        attempts, warehouse, RUN_LOG_TABLE, partial(merge_batch, warehouse), every
    )


def merge_batch(warehouse: Warehouse, events: DataFrame, batch_id: int) -> None:
    """Merge a batch into the run log, reading only runs recent enough for its events to extend."""
    (cutoff,) = events.agg(
        (F.min("created_at") - F.lit(MAX_GAP)).cast("string")
    ).first()
    if cutoff is None:
        return
    days = [
        day for day in warehouse.partitions(RUN_LOG_TABLE) if day >= cutoff.split()[0]
    ]
    recent_runs = warehouse.read_partitions(RUN_LOG_TABLE, days).filter(
        (F.col("last_created_at") >= dates.time_literal(cutoff))
        & (F.col("batch_id") < batch_id)
    )
    runs = _merge_runs(
        _drop_superseded_runs(recent_runs)
        .drop("last_day")
        .unionByName(_aggregate_partial_runs(events, batch_id))
    )
    updated_runs = runs.filter(F.col("batch_id") == batch_id)
    warehouse.append(RUN_LOG_TABLE, updated_runs.hint("rebalance", "last_day"))


def read_bursts(warehouse: Warehouse, min_payments: int = 5) -> DataFrame:
    """Return runs with at least ``min_payments`` attempts, including runs that are still open."""
    bursts = warehouse.read(RUN_LOG_TABLE).filter(F.col("payments") >= min_payments)
    return _drop_superseded_runs(bursts).drop("batch_id", "last_day")


def _aggregate_partial_runs(events: DataFrame, batch_id: int) -> DataFrame:
    """Pre-aggregate each user's events into ``MAX_GAP`` time buckets, which never span two runs."""
    time_bucket = dates.time_bucket(
        F.col("created_at"), int(MAX_GAP.total_seconds())
    ).alias("slot")
    return (
        events.groupBy("user_id", time_bucket)
        .agg(
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            metrics.payments().alias("payments"),
            metrics.payments(FAILED).alias("failed_payments"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        .drop("slot")
    )


def _user_run_window() -> WindowSpec:
    """Return a per-user window that orders each full or partial run before those it covers.

    Partition size is bounded by elapsed time rather than by event volume.
    """
    return Window.partitionBy("user_id").orderBy("first_created_at", F.desc("payments"))


def _previous_max_end_time() -> Column:
    return F.max("last_created_at").over(
        _user_run_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def _drop_superseded_runs(runs: DataFrame) -> DataFrame:
    is_superseded = F.coalesce(
        _previous_max_end_time() >= F.col("last_created_at"), F.lit(False)
    )
    return (
        runs.withColumn("covered", is_superseded)
        .filter(~F.col("covered"))
        .drop("covered")
    )


def _merge_runs(partial_runs: DataFrame) -> DataFrame:
    start_time = F.col("first_created_at")
    prev_end = _previous_max_end_time()
    run_start = F.when(
        prev_end.isNull() | (start_time > prev_end + F.lit(MAX_GAP)), start_time
    )
    return (
        partial_runs.withColumn("opening", run_start)
        .withColumn("first_created_at", F.max("opening").over(_user_run_window()))
        .groupBy("user_id", "first_created_at")
        .agg(
            F.max("last_created_at").alias("last_created_at"),
            F.sum("payments").alias("payments"),
            F.sum("failed_payments").alias("failed_payments"),
            F.max("batch_id").alias("batch_id"),
        )
        .withColumn("last_day", dates.to_date("last_created_at"))
    )
