"""Match failed payments in the live feed to successful retries of the same order soon after.

A failure is reported as unrecovered immediately and updated once its success arrives, regardless
of arrival order or lateness. A stream-stream join would delay it until the watermark passes.

Each batch appends its results to a log, where a match supersedes an earlier unmatched entry.
Nothing is rewritten, and replaying a batch does not change the results.
"""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import dates, metrics
from tillhouse.functions.cleaning import FAILED, SUCCESS
from tillhouse.functions.parsing import is_non_empty
from tillhouse.operators.joins import skew_join
from tillhouse.plans.models import Models
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import runtime
from tillhouse.streaming.landing import FEED_TABLE, read_feed_stream, filter_live_events

RETRY_LOG_TABLE = "live.retry_log"
# A success within this period after a failure counts as its recovery.
RETRY_PERIOD = datetime.timedelta(minutes=30)


def start_retry_matching(models: Models, every: str | None = None) -> StreamingQuery:
    """Start a stream that matches live events against those already ingested."""
    warehouse = models.warehouse
    empty_df = warehouse.read_partitions(FEED_TABLE, [])
    warehouse.create(
        RETRY_LOG_TABLE, match_retries(empty_df, empty_df).schema, "failed_day"
    )
    events = _select_outcomes(read_feed_stream(warehouse))
    return runtime.start(
        events, warehouse, RETRY_LOG_TABLE, partial(match_batch, warehouse), every
    )


def match_batch(warehouse: Warehouse, events: DataFrame, _: int) -> None:
    """Append the batch's failures, and every match involving its events, to the retry log."""
    event_time = F.col("created_at")
    retry_period = F.lit(RETRY_PERIOD)
    earliest = event_time - retry_period
    latest = event_time + retry_period
    range_start, range_end, days = events.agg(
        F.min(earliest).cast("string"),
        F.max(latest).cast("string"),
        F.concat(
            *(
                F.collect_set(bound.cast("date").cast("string"))
                for bound in (earliest, latest)
            )
        ),
    ).first()
    if not days:
        return
    is_in_range = event_time.between(
        dates.time_literal(range_start), dates.time_literal(range_end)
    )
    candidates = _select_outcomes(warehouse.read_partitions(FEED_TABLE, days)).filter(
        is_in_range
    )
    existing_events = candidates.join(
        events.select("message_id"), "message_id", "left_anti"
    )
    matches = match_retries(events, candidates).union(
        match_retries(existing_events, events)
    )
    entries = matches.unionByName(_select_failures(events), allowMissingColumns=True)
    warehouse.append(RETRY_LOG_TABLE, entries.hint("rebalance", "failed_day"))


def match_retries(attempts: DataFrame, retry_candidates: DataFrame) -> DataFrame:
    """Pair each failure in ``attempts`` with its successful retries in ``retry_candidates``.

    The join keys are the order ID and a time bucket, so a failure is only compared with successes
    close in time. Skewed keys (many attempts for one order in one bucket) are split further.
    """
    bucket_seconds = int(RETRY_PERIOD.total_seconds())
    failed_at = F.col("failed_at")
    failures = _select_failures(attempts).withColumn(
        "slot", dates.time_bucket(failed_at, bucket_seconds)
    )
    time_bucket = dates.time_bucket(F.col("created_at"), bucket_seconds)
    successes = retry_candidates.filter(metrics.has_status(SUCCESS)).select(
        F.col("message_id").alias("success_message_id"),
        "order_id",
        F.col("created_at").alias("success_at"),
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("slot"),
    )
    id_columns = "failed_message_id", "success_message_id"
    return (
        skew_join(failures, successes, ["order_id", "slot"], *id_columns)
        .filter(F.col("success_at").between(failed_at, failed_at + F.lit(RETRY_PERIOD)))
        .select(*id_columns, "order_id", "failed_at", "success_at", "failed_day")
    )


def read_matches(warehouse: Warehouse) -> DataFrame:
    """Return deduplicated matches, plus unmatched failures with null success columns."""
    entries = warehouse.read(RETRY_LOG_TABLE).drop("failed_day")
    is_match = F.isnotnull("success_message_id")
    matched_ids = entries.filter(is_match).select("failed_message_id").distinct()
    unmatched_df = entries.filter(~is_match).join(
        matched_ids, "failed_message_id", "left_anti"
    )
    return entries.filter(is_match).union(unmatched_df).distinct()


def _select_failures(events: DataFrame) -> DataFrame:
    return events.filter(metrics.has_status(FAILED)).select(
        F.col("message_id").alias("failed_message_id"),
        "order_id",
        F.col("created_at").alias("failed_at"),
        dates.to_date("created_at").alias("failed_day"),
    )


def _select_outcomes(feed: DataFrame) -> DataFrame:
    has_outcome = F.col("status").isin(SUCCESS, FAILED)
    outcomes = filter_live_events(feed).filter(
        has_outcome & is_non_empty(F.col("order_id"))
    )
    return outcomes.select("message_id", "order_id", "status", "created_at")
