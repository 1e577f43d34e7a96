"""Maintain live tables of windowed aggregates using the warehouse's metric definitions.

The watermark uses ingestion time (``landed_at``) rather than event time. Ingestion time is
monotonic, so state is evicted after two hours without dropping out-of-order events, and a payment
with a bad timestamp cannot advance the watermark. A window whose events land in different hours
has one partial aggregate per ingestion hour; these are summed to produce the totals.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import metrics, money
from tillhouse.functions.cleaning import FAILED, SUCCESS
from tillhouse.layers import gold, rates
from tillhouse.operators.joins import lookup
from tillhouse.plans.models import Models
from tillhouse.session import settings
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, partition_values
from tillhouse.streaming import runtime
from tillhouse.streaming.landing import FEED_TABLE, read_feed_stream, filter_live_events

LANDING_TRIGGER_INTERVAL = "1 hour"

# A stream keeps the config it was started with. State is a few rows per window regardless of
# volume, so a few state store partitions suffice and no-data batches for eviction are unnecessary.
_LOW_SHUFFLE_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "4"}
_NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class Dashboard(NamedTuple):
    """A live table with one row per window and ``keys``; ``start`` names the window start column.

    ``window`` holds the time column, the duration and an optional slide duration. A stream with
    ``joins_masters`` set may shuffle every event, so it uses the session's shuffle partition count.
    """

    table: str
    start: str
    window: tuple[str, ...]
    keys: tuple[str, ...] = ()
    joins_masters: bool = False

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the dashboard's current rows."""
        return warehouse.read(self.table).drop(gold.MONTH_COLUMN)


MINUTE_KPI = Dashboard("live.minute_kpi", "minute_start", ("created_at", "1 minute"))
CATEGORY_GMV = Dashboard(
    "live.category_gmv",
    "hour_start",
    ("created_at", "1 hour"),
    ("category", "vip_level"),
    joins_masters=True,
)
CHANNEL_ALERTS = Dashboard(
    "live.channel_failure_alerts",
    "window_start",
    ("created_at", "1 hour", "15 minutes"),
    ("payment_method",),
)
FEED_HEALTH = Dashboard("live.feed_health", "hour_start", ("published_at", "1 hour"))


def start_minute_kpi(models: Models, every: str | None = None) -> StreamingQuery:
    """Start aggregating counts, success rate, GMV and net GMV per minute of ``created_at``."""

    def add_kpis(totals: DataFrame) -> DataFrame:
        gmv = F.col("gmv_usd")
        refunds = F.col("refund_amount_usd")
        return totals.select(
            *totals.drop("gmv_usd", "refund_amount_usd").columns,
            metrics.rate(F.col("success_payments"), F.col("total_payments")).alias(
                "success_rate"
            ),
            gmv,
            money.difference(gmv, refunds).alias("net_gmv_usd"),
        )

    aggregates = _count(
        _read_priced_events(models),
        MINUTE_KPI,
        *metrics.status_counts(),
        *_amount_aggregations(),
    )
    return _start_dashboard_upsert(
        models.warehouse, MINUTE_KPI, aggregates, every, add_kpis
    )


def start_category_gmv(models: Models, every: str | None = None) -> StreamingQuery:
    """Start aggregating hourly payment counts and amounts by merchant category and VIP level.

    Master data is snapshotted when the stream starts.
    """
    events = _read_priced_events(models)
    static_feed = models.warehouse.read(FEED_TABLE)
    for master_table, join_key, attribute in (
        ("silver_merchants", "merchant_id", "category"),
        ("silver_users", "user_id", "vip_level"),
    ):
        lookup_df = _snapshot_master_data(
            models[master_table].select(join_key, attribute)
        )
        events = lookup(
            events, lookup_df, [join_key], "message_id", sample_from=static_feed
        )
    aggregates = _count(
        events,
        CATEGORY_GMV,
        metrics.payments().alias("payments"),
        metrics.payments(SUCCESS).alias("success_payments"),
        *_amount_aggregations(),
    )
    return _start_dashboard_upsert(models.warehouse, CATEGORY_GMV, aggregates, every)


def start_channel_alerts(
    models: Models,
    every: str | None = None,
    min_payments: int = 10,
    min_failed_pct: int = 50,
) -> StreamingQuery:
    """Start tracking sliding one-hour failure rates per payment method, flagging likely outages."""
    total = F.col("total_payments")
    failed = F.col("failed_payments")

    def add_alert(totals: DataFrame) -> DataFrame:
        is_outage = (total >= min_payments) & (100 * failed >= min_failed_pct * total)
        return totals.withColumns(
            {"failure_rate": metrics.rate(failed, total), "alert": is_outage}
        )

    aggregates = _count(
        filter_live_events(read_feed_stream(models.warehouse)),
        CHANNEL_ALERTS,
        metrics.payments().alias("total_payments"),
        metrics.payments(FAILED).alias("failed_payments"),
    )
    return _start_dashboard_upsert(
        models.warehouse, CHANNEL_ALERTS, aggregates, every, add_alert
    )


def start_feed_health(
    models: Models, every: str | None = None, max_faulty_pct: int = 5
) -> StreamingQuery:
    """Start counting deliveries and rejected, undated and late messages per publication hour."""

    def add_alert(totals: DataFrame) -> DataFrame:
        faulty_count = F.col("messages") - F.col("on_time_messages")
        return totals.withColumn(
            "alert", 100 * faulty_count > max_faulty_pct * F.col("messages")
        )

    is_accepted = F.col("accepted")
    has_timestamp = F.isnotnull("created_at")
    is_on_time = F.col("on_time")
    conditions = {
        "messages": F.lit(True),
        "rejected_messages": ~is_accepted,
        "undated_messages": is_accepted & ~has_timestamp,
        "late_messages": has_timestamp & ~is_on_time,
        "on_time_messages": is_on_time,
    }
    aggregates = _count(
        read_feed_stream(models.warehouse),
        FEED_HEALTH,
        F.sum("deliveries").alias("deliveries"),
        *(
            F.count_if(~F.col("redelivered") & condition).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return _start_dashboard_upsert(
        models.warehouse, FEED_HEALTH, aggregates, every, add_alert
    )


def _snapshot_master_data(master_df: DataFrame) -> DataFrame:
    """Materialize a snapshot so a warehouse rebuild cannot delete files a running stream reads."""
    return materialize(master_df)


def _read_priced_events(models: Models) -> DataFrame:
    events = filter_live_events(read_feed_stream(models.warehouse))
    static_feed = models.warehouse.read(FEED_TABLE)
    return rates.priced_payments(
        events, _snapshot_master_data(models["dim_currency"]), static_feed
    )


def _amount_aggregations() -> list[Column]:
    return [
        metrics.gmv_or_zero().alias("gmv_usd"),
        metrics.refunds_or_zero().alias("refund_amount_usd"),
    ]


def _count(df: DataFrame, dashboard: Dashboard, *agg_exprs: Column) -> DataFrame:
    """Build a stateful aggregation of additive metrics by window, keys and ingestion window."""
    ingestion_window = F.window("landed_at", LANDING_TRIGGER_INTERVAL).alias("landed")
    return (
        df.withColumn(dashboard.start, F.window(*dashboard.window)["start"])
        .withWatermark("landed_at", LANDING_TRIGGER_INTERVAL)
        .groupBy(ingestion_window, dashboard.start, *dashboard.keys)
        .agg(*agg_exprs)
        .withColumn("landed", F.col("landed.start"))
    )


def _start_dashboard_upsert(
    warehouse: Warehouse,
    dashboard: Dashboard,
    aggregates: DataFrame,
    every: str | None,
    derive_metrics: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a stream that upserts partial aggregates and recomputes totals for affected months.

    Both tables hold a few rows per window regardless of volume. Updates are cumulative values
    rather than deltas, so batch writes are idempotent.
    """
    table = dashboard.table
    partials_table = f"{dashboard.table}_partials"
    keys = (dashboard.start, *dashboard.keys)
    sum_exprs = [
        F.sum(name).alias(name) for name in aggregates.drop("landed", *keys).columns
    ]

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return gold.with_month_partition(
            derive_metrics(df.groupBy(*keys).agg(*sum_exprs)), dashboard.start
        )

    def upsert_batch(updates: DataFrame, _: int) -> None:
        with runtime.cached(updates):
            months = partition_values(updates, gold.MONTH_COLUMN)
            if not months:
                return
            target_df = warehouse.read_partitions(partials_table, months)
            merge_key = F.struct("landed", *keys)
            updated_keys = updates.select(merge_key.alias("renewed"))
            unchanged_df = target_df.join(
                updated_keys, merge_key == F.col("renewed"), "left_anti"
            )
            merged_df = unchanged_df.unionByName(updates).hint(
                "rebalance", gold.MONTH_COLUMN
            )
            warehouse.replace_partitions(partials_table, merged_df, months)
        totals = aggregate_totals(warehouse.read_partitions(partials_table, months))
        warehouse.replace_partitions(table, totals, months)

    stream = gold.with_month_partition(aggregates, dashboard.start)
    warehouse.create(partials_table, stream.schema, gold.MONTH_COLUMN)
    warehouse.create(
        table,
        aggregate_totals(warehouse.read(partials_table)).schema,
        gold.MONTH_COLUMN,
    )
    shuffle_conf = {} if dashboard.joins_masters else _LOW_SHUFFLE_PARTITIONS_CONF
    with settings(warehouse.spark, _NO_EMPTY_BATCHES_CONF | shuffle_conf):
        return runtime.start(stream, warehouse, table, upsert_batch, every)
