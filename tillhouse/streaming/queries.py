"""Queries that stream a data directory's feed to completion and return the resulting live table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.models import Models
from tillhouse.sources.schemas import table_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import bursts, dashboards, landing, retries


def _run_streams_to_completion(
    spark: SparkSession, data_dir: str, *jobs: Callable[[Models], StreamingQuery]
) -> Warehouse:
    models = Models.over(spark, data_dir)
    source = table_path(data_dir, "payment_messages")
    landing.start_landing(models.warehouse, source).awaitTermination()
    for start_job in jobs:
        start_job(models).awaitTermination()
    return models.warehouse


def stream_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's messages, deduplicated, parsed, validated and cleaned."""
    return landing.read_landed_messages(_run_streams_to_completion(spark, data_dir))


def stream_minute_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment KPIs per minute."""
    warehouse = _run_streams_to_completion(spark, data_dir, dashboards.start_minute_kpi)
    return dashboards.MINUTE_KPI.read(warehouse)


def stream_category_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly GMV by merchant category and VIP level."""
    warehouse = _run_streams_to_completion(
        spark, data_dir, dashboards.start_category_gmv
    )
    return dashboards.CATEGORY_GMV.read(warehouse)


def stream_channel_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure rates per payment method over a sliding one-hour window, flagging outages."""
    warehouse = _run_streams_to_completion(
        spark, data_dir, dashboards.start_channel_alerts
    )
    return dashboards.CHANNEL_ALERTS.read(warehouse)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of deliveries and of rejected, undated and late messages."""
    warehouse = _run_streams_to_completion(
        spark, data_dir, dashboards.start_feed_health
    )
    return dashboards.FEED_HEALTH.read(warehouse)


def stream_user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of five or more rapid payment attempts by the same user."""
    return bursts.read_bursts(
        _run_streams_to_completion(spark, data_dir, bursts.start_user_runs)
    )


def stream_retry_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed payments with their successful retries within 30 minutes, if any."""
    return retries.read_matches(
        _run_streams_to_completion(spark, data_dir, retries.start_retry_matching)
    )
