"""Entry points for running each risk analysis on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.models import Models
from tillhouse.risk import anomalies, network


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of users connected through shared orders."""
    return network.linked_accounts(Models.over(spark, data_dir)["silver_payments"])


def chargeback_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chargeback exposure score for each user and merchant."""
    return network.chargeback_exposure(Models.over(spark, data_dir)["silver_payments"])


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's anomaly scores for amount, country, time of day and velocity."""
    models = Models.over(spark, data_dir)
    return anomalies.anomaly_scores(
        *models.get("priced_payments", "silver_users", "silver_merchants")
    )
