"""Train a model on the raw tables in a data directory and return its predictions."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.queries import user_payment_profile
from tillhouse.learning import failure, forecast, segments
from tillhouse.plans.models import Models

# Default train/test split: train on records created before this date and evaluate on the rest.
CUTOFF_DATE = datetime.date(2024, 4, 1)


def payment_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF_DATE
) -> DataFrame:
    """Predict the failure probability of each payment attempt on or after the cutoff."""
    models = Models.over(spark, data_dir)
    inputs = models.get("priced_payments", "silver_users", "silver_merchants")
    return failure.failure_probabilities(
        *inputs, cutoff, sample_from=models["bronze_payments"]
    )


def gmv_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF_DATE
) -> DataFrame:
    """Return each country's forecast and actual GMV for the two weeks starting at the cutoff."""
    return forecast.forecast_gmv(
        Models.over(spark, data_dir)["priced_payments"], cutoff
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paying user to a behavioural segment from 1 to 5."""
    return segments.segment_users(user_payment_profile(spark, data_dir))
