"""Predict payment failure from the features available at the time of the attempt."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates, metrics
from tillhouse.functions.cleaning import FAILED, SUCCESS, UNKNOWN_COUNTRY
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

FEATURES = (
    "payment_method",
    "amount_band",
    "day_part",
    "cross_border",
    "category",
    "vip_level",
)
NUM_HASHED_FEATURES = 2**13
# L2 penalty on the total log-likelihood; it only matters for small training sets.
PRIOR_STRENGTH = 20.0


def build_attempt_features(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Build categorical features and the ``failed`` label for each payment attempt.

    Only successful or failed payments with a non-null ``created_at`` are included.
    """
    attempts = payments.filter(
        F.col("status").isin(SUCCESS, FAILED) & F.isnotnull("created_at")
    )
    user_attrs = users.select(
        "user_id", "vip_level", F.col("country_code").alias("home")
    )
    merchant_attrs = merchants.select("merchant_id", "category")
    sample_from = attempts if sample_from is None else sample_from
    df = lookup(
        attempts, user_attrs, ["user_id"], "payment_id", sample_from=sample_from
    )
    df = lookup(
        df, merchant_attrs, ["merchant_id"], "payment_id", sample_from=sample_from
    )
    home_country = F.col("home")
    country = F.col("country_code")
    df = df.withColumns(
        {
            "amount_band": F.floor(F.log2("amount_usd")),
            "day_part": F.floor(F.hour("created_at") / 6),
            "cross_border": F.when(
                ~F.lit(UNKNOWN_COUNTRY).isin(home_country, country),
                home_country != country,
            ),
        }
    )
    return df.select(
        "payment_id",
        dates.to_date("created_at").alias("date_day"),
        metrics.has_status(FAILED).alias("failed"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("?")).alias(name)
            for name in FEATURES
        ),
    )


def fit(attempt_counts: DataFrame, num_attempts: int) -> PipelineModel:
    """Fit a logistic regression to attempts grouped by features and label, weighted by ``count``."""
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / num_attempts,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    train_df = attempt_counts.withColumn("label", F.col("failed").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def failure_probabilities(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    cutoff: datetime.date,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Train on attempts before ``cutoff`` and score those on or after it.

    Attempts with the same features and label are aggregated into one weighted row. This gives the
    same model as training on every row, while each iteration scans a table of near-constant size.
    If the training set has fewer than two classes, every attempt gets the smoothed failure rate.
    """
    attempts = materialize(
        build_attempt_features(payments, users, merchants, sample_from)
    )
    is_train = F.col("date_day") < F.lit(cutoff)
    attempt_counts = materialize(
        attempts.filter(is_train).groupBy(*FEATURES, "failed").count()
    )
    num_attempts, num_failures = attempt_counts.agg(
        F.zeroifnull(F.sum("count")),
        F.zeroifnull(F.sum(F.when(F.col("failed"), F.col("count")))),
    ).first()

    test_df = attempts.filter(~is_train)
    if 0 < num_failures < num_attempts:
        test_df = fit(attempt_counts, num_attempts).transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((num_failures + 0.5) / (num_attempts + 1))
    return test_df.select(
        "payment_id", "failed", probability.alias("failure_probability")
    )
