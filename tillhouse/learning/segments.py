"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "success_payments", "gmv_usd")
NUM_RESTARTS = 4


def segment_users(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster users with positive spend; segment 1 has the lowest average spend.

    Features are log-transformed and standardized. k-means runs on the distinct feature vectors,
    weighted by user count, and the restart with the lowest training cost is selected.
    """
    users = materialize(
        profiles.filter(F.isnotnull("recency_days") & (F.col("gmv_usd") > 0)).select(
            "user_id", *RFM_FEATURES
        )
    )
    scaled_df = _with_scaled_features(users)
    train_df = materialize(
        scaled_df.groupBy("point").agg(F.count(F.lit(1)).alias("users"))
    )
    if train_df.count() < 2:
        return users.withColumn("segment", F.lit(1))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, seed=seed, weightCol="users", maxIter=50, tol=5e-3
        )
        return kmeans.fit(train_df.withColumn("features", array_to_vector("point")))

    candidates = run_concurrently(users.sparkSession, fit_kmeans, range(NUM_RESTARTS))
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    spend_sort_keys = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    segment_ids = [
        sorted(spend_sort_keys).index(sort_key) + 1 for sort_key in spend_sort_keys
    ]
    return model.transform(
        scaled_df.withColumn("features", array_to_vector("point"))
    ).select(*users.columns, F.get(F.lit(segment_ids), "prediction").alias("segment"))


def _with_scaled_features(users: DataFrame) -> DataFrame:
    log_cols = [F.log1p(name) for name in RFM_FEATURES]
    stats = users.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev if (stddev or 0) > 1e-12 else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
    return users.withColumn("point", F.array(*scaled_cols))
