"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizes import ROWS_PER_TASK, input_bytes, broadcast_threshold

SAMPLED_ROWS_PER_TASK = 200


def repartition_by_key(
    df: DataFrame, key: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Repartition materialized rows by a nearly unique key, by default into bounded partitions.

    This avoids Spark's map-side deduplication, which would sort or hash each entire input split to
    remove very few duplicates. The input is returned as is if it is small or a sample shows a hot
    key.
    """
    spark = df.sparkSession
    if input_bytes(df) <= broadcast_threshold(spark):
        return df
    sample = df.select(*key).sample(
        min(1.0, SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK), seed=0
    )
    key_counts = sample.groupBy(*key).count()
    sample_size, max_key_count = (
        key_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_key_count > SAMPLED_ROWS_PER_TASK / 4:
        return df
    parallelism = spark.sparkContext.defaultParallelism
    tasks_per_core = sample_size // (SAMPLED_ROWS_PER_TASK * parallelism) + 1
    return df.repartition(n_partitions or tasks_per_core * parallelism, *key)


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in the column ``rank``.

    Spark pushes a small ``row_number`` limit below the shuffle, so each task shuffles at most
    ``count`` rows per key, even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= count)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_per_key(df, key, order_by, 1, "_position").drop("_position")
