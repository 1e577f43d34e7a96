"""Input size estimates for deciding whether to broadcast before a join runs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import parquet

# Session config key: the maximum total input file size, in bytes, of a broadcast join side.
BROADCAST_SETTING = "spark.tillhouse.broadcastBytes"
BROADCAST_BYTES = 32 * 1024**2

# Sorting or hashing this many payment-sized rows takes about 128 MB per task.
ROWS_PER_TASK = 500_000


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files, from Spark's plan statistics.

    A source of unknown size is treated as larger than any threshold.
    """
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum total input file size, in bytes, that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Return a partition count that bounds the rows per task and is a multiple of the core count."""
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return (sum(df.count() for df in dfs) // (ROWS_PER_TASK * cores) + 1) * cores


def is_compact(df: DataFrame) -> bool:
    """Return whether the DataFrame reads compact files, whose size is a poor proxy for row count."""
    return any(path.endswith(parquet.SUFFIX) for path in df.inputFiles())


def is_small(df: DataFrame, count: int | None = None) -> bool:
    """Return whether a projection, filter or aggregate of stored data is safe to broadcast.

    Row counting is skipped for very small files, but a supplied ``count`` is still used.
    """
    threshold = broadcast_threshold(df.sparkSession)
    size = input_bytes(df)
    if (count or size > threshold / 128) and size <= threshold and is_compact(df):
        # Compact files count at twice their size. Regular ids compress to almost nothing in them,
        # so also check the row count, at the 12 bytes that an id/key pair takes in plain files.
        return 2 * size <= threshold and 12 * (count or df.count()) <= threshold
    return size <= threshold
