"""Shared helpers for streaming jobs: file sources, checkpointing and micro-batch caching."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import Files
from tillhouse.sources.warehouse import Warehouse

# Approximate input size per core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 1024**2


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)
    if not Files(spark).is_folder(path):
        # The file source requires a directory or glob, so convert the file path to a glob.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    return reader.parquet(path)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the streaming query that updates ``table``, resuming from its checkpoint.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise,
    it processes all available data and terminates. The last micro-batch may be replayed after
    a failure, so ``write_batch`` should be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{table}")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch for reuse across actions in one write, and unpersist it on exit."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
