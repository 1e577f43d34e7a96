"""Parquet encoding and compression options for stored tables."""

from pyspark.sql import DataFrame, DataFrameWriter

# Dictionary encoding saves little space on these columns and takes a third of the write time.
_HIGH_CARDINALITY_COLUMNS = (
    *("payment_id", "order_id", "user_id", "merchant_id"),
    *("payment_key", "user_key", "merchant_key"),
    *("amount", "amount_usd", "created_at", "created_time", "paid_at"),
)

# Parquet v2 pages use delta encoding for IDs, keys and timestamps.
OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}
# Spark includes the compression codec in the file name.
SUFFIX = ".zstd.parquet"


def writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured for compact Parquet output, regardless of session defaults."""
    return df.write.options(**OPTIONS)
