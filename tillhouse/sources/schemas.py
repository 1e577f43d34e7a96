"""Raw table schemas. Exported values are strings and are cast to their types in the silver layer."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The columns of each export, in file order.
PAYMENT_COLUMNS = (
    "payment_id",
    "order_id",
    "user_id",
    "merchant_id",
    "country_code",
    "currency",
    "amount",
    "status",
    "payment_method",
    "created_at",
    "paid_at",
)
USER_COLUMNS = ("user_id", "country_code", "vip_level", "registered_at", "is_active")
MERCHANT_COLUMNS = (
    "merchant_id",
    "merchant_name",
    "category",
    "country_code",
    "created_at",
    "is_active",
)
CURRENCY_COLUMNS = ("currency_code", "currency_name", "to_usd_rate", "rate_strategy")
RATE_COLUMNS = ("currency_code", "rate_date", "to_usd_rate")


def _string_fields(columns: Iterable[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in columns]


SCHEMAS = {
    "raw_payments": StructType(_string_fields(PAYMENT_COLUMNS)),
    "raw_users": StructType(_string_fields(USER_COLUMNS)),
    "raw_merchants": StructType(_string_fields(MERCHANT_COLUMNS)),
    "raw_currencies": StructType(_string_fields(CURRENCY_COLUMNS)),
    "raw_currency_rates": StructType(_string_fields(RATE_COLUMNS)),
    "raw_payment_batches": StructType(
        [*_string_fields(PAYMENT_COLUMNS), StructField("delivered_on", DateType())]
    ),
    "raw_rate_batches": StructType(
        [*_string_fields(RATE_COLUMNS), StructField("delivered_on", DateType())]
    ),
    "raw_user_changes": StructType(
        [
            StructField("change_id", LongType()),
            *_string_fields(USER_COLUMNS),
            StructField("changed_at", TimestampNTZType()),
        ]
    ),
    "payment_messages": StructType(
        [
            StructField("message_id", LongType()),
            StructField("published_at", TimestampNTZType()),
            StructField("payload", StringType()),
        ]
    ),
    "payment_files": StructType(
        [
            StructField("file_id", LongType()),
            StructField("file_name", StringType()),
            StructField("delivered_at", TimestampNTZType()),
            StructField("csv_text", StringType()),
        ]
    ),
}

# The tables in a full export, which are sufficient to build the entire warehouse.
EXPORT_TABLES = (
    "raw_payments",
    "raw_users",
    "raw_merchants",
    "raw_currencies",
    "raw_currency_rates",
)


def table_path(data_dir: str, table: str) -> str:
    """Return a raw table's path in ``data_dir``: a Parquet file or a directory of part files."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from a data directory."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
