"""Helpers for reading corpus tables and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.schemas import table_path

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` from a folder."""
    return spark.read.parquet(table_path(data_dir, table))


def document_key() -> Column:
    """Build the ``key`` column used to join results back to their documents.

    It is never null, and it distinguishes different texts even if their ``doc_id`` is equal or null.
    """
    # Match the stored key type exactly; a cast in the join would hide the existing partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Return each ``key`` with its row nested in a ``document`` struct to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("document"))


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)
