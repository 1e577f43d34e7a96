"""Build small DataFrames from literal rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Embed rows of strings and numbers as a query plan literal, so no Python workers are needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    values = F.from_json(F.lit(json.dumps(records)), ArrayType(schema))
    return spark.range(0, 1, 1, 1).select(F.inline(values)).filter(F.lit(bool(records)))
