"""Parse payment CSV files delivered by external processors, where column order varies by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.schemas import PAYMENT_COLUMNS

_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
# Matches a field and its leading comma. A field is quoted only if its first character is a quote.
_FIELD = rf',((?:{_QUOTED}|(?!"))[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; return null if a quoted field is unterminated."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, f"^{_QUOTED}", "$1"), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    prefixed = F.concat(F.lit(","), line)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        prefixed.rlike(rf"^(?:{_FIELD})++\z"),
        F.transform(F.regexp_extract_all(prefixed, F.lit(_FIELD), 1), unquote),
    )


def parse_payment_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into one row per non-empty line after the header.

    A line is ``accepted`` if it has no unterminated quotes and its field count matches the header.
    Fields map to payment columns by header name; missing columns and empty fields are null, as are
    all payment columns of malformed lines. Lines with no ``payment_id`` are kept in ``rejected_text``.
    """
    text = F.regexp_replace("csv_text", "^\ufeff", "")
    lines_df = (
        files_df.select("file_id", F.split(text, r"\r?\n").alias("lines"))
        .withColumn("header", split_fields(F.get("lines", 0)))
        .select(
            "file_id",
            "lines",
            F.array_size("header").alias("width"),
            *(
                F.array_position("header", name).cast("int").alias(name)
                for name in PAYMENT_COLUMNS
            ),
        )
        .select(
            "file_id",
            "width",
            *PAYMENT_COLUMNS,
            F.posexplode("lines").alias("index", "line"),
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        # File sizes vary widely, so rebalance the lines before parsing to avoid skew.
        .hint("rebalance", "file_id", "index")
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn(
            "accepted",
            F.coalesce(F.array_size("fields") == F.col("width"), F.lit(False)),
        )
    )
    values = {
        name: F.when(
            F.col("accepted"), F.nullif(F.get("fields", F.col(name) - 1), F.lit(""))
        )
        for name in PAYMENT_COLUMNS
    }
    return lines_df.select(
        "file_id",
        (F.col("index") + 1).cast("bigint").alias("line_no"),
        "accepted",
        *(value.alias(name) for name, value in values.items()),
        F.when(values["payment_id"].isNull(), F.col("line")).alias("rejected_text"),
    )
