"""Read and write full CSV exports: UTF-8, header row, comma-delimited, quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.filesystem import Files
from tillhouse.sources.schemas import SCHEMAS

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def source_path(source_dir: str, table: str) -> str:
    """Return a table's source path, such as ``payments.csv``: a file or a directory of part files."""
    return f"{source_dir}/{table.removeprefix('raw_')}.csv"


def write_source(
    df: DataFrame, source_dir: str, table: str, packed: bool = False
) -> None:
    """Export a raw table as CSV, gzipped if ``packed``. An existing source is never overwritten."""
    export_df = df.select(*SCHEMAS[table].names)
    options = _CSV_OPTIONS | _GZIP_OPTIONS if packed else _CSV_OPTIONS
    export_df.write.options(**options).csv(source_path(source_dir, table))


def read_source(
    spark: SparkSession, source_dir: str, table: str, single_line: bool = False
) -> DataFrame:
    """Read a CSV source as unmodified strings; empty fields, quoted or not, become null.

    The line separator (LF or CRLF) is detected from the first line, and quoted values may contain
    either. Empty lines are skipped. A header that does not match the schema raises an error, as
    does a record with the wrong number of fields, such as a whitespace-only line.

    Multiline CSV is not splittable because record boundaries are ambiguous, so each file is read by
    one task. Set ``single_line`` when no values contain line breaks to let Spark split the files.
    """
    path = source_path(source_dir, table)
    line_sep = _detect_line_separator(spark, path)
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, lineSep=line_sep)
    if single_line:
        # Spark's line reader would silently skip whitespace-only lines.
        blank_lines_df = spark.read.text(path, lineSep=line_sep).filter(
            F.col("value").rlike(r"^[\x00- ]+\z")
        )
        if blank_lines_df.count():
            raise ValueError(f"{path} has a line of spaces, which is no record")
    return reader.csv(path, SCHEMAS[table], multiLine=not single_line)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    files = Files(spark)
    for file in spark.read.text(path).inputFiles():
        line, line_feed, _ = files.read_start(file, 2**16).partition(b"\n")
        if line_feed:
            return "\r\n" if line.endswith(b"\r") else "\n"
    return "\n"
