"""Bronze layer: raw records ingested unchanged, with all values stored as strings."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import run_concurrently
from tillhouse.sources import csv_export
from tillhouse.sources.constants import constant_rows
from tillhouse.sources.dropped_files import parse_payment_files
from tillhouse.sources.filesystem import Files
from tillhouse.sources.schemas import EXPORT_TABLES
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_LINES_TABLE = "bronze.raw_payment_file_lines"
ACCEPTED, QUARANTINED = "accepted", "quarantined"


class LoadResult(NamedTuple):
    """Result of loading one raw table. A row count is ``None`` if the table did not exist."""

    table_name: str
    load_action: str
    rows_before: int | None
    rows_after: int | None


def load_export(
    warehouse: Warehouse, source_dir: str, single_line_tables: Collection[str] = ()
) -> list[LoadResult]:
    """Overwrite each raw table from its CSV source, reporting stored row counts before and after.

    A missing source is reported as skipped, while a malformed source raises an error. Both leave
    the existing table unchanged. ``single_line_tables`` lists the tables with no multiline values,
    whose files are therefore splittable.
    """
    spark = warehouse.spark

    def count_rows(table: str) -> int | None:
        return warehouse.read(table).count() if warehouse.has(table) else None

    def load_table(name: str) -> LoadResult:
        table = f"bronze.{name}"
        rows_before = count_rows(table)
        source_exists = Files(spark).exists(csv_export.source_path(source_dir, name))
        if source_exists:
            source_df = csv_export.read_source(
                spark, source_dir, name, name in single_line_tables
            )
            warehouse.replace(table, source_df)
        else:
            log.warning(
                "no source for %s in %s; the table is left as it is", name, source_dir
            )
        return LoadResult(
            name,
            "replaced" if source_exists else "skipped",
            rows_before,
            count_rows(table),
        )

    return run_concurrently(spark, load_table, EXPORT_TABLES)


def build_load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """Convert load results to a DataFrame."""
    schema = (
        "table_name string, load_action string, rows_before bigint, rows_after bigint"
    )
    return constant_rows(spark, results, schema)


def land_payment_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append payment file lines that have not been ingested yet, and return all stored lines.

    Accepted and malformed lines go to separate partitions, so a single pass populates both the raw
    table and its quarantine. Malformed lines retain their raw text. The new lines form one
    ingestion batch (``landing``), which is later merged in the same way as a delivery.
    """
    landing_id = f"files-{len(list_landings(warehouse)) + 1:06}"
    outcome = F.when(F.col("accepted"), ACCEPTED).otherwise(QUARANTINED)
    lines = parse_payment_files(files).withColumns(
        {"landing": F.lit(landing_id), "outcome": outcome}
    )
    warehouse.create(FILE_LINES_TABLE, lines.schema, "outcome")
    if warehouse.partitions(FILE_LINES_TABLE):
        lines = lines.join(
            warehouse.read(FILE_LINES_TABLE), ["file_id", "line_no"], "left_anti"
        )
    warehouse.append(FILE_LINES_TABLE, lines)
    all_lines = warehouse.read(FILE_LINES_TABLE)
    if not all_lines.filter(F.col("landing") == landing_id).isEmpty():
        warehouse.tag(FILE_LINES_TABLE, landing_id)
    return all_lines.drop("landing", "outcome")


def list_landings(warehouse: Warehouse) -> list[str]:
    """List the IDs of completed file ingestion batches, oldest first."""
    return warehouse.tags(FILE_LINES_TABLE)


def read_accepted_lines(warehouse: Warehouse) -> DataFrame:
    """Read the raw payments ingested from files, with their file ID, line number and landing ID."""
    lines = warehouse.read_partitions(FILE_LINES_TABLE, [ACCEPTED])
    return lines.drop("accepted", "rejected_text", "outcome")


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Read malformed payment file lines, with their file ID and line number."""
    lines = warehouse.read_partitions(FILE_LINES_TABLE, [QUARANTINED])
    return lines.select("file_id", "line_no", "rejected_text")


def rejected_lines(warehouse: Warehouse) -> DataFrame:
    """Return lines that cannot be merged (malformed or missing a payment ID), with their text."""
    lines = warehouse.read(FILE_LINES_TABLE).filter(F.isnull("payment_id"))
    return lines.select("file_id", "line_no", "rejected_text")
