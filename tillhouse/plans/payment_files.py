"""Load CSV files from external payment processors into the fact table and reconcile line counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import metrics, money
from tillhouse.layers import bronze, gold, silver
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.plans import changes, deliveries, incremental
from tillhouse.plans.models import Models
from tillhouse.quality.suite import FOREIGN_KEYS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import partition_values


def load_files(models: Models, files: DataFrame) -> DataFrame:
    """Land the files, merge their new lines as one delivery, and return one summary row per file.

    Each line is counted as rejected, loaded (now in the fact table) or duplicate (superseded by
    another row). ``orphan_payments`` and ``gmv_usd`` cover only loaded lines. Reloading the same
    files is idempotent.
    """
    warehouse = models.warehouse
    lines = bronze.land_payment_files(warehouse, files)
    incremental.merge_into_fact(models)

    deduplicated_lines = materialize(_deduplicate_lines(models))
    facts = warehouse.read_partitions(
        incremental.FACT, partition_values(deduplicated_lines, gold.MONTH_COLUMN)
    )
    load_metrics = (
        facts.join(broadcast_if_small(deduplicated_lines), "payment_id")
        .groupBy("file_id")
        .agg(
            metrics.payments().alias("loaded_lines"),
            F.count_if(F.greatest(*map(F.isnull, FOREIGN_KEYS))).alias(
                "orphan_payments"
            ),
            metrics.gmv().alias("gmv_usd"),
        )
    )
    line_counts = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.isnull("payment_id")).alias("rejected_lines"),
    )
    duplicate_count = (
        F.col("line_count") - F.col("rejected_lines") - F.col("loaded_lines")
    )
    return (
        files.select("file_id")
        .join(line_counts, "file_id", "left")
        .join(load_metrics, "file_id", "left")
        .withColumn("gmv_usd", money.zero_if_null("gmv_usd"))
        .fillna(0, ["line_count", "rejected_lines", "loaded_lines", "orphan_payments"])
        .select(
            *line_counts.columns,
            "loaded_lines",
            duplicate_count.alias("duplicate_lines"),
            "orphan_payments",
            "gmv_usd",
        )
    )


def _deduplicate_lines(models: Models) -> DataFrame:
    """Deduplicate file lines by payment ID. Ties prefer non-file sources, then the first line."""
    warehouse = models.warehouse
    lines = bronze.read_accepted_lines(warehouse).filter(F.isnotnull("payment_id"))
    excluded_deliveries = bronze.list_landings(
        warehouse
    ) + deliveries.withdrawn_deliveries(warehouse)
    other_versions = changes.get_payment_versions(models).of_payments(
        lines, excluded_deliveries
    )
    all_versions = silver.with_created_time(lines).unionByName(
        other_versions, allowMissingColumns=True
    )
    deduplicated = first_per_key(
        all_versions, ["payment_id"], [*silver.precedence(), "file_id", "line_no"]
    )
    retained_lines = gold.with_month_partition(
        deduplicated.filter(F.isnotnull("file_id")), "created_time"
    )
    return retained_lines.select("payment_id", "file_id", gold.MONTH_COLUMN)
