"""Daily job that incrementally updates every warehouse layer without a full rebuild."""

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.plans import deliveries, incremental, maintenance
from tillhouse.plans.incremental import FACT
from tillhouse.plans.models import Models
from tillhouse.quality import suite
from tillhouse.sources.warehouse import partition_values

log = logging.getLogger(__name__)


def run_day(
    models: Models, day: datetime.date, payments: DataFrame, user_changes: DataFrame
) -> bool:
    """Apply user changes made before ``day``, then validate and merge that day's delivery.

    All marts are refreshed even if the delivery is quarantined, since users may have changed tier.
    Every step is safe to retry after a crash. Returns ``False`` and does nothing if the day has
    already been processed.
    """
    warehouse, tag = models.warehouse, f"day-{day}"
    if tag in warehouse.tags(FACT):
        return False
    is_due = F.col("changed_at") < dates.time_literal(str(day))
    maintenance.ingest_user_changes(models, user_changes.filter(is_due))
    deliveries.land_or_quarantine_deliveries(
        warehouse, payments.filter(F.col("delivered_on") == F.lit(day))
    )
    merged = incremental.merge_into_fact(models)
    incremental.refresh_summary(models)
    incremental.refresh_marts(models, tag)
    if models.is_stored("dim_user_history"):
        models.build(["dim_user_history"], tag)
    warehouse.tag(FACT, tag)
    log.info("finished %s and merged %s", day, ", ".join(merged) or "no delivery")
    return True


def run_days(
    models: Models, payments: DataFrame, user_changes: DataFrame
) -> suite.SuiteResult:
    """Process each pending delivery date, oldest first, then run the data quality checks.

    Failed checks are reported but do not trigger a rollback.
    """
    for day in partition_values(payments, "delivered_on"):
        run_day(models, datetime.date.fromisoformat(day), payments, user_changes)
    return suite.run_checks(models)
