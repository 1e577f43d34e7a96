"""End-to-end pipeline that builds and validates the four-layer warehouse from five CSV sources."""

import logging
import uuid
from collections.abc import Collection
from typing import NamedTuple

from tillhouse.layers import bronze
from tillhouse.plans.catalog import BRONZE_VIEWS
from tillhouse.plans.models import Models, run_tag
from tillhouse.quality import suite
from tillhouse.sources.schemas import EXPORT_TABLES
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Run(NamedTuple):
    """The result of a pipeline run. ``checks`` is ``None`` if quality checks were skipped."""

    run_id: str
    loads: list[bronze.LoadResult]
    models: Models
    checks: suite.SuiteResult | None

    @property
    def passed(self) -> bool:
        return self.checks is None or self.checks.passed


def run_warehouse(
    warehouse: Warehouse,
    source_dir: str,
    skip_checks: bool = False,
    run_id: str | None = None,
    rate_strategy: str | None = None,
    single_line: Collection[str] = (),
) -> Run:
    """Load the sources, build every layer and run the quality checks.

    An error stops the run at the failing stage; rerun with the same ``run_id`` to resume from
    there. Failed checks mark the run as failed but leave the tables in place.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    log.info("run %s into %s", run_id, warehouse.root)
    loads = _load_once(warehouse, source_dir, single_line, run_tag(run_id))
    models = Models(warehouse, rate_strategy=rate_strategy).build(run_id=run_id)
    register_views(warehouse)
    run = Run(run_id, loads, models, None if skip_checks else suite.run_checks(models))
    log.info("run %s %s", run_id, "passed" if run.passed else "failed its checks")
    return run


def register_views(warehouse: Warehouse) -> None:
    """Register every stored table and bronze view as a temp view under its unqualified name."""
    views = {table: view for view, table in BRONZE_VIEWS.items()}
    for table in warehouse.tables():
        namespace, _, name = table.partition(".")
        df = warehouse.read(table)
        df.createOrReplaceTempView(name)
        if namespace == "bronze" and name in views:
            df.createOrReplaceTempView(views[name])


def _load_once(
    warehouse: Warehouse, source_dir: str, single_line: Collection[str], tag: str
) -> list[bronze.LoadResult]:
    tables = [f"bronze.{name}" for name in EXPORT_TABLES]
    if all(tag in warehouse.tags(table) for table in tables):
        return []
    loads = bronze.load_export(warehouse, source_dir, single_line)
    missing_tables = [table for table in tables if not warehouse.has(table)]
    if missing_tables:
        raise FileNotFoundError(
            f"{source_dir} has no source for {', '.join(missing_tables)}"
        )
    for table in tables:
        warehouse.tag(table, tag)
    return loads
