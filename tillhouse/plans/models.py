"""Read, derive and store warehouse models."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.layers import gold, rates
from tillhouse.plans import catalog
from tillhouse.plans.catalog import BRONZE_VIEWS, FULL_BUILD, MODELS, table_of
from tillhouse.session import run_concurrently
from tillhouse.sources.constants import constant_rows
from tillhouse.sources.schemas import read_table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Tag prefixes for changes merged into a table and for the fact table's rate strategy.
MERGED_TAG_PREFIX = "merged-"
STRATEGY_TAG_PREFIX = "strategy-"


def run_tag(run_id: str) -> str:
    """Return the tag that marks a table as completed by the given run."""
    return f"run-{quote(run_id, safe='')}"


class Models:
    """Reads and builds the models of a single warehouse.

    ``models[name]`` returns the stored table if it exists, and otherwise the query that derives
    it. Raw tables come from ``read_raw``, which defaults to the warehouse's bronze layer.
    ``rate_strategy`` defaults to that of the stored fact table, or fixed rates for a new one.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        read_raw: Callable[[str], DataFrame] | None = None,
        rate_strategy: str | None = None,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.rate_strategy = rate_strategy or self._stored_strategy()
        self.catalog = catalog.catalog_for_strategy(self.rate_strategy)
        self._read_raw = read_raw or (lambda table: warehouse.read(f"bronze.{table}"))

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        rate_strategy: str | None = None,
    ) -> Self:
        """Create models over raw Parquet in ``data_dir``, stored at ``root`` or in scratch space."""
        warehouse = Warehouse(spark, root) if root else Warehouse.temporary(spark)
        return cls(warehouse, partial(read_table, spark, data_dir), rate_strategy)

    def with_strategy(self, rate_strategy: str) -> Self:
        """Return a copy that uses ``rate_strategy`` for USD conversion when deriving models."""
        return type(self)(self.warehouse, self._read_raw, rate_strategy)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.derive(name)
            if name in MODELS and not self.is_stored(name)
            else self.read(name)
        )

    def get(self, *names: str) -> list[DataFrame]:
        """Return a DataFrame for each named model."""
        return [self[name] for name in names]

    def is_stored(self, name: str) -> bool:
        """Return whether the model's table exists and is fully written."""
        return self.warehouse.has(table_of(name))

    def read(self, name: str) -> DataFrame:
        """Read a raw table, or an already stored model without its internal metadata columns."""
        if name not in MODELS:
            return self._read_raw(BRONZE_VIEWS.get(name, name))
        return self.warehouse.read(table_of(name)).drop(
            gold.MONTH_COLUMN, gold.REPRICED_ON_COLUMN
        )

    def derive(self, name: str) -> DataFrame:
        """Return the query that computes a model from its inputs."""
        model = self.catalog[name]
        return model.build(*self.get(*model.inputs))

    def store(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Overwrite a model's table with ``df`` (derived if omitted) and read it back."""
        start_time = time.monotonic()
        df = self.derive(name) if df is None else df
        if date_column := MODELS[name].dated_by:
            df = gold.with_month_partition(df, date_column)
        tags = self._merged_into_input(name) if date_column else []
        tags += [STRATEGY_TAG_PREFIX + self.rate_strategy] * (name == "fct_payments")
        stored = self.warehouse.overwrite(
            table_of(name), df, date_column and gold.MONTH_COLUMN, tags
        )
        log.info("stored %s in %.1f s", table_of(name), time.monotonic() - start_time)
        return stored.drop(gold.MONTH_COLUMN, gold.REPRICED_ON_COLUMN)

    def build(
        self,
        names: Iterable[str] | None = None,
        run_id: str | None = None,
        instead: Mapping[str, Callable[[], DataFrame]] | None = None,
    ) -> Self:
        """Build and store the named models stage by stage; an error aborts later stages.

        With a ``run_id``, each completed table is tagged with it, so a restarted run builds only
        the remaining tables. Tables from other runs never count as completed. ``instead`` maps model
        names to builder overrides. Omitting ``names`` runs a full build, which also refreshes any
        optional models that are already stored.
        """
        if names is None:
            names = [
                name for name in MODELS if name in FULL_BUILD or self.is_stored(name)
            ]

        def build_model(name: str) -> None:
            table = table_of(name)
            if (
                run_id
                and run_tag(run_id) in self.warehouse.tags(table)
                and self.is_stored(name)
            ):
                log.info("kept %s from the earlier start of this run", table)
                return
            self.store(name, instead[name]() if instead and name in instead else None)
            if run_id:
                self.warehouse.tag(table, run_tag(run_id))

        for stage in catalog.plan_stages(names, self.catalog):
            run_concurrently(self.spark, build_model, stage)
        return self

    def stale_after(self, name: str) -> list[str]:
        """Return the models invalidated by a change to a model or raw table, in build order."""
        dependents = catalog.dependents(name, self.catalog)
        return [
            dependent
            for dependent in dependents
            if dependent in FULL_BUILD or self.is_stored(dependent)
        ]

    def rebuild_dependents(self, name: str) -> list[str]:
        """Rebuild only the models downstream of ``name`` and return their names."""
        self.build(stale_models := self.stale_after(name))
        return stale_models

    def inventory(self) -> DataFrame:
        """Compute each model's layer, row count and USD total in one job. Requires a full build."""
        layers = dict.fromkeys(BRONZE_VIEWS, "bronze")
        layers |= {name: MODELS[name].layer for name in FULL_BUILD}

        def to_inventory_rows(name: str) -> DataFrame:
            df = self.read(name)
            usd_column = next(
                (c for c in ("gmv_usd", "amount_usd") if c in df.columns), F.lit(None)
            )
            return df.select(F.lit(layers[name]), F.lit(name), F.lit(1), usd_column)

        placeholder_rows = constant_rows(
            self.spark,
            [(layer, name, 0, None) for name, layer in layers.items()],
            f"layer string, model_name string, rows int, usd {money.TOTAL_TYPE}",
        )
        return (
            reduce(DataFrame.union, map(to_inventory_rows, layers), placeholder_rows)
            .groupBy("layer", "model_name")
            .agg(
                F.sum("rows").alias("row_count"), money.total("usd").alias("usd_total")
            )
        )

    def _stored_strategy(self) -> str:
        uses_daily_rates = (
            STRATEGY_TAG_PREFIX + rates.DAILY_RATE
            in self.warehouse.tags(table_of("fct_payments"))
        )
        return rates.DAILY_RATE if uses_daily_rates else rates.FIXED_LATEST

    def _merged_into_input(self, name: str) -> list[str]:
        """Return the merge tags a model inherits from its nearest stored upstream payments table."""
        source = self.catalog[name].inputs[0]
        if source not in MODELS:
            return []
        if not self.is_stored(source):
            return self._merged_into_input(source)
        return [
            tag
            for tag in self.warehouse.tags(table_of(source))
            if tag.startswith(MERGED_TAG_PREFIX)
        ]
