"""Catalog of warehouse models: the layer, build function and inputs of each."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.layers import gold, marts, rates, silver
from tillhouse.sources.schemas import EXPORT_TABLES, SCHEMAS


class Model(NamedTuple):
    """A table that ``build`` derives from ``inputs``, partitioned by the month of ``dated_by``."""

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    dated_by: str | None = None


Catalog = Mapping[str, Model]


def _index_by_name(*models: Model) -> dict[str, Model]:
    return {
        model.build.__name__.removesuffix("_from_summary"): model for model in models
    }


# Bronze models are pass-through views over the raw tables.
BRONZE_VIEWS = {table.replace("raw_", "bronze_"): table for table in EXPORT_TABLES}

# The dimensions whose surrogate keys the fact table looks up.
DIMENSIONS = ("dim_user", "dim_merchant", "dim_currency")
_FACT = ("fct_payments",)
_SUMMARY = ("daily_payment_summary",)

# Listed in topological order: every model comes after its inputs.
MODELS = _index_by_name(
    Model(
        "silver", silver.silver_payments, ("bronze_payments",), dated_by="created_at"
    ),
    Model("silver", silver.silver_users, ("bronze_users",)),
    Model("silver", silver.silver_merchants, ("bronze_merchants",)),
    Model("silver", silver.silver_currencies, ("bronze_currencies",)),
    Model("silver", silver.silver_currency_rates, ("bronze_currency_rates",)),
    Model("gold", gold.dim_user, ("silver_users",)),
    Model("gold", gold.dim_merchant, ("silver_merchants",)),
    Model("gold", gold.dim_currency, ("silver_currencies",)),
    Model("gold", gold.dim_date, ("silver_payments",)),
    Model("gold", gold.dim_currency_rate, ("silver_currency_rates",)),
    Model("gold", gold.dim_user_history, ("silver_users", "raw_user_changes")),
    Model("gold", rates.priced_payments, ("silver_payments", "dim_currency")),
    Model(
        "gold",
        gold.fct_payments,
        ("silver_payments", *DIMENSIONS),
        dated_by="created_at",
    ),
    Model("marts", marts.daily_payment_summary, _FACT, dated_by="date_day"),
    Model("marts", marts.daily_kpi_from_summary, _SUMMARY),
    Model("marts", marts.payment_funnel, _FACT),
    Model("marts", marts.channel_failure_rate, _FACT),
    Model("marts", marts.refund_rate_by_merchant_category, (*_FACT, "dim_merchant")),
    Model("marts", marts.gmv_by_country_from_summary, _SUMMARY),
    Model("marts", marts.vip_gmv_summary, (*_FACT, "dim_user")),
    Model(
        "marts",
        marts.currency_rate_impact,
        ("silver_payments", "dim_currency", "dim_currency_rate"),
    ),
    Model("marts", marts.data_quality_audit, ("bronze_payments", "silver_payments")),
)

# A full build computes these on demand instead of materializing them.
ON_DEMAND = ("dim_currency_rate", "dim_user_history", "priced_payments")
FULL_BUILD = tuple(name for name in MODELS if name not in ON_DEMAND)
MARTS = tuple(name for name in MODELS if MODELS[name].layer == "marts")
STAR = ("silver_payments", *DIMENSIONS, "fct_payments")


def catalog_for_strategy(rate_strategy: str) -> Catalog:
    """Return a catalog whose fact table and priced payments convert to USD using this strategy."""
    if rate_strategy not in rates.RATE_STRATEGIES:
        raise ValueError(f"rate_strategy must be one of {rates.RATE_STRATEGIES}")
    if rate_strategy == rates.FIXED_LATEST:
        return MODELS
    overrides = {
        "priced_payments": rates.daily_priced_payments,
        "fct_payments": partial(gold.fct_payments, rate_strategy=rate_strategy),
    }
    return MODELS | {
        name: MODELS[name]._replace(
            build=build, inputs=(*MODELS[name].inputs, "dim_currency_rate")
        )
        for name, build in overrides.items()
    }


def table_of(name: str) -> str:
    """Return the layer-qualified table name of a model."""
    return f"{MODELS[name].layer}.{name}"


def upstream(name: str, catalog: Catalog = MODELS) -> set[str]:
    """Return the direct and transitive dependencies of a model."""
    if name in BRONZE_VIEWS:
        return {BRONZE_VIEWS[name]}
    inputs = catalog[name].inputs if name in catalog else ()
    return set(inputs).union(*(upstream(source, catalog) for source in inputs))


def dependents(name: str, catalog: Catalog = MODELS) -> list[str]:
    """Return all models downstream of a model or raw table, in build order."""
    if name not in {*catalog, *BRONZE_VIEWS, *SCHEMAS}:
        raise KeyError(f"unknown model {name!r}")
    return [candidate for candidate in catalog if name in upstream(candidate, catalog)]


def plan_stages(names: Iterable[str], catalog: Catalog = MODELS) -> list[list[str]]:
    """Group models into build stages, placing each in the first stage after its dependencies."""
    depths: dict[str, int] = {}
    for name in sorted(set(names), key=list(catalog).index):
        depths[name] = 1 + max(
            depths.get(dependency, 0) for dependency in upstream(name, catalog)
        )
    return [
        [name for name in depths if depths[name] == n]
        for n in sorted(set(depths.values()))
    ]
