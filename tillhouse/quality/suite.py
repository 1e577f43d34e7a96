"""Data quality checks that every warehouse build must pass, and the job that runs them."""

import logging
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import metrics, money
from tillhouse.functions.cleaning import STATUSES
from tillhouse.operators import assertions
from tillhouse.operators.dedup import repartition_by_key
from tillhouse.plans.models import Models
from tillhouse.quality import rules
from tillhouse.sources.constants import constant_rows
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

RESULTS = "quality.check_results"

# Checks accept either warehouse models or a mapping of the same model names to DataFrames.
Tables = Models | Mapping[str, DataFrame]

UNIQUE_COLUMNS = {
    "silver_payments": ("payment_id",),
    "dim_user": ("user_key", "user_id"),
    "dim_merchant": ("merchant_key", "merchant_id"),
    "dim_date": ("date_key", "date_day"),
    "dim_currency": ("currency_key", "currency_code"),
    "fct_payments": ("payment_key", "payment_id"),
    "daily_kpi": ("date_day",),
}

# Maps each foreign key in the fact table to the dimension it references.
FOREIGN_KEYS = {
    "user_key": "dim_user",
    "merchant_key": "dim_merchant",
    "date_key": "dim_date",
    "currency_key": "dim_currency",
}

# Columns that must be non-null in addition to the unique columns, which are always required.
_EXTRA_REQUIRED_COLUMNS = {
    "silver_payments": ("amount", "status", "created_at"),
    "dim_user": ("country_code",),
    "dim_currency": ("to_usd_rate",),
    "fct_payments": (
        "amount",
        "amount_usd",
        "status",
        "country_code",
        "created_at",
        *FOREIGN_KEYS,
    ),
    "daily_kpi": ("gmv_usd", "success_rate"),
    "daily_payment_summary": ("total_payments",),
}
REQUIRED_COLUMNS = {
    model: UNIQUE_COLUMNS.get(model, ()) + _EXTRA_REQUIRED_COLUMNS.get(model, ())
    for model in UNIQUE_COLUMNS | _EXTRA_REQUIRED_COLUMNS
}

STATUS_MODELS = ("silver_payments", "fct_payments")

# Maps each business rule to the model it validates and the function that finds violations.
RULES = {
    "check_amounts_non_negative": ("fct_payments", rules.negative_amounts),
    "check_foreign_keys_resolve": ("fct_payments", rules.unresolved_payments),
    "check_success_rate_range": (
        "daily_payment_summary",
        rules.impossible_success_rates,
    ),
    "check_gmv_weekly_drop": ("daily_kpi", rules.weekly_gmv_drops),
    "check_dirty_rate": ("data_quality_audit", rules.excessive_dirt),
}

CHECKED_MODELS = (*REQUIRED_COLUMNS, "data_quality_audit")

# Marts that count every payment exactly once, mapped to their payment count column.
ADDITIVE_MARTS = {
    "daily_payment_summary": "total_payments",
    "daily_kpi": "total_payments",
    "payment_funnel": "payments",
    "gmv_by_country": "payments",
    "vip_gmv_summary": "payments",
}


class Check(NamedTuple):
    """Identifies a check in the results table."""

    model_name: str
    check_type: str
    column_name: str | None


CHECKS = (
    *(
        Check(model, "unique", column)
        for model in UNIQUE_COLUMNS
        for column in UNIQUE_COLUMNS[model]
    ),
    *(
        Check(model, "not_null", column)
        for model in REQUIRED_COLUMNS
        for column in REQUIRED_COLUMNS[model]
    ),
    *(Check(model, "accepted_values", "status") for model in STATUS_MODELS),
    *(Check("fct_payments", "relationships", key) for key in FOREIGN_KEYS),
    *(Check(model, rule, None) for rule, (model, _) in RULES.items()),
)


class SuiteResult(NamedTuple):
    """Failure counts, one row per check, and whether all checks passed."""

    results: DataFrame
    passed: bool


def _union_findings(findings: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    labeled_dfs = (
        df.select(F.lit(model).alias("model_name"), "*") for model, df in findings
    )
    return reduce(DataFrame.union, labeled_dfs)


def duplicate_keys(
    models: Tables, unique_columns: Mapping[str, Sequence[str]] = UNIQUE_COLUMNS
) -> DataFrame:
    """Return duplicate values in columns that should be unique.

    Duplicates are counted in one scan per model. Large models are sampled first to size the tasks.
    """
    model_columns = [
        [model, column] for model in unique_columns for column in unique_columns[model]
    ]

    def unpivot_keys(model: str) -> DataFrame:
        pairs = [
            (F.lit(model_columns.index([model, c])), F.col(c).cast("string"))
            for c in unique_columns[model]
        ]
        stack = F.stack(F.lit(len(pairs)), *(expr for pair in pairs for expr in pair))
        return models[model].select(stack.alias("number", "column_value")).dropna()

    keys_df = reduce(DataFrame.union, map(unpivot_keys, unique_columns))
    grouped_keys = repartition_by_key(keys_df, keys_df.columns).groupBy(keys_df.columns)
    counts_df = grouped_keys.agg(F.count(F.lit(1)).alias("occurrences"))
    names = F.lit(model_columns)[F.col("number")]
    return counts_df.filter(F.col("occurrences") > 1).select(
        names[0].alias("model_name"),
        names[1].alias("column_name"),
        "column_value",
        "occurrences",
    )


def missing_values(
    models: Tables, model_names: Iterable[str], *keep_columns: str
) -> DataFrame:
    """Return one row per null value in the required columns of the given models."""
    return _union_findings(
        (
            model,
            assertions.null_cells(
                models[model], REQUIRED_COLUMNS[model], *keep_columns
            ),
        )
        for model in model_names
    )


def unexpected_statuses(
    models: Tables, model_names: Iterable[str] = STATUS_MODELS
) -> DataFrame:
    """Return statuses that do not exactly match one of the four accepted values."""
    return _union_findings(
        (model, assertions.unexpected_values(models[model], "status", STATUSES))
        for model in model_names
    )


def orphan_references(
    models: Tables, model: str, parents: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return a model's orphaned foreign keys; ``parents`` maps a column to its parent model and key."""
    child_df = models[model]
    return _union_findings(
        (model, assertions.orphan_values(child_df, column, models[parent], key))
        for column, (parent, key) in parents.items()
    )


def orphan_fact_keys(models: Tables) -> DataFrame:
    """Return the fact table's non-null foreign keys that have no matching dimension row."""
    parents = {key: models[dimension] for key, dimension in FOREIGN_KEYS.items()}
    return _union_findings(
        [("fct_payments", assertions.orphan_keys(models["fct_payments"], parents))]
    )


def rule_failures(models: Tables, rule: str) -> DataFrame:
    """Return the rows that violate a business rule."""
    model, find_violations = RULES[rule]
    if find_violations is rules.unresolved_payments:
        return find_violations(
            models[model], {key: models[name] for key, name in FOREIGN_KEYS.items()}
        )
    return find_violations(models[model])


def failing_rows(models: Tables, check: Check) -> DataFrame:
    """Return the rows or values that fail a check."""
    if check not in CHECKS:
        raise KeyError(f"there is no {check}")
    model, check_type, column = check
    if check_type in RULES:
        return rule_failures(models, check_type)
    if check_type == "unique":
        return assertions.duplicate_values(models[model], column)
    if check_type == "accepted_values":
        return assertions.unexpected_values(models[model], column, STATUSES)
    if check_type == "relationships":
        dimension_df = models[FOREIGN_KEYS[column]]
        return assertions.orphan_values(models[model], column, dimension_df, column)
    return models[model].filter(F.isnull(column))


def store_failures(models: Models, check: Check) -> DataFrame:
    """Write a check's failing rows to a table in the ``quality`` namespace and return them."""
    table = "quality." + "_".join(filter(None, ("failures", *check)))
    return models.warehouse.replace(table, failing_rows(models, check))


def mart_totals(models: Tables) -> DataFrame:
    """Reconcile each additive mart's payment count and GMV against the fact table."""

    def aggregate_totals(model: str, payment_count: Column) -> tuple[str, DataFrame]:
        df = models[model]
        gmv = F.sum("gmv_usd") if "gmv_usd" in df.columns else metrics.gmv()
        return model, df.agg(
            F.zeroifnull(payment_count).alias("payments"),
            money.zero_if_null(gmv).alias("gmv_usd"),
        )

    totals_df = _union_findings(
        [
            aggregate_totals("fct_payments", metrics.payments()),
            *(
                aggregate_totals(mart, F.sum(column))
                for mart, column in ADDITIVE_MARTS.items()
            ),
        ]
    )
    totals = F.struct("payments", "gmv_usd")
    fact_totals = F.max(F.when(F.col("model_name") == "fct_payments", totals))
    return totals_df.withColumn(
        "matches_fact", totals == fact_totals.over(Window.partitionBy())
    )


def count_failures(tables: Tables, orphan_keys_df: DataFrame) -> DataFrame:
    """Count ``failures`` per check, given the materialized output of :func:`orphan_fact_keys`.

    Each model is scanned twice: once for uniqueness checks and once for all row-level checks.
    """
    null, one = F.lit(None).cast("string"), F.lit(1)
    findings = [
        duplicate_keys(tables).select(
            "model_name", F.lit("unique"), "column_name", null, one
        ),
        orphan_keys_df.select(
            "model_name", F.lit("relationships"), "column_name", null, "occurrences"
        ),
        *(
            _row_level_failures(tables[model], model, orphan_keys_df)
            for model in REQUIRED_COLUMNS
        ),
        *(
            rule_failures(tables, rule).select(
                F.lit(model), F.lit(rule), null, null, one
            )
            for rule, (model, _) in RULES.items()
            if model != "fct_payments"
        ),
    ]
    schema = "model_name string, check_type string, column_name string, value string, rows bigint"
    all_checks_df = constant_rows(
        orphan_keys_df.sparkSession, [(*check, None, 0) for check in CHECKS], schema
    )
    # Each distinct invalid status counts as one failure, regardless of how many rows have it.
    failure_count = F.count_distinct("value") + F.sum(
        F.when(F.isnull("value"), F.col("rows"))
    )
    return (
        reduce(DataFrame.union, findings, all_checks_df)
        .groupBy(*Check._fields)
        .agg(failure_count.alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def _row_level_failures(
    df: DataFrame, model: str, orphan_keys_df: DataFrame
) -> DataFrame:
    fail_conditions = {
        Check(model, "not_null", column): F.isnull(column)
        for column in REQUIRED_COLUMNS[model]
    }
    if model in STATUS_MODELS:
        fail_conditions[Check(model, "accepted_values", "status")] = ~F.col(
            "status"
        ).isin(*STATUSES)
    if model == "fct_payments":
        df, flags = rules.flag_unresolved(df, FOREIGN_KEYS, orphan_keys_df)
        fail_conditions[Check(model, "check_foreign_keys_resolve", None)] = reduce(
            operator.or_, flags
        )
        fail_conditions[Check(model, "check_amounts_non_negative", None)] = (
            rules.is_negative()
        )

    def build_finding(check: Check) -> Column:
        value = (
            F.col("status") if check.check_type == "accepted_values" else F.lit(None)
        )
        return F.when(fail_conditions[check], F.array(*map(F.lit, check), value))

    failing_df = df.filter(reduce(operator.or_, fail_conditions.values()))
    findings_df = failing_df.select(
        F.explode(F.array(*map(build_finding, fail_conditions))).alias("found")
    ).dropna()
    return findings_df.select(*(F.col("found")[index] for index in range(4)), F.lit(1))


def run_checks(models: Models) -> SuiteResult:
    """Run every check against the stored models and write the failure counts.

    Failures are recorded as result rows, so a failing check never stops the others from running.
    """
    tables = {name: models.read(name) for name in CHECKED_MODELS}
    failure_counts_df = count_failures(tables, materialize(orphan_fact_keys(tables)))
    results_df = models.warehouse.overwrite(RESULTS, failure_counts_df)
    failed_count = results_df.filter(~F.col("passed")).count()
    level = logging.WARNING if failed_count else logging.INFO
    log.log(level, "%d of %d quality checks failed", failed_count, len(CHECKS))
    return SuiteResult(results_df, passed=not failed_count)
