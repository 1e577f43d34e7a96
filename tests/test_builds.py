"""Tests for full builds, resumed builds and partial rebuilds of a persisted warehouse."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_by_key,
    get_file_mtimes,
    get_query_plan,
    run_sql,
)
from tillhouse.layers import rates
from tillhouse.plans import catalog, maintenance
from tillhouse.plans.catalog import FULL_BUILD, MODELS, table_of
from tillhouse.plans.models import Models
from tillhouse.quality import audits, suite
from tillhouse.session import settings
from tillhouse.sql_specs import get_spec_sql


def get_model_file_mtimes(models: Models) -> dict[str, dict]:
    return {
        name: get_file_mtimes(models.warehouse.path(table_of(name)))
        for name in FULL_BUILD
    }


@pytest.mark.parametrize("name", FULL_BUILD)
def test_full_build_matches_sql_spec(built, odd_dir, name):
    assert_same_rows(
        built.read(name).drop("currency_code_raw"), run_sql(odd_dir, get_spec_sql(name))
    )


@pytest.mark.parametrize("strategy", rates.RATE_STRATEGIES)
def test_stages_are_in_dependency_order(strategy):
    models = catalog.catalog_for_strategy(strategy)
    completed = set()
    for stage in catalog.plan_stages(reversed(MODELS), models):
        assert all(
            catalog.upstream(name, models) & set(MODELS) <= completed for name in stage
        )
        completed.update(stage)
    assert completed == set(MODELS)


def test_fact_table_depends_on_rate_snapshots_only_with_daily_strategy():
    daily_catalog = catalog.catalog_for_strategy(rates.DAILY_RATE)
    assert "daily_kpi" in catalog.dependents("raw_currency_rates", daily_catalog)
    assert catalog.dependents("raw_currency_rates") == [
        "silver_currency_rates",
        "dim_currency_rate",
        "currency_rate_impact",
    ]


def test_failed_build_resumes_without_rebuilding_completed_models(
    spark, odd_dir, built, tmp_path
):
    class FailingModels(Models):
        def derive(self, name):
            df = super().derive(name)
            if name == "fct_payments":
                return df.where(F.assert_true(F.col("payment_key") < 300).isNull())
            return df

    with pytest.raises(SparkRuntimeException):
        FailingModels.over(spark, odd_dir, str(tmp_path)).build(run_id="night/1")
    models = Models.over(spark, odd_dir, str(tmp_path))
    mtimes = get_model_file_mtimes(models)
    completed = {name: mtimes[name] for name in filter(models.is_stored, FULL_BUILD)}
    assert set(FULL_BUILD) - set(completed) == {
        "fct_payments",
        *catalog.dependents("fct_payments"),
    }

    models.build(run_id="night/1")
    assert completed.items() <= get_model_file_mtimes(models).items()
    assert_same_rows(models["fct_payments"], built["fct_payments"])
    assert_same_rows(models.inventory(), built.inventory())


def test_new_run_id_rebuilds_tables(models):
    models.build(["dim_currency"], run_id="first")
    mtimes_before = get_model_file_mtimes(models)
    models.build(["dim_currency"], run_id="second")
    assert (
        get_model_file_mtimes(models)["dim_currency"] != mtimes_before["dim_currency"]
    )


def test_rate_refresh_rebuilds_only_dependent_models(models, built):
    mtimes_before = get_model_file_mtimes(models)
    rebuilt = maintenance.refresh_fixed_rates(models)
    changed = {
        name
        for name, mtimes in get_model_file_mtimes(models).items()
        if mtimes != mtimes_before[name]
    }
    assert changed == {"silver_currencies", *rebuilt}
    assert {"dim_currency", "fct_payments", "currency_rate_impact"} < changed
    assert not changed & {
        "silver_payments",
        "dim_user",
        "dim_date",
        "data_quality_audit",
    }
    assert_same_rows(
        *(build["fct_payments"].drop("amount_usd") for build in (models, built))
    )


def test_empty_warehouse_builds_and_passes_checks(spark, empty_dir):
    models = Models.over(spark, empty_dir).build()
    counts = collect_by_key(models.inventory(), "model_name", "row_count")
    assert len(counts) == 24
    assert {name for name, count in counts.items() if count} == {"data_quality_audit"}
    assert suite.run_checks(models).passed


@pytest.mark.parametrize("name", MODELS)
def test_models_avoid_python_udfs_and_cartesian_joins(built, name):
    plan = get_query_plan(built.derive(name))
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Python", "Pandas")
        if operator in plan
    ]


def test_duplicate_conflicts_audit_avoids_shuffled_semi_join(spark, built):
    with settings(spark, NO_BROADCAST_CONF):
        assert "LeftSemi" not in get_query_plan(
            audits.duplicate_conflicts(built["bronze_payments"])
        )


def test_marts_use_column_pruning_and_predicate_pushdown(built):
    funnel_plan, impact_plan = (
        get_query_plan(built.derive(name))
        for name in ("payment_funnel", "currency_rate_impact")
    )
    assert "ReadSchema: struct<amount_usd:decimal(18,2),status:string>" in funnel_plan
    assert "EqualTo(status,success)" in impact_plan
