"""Check scan and shuffle counts for large tables. The streaming input is synthetic."""

import datetime
import re

import pytest

from tests.helpers import (
    NO_BROADCAST_CONF,
    get_file_mtimes,
    get_query_plan,
    written_plans,
)
from tests.samples import payment, write_parquet_file
from tillhouse.analytics import queries as analytics
from tillhouse.layers import gold, rates
from tillhouse.layers import queries as layers
from tillhouse.operators.sizes import BROADCAST_SETTING, input_bytes
from tillhouse.plans import deliveries, incremental, maintenance, versions
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.quality import suite
from tillhouse.session import settings
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import raw_files

FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture
def session(spark):
    session = spark.newSession()
    for key, value in FULL_PATHS_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture
def huge_session(session):
    for key, value in NO_BROADCAST_CONF.items():
        session.conf.set(key, value)
    return session


def count_scans(query_plans: list[str], table: str) -> int:
    return len(re.findall(rf"FileScan .*/{table}\]", "\n".join(query_plans)))


def get_operators_before_history_join(query_plans: list[str]) -> list[list[str]]:
    """Return the operators between each payment versions scan and its join, including the join."""
    paths = []
    for plan in query_plans:
        lines = plan.splitlines()
        operators = [re.search(r"[A-Z]\w+", line)[0] for line in lines]
        for scan_index in (
            i for i, line in enumerate(lines) if "payment_versions]" in line
        ):
            if join_indices := [
                i for i in range(scan_index) if operators[i].endswith("Join")
            ]:
                paths.append(operators[join_indices[-1] : scan_index])
    return paths


@pytest.mark.parametrize(
    "query",
    [
        layers.silver_payments,
        layers.fct_payments,
        analytics.daily_country_gmv_from_raw,
        quality.audit_sample,
    ],
)
def test_raw_payments_are_scanned_once(session, odd_dir, query):
    with written_plans() as query_plans:
        materialize(query(session, odd_dir))
    assert count_scans(query_plans, "raw_payments.parquet") == 1


def test_quality_suite_scans_fact_table_three_times(spark, models):
    with settings(
        spark, FULL_PATHS_CONF | NO_BROADCAST_CONF
    ), written_plans() as query_plans:
        suite.run_checks(models)
    assert count_scans(query_plans, "fct_payments") == 3


@pytest.mark.parametrize(
    "query",
    [
        plans.fct_incremental_merge,
        plans.daily_summary_incremental,
        plans.delivery_change_report,
    ],
)
def test_deliveries_do_not_shuffle_or_deduplicate_history(huge_session, odd_dir, query):
    with written_plans() as query_plans:
        query(huge_session, odd_dir)
    (operators,) = get_operators_before_history_join(query_plans)
    assert set(operators) <= {"ShuffledHashJoin", "Project", "Filter"}
    assert count_scans(query_plans, "raw_payments.parquet") == 1


def test_streaming_insert_does_not_shuffle_history_or_rewrite_files(
    huge_session, tmp_path
):
    warehouse = Warehouse(huge_session, str(tmp_path / "warehouse"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_payments(*ids: str) -> dict:
        write_parquet_file(
            input_dir / f"{ids[0]}.parquet", "raw_payments", list(map(payment, ids))
        )
        raw_files.start_silver_payments(warehouse, str(input_dir)).awaitTermination()
        return get_file_mtimes(warehouse.path(raw_files.PAYMENTS_TABLE))

    mtimes_before = ingest_payments("P1", "P3")
    with written_plans() as query_plans:
        assert mtimes_before.items() < ingest_payments("P2", "P3").items()
    (operators,) = get_operators_before_history_join(query_plans)
    assert set(operators) <= {"ShuffledHashJoin", "Project", "Filter"}
    assert raw_files.read_payments(warehouse).count() == 3


def test_micro_batch_resolves_duplicate_ids_with_one_shuffle(huge_session, tmp_path):
    warehouse = Warehouse(huge_session, str(tmp_path / "warehouse"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    rows = [payment("P1"), payment("P1", amount="1"), payment(None)]
    write_parquet_file(input_dir / "first.parquet", "raw_payments", rows)
    with written_plans() as query_plans:
        raw_files.start_silver_payments(warehouse, str(input_dir)).awaitTermination()
    (dedup_plan,) = (plan for plan in query_plans if "beaten_at" in plan)
    assert dedup_plan.count("Exchange ") == 1
    stored_rows = (
        raw_files.read_payments(warehouse).select("payment_id", "amount").collect()
    )
    assert sorted(stored_rows, key=lambda row: row.amount) == [("P1", 1), (None, 10)]


def test_switching_rate_strategy_writes_fact_table_once(spark, models):
    with settings(spark, FULL_PATHS_CONF), written_plans() as query_plans:
        maintenance.switch_rate_strategy(models, rates.DAILY_RATE)
    assert len([plan for plan in query_plans if "order_id:string" in plan]) == 1


def test_late_rates_read_full_rows_only_from_affected_months(spark, models):
    daily_models = maintenance.switch_rate_strategy(models, rates.DAILY_RATE)
    deliveries.land_rate_deliveries(
        daily_models.warehouse, daily_models["raw_rate_batches"]
    )
    with settings(spark, FULL_PATHS_CONF), written_plans() as query_plans:
        incremental.merge_into_fact(daily_models)
    assert count_scans(query_plans, "fct_payments") == 0
    assert (
        not daily_models.warehouse.read(incremental.FACT)
        .dropna(subset="repriced_on")
        .isEmpty()
    )


def test_delivery_withdrawal_reads_full_rows_only_from_affected_months(spark, models):
    first_delivery_df = models["raw_payment_batches"].filter(
        "delivered_on = '2024-05-01'"
    )
    deliveries.land_deliveries(models.warehouse, first_delivery_df)
    incremental.merge_into_fact(models)
    with settings(spark, FULL_PATHS_CONF), written_plans() as query_plans:
        report_df = maintenance.withdraw_delivery(models, datetime.date(2024, 5, 1))
    assert count_scans(query_plans, "fct_payments") == 0
    assert (
        report_df.count() == first_delivery_df.select("payment_id").distinct().count()
    )


def test_large_export_uses_more_buckets_and_is_sorted_once(
    huge_session, odd_dir, monkeypatch
):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 30)
    with written_plans() as query_plans:
        plans.delivery_change_report(huge_session, odd_dir)
    (export_plan,) = (plan for plan in query_plans if "raw_payments.parquet]" in plan)
    (num_buckets,) = re.findall(
        r"Exchange hashpartitioning\(payment_id#\d+, (\d+)\)", export_plan
    )
    row_count = huge_session.read.parquet(f"{odd_dir}/raw_payments.parquet").count()
    assert row_count / int(num_buckets) <= 30
    assert export_plan.count("Sort [") == 1
    (operators,) = get_operators_before_history_join(query_plans)
    assert set(operators) <= {"ShuffledHashJoin", "Project", "Filter"}


def test_duplicate_key_check_skips_map_side_aggregation(spark, built):
    with settings(spark, NO_BROADCAST_CONF), written_plans() as query_plans:
        materialize(suite.duplicate_keys(built))
    after_shuffle, before_shuffle = query_plans[0].split("Exchange ")
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle


def test_wide_dimension_keys_are_still_broadcast(spark, built):
    # Widen the dimension with long synthetic names.
    name_expr = "array_join(transform(sequence(1, 50), n -> md5(string(id * 50 + n))), '') AS name"
    columns = "concat('M', id) AS merchant_id", "id AS merchant_key", name_expr
    merchants_df = materialize(spark.range(0, 200, 1, 1).selectExpr(*columns))
    payments_df, users_df, currencies_df = built.get(
        "silver_payments", "dim_user", "dim_currency"
    )
    keyed_df = payments_df.selectExpr("*", "1 AS payment_key")
    with settings(
        spark,
        NO_BROADCAST_CONF | {BROADCAST_SETTING: str(input_bytes(merchants_df) // 2)},
    ):
        assert "SortMergeJoin" not in get_query_plan(
            gold.build_fact_rows(keyed_df, users_df, merchants_df, currencies_df)
        )
        assert "_salt" not in get_query_plan(
            gold.build_fact_rows(keyed_df, users_df, merchants_df, currencies_df)
        )
