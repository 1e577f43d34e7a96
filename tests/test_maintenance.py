"""Tests for deliveries, user changes and restatements on a persisted warehouse of synthetic data."""

import datetime
import threading

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_file_mtimes,
    create_df,
    collect_rows,
    run_sql,
)
from tests.samples import payment, write_tables
from tillhouse.functions import money
from tillhouse.layers import bronze, gold, rates
from tillhouse.plans import changes, deliveries, incremental, maintenance, payment_files
from tillhouse.plans.catalog import MARTS, STAR
from tillhouse.plans.incremental import FACT, SUMMARY
from tillhouse.plans.models import Models
from tillhouse.quality import suite
from tillhouse.sql_specs import resolve_cte_dependencies, get_spec_sql


def land_delivery(models: Models, day: int, *rows: dict) -> None:
    dated_rows = [row | {"delivered_on": datetime.date(2024, 6, day)} for row in rows]
    delivery_df = create_df(models.spark, dated_rows, "raw_payment_batches")
    deliveries.land_deliveries(models.warehouse, delivery_df)


def get_changed_months(models: Models, table: str, mtimes_before: dict) -> set[str]:
    changed_files = (
        mtimes_before.items() ^ get_file_mtimes(models.warehouse.root).items()
    )
    prefix = f"{models.warehouse.path(table)}/{gold.MONTH_COLUMN}="
    return {
        path.removeprefix(prefix).split("/")[0]
        for path, _ in changed_files
        if prefix in path
    }


def test_merge_resumes_after_crash_without_data_loss_or_duplicates(
    models, odd_dir, monkeypatch
):
    apply_changes, calls = changes.apply_changes, []

    def fail_after_second_fact_merge(warehouse, table, *args):
        result = apply_changes(warehouse, table, *args)
        calls.append(table)
        if calls.count(FACT) == 2:
            raise ConnectionError
        return result

    monkeypatch.setattr(changes, "apply_changes", fail_after_second_fact_merge)
    deliveries.land_deliveries(models.warehouse, models["raw_payment_batches"])
    with pytest.raises(ConnectionError):
        incremental.run_incremental_update(models)
    assert incremental.run_incremental_update(models) == ["2024-05-02", "2024-05-04"]

    assert_same_rows(
        models.warehouse.read(FACT),
        run_sql(odd_dir, get_spec_sql("fct_incremental_merge")),
    )
    for name in ("silver_payments", "dim_date", *MARTS):
        expected_sql = resolve_cte_dependencies(
            f"SELECT * FROM {name}_after_deliveries"
        )
        assert_same_rows(models[name], run_sql(odd_dir, expected_sql))

    mtimes_before = get_file_mtimes(models.warehouse.root)
    deliveries.land_deliveries(models.warehouse, models["raw_payment_batches"])
    assert incremental.run_incremental_update(models) == []
    assert get_file_mtimes(models.warehouse.root) == mtimes_before


def test_replaced_payment_keeps_surrogate_key_and_moves_month_partition(models):
    expected_key = models["fct_payments"].count() + 1
    land_delivery(models, 1, payment("N1", created_at="2024-06-01 10:00:00"))
    incremental.merge_into_fact(models)
    incremental.refresh_summary(models)

    mtimes_before = get_file_mtimes(models.warehouse.root)
    land_delivery(models, 2, payment("N1", created_at="2024-05-31 10:00:00"))
    land_delivery(models, 3, payment("N1", created_at="2024-06-02 10:00:00"))
    incremental.refresh_summary(models)
    incremental.merge_into_fact(models)

    stored_df = models.warehouse.read(FACT).filter("payment_id = 'N1'")
    assert collect_by_key(stored_df, "payment_key", gold.MONTH_COLUMN) == {
        expected_key: "2024-05"
    }
    summary_df = models["daily_payment_summary"].filter("date_day >= '2024-05-01'")
    assert collect_by_key(summary_df, "date_day", "total_payments") == {
        datetime.date(2024, 5, 31): 1
    }
    for table in (FACT, SUMMARY):
        assert get_changed_months(models, table, mtimes_before) == {
            "2024-05",
            "2024-06",
        }


def test_rebuild_preserves_merged_deliveries_and_rate_strategy(spark, models, odd_dir):
    root = models.warehouse.root
    Models.over(spark, odd_dir, root, rates.DAILY_RATE).build(["fct_payments"])
    reopened = Models.over(spark, odd_dir, root)
    deliveries_df = reopened["raw_payment_batches"]
    deliveries.land_deliveries(
        reopened.warehouse, deliveries_df.filter("delivered_on = '2024-05-01'")
    )
    incremental.merge_into_fact(reopened)
    keys_before = collect_by_key(reopened["fct_payments"], "payment_id", "payment_key")
    deliveries.land_deliveries(reopened.warehouse, deliveries_df)
    maintenance.rebuild_downstream(reopened, "dim_currency")
    assert (
        keys_before.items()
        < collect_by_key(reopened["fct_payments"], "payment_id", "payment_key").items()
    )
    expected_sql = resolve_cte_dependencies(
        "SELECT * EXCLUDE payment_key FROM fct_payments_daily_fx_after_deliveries"
    )
    assert_same_rows(
        reopened["fct_payments"].drop("payment_key"), run_sql(odd_dir, expected_sql)
    )
    assert all(row["matches_fact"] for row in collect_rows(suite.mart_totals(reopened)))

    maintenance.restate_month(reopened, "2024-03")
    expected_usd = money.to_usd(F.col("amount"), F.col("to_usd_rate"))
    assert (
        reopened["fct_payments"]
        .filter(~expected_usd.eqNullSafe(F.col("amount_usd")))
        .isEmpty()
    )


def test_change_log_resets_when_silver_is_rebuilt(models):
    initial_count = models["silver_payments"].count()
    land_delivery(models, 1, payment("N1"))
    assert changes.log_changes(models) == ["2024-06-01"]
    assert models["silver_payments"].count() == initial_count + 1
    models.build(["silver_payments"])
    assert (
        models["silver_payments"].count(),
        changes.logged_steps(models.warehouse),
    ) == (initial_count, [])
    assert changes.log_changes(models) == ["2024-06-01"]
    assert models["silver_payments"].count() == initial_count + 1


def test_insert_only_delivery_does_not_rewrite_existing_payment_files(models):
    table_paths = [models.warehouse.path(table) for table in (changes.SILVER, FACT)]
    mtimes_before = [get_file_mtimes(path) for path in table_paths]
    land_delivery(
        models, 1, payment("N1"), payment("P0", created_at="2030-01-01 00:00:00")
    )
    incremental.merge_into_fact(models)
    assert all(
        mtimes.items() < get_file_mtimes(path).items()
        for mtimes, path in zip(mtimes_before, table_paths)
    )


def test_withdrawal_restores_superseded_rows_and_never_reuses_surrogate_keys(models):
    def make_june_payment(day: int, payment_id: str, **overrides) -> dict:
        return payment(payment_id, created_at=f"2024-06-{day:02} 10:00:00", **overrides)

    max_key = models["fct_payments"].count()
    land_delivery(
        models,
        1,
        make_june_payment(20, "A", amount="1"),
        make_june_payment(20, "B"),
        make_june_payment(20, "C"),
    )
    land_delivery(
        models,
        2,
        make_june_payment(10, "A", amount="2"),
        make_june_payment(20, "B"),
        make_june_payment(10, "C", amount="2"),
        make_june_payment(5, "Z"),
    )
    land_delivery(models, 3, make_june_payment(15, "C", amount="3"))
    incremental.merge_into_fact(models)
    incremental.refresh_summary(models)

    mtimes_before = get_file_mtimes(models.warehouse.root)
    delivery_date = datetime.date(2024, 6, 2)
    report_df = maintenance.withdraw_delivery(models, delivery_date)
    report_columns = ("payment_key", "outcome", "amount_usd_before", "amount_usd_after")
    assert collect_by_key(report_df, "payment_id", *report_columns) == {
        "A": (max_key + 1, "changed", 2, 1),
        "B": (max_key + 2, "unchanged", 10, 10),
        "C": (max_key + 3, "changed", 2, 3),
        "Z": (max_key + 4, "removed", 10, None),
    }
    assert get_changed_months(models, FACT, mtimes_before) == {"2024-06"}
    june_summary_df = models["daily_payment_summary"].filter("date_day >= '2024-06-01'")
    assert {
        day.day: gmv
        for day, gmv in collect_by_key(june_summary_df, "date_day", "gmv_usd").items()
    } == {15: 3, 20: 11}

    mtimes_before = get_file_mtimes(models.warehouse.root)
    maintenance.withdraw_delivery(models, delivery_date)
    land_delivery(models, 2, make_june_payment(5, "Z"))
    assert incremental.merge_into_fact(models) == []
    assert get_file_mtimes(models.warehouse.root) == mtimes_before

    land_delivery(
        models, 4, make_june_payment(12, "A", amount="4"), make_june_payment(1, "Y")
    )
    incremental.merge_into_fact(models)
    payments_df = models["fct_payments"].filter("payment_id IN ('A', 'Y', 'Z')")
    actual = collect_by_key(payments_df, "payment_id", "payment_key", "amount")
    assert actual == {"A": (max_key + 1, 4), "Y": (max_key + 5, 10)}


def test_rate_strategy_round_trip_restores_fact_and_skips_unaffected_tables(
    models, built
):
    mtimes_before = get_file_mtimes(models.warehouse.root)
    daily_rate_models = maintenance.switch_rate_strategy(models, rates.DAILY_RATE)
    assert Models(models.warehouse).rate_strategy == rates.DAILY_RATE
    changed_paths = {
        path
        for path, _ in mtimes_before.items()
        - get_file_mtimes(models.warehouse.root).items()
    }
    unaffected_dirs = (
        "/silver/",
        "/dim_",
        "/currency_rate_impact/",
        "/data_quality_audit/",
    )
    assert changed_paths and not [
        path for path in changed_paths if any(part in path for part in unaffected_dirs)
    ]

    fixed_rate_models = maintenance.switch_rate_strategy(
        daily_rate_models, rates.FIXED_LATEST
    )
    assert Models(models.warehouse).rate_strategy == rates.FIXED_LATEST
    for name in ("fct_payments", "daily_kpi"):
        assert_same_rows(fixed_rate_models[name], built[name])


def test_load_files_accounts_for_every_line_exactly_once(spark, tmp_path):
    def make_csv_line(payment_id: str, **overrides) -> str:
        return ",".join(
            value or "" for value in payment(payment_id, **overrides).values()
        )

    data_dir = write_tables(
        tmp_path,
        raw_payments=[payment("same"), payment("beaten")],
        raw_users=[{"user_id": "U1"}],
        raw_merchants=[{"merchant_id": "M1"}],
        raw_currencies=[{"currency_code": "USD", "to_usd_rate": "1"}],
    )
    earlier_line = make_csv_line("beaten", created_at="2024-02-01 00:00:00", amount="7")
    lines = [
        make_csv_line("same"),
        earlier_line,
        make_csv_line("new", user_id="U9"),
        make_csv_line("new", user_id="U9"),
    ]
    csv_text = "\n".join(
        [",".join(payment("")), *lines, make_csv_line(""), "too,short"]
    )
    file_rows = [
        {"file_id": i, "csv_text": text}
        for i, text in enumerate([csv_text, csv_text, ""])
    ]
    models = Models.over(spark, data_dir).build([*STAR, "dim_date"])
    for _ in range(2):
        report_df = payment_files.load_files(
            models, create_df(spark, file_rows, "payment_files")
        )
        expected = [
            (0, 6, 2, 2, 2, 1, 17),
            (1, 6, 2, 0, 4, 0, 0),
            (2, 0, 0, 0, 0, 0, 0),
        ]
        assert sorted(report_df.collect()) == expected
        for name in ("silver_payments", "fct_payments"):
            assert collect_by_key(models[name], "payment_id", "amount") == {
                "same": 10,
                "beaten": 7,
                "new": 10,
            }
    assert models["dim_date"].count() == 34
    rejected_df = bronze.rejected_lines(models.warehouse).filter("file_id = 0")
    assert collect_by_key(rejected_df, "line_no", "rejected_text") == {
        6: make_csv_line(""),
        7: "too,short",
    }


def test_resubmitted_delivery_is_either_loaded_or_quarantined(spark, warehouse):
    def submit_delivery(num_rows: int, num_invalid: int) -> tuple:
        day = datetime.date(2024, 5, 1)
        amounts = [None] * num_invalid + ["1"] * (num_rows - num_invalid)
        rows = [
            payment(f"P{i}", amount=amount, delivered_on=day)
            for i, amount in enumerate(amounts)
        ]
        delivery_df = create_df(spark, rows, "raw_payment_batches")
        report_df = deliveries.land_or_quarantine_deliveries(warehouse, delivery_df)
        return report_df.select(
            "row_count", "accepted", "rows_loaded", "rows_held"
        ).first()

    assert submit_delivery(20, num_invalid=9) == (20, False, 0, 20)
    assert submit_delivery(21, num_invalid=5) == (21, False, 0, 21)
    assert submit_delivery(22, num_invalid=0) == (22, True, 22, 0)
    assert submit_delivery(23, num_invalid=9) == (22, True, 22, 0)


def test_quality_gate_accepts_up_to_five_percent_invalid_rows_and_is_idempotent(
    spark, warehouse
):
    days = [datetime.date(2024, 5, day) for day in (1, 2, 3)]
    rows = [
        payment(f"P{i}", amount=None if i < num_invalid else "1", delivered_on=day)
        for day, num_invalid in zip(days, (1, 2, 0))
        for i in range(20)
    ]
    deliveries_df = create_df(spark, rows, "raw_payment_batches")
    for _ in range(2):
        report_df = deliveries.land_or_quarantine_deliveries(warehouse, deliveries_df)
        actual = collect_by_key(
            report_df, "delivered_on", "accepted", "rows_loaded", "rows_held"
        )
        assert actual == dict(zip(days, [(True, 20, 0), (False, 0, 20), (True, 20, 0)]))


def test_restate_month_rewrites_only_target_partition_and_is_idempotent(models, built):
    mtimes_before = get_file_mtimes(models.warehouse.root)
    maintenance.restate_month(models, "2024-03")
    assert get_changed_months(models, FACT, mtimes_before) == {"2024-03"}
    assert_same_rows(
        *(tables["fct_payments"].drop("amount_usd") for tables in (models, built))
    )
    first_result = models["fct_payments"].toArrow()
    maintenance.restate_month(models, "2024-03")
    assert_same_rows(models["fct_payments"], first_result)


def test_upsert_users_does_not_overwrite_newer_change_with_older(models, odd_dir):
    changes_df = models["raw_user_changes"]
    is_newer = F.col("changed_at") >= F.lit("2024-03-15").cast("timestamp_ntz")
    keys_before = collect_by_key(
        maintenance.upsert_users(models, changes_df.filter(is_newer)),
        "user_id",
        "user_key",
    )
    users_df = maintenance.upsert_users(models, changes_df.filter(~is_newer))
    assert (
        keys_before.items() <= collect_by_key(users_df, "user_id", "user_key").items()
    )
    expected = run_sql(
        odd_dir,
        resolve_cte_dependencies("SELECT * EXCLUDE user_key FROM dim_user_upsert"),
    )
    assert_same_rows(users_df.drop("user_key", "last_change_id"), expected)


def test_late_arriving_user_backfill_updates_only_user_key_and_is_idempotent(
    models, built, odd_dir
):
    maintenance.apply_user_changes(models, models["raw_user_changes"])
    fact_dfs = [tables["fct_payments"] for tables in (models, built)]
    assert_same_rows(*(df.drop("user_key") for df in fact_dfs))
    orphans_after, orphans_before = (
        df.filter("user_key IS NULL").count() for df in fact_dfs
    )
    assert orphans_after < orphans_before

    mtimes_before = get_file_mtimes(models.warehouse.root)
    maintenance.apply_user_changes(models, models["raw_user_changes"])
    assert get_changed_months(models, FACT, mtimes_before) == set()
    users_df = models["dim_user"].drop("last_change_id")
    assert_same_rows(users_df, run_sql(odd_dir, get_spec_sql("dim_user_upsert")))


def test_silver_merges_concurrently_with_fact_and_recovers_after_failure(models):
    apply_changes = changes.apply_changes
    start_barrier = threading.Barrier(2, timeout=60)

    def fail_silver_merge(warehouse, table, *args):
        start_barrier.wait()
        if table == changes.SILVER:
            raise ConnectionError
        return apply_changes(warehouse, table, *args)

    land_delivery(models, 1, payment("N1"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(changes, "apply_changes", fail_silver_merge)
        incremental.merge_into_fact(models)
    assert incremental.merge_into_fact(models) == []
    for name in ("silver_payments", "fct_payments"):
        assert models[name].filter("payment_id = 'N1'").count() == 1
