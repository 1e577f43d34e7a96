"""End-to-end CLI tests on a small, valid synthetic export."""

import csv
import datetime
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import get_file_mtimes
from tests.samples import make_message, payment, write_parquet_file
from tillhouse import jobs
from tillhouse.analytics import reports
from tillhouse.cli import main
from tillhouse.sources.csv_export import source_path
from tillhouse.sources.schemas import SCHEMAS

EXPORT = {
    "raw_payments": [
        payment(f"P{day}", created_at=f"{day} 08:00:00", paid_at=f"{day} 09:00:00")
        for day in (
            datetime.date(2024, 3, day_of_month) for day_of_month in range(1, 10)
        )
    ],
    "raw_users": [{"user_id": "U1", "country_code": "XA"}],
    "raw_merchants": [{"merchant_id": "M1", "merchant_name": 'The "Corner",\nShop'}],
    "raw_currencies": [{"currency_code": "USD", "to_usd_rate": "1"}],
    "raw_currency_rates": [
        {"currency_code": "USD", "rate_date": "2024-01-01", "to_usd_rate": "2"}
    ],
}
TOTAL_GMV_SQL = "SELECT concat('gmv=', sum(gmv_usd)) FROM gmv_by_country"


def write_export(export_dir: Path, tables: dict[str, list[dict]]) -> str:
    for table, rows in tables.items():
        with open(
            source_path(str(export_dir), table), "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, SCHEMAS[table].names)
            writer.writeheader()
            writer.writerows(rows)
    return str(export_dir)


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("first")
    source = tmp_path_factory.mktemp("export")
    assert (
        main(
            ["run", "--source", write_export(source, EXPORT), "--warehouse", str(root)]
        )
        == 0
    )
    return root


@pytest.fixture
def command(first_run, tmp_path, capsys):
    """Provide a runner that executes a command on a copy of the initial warehouse and returns stdout."""
    root = shutil.copytree(first_run, tmp_path / "warehouse")

    def run_command(name, *args, exit_code=0):
        assert main([name, "--warehouse", str(root), *map(str, args)]) == exit_code
        return capsys.readouterr().out

    return run_command


def test_report_sql_and_docs_commands_run_on_built_warehouse(command):
    assert "|gold.fct_payments  |9 " in command("report")
    assert "|success|9 " in command("show", "payment_funnel")
    assert "Corner" in command("sql", "SELECT merchant_name FROM bronze_merchants")
    assert "| payment_key | bigint | unique, not_null |" in command("docs")


def test_failed_checks_fail_run_but_keep_tables(command, tmp_path):
    source = write_export(
        tmp_path, {"raw_payments": [payment("P-negative", amount="-3")]}
    )
    assert "check_amounts_non_negative" in command(
        "run", "--source", source, exit_code=1
    )
    assert "P-negative" in command(
        "failures", "fct_payments", "check_amounts_non_negative"
    )


def test_run_supports_skip_checks_and_rate_strategy_options(command, tmp_path):
    negative_payment = payment("P-negative", amount="-3", paid_at="2024-03-06 00:00:00")
    source = write_export(tmp_path, {"raw_payments": [negative_payment]})
    command("run", "--source", source, "--skip-checks", "--rate-strategy", "daily_rate")
    assert "gmv=-6.00" in command("sql", TOTAL_GMV_SQL)


def test_errors_name_missing_sources_and_tables(spark, tmp_path, capsys):
    assert main(["run", "--source", str(tmp_path), "--warehouse", str(tmp_path)]) == 2
    assert "no source for bronze.raw_payments" in capsys.readouterr().err
    assert main(["check", "--warehouse", str(tmp_path)]) == 2
    assert "silver.silver_payments is not in" in capsys.readouterr().err


def test_deliveries_user_changes_and_restatement_propagate_to_marts(command, tmp_path):
    late_payment = payment("P10", user_id="U2", delivered_on=datetime.date(2024, 3, 11))
    changed_at = datetime.datetime(2024, 3, 1)
    user_change = {
        "change_id": 1,
        "user_id": "U2",
        "vip_level": "3",
        "changed_at": changed_at,
    }
    write_parquet_file(tmp_path / "delivery", "raw_payment_batches", [late_payment])
    write_parquet_file(tmp_path / "edits", "raw_user_changes", [user_change])

    assert "Merged: 2024-03-11" in command("merge", tmp_path / "delivery")
    assert "gmv=100.00" in command("sql", TOTAL_GMV_SQL)
    command("update-users", tmp_path / "edits")
    assert "|3        |1 " in command("show", "vip_gmv_summary")
    command("restate", "2024-03")
    assert "gmv=200.00" in command("sql", TOTAL_GMV_SQL)


def test_output_option_writes_full_results(command, tmp_path):
    command("sql", "SELECT explode(sequence(1, 250))", "--output", tmp_path / "numbers")
    assert len(pq.read_table(tmp_path / "numbers")) == 250
    command("report", "--output", tmp_path / "reports", "--format", "csv")
    assert {path.parent.name for path in tmp_path.glob("reports/*/*.csv")} == set(
        reports.REPORTS
    )


def test_daily_load_merged_files_and_rate_strategy_persist_across_commands(
    command, tmp_path
):
    day = datetime.date(2024, 3, 11)
    paid_at = "2024-03-06 00:00:00"
    late_payment = payment("P10", user_id="U2", paid_at=paid_at)
    user_change = {
        "change_id": 1,
        "user_id": "U2",
        "changed_at": datetime.datetime(2024, 3, 10, 23),
    }
    change_after_cutoff = user_change | {
        "change_id": 2,
        "vip_level": "3",
        "changed_at": datetime.datetime(2024, 3, 11),
    }
    csv_payment = payment("P11", user_id="U2", paid_at=paid_at)
    csv_text = f"{','.join(csv_payment)}\n{','.join(csv_payment.values())}"
    write_parquet_file(
        tmp_path / "delivery",
        "raw_payment_batches",
        [late_payment | {"delivered_on": day}],
    )
    write_parquet_file(
        tmp_path / "edits", "raw_user_changes", [user_change, change_after_cutoff]
    )
    write_parquet_file(
        tmp_path / "files", "payment_files", [{"file_id": 1, "csv_text": csv_text}]
    )
    write_parquet_file(
        tmp_path / "feed",
        "payment_messages",
        [make_message(1, "2024-03-05 12:00:01", late_payment)],
    )

    command("daily", tmp_path / "delivery", tmp_path / "edits")
    mtimes_before = get_file_mtimes(tmp_path / "warehouse" / "marts")
    command("daily", tmp_path / "delivery", tmp_path / "edits", "--day", day)
    assert get_file_mtimes(tmp_path / "warehouse" / "marts") == mtimes_before

    command("stream", tmp_path / "feed", "--only", "minute_kpi")
    assert "P10" not in command("reconcile", "--feed-start", "2024-04-01")
    command("merge-files", tmp_path / "files")
    assert "gmv=110.00" in command("sql", TOTAL_GMV_SQL)
    command("switch-rates", "daily_rate")
    command("analyze", "user_payment_profile")
    profile_sql = (
        "SELECT concat_ws('/', user_id, vip_level, gmv_usd) FROM user_payment_profile"
    )
    assert "U2/0/40.00" in command("sql", profile_sql)
    assert "removed" in command("withdraw", "--day", day)
    assert "gmv=200.00" in command("sql", TOTAL_GMV_SQL)


def test_feed_is_ingested_and_reconciled(command, tmp_path):
    messages = [make_message(1, "2024-03-05 12:00:01", payment("P-feed-only"))]
    write_parquet_file(tmp_path / "feed.parquet", "payment_messages", messages)
    command("stream", tmp_path / "feed.parquet", "--only", "minute_kpi")
    assert "2024-03-05 12:00:00" in command("live", "minute_kpi")
    assert "|P-feed-only|missing_in_batch" in command(
        "reconcile", "--feed-start", "2024-04-01"
    )


def test_all_registered_analyses_run_on_persisted_warehouse(models):
    options = dict.fromkeys(jobs.ANALYSES, {})
    options |= dict.fromkeys(jobs.PREDICTIONS, {"cutoff": datetime.date(2024, 4, 1)})
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda name: jobs.run_analysis(models, name, **options[name]), options
            )
        )
    assert {f"analytics.{name}" for name in options} <= set(models.warehouse.tables())


def test_lineage_does_not_require_warehouse(capsys):
    assert main(["lineage"]) == 0
    assert "silver_payments --> fct_payments" in capsys.readouterr().out
