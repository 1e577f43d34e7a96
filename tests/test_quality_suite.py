"""Verify that data quality checks detect injected faults that a correct build never produces."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import NO_BROADCAST_CONF, collect_by_key, create_df, collect_rows
from tillhouse.quality import rules, suite
from tillhouse.quality.suite import Check
from tillhouse.session import settings


def test_suite_has_52_distinct_checks():
    counts_by_type = Counter(check.check_type for check in set(suite.CHECKS))
    generic_counts = {
        "unique": 12,
        "not_null": 29,
        "accepted_values": 2,
        "relationships": 4,
    }
    assert counts_by_type == generic_counts | dict.fromkeys(suite.RULES, 1)
    assert counts_by_type.total() == len(suite.CHECKS) == 52


def test_injected_faults_are_counted_and_listed(models, built):
    fact_df = built["fct_payments"]
    invalid_df = fact_df.filter("payment_key <= 3").withColumns(
        {
            "status": F.lit("lost"),
            "merchant_key": F.lit(-1),
            "country_code": F.lit(None),
        }
    )
    models.store("fct_payments", fact_df.union(invalid_df))
    summary_df = built["daily_payment_summary"]
    models.store(
        "daily_payment_summary", summary_df.withColumn("success_rate", F.lit(1.0001))
    )

    outcome = suite.run_checks(models)
    failures = {Check(*row[:3]): row.failures for row in outcome.results.collect()}
    expected = {
        Check("fct_payments", "unique", "payment_key"): 3,
        Check("fct_payments", "not_null", "country_code"): 3,
        Check("fct_payments", "accepted_values", "status"): 1,
        Check(
            "daily_payment_summary", "check_success_rate_range", None
        ): summary_df.count(),
    }
    foreign_key_check = Check("fct_payments", "relationships", "merchant_key")
    assert not outcome.passed
    assert set(failures) == set(suite.CHECKS)
    assert (expected | {foreign_key_check: 3}).items() <= failures.items()
    assert {
        check: suite.store_failures(models, check).count() for check in expected
    } == expected
    assert collect_by_key(
        suite.failing_rows(models, foreign_key_check), "column_value", "occurrences"
    ) == {"-1": 3}

    matches_fact = collect_by_key(
        suite.mart_totals(models), "model_name", "matches_fact"
    )
    assert matches_fact == dict.fromkeys(suite.ADDITIVE_MARTS, False) | {
        "fct_payments": True
    }


@pytest.mark.parametrize(
    "sizes", [{}, NO_BROADCAST_CONF], ids=["small dimension", "large dimension"]
)
def test_null_and_orphaned_foreign_keys_are_unresolved(spark, sizes):
    rows = [("found", 1), ("dangling", 2), ("null", None)]
    fact_df = create_df(spark, rows, "payment_id string, user_key bigint")
    users_df = create_df(spark, zip([1, 1, 3, None]), "user_key bigint")
    with settings(spark, sizes):
        unresolved_df = rules.unresolved_payments(fact_df, {"user_key": users_df})
        assert collect_by_key(unresolved_df, "payment_id", "user_missing") == {
            "dangling": True,
            "null": True,
        }


def test_unknown_check_raises_key_error(built):
    with pytest.raises(KeyError):
        suite.failing_rows(built, Check("fct_payments", "unique", "amount"))


def test_gmv_drop_alert_ignores_exactly_thirty_percent_and_latest_day(spark):
    changes = [(1, None), (2, -0.3), (3, -0.3001), (4, -0.9), (None, -0.9)]
    kpi_df = create_df(spark, changes, "day int, gmv_wow_pct double")
    kpi_df = kpi_df.withColumn("date_day", F.date_from_unix_date("day"))
    assert [
        row["gmv_wow_pct"] for row in collect_rows(rules.weekly_gmv_drops(kpi_df))
    ] == [-0.3001]


def test_dirty_row_threshold_allows_exactly_five_percent_and_empty_table(spark):
    audits_df = create_df(spark, zip([5.0, 5.001, None]), "dirty_rows_pct double")
    assert collect_rows(rules.excessive_dirt(audits_df)) == [{"dirty_rows_pct": 5.001}]
