"""Tests comparing approximate aggregations and samples with exact results."""

import bisect
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_by_key, collect_rows, fetch_sql_rows
from tillhouse.analytics import queries
from tillhouse.layers import silver
from tillhouse.quality import audits
from tillhouse.quality.queries import audit_sample
from tillhouse.sources.schemas import read_table


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_rolling_users_are_within_five_percent(spark, data_dir):
    payers_by_day = defaultdict(set)
    for row in fetch_sql_rows(
        data_dir, "FROM priced_payments WHERE succeeded = 1 AND user_id <> ''"
    ):
        if row["date_day"]:
            payers_by_day[row["date_day"].toordinal()].add(row["user_id"])
    estimates = collect_rows(queries.approx_rolling_paying_users(spark, data_dir))
    calendar_dates = [
        row["date_day"] for row in fetch_sql_rows(data_dir, "FROM dim_date")
    ]
    assert sorted(row["date_day"] for row in estimates) == sorted(calendar_dates)
    for row in estimates:
        for window_days in (1, 7, 30):
            days = (
                row["date_day"].toordinal() - offset for offset in range(window_days)
            )
            exact = len(set().union(*(payers_by_day[day] for day in days)))
            assert abs(row[f"users_{window_days}d"] - exact) <= (
                max(2, 0.05 * exact) if exact else 0
            )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_country = defaultdict(list)
    successful_payments_sql = (
        "FROM priced_payments WHERE succeeded = 1 AND amount_usd NOTNULL"
    )
    for row in fetch_sql_rows(data_dir, successful_payments_sql):
        bisect.insort(amounts_by_country[row["country_code"]], row["amount_usd"])
    estimates = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert sorted(row["country_code"] for row in estimates) == sorted(
        amounts_by_country
    )
    for row in estimates:
        amounts = amounts_by_country[row["country_code"]]
        assert row["payments"] == len(amounts)
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_usd"]
            assert value in amounts
            assert (
                bisect.bisect_left(amounts, value) / len(amounts)
                <= percentile / 100 + 0.005
            )
            assert (
                bisect.bisect_right(amounts, value) / len(amounts)
                >= percentile / 100 - 0.005
            )


def test_heavy_hitters_are_exactly_merchants_with_at_least_half_percent_share(
    spark, data_dir
):
    rows = fetch_sql_rows(
        data_dir, "SELECT merchant_id FROM raw_payments WHERE merchant_id NOTNULL"
    )
    counts = Counter(row["merchant_id"] for row in rows)
    expected = {
        key: (count, len(rows))
        for key, count in counts.items()
        if 200 * count >= len(rows)
    }
    result_df = queries.approx_heavy_merchants(spark, data_dir)
    assert (
        collect_by_key(result_df, "merchant_id", "estimated_rows", "total_rows")
        == expected
    )


def test_audit_sample_has_expected_size_per_stratum_and_is_unbiased(spark, data_dir):
    strata = defaultdict(list)
    for row in fetch_sql_rows(data_dir, "FROM silver_payments"):
        bisect.insort(strata[row["country_code"], row["status"]], row["payment_id"])
    sample_df = audit_sample(spark, data_dir)
    sample = collect_by_key(
        sample_df, "payment_id", "country_code", "status", "stratum_size"
    )
    expected_sizes = {
        (*stratum, len(ids)): min(20, len(ids)) for stratum, ids in strata.items()
    }
    assert Counter(sample.values()) == expected_sizes
    ranks = [(strata[row[:2]].index(key) + 0.5) / row[2] for key, row in sample.items()]
    assert len(ranks) < 400 or 0.44 < statistics.mean(ranks) < 0.56


def test_audit_sample_is_independent_of_row_order_and_duplicates(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_payments")
    shuffled_df = silver.silver_payments(
        raw_df.union(raw_df).repartition(5, F.col("amount"))
    )
    assert_same_rows(
        audits.stratified_sample(shuffled_df), audit_sample(spark, odd_dir)
    )
