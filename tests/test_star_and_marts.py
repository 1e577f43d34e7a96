"""Check gold and mart metrics against hand-calculated values for synthetic payments."""

import datetime
from decimal import Decimal

import pytest

from tests.helpers import assert_same_rows, collect_by_key, create_df, collect_rows
from tests.samples import payment, write_tables
from tillhouse.analytics import exchange, reports, trends
from tillhouse.layers import gold, rates, silver
from tillhouse.plans.full_run import register_views
from tillhouse.plans.models import Models

CURRENCIES = [
    {"currency_code": "USD", "to_usd_rate": "1"},
    {"currency_code": "QAA", "to_usd_rate": "9"},
    {"currency_code": " qaa", "to_usd_rate": "0.5"},
]
RATE_SNAPSHOTS = [
    {"currency_code": "QAA", "rate_date": day, "to_usd_rate": rate}
    for day, rate in [
        ("2024-03-06", "1"),
        ("2024-03-06", "2"),
        ("2024-03-10", "n/a"),
        ("2024-03-20", "3"),
    ]
]


@pytest.fixture
def over(spark, tmp_path):
    def build_models(payments, **options):
        tables = {"raw_currencies": CURRENCIES, "raw_currency_rates": RATE_SNAPSHOTS}
        data_dir = write_tables(tmp_path, raw_payments=payments, **tables)
        return Models.over(spark, data_dir, **options)

    return build_models


def test_dim_date_has_no_gaps_and_handles_leap_days(spark):
    timestamps = ["2023-12-31 23:59:59", "2024-03-01 00:00:00", None]
    raw_df = create_df(
        spark, [payment(str(ts), created_at=ts) for ts in timestamps], "raw_payments"
    )
    columns = ("quarter", "day_of_week", "day_name", "is_weekend", "is_month_end")
    days = collect_by_key(
        gold.dim_date(silver.silver_payments(raw_df)), "date_key", *columns
    )
    assert len(days) == 62
    assert days[20231231] == (4, 0, "Sunday", True, True)
    assert days[20240228] == (1, 3, "Wednesday", False, False)
    assert days[20240229] == (1, 4, "Thursday", False, True)


def test_daily_rate_applies_until_next_snapshot(over):
    expected = {
        "05": None,
        "06": 20,
        "09": 20,
        "10": None,
        "19": None,
        "20": 30,
        "31": 30,
    }
    raw_payments = [
        payment(day, currency="QAA", paid_at=f"2024-03-{day} 23:59:59")
        for day in expected
    ]
    models = over(
        [*raw_payments, payment("unpaid", currency="QAA")],
        rate_strategy=rates.DAILY_RATE,
    )
    assert collect_by_key(
        models["fct_payments"], "payment_id", "amount_usd"
    ) == expected | {"unpaid": None}
    impact = collect_by_key(
        models["currency_rate_impact"], "rate_strategy", "gmv_usd", "success_payments"
    )
    assert impact == {rates.DAILY_RATE: (100, 8), rates.FIXED_LATEST: (40, 8)}


def test_unknown_rate_strategy_raises_value_error(over):
    with pytest.raises(ValueError, match="rate_strategy"):
        over([], rate_strategy="monthly").derive("fct_payments")


def test_missing_day_shifts_row_based_kpis_but_not_calendar_kpis(over):
    days = [1, 2, 3, 5, 6, 7, 8, 9]
    models = over(
        [
            payment(f"P{day}", amount=str(day), created_at=f"2024-03-0{day} 08:00:00")
            for day in days
        ]
    )
    last_day = datetime.date(2024, 3, 9)
    metrics = ("gmv_7d_avg", "gmv_dod_pct", "gmv_wow_pct")
    row_based_kpis = collect_by_key(models["daily_kpi"], "date_day", *metrics)
    calendar_kpis = collect_by_key(
        trends.calendar_kpi(models["priced_payments"]), "date_day", *metrics
    )
    assert row_based_kpis[datetime.date(2024, 3, 1)] == (0.14, None, None)
    assert row_based_kpis[last_day] == (5.71, 0.125, 8.0)
    assert calendar_kpis[last_day] == (5.43, 0.125, 3.5)


def test_sum_is_null_only_when_all_payments_in_group_lack_rate(over):
    models = over(
        [
            payment("P1", country_code="XA", currency="QZZ"),
            payment("P2", country_code="XB", currency="QZZ"),
            payment("P3", country_code="XB", status="refund", amount="2.50"),
        ]
    )
    mart_df = models["gmv_by_country"].orderBy(
        *reports.get_sort_order("gmv_by_country")
    )
    assert [tuple(row.values()) for row in collect_rows(mart_df)] == [
        ("XB", 2, 0, Decimal("2.50"), Decimal("-2.50")),
        ("XA", 1, None, 0, None),
    ]


def test_rate_period_join_matches_per_payment_lookup(spark, built):
    register_views(built.warehouse)
    expected = spark.sql("""
        SELECT to_date(created_at) AS date_day, country_code,
               CAST(zeroifnull(sum(amount * rate)) AS DECIMAL(38, 2)) AS gmv_usd
        FROM (
            SELECT *, (
                SELECT max(struct(rate_date, to_usd_rate)).to_usd_rate
                FROM silver_currency_rates
                WHERE currency_code = currency AND rate_date <= to_date(paid_at)
            ) AS rate
            FROM silver_payments
            WHERE status = 'success'
        )
        GROUP BY ALL
        """)
    reference_tables = (
        "silver_users",
        "silver_merchants",
        "dim_currency",
        "dim_currency_rate",
    )
    actual = exchange.daily_country_gmv(
        *built.get("silver_payments", *reference_tables)
    )
    assert_same_rows(actual.select(expected.columns), expected)
