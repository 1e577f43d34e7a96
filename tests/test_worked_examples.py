"""Small boundary cases with hand-calculated expected results. All data is synthetic."""

import datetime
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from itertools import count
from typing import NamedTuple

import pytest

from tests.helpers import create_df
from tests.samples import make_message, payment, write_tables
from tillhouse.analytics import queries as analytics
from tillhouse.analytics import reports
from tillhouse.layers import queries as layers
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.streaming import queries as streaming

ID_SEQUENCE = count(1)
MASTER_DATA = {
    "raw_users": [
        {
            "user_id": "U1",
            "country_code": "XA",
            "vip_level": "1",
            "registered_at": "2024-01-31 23:59:59",
        },
        {"user_id": "U2", "country_code": "XB", "registered_at": "2024-01-01 00:00:00"},
    ],
    "raw_merchants": [
        {
            "merchant_id": "M1",
            "category": " Games",
            "created_at": "2024-01-01 00:00:00",
        },
        {"merchant_id": "M2", "created_at": "2024-03-01 00:00:00"},
    ],
    "raw_currencies": [
        {"currency_code": "USD", "to_usd_rate": "1"},
        {"currency_code": "QAA", "to_usd_rate": "0.5"},
    ],
}


class Example(NamedTuple):
    query: Callable
    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str


EXAMPLES: dict[str, Example] = {}


def example(
    query: Callable, payment_rows: list, expected: list, where: str = "true", **tables
) -> None:
    tables = MASTER_DATA | {"raw_payments": payment_rows} | tables
    EXAMPLES[query.__name__] = Example(query, tables, expected, where)


def make_payment(
    timestamp: str | None = "03-05", payment_id: str | None = None, **overrides
) -> dict:
    """Build a payment dated in 2024, defaulting to a successful 10 USD payment at noon."""
    created_at = timestamp and f"2024-{timestamp} 12:00:00"[:19]
    return payment(
        payment_id or f"P{next(ID_SEQUENCE):04}", created_at=created_at, **overrides
    )


def make_payments(num_rows: int, *args, **overrides) -> list[dict]:
    return [make_payment(*args, **overrides) for _ in range(num_rows)]


def rate(currency_code: str | None, month_day: str, value: str | None) -> dict:
    return {
        "currency_code": currency_code,
        "rate_date": f"2024-{month_day}",
        "to_usd_rate": value,
    }


def change(change_id: int, user_id: str, day: int, vip_level: str) -> dict:
    changed_at = datetime.datetime(2024, 3, day, 12)
    return {
        "change_id": change_id,
        "user_id": user_id,
        "vip_level": vip_level,
        "changed_at": changed_at,
    }


def with_delivery_date(day: int, rows: list[dict]) -> list[dict]:
    return [row | {"delivered_on": datetime.date(2024, 5, day)} for row in rows]


def make_event(event_time: str, publish_time: str | None = None, **overrides) -> dict:
    return make_message(
        next(ID_SEQUENCE),
        f"2024-04-01 {publish_time or event_time}",
        make_payment(f"04-01 {event_time}", **overrides),
    )


example(
    quality.double_charge_suspects,
    [
        make_payment("03-05 12:00:00", "chain-1"),
        make_payment("03-05 12:10:00", "chain-2"),
        make_payment("03-05 12:19:00", "chain-3"),
        make_payment("03-05 12:29:01", "601-later"),
        make_payment("03-06 08:00:00", "tie-b"),
        make_payment("03-06 08:00:00", "tie-a"),
        make_payment("03-06 08:00:01", status="failed"),
        make_payment("03-06 08:00:01", amount="10.01"),
        make_payment("03-06 08:00:01", merchant_id="M2"),
        *make_payments(2, amount="0"),
    ],
    [
        ("chain-2", "U1", "M1", "USD", 10, "2024-03-05 12:10:00", "chain-1", 600),
        ("chain-3", "U1", "M1", "USD", 10, "2024-03-05 12:19:00", "chain-2", 540),
        ("tie-b", "U1", "M1", "USD", 10, "2024-03-06 08:00:00", "tie-a", 0),
    ],
)
example(
    layers.data_quality_audit,
    [
        *[make_payment(country_code="", amount=None)] * 2,
        make_payment(country_code=" ", amount="", status=" Success "),
        make_payment(status="refund"),
        make_payment(status=None, paid_at="2024-03-05 11:59:59"),
        make_payment(paid_at="2024-03-05 12:00:00"),
    ],
    [(6, 1, 2, 2, 2, 1, 5, 16.667, 116.667)],
)
example(
    layers.refund_rate_by_merchant_category,
    [
        make_payment(),
        *make_payments(2, status="chargeback", currency="QAA"),
        make_payment(merchant_id="M2", status="refunded", currency="QZZ"),
        make_payment(merchant_id="M9"),
    ],
    [("games", 2, 1, 2, 10), ("unknown", 1, 0, None, None), (None, 0, 1, 0, 0)],
)
CHANNEL_PAYMENTS = [
    *make_payments(31),
    make_payment(payment_method=" CARD ", status="expired"),
    make_payment(payment_method=" ", status=None),
    make_payment(payment_method=None, status="failed"),
]
example(
    layers.channel_failure_rate,
    CHANNEL_PAYMENTS,
    [("card", 32, 1, 0.0313), ("", 1, 1, 1), ("unknown", 1, 1, 1)],
)
example(
    analytics.report_channel_ranking,
    CHANNEL_PAYMENTS,
    [(1, "", 1, 1), (2, "unknown", 1, 1), (3, "card", 32, 0.0313)],
)
example(
    analytics.report_top_countries,
    [
        *(make_payment(country_code=code) for code in ("XE", "XD", "XC", "XB")),
        make_payment(country_code=None, amount="11"),
        make_payment(country_code="XF", amount="99"),
        make_payment(country_code="XF", amount="89", status="refunded"),
        make_payment(country_code="XA", currency="QZZ"),
    ],
    [
        (1, "ZZ", 11, 11),
        (2, "XB", 10, 10),
        (3, "XC", 10, 10),
        (4, "XD", 10, 10),
        (5, "XE", 10, 10),
    ],
)
example(
    analytics.report_latest_kpi,
    [
        *(make_payment(f"03-0{day}", amount=str(day)) for day in range(1, 10)),
        make_payment("03-09", status="failed"),
        make_payment(None),
    ],
    [
        (1, "2024-03-09", 9, 0.5, 3.5),
        (2, "2024-03-08", 8, 1, 7),
        (3, "2024-03-07", 7, 1, None),
    ],
)
TIER_CHANGES = [
    change(5, "U1", 2, "1"),
    change(2, "U1", 5, "3"),
    *[change(3, "U1", 5, "2")] * 2,
    change(1, "U3", 7, "gold"),
]
example(
    layers.dim_user_history,
    [],
    [
        ("U1", 1, 1, None, "2024-03-05 12:00:00", False),
        ("U1", 2, 2, "2024-03-05 12:00:00", None, True),
        ("U2", 1, 0, None, None, True),
        ("U3", 1, 0, "2024-03-07 12:00:00", None, True),
    ],
    raw_user_changes=TIER_CHANGES,
)
example(
    analytics.vip_gmv_point_in_time,
    [
        make_payment("03-05 11:59:59"),
        *make_payments(2),
        make_payment(None),
        make_payment(user_id="U3"),
        make_payment(user_id="U9"),
    ],
    [
        (1, 2, 1, 1, 10),
        (2, 2, 2, 1, 20),
        (None, 2, 1, 1, 10),
        (None, 0, 1, 1, 10),
        (None, None, 1, 0, 10),
    ],
    raw_user_changes=TIER_CHANGES,
)
example(
    analytics.monthly_kpi,
    [
        make_payment("01-31 23:59:59"),
        *make_payments(2, "02-01 00:00:00", amount="7.5"),
        make_payment("02-29", status="refunded"),
        make_payment("04-01", status="failed"),
        make_payment(None),
    ],
    [
        ("2024-01-01", 1, 10, 10, 1, 0, 0, 10, None),
        ("2024-02-01", 3, 15, 5, 0.6667, 0, 0.5, 7.5, 0.5),
        ("2024-04-01", 1, 0, 0, 0, 1, None, None, None),
    ],
)
# The effects sum to -964, matching the change in total GMV from 1,010 to 46.
example(
    analytics.monthly_gmv_bridge,
    [
        make_payment("01-05"),
        *make_payments(2, "01-05", status="failed"),
        *make_payments(2, "02-05", amount="13"),
        *make_payments(2, "02-05", status="failed"),
        make_payment("01-05", country_code="silent", amount="1000"),
        make_payment("02-05", country_code="new"),
        make_payment("01-05", country_code="mended", status="failed"),
        make_payment("02-05", country_code="mended"),
    ],
    [
        ("XA", "2024-02-01", 26, 10, 3.33, 6.67, 6),
        ("SILENT", "2024-02-01", 0, 1000, -1000, 0, 0),
        ("NEW", "2024-02-01", 10, 0, 10, 0, 0),
        ("MENDED", "2024-02-01", 10, 0, 0, 10, 0),
    ],
)
example(
    analytics.user_growth_accounting,
    [
        *(make_payment(day) for day in ("01-05", "01-06", "02-05")),
        *(make_payment(day, user_id="U2") for day in ("01-05", "03-05")),
        make_payment("04-05", status="failed"),
    ],
    [
        ("2024-01-01", 2, 2, 0, 0, 0),
        ("2024-02-01", 1, 0, 1, 0, 1),
        ("2024-03-01", 1, 0, 0, 1, 1),
        ("2024-04-01", 0, 0, 0, 0, 1),
    ],
)
example(
    analytics.star_gmv_cube,
    [
        make_payment("03-08 23:59:59"),
        make_payment("03-09 00:00:00"),
        make_payment(None, user_id="U9", merchant_id="M9"),
    ],
    [
        (0, "2024-03", False, "games", 1, 1, 1, 1, 10),
        (0, "2024-03", True, "games", 1, 1, 1, 1, 10),
        (0, None, None, None, None, 1, 1, 0, 10),
        (13, None, None, "games", None, 2, 2, 1, 20),
        (13, None, None, None, None, 1, 1, 0, 10),
        (15, None, None, None, None, 3, 3, 1, 30),
    ],
    where="rollup_level IN (0, 13, 15)",
)
example(
    analytics.top_merchants_by_country,
    [
        *(make_payment(merchant_id=f"M{i}") for i in range(1, 14)),
        make_payment(status="refunded", amount="0.01"),
        make_payment(merchant_id="M9", status="failed", country_code=None),
    ],
    [
        ("XA", 1, "M10", None, "unknown", 1, 10),
        ("XA", 10, "M8", None, "unknown", 1, 10),
        ("ZZ", 1, "M9", None, "unknown", 1, 0),
    ],
    where="rank_no NOT BETWEEN 2 AND 9",
    raw_merchants=[{"merchant_id": f"M{i}"} for i in range(1, 13)],
)
example(
    analytics.merchant_gmv_concentration,
    [
        make_payment(merchant_id=merchant)
        for merchant in ("M3", "M3", "M2", "M10", "unknown")
    ],
    [
        ("M3", 1, 20, 20, 0.5),
        ("M10", 2, 10, 30, 0.75),
        ("M2", 3, 10, 40, 1),
        ("M1", 4, 0, 40, 1),
    ],
    raw_merchants=[{"merchant_id": merchant} for merchant in ("M1", "M2", "M3", "M10")],
)
example(
    analytics.merchant_weekly_drop_alerts,
    [
        *(
            row
            for merchant in ("at-70", "below", "silent")
            for row in make_payments(5, "03-04", merchant_id=merchant)
        ),
        *make_payments(4, "03-10", merchant_id="too-few"),
        make_payment("03-11", merchant_id="at-70", amount="35"),
        make_payment("03-17", merchant_id="below", amount="34.99"),
    ],
    [("below", "2024-03-11", 34.99, 50, -0.3002), ("silent", "2024-03-11", 0, 50, -1)],
    raw_merchants=[
        {"merchant_id": merchant}
        for merchant in ("at-70", "below", "silent", "too-few")
    ],
)
example(
    analytics.merchant_daily_ledger,
    [
        make_payment("03-01"),
        make_payment("03-01", currency="QZZ"),
        make_payment(
            "03-01", status="refunded", amount="25", paid_at="2024-03-02 00:00:00"
        ),
        make_payment("03-03", status="pending"),
        make_payment("03-01", merchant_id="M9"),
    ],
    [
        ("M1", "2024-03-01", 2, 1, 10, 0, 10, 10),
        ("M1", "2024-03-02", 1, 0, 0, 25, -25, -15),
    ],
)
example(
    analytics.cross_border_flows,
    [
        make_payment(),
        *make_payments(2, user_id="U2"),
        make_payment(user_id="U2", status="failed"),
        make_payment(user_id=None),
    ],
    [
        ("XA", "XA", False, 1, 0, 10),
        ("XB", "XA", True, 3, 0.3333, 20),
        ("ZZ", "XA", None, 1, 0, 10),
    ],
)
example(
    analytics.user_cohort_retention,
    [
        payment("before-the-cohort", created_at="2023-12-31 23:59:59"),
        make_payment("01-01"),
        *make_payments(2, "03-01 00:00:00"),
        make_payment("03-31", user_id="U2"),
        make_payment("02-10", status="failed"),
    ],
    [("2024-01-01", 0, 2, 1, 0.5, 10), ("2024-01-01", 2, 2, 2, 1, 30)],
)
example(
    analytics.user_payment_profile,
    [
        make_payment("03-01", payment_method="wallet"),
        make_payment("03-03 23:59:59", payment_method="cash"),
        *make_payments(
            2, "03-04", payment_method="wallet", status="refunded", amount="1"
        ),
        make_payment("03-09 00:00:00", user_id="U9"),
    ],
    [
        ("U1", 1, 4, 2, 20, 2, "2024-03-01 12:00:00", "2024-03-03 23:59:59", 6, "cash"),
        ("U2", 0, 0, 0, 0, 0, None, None, None, None),
    ],
)
example(
    analytics.order_payment_funnel,
    [
        make_payment("03-02", order_id="at-once"),
        make_payment("03-01", order_id="at-once", status="refunded"),
        make_payment("03-01", "tie-a", order_id="retried", status="failed"),
        make_payment("03-01", "tie-b", order_id="retried", payment_method="cash"),
        make_payment(None, order_id="unpaid", status="pending", payment_method="cash"),
        make_payment(order_id="unpaid", status="failed"),
        make_payment(order_id="only-refunded", status="refunded"),
        make_payment(order_id=""),
    ],
    [("card", 3, 5, 1, 1, 1, 1, 0.6667)],
)
example(
    analytics.pending_payment_ageing,
    [
        *(
            make_payment(day, status="pending")
            for day in ("03-09", "03-08", "03-03", "03-02", None)
        ),
        make_payment("03-02", status="pending", order_id="paid-later"),
        make_payment("03-10", order_id="paid-later"),
    ],
    [
        ("card", 0, 1, 0, 10),
        ("card", 2, 2, 0, 20),
        ("card", 8, 2, 1, 10),
        ("card", None, 1, 0, 10),
    ],
)
example(
    analytics.refund_original_matching,
    [
        *(
            make_payment(day, payment_id, order_id="O")
            for day, payment_id in (("03-01", "old"), ("03-02", "b"), ("03-02", "a"))
        ),
        make_payment("03-02", "same-moment", order_id="O", status="refunded"),
        make_payment(
            "03-03 00:00:00",
            "a-cent-more",
            order_id="O",
            status="refunded",
            amount="0.01",
        ),
        make_payment(
            "03-03", "other-currency", order_id="O", status="refunded", currency="QAA"
        ),
    ],
    [
        ("same-moment", 10, "a", 10, 0, 10, False),
        ("a-cent-more", 0.01, "a", 10, 1, 10.01, True),
        ("other-currency", 10, None, None, None, None, None),
    ],
)
example(
    analytics.settlement_time_percentiles,
    [
        *(
            make_payment(paid_at=f"2024-03-05 12:00:{seconds:02}")
            for seconds in (0, 1, 1, 1, 5, 6, 7, 8, 9, 59)
        ),
        make_payment(paid_at="2024-03-05 11:00:00"),
        make_payment(paid_at="2024-03-06 12:00:00", status="refunded"),
    ],
    [("card", 10, 5, 9, 59, 59)],
)
RATE_SNAPSHOTS = [
    rate("QAA", "03-06", "0.25"),
    rate("QAA", "03-08", "2"),
    rate("QAA", "03-09", "n/a"),
]
example(
    analytics.fx_unmatched_payments,
    [
        make_payment(payment_id="unpaid", currency="QAA"),
        make_payment(payment_id="dollars", paid_at="2024-03-07 00:00:00"),
        make_payment(payment_id="early", currency="QAA", paid_at="2024-03-05 23:59:59"),
        make_payment(
            payment_id="matched", currency="QAA", paid_at="2024-03-06 00:00:00"
        ),
        make_payment(payment_id="late", currency="QAA", paid_at="2024-03-09 00:00:00"),
    ],
    [
        ("unpaid", "QAA", 10, "no_paid_at"),
        ("dollars", "USD", 10, "no_snapshots"),
        ("early", "QAA", 10, "before_first_snapshot"),
        ("late", "QAA", 10, "null_rate"),
    ],
    raw_currency_rates=RATE_SNAPSHOTS,
)
example(
    analytics.fx_impact_by_currency,
    [
        *make_payments(6, currency="QAA", amount="0.01", paid_at="2024-03-07 23:59:59"),
        make_payment(currency=None),
    ],
    [("QAA", 6, 0.06, 0.06, 0.03, 0.02, 0.12), (None, 1, 10, None, None, None, None)],
    raw_currency_rates=RATE_SNAPSHOTS,
)
example(
    quality.check_rate_snapshots,
    [
        make_payment("03-01", currency="QAA", paid_at=f"2024-03-{day} 13:00:00")
        for day in ("08", "17", "21")
    ],
    [
        ("QAA", "2024-03-09", "stale", 1.05, 1, 8, 1, 10, None, None, None),
        (
            "QAA",
            "2024-03-20",
            "unreadable",
            None,
            1.05,
            1,
            1,
            10,
            " qaa",
            "2024-03-20",
            "1,5",
        ),
        ("QAA", "2024-03-25", "jump", 1.11, 1.05, None, 0, 0, None, None, None),
        ("QAA", None, "unreadable", 1, None, None, 0, 0, "QAA", "2024-02-30", "1"),
        (
            None,
            "2024-03-01",
            "unreadable",
            1,
            None,
            None,
            0,
            0,
            None,
            "2024-03-01",
            "1",
        ),
    ],
    raw_currency_rates=[
        rate("QAA", "03-01", "1"),
        rate("QAA", "03-09", "1.05"),
        rate(" qaa", "03-20", "1,5"),
        rate("QAA", "03-25", "1.11"),
        rate("QAA", "02-30", "1"),
        rate(None, "03-01", "1"),
    ],
)
example(
    quality.check_party_timeline,
    [
        make_payment("01-31 23:59:58", "too-early"),
        make_payment("01-31 23:59:59"),
        make_payment("02-29", "shop-not-open", user_id="U9", merchant_id="M2"),
        make_payment(None),
    ],
    [
        (
            "too-early",
            "U1",
            "M1",
            "2024-01-31 23:59:58",
            "2024-01-31 23:59:59",
            "2024-01-01 00:00:00",
        ),
        (
            "shop-not-open",
            "U9",
            "M2",
            "2024-02-29 12:00:00",
            None,
            "2024-03-01 00:00:00",
        ),
    ],
)
example(
    quality.check_country_currency,
    [
        make_payment(payment_id="loses-the-tie"),
        make_payment(currency=" qaa", status="failed"),
        *make_payments(2, currency=""),
        *(make_payment(country_code=None, currency=code) for code in ("USD", "QAA")),
    ],
    [("loses-the-tie", "XA", "USD", "QAA")],
)
example(
    quality.raw_column_types,
    [
        *make_payments(18, amount="7", order_id="1"),
        make_payment(amount=" 1.5e3 ", order_id="x"),
        make_payment(amount="9,50", order_id="2024-02-29"),
        make_payment(amount=" ", order_id=None),
    ],
    [
        ("raw_payments", "amount", 1, 18, 1, 0, 0, 1, "decimal"),
        ("raw_payments", "order_id", 1, 18, 0, 1, 0, 1, "text"),
        ("raw_payments", "paid_at", 21, 0, 0, 0, 0, 0, "text"),
    ],
    where="column_name IN ('amount', 'order_id', 'paid_at')",
)
example(
    quality.cleaning_audit_by_day,
    [
        make_payment("03-05", "twice", country_code=" ", status="Success"),
        make_payment("03-06", "twice", amount=None),
        make_payment(amount="", paid_at="2024-03-05 11:59:59"),
        make_payment(None, amount=None),
    ],
    [("2024-03-05", 2, 1, 1, 0, 1, 1, 1), (None, 1, 0, 0, 1, 0, 0, 0)],
)
example(
    quality.duplicate_payment_conflicts,
    [
        *make_payments(2, "03-05", "copy"),
        *(make_payment(day, "later") for day in ("03-05", "03-05", "03-06")),
        *(
            make_payment(None, "tied", amount=amount, status=amount)
            for amount in ("1", None)
        ),
        make_payment(),
    ],
    [
        ("copy", 2, 1, "", "2024-03-05 12:00:00", False),
        ("later", 3, 2, "created_at", "2024-03-05 12:00:00", False),
        ("tied", 2, 2, "amount,status", None, True),
    ],
)
example(
    quality.delivery_drift,
    make_payments(5),
    [
        ("2024-05-01", "country_code", 10, 1, 0.1, False),
        ("2024-05-02", "country_code", 9, 1, 0.1111, True),
    ],
    where="column_name = 'country_code'",
    raw_payment_batches=[
        *with_delivery_date(
            1, [*make_payments(9, country_code=" xa"), make_payment(country_code="XB")]
        ),
        *with_delivery_date(2, [*make_payments(8), make_payment(country_code="XB")]),
    ],
)
example(
    plans.delivery_change_report,
    [make_payment("03-05", "known")],
    [
        ("2024-05-01", 3, 1, 0, "2024-04-30", 5),
        ("2024-05-02", 2, 0, 1, "2024-03-04", -10),
    ],
    raw_payment_batches=[
        *with_delivery_date(
            1,
            [
                make_payment("03-05", "known"),
                *make_payments(2, "04-30", "new", currency="QAA"),
            ],
        ),
        *with_delivery_date(
            2,
            [
                make_payment("03-04", "known", status="failed"),
                make_payment("05-01", "new"),
            ],
        ),
    ],
)
example(
    streaming.stream_minute_kpi,
    [],
    [
        ("2024-04-01 10:00:00", 3, 2, 0, 1, 0.6667, 15, 12),
        ("2024-04-01 10:01:00", 1, 0, 1, 0, 0, 0, 0),
    ],
    payment_messages=[
        *[make_event("10:00:00")] * 2,
        make_event("10:00:59", "11:00:59", currency="QAA"),
        make_event("10:00:59", "11:01:00"),
        make_event("10:00:30", status="refund", amount="3"),
        make_event("10:01:00", status="failed"),
    ],
)
example(
    streaming.stream_category_gmv,
    [],
    [
        ("2024-04-01 10:00:00", "games", 1, 2, 1, 10, 3),
        ("2024-04-01 11:00:00", None, None, 1, 1, 0, 0),
    ],
    payment_messages=[
        make_event("10:00:00"),
        make_event("10:59:59", status="refund", amount="3"),
        make_event("11:00:00", user_id="u1", merchant_id=None, currency="QZZ"),
    ],
)
example(
    streaming.stream_channel_failure_alerts,
    [],
    [
        *(
            (f"2024-04-01 09:{minute}:00", "card", 9, 5, 0.5556, False)
            for minute in (15, 30, 45)
        ),
        ("2024-04-01 10:00:00", "card", 10, 5, 0.5, True),
        *(
            (f"2024-04-01 10:{minute}:00", "card", 1, 0, 0, False)
            for minute in (15, 30, 45)
        ),
    ],
    payment_messages=[
        *(
            make_event("10:00:00", status=status)
            for status in ["failed"] * 5 + ["success"] * 4
        ),
        make_event("10:59:59"),
    ],
)
example(
    streaming.stream_feed_health,
    [],
    [
        ("2024-04-01 10:00:00", 21, 20, 0, 0, 1, 19, False),
        ("2024-04-01 11:00:00", 2, 2, 1, 1, 0, 0, True),
    ],
    payment_messages=[
        *(make_event("09:00:00", "10:00:00") for _ in range(19)),
        *[make_event("09:00:00", "10:00:01")] * 2,
        make_message(-1, "2024-04-01 11:00:00", "ping"),
        make_message(-2, "2024-04-01 11:59:59", make_payment(None)),
    ],
)


def plain(value):
    if isinstance(value, datetime.date):
        return str(value)
    return float(value) if isinstance(value, Decimal) else value


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and return their futures, keyed by name."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[tuple]:
        query, tables, _, where = EXAMPLES[name]
        rows = (
            query(spark, write_tables(base_dir / name, **tables))
            .filter(where)
            .collect()
        )
        return [tuple(map(plain, row)) for row in rows]

    selected = (
        item
        for item in request.session.items
        if item.originalname == "test_worked_example"
    )
    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(run_example, name)
            for name in (i.callspec.params["name"] for i in selected)
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert Counter(results[name].result()) == Counter(EXAMPLES[name].expected)


@pytest.mark.parametrize(
    ("mart", "schema", "ordered"),
    [
        (
            "payment_funnel",
            "payments int, status string",
            [(10, "c"), (9, "a"), (9, "b")],
        ),
        (
            "refund_rate_by_merchant_category",
            "refund_rate double, category string",
            [(1.5, "b"), (1.5, None), (0.0, "c"), (None, "a")],
        ),
        ("vip_gmv_summary", "vip_level int", [(-1,), (2,), (10,), (None,)]),
        (
            "currency_rate_impact",
            "rate_strategy string",
            [("daily_rate",), ("fixed_latest",)],
        ),
    ],
)
def test_marts_use_expected_sort_order(spark, mart, schema, ordered):
    df = create_df(spark, reversed(ordered), schema)
    assert df.orderBy(*reports.get_sort_order(mart)).collect() == ordered
