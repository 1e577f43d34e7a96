"""Unit tests for the silver cleaning rules. All rows are synthetic and deliberately corrupted."""

import datetime
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, create_df, collect_rows
from tests.samples import payment
from tillhouse.functions import cleaning, parsing
from tillhouse.layers import silver
from tillhouse.sources.constants import constant_rows

NOON = datetime.datetime(2024, 2, 29, 12)

RULE_CASES = {
    parsing.read_time: {
        "2024-02-29 12:00:00": NOON,
        " 2024-02-29T12:00:00 ": NOON,
        "2023-02-29 12:00:00": None,
        "2024-02-29 24:00:00": None,
        "2024": None,
        "now": None,
        "": None,
    },
    parsing.read_date: {
        " 2024-02-29 ": NOON.date(),
        "2024-02-30": None,
        "2024-02": None,
    },
    parsing.read_flag: {
        "1": True,
        " YES ": True,
        "t": True,
        "y\t": False,
        "2": False,
        None: False,
    },
    cleaning.country_code: {" xa ": "XA", "": "ZZ", "  ": "ZZ", None: "ZZ", "\t": "\t"},
    cleaning.category: {" CAFÉS ": "cafés", " ": "unknown", None: "unknown"},
    cleaning.payment_method: {" Card ": "card", " ": "", None: "unknown"},
    cleaning.vip_level: {
        " 2 ": 2,
        "-1": -1,
        "+03": 3,
        "gold": 0,
        "9" * 11: 0,
        "": 0,
        None: 0,
    },
    cleaning.status: {
        " Success ": "success",
        "PENDING": "pending",
        "refunded": "refunded",
        "REFUND": "refunded",
        "chargeback": "refunded",
        "cancelled": "failed",
        "expired": "failed",
        "success\t": "failed",
        None: "failed",
    },
    cleaning.amount: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 1e2 ": Decimal(100),
        ".5": Decimal("0.5"),
        "9" * 16: Decimal("9" * 16),
        "9" * 16 + ".995": 0,
        "9,50": 0,
        "$5": 0,
        "NaN": 0,
        None: 0,
    },
    cleaning.exchange_rate: {
        " 2.8400005": Decimal("2.840001"),
        "3.1e-5": Decimal("0.000031"),
        "1e12": None,
        "1e-10000": Decimal(0),
        "1e-99999999999": Decimal(0),
        "1e999999999": None,
        "n/a": None,
    },
}


@pytest.mark.parametrize("rule", RULE_CASES, ids=lambda rule: rule.__name__)
def test_cleaning_rule_returns_expected_values(spark, rule):
    raw_df = constant_rows(spark, [(text,) for text in RULE_CASES[rule]], "raw string")
    assert (
        collect_by_key(raw_df.withColumn("clean", rule(F.col("raw"))), "raw", "clean")
        == RULE_CASES[rule]
    )


def test_deduplication_keeps_earliest_then_smallest_row_in_any_input_order(spark):
    duplicates = [
        {"created_at": "unreadable", "amount": "1"},
        {"created_at": "2024-03-05 12:00:01", "amount": "1"},
        {"created_at": "2024-03-05T12:00:00", "amount": "10"},
        {"created_at": "2024-03-05 12:00:00", "amount": "9"},
        {"created_at": "2024-03-05 12:00:00", "amount": None},
    ]
    raw_rows = [
        payment(f"P{i}", order_id="O1", **overrides)
        for i, ordering in enumerate(itertools.permutations(duplicates))
        for overrides in ordering
    ]
    cleaned_df = silver.silver_payments(create_df(spark, raw_rows, "raw_payments"))
    assert collect_by_key(cleaned_df, "payment_id", "amount") == {
        f"P{i}": 10 for i in range(120)
    }


def test_each_correction_sets_only_its_own_flag(spark):
    raw_rows = [
        payment(
            "untouched", country_code=" xa", amount="n/a", paid_at="2024-03-05 12:00:00"
        ),
        payment("country_filled", country_code=" "),
        payment("amount_filled", amount=None),
        payment("status_normalized", status="Success"),
        payment("paid_at_corrected", paid_at="2024-03-05 11:59:59"),
    ]
    for row in collect_rows(
        silver.silver_payments(create_df(spark, raw_rows, "raw_payments"))
    ):
        active_flags = {name for name, value in row.items() if value is True}
        assert active_flags == {row["payment_id"]} - {"untouched"}
        assert row["paid_at"] in (None, row["created_at"])
