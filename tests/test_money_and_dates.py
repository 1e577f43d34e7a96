import datetime
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, collect_rows
from tillhouse.functions import dates, money
from tillhouse.session import settings


def round_half_up(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return magnitude if value >= 0 else -magnitude


@pytest.mark.parametrize("places", [2, 4])
def test_ratio_rounds_exact_quotient(spark, places):
    pairs = [
        (numerator, denominator)
        for denominator in (-200, 3, 7, 32, 160, 20_000)
        for numerator in range(-60, 60)
    ]
    pairs += [(10**15 - 1, 2 * 10**17), (10**15, 2 * 10**17), (10**14 - 1, 2 * 10**18)]
    df = create_df(spark, pairs, "top bigint, bottom bigint")
    for row in collect_rows(
        df.withColumn("ratio", money.ratio(df.top, df.bottom, places))
    ):
        assert row["ratio"] == float(
            round_half_up(Fraction(row["top"], row["bottom"]), places)
        )


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    df = create_df(spark, [(1, 0), (0, 0), (1, None), (None, 1)], "top int, bottom int")
    assert df.filter(money.ratio(df.top, df.bottom, 4).isNotNull()).isEmpty()


def test_usd_amount_rounds_half_away_from_zero_and_is_null_on_overflow(spark):
    cases = [("0.01", "0.5"), ("-0.01", "0.5"), ("0.01", "0.499999"), ("9" * 16, "2")]
    df = create_df(
        spark,
        [map(Decimal, case) for case in cases],
        f"amount {money.AMOUNT_TYPE}, rate {money.RATE_TYPE}",
    )
    converted_df = df.orderBy("rate", "amount").select(money.to_usd(df.amount, df.rate))
    assert [usd for (usd,) in converted_df.collect()] == [
        0,
        Decimal("-0.01"),
        Decimal("0.01"),
        None,
    ]


def test_sum_converted_keeps_full_precision_until_final_rounding(spark):
    rng = random.Random(1)
    pairs = [(Decimal("0.01"), Decimal("0.000049"))] * 20_000 + [
        (Decimal(rng.randrange(10**17)) / 100, Decimal(rng.randrange(10**7)) / 10**6)
        for _ in range(50)
    ]
    df = create_df(spark, pairs, f"amount {money.AMOUNT_TYPE}, rate {money.RATE_TYPE}")
    (total,) = df.agg(money.sum_converted(df.amount, df.rate)).first()
    assert Fraction(total) == round_half_up(
        sum(Fraction(amount) * Fraction(rate) for amount, rate in pairs), 2
    )


def test_time_differences_ignore_session_time_zone_dst(spark):
    timestamps = [
        (
            datetime.datetime(2024, 3, 10, 1),
            datetime.datetime(2024, 3, 10, 4, 0, 0, 999_999),
        )
    ]
    df = create_df(spark, timestamps, "start timestamp_ntz, finish timestamp_ntz")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        elapsed_seconds, bucket_diff = df.select(
            dates.interval_to_seconds(F.col("finish") - F.col("start")),
            dates.time_bucket(F.col("finish"), 3600)
            - dates.time_bucket(F.col("start"), 3600),
        ).first()
    assert (elapsed_seconds, bucket_diff) == (3 * 3600, 3)
