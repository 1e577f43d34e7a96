"""Tests for network risk (against a brute-force reference) and anomaly scores on synthetic data."""

import datetime
import math
import random
import re
import statistics
from collections import defaultdict

import pytest

from tests.helpers import (
    NO_BROADCAST_CONF,
    collect_by_key,
    create_df,
    get_query_plan,
    collect_rows,
    fetch_sql_rows,
)
from tests.samples import payment, write_tables
from tillhouse.operators import graph
from tillhouse.risk import anomalies, network, queries
from tillhouse.session import settings


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = [f"c{i}" for i in range(400)]
    random.Random(4).shuffle(chain)
    spokes = [f"s{i}" for i in range(300)]
    edges = [*zip(chain, chain[1:]), *(("hub", spoke) for spoke in spokes)]
    edges += [("x", "y"), ("y", "x"), ("alone", "alone")]
    edges_df = create_df(spark, edges, "a string, b string")
    components_df = graph.connected_components(edges_df)
    groups = defaultdict(set)
    for node, component in collect_by_key(components_df, "node", "component").items():
        groups[component].add(node)
    assert sorted(groups.values(), key=len) == [
        {"x", "y"},
        {"hub", *spokes},
        set(chain),
    ]


def compute_expected_exposure(payments: list[dict], iterations: int) -> dict:
    neighbours = defaultdict(set)
    chargebacks = defaultdict(list)
    for row in payments:
        if row["user_id"] and row["merchant_id"]:
            edge = ("user", row["user_id"]), ("merchant", row["merchant_id"])
            status = (row["status_raw"] or "").strip(" ").lower()
            for node, neighbour in (edge, edge[::-1]):
                neighbours[node].add(neighbour)
                chargebacks[node].append(status == "chargeback")
    base_rates = scores = {
        node: statistics.fmean(flags) for node, flags in chargebacks.items()
    }
    for _ in range(iterations):
        scores = {
            node: (base_rates[node] + statistics.fmean(scores[n] for n in adjacent)) / 2
            for node, adjacent in neighbours.items()
        }
    return {
        node: (len(neighbours[node]), base_rates[node], scores[node])
        for node in base_rates
    }


def assert_exposure(result_df, data_dir: str, iterations: int) -> None:
    expected = compute_expected_exposure(
        fetch_sql_rows(data_dir, "FROM silver_payments"), iterations
    )
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=1e-9)


def test_chargeback_exposure_matches_reference_after_ten_iterations(spark, small_dir):
    assert_exposure(queries.chargeback_exposure(spark, small_dir), small_dir, 10)


def test_salting_skewed_keys_does_not_change_exposure(
    spark, built, odd_dir, monkeypatch
):
    monkeypatch.setattr(graph, "ROWS_PER_SALT", 4)
    with settings(spark, NO_BROADCAST_CONF):
        assert_exposure(
            network.chargeback_exposure(built["silver_payments"], 3), odd_dir, 3
        )


def test_injected_anomalies_score_highest_with_expected_main_signal(spark, tmp_path):
    rng = random.Random(6)

    def build_typical_payment(payment_id, user, day, **overrides):
        timestamp = datetime.datetime(2024, 1, 1, 12) + datetime.timedelta(
            day, rng.randrange(3000)
        )
        defaults = {
            "amount": f"{rng.uniform(18, 22):.2f}",
            "created_at": str(timestamp),
        }
        return payment(
            payment_id,
            user_id=f"U{user}",
            merchant_id=f"M{user % 4}",
            **defaults | overrides,
        )

    outliers = [
        build_typical_payment("amount", 1, 61, amount="900"),
        build_typical_payment("place", 2, 61, country_code="XB"),
        build_typical_payment("time", 3, 61, created_at="2024-03-05 03:00:00"),
        *(
            build_typical_payment(
                f"pace {n}", 4, 61, created_at=f"2024-03-05 12:00:0{n}"
            )
            for n in range(6)
        ),
    ]
    payments = [
        build_typical_payment(f"P{user}-{day}", user, day)
        for user in range(20)
        for day in range(60)
    ] + outliers
    rates = [{"currency_code": "USD", "to_usd_rate": "1"}]
    data_dir = write_tables(tmp_path, raw_payments=payments, raw_currencies=rates)
    scores = collect_rows(queries.payment_anomaly_scores(spark, data_dir))
    top = sorted(scores, key=lambda row: row["anomaly_score"])[-len(outliers) :]
    assert len(scores) == len(payments)
    assert [row["main_signal"] for row in top] == [
        row["payment_id"].split()[0] for row in top
    ]


def test_every_edge_case_payment_gets_finite_scores(spark, built):
    inputs = built.get("priced_payments", "silver_users", "silver_merchants")
    columns = [f"{name}_score" for name in (*anomalies.SIGNALS, "anomaly")]
    with settings(spark, NO_BROADCAST_CONF):
        scores = collect_by_key(
            anomalies.anomaly_scores(*inputs), "payment_id", *columns
        )
    assert len(scores) == built["fct_payments"].count()
    assert all(0 <= score < math.inf for row in scores.values() for score in row)


def test_large_profile_joins_do_not_shuffle_derived_features(spark, built):
    inputs = built.get("priced_payments", "silver_users", "silver_merchants")
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(anomalies.anomaly_scores(*inputs))
    shuffled_columns = set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )
    assert "payment_id" in shuffled_columns
    assert not shuffled_columns & {"size", "day_part"}
