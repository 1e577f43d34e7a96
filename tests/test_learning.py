"""Tests evaluating the ML models against simple baselines on a holdout period."""

import datetime
import statistics
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_by_key, create_df, collect_rows, fetch_sql_rows
from tillhouse.functions import dates
from tillhouse.learning import failure, forecast, queries, segments
from tillhouse.learning.queries import CUTOFF_DATE


def compute_roc_auc(scores: list[float], labels: list[bool]) -> float:
    positives = sum(labels)
    negatives = labels.count(False)
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_failure_model_matches_payment_method_baseline_auc_and_is_calibrated(
    spark, medium_dir
):
    labeled_rows = fetch_sql_rows(
        medium_dir,
        "FROM priced_payments WHERE succeeded + failed = 1 AND date_day NOTNULL",
    )
    train_labels_by_method = defaultdict(list)
    for row in labeled_rows:
        if row["date_day"] < CUTOFF_DATE:
            train_labels_by_method[row["payment_method"]].append(row["failed"])
    base_rate = statistics.mean(
        label for labels in train_labels_by_method.values() for label in labels
    )
    failure_rates = {
        method: statistics.mean(labels)
        for method, labels in train_labels_by_method.items()
    }
    holdout_rows = [row for row in labeled_rows if row["date_day"] >= CUTOFF_DATE]

    scored_df = queries.payment_failure_model(spark, medium_dir)
    scores = collect_by_key(scored_df, "payment_id", "failed", "failure_probability")
    labels, predictions = map(
        list, zip(*(scores[row["payment_id"]] for row in holdout_rows))
    )
    baseline = [
        failure_rates.get(row["payment_method"], base_rate) for row in holdout_rows
    ]
    assert len(scores) == len(holdout_rows) > 2000
    assert labels == [bool(row["failed"]) for row in holdout_rows]
    assert (
        compute_roc_auc(predictions, labels) >= compute_roc_auc(baseline, labels) - 0.01
    )
    assert statistics.mean(predictions) == pytest.approx(base_rate, abs=0.04)


def test_holdout_labels_do_not_leak_into_predictions(built):
    payments_df, *dimension_dfs = built.get(
        "priced_payments", "silver_users", "silver_merchants"
    )
    is_holdout_success = (dates.to_date("created_at") >= F.lit(CUTOFF_DATE)) & (
        F.col("status") == "success"
    )
    relabeled_df = payments_df.withColumn(
        "status", F.when(is_holdout_success, "failed").otherwise(F.col("status"))
    )

    def predict(df):
        risks_df = failure.failure_probabilities(df, *dimension_dfs, CUTOFF_DATE)
        forecast_rows = forecast.forecast_gmv(df, CUTOFF_DATE).collect()
        forecasts = {row[:2]: row.forecast_gmv_usd for row in forecast_rows}
        return collect_by_key(risks_df, "payment_id", "failure_probability"), forecasts

    (risks, gmv), (relabeled_risks, relabeled_gmv) = predict(payments_df), predict(
        relabeled_df
    )
    assert risks == pytest.approx(relabeled_risks) and gmv == pytest.approx(
        relabeled_gmv
    )
    assert risks and all(0 <= value <= 1 for value in risks.values())
    assert gmv and all(0 <= value < np.inf for value in gmv.values())


def test_failure_probability_defaults_to_half_without_training_data(built):
    input_dfs = built.get("priced_payments", "silver_users", "silver_merchants")
    scored_df = failure.failure_probabilities(*input_dfs, datetime.date(2000, 1, 1))
    assert {row["failure_probability"] for row in collect_rows(scored_df)} == {0.5}


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    daily_gmv_sql = "SELECT country_code, date_day, sum(earned) AS gmv FROM priced_payments GROUP BY ALL"
    daily_totals = fetch_sql_rows(medium_dir, daily_gmv_sql)
    gmv = {
        (row["country_code"], row["date_day"]): row["gmv"] or 0 for row in daily_totals
    }
    countries = {country for country, day in gmv if day and day < CUTOFF_DATE}
    forecast_rows = collect_rows(queries.gmv_forecast(spark, medium_dir))
    assert len(forecast_rows) == 14 * len(countries)

    forecast_error = baseline_error = 0
    for row in forecast_rows:
        country, day, actual = (
            row["country_code"],
            row["date_day"],
            row["actual_gmv_usd"],
        )
        baseline_date = CUTOFF_DATE + datetime.timedelta(
            (day - CUTOFF_DATE).days % 7 - 7
        )
        assert actual == gmv.get((country, day), 0)
        forecast_error += abs(row["forecast_gmv_usd"] - float(actual))
        baseline_error += abs(gmv.get((country, baseline_date), 0) - actual)
    assert forecast_error <= baseline_error


def test_country_with_short_history_is_forecast_from_its_own_date_range(spark):
    weekly_pattern = [100, 100, 100, 100, 120, 150, 80]
    rows = [
        (
            country,
            datetime.datetime(2024, 4, 1) + datetime.timedelta(offset),
            "success",
            Decimal(usd),
        )
        for country, start_offset, scale in (("old", -152, 1), ("new", -31, 3))
        for offset in range(start_offset, 14)
        for usd in [scale * weekly_pattern[offset % 7]]
    ]
    schema = "country_code string, created_at timestamp_ntz, status string, amount_usd decimal"
    forecast_rows = collect_rows(
        forecast.forecast_gmv(create_df(spark, rows, schema), CUTOFF_DATE)
    )
    actuals = [float(row["actual_gmv_usd"]) for row in forecast_rows]
    assert len(forecast_rows) == 28
    assert [row["forecast_gmv_usd"] for row in forecast_rows] == pytest.approx(
        actuals, rel=0.02
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_best_kmeans_cost(points: np.ndarray, restarts: int = 20) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def test_segments_are_close_to_best_kmeans_clustering(spark, medium_dir):
    users = collect_rows(queries.user_segments(spark, medium_dir))
    paying_users_sql = (
        "FROM user_payment_profile WHERE recency_days NOTNULL AND gmv_usd > 0"
    )
    assert len(users) == len(fetch_sql_rows(medium_dir, paying_users_sql))

    log_features = np.log1p(
        [[float(user[name]) for name in segments.RFM_FEATURES] for user in users]
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = np.array([user["segment"] for user in users]) - 1
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 1.2 * compute_best_kmeans_cost(
        points
    )


@pytest.mark.parametrize("spends", [[], [5, 5, 5], [5, 5, 70, 70, 900]])
def test_one_segment_per_distinct_point_when_fewer_points_than_clusters(spark, spends):
    users = [(f"U{i}", 3, 1, Decimal(spend)) for i, spend in enumerate(spends)]
    users += [("never paid", None, 0, Decimal(0)), ("in debt", 1, 1, Decimal(-4))]
    schema = "user_id string, recency_days int, success_payments bigint, gmv_usd decimal(38,2)"
    segment_by_user = collect_by_key(
        segments.segment_users(create_df(spark, users, schema)), "user_id", "segment"
    )
    distinct_spends = sorted(set(spends))
    assert segment_by_user == {
        f"U{i}": distinct_spends.index(spend) + 1 for i, spend in enumerate(spends)
    }
