"""Unsupervised anomaly scoring of payments against user and merchant profiles.

Each user and merchant is profiled by amount, country and time of day. A payment is scored against
a leave-one-out profile, and sparse profiles are smoothed toward the global baseline. Each signal
is a negative log-likelihood, so the four signals can be summed into one score.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.cleaning import UNKNOWN_COUNTRY
from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

SIGNALS = ("amount", "place", "time", "pace")

# Smoothing pseudocount: the global prior has the weight of this many of a party's own payments.
PRIOR_PAYMENTS = 5
DAY_PARTS = 6
PACE_SLOT_SECONDS = 300
MIN_VARIANCE = 0.01


class _Baseline(NamedTuple):
    """Global statistics across all payments."""

    mean: float
    variance: float
    day_part_shares: list[float]
    slots: int
    payments: int


def anomaly_scores(
    payments: DataFrame, users: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return one row per payment with each signal's score, their sum and the top-scoring signal.

    Scores are never null or negative. Missing values contribute zero to the score.
    """
    materialize_compact = partial(materialize, compact=True)
    observations_df = materialize_compact(_prepare_observations(payments))
    features_df = _with_features(observations_df)
    baseline = _compute_baseline(features_df)
    master_dfs = {"user": users, "merchant": merchants}
    share = F.count(F.lit(1)) / max(baseline.payments, 1)
    country_shares_df = materialize(
        features_df.groupBy("country_code").agg(share.alias("country_share"))
    )
    lazy_profiles = [
        _build_profiles(features_df, df, party, country_shares_df)
        for party, df in master_dfs.items()
    ]
    *profile_dfs, high_velocity_df = run_concurrently(
        payments.sparkSession,
        materialize_compact,
        [*lazy_profiles, _find_high_velocity_slots(features_df, baseline)],
    )

    scored_df = lookup(
        features_df, high_velocity_df.drop("count"), ["user_id", "slot"], "payment_id"
    )
    scored_df = scored_df.select(*observations_df.columns, "excess")
    for party, profile_df in zip(master_dfs, profile_dfs):
        join_keys = [f"{party}_id", "country_code"]
        party_scores = [
            score.alias(f"{party}_{name}")
            for name, score in _anomaly_signals(baseline).items()
        ]
        joined_df = lookup(
            scored_df, profile_df, join_keys, "payment_id", sample_from=observations_df
        )
        scored_df = _with_features(joined_df).select(*scored_df.columns, *party_scores)

    # Assume each additional attempt in a burst is as unlikely as the first.
    high_velocity_count = high_velocity_df.agg(F.sum("count")).first()[0] or 0
    score_per_attempt = -math.log((high_velocity_count + 1) / (baseline.payments + 2))
    scores = {
        name: (F.zeroifnull(f"user_{name}") + F.zeroifnull(f"merchant_{name}")) / 2
        for name in SIGNALS[:-1]
    } | {"pace": F.zeroifnull("excess") * score_per_attempt}
    signal_scores = F.array(*(f"{name}_score" for name in SIGNALS))
    top_signal_position = F.array_position(
        signal_scores, F.array_max(signal_scores)
    ).cast("int")
    return scored_df.select(
        "payment_id",
        "user_id",
        "merchant_id",
        "created_at",
        "amount_usd",
        *(scores[name].alias(f"{name}_score") for name in SIGNALS),
    ).withColumns(
        {
            "anomaly_score": sum(F.col(f"{name}_score") for name in SIGNALS),
            "main_signal": F.element_at(F.lit(list(SIGNALS)), top_signal_position),
        }
    )


def _prepare_observations(payments: DataFrame) -> DataFrame:
    return payments.select(
        "payment_id",
        F.nullif("user_id", F.lit("")).alias("user_id"),
        F.nullif("merchant_id", F.lit("")).alias("merchant_id"),
        "country_code",
        "created_at",
        "amount_usd",
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add derived feature columns, which are cheaper to recompute than to store and shuffle."""
    return df.select(
        "*",
        F.log("amount_usd").alias("size"),
        F.floor(F.hour("created_at") * DAY_PARTS / 24).cast("int").alias("day_part"),
        dates.time_bucket(F.col("created_at"), PACE_SLOT_SECONDS).alias("slot"),
    )


def _day_part_counts() -> Column:
    return F.array(
        *(F.count_if(F.col("day_part") == day_part) for day_part in range(DAY_PARTS))
    )


def _compute_baseline(features_df: DataFrame) -> _Baseline:
    mean, variance, day_part_counts, slot_count, payment_count = features_df.agg(
        F.avg("size"),
        F.var_pop("size"),
        _day_part_counts(),
        F.max("slot") - F.min("slot") + 1,
        F.count(F.lit(1)),
    ).first()
    shares = [
        (count + 1) / (sum(day_part_counts) + DAY_PARTS) for count in day_part_counts
    ]
    return _Baseline(
        mean or 0.0, variance or 0.0, shares, slot_count or 1, payment_count
    )


def _build_profiles(
    features_df: DataFrame,
    master_df: DataFrame,
    party: str,
    country_shares_df: DataFrame,
) -> DataFrame:
    """Build one row per party and payment country, so a single join attaches the full profile."""
    key = f"{party}_id"
    identified_df = features_df.dropna(subset=[key])
    home_countries_df = broadcast_if_small(
        master_df.select(key, F.col("country_code").alias("home"))
    )
    party_stats_df = identified_df.groupBy(key).agg(
        F.count(F.lit(1)).alias("everywhere"),
        F.count("size").alias("sizes"),
        F.sum("size").alias("size_sum"),
        F.sum(F.col("size") ** 2).alias("size_squares"),
        F.count("day_part").alias("timed"),
        _day_part_counts().alias("day_parts"),
    )
    country_counts_df = identified_df.groupBy(key, "country_code").agg(
        F.count(F.lit(1)).alias("here")
    )
    country_counts_df = lookup(
        country_counts_df, country_shares_df, ["country_code"], key
    )
    return country_counts_df.join(
        party_stats_df.join(home_countries_df, key, "left"), key
    )


def _anomaly_signals(baseline: _Baseline) -> dict[str, Column]:
    """Build the amount, place and time score expressions for payments joined to a party's profile."""

    def smoothed_mean(
        leave_one_out_sum: Column, count_column: str, prior: Column | float
    ) -> Column:
        return (leave_one_out_sum + PRIOR_PAYMENTS * prior) / (
            F.col(count_column) - 1 + PRIOR_PAYMENTS
        )

    log_amount = F.col("size")
    day_part = F.col("day_part")
    country = F.col("country_code")
    mean = smoothed_mean(F.col("size_sum") - log_amount, "sizes", baseline.mean)
    mean_square = smoothed_mean(
        F.col("size_squares") - log_amount**2,
        "sizes",
        baseline.variance + baseline.mean**2,
    )
    variance = F.greatest(mean_square - mean**2, F.lit(MIN_VARIANCE))

    is_home_country = country.eqNullSafe(F.col("home")).cast("int")
    country_prob = smoothed_mean(
        F.col("here") - 1, "everywhere", (is_home_country + F.col("country_share")) / 2
    )
    day_part_prior = F.get(F.lit(baseline.day_part_shares), day_part)
    day_part_prob = smoothed_mean(
        F.get("day_parts", day_part) - 1, "timed", day_part_prior
    )
    return {
        "amount": (log_amount - mean) ** 2 / (2 * variance),
        "place": F.when(country != UNKNOWN_COUNTRY, F.abs(F.log(country_prob))),
        "time": F.abs(F.log(day_part_prob)),
    }


def _find_high_velocity_slots(features_df: DataFrame, baseline: _Baseline) -> DataFrame:
    """Find time slots around which a user made more attempts than their average rate predicts."""
    slot_counts_df = (
        features_df.dropna(subset=["user_id", "slot"])
        .groupBy("user_id", "slot")
        .count()
    )
    # Window partitions are bounded by the number of time slots, even for very active users.
    user_window = Window.partitionBy("user_id")
    nearby_attempts = (
        F.sum("count").over(user_window.orderBy("slot").rangeBetween(-1, 1)) - 1
    )
    expected_attempts = (F.sum("count").over(user_window) - 1) * min(
        1.0, 3 / baseline.slots
    )
    excess = (nearby_attempts - expected_attempts) / F.sqrt(1 + expected_attempts)
    return slot_counts_df.withColumn("excess", excess).filter(F.col("excess") > 0)
