"""Registry of analyses and streaming jobs that can be run by name on an existing warehouse."""

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    cube,
    customers,
    estimates,
    exchange,
    merchants,
    orders,
    trends,
)
from tillhouse.layers import rates
from tillhouse.learning import failure, forecast, segments
from tillhouse.plans.changes import all_raw_payments
from tillhouse.plans.deliveries import RATE_DELIVERIES
from tillhouse.plans.models import Models
from tillhouse.quality import audits, rules
from tillhouse.risk import anomalies, network
from tillhouse.sources.schemas import USER_COLUMNS
from tillhouse.streaming import bursts, dashboards, retries

_RAW = "bronze_payments"
_CLEANED = "silver_payments"
_PRICED = "priced_payments"
_USERS, _MERCHANTS = _PARTIES = ("dim_user", "silver_merchants")
_CURRENCIES = "dim_currency"
_PERIODS = "dim_currency_rate"
_SNAPSHOTS = "bronze_currency_rates"


def _compute_segments(payments: DataFrame, users: DataFrame) -> DataFrame:
    return segments.segment_users(customers.payment_profiles(payments, users))


def _compute_fx_impact(
    payments: DataFrame, currencies: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compare both rate strategies, using fixed rates as the baseline whichever is configured."""
    priced = rates.priced_payments(payments, currencies)
    return exchange.compute_fx_impact_by_currency(priced, currencies, periods)


# Analysis name -> (compute function, *input models).
ANALYSES = {
    "monthly_kpi": (trends.monthly_kpi, _PRICED),
    "daily_kpi_calendar": (trends.calendar_kpi, _PRICED),
    "monthly_gmv_bridge": (trends.gmv_bridge, _PRICED),
    "star_gmv_cube": (cube.gmv_cube, _PRICED, *_PARTIES),
    "daily_country_gmv": (
        exchange.daily_country_gmv,
        _CLEANED,
        *_PARTIES,
        _CURRENCIES,
        _PERIODS,
    ),
    "fx_unmatched_payments": (exchange.unmatched_payments, _CLEANED, _PERIODS),
    "fx_impact_by_currency": (_compute_fx_impact, _CLEANED, _CURRENCIES, _PERIODS),
    "top_merchants_by_country": (merchants.top_by_country, _PRICED, _MERCHANTS),
    "merchant_gmv_concentration": (merchants.concentration, _PRICED, _MERCHANTS),
    "merchant_weekly_drop_alerts": (merchants.weekly_drops, _PRICED, _MERCHANTS),
    "merchant_daily_ledger": (merchants.daily_ledger, _PRICED, _MERCHANTS),
    "user_payment_profile": (customers.payment_profiles, _PRICED, _USERS),
    "user_cohort_retention": (customers.cohort_retention, _PRICED, _USERS),
    "user_growth_accounting": (customers.growth_accounting, _CLEANED),
    "user_segments": (_compute_segments, _PRICED, _USERS),
    "cross_border_flows": (customers.cross_border_flows, _PRICED, _USERS),
    "vip_gmv_point_in_time": (
        customers.tier_gmv_then_and_now,
        _PRICED,
        "dim_user_history",
    ),
    "order_payment_funnel": (orders.order_funnel, _CLEANED),
    "pending_payment_ageing": (orders.pending_ageing, _PRICED),
    "refund_original_matching": (orders.match_refunds, _CLEANED),
    "settlement_time_percentiles": (orders.settlement_percentiles, _CLEANED),
    "approx_rolling_paying_users": (estimates.rolling_paying_users, _CLEANED),
    "approx_amount_quantiles": (estimates.amount_quantiles, _PRICED),
    "approx_heavy_merchants": (estimates.heavy_merchants, _RAW),
    "cleaning_audit_by_day": (audits.cleaning_by_day, _RAW),
    "duplicate_payment_conflicts": (audits.duplicate_conflicts, _RAW),
    "double_charge_suspects": (audits.double_charges, _CLEANED),
    "audit_sample": (audits.stratified_sample, _CLEANED),
    "check_country_currency": (rules.unusual_currencies, _CLEANED),
    "check_party_timeline": (rules.premature_payments, _CLEANED, *_PARTIES),
    "check_rate_snapshots": (rules.doubtful_rates, _CLEANED, _PERIODS, _SNAPSHOTS),
    "linked_accounts": (network.linked_accounts, _CLEANED),
    "chargeback_exposure": (network.chargeback_exposure, _CLEANED),
    "payment_anomaly_scores": (anomalies.anomaly_scores, _PRICED, *_PARTIES),
}

# Predictions also take a ``cutoff`` date and train on the data before it.
PREDICTIONS = {
    "payment_failure_model": (failure.failure_probabilities, _PRICED, *_PARTIES),
    "gmv_forecast": (forecast.forecast_gmv, _PRICED),
}

# Streaming jobs on the ingested feed: name -> (start function, current result reader).
STREAMING_JOBS = {
    "minute_kpi": (dashboards.start_minute_kpi, dashboards.MINUTE_KPI.read),
    "category_gmv": (dashboards.start_category_gmv, dashboards.CATEGORY_GMV.read),
    "channel_failure_alerts": (
        dashboards.start_channel_alerts,
        dashboards.CHANNEL_ALERTS.read,
    ),
    "feed_health": (dashboards.start_feed_health, dashboards.FEED_HEALTH.read),
    "user_bursts": (bursts.start_user_runs, bursts.read_bursts),
    "retry_matching": (retries.start_retry_matching, retries.read_matches),
}


def run_analysis(models: Models, name: str, **options) -> DataFrame:
    """Run an analysis or prediction and overwrite its table in the ``analytics`` namespace.

    Inputs reflect merged deliveries and files, user updates, and the fact table's rate strategy.
    """

    def read_input(model: str) -> DataFrame:
        if model == _USERS:
            return models[model].select(*USER_COLUMNS)
        if model == _SNAPSHOTS and models.warehouse.has(RATE_DELIVERIES):
            return models[model].union(
                models.warehouse.read(RATE_DELIVERIES).drop("delivered_on")
            )
        return all_raw_payments(models) if model == _RAW else models[model]

    compute, *inputs = (ANALYSES | PREDICTIONS)[name]
    return models.warehouse.replace(
        f"analytics.{name}", compute(*map(read_input, inputs), **options)
    )
