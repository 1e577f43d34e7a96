"""KPI trends and period-over-period comparisons by calendar period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates, metrics, money
from tillhouse.functions.cleaning import SUCCESS
from tillhouse.layers import gold, marts
from tillhouse.sources.scratch import materialize


def monthly_kpi(payments: DataFrame) -> DataFrame:
    """Compute KPIs and month-over-month GMV change per calendar month, excluding undated rows."""
    monthly_metrics = (
        payments.dropna(subset=["created_at"])
        .groupBy(F.trunc(dates.to_date("created_at"), "month").alias("month_start"))
        .agg(
            metrics.payments().alias("total_payments"),
            metrics.gmv_or_zero().alias("gmv_usd"),
            metrics.net_gmv_or_zero().alias("net_gmv_usd"),
            metrics.success_rate().alias("success_rate"),
            metrics.failure_rate().alias("failure_rate"),
            metrics.refund_rate().alias("refund_rate"),
            metrics.average_amount(
                metrics.gmv_or_zero(), metrics.payments(SUCCESS)
            ).alias("avg_order_value_usd"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per month.
    prev_month_window = Window.orderBy(
        dates.month_index(F.col("month_start"))
    ).rangeBetween(-1, -1)
    prev_gmv = F.max("gmv_usd").over(prev_month_window)
    return monthly_metrics.withColumn(
        "gmv_mom_pct", money.relative_change(F.col("gmv_usd"), prev_gmv)
    )


def calendar_kpi(payments: DataFrame) -> DataFrame:
    """Compute daily GMV on a date spine, so days without payments do not shift the lag offsets.

    The moving average is null until seven days of data are available.
    """
    daily_totals = materialize(
        payments.groupBy(marts.created_day()).agg(
            metrics.payments().alias("total_payments"), metrics.gmv().alias("gmv_usd")
        )
    )
    gap_filled_totals = (
        gold.build_date_spine(daily_totals)
        .join(daily_totals, "date_day", "left")
        .select(
            "date_day",
            F.zeroifnull("total_payments").alias("total_payments"),
            money.zero_if_null("gmv_usd").alias("gmv_usd"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per day.
    date_window = Window.orderBy("date_day")
    gmv = F.col("gmv_usd")

    def lag_gmv(days: int) -> Column:
        return F.lag(gmv, days).over(date_window)

    moving_avg = metrics.average_amount(
        F.sum(gmv).over(date_window.rowsBetween(-6, 0)), F.lit(7)
    )
    return gap_filled_totals.withColumns(
        {
            "gmv_7d_avg": F.when(lag_gmv(6).isNotNull(), moving_avg),
            "gmv_dod_pct": money.relative_change(gmv, lag_gmv(1)),
            "gmv_wow_pct": money.relative_change(gmv, lag_gmv(7)),
        }
    )


def gmv_bridge(payments: DataFrame) -> DataFrame:
    """Decompose each country's monthly GMV change into traffic, conversion and order value effects.

    GMV = attempts * success rate * order value. The factors are substituted sequentially in that
    order, so their effects sum to the total change, to the cent. The entire change is attributed
    to traffic when a country is new or becomes inactive, and to conversion when it has successes
    after a month of only failures. For every month but the first, a country has a row if it has
    payments in that month or the previous one.
    """
    month = F.col("month_start")
    metrics_struct = F.struct(
        metrics.payments().alias("attempts"),
        metrics.payments(SUCCESS).alias("successes"),
        metrics.gmv_or_zero().alias("gmv"),
    )
    monthly_metrics = materialize(
        payments.dropna(subset=["created_at"])
        .groupBy(
            "country_code",
            F.trunc(dates.to_date("created_at"), "month").alias("month_start"),
        )
        .agg(metrics_struct.alias("now"))
    )
    prev_month_metrics = monthly_metrics.select(
        "country_code",
        F.add_months(month, 1).alias("month_start"),
        F.col("now").alias("then"),
    )
    first_month, last_month = (
        monthly_metrics.agg(agg_fn(month)).scalar() for agg_fn in (F.min, F.max)
    )
    prev_gmv = money.zero_if_null("then.gmv")
    current_gmv = money.zero_if_null("now.gmv")

    def scale_prev_gmv(count_field: str) -> Column:
        scaled_gmv = money.prorate(
            prev_gmv, F.zeroifnull(f"now.{count_field}"), F.col(f"then.{count_field}")
        )
        return F.coalesce(scaled_gmv, current_gmv)

    return (
        monthly_metrics.join(
            prev_month_metrics, ["country_code", "month_start"], "full"
        )
        .filter((month > first_month) & (month <= last_month))
        .withColumns(
            {
                "traffic": scale_prev_gmv("attempts"),
                "conversion": scale_prev_gmv("successes"),
            }
        )
        .select(
            "country_code",
            month,
            current_gmv.alias("gmv_usd"),
            prev_gmv.alias("gmv_prev_month"),
            money.difference(F.col("traffic"), prev_gmv).alias("traffic_effect_usd"),
            money.difference(F.col("conversion"), F.col("traffic")).alias(
                "conversion_effect_usd"
            ),
            money.difference(current_gmv, F.col("conversion")).alias(
                "order_value_effect_usd"
            ),
        )
    )
