"""Metric definitions shared by all marts, reports and streaming jobs.

Metrics aggregate rows with a cleaned ``status``. Monetary metrics also require ``amount_usd``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.cleaning import FAILED, REFUNDED, SUCCESS
from tillhouse.functions.reuse import built_once


@built_once
def has_status(status: str) -> Column:
    """Check whether the row has the given cleaned status."""
    return F.col("status") == status


def payments(status: str | None = None) -> Column:
    """Count payments, optionally filtered by status."""
    return F.count_if(has_status(status)) if status else F.count(F.lit(1))


def status_counts() -> list[Column]:
    """Return the total, success, failure and refund counts common to all time series."""
    return [
        payments().alias("total_payments"),
        payments(SUCCESS).alias("success_payments"),
        payments(FAILED).alias("failed_payments"),
        payments(REFUNDED).alias("refund_payments"),
    ]


@built_once
def _usd(status: str) -> Column:
    return money.total(F.when(has_status(status), F.col("amount_usd")).otherwise(0))


def gmv() -> Column:
    """Sum successful payments in USD.

    Returns null only if the group consists entirely of successful payments with no exchange rate.
    """
    return _usd(SUCCESS)


def refunds() -> Column:
    """Sum refunds in USD, keeping their positive sign. Null handling matches :func:`gmv`."""
    return _usd(REFUNDED)


def net_gmv() -> Column:
    """Return GMV minus refunds, or null if either is null."""
    return money.difference(gmv(), refunds())


def gmv_or_zero() -> Column:
    """Return GMV for payments with an exchange rate, defaulting to zero."""
    return money.zero_if_null(gmv())


def refunds_or_zero() -> Column:
    """Return the USD total of refunds with an exchange rate, defaulting to zero."""
    return money.zero_if_null(refunds())


def net_gmv_or_zero() -> Column:
    """Return net GMV for payments with an exchange rate. Never returns null."""
    return money.difference(gmv_or_zero(), refunds_or_zero())


def rate(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, rounded to four decimal places."""
    return money.ratio(numerator, denominator, 4)


def average_amount(amount: Column, count: Column) -> Column:
    """Return the average amount per payment, user or day, rounded to two decimal places."""
    return money.ratio(amount, count, 2)


@built_once
def success_rate() -> Column:
    """Return the ratio of successful payments to all payments."""
    return rate(payments(SUCCESS), payments())


@built_once
def failure_rate() -> Column:
    """Return the ratio of failed payments to all payments."""
    return rate(payments(FAILED), payments())


@built_once
def refund_rate() -> Column:
    """Return refunds per successful payment. Refunds are separate rows, so this can exceed 1."""
    return rate(payments(REFUNDED), payments(SUCCESS))
