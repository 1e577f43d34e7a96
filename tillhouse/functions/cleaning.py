"""Column-level cleaning rules that normalize raw values, shared by batch and streaming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import AMOUNT_TYPE, RATE_TYPE
from tillhouse.functions.parsing import parse_decimal, parse_integer

UNKNOWN_COUNTRY = "ZZ"
UNKNOWN = "unknown"

# Payment lifecycle statuses.
PENDING, SUCCESS, FAILED, REFUNDED = STATUSES = (
    "pending",
    "success",
    "failed",
    "refunded",
)
# Alternative statuses that payment processors use for refunds.
CHARGEBACK = "chargeback"
REFUND_ALIASES = ("refund", CHARGEBACK)


def code(text: Column) -> Column:
    """Trim spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def word(text: Column) -> Column:
    """Trim spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only spaces. Never returns null."""
    return text.isNull() | (F.trim(text) == "")


def country_code(text: Column) -> Column:
    """Normalize the country code, defaulting to ``ZZ`` if blank."""
    return F.when(is_blank(text), UNKNOWN_COUNTRY).otherwise(code(text))


def category(text: Column) -> Column:
    """Normalize the merchant category, defaulting to ``unknown`` if blank."""
    return F.when(is_blank(text), UNKNOWN).otherwise(word(text))


def payment_method(text: Column) -> Column:
    """Normalize the payment method. Nulls become ``unknown``; empty strings are preserved."""
    return F.coalesce(word(text), F.lit(UNKNOWN))


def status(text: Column) -> Column:
    """Normalize to one of the four statuses. Null or unrecognized values become ``failed``."""
    normalized = word(text)
    return (
        F.when(normalized.isin(*STATUSES), normalized)
        .when(normalized.isin(*REFUND_ALIASES), REFUNDED)
        .otherwise(FAILED)
    )


def amount(text: Column) -> Column:
    """Parse the amount and round to cents. Missing, invalid or overflowing values become 0.00."""
    return F.coalesce(parse_decimal(text, AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))


def exchange_rate(text: Column) -> Column:
    """Parse an exchange rate (USD per currency unit) to six decimal places."""
    return parse_decimal(text, RATE_TYPE)


def vip_level(text: Column) -> Column:
    """Parse the VIP level, defaulting to 0 if missing or invalid."""
    return F.coalesce(parse_integer(text), F.lit(0))


def is_paid_before_created(created_at: Column, paid_at: Column) -> Column:
    """Check whether ``paid_at`` precedes ``created_at``. Never returns null."""
    return F.coalesce(paid_at < created_at, F.lit(False))
