"""Exact decimal arithmetic for amounts and ratios. Rounding is HALF_UP (ties away from zero)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(38,2)"

# Fits any sum of amounts while leaving headroom to scale up without precision loss.
_OPERAND_TYPE = "decimal(30,2)"


def to_usd(amount: Column, rate: Column) -> Column:
    """Convert an amount to USD, rounded to cents. Returns null on a missing rate or overflow."""
    return (amount * rate).try_cast(AMOUNT_TYPE)


def total(amount: Column | str) -> Column:
    """Sum amounts, ignoring nulls. Returns null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null total with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def sum_converted(amount: Column, rate: Column) -> Column:
    """Sum ``amount * rate``, rounding to cents only after aggregation.

    ``amount`` may be pre-aggregated. It is multiplied as integer cents because Spark reduces the
    scale of a high-precision product to six, and this product would need a scale of eight.
    """
    cents = (amount.cast(_OPERAND_TYPE) * 100).cast("decimal(30,0)")
    return (F.round(F.sum(cents * rate)) / 100).cast(TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the quotient as a double rounded to ``scale`` places, or null on division by zero.

    The quotient is truncated to one extra decimal place before rounding. Plain decimal division
    would round twice, and floating point cannot distinguish an exact tie from nearby values.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = numerator.cast(_OPERAND_TYPE) * scale_factor
    divisor = denominator.cast(_OPERAND_TYPE)
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(truncated, -1).cast("double") / scale_factor


def prorate(amount: Column, part: Column, whole: Column) -> Column:
    """Return ``amount * part / whole`` truncated to cents, or null if ``whole`` is 0."""
    cents = (amount.cast(_OPERAND_TYPE) * 100).cast("decimal(30,0)") * part
    return (F.try_divide(cents - F.try_mod(cents, whole), whole) / 100).cast(TOTAL_TYPE)


def percent(part: Column, whole: Column, scale: int) -> Column:
    """Return ``part`` as a percentage of ``whole``."""
    return ratio(part.cast(_OPERAND_TYPE) * 100, whole, scale)


def difference(left: Column, right: Column) -> Column:
    """Return ``left - right``, or null if either total is null."""
    return (left.cast(_OPERAND_TYPE) - right.cast(_OPERAND_TYPE)).cast(TOTAL_TYPE)


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of the previous value, rounded to four decimal places."""
    return ratio(difference(current, previous), previous, 4)
