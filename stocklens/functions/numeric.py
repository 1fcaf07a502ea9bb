"""Rounding, clipping and ratio expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    greatest,
    least,
    lit,
    nullif,
    rint,
    signum,
    try_divide,
    when,
)

# A floating-point mean depends on summation order. Values within this tolerance of x.5 are
# treated as exactly x.5, so that rounding does not depend on how the rows were partitioned.
HALF_TOLERANCE = 1e-9


def round_even(value: Column, digits: int = 0) -> Column:
    """Scale, round half to even and scale back, as NumPy does."""
    scale = 10.0**digits
    return rint(value * scale) / scale


def round_mean_half_even(value: Column) -> Column:
    """Round a value derived from floating-point means to a whole number, with ties to even."""
    midpoint = floor(value).cast("double") + 0.5
    return rint(
        when(F.abs(value - midpoint) <= HALF_TOLERANCE, midpoint).otherwise(value)
    )


def round_mean_half_up(value: Column, digits: int) -> Column:
    """Round a floating-point mean to ``digits`` decimals, with ties away from zero."""
    return F.round(value + signum(value) * HALF_TOLERANCE, digits)


def clip_lower(value: Column, lower: float) -> Column:
    """Clip ``value`` to a minimum of ``lower``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower, lower).otherwise(value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to the range ``[lower, upper]``; nulls become ``lower``."""
    return least(greatest(value, lit(lower)), lit(upper))


def widen_integer(col_name: str) -> Column:
    """Cast an integer column to decimal to avoid overflow and rounding in products and sums."""
    return col(col_name).cast("decimal(38, 0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, dropping the remainder; null for a zero divisor."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def growth_rate(current: Column, previous: Column) -> Column:
    """Return the relative change from ``previous`` to ``current``; null if ``previous`` is zero."""
    return try_divide(current - previous, previous)


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite."""
    return F.abs(value) < float("inf")
