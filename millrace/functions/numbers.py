"""Arithmetic and numeric aggregates with well-defined edge-case behaviour."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, try_divide, when


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Uses comparisons to allow predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the quotient as a 64-bit integer, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def sum_or_zero(value: Column | str) -> Column:
    """Return the group's sum, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def rounded_mean(value: Column | str, decimals: int = 2) -> Column:
    """Return the group's mean of 32-bit integers as a decimal, rounded half away from zero.

    Uses decimal division because floating-point error can round a tie in the wrong direction.
    """
    mean = try_divide(F.sum(value).cast("decimal(19,0)"), count(value))
    return mean.cast(f"decimal({10 + decimals},{decimals})")
