"""Strict integer parsing and exact integer arithmetic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``int`` or ``bigint``, returning null if invalid.

    Leading and trailing characters up to U+0020 are allowed. DEL is rejected explicitly because
    Spark's cast would also trim it.
    """
    return F.when(~text.contains("\x7f"), text.try_cast(integer_type))


def truncating_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down, without converting to floating point."""
    return truncating_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def exceeds_mean(
    value: Column, total: Column, count: Column, weight: float | Fraction
) -> Column:
    """Check whether ``value > weight * total / count`` using exact arithmetic."""
    ratio = Fraction(str(weight))
    scaled_value = value.cast("decimal(19,0)") * count * ratio.denominator
    return scaled_value > total.cast("decimal(19,0)") * ratio.numerator
