"""Exact arithmetic on monetary amounts.

A sum of doubles depends on summation order, and therefore on partitioning: two equal totals
could rank differently between runs. Amounts are summed as decimals instead, and a mean is stored
as a sum and a count to avoid losing precision in division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, when

_AMOUNT_TYPE = "decimal(18,4)"
_MAX_PRECISION_TYPE = "decimal(38,4)"


def to_decimal(amount: Column) -> Column:
    """Cast an amount to a decimal rounded to four places; null on NaN, infinity or overflow."""
    return amount.try_cast(_AMOUNT_TYPE)


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount to two places, with ties away from zero (HALF_UP)."""
    return F.round(amount, 2)


def shown(amount: Column) -> Column:
    """Round a decimal amount to two places and cast it to double for reporting."""
    return round_to_cents(amount).cast("double")


def compare_to_mean(value: Column, total: Column, count: Column) -> Column:
    """Return a positive, zero or negative number when ``value`` is above, at or below the mean."""
    return (value * count).cast(_MAX_PRECISION_TYPE) - total.cast(_MAX_PRECISION_TYPE)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded once to two places, with ties away from zero (HALF_UP).

    ``round(avg(x), 2)`` rounds twice, so it is a cent off for means just below a half-cent boundary.
    """
    rounding_offset = when(total < 0, -count).otherwise(count)
    cents = call_function(
        "div", total * 200 + rounding_offset, nullif(count, lit(0)) * 2
    )
    return cents * lit(Decimal("0.01"))
