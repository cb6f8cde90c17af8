"""Exact rounding, half away from zero, on integer numerators.

Means are taken from integer sums and counts, and the rounded value is computed with
integer division, so a value such as 90.8745 never lands on the wrong side of a tie
the way a binary double can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_round(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator) half away from zero, as a bigint.

    NULL when the denominator is NULL or 0.
    """
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    magnitude = F.floor((F.abs(n) * 2 + d) / (d * 2)).cast("bigint")
    return F.when(d.isNotNull() & (d != 0), F.when(n < 0, -magnitude).otherwise(magnitude))


def mean_rounded(total: Column, count: Column, scale: int, unit_divisor: int = 1) -> Column:
    """Mean of integer values (``total`` / ``count``) expressed in units of
    ``unit_divisor`` and rounded to ``scale`` decimals, as a double.

    Example: lap totals in milliseconds, ``unit_divisor=1000`` and ``scale=3`` give
    the mean in seconds to the millisecond.
    """
    factor = 10**scale
    if factor >= unit_divisor:
        scaled = div_round(total * F.lit(factor // unit_divisor), count)
    else:
        scaled = div_round(total, count * F.lit(unit_divisor // factor))
    return scaled.cast("double") / F.lit(float(factor))


def round_half_away(value: Column) -> Column:
    """Nearest integer of a non-integral double that is exact in binary (quarters,
    halves), ties away from zero, as a bigint."""
    return F.when(value < 0, -F.floor(-value + 0.5)).otherwise(F.floor(value + 0.5)).cast("bigint")
