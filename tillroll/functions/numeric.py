"""Numeric rules: half-to-even rounding and null-safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, NumPy style.

    The value is scaled first, rounded to an integer and scaled back, so
    140.39 / 2 gives 70.19 (the scaled double is just below the tie) where
    Spark's ``round`` and ``bround`` on the unscaled value give 70.2.
    """
    scale = float(10**digits)
    return F.bround(col.cast("double") * F.lit(scale), 0) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as double; null when the denominator is 0 or null."""
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))


def money(col: Column) -> Column:
    """Exact decimal money sum turned into a double for output."""
    return col.cast("double")
