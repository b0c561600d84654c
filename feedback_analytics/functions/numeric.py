"""Numeric column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to `digits` decimals, halves to even, as NumPy rounds columns.

    Scaling and `rint` reproduce NumPy exactly on values such as 0.125 * 100,
    where Spark's `bround` on the decimal expansion would disagree.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct(part: Column, whole: Column) -> Column:
    """part / whole * 100, in that order; null when whole is 0 or null (never throws)."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def count_where(cond: Column) -> Column:
    """Number of rows where `cond` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def exact_sum(col: Column | str) -> Column:
    """Sum of the non-null values, the same in any order of rows and on any number of tasks.

    Doubles are added as decimals with 8 places. Values too large for that (from 1e20) are
    added as they are. Null when there is no value.
    """
    c = F.col(col) if isinstance(col, str) else col
    value = c.try_cast("decimal(28,8)")
    exact, large = F.sum(value).cast("double"), F.sum(F.when(value.isNull(), c))
    return F.coalesce(exact + large, exact, large)


def exact_avg(col: Column | str) -> Column:
    """Mean of the non-null values by `exact_sum`."""
    return F.try_divide(exact_sum(col), F.count(col))


def sum_or_zero(col: Column | str) -> Column:
    """`exact_sum`, or 0 when there is no value."""
    return F.coalesce(exact_sum(col), F.lit(0.0))
