"""Small column expressions used everywhere.

All of them stay inside Spark's JVM expressions, so they compile into
whole-stage code and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

INF = float("inf")


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` that is NULL on a zero or NULL denominator instead of raising."""
    return F.try_divide(num, den)


def finite(c: Column) -> Column:
    """True when ``c`` is a non-null, non-NaN, non-infinite number."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c: Column) -> Column:
    """``c`` with NaN and +/-infinity turned into NULL."""
    return F.when(finite(c), c)


def flag(cond: Column) -> Column:
    """A 0/1 integer flag; a NULL condition gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def series_window(keys: Sequence[str], order: str = "ts") -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(order)


def trailing(keys: Sequence[str], n: int, order: str = "ts") -> WindowSpec:
    """The last ``n`` rows of a series up to and including the current row."""
    return series_window(keys, order).rowsBetween(-(n - 1), 0)


def running(keys: Sequence[str], order: str = "ts") -> WindowSpec:
    """All rows of a series up to and including the current row."""
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
