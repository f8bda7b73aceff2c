"""Exact sums and means, and fixed-point casts.

Silver measures carry at most two decimals.  Summing them as doubles would make
totals depend on the order rows reach an aggregate, so totals are summed as
decimals (exact, order-free) and converted to double once at the end.  A value
that is not finite (NaN, infinity) or too large for the decimal falls back to
the plain double aggregate for its group, which keeps IEEE semantics: one NaN
makes the group's sum and mean NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_EXACT = DecimalType(30, 2)


def _not_exact(c: Column) -> Column:
    return F.count_if(c.isNotNull() & c.try_cast(_EXACT).isNull())


def exact_sum(c: Column) -> Column:
    """Sum of a two-decimal double column; nulls skipped, null when all null."""
    return F.when(_not_exact(c) > 0, F.sum(c)).otherwise(F.sum(c.try_cast(_EXACT)).cast("double"))


def exact_mean(c: Column, window: WindowSpec | None = None) -> Column:
    """Mean of a two-decimal double column, each non-null row weighing once;
    of a group, or of each row's ``window``.

    The exact decimal sum is divided by the count in decimal arithmetic (20
    decimal places) and rounded to a double once, so 0.21 / 3 gives 0.07.
    """
    def over(aggregate: Column) -> Column:
        return aggregate.over(window) if window else aggregate

    total, count = over(F.sum(c.try_cast(_EXACT))).try_cast(DecimalType(20, 2)), over(F.count(c))
    exact = F.try_divide(total, count.cast(DecimalType(20, 0))).cast("double")
    fallback = (over(_not_exact(c)) > 0) | (count > 0) & total.isNull()
    return F.when(fallback, over(F.avg(c))).otherwise(exact)


def fixed_point(c: Column, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` places as DECIMAL(precision, scale).

    NaN, infinity, null or a value that does not fit becomes null.
    """
    return c.try_cast(DecimalType(precision, scale))
