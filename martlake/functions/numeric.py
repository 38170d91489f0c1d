"""Exact money arithmetic.

Prices and payments carry two decimal places.  Sums are taken as decimals, so
they are exact and independent of the order Spark adds partitions in; means of
money are rounded half up from the exact cent total, not from a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(col: str | Column) -> Column:
    """A money value as whole cents (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast(MONEY) * 100).cast("long")


def money_sum(col: str | Column) -> Column:
    """Exact sum of non-NULL money values as a double; NULL when none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY)).cast("double")


def half_up_mean(total_cents: str, count: str) -> Column:
    """``total_cents / count`` in money units, rounded half up to the cent.

    Works on two aggregated columns (a long cent total and a count) with
    integer arithmetic only; NULL when the count is 0.
    """
    s, n = F.col(total_cents), F.col(count)
    whole = F.expr(f"(2 * abs(`{total_cents}`) + `{count}`) div (2 * `{count}`)")
    return F.when(n > 0, (F.signum(s) * whole / F.lit(100)).cast("double"))
