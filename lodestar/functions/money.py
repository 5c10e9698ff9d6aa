"""Money aggregation.

Amounts are stored as doubles. Summing doubles gives different last bits for
different partitionings, which breaks reproducible rebuilds. ``money_sum`` adds
exact decimals, which is independent of order, and converts back to a double once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eight places hold every amount that a double gives to a hundred-millionth of a unit.
MONEY_TYPE = "decimal(28,8)"


def money(c: Column) -> Column:
    """The amount as an exact decimal; NaN and NULL give NULL."""
    return F.when(~F.isnan(c), c).cast(MONEY_TYPE)


def money_sum(c: Column) -> Column:
    """Exact, partition-order independent sum of a money column; NULL on no values."""
    return F.sum(money(c)).cast("double")


def money_sum_or_zero(c: Column) -> Column:
    """As :func:`money_sum` but 0 when there is nothing to sum."""
    return F.coalesce(money_sum(c), F.lit(0.0))


def safe_divide(a: Column, b: Column) -> Column:
    """``a / b``, NULL when ``b`` is 0 or NULL (ANSI mode would raise)."""
    return F.try_divide(a, b)
