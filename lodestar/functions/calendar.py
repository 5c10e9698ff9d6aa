"""Calendar attributes of a ``DateType`` column, with the warehouse's conventions.

Spark's ``dayofweek`` counts Sunday as 1; the warehouse counts Sunday as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """``yyyymmdd`` as an integer, e.g. 2017-12-31 -> 20171231."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column) -> Column:
    """Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(d) - 1).cast("int")


def month_name(d: Column) -> Column:
    """Full English month name, unpadded ('January')."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name, unpadded ('Sunday')."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """True for Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)


def month_start(d: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(d, "month")


def date_from_key(k: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days between two timestamps (seconds / 86400)."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / 86_400_000_000.0
