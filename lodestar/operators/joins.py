"""Join strategies that hold at scale.

* ``bounded_broadcast`` broadcasts a side only after counting it against a row bound;
  above the bound it returns the side untouched so Spark plans a shuffle join.
* ``hot_keys`` finds keys holding a large share of rows with one partial-aggregated
  count; the result is bounded by ``1 / min_share`` keys.
* ``lookup_join`` is a left or inner lookup of a fact against a dimension: it
  broadcasts a bounded dimension and otherwise splits the fact's hot keys off, joins
  them against a broadcast of just their dimension rows, and shuffle-joins the rest,
  so no task receives a hot key's whole share.
* ``anti_join`` finds child rows with no parent.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for broadcasting a dimension: about 200 MB for two 32-character keys.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Share of the fact's rows above which a key is handled as hot in shuffle joins.
DEFAULT_HOT_SHARE = 0.01
# A date dimension has at most one row per calendar day: about 3.65 million days in
# Spark's date range, a few tens of MB for the narrow key and date columns. Its
# size is bounded by construction, so it is broadcast without a count.
CALENDAR_DAYS_BOUND = 3_652_059

# Row counts already taken, per probe DataFrame object (a frame is immutable, and the
# entry goes with the frame), so one dimension checked twice in a plan is counted once.
_counted: "weakref.WeakKeyDictionary" = weakref.WeakKeyDictionary()


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows.

    Tasks count their own rows, so no rows move; a stored table is counted from its
    file footers. The count is remembered per frame."""
    if df not in _counted:
        _counted[df] = df.count()
    return _counted[df] <= max_rows


def broadcast_calendar(dates: DataFrame) -> DataFrame:
    """Broadcast a frame with at most one row per calendar day (see
    ``CALENDAR_DAYS_BOUND``); no count is needed."""
    return F.broadcast(dates)


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, probe: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """Return ``(F.broadcast(df), True)`` if ``df`` has at most ``max_rows`` rows, else
    ``(df, False)``.

    ``probe`` is a frame with at least as many rows as ``df`` that is cheaper to count
    (a scan instead of an aggregate over it).
    """
    if bounded_rows(probe if probe is not None else df, max_rows):
        return F.broadcast(df), True
    return df, False


def hot_keys(df: DataFrame, key: str, min_share: float = DEFAULT_HOT_SHARE) -> list:
    """Values of ``key`` holding at least ``min_share`` of ``df``'s non-NULL-key rows.

    One grouped count with map-side partial counts; the total is a scalar subquery
    over the same counts, so both read one shuffle. At most ``1 / min_share`` values
    come back, which bounds what is later broadcast.
    """
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    total = counted.agg(F.sum("_rows")).scalar()
    threshold = F.greatest(F.lit(1), F.ceil(total * F.lit(min_share)))
    return [r[key] for r in counted.where(F.col("_rows") >= threshold).select(key).collect()]


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    max_broadcast_rows: int | None = None,
    hot_share: float | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on equal ``key`` (NULL never matches).

    Every matching pair is kept, so repeated dimension rows multiply fact rows, as an
    SQL join does. The strategy changes only the physical plan, never the rows.
    ``probe`` is a cheaper frame with at least as many rows as ``dim`` to count. The
    bounds default to the module's ``DEFAULT_BROADCAST_ROWS`` and ``DEFAULT_HOT_SHARE``.
    """
    max_broadcast_rows = DEFAULT_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    hot_share = DEFAULT_HOT_SHARE if hot_share is None else hot_share
    small, ok = bounded_broadcast(dim, max_broadcast_rows, probe)
    if ok:
        return fact.join(small, key, how)
    hot_values = hot_keys(fact, key, hot_share)
    if not hot_values:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot_values)
    dim_hot = F.broadcast(dim.where(is_hot))
    hot_part = fact.where(is_hot).join(dim_hot, key, how)
    cold_part = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)


def anti_join(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose non-NULL key has no equal key in ``parent``."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(child_key).isNotNull()).join(
        keys, F.col(child_key) == F.col("_parent_key"), "left_anti"
    )
