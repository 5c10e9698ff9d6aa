"""Keyed merges: keep the latest row per key, and upsert a batch into a stored table.

``latest_per_key`` is an aggregation (``max_by`` over the row position), not a
window: partial aggregation keeps one candidate per key per partition before the
shuffle, so a key holding a third of all rows costs one row per partition, never a
sort of all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: str | list[str], order: Column | str, drop_null_keys: bool = True
) -> DataFrame:
    """One row per ``key`` (a column or a list): the row with the greatest ``order``;
    exact repeats collapse. With ``drop_null_keys=False`` a NULL key is one group.

    ``order`` must be unique per row, or equal only between identical rows, for a
    deterministic winner (a row position, or a batch number of replayed batches).
    """
    keys = [key] if isinstance(key, str) else list(key)
    order_col = F.col(order) if isinstance(order, str) else order
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    winner = src.groupBy(*keys).agg(F.max_by(F.struct(*df.columns), order_col).alias("_w"))
    return winner.select("_w.*")


def upsert(existing: DataFrame, batch: DataFrame, key: str, order: Column | str) -> DataFrame:
    """``existing`` rows whose key is not in ``batch``, plus the latest batch row per
    key: a MERGE where arriving rows replace stored ones. Rows with a NULL key in the
    batch are dropped."""
    latest = latest_per_key(batch, key, order)
    keep = existing.join(latest.select(key), key, "left_anti").select(*existing.columns)
    return keep.unionByName(latest.select(*existing.columns))
