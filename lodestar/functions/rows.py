"""Turning one row of results into a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_for_each(one: DataFrame, structs: list[Column]) -> DataFrame:
    """One row for each struct, computed from each row of ``one``.

    A union of selections from an aggregate would scan its table once for each; this
    keeps one scan. The structs must have equal field names and types."""
    return one.select(F.inline(F.array(*structs)))
