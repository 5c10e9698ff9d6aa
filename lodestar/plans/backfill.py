"""Rebuilding chosen purchase months of the stored fact after the raw tables were corrected.

Each month's rows lie in a folder of their own. A backfill writes new folders for its months and
publishes them together with the untouched folders of all other months, so readers see all
months before the correction or after it, and a backfill that fails changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.money import money_sum_or_zero
from lodestar.plans import marts
from lodestar.plans.incremental import MONTH, with_month, write_months
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.raw import RawTables
from lodestar.sources.releases import Release, Releases


class MonthlyFact:
    """The order-item fact below ``root``, stored by purchase month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.releases = Releases(spark, root)

    def read(self, release: Release | None = None) -> DataFrame:
        return self.releases.read("fact_orders", release)

    def build(self, raw: RawTables) -> Release:
        """Store the fact of all months."""
        return self._publish(Warehouse(self.spark, raw=raw).fact_orders, {})

    def backfill(self, raw: RawTables, first: dt.date, last: dt.date) -> Release:
        """Rebuild the months from that of ``first`` to that of ``last`` from ``raw``.

        Only orders bought in these months are looked up. Doing it again changes nothing."""
        first, last = first.replace(day=1), last.replace(day=1)
        after = (last + dt.timedelta(days=31)).replace(day=1)
        w = Warehouse(self.spark, raw=raw)
        s = w.staging
        bought = F.col("purchased_at")
        orders = s.orders.where((bought >= F.lit(first)) & (bought < F.lit(after)))
        fact = marts.fact_orders(orders, s.order_items, s.order_payments, w.dim_customer, w.dim_product)
        in_range = lambda part: f"{MONTH}={first}" <= part <= f"{MONTH}={last}"
        stored = self.releases.current().tables["fact_orders"]
        return self._publish(fact, {part: folder for part, folder in stored.items() if not in_range(part)})

    def _publish(self, fact: DataFrame, months: dict[str, str]) -> Release:
        write_months(self.releases, with_month(fact), months)
        release = Release({"fact_orders": months})
        self.releases.publish(release)
        return release

    def changes(self, before: Release, after: Release, first: dt.date, last: dt.date) -> DataFrame:
        """Per month, rows and revenue in both releases, and whether the month was to be rebuilt."""
        rows = lambda release, new: with_month(self.read(release)).select(
            F.col(MONTH).cast("date").alias(MONTH), "price", F.lit(new).alias("new"))
        side = lambda new: F.col("new") == new
        rebuilt = F.coalesce(F.col(MONTH).between(first.replace(day=1), last), F.lit(False))
        return (rows(before, False).union(rows(after, True)).groupBy(MONTH)
                .agg(F.count_if(side(False)).alias("rows_before"), money_sum_or_zero(F.when(side(False), F.col("price"))).alias("revenue_before"),
                     F.count_if(side(True)).alias("rows_after"), money_sum_or_zero(F.when(side(True), F.col("price"))).alias("revenue_after"))
                .select(MONTH, rebuilt.alias("rebuilt"), "rows_before", "revenue_before", "rows_after", "revenue_after"))
