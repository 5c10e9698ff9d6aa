"""Keeping the marts up to date from deliveries of new raw rows.

A delivery adds rows to the raw tables. The customer and product dimensions describe each
raw row by itself, so they only grow by the delivered rows, and the date dimension by new dates.
The fact joins five tables: a delivery affects the orders that it names itself in an order, item or
payment, those of its customers and those that hold its products. Only their fact rows are
worked out again. The fact is stored by purchase month, and only months that hold such rows,
before or after, are written anew.

Raw rows, marts and the name of the delivery are published together, so a delivery counts once
however often it is applied, and one that fails part-way leaves no trace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.calendar import date_from_key, month_start
from lodestar.plans import marts
from lodestar.plans import staging as S
from lodestar.sources.raw import RAW_TABLES, RawTables
from lodestar.sources.releases import Release, Releases
from lodestar.sources.tables import folder_names

# Stands for a fact row's month in the name of the part that holds it.
MONTH = "purchase_month"


def with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(MONTH, month_start(date_from_key(F.col("date_key"))).cast("string"))


def write_months(releases: Releases, fact: DataFrame, months: dict[str, str]) -> None:
    """Write fact rows with their month, and enter each month's folder in ``months``.

    A busy month is spread over several tasks."""
    folder = releases.write("fact_orders", fact.repartitionByRange(MONTH, "order_id"), partition_by=MONTH)
    for name in folder_names(releases.spark, folder):
        months[name] = f"{folder}/{name}"
    if not months:
        months["none"] = releases.write("fact_orders", fact.drop(MONTH))


class IncrementalWarehouse:
    """A warehouse below ``root`` that grows by deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.releases = Releases(spark, root)

    def mart(self, name: str) -> DataFrame:
        return self.releases.read(name)

    def apply(self, delivery: str, raw: RawTables) -> bool:
        """Add the rows of ``raw`` under the name ``delivery``. Returns False, and changes
        nothing, if a delivery of that name has been applied."""
        before = self.releases.current()
        if delivery in before.changes:
            return False
        after = Release({t: dict(parts) for t, parts in before.tables.items()}, (*before.changes, delivery))

        def add(table: str, df: DataFrame) -> DataFrame:
            folder = self.releases.write(table, df)
            after.tables.setdefault(table, {})[delivery] = folder
            return self.spark.read.parquet(folder)

        new = {name: add(name, getattr(raw, name)) for name in RAW_TABLES}
        add("dim_customer", marts.dim_customer(S.stg_customers(new["raw_customers"])))
        add("dim_product", marts.dim_product(S.stg_products(new["raw_products"])))
        dates = marts.dim_date(S.stg_orders(new["raw_orders"]))
        if before.tables:
            dates = dates.join(self.releases.read("dim_date", before).select("date_key"), "date_key", "left_anti")
        add("dim_date", dates)
        self._update_fact(before, after, new)
        self.releases.publish(after)
        return True

    def _affected_orders(self, every: RawTables, new: dict[str, DataFrame]) -> DataFrame:
        """Ids of the orders whose fact rows may differ after the rows ``new`` were added."""
        named = [new[t].select("order_id") for t in ("raw_orders", "raw_order_items", "raw_order_payments")]
        named.append(every.orders.join(new["raw_customers"], "customer_id", "left_semi").select("order_id"))
        named.append(every.order_items.join(new["raw_products"], "product_id", "left_semi").select("order_id"))
        ids = reduce(DataFrame.union, named).where(F.col("order_id").isNotNull()).distinct()
        return self.spark.read.parquet(self.releases.write("affected_orders", ids))

    def _update_fact(self, before: Release, after: Release, new: dict[str, DataFrame]) -> None:
        every = self.releases.raw_tables(after)
        orders, items, payments = every.orders, every.order_items, every.order_payments
        months = after.tables.setdefault("fact_orders", {})
        kept = None
        if before.tables:
            affected = self._affected_orders(every, new)
            orders, items, payments = (df.join(affected, "order_id", "left_semi") for df in (orders, items, payments))
        fact = marts.fact_orders(S.stg_orders(orders), S.stg_order_items(items), S.stg_order_payments(payments),
                                 self.releases.read("dim_customer", after), self.releases.read("dim_product", after))
        fact = with_month(fact)
        if months:
            # The new rows are read twice, for their months and to be written.
            fact = self.spark.read.parquet(self.releases.write("affected_facts", fact))
            stored = with_month(self.releases.read("fact_orders", before))
            changed = stored.join(affected, "order_id", "left_semi").select(MONTH).union(fact.select(MONTH)).distinct()
            names = {f"{MONTH}={r[0] or '__HIVE_DEFAULT_PARTITION__'}" for r in changed.collect()}
            old = [folder for name in names if (folder := months.pop(name, None))]
            if old:
                kept = with_month(self.spark.read.parquet(*old)).join(affected, "order_id", "left_anti")
        write_months(self.releases, fact if kept is None else fact.unionByName(kept), months)
