"""Daily sales totals that answer the dashboard without reading the fact.

Two small tables are stored together:

* ``amounts``: revenue and freight per day, state and category;
* ``orders``: how many orders were sold on exactly the same days and in the same states
  (``sold``), per category. Nearly every order has one day and one state, so there are about as many
  rows as days, states and categories. Orders with several days or states keep them all,
  so an order counts once for any range of dates and any list of states.

Rows without a category stand for whole orders. They are kept apart because an order
has items of several categories, and repeated product rows repeat sales by category only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.calendar import month_start
from lodestar.functions.money import money, safe_divide
from lodestar.functions.text import category_label
from lodestar.operators.joins import lookup_join
from lodestar.plans.reports import EM_DASH, NO_FILTER, ReportFilter, product_weights
from lodestar.sources.releases import Release, Releases


def _entry(panel: str, item: Column, **more: Column) -> Column:
    return F.struct(*[c.alias(name) for name, c in more.items()], F.lit(panel).alias("panel"),
                    item.cast("string").alias("item"))


class DailySales:
    """The stored totals below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._releases = Releases(spark, root)

    def refresh(self, star_rows: DataFrame, dim_product: DataFrame) -> None:
        """Work out the totals from the star rows of all dates and states."""
        whole = F.struct(F.lit(None).cast("string").alias("category"), F.lit(1).cast("bigint").alias("copies"))
        unknown = F.struct(F.lit("unknown").alias("category"), F.lit(1).cast("bigint").alias("copies"))
        held = product_weights(dim_product).groupBy("product_key").agg(
            F.collect_list(F.struct(F.col("category_name").alias("category"), F.col("product_weight").alias("copies"))).alias("held"))
        each = F.explode(F.concat(F.array(whole), F.coalesce("held", F.array(unknown))))
        rows = lookup_join(star_rows, held, "product_key", probe=dim_product).select("*", each.alias("part"))
        amount = lambda c: F.sum(money(F.col(c) * F.col("weight") * F.col("part.copies")))
        order_days = rows.groupBy("part.category", "order_id", F.col("full_date").alias("day"), "state").agg(
            amount("price").alias("revenue"), amount("freight_value").alias("freight"))
        # Read twice below, so the star is built once.
        order_days = self._releases.spark.read.parquet(self._releases.write("order_days", order_days))
        amounts = order_days.groupBy("day", "state", "category").agg(
            F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"))
        orders = (order_days.groupBy("category", "order_id")
                  .agg(F.sort_array(F.collect_set(F.struct("day", "state"))).alias("sold"))
                  .groupBy("category", "sold").agg(F.count("*").alias("orders")))
        self._releases.publish(Release({name: {"all": self._releases.write(name, df)}
                                        for name, df in (("amounts", amounts), ("orders", orders))}))

    def totals(self, entries: Callable[[Column], Column], category_entries: Callable[[Column], Column],
               flt: ReportFilter = NO_FILTER) -> DataFrame:
        """Revenue, freight and distinct orders of each entry.

        ``entries`` gives the array of entries to which a sale with ``day`` and ``state`` counts,
        ``category_entries`` those to which it counts by category."""
        def matches(sale: Column) -> Column:
            return _both([flt.date_predicate(sale["day"]), flt.state_predicate(sale["state"])])

        def entries_of(sales: Column) -> Column:
            kept = F.filter(sales, matches)
            each = lambda f: F.array_distinct(F.flatten(F.transform(kept, f)))
            return F.explode(F.when(F.col("category").isNull(), each(entries)).otherwise(each(category_entries))).alias("entry")

        release = self._releases.current()
        amounts = self._releases.read("amounts", release).select(
            entries_of(F.array(F.struct("day", "state"))), "revenue", "freight", F.lit(0).cast("bigint").alias("orders"))
        none = F.lit(None).cast(amounts.schema["revenue"].dataType)
        orders = self._releases.read("orders", release).select(
            entries_of(F.col("sold")), none.alias("revenue"), none.alias("freight"), "orders")
        return amounts.union(orders).groupBy("entry").agg(
            F.sum("revenue").cast("double").alias("revenue"), F.sum("freight").cast("double").alias("freight"),
            F.sum("orders").alias("orders")).select("entry.*", "revenue", "freight", "orders")

    def trailing(self, days: int = 30) -> DataFrame:
        """For each day from the first to the last sale, revenue and distinct orders of the ``days``
        days up to it: in all ('headline'), by state and by category."""
        last = self._releases.read("amounts").agg(F.max("day")).scalar()

        def windows(*panels: tuple[str, Callable[[Column], Column]]) -> Callable[[Column], Column]:
            def entries(sale: Column) -> Column:
                ends = F.sequence(sale["day"], F.date_add(sale["day"], days - 1))
                return F.flatten(F.transform(ends, lambda end: F.array(
                    *[_entry(panel, item(sale), day=end) for panel, item in panels])))
            return entries

        found = self.totals(windows(("headline", lambda s: F.lit("all")), ("state", lambda s: s["state"])),
                            windows(("category", lambda s: F.col("category"))))
        return found.where(F.col("day") <= last).select("day", "panel", "item", "revenue", "orders")

    def dashboard(self, flt: ReportFilter = NO_FILTER, n: int = 10) -> DataFrame:
        """The panels of ``lodestar.plans.reports.dashboard``, from the stored totals."""
        found = self.totals(
            lambda s: F.array(_entry("headline", F.lit("all")), _entry("state", s["state"]),
                              _entry("month", month_start(s["day"]))),
            lambda s: F.array(_entry("category", F.col("category"))), flt)
        best = found.where("panel = 'category'").orderBy(F.desc("revenue"), F.asc("item")).limit(n)
        top = best.orderBy(F.desc("revenue"), F.asc("item")).limit(1).agg(
            F.coalesce(F.first(category_label(F.col("item"))), F.lit(EM_DASH))).scalar()
        headline = found.where("panel = 'headline'").agg(
            F.coalesce(F.first("revenue"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.first("orders"), F.lit(0)).alias("orders")).select(
                F.lit("headline").alias("panel"), F.lit("all").alias("item"), top.alias("label"), "revenue", "orders")
        with_label = lambda rows, label: rows.select("panel", "item", label.alias("label"), "revenue", "orders")
        return (headline.union(with_label(found.where("panel IN ('month', 'state')"), F.col("item")))
                .union(with_label(best, category_label(F.col("item"))))
                .withColumn("order_value", safe_divide(F.col("revenue"), F.col("orders"))))


def _both(tests: list[Column | None]) -> Column:
    """All tests that there are; true if there are none."""
    out = F.lit(True)
    for test in tests:
        out = out if test is None else out & test
    return out
