"""Sales reports over the star: headline figures, trends, categories and states.

Star rows are fact rows paired with their date row and with every customer row of
the same key, so repeated customer (and, for category reports, product) rows
multiply. The reports never materialise those pairs: each dimension is first reduced
to ``(key, attribute, weight)`` -- how many of its rows share that key and value --
and measures are weighted, which gives the same sums as the multiplied rows while
every join stays one-to-one. Distinct order counts are unaffected by multiplicity.

Dates filter on the fact's ``date_key`` too, which reaches the Parquet scan (and the
month partitions of a stored fact), and the date dimension is broadcast after a size
check; customers are shuffle-joined unless their count is under the broadcast bound.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.calendar import month_start
from lodestar.functions.money import money_sum, money_sum_or_zero, safe_divide
from lodestar.functions.text import category_label
from lodestar.operators.joins import bounded_broadcast, broadcast_calendar

EM_DASH = "—"


@dataclass(frozen=True)
class ReportFilter:
    """A purchase-date range (inclusive at both ends) and a list of states.

    An empty state list means every state; a NULL state never matches a non-empty list.
    A missing bound leaves that side open.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    states: tuple[str, ...] = field(default_factory=tuple)

    @staticmethod
    def of(start: str | dt.date | None = None, end: str | dt.date | None = None, states=()) -> "ReportFilter":
        def as_date(x):
            return dt.date.fromisoformat(x) if isinstance(x, str) else x

        return ReportFilter(as_date(start), as_date(end), tuple(states))

    def year_before(self) -> "ReportFilter":
        """The same range one year earlier; 29 February becomes 28 February."""
        def back(d):
            return d and d.replace(year=d.year - 1, day=28 if (d.month, d.day) == (2, 29) else d.day)

        return ReportFilter(back(self.start), back(self.end), self.states)

    def date_predicate(self, full_date: Column) -> Column | None:
        preds = []
        if self.start is not None:
            preds.append(full_date >= F.lit(self.start))
        if self.end is not None:
            preds.append(full_date <= F.lit(self.end))
        return _all(preds)

    def key_predicate(self, key: Column) -> Column | None:
        """The same range on a yyyymmdd key, which is monotone in the date."""
        preds = []
        if self.start is not None:
            preds.append(key >= F.lit(_key_of(self.start)))
        if self.end is not None:
            preds.append(key <= F.lit(_key_of(self.end)))
        return _all(preds)

    def state_predicate(self, state: Column) -> Column | None:
        return state.isin(list(self.states)) if self.states else None


def _key_of(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def _all(preds: list[Column]) -> Column | None:
    out = None
    for p in preds:
        out = p if out is None else out & p
    return out


NO_FILTER = ReportFilter()


def _bounded_fact(fact: DataFrame, flt: ReportFilter) -> DataFrame:
    """Fact rows that can reach the star, with the date range applied to the fact
    itself: on ``date_key`` (row-group skipping in Parquet) and, for a fact stored by
    purchase month, on ``purchase_month`` so whole month folders are pruned."""
    f = fact.where(F.col("date_key").isNotNull() & F.col("customer_key").isNotNull())
    kp = flt.key_predicate(F.col("date_key"))
    if kp is not None:
        f = f.where(kp)
    if "purchase_month" in fact.columns:
        m = F.col("purchase_month")
        if flt.start is not None:
            f = f.where(m >= F.lit(flt.start.replace(day=1)))
        if flt.end is not None:
            f = f.where(m <= F.lit(flt.end.replace(day=1)))
    return f


def customer_weights(dim_customer: DataFrame, flt: ReportFilter = NO_FILTER, columns=("state",)) -> DataFrame:
    """``(customer_key, *columns, customer_weight)``: customer rows per key and attributes."""
    dc = dim_customer.where(F.col("customer_key").isNotNull())
    pred = flt.state_predicate(F.col("state"))
    if pred is not None:
        dc = dc.where(pred)
    return dc.groupBy("customer_key", *columns).agg(F.count("*").alias("customer_weight"))


def product_weights(dim_product: DataFrame) -> DataFrame:
    """``(product_key, category_name, product_weight)``: product rows per key and category."""
    return (
        dim_product.where(F.col("product_key").isNotNull())
        .groupBy("product_key", "category_name")
        .agg(F.count("*").alias("product_weight"))
    )


def star(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_customer: DataFrame,
    flt: ReportFilter = NO_FILTER,
    fact_columns=("order_id", "product_key", "price", "freight_value"),
    date_columns=("full_date",),
    customer_columns=("state",),
) -> DataFrame:
    """Weighted star rows: the fact, date and customer columns asked for and
    ``weight`` (the number of star rows each output row stands for)."""
    f = _bounded_fact(fact, flt).select("date_key", "customer_key", *fact_columns)

    d = dim_date.select("date_key", *{"full_date", *date_columns})
    dp = flt.date_predicate(F.col("full_date"))
    if dp is not None:
        d = d.where(dp)
    d = broadcast_calendar(d)

    c = customer_weights(dim_customer, flt, customer_columns)
    c, _ = bounded_broadcast(c, probe=dim_customer)

    rows = f.join(d, "date_key").join(c, "customer_key")
    return rows.withColumnRenamed("customer_weight", "weight")


def with_category(star_rows: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add ``category`` (raw category, 'unknown' without a product) and fold the
    product multiplicity into ``weight``."""
    p, _ = bounded_broadcast(product_weights(dim_product), probe=dim_product)
    joined = star_rows.join(p, "product_key", "left")
    keep = [c for c in star_rows.columns if c != "weight"]
    return joined.select(
        *keep,
        F.coalesce(F.col("category_name"), F.lit("unknown")).alias("category"),
        (F.col("weight") * F.coalesce(F.col("product_weight"), F.lit(1))).alias("weight"),
    )


def revenue(weighted: bool = True) -> Column:
    return money_sum(F.col("price") * F.col("weight")) if weighted else money_sum(F.col("price"))


def _orders() -> Column:
    return F.count_distinct("order_id")


def kpis(star_rows: DataFrame) -> DataFrame:
    """One row: revenue, distinct orders, freight and revenue per order; an empty
    input gives 0, 0, 0, NULL."""
    agg = star_rows.agg(
        money_sum_or_zero(F.col("price") * F.col("weight")).alias("total_revenue"),
        _orders().alias("total_orders"),
        money_sum_or_zero(F.col("freight_value") * F.col("weight")).alias("total_freight"),
    )
    return agg.withColumn("avg_order_value", safe_divide(F.col("total_revenue"), F.col("total_orders")))


def monthly_trend(star_rows: DataFrame) -> DataFrame:
    """Revenue and distinct orders per month (first day), ascending."""
    return (
        star_rows.groupBy(month_start(F.col("full_date")).alias("month"))
        .agg(revenue().alias("revenue"), _orders().alias("orders"))
        .orderBy("month")
    )


def state_revenue(star_rows: DataFrame) -> DataFrame:
    """Revenue and distinct orders per state, highest revenue first (ties by state)."""
    return (
        star_rows.groupBy("state")
        .agg(revenue().alias("revenue"), _orders().alias("orders"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("state"))
    )


def top_categories(star_with_category: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` raw categories with the highest revenue (ties by the smaller raw
    category), labelled after grouping, by revenue descending."""
    grouped = star_with_category.groupBy("category").agg(revenue().alias("revenue"), _orders().alias("orders"))
    top = grouped.orderBy(F.desc("revenue"), F.asc("category")).limit(n)
    return top.select(category_label(F.col("category")).alias("category"), "revenue", "orders").orderBy(
        F.desc("revenue"), F.asc("category")
    )


def top_category_label(star_with_category: DataFrame) -> DataFrame:
    """One row: the label of the highest-revenue category, or an em dash if none."""
    best = (
        star_with_category.groupBy("category")
        .agg(revenue().alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("category"))
        .limit(1)
    )
    return best.agg(F.coalesce(F.first(category_label(F.col("category"))), F.lit(EM_DASH)).alias("label"))


def dashboard(star_rows: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The panels 'headline', 'month', 'category' (the ``n`` best) and 'state' as rows of one table."""
    def panel(name: str, item: Column, rows: DataFrame, label: Column | None = None) -> DataFrame:
        return rows.select(F.lit(name).alias("panel"), item.alias("item"), (item if label is None else label).alias("label"),
                           "revenue", "orders", safe_divide(F.col("revenue"), F.col("orders")).alias("order_value"))

    with_categories = with_category(star_rows, dim_product)
    headline = star_rows.agg(money_sum_or_zero(F.col("price") * F.col("weight")).alias("revenue"), _orders().alias("orders"))
    best = (with_categories.groupBy("category").agg(revenue().alias("revenue"), _orders().alias("orders"))
            .orderBy(F.desc("revenue"), F.asc("category")).limit(n))
    return (panel("headline", F.lit("all"), headline, top_category_label(with_categories).scalar())
            .union(panel("month", F.date_format("month", "yyyy-MM-dd"), monthly_trend(star_rows)))
            .union(panel("category", F.col("category"), best, category_label(F.col("category"))))
            .union(panel("state", F.col("state"), state_revenue(star_rows))))


def states(dim_customer: DataFrame) -> DataFrame:
    """Distinct states of the customer dimension, ascending, NULL last."""
    return dim_customer.select("state").distinct().orderBy(F.asc_nulls_last("state"))


def date_bounds(dim_date: DataFrame) -> DataFrame:
    """First and last purchase date: the default report range."""
    return dim_date.agg(F.min("full_date").alias("min_date"), F.max("full_date").alias("max_date"))


def filtered_star_rows(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, flt: ReportFilter) -> DataFrame:
    """The star rows themselves (one per fact and customer row pair), filtered."""
    f = _bounded_fact(fact, flt)
    d = dim_date.select("date_key", "full_date")
    dp = flt.date_predicate(F.col("full_date"))
    if dp is not None:
        d = d.where(dp)
    d = broadcast_calendar(d)
    c = dim_customer.select("customer_key", "state").where(F.col("customer_key").isNotNull())
    sp = flt.state_predicate(F.col("state"))
    if sp is not None:
        c = c.where(sp)
    return (
        f.join(d, "date_key")
        .join(c, "customer_key")
        .select("order_id", "order_item_id", "product_key", "full_date", "state", "price", "freight_value")
    )


def weekday_revenue(star_rows: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct dates per day of week (Sunday = 0)."""
    return (
        star_rows.groupBy("day_of_week", "day_name", "is_weekend")
        .agg(revenue().alias("revenue"), _orders().alias("orders"), F.count_distinct("full_date").alias("days"))
        .orderBy("day_of_week")
    )


def category_month_revenue(star_with_category: DataFrame) -> DataFrame:
    """Revenue and distinct orders per month and raw category."""
    return (
        star_with_category.groupBy(month_start(F.col("full_date")).alias("month"), "category")
        .agg(revenue().alias("revenue"), _orders().alias("orders"))
        .orderBy("month", "category")
    )


def product_revenue_top(star_rows: DataFrame, dim_product: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` products by star revenue (ties by the smaller key), with product id,
    category, distinct orders and share of all star revenue."""
    s = star_rows.where(F.col("product_key").isNotNull())
    total = star_rows.agg(money_sum(F.col("price") * F.col("weight"))).scalar()
    grouped = s.groupBy("product_key").agg(revenue().alias("revenue"), _orders().alias("orders"))
    top = grouped.orderBy(F.desc("revenue"), F.asc("product_key")).limit(n)
    attrs = dim_product.groupBy("product_key").agg(
        F.min("product_id").alias("product_id"), F.min("category_name").alias("category_name")
    )
    return (
        top.join(attrs, "product_key", "left")
        .select(
            "product_key",
            "product_id",
            "category_name",
            "revenue",
            "orders",
            safe_divide(F.col("revenue"), total).alias("share"),
        )
        .orderBy(F.desc("revenue"), F.asc("product_key"))
    )
