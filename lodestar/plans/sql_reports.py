"""The sales reports for SQL users and BI tools.

``register_sales`` exposes the star as two temporary views: ``sales`` has a row for each
sold item with its date, customer state and amounts; ``category_sales`` adds the product
category. ``run_report`` binds the date range and the states as named parameters. No states
means every state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.money import money
from lodestar.plans import reports as R
from lodestar.plans.warehouse import Warehouse

_SELECTED = "full_date BETWEEN :start AND :end AND (:all_states OR array_contains(:states, state))"
_MEASURES = "CAST(sum(revenue) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders"

REPORTS = {
    "kpis": f"""
        SELECT *, try_divide(total_revenue, total_orders) AS avg_order_value
        FROM (SELECT CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total_revenue,
                     count(DISTINCT order_id) AS total_orders,
                     CAST(coalesce(sum(freight), 0) AS DOUBLE) AS total_freight
              FROM sales WHERE {_SELECTED})""",
    "monthly_trend": f"""
        SELECT trunc(full_date, 'month') AS month, {_MEASURES}
        FROM sales WHERE {_SELECTED} GROUP BY month ORDER BY month""",
    "state_revenue": f"""
        SELECT state, {_MEASURES}
        FROM sales WHERE {_SELECTED} GROUP BY state ORDER BY revenue DESC, state NULLS LAST""",
    "top_categories": f"""
        SELECT category, {_MEASURES}
        FROM category_sales WHERE {_SELECTED} GROUP BY category ORDER BY revenue DESC, category LIMIT :n""",
}


def register_sales(w: Warehouse) -> None:
    """Expose the warehouse's star as the views ``sales`` and ``category_sales``."""
    star = R.star(w.fact_orders, w.dim_date, w.dim_customer)
    for name, rows in (("sales", star), ("category_sales", R.with_category(star, w.dim_product))):
        rows.select("*", money(F.col("price") * F.col("weight")).alias("revenue"),
                    money(F.col("freight_value") * F.col("weight")).alias("freight")).createOrReplaceTempView(name)


def run_report(spark: SparkSession, report: str, start: dt.date | str, end: dt.date | str, states=(),
               n: int = 10) -> DataFrame:
    """Run one report with bound parameters over the registered views."""
    day = lambda d: dt.date.fromisoformat(d) if isinstance(d, str) else d
    args = {"start": day(start), "end": day(end), "all_states": not states,
            "states": F.array(*map(F.lit, states or [""]))}
    return spark.sql(REPORTS[report], args=args | ({"n": n} if report == "top_categories" else {}))


def for_bar_chart(top: DataFrame, measure: str = "revenue") -> DataFrame:
    """A top-n result re-sorted ascending by its measure (bars drawn bottom-up)."""
    return top.orderBy(F.asc(measure))
