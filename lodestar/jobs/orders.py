"""What orders consist of and how they move: categories that fail or sell together, and the
time that each stage of an order takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.calendar import month_start
from lodestar.operators.joins import lookup_join
from lodestar.plans.warehouse import Warehouse

UNFULFILLED = ("canceled", "unavailable")


def order_categories(w: Warehouse) -> DataFrame:
    """``order_id, category``: each category of which an order holds a valid item, once.

    Items without a product are 'unknown'. Only items, order ids and products are read."""
    s = w.staging
    items = s.order_items.select("order_id", "product_id").distinct().join(
        s.orders.select("order_id"), "order_id", "left_semi")
    products = w.dim_product.select("product_id", "category_name").distinct()
    held = lookup_join(items, products, "product_id", probe=w.dim_product)
    return held.select("order_id", F.coalesce("category_name", F.lit("unknown")).alias("category")).distinct()


def product_return_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category, its orders and the share of them that were canceled or unavailable in
    any exported state; case and spaces around the status don't matter."""
    w = Warehouse(spark, raw_dir)
    status = F.lower(F.trim("order_status"))
    lost = (w.raw.orders.where(status.isin(*UNFULFILLED)).select("order_id").distinct()
            .withColumn("lost", F.lit(True)))
    return (order_categories(w).join(lost, "order_id", "left").groupBy("category")
            .agg(F.count("*").alias("orders"), F.count("lost").alias("unfulfilled"))
            .withColumn("return_share", F.col("unfulfilled") / F.col("orders")))


def category_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of categories bought in one order, with the orders of both and of each, and how
    much more often than chance they meet (``lift``).

    An order gives at most one row for each pair of its categories, however many items it has."""
    held = order_categories(Warehouse(spark, raw_dir))
    sizes = held.groupBy("category").agg(F.count("*").alias("n"))
    a, b = (held.select("order_id", F.col("category").alias(f"category_{x}")) for x in "ab")
    pairs = (a.join(b, "order_id").where("category_a < category_b").groupBy("category_a", "category_b")
             .agg(F.count("*").alias("orders")))
    for x in "ab":
        pairs = pairs.join(sizes.select(F.col("category").alias(f"category_{x}"), F.col("n").alias(f"orders_{x}")),
                           f"category_{x}")
    total = held.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("category_a", "category_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def _hours(start: Column, end: Column) -> Column:
    """Hours between two zone-less times, exact to the microsecond."""
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double") / 3600


def order_stage_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase month and stage (approval, handling, transit): orders measured, those whose
    times are out of order, and exact median and 90th percentile of the hours of the others.

    Repeated rows count once. The exact percentiles keep one count for each distinct duration,
    which whole seconds bound, not one for each order."""
    times = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
             "order_delivered_customer_date"]
    rows = (Warehouse(spark, raw_dir).raw.orders.where(F.col(times[0]).isNotNull())
            .select("order_id", *[F.col(t).cast("timestamp_ntz").alias(t) for t in times]).distinct())
    stages = [F.struct(F.lit(name).alias("stage"), _hours(F.col(start), F.col(end)).alias("hours"))
              for name, start, end in zip(("approval", "handling", "transit"), times, times[1:])]
    spent = rows.select(month_start(F.to_date(times[0])).alias("month"), F.inline(F.array(*stages)))
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY CASE WHEN hours >= 0 THEN hours END)")
    return (spent.where("hours IS NOT NULL").groupBy("month", "stage")
            .agg(F.count("*").alias("measured"), F.count_if(F.col("hours") < 0).alias("out_of_order"),
                 share(0.5).alias("median_hours"), share(0.9).alias("p90_hours")))


def seller_cancellation_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller, its orders and the share of them that were canceled or unavailable in any
    exported state. An order counts once for each of its sellers."""
    w = Warehouse(spark, raw_dir)
    lost = F.coalesce(F.lower(F.trim("order_status")).isin(*UNFULFILLED), F.lit(False))
    orders = w.raw.orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.bool_or(lost).alias("lost"))
    sold = w.staging.order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    return (sold.join(orders, "order_id").groupBy("seller_id")
            .agg(F.count("*").alias("orders"), F.count_if("lost").alias("unfulfilled"))
            .withColumn("cancellation_rate", F.col("unfulfilled") / F.col("orders")))


SELLER_CANCELLATION_RATES_SQL = """
SELECT seller_id, count(DISTINCT i.order_id) AS orders,
       count(DISTINCT CASE WHEN lower(trim(order_status)) IN ('canceled', 'unavailable') THEN i.order_id END) AS unfulfilled,
       unfulfilled / orders
FROM raw_order_items i JOIN raw_orders o ON i.order_id = o.order_id
WHERE price >= 0 AND freight_value >= 0 AND seller_id IS NOT NULL GROUP BY seller_id"""


def order_backlog_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For every calendar day, the orders open that night by the stage at which they wait, and
    those past their promised date.

    Canceled orders, and delivered ones without a delivery date, are left out. Each order row adds
    1 on the day that it enters a stage and takes 1 off on the day that it leaves. These changes are
    summed by day and added up over the calendar, so the work doesn't grow with the days that
    an order stays open."""
    orders = Warehouse(spark, raw_dir).staging.orders.where(F.col("order_id").isNotNull())
    status = F.lower(F.trim("order_status"))
    closed = orders.where(status.isin(*UNFULFILLED) | ((status == "delivered") & F.col("delivered_to_customer_at").isNull()))
    times = ["purchased_at", "approved_at", "delivered_to_carrier_at", "delivered_to_customer_at", "estimated_delivery_at"]
    rows = orders.where(F.col("purchased_at").isNotNull()).join(closed.select("order_id"), "order_id", "left_anti").select("order_id", *times).distinct()
    # LEAST and GREATEST pass over NULL, which stands for a step not yet taken.
    bought, approved, carried, received, promised = (F.to_date(t) for t in times)
    stages = {
        "awaiting_approval": (bought, F.least(approved, carried, received)),
        "awaiting_carrier": (F.greatest(bought, approved), F.least(carried, received), approved),
        "in_transit": (F.greatest(bought, carried), received, carried),
        "overdue": (F.greatest(bought, F.date_add(promised, 1)), received, promised),
    }
    changes = []
    for name, (start, end, *needed) in stages.items():
        held = F.coalesce(end > start, F.lit(True))
        for test in needed:
            held = held & test.isNotNull()
        changes += [F.struct(F.when(held, day).alias("day"), F.lit(name).alias("stage"), F.lit(n).alias("change"))
                    for day, n in ((start, 1), (end, -1))]
    by_day = (rows.select(F.inline(F.array(*changes))).where("day IS NOT NULL").groupBy("day")
              .agg(*[F.sum(F.when(F.col("stage") == name, F.col("change"))).alias(name) for name in stages]))
    calendar = rows.agg(F.min(bought).alias("first"), F.max(bought).alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    # One row a day: the whole calendar fits one task.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(by_day, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in stages])


# The same, with every order compared with every day.
ORDER_BACKLOG_DAILY_SQL = """
WITH kept AS (
    SELECT DISTINCT order_id, order_purchase_timestamp AS bought, order_approved_at AS approved,
           order_delivered_carrier_date AS carried, order_delivered_customer_date AS received,
           order_estimated_delivery_date AS promised
    FROM raw_orders WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AND order_id NOT IN (
        SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL AND (
            lower(trim(order_status)) IN ('canceled', 'unavailable')
            OR lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL))),
days AS (SELECT unnest(generate_series(min(bought)::DATE, max(bought)::DATE, INTERVAL 1 DAY))::DATE AS day FROM kept),
open AS (
    SELECT day, coalesce(carried::DATE <= day, false) AS carried, coalesce(approved::DATE <= day, false) AS approved,
           coalesce(promised::DATE < day, false) AS late
    FROM days JOIN kept ON bought::DATE <= day AND (received IS NULL OR received::DATE > day))
SELECT day, count(*) FILTER (NOT carried AND NOT approved),
       count(*) FILTER (NOT carried AND approved), count(*) FILTER (carried), count(*) FILTER (late)
FROM days LEFT JOIN open USING (day) GROUP BY day"""
