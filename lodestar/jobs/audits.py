"""Audit and analysis jobs over the raw tables, staging models and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.calendar import days_between
from lodestar.functions.money import money, money_sum, money_sum_or_zero, safe_divide
from lodestar.functions.rows import row_for_each
from lodestar.operators.joins import anti_join
from lodestar.plans import checks as C
from lodestar.plans.staging import with_staging
from lodestar.plans.warehouse import Warehouse


def orphan_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid items whose order id matches no raw order (NULL ids included)."""
    w = Warehouse(spark, raw_dir)
    items = w.staging.order_items.select("order_id", "order_item_id", "product_id", "price")
    order_ids = w.raw.orders.select("order_id").where(F.col("order_id").isNotNull())
    return items.join(order_ids, "order_id", "left_anti")


def orders_without_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders with no valid item, with their distinct statuses and raw row count."""
    w = Warehouse(spark, raw_dir)
    per_order = (
        w.raw.orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("order_status").alias("statuses"), F.count("*").alias("rows"))
    )
    return anti_join(per_order, w.staging.order_items, "order_id")


def fact_lookup_misses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows (and their revenue) missing each dimension key, in one pass."""
    fact = Warehouse(spark, raw_dir).fact_orders
    keys = {"customer": "customer_key", "product": "product_key", "date": "date_key"}
    aggs = []
    for dim, k in keys.items():
        miss = F.col(k).isNull()
        aggs += [F.count_if(miss).alias(f"{dim}_rows"),
                 money_sum_or_zero(F.when(miss, F.col("price"))).alias(f"{dim}_rev")]
    one = fact.agg(*aggs)
    return row_for_each(one, [F.struct(F.lit(dim).alias("dimension"), F.col(f"{dim}_rows").alias("missing_rows"),
                                       F.col(f"{dim}_rev").alias("missing_revenue")) for dim in keys])


def order_payment_total_once(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment total counting each fact order once, with paid and unpaid order counts."""
    fact = Warehouse(spark, raw_dir).fact_orders
    per_order = fact.groupBy("order_id").agg(F.max("payment_value").alias("payment_value"))
    return per_order.agg(
        money_sum_or_zero(F.col("payment_value")).alias("total_payment_value"),
        F.count("payment_value").alias("paid_orders"),
        F.count_if(F.col("payment_value").isNull()).alias("unpaid_orders"),
    )


def payment_mismatch_orders(spark: SparkSession, raw_dir: str, tolerance: str = "0.01") -> DataFrame:
    """Orders whose item prices plus freight differ from their payments by more than
    ``tolerance``, or with only one side present.

    Both sides are summed per order as exact decimals first (so a one-cent difference is
    never misread through rounding); they meet the orders on ``order_id``.
    """
    w = Warehouse(spark, raw_dir)
    orders = w.raw.orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    items = w.staging.order_items.groupBy("order_id").agg(
        F.sum(money(F.col("price")) + money(F.col("freight_value"))).alias("iu"))
    pays = w.staging.order_payments.groupBy("order_id").agg(F.sum(money(F.col("payment_value"))).alias("pu"))
    both = orders.join(items, "order_id", "left").join(pays, "order_id", "left")
    iu, pu = F.col("iu"), F.col("pu")
    keep = (iu.isNull() != pu.isNull()) | (F.abs(pu - iu) > F.lit(tolerance).cast("decimal(28,8)"))
    return both.where(keep).select(
        "order_id", iu.cast("double").alias("items_total"), pu.cast("double").alias("payments_total"),
        (pu - iu).cast("double").alias("difference"))


def order_status_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, distinct orders and acceptance per raw status value as stored."""
    orders = Warehouse(spark, raw_dir).raw.orders
    return orders.groupBy("order_status").agg(
        F.count("*").alias("rows"),
        F.count_distinct("order_id").alias("orders"),
    ).withColumn("accepted", F.coalesce(F.col("order_status").isin(list(C.ORDER_STATUSES)), F.lit(False)))


def payment_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid payments per type: count, value, share of all value, mean instalments."""
    pays = Warehouse(spark, raw_dir).staging.order_payments
    total = pays.agg(money_sum(F.col("payment_value"))).scalar()
    return pays.groupBy("payment_type").agg(
        F.count("*").alias("payments"),
        money_sum(F.col("payment_value")).alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    ).select("payment_type", "payments", "total_value",
             safe_divide(F.col("total_value"), F.nullif(total, F.lit(0.0))).alias("value_share"),
             "avg_installments")


def seller_revenue_top(spark: SparkSession, raw_dir: str, n: int = 20) -> DataFrame:
    """Top sellers by revenue of valid items on existing orders (ties by seller id)."""
    w = Warehouse(spark, raw_dir)
    order_rows = w.raw.orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count("*").alias("order_rows"))
    items = w.staging.order_items.where(F.col("seller_id").isNotNull()).select(
        "order_id", "seller_id", "price")
    # Repeated order rows multiply items; carry the multiplicity instead of the pairs.
    rows = items.join(order_rows, "order_id")
    ranked = rows.groupBy("seller_id").agg(
        money_sum(F.col("price") * F.col("order_rows")).alias("revenue"),
        F.sum("order_rows").alias("items"),
        F.count_distinct("order_id").alias("orders"),
    ).orderBy(F.desc("revenue"), F.asc("seller_id")).limit(n)
    # The window runs over the n rows left after the top-n cut.
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("seller_id"))).cast("int")
    return ranked.select("seller_id", "revenue", "items", "orders", rank.alias("rank"))


def delivery_delay_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered orders per customer state: late count and share, mean days."""
    w = Warehouse(spark, raw_dir)
    o = w.staging.orders.where(F.col("purchased_at").isNotNull() & F.col("delivered_to_customer_at").isNotNull())
    o = o.select(
        "customer_id",
        (F.col("delivered_to_customer_at") > F.col("estimated_delivery_at")).alias("is_late"),
        days_between(F.col("delivered_to_customer_at"), F.col("purchased_at")).alias("days"),
    )
    states = w.staging.customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "state").agg(
        F.count("*").alias("cw"))
    rows = o.join(states, "customer_id", "left").withColumn("cw", F.coalesce("cw", F.lit(1)))
    agg = rows.groupBy("state").agg(
        F.sum("cw").alias("delivered"),
        F.sum(F.when(F.col("is_late"), F.col("cw")).otherwise(0)).alias("late"),
        (F.sum(F.col("days") * F.col("cw")) / F.sum("cw")).alias("avg_days"),
    )
    return agg.select("state", "delivered", F.col("late").cast("long").alias("late"),
                      (F.col("late") / F.col("delivered")).alias("late_share"), "avg_days")


def repeat_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Persons with two or more distinct orders, with first and last purchase."""
    w = Warehouse(spark, raw_dir)
    persons = w.raw.customers.where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id").distinct()
    o = w.raw.orders.select("customer_id", "order_id", "order_purchase_timestamp")
    rows = o.join(persons, "customer_id")
    return rows.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    ).where(F.col("orders") >= 2)


# DuckDB statements of the audits over the raw tables (plain joins, no weights).


ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, COUNT(*) AS rows, COUNT(DISTINCT order_id) AS orders,
       COALESCE(order_status IN ('delivered', 'shipped', 'canceled', 'unavailable', 'processing',
                                 'created', 'approved', 'invoiced'), false) AS accepted
FROM raw_orders GROUP BY order_status"""


REPEAT_CUSTOMERS_SQL = """
SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS orders,
       MIN(o.order_purchase_timestamp) AS first_purchase, MAX(o.order_purchase_timestamp) AS last_purchase
FROM raw_orders o JOIN raw_customers c ON o.customer_id = c.customer_id
WHERE c.customer_unique_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT o.order_id) >= 2"""

ORPHAN_ORDER_ITEMS_SQL = with_staging("""
SELECT order_id, order_item_id, product_id, price FROM stg_order_items i
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)""")

ORDERS_WITHOUT_ITEMS_SQL = with_staging("""
SELECT order_id, COUNT(DISTINCT order_status) AS statuses, COUNT(*) AS rows FROM raw_orders o
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_order_items i WHERE i.order_id = o.order_id)
GROUP BY order_id""")

PAYMENT_MISMATCH_ORDERS_SQL = with_staging("""
SELECT o.order_id, CAST(i.t AS DOUBLE) AS items_total, CAST(p.t AS DOUBLE) AS payments_total,
       CAST(p.t - i.t AS DOUBLE) AS difference
FROM (SELECT DISTINCT order_id FROM raw_orders WHERE order_id IS NOT NULL) o
LEFT JOIN (SELECT order_id, SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS t
           FROM stg_order_items GROUP BY 1) i ON o.order_id = i.order_id
LEFT JOIN (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS t
           FROM stg_order_payments GROUP BY 1) p ON o.order_id = p.order_id
WHERE (i.t IS NULL) <> (p.t IS NULL) OR abs(p.t - i.t) > 0.01""")

PAYMENT_TYPE_MIX_SQL = with_staging("""
SELECT payment_type, COUNT(*) AS payments, SUM(payment_value) AS total_value,
       SUM(payment_value) / NULLIF((SELECT SUM(payment_value) FROM stg_order_payments), 0) AS value_share,
       AVG(payment_installments) AS avg_installments
FROM stg_order_payments GROUP BY payment_type""")

SELLER_REVENUE_TOP_SQL = with_staging("""
SELECT seller_id, revenue, items, orders,
       CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank FROM (
  SELECT i.seller_id, SUM(i.price) AS revenue, COUNT(*) AS items, COUNT(DISTINCT i.order_id) AS orders
  FROM stg_order_items i JOIN raw_orders o ON i.order_id = o.order_id
  WHERE i.seller_id IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, seller_id LIMIT 20)""")

DELIVERY_DELAY_BY_STATE_SQL = with_staging("""
SELECT c.state, COUNT(*) AS delivered,
       COUNT(*) FILTER (WHERE o.delivered_to_customer_at > o.estimated_delivery_at) AS late,
       COUNT(*) FILTER (WHERE o.delivered_to_customer_at > o.estimated_delivery_at) / COUNT(*) AS late_share,
       AVG(epoch(o.delivered_to_customer_at - o.purchased_at) / 86400.0) AS avg_days
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
WHERE o.purchased_at IS NOT NULL AND o.delivered_to_customer_at IS NOT NULL
GROUP BY c.state""")
