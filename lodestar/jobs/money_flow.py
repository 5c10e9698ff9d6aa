"""Where money comes from and goes: payments spread over items, and item prices followed to the
dashboard's revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.money import money, money_sum, money_sum_or_zero
from lodestar.operators.joins import lookup_join
from lodestar.plans.staging import valid_item_amounts, with_staging
from lodestar.plans.warehouse import Warehouse


def allocated_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The payments of each order and type, spread over the order's valid items by price plus freight.

    Items that total 0 share equally. Payments without a valid item stay whole, in a row without
    an item. Items and payments are summed per order before they meet, all on ``order_id``."""
    s = Warehouse(spark, raw_dir).staging
    items = s.order_items.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_item_id", "product_id", "seller_id", (money(F.col("price")) + money(F.col("freight_value"))).alias("amount"))
    orders = items.groupBy("order_id").agg(F.sum("amount").cast("double").alias("total"), F.count("*").alias("n"))
    paid = s.order_payments.groupBy("order_id", "payment_type").agg(money_sum(F.col("payment_value")).alias("paid"))
    share = (F.when(F.col("n").isNull(), 1.0).when(F.col("total") == 0, 1 / F.col("n"))
             .otherwise(F.col("amount").cast("double") / F.col("total")))
    return paid.join(orders, "order_id", "left").join(items, "order_id", "left").select(
        "order_id", "order_item_id", "product_id", "seller_id", "payment_type", (F.col("paid") * share).alias("allocated"))


ALLOCATED_PAYMENTS_SQL = with_staging("""
SELECT p.order_id, i.order_item_id, i.product_id, i.seller_id, p.payment_type,
       CASE WHEN i.order_id IS NULL THEN p.paid WHEN i.total = 0 THEN p.paid / i.n
            ELSE p.paid * (i.price + i.freight_value) / i.total END
FROM (SELECT order_id, payment_type, sum(payment_value) AS paid FROM stg_order_payments GROUP BY ALL) p
LEFT JOIN (SELECT *, sum(price + freight_value) OVER (PARTITION BY order_id) AS total,
                  count(*) OVER (PARTITION BY order_id) AS n
           FROM stg_order_items) i ON p.order_id = i.order_id""")


def revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What becomes of every raw item row on its way to the dashboard: 'invalid', 'unknown_order',
    'not_shown', shown 'once' or 'repeated', with the rows and revenue before and after.

    The star rows of an item are counted, not made. A customer with n rows gives its orders n fact
    rows, each of which meets the n rows again; repeated product rows repeat the fact rows."""
    raw = Warehouse(spark, raw_dir).raw
    customers = raw.customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("n"))
    times = F.when(F.col("order_purchase_timestamp").isNotNull(), F.col("n") * F.col("n"))
    shown = (raw.orders.where(F.col("order_id").isNotNull()).join(customers, "customer_id", "left")
             .groupBy("order_id").agg(F.coalesce(F.sum(times), F.lit(0)).alias("shown")))
    # Only products with repeated rows matter here.
    copies = raw.products.groupBy("product_id").agg(F.count("*").alias("copies")).where("product_id IS NOT NULL AND copies > 1")
    valid = F.coalesce(valid_item_amounts(), F.lit(False))
    items = lookup_join(raw.order_items.select("order_id", "product_id", "price", valid.alias("valid")), copies, "product_id")
    rows = items.join(shown, "order_id", "left").withColumn(
        "star_rows", F.when(F.col("valid"), F.coalesce("shown", F.lit(0)) * F.coalesce("copies", F.lit(1))).otherwise(0))
    outcome = (F.when(~F.col("valid"), "invalid").when(F.col("shown").isNull(), "unknown_order")
               .when(F.col("star_rows") == 0, "not_shown").when(F.col("star_rows") == 1, "once").otherwise("repeated"))
    return rows.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("items"), money_sum_or_zero(F.col("price")).alias("item_revenue"),
        F.sum("star_rows").alias("star_rows"), money_sum_or_zero(F.col("price") * F.col("star_rows")).alias("star_revenue"))


# The same with the star rows made by joins.
REVENUE_RECONCILIATION_SQL = with_staging(""", items AS (SELECT *, row_number() OVER () AS item FROM raw_order_items),
star AS (
    SELECT i.item, count(*) AS n FROM items i JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN stg_products p ON i.product_id = p.product_id
    JOIN stg_customers c ON o.customer_id = c.customer_id JOIN stg_customers d ON c.customer_id = d.customer_id
    WHERE i.price >= 0 AND i.freight_value >= 0 AND o.purchased_at IS NOT NULL GROUP BY i.item)
SELECT CASE WHEN price >= 0 AND freight_value >= 0 THEN
           CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
                THEN 'unknown_order' WHEN n IS NULL THEN 'not_shown' WHEN n = 1 THEN 'once' ELSE 'repeated' END
       ELSE 'invalid' END AS outcome,
       count(*), coalesce(sum(price), 0), coalesce(sum(n), 0)::BIGINT, coalesce(sum(price * n), 0)
FROM items LEFT JOIN star USING (item) GROUP BY 1""")
