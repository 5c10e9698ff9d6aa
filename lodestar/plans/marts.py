"""The star schema: customer, product and date dimensions and the order-item fact.

Dimensions are full rebuilds keyed by an MD5 of the natural key (stable across runs,
no row numbering). The fact has one row per valid item of a known order.

Physical plan of the fact, chosen for large data:

1. Orders look up their customer key at order level (one shuffle of the orders by
   ``customer_id``), not at item level, so the wide table is never shuffled for it.
2. Items look up their product key against a broadcast of the product dimension when
   its size is checked to be small; otherwise hot products are split off (see
   ``lookup_join``), since one product may hold a large share of all items.
3. Payments are totalled per order *before* the join (partial aggregation), so
   amounts never fan out; items, orders and totals then meet on ``order_id``, and the
   totals' hash partitioning on ``order_id`` is reused by the join.
4. The date key is computed from the purchase date with the same function that keys
   ``dim_date``; every purchase date is in ``dim_date`` exactly once, so this equals a
   lookup without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.calendar import date_key, day_name, day_of_week, is_weekend, month_name
from lodestar.functions.keys import composite_key, md5_key, pack_ids, unpack_ids
from lodestar.functions.money import money_sum
from lodestar.operators.joins import lookup_join

MARTS = ("dim_customer", "dim_product", "dim_date", "fact_orders")


def dim_customer(stg_customers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned customers with a hashed key; repeats are kept (no merge, no dedup)."""
    return stg_customers.select(
        md5_key(F.col("customer_id")).alias("customer_key"),
        "customer_id",
        "customer_unique_id",
        "zip_code_prefix",
        "city",
        "state",
        *carry,
    )


def dim_product(stg_products: DataFrame) -> DataFrame:
    """Hashed key, category (defaulted in staging), photo count, weight and size."""
    return stg_products.select(
        md5_key(F.col("product_id")).alias("product_key"),
        "product_id",
        "category_name",
        "photos_qty",
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
    )


def dim_date(stg_orders: DataFrame) -> DataFrame:
    """One row per observed purchase date with a yyyymmdd key and calendar parts.

    The distinct runs as a partial aggregation, so only distinct dates per partition
    are shuffled; the output is bounded by the calendar span, not the data size.
    """
    dates = (
        stg_orders.where(F.col("purchased_at").isNotNull())
        .select(F.to_date("purchased_at").alias("full_date"))
        .distinct()
    )
    d = F.col("full_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).cast("int").alias("day"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


def order_payment_totals(stg_order_payments: DataFrame) -> DataFrame:
    """Total and count of the valid payments of each order (NULL order id is one group)."""
    return stg_order_payments.groupBy("order_id").agg(
        money_sum(F.col("payment_value")).alias("total_payment_value"),
        F.count("*").alias("payment_count"),
    )


def fact_orders(
    stg_orders: DataFrame,
    stg_order_items: DataFrame,
    stg_order_payments: DataFrame,
    dim_customer_df: DataFrame,
    dim_product_df: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Order-item fact (see module docstring for the plan).

    ``carry`` names further columns of the order, its customer row or the item to keep."""
    customer_keys = dim_customer_df.select(
        "customer_id", "customer_key", *[c for c in carry if c in dim_customer_df.columns])
    orders = stg_orders.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        date_key(F.to_date("purchased_at")).alias("date_key"),
        *[c for c in carry if c in stg_orders.columns],
    )
    orders_keyed = orders.join(customer_keys, "customer_id", "left").drop("customer_id")

    items = stg_order_items.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_item_id", "product_id", "price", "freight_value",
        *[c for c in carry if c in stg_order_items.columns],
    )
    items_keyed = lookup_join(
        items, dim_product_df.select("product_id", "product_key"), "product_id", probe=dim_product_df
    ).drop("product_id")

    totals = order_payment_totals(stg_order_payments).select(
        "order_id", F.col("total_payment_value").alias("payment_value")
    )
    joined = items_keyed.join(orders_keyed, "order_id").join(totals, "order_id", "left")
    return joined.select(
        composite_key(F.col("order_id"), F.col("order_item_id")).alias("order_item_key"),
        "order_id",
        "order_item_id",
        "order_status",
        "customer_key",
        "product_key",
        "date_key",
        "price",
        "freight_value",
        "payment_value",
        *carry,
    )


def fact_orders_to_store(*tables: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``fact_orders(*tables, carry)``, for a job that writes them all: ids go through the joins packed.

    A report does better with ``fact_orders``, as it can group by order without another shuffle."""
    fact = unpack_ids(fact_orders(*map(pack_ids, tables), carry=carry).drop("order_item_key"))
    return fact.select(composite_key(F.col("order_id"), F.col("order_item_id")).alias("order_item_key"), "*")
