"""A product holding a third of all items, with the product dimension treated as too
large to broadcast: the fact must be the same rows as with plain joins, and the hot
product's items must not go through the shuffle join. Rows are made up for the test."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from lodestar.operators import joins
from lodestar.plans import marts
from lodestar.plans.staging import stg_order_items, stg_order_payments, stg_orders

from .helpers import assert_same_rows, rows


def test_fact_with_hot_product_without_broadcast(spark, monkeypatch):
    n = 600
    orders = spark.createDataFrame(
        [(f"o{i}", f"c{i % 50}", "delivered", dt.datetime(2018, 1, 1 + i % 28)) for i in range(n)]
        + [("o1", "c1", "shipped", dt.datetime(2018, 2, 1)), (None, "c2", "created", None)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    ).select("*", *[F.lit(None).cast("timestamp_ntz").alias(c) for c in (
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date")])
    items = spark.createDataFrame(
        [(f"o{i}", 1, "hot" if i % 3 == 0 else f"p{i % 40}", "s1", None, 10.0 + i, 1.0) for i in range(n)]
        + [("o5", 2, None, "s1", None, 5.0, 0.0), ("o9", 2, "missing", "s1", None, 1.0, 1.0)],
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double",
    )
    payments = spark.createDataFrame([(f"o{i}", 1, "boleto", 1, 11.0 + i) for i in range(0, n, 2)],
                                     "order_id string, payment_sequential bigint, payment_type string, "
                                     "payment_installments bigint, payment_value double")
    dim_c = spark.createDataFrame([(f"c{i}", f"k{i}") for i in range(50)] + [("c3", "k3")],
                                  "customer_id string, customer_key string")
    dim_p = spark.createDataFrame([(f"p{i}", f"pk{i}") for i in range(40)] + [("hot", "HOT"), ("hot", "HOT")],
                                  "product_id string, product_key string")
    args = (stg_orders(orders), stg_order_items(items), stg_order_payments(payments), dim_c, dim_p)

    want = rows(marts.fact_orders(*args))
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "DEFAULT_HOT_SHARE", 0.2)
    split = marts.fact_orders(*args)
    assert_same_rows(rows(split), want)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        split.explain()
    plan = out.getvalue()
    assert "Union" in plan and "BroadcastHashJoin" in plan
