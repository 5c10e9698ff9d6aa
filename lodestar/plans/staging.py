"""Staging models: one cleaned, renamed view per raw table.

Each is a lazy ``DataFrame -> DataFrame`` transform; none drops or adds a row except
the money filters of items and payments. Register them as views with
``register_staging_views`` so SQL users see them by name.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import title_case, trim_spaces
from lodestar.sources.raw import RawTables

STAGING_MODELS = ("stg_orders", "stg_customers", "stg_products", "stg_order_items", "stg_order_payments")


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Ids and status unchanged; the five timestamps renamed."""
    return raw_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        F.col("order_delivered_carrier_date").alias("delivered_to_carrier_at"),
        F.col("order_delivered_customer_date").alias("delivered_to_customer_at"),
        F.col("order_estimated_delivery_date").alias("estimated_delivery_at"),
    )


def stg_customers(raw_customers: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed postal prefix, trimmed title-case city, trimmed upper-case state.

    ``carry`` names extra columns passed through unchanged (e.g. a row position).
    """
    return raw_customers.select(
        "customer_id",
        "customer_unique_id",
        trim_spaces(F.col("customer_zip_code_prefix")).alias("zip_code_prefix"),
        title_case(trim_spaces(F.col("customer_city"))).alias("city"),
        F.upper(trim_spaces(F.col("customer_state"))).alias("state"),
        *carry,
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Category defaults to 'unknown'; the misspelt length columns get proper names."""
    return raw_products.select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit("unknown")).alias("category_name"),
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        F.col("product_photos_qty").alias("photos_qty"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"),
    )


def valid_item_amounts():
    """Price and freight both present and non-negative (a NULL fails the comparison)."""
    return (F.col("price") >= 0) & (F.col("freight_value") >= 0)


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Items with non-negative price and freight; the shipping deadline renamed."""
    return raw_order_items.where(valid_item_amounts()).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.col("shipping_limit_date").alias("ship_limit_at"),
        "price",
        "freight_value",
    )


def stg_order_payments(raw_order_payments: DataFrame) -> DataFrame:
    """Payments with a non-negative amount; zero is kept, NULL is dropped."""
    return raw_order_payments.where(F.col("payment_value") >= 0).select(
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"
    )


class Staging:
    """The five staging models over one set of raw tables, built lazily."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def orders(self) -> DataFrame:
        return stg_orders(self.raw.orders)

    @cached_property
    def customers(self) -> DataFrame:
        return stg_customers(self.raw.customers)

    @cached_property
    def products(self) -> DataFrame:
        return stg_products(self.raw.products)

    @cached_property
    def order_items(self) -> DataFrame:
        return stg_order_items(self.raw.order_items)

    @cached_property
    def order_payments(self) -> DataFrame:
        return stg_order_payments(self.raw.order_payments)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name.removeprefix("stg_"))


def register_staging_views(staging: Staging, prefix: str = "") -> list[str]:
    """Expose the five models as temporary views that read the raw tables at query time."""
    names = []
    for name in STAGING_MODELS:
        staging.model(name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


# The staging models in DuckDB SQL over the raw tables, as common table expressions;
# used as an independent statement of what the models compute.
STAGING_CTES_SQL = r"""
stg_orders AS (
    SELECT order_id, customer_id, order_status,
           order_purchase_timestamp AS purchased_at, order_approved_at AS approved_at,
           order_delivered_carrier_date AS delivered_to_carrier_at,
           order_delivered_customer_date AS delivered_to_customer_at,
           order_estimated_delivery_date AS estimated_delivery_at
    FROM raw_orders),
stg_customers AS (
    SELECT customer_id, customer_unique_id,
           trim(customer_zip_code_prefix, ' ') AS zip_code_prefix,
           array_to_string(list_transform(
               regexp_extract_all(trim(customer_city, ' '), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda x: upper(substring(x, 1, 1)) || lower(substring(x, 2))), '') AS city,
           upper(trim(customer_state, ' ')) AS state
    FROM raw_customers),
stg_products AS (
    SELECT product_id, coalesce(product_category_name, 'unknown') AS category_name,
           product_name_lenght AS product_name_length,
           product_description_lenght AS product_description_length,
           product_photos_qty AS photos_qty, product_weight_g AS weight_g,
           product_length_cm AS length_cm, product_height_cm AS height_cm, product_width_cm AS width_cm
    FROM raw_products),
stg_order_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS ship_limit_at,
           price, freight_value
    FROM raw_order_items WHERE price >= 0 AND freight_value >= 0),
stg_order_payments AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM raw_order_payments WHERE payment_value >= 0)
"""


def with_staging(select_sql: str) -> str:
    """Prefix a DuckDB query with the staging models as CTEs."""
    return f"WITH {STAGING_CTES_SQL}\n{select_sql}"


STG_ORDERS_SQL = with_staging("SELECT * FROM stg_orders")
STG_CUSTOMERS_SQL = with_staging("SELECT * FROM stg_customers")
STG_PRODUCTS_SQL = with_staging("SELECT * FROM stg_products")
STG_ORDER_ITEMS_SQL = with_staging("SELECT * FROM stg_order_items")
STG_ORDER_PAYMENTS_SQL = with_staging("SELECT * FROM stg_order_payments")
