"""Jobs that expose the staging models and marts of one raw folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans import marts
from lodestar.plans.refresh import build_marts_into
from lodestar.plans.staging import STAGING_MODELS, register_staging_views
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.tables import table_store


def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse(spark, raw_dir).staging.orders


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse(spark, raw_dir).staging.customers


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse(spark, raw_dir).staging.products


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse(spark, raw_dir).staging.order_items


def stg_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Warehouse(spark, raw_dir).staging.order_payments


def order_payment_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid payments summed per order before any join, so amounts never fan out."""
    return marts.order_payment_totals(Warehouse(spark, raw_dir).staging.order_payments)


def _counts(named: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    """One row per named frame with its row count, as one lazy union of counts."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(n).alias(label), "row_count") for n, df in named]
    return reduce(DataFrame.unionByName, parts)


def build_staging_models(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the five staging models as views over the raw tables and count them."""
    w = Warehouse(spark, raw_dir)
    register_staging_views(w.staging)
    return _counts([(n, spark.table(n)) for n in STAGING_MODELS], "model_name")


def build_marts(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None):
    """Store the three dimensions, then the fact built from the stored dimensions.

    Each mart replaces its previous version whole. Returns the store.
    """
    store = table_store(spark, warehouse_dir)
    build_marts_into(Warehouse(spark, raw_dir), store)
    return store


def build_warehouse_marts(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build and store the star schema; one row per mart with its stored row count."""
    store = build_marts(spark, raw_dir, warehouse_dir)
    return _counts([(n, store.read(n)) for n in marts.MARTS], "mart_name")


def _stored_mart(spark: SparkSession, raw_dir: str, name: str, warehouse_dir: str | None = None) -> DataFrame:
    w = Warehouse(spark, raw_dir)
    return table_store(spark, warehouse_dir).replace(name, w.mart(name))


def dim_customer(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return _stored_mart(spark, raw_dir, "dim_customer", warehouse_dir)


def dim_product(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return _stored_mart(spark, raw_dir, "dim_product", warehouse_dir)


def dim_date(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return _stored_mart(spark, raw_dir, "dim_date", warehouse_dir)


def fact_orders(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return _stored_mart(spark, raw_dir, "fact_orders", warehouse_dir)
