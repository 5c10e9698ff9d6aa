"""Table lifecycle jobs: atomic replace, incremental upserts, type-1 dimension merge
and the month-partitioned fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.calendar import date_from_key, month_start
from lodestar.operators.merge import latest_per_key, upsert
from lodestar.plans import marts
from lodestar.plans.clean import publish_clean
from lodestar.plans.staging import stg_customers
from lodestar.plans.warehouse import Warehouse
from lodestar.session import new_work_dir
from lodestar.sources.raw import RawTables, numbered_rows, read_raw
from lodestar.sources.releases import Releases
from lodestar.sources.tables import TableStore, table_store


def split_in_row_order(df: DataFrame, position: str = "_pos") -> tuple[DataFrame, DataFrame]:
    """Split a stored table into its first ``floor(n/2)`` rows and the rest, in row
    order. Adds ``position`` (the global row number) to both halves."""
    numbered, n = numbered_rows(df, position)
    half = n // 2
    return numbered.where(F.col(position) < half), numbered.where(F.col(position) >= half)


def merge_batches(store: TableStore, name: str, batches, key: str, position: str = "_pos") -> DataFrame:
    """Store the first batch (latest row per key), then upsert each later batch; each
    step replaces the stored table whole. Returns the final table."""
    first, *rest = batches
    current = store.replace(name, latest_per_key(first, key, position))
    for b in rest:
        current = store.replace(name, upsert(current, b, key, position))
    return current.drop(position)


def incremental_orders_upsert(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Merge orders arriving in two batches by order id; the last row in row order wins."""
    orders = read_raw(spark, raw_dir, "raw_orders")
    first, second = split_in_row_order(orders)
    return merge_batches(table_store(spark, warehouse_dir, "orders"), "orders", [first, second], "order_id")


def dim_customer_merge(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Type-1 customer dimension: build from the first batch, merge the second by
    customer id, overwriting attributes in place; the last row per id wins."""
    first, second = split_in_row_order(read_raw(spark, raw_dir, "raw_customers"))
    batches = [marts.dim_customer(stg_customers(b, carry=("_pos",)), carry=("_pos",)) for b in (first, second)]
    return merge_batches(table_store(spark, warehouse_dir, "customers"), "dim_customer", batches, "customer_id")


def fact_orders_by_month(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the fact partitioned by purchase month (NULL dates in their own folder),
    so date-bounded reads prune whole months; returns the stored rows."""
    fact = Warehouse(spark, raw_dir).fact_orders
    with_month = fact.withColumn("purchase_month", month_start(date_from_key(F.col("date_key"))))
    # Range partitioning on (month, key): each task writes one or two month folders,
    # and a busy month is spread over many tasks instead of one.
    with_month = with_month.repartitionByRange(F.col("purchase_month"), F.col("order_item_key"))
    stored = table_store(spark, warehouse_dir, "fact-by-month").replace(
        "fact_orders_by_month", with_month, partition_by=["purchase_month"])
    return stored.select(*fact.columns, F.col("purchase_month").cast("date").alias("purchase_month"))


def publish_clean_warehouse(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Publish marts built from the raw rows that pass every test; what became of each table's rows."""
    releases = Releases(spark, warehouse_dir or new_work_dir(spark, "clean"))
    return publish_clean(spark, RawTables(spark, raw_dir), releases)[0]


# DuckDB statements: the stored month-partitioned fact, and what an atomic replace
# leaves after a good replace followed by a failed one.

ATOMIC_TABLE_REPLACE_SQL = "SELECT * FROM raw_products WHERE product_category_name IS NOT NULL"
