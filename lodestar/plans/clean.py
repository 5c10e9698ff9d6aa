"""Publishing a warehouse that holds only rows which pass every test.

Exact copies of a row count once. A row is invalid if another row has its id, if a required value is
missing, an amount is negative, or a status or payment type is unknown. Rejection spreads from
parents to children: an order goes with its customer, and items and payments go with their
order. What is left is built into marts, all tests run on it, and the four marts are published
together if every test passes; otherwise those published before stay current.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.keys import pack_ids, unpack_ids
from lodestar.operators import quality as Q
from lodestar.plans import checks as C
from lodestar.plans import marts
from lodestar.plans.staging import STAGING_MODELS
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.raw import RAW_TABLES, RawTables
from lodestar.sources.releases import Release, Releases

log = logging.getLogger(__name__)

KEYS = {"raw_orders": ("order_id",), "raw_customers": ("customer_id",), "raw_products": ("product_id",),
        "raw_order_items": ("order_id", "order_item_id")}
REQUIRED = {
    "raw_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "raw_customers": ("customer_id", "customer_unique_id", "customer_state"),
    "raw_products": ("product_id",),
    "raw_order_items": ("order_id", "order_item_id", "product_id", "price", "freight_value"),
    "raw_order_payments": ("order_id", "payment_value", "payment_type"),
}
AMOUNTS = {"raw_order_items": ("price", "freight_value"), "raw_order_payments": ("payment_value",)}
ALLOWED = {"raw_orders": ("order_status", C.ORDER_STATUSES), "raw_order_payments": ("payment_type", C.PAYMENT_TYPES)}
# Table -> (table that its rows belong to, shared key); parents come first.
PARENTS = {"raw_orders": ("raw_customers", "customer_id"), "raw_order_items": ("raw_orders", "order_id"),
           "raw_order_payments": ("raw_orders", "order_id")}
ORDER = ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_order_payments")
ORPHANED = "orphaned"


def _fault(table: str) -> Column:
    """What is wrong with a row by itself; NULL if nothing is."""
    any_of = lambda tests: reduce(Column.__or__, tests, F.lit(False))
    fault = F.when(any_of(F.col(c).isNull() for c in REQUIRED[table]), "missing value")
    fault = fault.when(any_of(F.col(c) < 0 for c in AMOUNTS.get(table, ())), "negative amount")
    if table in ALLOWED:
        column, values = ALLOWED[table]
        fault = fault.when(~F.col(column).isin(*values), "unknown value")
    return fault


def judged(table: str, rows: DataFrame, parent: DataFrame | None) -> DataFrame:
    """Each distinct row of ``rows`` with its number of ``copies`` and the ``reason`` why it must go
    (NULL: it stays). ``parent`` holds the kept rows of the table that these belong to."""
    distinct = pack_ids(rows).groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    # Items meet their orders first, as rows that lie together by order also do by item id.
    reasons = [_fault(table)]
    if parent is not None:
        key = PARENTS[table][1]
        known = pack_ids(parent.select(key)).distinct().withColumn("known", F.lit(True))
        distinct = distinct.join(known, key, "left")
        reasons.append(F.when(F.col("known").isNull(), ORPHANED))
    if table in KEYS:
        distinct = distinct.withColumn("holders", F.count("*").over(Window.partitionBy(*KEYS[table])))
        reasons.insert(1, F.when(F.col("holders") > 1, "id of several rows"))
    distinct = distinct.withColumn("reason", F.coalesce(*reasons))
    return unpack_ids(distinct.select(*rows.columns, "copies", "reason"))


def failed_tests(w: Warehouse, marts_: dict[str, DataFrame]) -> DataFrame:
    """The model tests and validation rules that fail, as ``test, failures``."""
    models = {name: w.staging.model(name) for name in STAGING_MODELS} | marts_
    tests = C.model_tests(models).where("not passed").select(
        F.concat_ws(" ", "model", "test_type", "column_name").alias("test"), "failures")
    rules = [Q.evaluate(getattr(w.raw, table), suite).where("not passed").select(
        F.concat_ws(" ", F.lit(table), "rule", "column_name").alias("test"), F.col("failures").cast("long"))
        for table, suite in C.RAW_SUITES.values()]
    return reduce(DataFrame.union, rules, tests)


def _summary(table: str, rows: DataFrame) -> DataFrame:
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    orphaned = F.col("reason") == ORPHANED
    return rows.agg(
        total("copies").alias("row_count"), total(F.col("copies") - 1).alias("repeated"),
        F.count_if(F.col("reason").isNotNull() & ~orphaned).alias("invalid"), F.count_if(orphaned).alias("orphaned"),
        F.count_if(F.col("reason").isNull()).alias("kept")).select(F.lit(table).alias("table_name"), "*")


def publish_clean(spark: SparkSession, raw: RawTables, releases: Releases, tests=failed_tests) -> tuple[DataFrame, bool]:
    """Judge the rows of ``raw``, build marts from those that stay and publish them if all tests pass.

    Returns ``table_name, row_count, repeated, invalid, orphaned, kept`` for each raw table, and
    whether the marts were published. The judged rows are published with them as
    ``judged_<table>``, so quarantined rows can be looked up with their reasons."""
    release = Release()

    def store(name: str, df: DataFrame) -> DataFrame:
        release.tables[name] = {"all": releases.write(name, df)}
        return releases.read(name, release)

    rows, kept = {}, {}
    for table in ORDER:
        source = getattr(raw, table)
        parent = kept[PARENTS[table][0]] if table in PARENTS else None
        rows[table] = store(f"judged_{table}", judged(table, source, parent))
        kept[table] = rows[table].where("reason is null").select(*source.columns)

    w = Warehouse(spark, raw=RawTables(spark, reader=kept.get))
    built = {name: store(name, w.mart(name)) for name in marts.MARTS if name != "fact_orders"}
    s = w.staging
    built["fact_orders"] = store("fact_orders", marts.fact_orders_to_store(
        s.orders, s.order_items, s.order_payments, built["dim_customer"], built["dim_product"]))
    failed = [f"{r['test']} ({r['failures']})" for r in tests(w, built).collect()]
    if failed:
        log.warning("the marts published before stay current, as tests fail: %s", ", ".join(failed))
    else:
        releases.publish(release)
    return reduce(DataFrame.union, (_summary(table, rows[table]) for table in RAW_TABLES)), not failed
