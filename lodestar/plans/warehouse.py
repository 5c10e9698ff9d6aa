"""One warehouse: raw tables -> staging models -> marts.

``Warehouse`` builds every model lazily from a folder of raw tables, so a report is
one Catalyst plan from the Parquet scans to the result, with pruning and pushdown
across all layers. ``StoredWarehouse`` reads marts that a refresh has published.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lodestar.plans import marts
from lodestar.plans.staging import Staging
from lodestar.sources.raw import RawTables


class Warehouse:
    """Lazy staging models and marts over the raw tables in ``raw_dir``."""

    def __init__(self, spark: SparkSession, raw_dir: str | None = None, raw: RawTables | None = None):
        self.spark = spark
        self.raw = raw if raw is not None else RawTables(spark, raw_dir)
        self.staging = Staging(self.raw)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.staging.customers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.staging.products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.staging.orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        s = self.staging
        return marts.fact_orders(s.orders, s.order_items, s.order_payments, self.dim_customer, self.dim_product)

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)


class StoredWarehouse:
    """Marts read back from a published warehouse (see ``lodestar.sources.tables``)."""

    def __init__(self, spark: SparkSession, store):
        self.spark = spark
        self.store = store

    def mart(self, name: str) -> DataFrame:
        return self.store.read(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in marts.MARTS:
            return self.store.read(name)
        raise AttributeError(name)
