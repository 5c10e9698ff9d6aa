"""Streaming jobs of the warehouse, on Structured Streaming.

Each job reads an append-only stream of exported rows (``parquet_stream``), runs with
``trigger(availableNow=True)`` (process what has arrived, then stop; schedule it as
often as needed) and keeps its progress in a checkpoint folder, so a restart neither
loses nor repeats input. Outputs are exactly-once because every sink is idempotent:

* keyed tables (latest order state, running totals, revenue per month) are
  changed by ``foreachBatch``, which publishes a batch's rows together with its number
  (``lodestar.streaming.tables``), so a batch that is replayed after a crash counts once;
* the fact's items and orders are kept in the same way, and the fact is published with the
  number of the last batch that it covers;
* append-only outputs (clean and quarantined items) use the file sink,
  whose commit log records each batch once.

Running aggregates use the state store (``groupBy`` in update mode). Distinct counts,
which streaming aggregation cannot keep, are taken from totals kept per
``(month, order_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.calendar import month_start
from lodestar.functions.money import money
from lodestar.plans import marts
from lodestar.plans.checks import with_failed_rules
from lodestar.plans.staging import valid_item_amounts
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.releases import Release
from lodestar.sources.tables import TableStore
from lodestar.streaming.tables import KeyedTable, StreamTables


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """An append-only stream of Parquet files arriving in ``path``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# -- latest order state ---------------------------------------------------------

def orders_latest(stream: DataFrame, store: TableStore, checkpoint: str, order_col: str = "_arrival",
                  name: str = "orders_latest") -> DataFrame:
    """Keep the latest state of each order in the table ``name``: per order id the row that
    arrived last (greatest ``order_col``) wins; NULL ids are dropped, late rows are never dropped."""
    tables = StreamTables(store.spark, f"{store.root}/{name}", checkpoint)
    latest = KeyedTable(tables, name, ["order_id"], order_col)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("order_id").isNotNull())
        tables.once(batch, batch_id, lambda release: latest.upsert(release, known))

    _run(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint))
    return latest.finish(stream.schema).drop(order_col)


# -- running payment totals -----------------------------------------------------

def payment_totals(stream: DataFrame, store: TableStore, checkpoint: str, name: str = "payment_totals") -> DataFrame:
    """Running total and count of valid payments per order (NULL order id is one
    group), summed in the state store; each batch brings its updated totals into the table ``name``."""
    units = money(F.col("payment_value"))
    running = (stream.where(F.col("payment_value") >= 0)
               .groupBy("order_id")
               .agg(F.sum(units).alias("units"), F.count("*").alias("payment_count")))
    tables = StreamTables(store.spark, f"{store.root}/{name}", checkpoint)
    totals = KeyedTable(tables, name, ["order_id"], "_batch")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        tables.once(batch, batch_id, lambda release: totals.upsert(release, _numbered(batch, batch_id)))

    _run(running.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint))
    return totals.finish("order_id string, units decimal(38,8), payment_count bigint, _batch bigint").select(
        "order_id", F.col("units").cast("double").alias("total_payment_value"), "payment_count")


def _numbered(batch: DataFrame, batch_id: int) -> DataFrame:
    """Rows with the number of their batch: of running totals, those of a later one hold."""
    return batch.withColumn("_batch", F.lit(batch_id).cast("long"))


# -- monthly revenue ------------------------------------------------------------

def order_month_weights(w: Warehouse) -> DataFrame:
    """Static context of each order row: purchase month and the number of star rows
    one item of that order yields (customer rows squared: one factor from the fact's
    customer lookup, one from the star's customer join)."""
    k = w.dim_customer.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("k"))
    o = w.staging.orders.where(F.col("order_id").isNotNull() & F.col("purchased_at").isNotNull())
    return (o.join(k, "customer_id")
            .select("order_id", month_start(F.to_date("purchased_at")).alias("month"),
                    (F.col("k") * F.col("k")).alias("order_weight")))


def monthly_revenue(items: DataFrame, w: Warehouse, store: TableStore, checkpoint: str,
                    name: str = "monthly_revenue") -> DataFrame:
    """Revenue and distinct orders per purchase month as items stream in (late items
    update their month), in the table ``name``.

    Totals are kept per month and order. A batch works out anew the months that its items belong to,
    mostly the latest ones, and leaves the rest."""
    # The static side is stored once, so micro-batches read a table instead of
    # re-deriving it from the raw tables every time.
    ctx = store.replace(f"{name}_order_context", order_month_weights(w))
    products = store.replace(f"{name}_product_rows", w.dim_product.where(F.col("product_id").isNotNull())
                             .groupBy("product_id").agg(F.count("*").alias("j")))
    star = (items.where(valid_item_amounts() & F.col("order_id").isNotNull())
            .join(ctx, "order_id")
            .join(products, "product_id", "left")
            .withColumn("weight", F.col("order_weight") * F.coalesce(F.col("j"), F.lit(1))))
    running = star.groupBy("month", "order_id").agg(
        F.sum(money(F.col("price") * F.col("weight"))).alias("units"))
    tables = StreamTables(store.spark, f"{store.root}/{name}", checkpoint)
    orders = KeyedTable(tables, "month_orders", ["month", "order_id"], "_batch")

    def update(batch: DataFrame, batch_id: int) -> None:
        def change(release: Release) -> None:
            added = orders.upsert(release, _numbered(batch, batch_id))
            touched = F.col("month").isin([r["month"] for r in added.select("month").distinct().collect()])
            months = (orders.rows(release).where(touched).groupBy("month")
                      .agg(F.sum("units").cast("double").alias("revenue"), F.count("*").alias("orders")))
            if name in release.tables:
                months = months.union(tables.releases.read(name, release).where(~touched))
            tables.set(release, name, months.coalesce(1))

        tables.once(batch, batch_id, change)

    _run(running.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint))
    release = tables.releases.current()
    if name not in release.tables:
        return store.spark.createDataFrame([], "month date, revenue double, orders bigint")
    return tables.releases.read(name, release).orderBy("month")


# -- fact rows from two streams ---------------------------------------------------

def fact_items(items: DataFrame, orders: DataFrame, w: Warehouse, store: TableStore, checkpoint: str,
               name: str = "fact_items") -> DataFrame:
    """Append a fact row to the table ``name`` for every valid item and order row with equal
    order id, whichever arrives first.

    An order or item may find its other half at any later time, so all that arrived is kept: in a table
    beside the stream's progress, to which a batch only adds its own rows. Once the streams have been
    read, the pairs with a new half are joined and looked up together, as the whole fact is. A run that
    fails before that leaves its rows to the next."""
    i = items.where(valid_item_amounts() & F.col("order_id").isNotNull()).select(
        F.lit(True).alias("is_item"), "order_id", "order_item_id", "product_id", "price", "freight_value")
    o = orders.where(F.col("order_id").isNotNull()).select(
        F.lit(False).alias("is_item"), "order_id", "customer_id", "order_status",
        F.col("order_purchase_timestamp").alias("purchased_at"))
    both = i.unionByName(o, allowMissingColumns=True)
    arrivals = StreamTables(store.spark, f"{checkpoint}/arrived", checkpoint)

    def keep(batch: DataFrame, batch_id: int) -> None:
        arrivals.once(batch, batch_id, lambda release: arrivals.add(release, "rows", _numbered(batch, batch_id)))

    _run(both.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint))
    tables = StreamTables(store.spark, f"{store.root}/{name}", checkpoint)
    arrived, release = arrivals.releases.current(), tables.releases.current()
    last, done = arrivals.last_batch(arrived), tables.last_batch(release)
    if last > done:
        tables.add(release, name, _fact_rows(arrivals.releases.read("rows", arrived), done, w))
        tables.publish(release, last)
    if name not in release.tables:
        return _fact_rows(_numbered(store.spark.createDataFrame([], both.schema), 0), done, w)
    return tables.releases.read(name, release)


def _fact_rows(arrived: DataFrame, done: int, w: Warehouse) -> DataFrame:
    """Fact rows of the items and orders in ``arrived`` of which one came after batch ``done``, with keys
    and payment totals as the tables hold them now."""
    items = arrived.where("is_item").withColumnRenamed("_batch", "_item_batch")
    orders = arrived.where("not is_item").withColumnRenamed("_batch", "_order_batch")
    fact = marts.fact_orders_to_store(orders, items, w.staging.order_payments, w.dim_customer, w.dim_product,
                                      carry=("_item_batch", "_order_batch"))
    return fact.where(F.greatest("_item_batch", "_order_batch") > done).drop("_item_batch", "_order_batch")


# -- item validation ------------------------------------------------------------

# Rules applied to streamed items: (rule, column, "null" | "negative").
ITEM_STREAM_RULES = (
    ("order_id_not_null", "order_id", "null"),
    ("product_id_not_null", "product_id", "null"),
    ("price_not_null", "price", "null"),
    ("freight_value_not_null", "freight_value", "null"),
    ("price_non_negative", "price", "negative"),
    ("freight_value_non_negative", "freight_value", "negative"),
)


def validate_items(items: DataFrame, clean_sink: str, quarantine_sink: str, checkpoint_root: str) -> None:
    """Route each streamed item to the clean or the quarantine file sink (with the
    rules it broke); each sink keeps its own commit log."""
    tagged = with_failed_rules(items, ITEM_STREAM_RULES, "failed_rules")
    clean = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    bad = tagged.where(F.size("failed_rules") > 0)
    _run(clean.writeStream.format("parquet").option("path", clean_sink)
         .option("checkpointLocation", f"{checkpoint_root}/clean"))
    _run(bad.writeStream.format("parquet").option("path", quarantine_sink)
         .option("checkpointLocation", f"{checkpoint_root}/quarantine"))


def validation_counts(spark: SparkSession, clean_sink: str, quarantine_sink: str) -> DataFrame:
    """Failures per rule and rows seen, from the two sinks."""
    bad = spark.read.parquet(quarantine_sink)
    seen = spark.read.parquet(clean_sink).count() + bad.count()
    failures = bad.select(F.explode("failed_rules").alias("rule")).groupBy("rule").agg(F.count("*").alias("failures"))
    rules = spark.createDataFrame([(r,) for r, _, _ in ITEM_STREAM_RULES], "rule string")
    return (rules.join(failures, "rule", "left")
            .select("rule", F.coalesce("failures", F.lit(0)).alias("failures"), F.lit(seen).cast("long").alias("rows")))

