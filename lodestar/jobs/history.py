"""Where persons lived over time, from the customer records of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.calendar import month_start
from lodestar.plans import marts
from lodestar.plans.staging import stg_customers, with_staging
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.raw import read_raw
from lodestar.sources.tables import table_store

ADDRESS = ("zip_code_prefix", "city", "state")


def address_periods(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """``customer_unique_id``, address, ``valid_from`` and ``valid_to`` of each period in which a
    person's orders name the same address.

    ``customers`` are cleaned customer records and ``orders`` raw orders. Of several addresses at one
    purchase time the smallest counts. A person may have any number of orders: within each month
    repeats of the address before are dropped first, so that only changes, and one row a month,
    are put in order over a person's whole time."""
    address = F.struct(*ADDRESS)
    records = customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id", address.alias("address")).distinct()
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "customer_id", F.col("order_purchase_timestamp").alias("valid_from")).distinct()
    seen = (records.join(bought, "customer_id").groupBy("customer_unique_id", "valid_from")
            .agg(F.min("address").alias("address")))

    def changes(rows: DataFrame, *keys) -> DataFrame:
        in_time = Window.partitionBy("customer_unique_id", *keys).orderBy("valid_from")
        same = F.lag("address").over(in_time).eqNullSafe(F.col("address"))
        return rows.withColumn("new", (F.row_number().over(in_time) == 1) | ~same).where("new").drop("new")

    periods = changes(changes(seen, month_start(F.to_date("valid_from"))))
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("valid_from"))
    return periods.select("customer_unique_id", "address.*", "valid_from", following.alias("valid_to"))


def dim_person_history(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the address periods of all persons; returns the stored table."""
    customers = stg_customers(read_raw(spark, raw_dir, "raw_customers"))
    periods = address_periods(customers, read_raw(spark, raw_dir, "raw_orders"))
    return table_store(spark, warehouse_dir, "history").replace("dim_person_history", periods)


def addresses_at(moments: DataFrame, periods: DataFrame) -> DataFrame:
    """For each person and time in ``moments`` (``customer_unique_id, purchased_at``, each once) the
    period then and the person's latest one: ``valid_from, city_then, state_then, city_now, state_now``.

    Times and period starts are put in order within each day of a person, and the last period of
    each day is handed on to the person's later days. So no time is paired with periods other than
    its own, and a person with very many orders is spread over tasks by day. A time of NULL has
    only the latest period."""
    begun = F.struct("valid_from", "city", "state")
    starts = periods.select("customer_unique_id", F.col("valid_from").alias("purchased_at"), begun.alias("begun"))
    points = (moments.withColumn("begun", F.lit(None).cast(starts.schema["begun"].dataType)).unionByName(starts)
              .groupBy("customer_unique_id", "purchased_at").agg(F.max("begun").alias("begun"))
              .withColumn("day", F.to_date("purchased_at")))
    person = Window.partitionBy("customer_unique_id")
    earlier = person.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (points.groupBy("customer_unique_id", "day").agg(F.max("begun").alias("begun"))
            .select(F.col("customer_unique_id").alias("person"), F.col("day").alias("of_day"),
                    F.last("begun", ignorenulls=True).over(earlier).alias("before"),
                    F.max("begun").over(person).alias("now")))
    within = Window.partitionBy("customer_unique_id", "day").orderBy("purchased_at")
    then = F.coalesce(F.last("begun", ignorenulls=True).over(within), "before")
    return (points.join(days, (F.col("customer_unique_id") == F.col("person")) & F.col("day").eqNullSafe(F.col("of_day")))
            .withColumn("then", then)
            .select("customer_unique_id", "purchased_at", "then.valid_from", F.col("then.city").alias("city_then"),
                    F.col("then.state").alias("state_then"), F.col("now.city").alias("city_now"),
                    F.col("now.state").alias("state_now")))


def fact_person_address(spark: SparkSession, raw_dir: str, history_dir: str | None = None) -> DataFrame:
    """Each sale with the address of its person at purchase and today.

    ``history_dir`` holds a stored person history; without it the periods are worked out anew."""
    w = Warehouse(spark, raw_dir)
    s = w.staging
    periods = (table_store(spark, history_dir).read("dim_person_history") if history_dir
               else address_periods(s.customers, w.raw.orders))
    persons = s.customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id").distinct()
    moments = (s.orders.select("customer_id", "purchased_at").distinct().join(persons, "customer_id")
               .select("customer_unique_id", "purchased_at").distinct())
    found = addresses_at(moments, periods).withColumnsRenamed({"customer_unique_id": "person", "purchased_at": "at"})
    sales = marts.fact_orders(s.orders, s.order_items, s.order_payments, w.dim_customer, w.dim_product,
                              carry=("customer_unique_id", "purchased_at"))
    same = (F.col("customer_unique_id") == F.col("person")) & F.col("purchased_at").eqNullSafe(F.col("at"))
    return sales.join(found, same, "left").select(
        "order_item_key", "order_id", "order_item_id", "price", "customer_unique_id", "purchased_at",
        "valid_from", "city_then", "state_then", "city_now", "state_now")


# The same in DuckDB, over a table ``dim_person_history``, with joins on ranges of time.
FACT_PERSON_ADDRESS_SQL = with_staging("""
SELECT md5(i.order_id || '-' || i.order_item_id), i.order_id, i.order_item_id, i.price, c.customer_unique_id,
       o.purchased_at, t.valid_from, t.city, t.state, n.city, n.state
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN stg_products p ON i.product_id = p.product_id
LEFT JOIN dim_person_history t ON t.customer_unique_id = c.customer_unique_id
     AND t.valid_from <= o.purchased_at AND (t.valid_to > o.purchased_at OR t.valid_to IS NULL)
LEFT JOIN dim_person_history n ON n.customer_unique_id = c.customer_unique_id AND n.valid_to IS NULL""")
