"""Further analyses of the warehouse: state trends, seller shipping delays and
customer cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.calendar import month_start
from lodestar.jobs.reports import _star
from lodestar.plans import reports as R
from lodestar.plans.staging import with_staging
from lodestar.plans.warehouse import Warehouse


def revenue_by_state_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and distinct orders per customer state and month over the star."""
    s = _star(Warehouse(spark, raw_dir))
    return (s.groupBy(month_start(F.col("full_date")).alias("month"), "state")
            .agg(R.revenue().alias("revenue"), F.count_distinct("order_id").alias("orders"))
            .orderBy("month", F.asc_nulls_last("state")))


def seller_shipping_delays(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: valid items of existing orders handed to the carrier, how many after
    the seller's shipping deadline, that share, and the mean delay in hours of the
    late ones. Each pair of an item and an order row with a carrier date counts."""
    w = Warehouse(spark, raw_dir)
    items = w.staging.order_items.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "seller_id", "ship_limit_at")
    handed = w.raw.orders.where(F.col("order_id").isNotNull() & F.col("order_delivered_carrier_date").isNotNull())
    rows = items.join(handed.select("order_id", F.col("order_delivered_carrier_date").alias("carrier_at")), "order_id")
    late = F.col("carrier_at") > F.col("ship_limit_at")
    hours = (F.unix_micros(F.col("carrier_at").cast("timestamp"))
             - F.unix_micros(F.col("ship_limit_at").cast("timestamp"))) / 3_600_000_000.0
    return rows.groupBy("seller_id").agg(
        F.count("*").alias("shipped_items"),
        F.count_if(late).alias("late_items"),
        F.avg(F.when(late, hours)).alias("avg_hours_late"),
    ).withColumn("late_share", F.col("late_items") / F.col("shipped_items")).select(
        "seller_id", "shipped_items", "late_items", "late_share", "avg_hours_late")


def customer_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Persons grouped by the month of their first purchase, and for each later month
    offset the number of them who purchased again, with the cohort's size and the
    retained share. Offsets with no purchase are absent."""
    w = Warehouse(spark, raw_dir)
    persons = (w.raw.customers.where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull())
               .select("customer_id", "customer_unique_id").distinct())
    orders = w.raw.orders.where(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    active = (orders.join(persons, "customer_id")
              .select("customer_unique_id", month_start(F.to_date("order_purchase_timestamp")).alias("month"))
              .distinct())
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sized = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    offsets = active.join(first, "customer_unique_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customer_unique_id")
    return (offsets.groupBy("cohort_month", "months_since").agg(F.count("*").alias("persons"))
            .join(sized, "cohort_month")
            .withColumn("retained_share", F.col("persons") / F.col("cohort_size"))
            .orderBy("cohort_month", "months_since"))


# DuckDB statements of the analyses over the raw tables.

SELLER_SHIPPING_DELAYS_SQL = with_staging("""
SELECT i.seller_id, COUNT(*) AS shipped_items,
       COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > i.ship_limit_at) AS late_items,
       COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > i.ship_limit_at) / COUNT(*) AS late_share,
       AVG(epoch(o.order_delivered_carrier_date - i.ship_limit_at) / 3600.0)
           FILTER (WHERE o.order_delivered_carrier_date > i.ship_limit_at) AS avg_hours_late
FROM stg_order_items i JOIN raw_orders o ON i.order_id = o.order_id
WHERE i.seller_id IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
GROUP BY 1""")

CUSTOMER_COHORTS_SQL = """
WITH persons AS (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers
                 WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL),
active AS (SELECT DISTINCT p.customer_unique_id,
                  CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
           FROM raw_orders o JOIN persons p ON o.customer_id = p.customer_id
           WHERE o.order_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
first AS (SELECT customer_unique_id, MIN(month) AS cohort_month FROM active GROUP BY 1),
sized AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM first GROUP BY 1)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       COUNT(*) AS persons, s.cohort_size, COUNT(*) / s.cohort_size AS retained_share
FROM active a JOIN first f USING (customer_unique_id) JOIN sized s USING (cohort_month)
GROUP BY f.cohort_month, months_since, s.cohort_size"""
