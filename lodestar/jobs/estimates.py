"""Cheap estimates at scale: approximate distinct counts and quantiles, heavy
hitters and sample-based revenue.

All are single aggregation passes with mergeable partial states (HyperLogLog++
registers, quantile summaries, counts), so a hot key costs one partial state per
partition and never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.calendar import month_start
from lodestar.functions.money import money_sum
from lodestar.jobs.reports import _star
from lodestar.operators.joins import lookup_join
from lodestar.plans import reports as R
from lodestar.plans.warehouse import Warehouse

# Relative standard deviation of the HyperLogLog++ distinct counts (about 16 KB of
# registers per group); well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_orders_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact revenue and approximate distinct orders per month over the star."""
    s = _star(Warehouse(spark, raw_dir))
    return (s.groupBy(month_start(F.col("full_date")).alias("month"))
            .agg(R.revenue().alias("revenue"),
                 F.approx_count_distinct("order_id", DISTINCT_RSD).alias("approx_orders"))
            .orderBy("month"))


def approx_persons_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer records and approximate distinct persons per cleaned state."""
    c = Warehouse(spark, raw_dir).staging.customers
    return c.groupBy("state").agg(
        F.count("*").alias("records"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("approx_persons"))


def approx_price_quantiles_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid item prices per category
    (items without a product fall under 'unknown')."""
    w = Warehouse(spark, raw_dir)
    products = w.dim_product.select("product_id", "category_name")
    rows = lookup_join(w.staging.order_items.select("product_id", "price"), products, "product_id", probe=w.dim_product)
    rows = rows.withColumn("category", F.coalesce("category_name", F.lit("unknown")))
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("category").agg(F.count("*").alias("items"), q.alias("q")).select(
        "category", "items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_products(spark: SparkSession, raw_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all item rows, with their row counts.

    One grouped count with map-side combining (one partial count per product and
    partition; NULL products form one group so the total covers every row). The total
    is a scalar subquery over the same counts, which reuses their shuffle, and only
    the few heavy keys leave the executors. These are the keys to split off in joins.
    """
    items = Warehouse(spark, raw_dir).raw.order_items
    counted = items.groupBy("product_id").agg(F.count("*").alias("approx_rows"))
    total = counted.agg(F.sum("approx_rows")).scalar()
    threshold = F.greatest(F.lit(1), F.ceil(total * F.lit(min_share)))
    return counted.where(F.col("product_id").isNotNull() & (F.col("approx_rows") >= threshold))


def sampled_state_revenue(spark: SparkSession, raw_dir: str, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Revenue per state estimated from a Bernoulli sample of star rows, scaled up."""
    w = Warehouse(spark, raw_dir)
    rows = R.filtered_star_rows(w.fact_orders, w.dim_date, w.dim_customer, R.NO_FILTER)
    sample = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("state").agg(
        (money_sum(F.col("price")) / fraction).alias("estimated_revenue"),
        F.count("*").alias("sampled_rows"))
