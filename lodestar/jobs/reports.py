"""Report jobs over the star.

By default the star is built lazily from the raw tables in ``raw_dir`` (one plan from
the Parquet scans to the result). With ``marts_dir`` the jobs read the marts a refresh
has published there instead (see ``lodestar.plans.refresh``), which is how a daily
dashboard runs. The parameters of the filtered variants are the defaults of the
dashboard filters they serve; each function takes them as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans import reports as R
from lodestar.plans.cities import city_revenue
from lodestar.plans.daily_sales import DailySales
from lodestar.plans.warehouse import StoredWarehouse, Warehouse
from lodestar.session import new_work_dir
from lodestar.sources.tables import TableStore, table_store


def open_warehouse(spark: SparkSession, raw_dir: str, marts_dir: str | None = None):
    """The lazy warehouse over ``raw_dir``, or the published marts in ``marts_dir``."""
    if marts_dir:
        return StoredWarehouse(spark, TableStore(spark, marts_dir))
    return Warehouse(spark, raw_dir)


def _star(w, flt: R.ReportFilter = R.NO_FILTER, **kw) -> DataFrame:
    return R.star(w.fact_orders, w.dim_date, w.dim_customer, flt, **kw)


def report_states(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    return R.states(open_warehouse(spark, raw_dir, marts_dir).dim_customer)


def report_date_bounds(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    return R.date_bounds(open_warehouse(spark, raw_dir, marts_dir).dim_date)


def report_kpis(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    return R.kpis(_star(open_warehouse(spark, raw_dir, marts_dir)))


def report_kpis_filtered(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None,
    start="2017-01-01", end="2017-12-31", states=("SP", "RJ")
) -> DataFrame:
    return R.kpis(_star(open_warehouse(spark, raw_dir, marts_dir), R.ReportFilter.of(start, end, states)))


def report_monthly_trend(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    return R.monthly_trend(_star(open_warehouse(spark, raw_dir, marts_dir)))


def report_monthly_trend_filtered(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None,
    start="2017-03-15", end="2018-02-10", states=("SP", "MG", "PR")
) -> DataFrame:
    return R.monthly_trend(_star(open_warehouse(spark, raw_dir, marts_dir), R.ReportFilter.of(start, end, states)))


def report_state_revenue(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    return R.state_revenue(_star(open_warehouse(spark, raw_dir, marts_dir)))


def report_state_revenue_filtered(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None,
    start="2018-01-01", end="2018-06-30", states=()
) -> DataFrame:
    return R.state_revenue(_star(open_warehouse(spark, raw_dir, marts_dir), R.ReportFilter.of(start, end, states)))


def report_top_categories(spark: SparkSession, raw_dir: str, marts_dir: str | None = None, n: int = 10) -> DataFrame:
    w = open_warehouse(spark, raw_dir, marts_dir)
    return R.top_categories(R.with_category(_star(w), w.dim_product), n)


def report_top_categories_filtered(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None,
    start="2018-01-01", end="2018-08-31", states=("RJ", "BA", "DF"), n: int = 10
) -> DataFrame:
    w = open_warehouse(spark, raw_dir, marts_dir)
    return R.top_categories(R.with_category(_star(w, R.ReportFilter.of(start, end, states)), w.dim_product), n)


def report_top_category(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None, start=None, end=None, states=()
) -> DataFrame:
    w = open_warehouse(spark, raw_dir, marts_dir)
    return R.top_category_label(R.with_category(_star(w, R.ReportFilter.of(start, end, states)), w.dim_product))


def report_kpis_previous_period(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None,
    start="2018-01-01", end="2018-08-31", states=("SP", "RJ")
) -> DataFrame:
    """Headline figures of a date range and of the same range one year earlier."""
    w = open_warehouse(spark, raw_dir, marts_dir)
    current = R.ReportFilter.of(start, end, states)
    period = lambda name, flt: R.kpis(_star(w, flt)).select(
        F.lit(name).alias("period"), F.lit(flt.start).alias("start_date"), F.lit(flt.end).alias("end_date"), "*")
    return period("current", current).union(period("previous", current.year_before()))


def dashboard_refresh(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None,
    start="2017-06-01", end="2018-05-31", states=("SP", "MG", "RS"), n: int = 10
) -> DataFrame:
    """Every panel of the dashboard for one choice of filters.

    The filtered star rows are stored once, in the shared work folder, and all panels read them."""
    w = open_warehouse(spark, raw_dir, marts_dir)
    star = table_store(spark, purpose="dashboard").replace("star", _star(w, R.ReportFilter.of(start, end, states)))
    return R.dashboard(star, w.dim_product, n)


def city_revenue_unified(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    w = open_warehouse(spark, raw_dir, marts_dir)
    return city_revenue(_star(w, customer_columns=("state", "city")), w.dim_customer)


def daily_sales(spark: SparkSession, raw_dir: str, marts_dir: str | None = None, sales_dir: str | None = None) -> DailySales:
    """Store the daily totals of all sales in ``sales_dir``, a shared folder."""
    w = open_warehouse(spark, raw_dir, marts_dir)
    sales = DailySales(spark, sales_dir or new_work_dir(spark, "daily-sales"))
    sales.refresh(_star(w), w.dim_product)
    return sales


def rolling_sales_summary(spark: SparkSession, raw_dir: str, marts_dir: str | None = None, days: int = 30) -> DataFrame:
    """Revenue and distinct orders of the last ``days`` days, for every day."""
    return daily_sales(spark, raw_dir, marts_dir).trailing(days)


def filtered_star_rows(
    spark: SparkSession, raw_dir: str, marts_dir: str | None = None,
    start="2017-06-01", end="2018-05-31", states=("SP", "RJ", "MG", "RS")
) -> DataFrame:
    w = open_warehouse(spark, raw_dir, marts_dir)
    return R.filtered_star_rows(w.fact_orders, w.dim_date, w.dim_customer, R.ReportFilter.of(start, end, states))


def revenue_by_weekday(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    w = open_warehouse(spark, raw_dir, marts_dir)
    return R.weekday_revenue(_star(w, date_columns=("full_date", "day_of_week", "day_name", "is_weekend")))


def revenue_by_category_month(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    w = open_warehouse(spark, raw_dir, marts_dir)
    return R.category_month_revenue(R.with_category(_star(w), w.dim_product))


def product_revenue_top(spark: SparkSession, raw_dir: str, marts_dir: str | None = None, n: int = 20) -> DataFrame:
    w = open_warehouse(spark, raw_dir, marts_dir)
    return R.product_revenue_top(_star(w), w.dim_product, n)
