"""Repeated customer, order and product rows, with results worked out by hand. All rows are
made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodestar.functions.money import money_sum
from lodestar.jobs import quality
from lodestar.plans import reports as R
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.raw import RAW_SCHEMAS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    day = dt.datetime(2018, 3, 5, 9)
    tables = {
        # o1 is stored twice; c1 has two customer rows; p1 has two product rows.
        "raw_orders": [("o1", "c1", "delivered", *[day] * 5)] * 2 + [("o2", "c2", "delivered", *[day] * 5)],
        "raw_customers": [("c1", "u1", "01000", "a", "SP")] * 2 + [("c2", "u2", "02000", "b", "RJ")],
        "raw_products": [("p1", "toys", *[1.0] * 7)] * 2 + [("p2", "books", *[1.0] * 7)],
        "raw_order_items": [("o1", 1, "p2", "s1", day, 10.004, 1.0), ("o2", 1, "p1", "s1", day, 3.0, 0.5)],
        "raw_order_payments": [("o1", 1, "voucher", 1, 0.004), ("o1", 2, "voucher", 1, 0.004),
                               ("o1", 3, "voucher", 1, 1.005)],
    }
    root = tmp_path_factory.mktemp("repeated")
    for name, data in tables.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_fact_rows_multiply_with_repeated_rows(spark, folder):
    fact = Warehouse(spark, folder).fact_orders.collect()
    # o1: one item x two order rows x two customer rows; o2: one item x two product rows.
    assert sorted(r["order_id"] for r in fact) == ["o1"] * 4 + ["o2"] * 2
    assert {r["order_id"]: r["payment_value"] for r in fact} == {"o1": 1.013, "o2": None}


def test_reports_weigh_repeated_rows(spark, folder):
    w = Warehouse(spark, folder)
    star = R.star(w.fact_orders, w.dim_date, w.dim_customer)
    # The star meets the two customer rows of o1 again: 4 x 2 rows of 10.004, 2 rows of 3.
    assert [(r["state"], r["revenue"], r["orders"]) for r in R.state_revenue(star).collect()] == [
        ("SP", 80.032, 1), ("RJ", 6.0, 1)]
    assert tuple(R.kpis(star).first()) == (86.032, 2, 9.0, 43.016)
    # Categories meet the two product rows of p1 again.
    top = R.top_categories(R.with_category(star, w.dim_product)).collect()
    assert [(r["category"], r["revenue"]) for r in top] == [("Books", 80.032), ("Toys", 12.0)]


def test_sums_keep_fractions_of_a_cent(spark):
    amounts = spark.createDataFrame([(0.004,), (0.004,), (1.005,), (None,), (float("nan"),)], "v double")
    assert amounts.agg(money_sum(F.col("v"))).first()[0] == 1.013


def test_a_suite_reads_each_table_once(spark, folder):
    plan = quality.check_required(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == plan.count("Aggregate [") <= 3
