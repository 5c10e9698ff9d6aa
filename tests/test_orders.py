"""Category and stage analyses and the dashboard, with results worked out by hand. All rows
are made up for the test."""

import datetime as dt
import logging

import pytest

from lodestar.jobs import orders, reports
from lodestar.jobs.loading import ingest_raw_files
from lodestar.plans.reports import ReportFilter
from lodestar.sources.raw import RAW_SCHEMAS
from lodestar.sources.tables import table_store

from tests.helpers import assert_same_rows, rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = lambda month, day, hour=0, year=2018: dt.datetime(year, month, day, hour)
    buy = at(3, 5)
    tables = {
        "raw_orders": [
            ("o1", "c1", "delivered", buy, at(3, 5, 2), at(3, 6, 2), at(3, 7, 2), None),
            ("o1", "c1", " Canceled", buy, at(3, 5, 2), at(3, 6, 2), at(3, 7, 2), None),
            ("o2", "c2", "returned", buy, at(3, 5, 4), at(3, 5, 3), None, None),
            ("o3", "c1", None, at(3, 9, year=2017), None, None, None, None),
            ("o4", "c1", "unavailable", None, buy, buy, buy, None)],
        "raw_customers": [("c1", "u1", "01000", "a", "SP"), ("c2", "u2", "02000", "b", "RJ")],
        "raw_products": [("p1", "toys", *[1.0] * 7), ("p2", "books", *[1.0] * 7), ("p3", None, *[1.0] * 7)],
        "raw_order_items": [("o1", 1, "p1", "s", buy, 10.0, 1.0), ("o1", 2, "p2", "s", buy, 5.0, 1.0),
                            ("o1", 3, "p2", "s", buy, -1.0, 1.0), ("o2", 1, "p1", "s", buy, 7.0, 0.0),
                            ("o2", 1, "p1", "s", buy, 7.0, 0.0), ("o3", 1, "p3", "s", buy, 2.0, 0.0),
                            ("o3", 2, "gone", "s", buy, 2.0, 0.0), ("none", 1, "p1", "s", buy, 2.0, 0.0)],
        "raw_order_payments": [("o1", 1, "voucher", 1, 1.0)],
    }
    root = tmp_path_factory.mktemp("orders")
    for name, data in tables.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_return_rates_count_an_order_once_per_category(spark, folder):
    assert_same_rows(rows(orders.product_return_rates(spark, folder)),
                     [("toys", 2, 1, 0.5), ("books", 1, 1, 1.0), ("unknown", 1, 0, 0.0)])


def test_category_affinity(spark, folder):
    assert_same_rows(rows(orders.category_affinity(spark, folder)), [("books", "toys", 1, 1, 2, 1.5)])


def test_stage_times(spark, folder):
    march = dt.date(2018, 3, 1)
    assert_same_rows(rows(orders.order_stage_times(spark, folder)), [
        (march, "approval", 2, 0, 2.0, 4.0), (march, "handling", 2, 1, 24.0, 24.0), (march, "transit", 1, 0, 24.0, 24.0)])


def test_previous_period(spark, folder):
    got = rows(reports.report_kpis_previous_period(spark, folder, start="2018-03-01", end="2018-03-31", states=["SP"]))
    day = dt.date
    # Each item of o1 meets both of its order rows.
    assert_same_rows(got, [("current", day(2018, 3, 1), day(2018, 3, 31), 30.0, 1, 4.0, 30.0),
                           ("previous", day(2017, 3, 1), day(2017, 3, 31), 4.0, 1, 0.0, 4.0)])
    assert ReportFilter.of("2016-02-29", None).year_before().start == day(2015, 2, 28)


def test_dashboard_panels(spark, folder):
    got = rows(reports.dashboard_refresh(spark, folder, start="2018-01-01", end="2018-12-31", states=[], n=1))
    assert_same_rows(got, [
        ("headline", "all", "Toys", 44.0, 2, 22.0), ("month", "2018-03-01", "2018-03-01", 44.0, 2, 22.0),
        ("category", "toys", "Toys", 34.0, 2, 17.0), ("state", "SP", "SP", 30.0, 1, 30.0),
        ("state", "RJ", "RJ", 14.0, 1, 14.0)])
    assert rows(reports.dashboard_refresh(spark, folder, start="2030-01-01")) == [("headline", "all", "—", 0.0, 0, None)]


def test_missing_files_are_named(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        assert ingest_raw_files(spark, str(tmp_path), table_store(spark), {"orders": "orders.csv"}).isEmpty()
    assert "orders.csv is missing" in caplog.text
