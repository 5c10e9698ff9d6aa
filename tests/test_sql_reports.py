"""Parameterized SQL reports agree with the DataFrame reports."""

import pytest

from lodestar.plans import reports as R
from lodestar.plans.sql_reports import for_bar_chart, register_sales, run_report
from lodestar.plans.warehouse import Warehouse

from .helpers import assert_same_rows, rows


@pytest.fixture(scope="module")
def wh(spark, sf001):
    w = Warehouse(spark, sf001)
    register_sales(w)
    return w


@pytest.mark.parametrize("start,end,states", [
    ("2017-01-01", "2017-12-31", ("SP", "RJ")),
    ("2016-01-01", "2019-01-01", ()),
    ("2030-01-01", "2030-12-31", ()),
])
def test_sql_matches_dataframe(spark, wh, start, end, states):
    flt = R.ReportFilter.of(start, end, states)
    star = R.star(wh.fact_orders, wh.dim_date, wh.dim_customer, flt)
    assert_same_rows(rows(run_report(spark, "kpis", start, end, states)), rows(R.kpis(star)))
    assert rows(run_report(spark, "monthly_trend", start, end, states)) == rows(R.monthly_trend(star))
    assert_same_rows(rows(run_report(spark, "state_revenue", start, end, states)), rows(R.state_revenue(star)))
    cats = rows(run_report(spark, "top_categories", start, end, states))
    want = rows(R.top_categories(R.with_category(star, wh.dim_product)))
    assert [(r[1], r[2]) for r in cats] == [(r[1], r[2]) for r in want]


def test_bar_chart_order(spark, wh):
    top = R.top_categories(R.with_category(R.star(wh.fact_orders, wh.dim_date, wh.dim_customer), wh.dim_product))
    revenues = [r["revenue"] for r in for_bar_chart(top).collect()]
    assert revenues == sorted(revenues) and len(revenues) == 10
