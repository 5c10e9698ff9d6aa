"""Plan shape: no Python evaluation, no cartesian product, filters and column
pruning reach the Parquet scans."""

import contextlib
import io

import pytest

from lodestar.jobs import audits, quality, reports


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    reports.report_kpis_filtered, reports.report_monthly_trend, reports.report_top_categories_filtered,
    reports.report_state_revenue, audits.payment_mismatch_orders, quality.validate_raw_tables,
    quality.failure_cases, audits.seller_revenue_top,
], ids=lambda j: j.__name__)
def test_no_python_no_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(reports.report_kpis_filtered(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp)" in plan or "IsNotNull(order_purchase_timestamp)" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_purchase_timestamp:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(price,0.0)" in plan


def test_published_marts_and_month_pruning(spark, sf001):
    from lodestar.jobs import lifecycle, models
    from lodestar.plans import reports as R
    from lodestar.plans.warehouse import StoredWarehouse
    from lodestar.session import new_work_dir
    from lodestar.sources.tables import TableStore

    d = new_work_dir(spark, "marts-test")
    models.build_marts(spark, sf001, d)
    lazy = sorted(tuple(r) for r in reports.report_monthly_trend_filtered(spark, sf001).collect())
    stored = sorted(tuple(r) for r in reports.report_monthly_trend_filtered(spark, sf001, marts_dir=d).collect())
    assert lazy == stored
    lifecycle.fact_orders_by_month(spark, sf001, d)
    store = TableStore(spark, d)
    w = StoredWarehouse(spark, store)
    flt = R.ReportFilter.of("2017-03-15", "2018-02-10", ["SP", "MG", "PR"])
    trend = R.monthly_trend(R.star(store.read("fact_orders_by_month"), w.dim_date, w.dim_customer, flt))
    assert "PartitionFilters: [isnotnull(purchase_month" in _plan(trend)
    assert sorted(tuple(r) for r in trend.collect()) == lazy
