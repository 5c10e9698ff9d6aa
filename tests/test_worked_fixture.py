"""A small hand-made warehouse (all rows made up for the test) whose expected
results are worked out by hand: orphans, unknown customers and products, a NULL
purchase time, a negative price, a negative and an unknown payment."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators import quality as Q
from lodestar.plans import checks as C
from lodestar.plans import reports as R
from lodestar.plans.staging import STAGING_MODELS
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.raw import RAW_SCHEMAS, RawTables

T = dt.datetime


@pytest.fixture(scope="module")
def frames(spark):
    orders = [
        ("o1", "c1", "delivered", T(2017, 12, 31, 23, 59, 59)),
        ("o2", "c2", "canceled", T(2018, 1, 1, 0, 0, 0)),
        ("o3", "c3", "shipped", T(2018, 1, 6, 10, 0, 0)),
        ("o4", "c1", "created", T(2018, 2, 10, 8, 0, 0)),
        ("o5", "c9", "delivered", T(2018, 1, 1, 12, 0, 0)),
        ("o6", "c2", "approved", None),
    ]
    customers = [
        ("c1", "u1", "01037", " santa barbara d'oeste ", "sp"),
        ("c2", "u1", "22790", "mogi-guacu", "RJ "),
        ("c3", "u3", "69900", "SÃO paulo", "SP"),
        ("c4", "u4", "70000", "brasilia", "DF"),
    ]
    products = [("p1", "cama_mesa_banho"), ("p2", None), ("p3", "pc_gamer")]
    items = [
        ("o1", 1, "p1", 100.0, 10.0), ("o1", 2, "p2", 50.0, 5.0), ("o2", 1, "p1", 30.0, 0.0),
        ("o2", 2, "p3", -1.0, 2.0), ("o3", 1, "p9", 20.0, 4.0), ("o5", 1, "p3", 70.0, 7.0),
        ("o6", 1, "p3", 40.0, 1.0), ("o9", 1, "p1", 999.0, 9.0),
    ]
    payments = [
        ("o1", 1, "credit_card", 150.0), ("o1", 2, "voucher", 15.0), ("o2", 1, "boleto", 30.0),
        ("o2", 2, "voucher", -5.0), ("o5", 1, "pix", 77.0), ("o6", 1, "debit_card", 41.0),
    ]
    est = T(2018, 3, 1)
    out = {
        "raw_orders": spark.createDataFrame(
            [(o, c, s, p, p, p, p, est) for o, c, s, p in orders], RAW_SCHEMAS["raw_orders"]),
        "raw_customers": spark.createDataFrame(customers, RAW_SCHEMAS["raw_customers"]),
        "raw_products": spark.createDataFrame(
            [(p, c, 10.0, 100.0, 1.0, 500.0, 10.0, 10.0, 10.0) for p, c in products], RAW_SCHEMAS["raw_products"]),
        "raw_order_items": spark.createDataFrame(
            [(o, i, p, "s1", T(2018, 1, 1), pr, fr) for o, i, p, pr, fr in items], RAW_SCHEMAS["raw_order_items"]),
        "raw_order_payments": spark.createDataFrame(
            [(o, s, t, 1, v) for o, s, t, v in payments], RAW_SCHEMAS["raw_order_payments"]),
    }
    return out


@pytest.fixture(scope="module")
def wh(spark, frames):
    return Warehouse(spark, raw=RawTables(spark, reader=lambda name: frames[name]))


def _star(wh, flt=R.NO_FILTER, **kw):
    return R.star(wh.fact_orders, wh.dim_date, wh.dim_customer, flt, **kw)


def test_staged_customers(wh):
    got = {r["customer_id"]: (r["city"], r["state"], r["zip_code_prefix"]) for r in wh.staging.customers.collect()}
    assert got["c1"] == ("Santa Barbara D'Oeste", "SP", "01037")
    assert got["c2"] == ("Mogi-Guacu", "RJ", "22790")
    assert got["c3"] == ("São Paulo", "SP", "69900")


def test_dim_date(wh):
    got = {r["date_key"]: (r["day_of_week"], r["is_weekend"]) for r in wh.dim_date.collect()}
    assert got == {20171231: (0, True), 20180101: (1, False), 20180106: (6, True), 20180210: (6, True)}


def test_fact_rows(wh):
    rows = {(r["order_id"], r["order_item_id"]): r for r in wh.fact_orders.collect()}
    assert set(rows) == {("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o5", 1), ("o6", 1)}
    assert rows[("o1", 1)]["order_item_key"] == "d6deb0c4ae1b1259b4e11dd05bf8d397"
    assert rows[("o1", 1)]["date_key"] == 20171231 and rows[("o1", 2)]["payment_value"] == 165.0
    assert rows[("o2", 1)]["payment_value"] == 30.0
    assert rows[("o3", 1)]["product_key"] is None and rows[("o3", 1)]["payment_value"] is None
    assert rows[("o5", 1)]["customer_key"] is None and rows[("o5", 1)]["payment_value"] == 77.0
    assert rows[("o6", 1)]["date_key"] is None and rows[("o6", 1)]["payment_value"] == 41.0


def test_payment_total_counts_each_order_once(wh):
    per_order = wh.fact_orders.groupBy("order_id").agg(F.max("payment_value").alias("p"))
    assert per_order.agg(F.sum("p")).first()[0] == 313.0
    assert wh.fact_orders.agg(F.sum("payment_value")).first()[0] == 478.0


def test_filter_choices(wh):
    assert [r[0] for r in R.states(wh.dim_customer).collect()] == ["DF", "RJ", "SP"]
    assert tuple(R.date_bounds(wh.dim_date).first()) == (dt.date(2017, 12, 31), dt.date(2018, 2, 10))


def test_kpis(wh):
    r = R.kpis(_star(wh)).first()
    assert (r["total_revenue"], r["total_orders"], r["total_freight"]) == (200.0, 3, 19.0)
    assert r["avg_order_value"] == pytest.approx(200 / 3)
    empty = R.kpis(_star(wh, R.ReportFilter.of(states=["DF"]))).first()
    assert tuple(empty) == (0.0, 0, 0.0, None)
    dash = R.top_category_label(R.with_category(_star(wh, R.ReportFilter.of(states=["DF"])), wh.dim_product))
    assert dash.first()["label"] == "—"


def test_inclusive_date_range(wh):
    r = R.kpis(_star(wh, R.ReportFilter.of("2017-12-31", "2017-12-31"))).first()
    assert (r["total_revenue"], r["total_orders"]) == (150.0, 1)


def test_trend_categories_states(wh):
    assert [tuple(r) for r in R.monthly_trend(_star(wh)).collect()] == [
        (dt.date(2017, 12, 1), 150.0, 1), (dt.date(2018, 1, 1), 50.0, 2)]
    cats = R.with_category(_star(wh), wh.dim_product)
    assert [tuple(r) for r in R.top_categories(cats).collect()] == [("Cama Mesa Banho", 130.0, 2), ("Unknown", 70.0, 2)]
    assert R.top_category_label(cats).first()["label"] == "Cama Mesa Banho"
    assert [tuple(r) for r in R.state_revenue(_star(wh)).collect()] == [("SP", 170.0, 2), ("RJ", 30.0, 1)]


def test_model_tests(wh):
    models = {name: wh.staging.model(name) for name in STAGING_MODELS}
    models.update({n: getattr(wh, n) for n in ("dim_customer", "dim_product", "dim_date", "fact_orders")})
    res = C.model_tests(models).collect()
    assert len(res) == 44
    failed = {(r["model"], r["test_type"], r["column_name"]) for r in res if not r["passed"]}
    assert failed == {("stg_order_payments", "accepted_values", "payment_type"),
                      ("fact_orders", "not_null", "customer_key"), ("fact_orders", "not_null", "date_key")}


def test_raw_suites(frames):
    summary = reduce(DataFrame.unionByName, [Q.evaluate(frames[t], s) for t, s in C.RAW_SUITES.values()])
    failed = {(r["suite"], r["rule"], r["column_name"]) for r in summary.where(~F.col("passed")).collect()}
    assert failed == {("order_items", "non_negative", "price"), ("order_payments", "non_negative", "payment_value"),
                      ("order_payments", "in_set", "payment_type")}
    with pytest.raises(Q.SuiteFailed, match="order_items, order_payments"):
        Q.raise_on_failures(summary)
    cases = reduce(DataFrame.unionByName, [Q.failure_rows(frames[t], s) for t, s in C.RAW_SUITES.values()])
    assert sorted(tuple(r) for r in cases.collect()) == [
        ("order_items", "non_negative", "price", "-1.0"),
        ("order_payments", "in_set", "payment_type", "pix"),
        ("order_payments", "non_negative", "payment_value", "-5.0"),
    ]


def test_expectation_suites_all_fail(frames):
    ev = reduce(DataFrame.unionByName, [Q.evaluate(frames[t], s) for t, s in C.EXPECTATION_SUITES.values()])
    failed = {(r["suite"], r["rule"], r["column_name"]) for r in ev.where(~F.col("passed")).collect()}
    assert ("orders", "not_null", "order_purchase_timestamp") in failed
    assert {s for s, _, _ in failed} == {"orders", "order_items", "order_payments"}
