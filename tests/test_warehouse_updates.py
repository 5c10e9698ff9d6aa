"""Deliveries, clean publishing, reload reports and address history, on rows made up for the test."""

import datetime as dt
import itertools
import logging
import random

import pytest
from pyspark.sql import functions as F

from lodestar.jobs import history, loading
from lodestar.plans import clean
from lodestar.plans.incremental import IncrementalWarehouse
from lodestar.plans.refresh import same_rows
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.raw import RAW_TABLES, RawTables, read_raw
from lodestar.sources.releases import Release, Releases
from lodestar.sources.tables import TableStore
from tests.helpers import assert_same_rows, rows

MARTS = ("dim_customer", "dim_product", "dim_date", "fact_orders")


def _deliveries(spark, folder, n=2):
    def part(i):
        def reader(name):
            df = read_raw(spark, folder, name)
            return df.where(F.pmod(F.xxhash64(F.lit(name), *df.columns[:2]), F.lit(n)) == i)
        return RawTables(spark, reader=reader)
    return [part(i) for i in range(n)]


def test_deliveries_add_up_to_a_rebuild(spark, sf0001, tmp_path):
    folder = sf0001
    warehouse = IncrementalWarehouse(spark, str(tmp_path / "w"))
    first, second = _deliveries(spark, folder)
    assert warehouse.apply("1", first) and warehouse.apply("2", second)
    whole = Warehouse(spark, folder)
    for name in MARTS:
        assert_same_rows(rows(warehouse.mart(name).select(*whole.mart(name).columns)), rows(whole.mart(name)))
    assert not warehouse.apply("2", second)
    assert same_rows(warehouse.mart("fact_orders"), whole.fact_orders)


def test_a_small_delivery_keeps_other_months(spark, sf0001, tmp_path):
    warehouse = IncrementalWarehouse(spark, str(tmp_path / "w"))
    warehouse.apply("all", RawTables(spark, sf0001))
    before = warehouse.releases.current().tables["fact_orders"]
    one = read_raw(spark, sf0001, "raw_order_payments").join(warehouse.mart("fact_orders").limit(1), "order_id", "left_semi")
    late = RawTables(spark, reader=lambda name: (one if name == "raw_order_payments" else read_raw(spark, sf0001, name)).limit(
        1 if name == "raw_order_payments" else 0))
    warehouse.apply("late payment", late)
    after = warehouse.releases.current().tables["fact_orders"]
    assert before.keys() == after.keys() and sum(before[m] != after[m] for m in before) <= 1


def test_clean_rows_pass_every_test(spark, sf0001, tmp_path):
    folder = sf0001
    releases = Releases(spark, str(tmp_path / "clean"))
    counts, published = clean.publish_clean(spark, RawTables(spark, folder), releases)
    assert published
    for r in counts.collect():
        df = read_raw(spark, folder, r["table_name"])
        assert r["row_count"] == df.count() == r["repeated"] + r["invalid"] + r["orphaned"] + r["kept"]
        assert r["row_count"] - r["repeated"] == df.distinct().count()
    assert releases.read("fact_orders").count() > 0


def test_rejection_spreads_and_a_failed_test_keeps_the_old_marts(spark, tmp_path, caplog):
    at = dt.datetime(2018, 1, 1)
    order = lambda i, c, status="shipped", when=at: (i, c, status, when, None, None, None, None)
    data = {
        "raw_orders": [order("o1", "c1"), order("o1", "c1"), order("o2", "c2"), order("o3", "c1", "lost"), order("o4", "c3"),
                       order("o5", "c1"), order("o5", "c1", "canceled"), order("o6", "c1", when=None)],
        "raw_customers": [("c1", "u1", "1", "x", "SP"), ("c2", "u2", "1", "x", None), ("c4", "u", "1", "x", "SP"), ("c4", "u", "2", "x", "SP")],
        "raw_products": [("p1", None, *[None] * 7), (None, "x", *[None] * 7)],
        "raw_order_items": [("o1", 1, "p9", "s", at, 1.0, 0.0), ("o1", 2, "p1", "s", at, -1.0, 0.0), ("o2", 1, "p1", "s", at, 1.0, 0.0),
                            ("o1", 3, "p1", "s", at, 1.0, 0.0), ("o1", 3, "p2", "s", at, 1.0, 0.0)],
        "raw_order_payments": [("o1", 1, "voucher", 1, 5.0), ("o1", 1, "voucher", 1, 5.0), ("o1", 2, "pix", 1, 5.0), ("o3", 1, "boleto", 1, 5.0)],
    }
    from lodestar.sources.raw import RAW_SCHEMAS

    raw = RawTables(spark, reader=lambda name: spark.createDataFrame(data[name], RAW_SCHEMAS[name]))
    releases = Releases(spark, str(tmp_path / "clean"))
    counts, published = clean.publish_clean(spark, raw, releases)
    assert {r[0]: tuple(r)[1:] for r in counts.collect()} == {
        "raw_orders": (8, 1, 4, 2, 1), "raw_customers": (4, 0, 3, 0, 1), "raw_products": (2, 0, 1, 0, 1),
        "raw_order_items": (5, 0, 3, 1, 1), "raw_order_payments": (4, 1, 1, 1, 1)}
    assert published and releases.read("judged_raw_orders").where("order_id = 'o2'").first()["reason"] == "orphaned"
    before = releases.current()
    failing = lambda w, marts: spark.createDataFrame([("made up", 1)], "test string, failures long")
    with caplog.at_level(logging.WARNING):
        assert not clean.publish_clean(spark, raw, releases, tests=failing)[1]
    assert releases.current() == before and "made up (1)" in caplog.text


def test_judging_moves_each_item_twice(spark, sf0001, capsys):
    """Once to find exact copies, and once to meet its order and the other holders of its id."""
    items, orders = (read_raw(spark, sf0001, t) for t in ("raw_order_items", "raw_orders"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean.judged("raw_order_items", items, orders).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3  # the third moves the orders' ids


def test_same_rows_counts_repeats(spark):
    table = lambda *values: spark.createDataFrame([(v, 1.0) for v in values], "order_id string, price double")
    a = table("x", "x", None, "f" * 32)
    assert same_rows(a, table("f" * 32, None, "x", "x"))
    assert not same_rows(a, table("x", None, None, "f" * 32)) and not same_rows(a, table("x", "x", None, "F" * 32))
    assert not same_rows(a, table("x", "x", None)) and not same_rows(table("x"), a)


def test_releases_switch_all_tables_together(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    assert releases.current() == Release()
    one = Release({t: {"all": releases.write(t, spark.range(n))} for t, n in (("a", 1), ("b", 2))}, ("x", "b", "a"))
    releases.publish(one)
    releases.write("a", spark.range(9))
    assert releases.current() == one and releases.read("a").count() == 1
    with pytest.raises(FileNotFoundError):
        releases.read("c")


def test_reload_reports_changed_rows(spark, tmp_path, caplog):
    store, files = TableStore(spark, str(tmp_path / "raw")), {"orders": "o.csv", "products": "p.csv", "customers": "none.csv"}
    for n, (orders, products) in enumerate([("a,1\na,1\nb,\nc,3", "p,1"), ("a,1\nb,\nb,\nc,3.5", None)]):
        d = tmp_path / str(n)
        d.mkdir()
        (d / "o.csv").write_text(f"order_id,x\n{orders}\n")
        if products:
            (d / "p.csv").write_text(f"product_id,x\n{products}\n")
        with caplog.at_level(logging.WARNING):
            report = {r[0]: tuple(r)[1:] for r in loading.reload_changes(spark, str(d), store, files).collect()}
        assert report == ({"orders": (True, 0, 4, 4, 0), "products": (True, 0, 1, 1, 0)} if n == 0 else
                          {"orders": (True, 4, 4, 2, 2), "products": (False, 1, 1, 0, 0)})
    assert "p.csv is missing" in caplog.text


def test_address_periods_match_a_walk_through_time(spark):
    rng = random.Random(1)
    day = lambda n: dt.datetime(2018, 1, 1) + dt.timedelta(days=n)
    customers = [(f"c{i}", rng.choice(["u1", "u2", None]), rng.choice(["1", None]), rng.choice(["x", "ß"]), "SP") for i in range(60)]
    orders = [(f"c{rng.randrange(70)}", day(rng.randrange(90)) if rng.random() < 0.9 else None) for _ in range(150)]
    got = history.address_periods(
        spark.createDataFrame(customers + customers[:5], "customer_id string, customer_unique_id string, zip_code_prefix string, city string, state string"),
        spark.createDataFrame(orders, "customer_id string, order_purchase_timestamp timestamp_ntz"))
    want = []
    for person in ("u1", "u2"):
        seen = {}
        for (c, u, *address), (d, when) in itertools.product(customers, orders):
            if u == person and c == d and when:
                key = [(a is not None, a or "") for a in address]
                seen[when] = min(seen.get(when, (key, address)), (key, address))
        times = sorted(seen)
        starts = [t for i, t in enumerate(times) if i == 0 or seen[t] != seen[times[i - 1]]]
        want += [(person, *seen[t][1], t, e) for t, e in zip(starts, [*starts[1:], None])]
    assert_same_rows(rows(got), want)
