"""Tables kept by streams: batches that come again, crashes, merged parts. Rows are made up for the test."""

import datetime as dt
import os

import pytest

from lodestar.plans.warehouse import Warehouse
from lodestar.sources.raw import RAW_SCHEMAS
from lodestar.sources.tables import TableStore
from lodestar.streaming import jobs
from lodestar.streaming.tables import KeyedTable, StreamTables

from .helpers import assert_same_rows, rows

STATES = "k string, state string, pos long"
MARCH, APRIL = dt.datetime(2018, 3, 5, 9), dt.datetime(2018, 4, 2, 9)
ORDERS = [("o1", "c1", "delivered", *[MARCH] * 5), ("o2", "c1", "shipped", *[APRIL] * 5),
          ("o3", "c1", "shipped", *[APRIL] * 5), (None, "c1", "shipped", *[APRIL] * 5)]
ITEMS = [("o1", 1, "p1", "s1", MARCH, 10.0, 1.0), ("o2", 1, "p1", "s1", APRIL, 5.0, 1.0),
         ("o1", 2, "p1", "s1", MARCH, 2.5, 1.0), ("o3", 1, None, "s1", APRIL, 4.0, 1.0),
         ("o3", 2, "p1", "s1", APRIL, -4.0, 1.0)]


def _upsert(tables, keyed, spark, batch_id, data):
    batch = spark.createDataFrame(data, STATES)
    return tables.once(batch, batch_id, lambda release: keyed.upsert(release, batch))


def test_a_batch_counts_once_and_parts_are_merged(spark, tmp_path):
    tables = StreamTables(spark, str(tmp_path / "t"), "progress")
    keyed = KeyedTable(tables, "states", ["k"], "pos", merge_every=3)
    assert keyed.finish(STATES).count() == 0
    for i in range(5):
        assert _upsert(tables, keyed, spark, i, [("a", f"s{i}", i), (None, "n", i), (f"k{i}", "new", i)])
        assert len(tables.releases.current().tables["states"]) < 3
    assert not _upsert(tables, keyed, spark, 4, [("a", "again", 99)])
    want = [("a", "s4", 4), (None, "n", 4)] + [(f"k{i}", "new", i) for i in range(5)]
    assert_same_rows(rows(keyed.finish(STATES)), want)
    assert_same_rows(rows(tables.releases.read("states")), want)
    # Another stream into the same table counts its own batches.
    other = StreamTables(spark, str(tmp_path / "t"), "other progress")
    assert _upsert(other, KeyedTable(other, "states", ["k"], "pos"), spark, 0, [("a", "other", 100)])


def test_a_failed_batch_leaves_the_table_as_it_was(spark, tmp_path):
    tables = StreamTables(spark, str(tmp_path / "t"), "progress")
    keyed = KeyedTable(tables, "states", ["k"], "pos")
    _upsert(tables, keyed, spark, 0, [("a", "first", 0)])

    second = spark.createDataFrame([("a", "second", 1)], STATES)

    def fails_after_writing(release):
        keyed.upsert(release, second)
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        tables.once(second, 1, fails_after_writing)
    assert rows(keyed.finish(STATES)) == [("a", "first", 0)]
    assert _upsert(tables, keyed, spark, 1, [("a", "second", 1)])
    assert rows(keyed.finish(STATES)) == [("a", "second", 1)]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("shop")
    tables = {"raw_orders": ORDERS, "raw_order_items": ITEMS,
              "raw_customers": [("c1", "u1", "01000", "a", "SP")],
              "raw_products": [("p1", "toys", *[1.0] * 7)],
              "raw_order_payments": [("o1", 1, "voucher", 1, 12.5)]}
    for name, data in tables.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return Warehouse(spark, str(root))


def _arrive(spark, folder, table, data):
    """Bring rows in one more file and return the stream over all that came."""
    df = spark.createDataFrame(data, RAW_SCHEMAS[table])
    df.coalesce(1).write.mode("append").parquet(folder)
    return jobs.parquet_stream(spark, folder, df.schema)


def _forget_last_commit(checkpoint):
    """Leave the progress as a crash does that comes after the sink and before Spark's own note of it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for f in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, f)):
            os.remove(os.path.join(commits, f))


def test_months_are_stored_and_late_items_change_theirs(spark, warehouse, tmp_path):
    store, progress, src = TableStore(spark, str(tmp_path / "t")), str(tmp_path / "progress"), str(tmp_path / "in")
    items = _arrive(spark, src, "raw_order_items", ITEMS[:2])
    first = jobs.monthly_revenue(items, warehouse, store, progress)
    assert rows(first) == [(dt.date(2018, 3, 1), 10.0, 1), (dt.date(2018, 4, 1), 5.0, 1)]
    _forget_last_commit(progress)
    items = _arrive(spark, src, "raw_order_items", ITEMS[2:])
    want = [(dt.date(2018, 3, 1), 12.5, 1), (dt.date(2018, 4, 1), 9.0, 2)]
    assert rows(jobs.monthly_revenue(items, warehouse, store, progress)) == want
    stored = StreamTables(spark, f"{store.root}/monthly_revenue", progress).releases
    assert_same_rows(rows(stored.read("monthly_revenue")), want)


def test_fact_rows_are_stored_once_whichever_side_comes_first(spark, warehouse, tmp_path):
    store, progress = TableStore(spark, str(tmp_path / "t")), str(tmp_path / "progress")
    items, orders = str(tmp_path / "items"), str(tmp_path / "orders")

    def run(some_items, some_orders):
        return jobs.fact_items(_arrive(spark, items, "raw_order_items", some_items),
                               _arrive(spark, orders, "raw_orders", some_orders), warehouse, store, progress)

    assert run(ITEMS[:1], ORDERS[1:2]).count() == 0
    assert run(ITEMS[1:2], ORDERS[:1]).count() == 2
    _forget_last_commit(progress)
    fact = run(ITEMS[2:], ORDERS[2:])
    whole = warehouse.fact_orders
    assert_same_rows(rows(fact.select(*whole.columns)), rows(whole))
    stored = StreamTables(spark, f"{store.root}/fact_items", progress).releases.current()
    assert set(stored.tables) == {"fact_items"}


def test_items_and_orders_wait_in_a_table_and_not_in_memory(spark, warehouse, tmp_path, monkeypatch):
    store, progress = TableStore(spark, str(tmp_path / "t")), str(tmp_path / "progress")
    items = _arrive(spark, str(tmp_path / "items"), "raw_order_items", ITEMS)
    orders = _arrive(spark, str(tmp_path / "orders"), "raw_orders", ORDERS)

    def lost(*_, **__):
        raise RuntimeError("lost")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(jobs.marts, "fact_orders", lost)
        jobs.fact_items(items, orders, warehouse, store, progress)
    assert not os.path.exists(os.path.join(progress, "state"))
    whole = rows(warehouse.fact_orders)
    for _ in range(2):
        assert_same_rows(rows(jobs.fact_items(items, orders, warehouse, store, progress)), whole)
    # Another stream adds its own rows to the table, and the first one goes on from where it was.
    for checkpoint in (f"{progress}-2", progress):
        assert_same_rows(rows(jobs.fact_items(items, orders, warehouse, store, checkpoint)), whole * 2)
