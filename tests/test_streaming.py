"""Streaming jobs over files arriving in a folder; rows are made up for the test."""



from lodestar.sources.tables import TableStore
from lodestar.streaming import jobs

from .helpers import assert_same_rows, rows

ORDERS = "order_id string, customer_id string, order_status string, _arrival long"


def _deliver(spark, folder, data, ddl):
    spark.createDataFrame(data, ddl).coalesce(1).write.mode("append").parquet(folder)


def test_orders_latest_across_restart(spark, tmp_path):
    src, store = str(tmp_path / "in"), TableStore(spark, str(tmp_path / "tables"))
    ckpt = str(tmp_path / "ckpt")
    _deliver(spark, src, [("o1", "c1", "created", 0), ("o2", "c2", "created", 1), (None, "c3", "x", 2)], ORDERS)
    schema = spark.read.parquet(src).schema
    jobs.orders_latest(jobs.parquet_stream(spark, src, schema), store, ckpt)
    _deliver(spark, src, [("o1", "c1", "delivered", 3), ("o1", "c1", "delivered", 4)], ORDERS)
    _deliver(spark, src, [("o3", "c3", "shipped", 5)], ORDERS)
    got = jobs.orders_latest(jobs.parquet_stream(spark, src, schema), store, ckpt)
    assert_same_rows(rows(got), [("o1", "c1", "delivered"), ("o2", "c2", "created"), ("o3", "c3", "shipped")])
    again = jobs.orders_latest(jobs.parquet_stream(spark, src, schema), store, ckpt)
    assert_same_rows(rows(again), rows(got))


def test_payment_totals_do_not_double_count(spark, tmp_path):
    ddl = "order_id string, payment_value double, _arrival long"
    src, store = str(tmp_path / "in"), TableStore(spark, str(tmp_path / "tables"))
    ckpt = str(tmp_path / "ckpt")
    _deliver(spark, src, [("o1", 10.0, 0), ("o1", -1.0, 1), (None, 2.0, 2)], ddl)
    schema = spark.read.parquet(src).schema
    jobs.payment_totals(jobs.parquet_stream(spark, src, schema), store, ckpt)
    _deliver(spark, src, [("o1", 10.0, 3), ("o2", 0.0, 4), ("o3", None, 5)], ddl)
    got = jobs.payment_totals(jobs.parquet_stream(spark, src, schema), store, ckpt)
    assert_same_rows(rows(got), [("o1", 20.0, 2), (None, 2.0, 1), ("o2", 0.0, 1)])
    got = jobs.payment_totals(jobs.parquet_stream(spark, src, schema), store, ckpt)
    assert_same_rows(rows(got), [("o1", 20.0, 2), (None, 2.0, 1), ("o2", 0.0, 1)])


def test_item_validation_routes_each_row_once(spark, tmp_path):
    ddl = "order_id string, product_id string, price double, freight_value double"
    src = str(tmp_path / "in")
    _deliver(spark, src, [("o1", "p1", 1.0, 0.0), ("o2", None, -1.0, None)], ddl)
    schema = spark.read.parquet(src).schema
    clean, bad, ckpt = str(tmp_path / "clean"), str(tmp_path / "bad"), str(tmp_path / "ckpt")
    jobs.validate_items(jobs.parquet_stream(spark, src, schema), clean, bad, ckpt)
    _deliver(spark, src, [(None, "p1", 2.0, -3.0)], ddl)
    jobs.validate_items(jobs.parquet_stream(spark, src, schema), clean, bad, ckpt)
    jobs.validate_items(jobs.parquet_stream(spark, src, schema), clean, bad, ckpt)
    got = {r["rule"]: (r["failures"], r["rows"]) for r in jobs.validation_counts(spark, clean, bad).collect()}
    assert got == {"order_id_not_null": (1, 3), "product_id_not_null": (1, 3), "price_not_null": (0, 3),
                   "freight_value_not_null": (1, 3), "price_non_negative": (1, 3),
                   "freight_value_non_negative": (1, 3)}
    assert spark.read.parquet(clean).count() == 1 and spark.read.parquet(bad).count() == 2
