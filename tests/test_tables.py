import pytest
from pyspark.sql import functions as F

from lodestar.sources.tables import TableStore


def test_failed_replace_keeps_old_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = spark.range(100).withColumn("v", F.col("id") * 2)
    store.replace("t", first)
    # A source that fails on some rows only, after other tasks have written files.
    bad = spark.range(0, 1000, 1, 8).withColumn(
        "v", F.when(F.col("id") == 777, F.raise_error(F.lit("boom"))).otherwise(F.col("id")))
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert store.read("t").count() == 100
    assert len(store.versions("t")) == 1
    store.replace("t", first)
    assert sorted(tuple(r) for r in store.read("t").collect()) == sorted(tuple(r) for r in first.collect())


def test_partitioned_replace(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "a")], "x int, p string")
    back = store.replace("t", df, partition_by=["p"])
    assert sorted((r["x"], r["p"]) for r in back.collect()) == [(1, "a"), (2, None), (3, "a")]


def test_row_numbers_follow_file_order(spark, tmp_path):
    from lodestar.sources.raw import numbered_rows

    path = str(tmp_path / "multi")
    # Three files; the table's row order is file-name order, then row order within a file.
    for start in (0, 100, 250):
        spark.range(start, start + 50 + start // 10).coalesce(1).write.mode("append").parquet(path)
    df = spark.read.parquet(path)
    numbered, n = numbered_rows(df, "pos")
    got = sorted((r["pos"], r["id"]) for r in numbered.collect())
    files = sorted({r[0] for r in df.select(F.col("_metadata.file_path")).collect()})
    per_file = [sorted(r["id"] for r in df.where(F.col("_metadata.file_path") == f).collect()) for f in files]
    want_ids = [i for ids in per_file for i in ids]
    assert n == len(want_ids) == len(got)
    assert [i for _, i in got] == want_ids
    assert [p for p, _ in got] == list(range(n))


def test_append_log_reads_committed_parts(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = store.read_log("log", "x long")
    assert empty.count() == 0
    store.append("log", spark.range(3).toDF("x"))
    with pytest.raises(Exception):
        store.append("log", spark.range(0, 100, 1, 4).select(
            F.when(F.col("id") == 50, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x")))
    store.append("log", spark.range(10, 12).toDF("x"))
    assert sorted(r["x"] for r in store.read_log("log").collect()) == [0, 1, 2, 10, 11]
