from pyspark.sql import functions as F

from lodestar.operators.joins import anti_join, bounded_broadcast, hot_keys, lookup_join
from lodestar.operators.merge import latest_per_key, upsert

from .helpers import assert_same_rows, rows


def test_latest_per_key_and_upsert_any_split(spark):
    data = [("a", 1, 0), ("b", 1, 1), ("a", 2, 2), (None, 9, 3), ("a", 2, 4), ("c", 5, 5), ("b", 7, 6)]
    df = spark.createDataFrame(data, "k string, v int, pos long")
    want = [("a", 2, 4), ("b", 7, 6), ("c", 5, 5)]
    assert_same_rows(rows(latest_per_key(df, "k", "pos")), want)
    for split in range(len(data) + 1):
        first, second = df.where(F.col("pos") < split), df.where(F.col("pos") >= split)
        merged = upsert(latest_per_key(first, "k", "pos"), second, "k", "pos")
        assert_same_rows(rows(merged), want)


def test_lookup_join_strategies_agree(spark):
    fact = spark.createDataFrame(
        [("hot", i) for i in range(50)] + [("x", 1), ("y", 2), (None, 3), ("zz", 4)], "k string, i int")
    dim = spark.createDataFrame([("hot", "H"), ("x", "X"), ("x", "X2"), ("y", "Y"), (None, "N")], "k string, d string")
    plain = rows(fact.join(dim, "k", "left"))
    assert_same_rows(rows(lookup_join(fact, dim, "k")), plain)
    assert hot_keys(fact, "k", 0.5) == ["hot"]
    assert_same_rows(rows(lookup_join(fact, dim, "k", max_broadcast_rows=0, hot_share=0.5)), plain)
    inner = rows(fact.join(dim, "k"))
    assert_same_rows(rows(lookup_join(fact, dim, "k", how="inner", max_broadcast_rows=0, hot_share=0.5)), inner)
    assert bounded_broadcast(dim, 5)[1] and not bounded_broadcast(dim, 4)[1]


def test_anti_join_ignores_null_keys(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    assert rows(anti_join(child, parent, "k")) == [("b",)]


def test_row_bound_memo_is_exact(spark):
    from lodestar.operators.joins import bounded_rows

    df = spark.range(10)
    assert not bounded_rows(df, 5)
    assert bounded_rows(df, 10)
    assert not bounded_rows(df, 9)
    assert bounded_rows(df, 100)
