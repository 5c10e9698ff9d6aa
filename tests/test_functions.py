import datetime as dt

from pyspark.sql import functions as F

from lodestar.functions.calendar import date_key, day_name, day_of_week, is_weekend, month_name, month_start
from lodestar.functions.keys import composite_key, md5_key, pack_ids, unpack_ids
from lodestar.functions.money import money_sum, money_sum_or_zero, safe_divide
from lodestar.functions.text import category_label, title_case, trim_spaces


def _one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


def test_title_case_splits_on_every_non_word_character(spark):
    cases = {
        " mogi-guacu": " Mogi-Guacu",
        "d'oeste": "D'Oeste",
        "SÃO paulo": "São Paulo",
        "santa barbara d'oeste": "Santa Barbara D'Oeste",
        "3a bc": "3a Bc",
        # decomposed Unicode: the combining tilde separates runs; no normalisation
        "são": "SãO",
        "": "",
    }
    for raw, want in cases.items():
        assert _one(spark, title_case(F.col("x")), raw) == want
    assert _one(spark, title_case(F.col("x")), None) is None


def test_category_label_lets_digits_split_words(spark):
    assert _one(spark, category_label(F.col("x")), "bebes_0a3") == "Bebes 0A3"
    assert _one(spark, category_label(F.col("x")), "unknown") == "Unknown"
    assert _one(spark, category_label(F.col("x")), "cama_mesa_banho") == "Cama Mesa Banho"


def test_trim_spaces_keeps_tabs(spark):
    assert _one(spark, trim_spaces(F.col("x")), "  a b \t ") == "a b \t"


def test_keys(spark):
    df = spark.createDataFrame([("o1", 1), (None, 2), ("o2", None)], "o string, i bigint")
    got = [r[0] for r in df.select(composite_key(F.col("o"), F.col("i"))).collect()]
    assert got == ["d6deb0c4ae1b1259b4e11dd05bf8d397", None, None]
    assert _one(spark, md5_key(F.col("x")), None) is None


def test_calendar(spark):
    d = F.col("x")
    ddl = "x date"
    day = dt.date(2017, 12, 31)
    assert _one(spark, date_key(d), day, ddl) == 20171231
    assert _one(spark, day_of_week(d), day, ddl) == 0
    assert _one(spark, day_of_week(d), dt.date(2018, 1, 6), ddl) == 6
    assert _one(spark, month_name(d), day, ddl) == "December"
    assert _one(spark, day_name(d), day, ddl) == "Sunday"
    assert _one(spark, is_weekend(d), day, ddl) is True
    assert _one(spark, is_weekend(d), dt.date(2018, 1, 1), ddl) is False
    assert _one(spark, month_start(d), day, ddl) == dt.date(2017, 12, 1)


def test_money_sum_is_exact_and_partition_independent(spark):
    values = [(0.1,)] * 10 + [(1e6 + 0.07,)] * 3 + [(None,)]
    df = spark.createDataFrame(values, "v double")
    sums = {df.repartition(n).agg(money_sum(F.col("v"))).first()[0] for n in (1, 3, 8)}
    assert sums == {3000001.21}
    empty = df.where("v < 0")
    assert empty.agg(money_sum(F.col("v"))).first()[0] is None
    assert empty.agg(money_sum_or_zero(F.col("v"))).first()[0] == 0.0


def test_safe_divide(spark):
    df = spark.createDataFrame([(1.0, 0), (1.0, None), (3.0, 2)], "a double, b int")
    assert [r[0] for r in df.select(safe_divide(F.col("a"), F.col("b"))).collect()] == [None, None, 1.5]


def test_packed_ids_are_short_and_come_back_whole(spark):
    texts = [None, "", "o1", "0123456789abcdef", "0123456789abcde", "a" * 32, "A" * 32, "a" * 31 + "\n", "a" * 31, "a" * 33,
             "ç" * 8, "ç" * 16, "0123456789abcde\0", "z" * 32]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text_id string")
    stored = pack_ids(df)
    assert [r["text_id"] for r in unpack_ids(stored).orderBy("n").collect()] == texts
    assert stored.select("text_id").distinct().count() == len(texts)
    assert len(stored.where("n = 5").first()["text_id"]) == 16
