"""Revenue by city, whatever the spelling of its name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodestar.functions.money import money_sum
from lodestar.functions.text import LETTERS_AND_DIGITS
from lodestar.operators.joins import lookup_join


@F.pandas_udf(StringType())
def decomposed(names: pd.Series) -> pd.Series:
    """Letters and their accents as characters of their own (NFD), for which Spark has no function."""
    return names.map(lambda name: unicodedata.normalize("NFD", name), na_action="ignore")


def city_keys(cities: DataFrame) -> DataFrame:
    """``city, city_key`` of each distinct spelling: lower case, without accents, and one space for
    anything between letters and digits."""
    plain = F.regexp_replace(decomposed(F.lower("city")), r"\p{M}+", "")
    words = F.btrim(F.regexp_replace(plain, f"[^{LETTERS_AND_DIGITS}]+", " "))
    return cities.where(F.col("city").isNotNull()).select("city").distinct().withColumn("city_key", words)


def city_revenue(star_rows: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue and distinct orders per state and city, with the spelling that most star rows have
    (ties: the smaller one) and the number of spellings.

    ``star_rows`` carry ``state`` and ``city``. Names are unified once a spelling, not once a row."""
    rows = lookup_join(star_rows, city_keys(dim_customer), "city")
    spelling = F.struct((-F.col("n")).alias("n"), "city")
    names = (rows.groupBy("state", "city_key", "city").agg(F.sum("weight").alias("n"))
             .groupBy(F.col("state").alias("of_state"), F.col("city_key").alias("of_key"))
             .agg(F.min(spelling)["city"].alias("city"), F.count("city").alias("spellings")))
    totals = rows.groupBy("state", "city_key").agg(
        money_sum(F.col("price") * F.col("weight")).alias("revenue"), F.count_distinct("order_id").alias("orders"))
    same = F.col("state").eqNullSafe(F.col("of_state")) & F.col("city_key").eqNullSafe(F.col("of_key"))
    return totals.join(names, same).select("state", "city_key", "city", "spellings", "revenue", "orders")
