"""Rebuilding months of the stored fact."""

import datetime as dt

from pyspark.sql import functions as F

from lodestar.plans.backfill import MonthlyFact
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.raw import RawTables, read_raw
from tests.helpers import assert_same_rows, rows


def test_only_chosen_months_are_rebuilt(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"

    def dearer(name):
        df = read_raw(spark, folder, name)
        return df.withColumn("price", F.col("price") + 1) if name == "raw_order_items" else df

    fact = MonthlyFact(spark, str(tmp_path / "fact"))
    wrong, right = RawTables(spark, reader=dearer), RawTables(spark, folder)
    before = fact.build(wrong)
    months = dt.date(2018, 1, 15), dt.date(2018, 3, 1)
    after = fact.backfill(right, *months)
    chosen = F.coalesce(F.col("date_key").between(20180101, 20180331), F.lit(False))
    want = (Warehouse(spark, raw=right).fact_orders.where(chosen)
            .union(Warehouse(spark, raw=wrong).fact_orders.where(~chosen)))
    assert want.where(chosen).count() > 0
    assert_same_rows(rows(fact.read().select(*want.columns)), rows(want))
    old, new = before.tables["fact_orders"], after.tables["fact_orders"]
    assert {m for m in old if old[m] != new.get(m)} == {f"purchase_month=2018-0{m}-01" for m in (1, 2, 3)} & old.keys()
    again = fact.backfill(right, *months)
    assert_same_rows(rows(fact.read(again)), rows(fact.read(after)))
    for month, rebuilt, n, revenue, m, corrected in rows(fact.changes(before, after, *months)):
        assert rebuilt == (month is not None and dt.date(2018, 1, 1) <= month <= dt.date(2018, 3, 1))
        assert rebuilt or (n, revenue) == (m, corrected)
