"""Addresses at the time of purchase, against joins on ranges of time. All rows are made up for the test."""

import datetime as dt
import random

import pytest

from lodestar.jobs import history
from tests.helpers import assert_same_rows, duck, rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sales_match_range_joins(spark, data_dir, tmp_path, scale):
    folder = f"{data_dir}/{scale}"
    con = duck(folder)
    con.register("dim_person_history", history.dim_person_history(spark, folder, str(tmp_path)).toArrow())
    want = con.execute(history.FACT_PERSON_ADDRESS_SQL).fetchall()
    assert_same_rows(rows(history.fact_person_address(spark, folder)), want)
    assert_same_rows(rows(history.fact_person_address(spark, folder, str(tmp_path))), want)


def test_a_person_with_many_moves_and_purchases(spark):
    rng = random.Random(5)
    at = lambda hours: dt.datetime(2018, 1, 1) + dt.timedelta(hours=hours)
    starts = sorted(rng.sample(range(10, 900), 60))
    periods = [("p", "1", f"city{i}", "SP", at(h), at(starts[i + 1]) if i + 1 < 60 else None) for i, h in enumerate(starts)]
    moments = [("p", at(h)) for h in range(0, 1000, 3)] + [("p", None), ("q", at(1))]
    got = history.addresses_at(
        spark.createDataFrame(moments, "customer_unique_id string, purchased_at timestamp_ntz"),
        spark.createDataFrame(periods, "customer_unique_id string, zip_code_prefix string, city string, state string, "
                                       "valid_from timestamp_ntz, valid_to timestamp_ntz"))
    found = {(r[0], r[1]): (r["valid_from"], r["city_then"], r["city_now"]) for r in got.collect()}
    for person, time in moments:
        then = [p for p in periods if person == "p" and time and p[4] <= time and (p[5] is None or time < p[5])]
        assert found[person, time] == ((then[0][4], then[0][2]) if then else (None, None)) + (
            ("city59",) if person == "p" else (None,))
