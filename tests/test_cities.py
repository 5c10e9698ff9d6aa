"""Cities under several spellings. The rows of the first two tests are made up for the test."""

import unicodedata

import pytest

from lodestar.jobs import reports
from lodestar.plans.cities import city_keys, city_revenue
from tests.helpers import assert_same_rows, rows


def test_spellings_of_a_city_share_a_key(spark):
    names = ["São  Paulo", "SAO PAULO", unicodedata.normalize("NFD", "são-paulo"), " Sao\tPaulo. ", "", "--", None, "Vila 9 D'Oeste"]
    got = dict(rows(city_keys(spark.createDataFrame([(n,) for n in names], "city string"))))
    assert got == {**{n: "sao paulo" for n in names[:4]}, "": "", "--": "", "Vila 9 D'Oeste": "vila 9 d oeste"}


def test_the_commonest_spelling_names_the_city(spark):
    star = spark.createDataFrame([
        ("SP", "Embu", "o1", 1.0, 1), ("SP", "Embú", "o1", 2.0, 3), ("SP", "EMBU", "o2", 4.0, 3), ("RJ", "Embu", "o3", 8.0, 1),
        (None, None, "o4", 16.0, 1), ("SP", None, "o5", 32.0, 1)], "state string, city string, order_id string, price double, weight bigint")
    assert_same_rows(rows(city_revenue(star, star)), [
        ("SP", "embu", "EMBU", 3, 19.0, 2), ("RJ", "embu", "Embu", 1, 8.0, 1), (None, None, None, 0, 16.0, 1), ("SP", None, None, 0, 32.0, 1)])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cities_add_up_to_their_state(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    sums = {}
    for state, _, _, _, revenue, _ in rows(reports.city_revenue_unified(spark, folder)):
        sums[state] = sums.get(state, 0) + revenue
    assert sums == pytest.approx({r[0]: r[1] for r in rows(reports.report_state_revenue(spark, folder))})
