"""Learning jobs read the raw tables once: what they train on and return are stored rows."""

import datetime as dt

import pytest

from lodestar.jobs import learning
from lodestar.sources.raw import RAW_SCHEMAS


@pytest.fixture(scope="module")
def raw_dir(spark, tmp_path_factory):
    """Sixty made-up orders over eight months, every third one late."""
    folder = str(tmp_path_factory.mktemp("raw"))
    day = lambda n: dt.datetime(2018, 1, 1) + dt.timedelta(days=n)
    n = range(60)
    tables = {
        "raw_orders": [(f"o{i}", f"c{i}", "delivered", day(4 * i), day(4 * i), day(4 * i + 1),
                        day(4 * i + (12 if i % 3 == 0 else 5)), day(4 * i + 9)) for i in n],
        "raw_customers": [(f"c{i}", f"p{i % 20}", "01000", "santos", ("SP", "RJ")[i % 2]) for i in n],
        "raw_products": [("x", "toys", 1.0, 1.0, 1.0, 100.0, 1.0, 1.0, 1.0)],
        "raw_order_items": [(f"o{i}", 1, "x", "s", day(4 * i + 2), 10.0 + i, 1.0) for i in n],
        "raw_order_payments": [(f"o{i}", 1, "boleto", 1, 11.0 + i) for i in n],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, count", [
    (learning.monthly_revenue_forecast, 17),
    (learning.customer_segments_kmeans, 20),
    (learning.late_delivery_model, 2),
])
def test_results_come_from_stored_rows(spark, raw_dir, job, count):
    result = job(spark, raw_dir)
    assert result.count() == count
    assert not [f for f in result.inputFiles() if "/raw_" in f]
