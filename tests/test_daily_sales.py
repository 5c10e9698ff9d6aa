"""The stored daily totals against the reports over the star."""

import datetime as dt

import pytest

from lodestar.jobs import reports
from lodestar.plans.reports import ReportFilter
from tests.helpers import assert_same_rows, rows

FILTERS = [(None, None, ()), ("2017-06-10", "2018-03-20", ("SP", "RJ")), ("2018-01-01", "2018-01-31", ()), ("2030-01-01", None, ("SP",))]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, reports.daily_sales(spark, folder)


@pytest.mark.parametrize("start,end,states", FILTERS)
def test_dashboard_equals_the_one_over_the_star(spark, stored, start, end, states):
    folder, sales = stored
    want = reports.dashboard_refresh(spark, folder, start=start, end=end, states=states, n=5)
    assert_same_rows(rows(sales.dashboard(ReportFilter.of(start, end, states), n=5)), rows(want))


def test_trailing_days_equal_filtered_reports(spark, stored):
    folder, sales = stored
    got = rows(sales.trailing(30))
    headline = {r[0]: r[3:] for r in got if r[1] == "headline"}
    days = sorted(headline)
    for day in (days[0], days[len(days) // 2], days[-1]):
        want = rows(reports.report_kpis_filtered(spark, folder, start=day - dt.timedelta(29), end=day, states=()))[0]
        assert headline[day] == pytest.approx(want[:2])
    by_state = {}
    for day, panel, _, revenue, _ in got:
        if panel == "state":
            by_state[day] = by_state.get(day, 0) + revenue
    assert by_state == pytest.approx({day: r[0] for day, r in headline.items()})
    assert days[-1] == rows(reports.filtered_star_rows(spark, folder, start=None, end=None, states=()).selectExpr("max(full_date)"))[0][0]
