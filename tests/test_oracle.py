"""Each job against its DuckDB statement on the sf0.01 tables (and the odd ones)."""

import pytest

from lodestar.jobs import analysis, audits, models, money_flow, orders, quality
from lodestar.plans import staging as S

from .helpers import assert_same_rows, duck, rows

CASES = [
    (models.stg_orders, S.STG_ORDERS_SQL),
    (models.stg_customers, S.STG_CUSTOMERS_SQL),
    (models.stg_products, S.STG_PRODUCTS_SQL),
    (models.stg_order_items, S.STG_ORDER_ITEMS_SQL),
    (models.stg_order_payments, S.STG_ORDER_PAYMENTS_SQL),
    (audits.orphan_order_items, audits.ORPHAN_ORDER_ITEMS_SQL),
    (audits.orders_without_items, audits.ORDERS_WITHOUT_ITEMS_SQL),
    (audits.payment_mismatch_orders, audits.PAYMENT_MISMATCH_ORDERS_SQL),
    (audits.payment_type_mix, audits.PAYMENT_TYPE_MIX_SQL),
    (audits.seller_revenue_top, audits.SELLER_REVENUE_TOP_SQL),
    (audits.delivery_delay_by_state, audits.DELIVERY_DELAY_BY_STATE_SQL),
    (audits.order_status_counts, audits.ORDER_STATUS_COUNTS_SQL),
    (audits.repeat_customers, audits.REPEAT_CUSTOMERS_SQL),
    (quality.validate_raw_tables, quality.VALIDATE_RAW_TABLES_SQL),
    (quality.failure_cases, quality.FAILURE_CASES_SQL),
    (quality.run_expectation_suites, quality.RUN_EXPECTATION_SUITES_SQL),
    (quality.check_required, quality.CHECK_REQUIRED_SQL),
    (quality.check_unique_rows, quality.CHECK_UNIQUE_ROWS_SQL),
    (quality.check_in_set, quality.CHECK_IN_SET_SQL),
    (quality.check_non_negative, quality.CHECK_NON_NEGATIVE_SQL),
    (quality.check_table_rule, quality.CHECK_TABLE_RULE_SQL),
    (quality.expect_row_count, quality.EXPECT_ROW_COUNT_SQL),
    (quality.expect_min_between, quality.EXPECT_MIN_BETWEEN_SQL),
    (quality.quarantine_invalid_items, quality.QUARANTINE_INVALID_ITEMS_SQL),
    (quality.test_unique, quality.TEST_UNIQUE_SQL),
    (quality.test_accepted_values, quality.TEST_ACCEPTED_VALUES_SQL),
    (analysis.seller_shipping_delays, analysis.SELLER_SHIPPING_DELAYS_SQL),
    (analysis.customer_cohorts, analysis.CUSTOMER_COHORTS_SQL),
    (money_flow.allocated_payments, money_flow.ALLOCATED_PAYMENTS_SQL),
    (money_flow.revenue_reconciliation, money_flow.REVENUE_RECONCILIATION_SQL),
    (orders.seller_cancellation_rates, orders.SELLER_CANCELLATION_RATES_SQL),
    (orders.order_backlog_daily, orders.ORDER_BACKLOG_DAILY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    d = f"{data_dir}/{request.param}"
    return d, duck(d)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    d, con = scale
    assert_same_rows(rows(job(spark, d)), con.execute(sql).fetchall())


def test_model_tests_match_sql_over_the_built_models(spark, scale):
    d, con = scale
    built = quality._built_models(spark, d, None)
    for name, df in built.items():
        con.register(name, df.toPandas())
    assert_same_rows(rows(quality.C.model_tests(built)), con.execute(quality.RUN_MODEL_TESTS_SQL).fetchall())
