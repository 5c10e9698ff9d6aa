"""Data-quality jobs: raw-table suites, expectations, model tests and quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.jobs.models import build_marts
from lodestar.operators import quality as Q
from lodestar.plans import checks as C
from lodestar.functions.rows import row_for_each
from lodestar.plans.staging import STAGING_MODELS
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.raw import read_raw
from lodestar.sources.tables import table_store


def _suites(spark: SparkSession, raw_dir: str, suites: dict) -> DataFrame:
    parts = [Q.evaluate(read_raw(spark, raw_dir, table), suite) for table, suite in suites.values()]
    return reduce(DataFrame.unionByName, parts)


def validate_raw_tables(spark: SparkSession, raw_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Run the three raw suites; every rule is evaluated. With ``raise_on_failure`` one
    error names all failed suites after the summary is computed."""
    summary = _suites(spark, raw_dir, C.RAW_SUITES).select(
        "suite", "rule", "column_name", "row_count", "failures", "passed"
    )
    if raise_on_failure:
        summary = summary.cache()
        Q.raise_on_failures(summary)
    return summary


def failure_cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every failing row and rule of the three raw suites, values as text."""
    parts = [Q.failure_rows(read_raw(spark, raw_dir, table), suite) for table, suite in C.RAW_SUITES.values()]
    return reduce(DataFrame.unionByName, parts)


def run_expectation_suites(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One verdict per declared expectation."""
    ev = _suites(spark, raw_dir, C.EXPECTATION_SUITES)
    return ev.select("suite", F.col("rule").alias("expectation"), "column_name", "observed",
                     F.col("passed").alias("success"))


_CHECKED = {"orders": "raw_orders", "order_items": "raw_order_items", "order_payments": "raw_order_payments"}


def check_required(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each required raw column: present, its NULL rows, passed."""
    parts = []
    for table, suite in C.RAW_SUITES.values():
        df = read_raw(spark, raw_dir, table)
        rules = Q.Suite(suite.name, tuple(r for r in suite.rules if r.kind == "not_null"))
        ev = Q.evaluate(df, rules)
        present = F.col("column_name").isin([c for c in df.columns])
        parts.append(ev.select(
            F.lit(table).alias("table_name"), "column_name", present.alias("present"),
            F.when(present, F.col("failures")).alias("null_rows"),
            (present & F.coalesce(F.col("failures") == 0, F.lit(False))).alias("passed"),
        ))
    return reduce(DataFrame.unionByName, parts)


def check_unique_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw order row whose order id occurs more than once, with the count."""
    orders = read_raw(spark, raw_dir, "raw_orders").select("order_id", "customer_id", "order_status")
    return Q.rows_of_repeated_values(orders, "order_id").select("order_id", "customer_id", "order_status", "occurrences")


def _rule_failures(spark, raw_dir, kind: str, value_as_text: bool) -> DataFrame:
    parts = []
    for table, suite in C.RAW_SUITES.values():
        rules = Q.Suite(suite.name, tuple(r for r in suite.rules if r.kind == kind))
        if not rules.rules:
            continue
        rows = Q.failure_rows(read_raw(spark, raw_dir, table), rules, value_as_text=value_as_text)
        parts.append(rows.select(F.lit(table).alias("table_name"), "column_name", "failure_case"))
    return reduce(DataFrame.unionByName, parts)


def check_in_set(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows whose order status or payment type is outside its allowed set."""
    return _rule_failures(spark, raw_dir, "in_set", value_as_text=True)


def check_non_negative(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows with a negative price, freight or payment amount."""
    return _rule_failures(spark, raw_dir, "non_negative", value_as_text=False).withColumn(
        "failure_case", F.col("failure_case").cast("double")
    )


def check_table_rule(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each validated raw table must not be empty."""
    parts = [
        read_raw(spark, raw_dir, t).agg(F.count("*").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed"))
        for t in _CHECKED.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def expect_row_count(spark: SparkSession, raw_dir: str, minimum: int = 1) -> DataFrame:
    """Row count of each validated raw table against a lower bound."""
    return check_table_rule(spark, raw_dir).select(
        "table_name", "row_count", (F.col("row_count") >= minimum).alias("success"))


def expect_min_between(spark: SparkSession, raw_dir: str, bound: float = 0.0) -> DataFrame:
    """Minimum of each money column against a lower bound; no values succeeds."""
    cols = {"raw_order_items": ("price", "freight_value"), "raw_order_payments": ("payment_value",)}
    parts = []
    for t, cs in cols.items():
        mins = read_raw(spark, raw_dir, t).agg(*[F.min(c).cast("double").alias(c) for c in cs])
        parts.append(row_for_each(mins, [
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("observed_min"),
                     (F.col(c).isNull() | (F.col(c) >= bound)).alias("success")) for c in cs]))
    return reduce(DataFrame.unionByName, parts)


def quarantine_items(items: DataFrame, store=None) -> tuple[DataFrame, DataFrame]:
    """Split items into (valid, quarantine). With a ``TableStore`` both are stored
    (one pass each over the reasons-tagged rows) and read back."""
    tagged = C.with_quarantine_reasons(items)
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    if store is not None:
        valid = store.replace("valid_order_items", valid)
        bad = store.replace("quarantined_order_items", bad)
    return valid, bad


def quarantine_invalid_items(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store valid and quarantined raw items; return the quarantine with its reasons."""
    store = table_store(spark, warehouse_dir, "quarantine")
    _, bad = quarantine_items(read_raw(spark, raw_dir, "raw_order_items"), store)
    return bad.select("order_id", "order_item_id", "product_id", "price", "freight_value", "reasons")


def _built_models(spark: SparkSession, raw_dir: str, warehouse_dir: str | None) -> dict[str, DataFrame]:
    """Staging views plus marts stored once, so the tests read built tables."""
    w = Warehouse(spark, raw_dir)
    store = build_marts(spark, raw_dir, warehouse_dir)
    models = {name: w.staging.model(name) for name in STAGING_MODELS}
    models.update({name: store.read(name) for name in ("dim_customer", "dim_product", "dim_date", "fact_orders")})
    return models


def run_model_tests(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The 44 model tests over built models; one row per test."""
    return C.model_tests(_built_models(spark, raw_dir, warehouse_dir))


def test_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL rows per tested fact column."""
    fact = Warehouse(spark, raw_dir).fact_orders
    cols = C.MODEL_NOT_NULL["fact_orders"]
    nulls = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return row_for_each(nulls, [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"),
                                         (F.col(c) == 0).alias("passed")) for c in cols])


def test_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated order ids of the orders staging model."""
    return Q.unique_values(Warehouse(spark, raw_dir).staging.orders, "order_id")


def test_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order status values outside the accepted set."""
    return Q.accepted_values(Warehouse(spark, raw_dir).staging.orders, "order_status", C.ORDER_STATUSES)


def test_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows whose customer or date key has no dimension row."""
    w = Warehouse(spark, raw_dir)
    fact = w.fact_orders
    parts = [
        Q.relationships(fact, "customer_key", w.dim_customer, "customer_key").select(
            F.lit("customer_key").alias("test_name"), "from_field"),
        Q.relationships(fact, "date_key", w.dim_date, "date_key").select(
            F.lit("date_key").alias("test_name"), F.col("from_field").cast("string").alias("from_field")),
    ]
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements of the quality jobs over the raw tables.

_STATUSES_SQL = "('delivered', 'shipped', 'canceled', 'unavailable', 'processing', 'created', 'approved', 'invoiced')"
_TYPES_SQL = "('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')"


TEST_UNIQUE_SQL = """
SELECT order_id AS unique_field, COUNT(*) AS n_records FROM raw_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1"""

TEST_ACCEPTED_VALUES_SQL = f"""
SELECT order_status AS value_field, COUNT(*) AS n_records FROM raw_orders
WHERE order_status IS NOT NULL AND order_status NOT IN {_STATUSES_SQL} GROUP BY order_status"""


CHECK_UNIQUE_ROWS_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, d.n AS occurrences FROM raw_orders o
JOIN (SELECT order_id, COUNT(*) AS n FROM raw_orders WHERE order_id IS NOT NULL
      GROUP BY 1 HAVING COUNT(*) > 1) d ON o.order_id = d.order_id"""

CHECK_IN_SET_SQL = f"""
SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, order_status AS failure_case FROM raw_orders
WHERE order_status IS NOT NULL AND order_status NOT IN {_STATUSES_SQL}
UNION ALL
SELECT 'raw_order_payments', 'payment_type', payment_type FROM raw_order_payments
WHERE payment_type IS NOT NULL AND payment_type NOT IN {_TYPES_SQL}"""

CHECK_NON_NEGATIVE_SQL = """
SELECT 'raw_order_items' AS table_name, 'price' AS column_name, price AS failure_case FROM raw_order_items WHERE price < 0
UNION ALL SELECT 'raw_order_items', 'freight_value', freight_value FROM raw_order_items WHERE freight_value < 0
UNION ALL SELECT 'raw_order_payments', 'payment_value', payment_value FROM raw_order_payments WHERE payment_value < 0"""

CHECK_TABLE_RULE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, COUNT(*) > 0 AS passed FROM {t}"
    for t in ("raw_orders", "raw_order_items", "raw_order_payments"))

EXPECT_ROW_COUNT_SQL = CHECK_TABLE_RULE_SQL.replace(" AS passed", " AS success")

EXPECT_MIN_BETWEEN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, MIN({c}) AS observed_min, "
    f"MIN({c}) IS NULL OR MIN({c}) >= 0 AS success FROM {t}"
    for t, c in (("raw_order_items", "price"), ("raw_order_items", "freight_value"),
                 ("raw_order_payments", "payment_value")))

CHECK_REQUIRED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, true AS present, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows, COUNT(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
    for t, cs in (("raw_orders", ("order_id", "customer_id", "order_status")),
                  ("raw_order_items", ("order_id", "product_id", "price", "freight_value")),
                  ("raw_order_payments", ("order_id", "payment_value", "payment_type")))
    for c in cs)

QUARANTINE_INVALID_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, price, freight_value, reasons FROM (
  SELECT *, list_filter([CASE WHEN order_id IS NULL THEN 'order_id_null' END,
                         CASE WHEN product_id IS NULL THEN 'product_id_null' END,
                         CASE WHEN price IS NULL THEN 'price_null' END,
                         CASE WHEN price < 0 THEN 'price_negative' END,
                         CASE WHEN freight_value IS NULL THEN 'freight_null' END,
                         CASE WHEN freight_value < 0 THEN 'freight_negative' END], lambda x: x IS NOT NULL) AS reasons
  FROM raw_order_items) WHERE len(reasons) > 0"""


def _suite_sql(suite: str, table: str, rules) -> str:
    rows = []
    for kind, col in rules:
        if kind == "not_null":
            f = f"COUNT(*) FILTER (WHERE {col} IS NULL)"
        elif kind == "unique":
            f = (f"(SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM {table} WHERE {col} IS NOT NULL "
                 f"GROUP BY {col} HAVING COUNT(*) > 1))")
        elif kind == "in_set":
            s = _STATUSES_SQL if col == "order_status" else _TYPES_SQL
            f = f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN {s})"
        elif kind == "non_negative":
            f = f"COUNT(*) FILTER (WHERE {col} < 0)"
        else:
            f = "CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END"
        c = f"'{col}'" if col else "CAST(NULL AS VARCHAR)"
        rows.append(f"SELECT '{suite}' AS suite, '{kind}' AS rule, {c} AS column_name, COUNT(*) AS row_count, "
                    f"CAST({f} AS BIGINT) AS failures, CAST({f} AS BIGINT) = 0 AS passed FROM {table}")
    return " UNION ALL ".join(rows)


VALIDATE_RAW_TABLES_SQL = " UNION ALL ".join([
    _suite_sql("orders", "raw_orders", [("not_null", "order_id"), ("not_null", "customer_id"),
                                        ("not_null", "order_status"), ("unique", "order_id"),
                                        ("in_set", "order_status"), ("not_empty", None)]),
    _suite_sql("order_items", "raw_order_items", [("not_null", "order_id"), ("not_null", "product_id"),
                                                  ("not_null", "price"), ("not_null", "freight_value"),
                                                  ("non_negative", "price"), ("non_negative", "freight_value"),
                                                  ("not_empty", None)]),
    _suite_sql("order_payments", "raw_order_payments", [("not_null", "order_id"), ("not_null", "payment_value"),
                                                        ("not_null", "payment_type"),
                                                        ("non_negative", "payment_value"),
                                                        ("in_set", "payment_type"), ("not_empty", None)]),
])


def _failure_sql(suite: str, table: str, rules) -> list[str]:
    out = []
    for kind, col in rules:
        head = f"SELECT '{suite}' AS suite, '{kind}' AS rule, '{col}' AS column_name"
        if kind == "not_null":
            out.append(f"{head}, CAST(NULL AS VARCHAR) AS failure_case FROM {table} WHERE {col} IS NULL")
        elif kind == "unique":
            out.append(f"{head}, CAST({col} AS VARCHAR) FROM {table} WHERE {col} IN "
                       f"(SELECT {col} FROM {table} WHERE {col} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)")
        elif kind == "in_set":
            s = _STATUSES_SQL if col == "order_status" else _TYPES_SQL
            out.append(f"{head}, CAST({col} AS VARCHAR) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN {s}")
        elif kind == "non_negative":
            out.append(f"{head}, CAST({col} AS VARCHAR) FROM {table} WHERE {col} < 0")
    out.append(f"SELECT '{suite}', 'not_empty', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) "
               f"FROM (SELECT COUNT(*) AS n FROM {table}) WHERE n = 0")
    return out


FAILURE_CASES_SQL = " UNION ALL ".join(
    _failure_sql("orders", "raw_orders", [("not_null", "order_id"), ("not_null", "customer_id"),
                                          ("not_null", "order_status"), ("unique", "order_id"),
                                          ("in_set", "order_status")])
    + _failure_sql("order_items", "raw_order_items", [("not_null", "order_id"), ("not_null", "product_id"),
                                                      ("not_null", "price"), ("not_null", "freight_value"),
                                                      ("non_negative", "price"), ("non_negative", "freight_value")])
    + _failure_sql("order_payments", "raw_order_payments", [("not_null", "order_id"), ("not_null", "payment_value"),
                                                            ("not_null", "payment_type"),
                                                            ("non_negative", "payment_value"),
                                                            ("in_set", "payment_type")]))


def _expectation_sql(suite: str, table: str, rules) -> list[str]:
    out = []
    for kind, col in rules:
        head = f"SELECT '{suite}' AS suite, '{kind}' AS expectation, "
        if kind == "not_null":
            out.append(f"{head}'{col}' AS column_name, CAST(COUNT(*) FILTER (WHERE {col} IS NULL) AS DOUBLE) AS observed,"
                       f" COUNT(*) FILTER (WHERE {col} IS NULL) = 0 AS success FROM {table}")
        elif kind == "unique":
            q = (f"(SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM {table} WHERE {col} IS NOT NULL "
                 f"GROUP BY {col} HAVING COUNT(*) > 1))")
            out.append(f"{head}'{col}', CAST({q} AS DOUBLE), {q} = 0")
        elif kind == "in_set":
            s = _STATUSES_SQL if col == "order_status" else _TYPES_SQL
            f = f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN {s})"
            out.append(f"{head}'{col}', CAST({f} AS DOUBLE), {f} = 0 FROM {table}")
        elif kind == "min_between":
            out.append(f"{head}'{col}', CAST(MIN({col}) AS DOUBLE), MIN({col}) IS NULL OR MIN({col}) >= 0 FROM {table}")
        else:
            out.append(f"{head}CAST(NULL AS VARCHAR), CAST(COUNT(*) AS DOUBLE), COUNT(*) >= 1 FROM {table}")
    return out


RUN_EXPECTATION_SUITES_SQL = " UNION ALL ".join(
    _expectation_sql("orders", "raw_orders", [("not_null", "order_id"), ("not_null", "customer_id"),
                                              ("not_null", "order_purchase_timestamp"), ("unique", "order_id"),
                                              ("in_set", "order_status"), ("row_count", None)])
    + _expectation_sql("order_items", "raw_order_items", [("not_null", "order_id"), ("not_null", "product_id"),
                                                          ("not_null", "price"), ("not_null", "freight_value"),
                                                          ("min_between", "price"), ("min_between", "freight_value"),
                                                          ("row_count", None)])
    + _expectation_sql("order_payments", "raw_order_payments", [("not_null", "order_id"),
                                                                ("not_null", "payment_value"),
                                                                ("min_between", "payment_value"),
                                                                ("in_set", "payment_type"), ("row_count", None)]))


def _model_tests_sql() -> str:
    rows = []
    for model, cols in C.MODEL_NOT_NULL.items():
        for c in cols:
            rows.append(f"SELECT '{model}' AS model, 'not_null' AS test_type, '{c}' AS column_name, "
                        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS failures FROM {model}")
    for model, cols in C.MODEL_UNIQUE.items():
        for c in cols:
            rows.append(f"SELECT '{model}', 'unique', '{c}', (SELECT COUNT(*) FROM (SELECT {c} FROM {model} "
                        f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1))")
    for model, (c, values) in C.MODEL_ACCEPTED.items():
        allowed = ", ".join(f"'{v}'" for v in values)
        rows.append(f"SELECT '{model}', 'accepted_values', '{c}', COUNT(DISTINCT {c}) FILTER "
                    f"(WHERE {c} IS NOT NULL AND {c} NOT IN ({allowed})) FROM {model}")
    for child, c, parent, field in C.MODEL_RELATIONSHIPS:
        rows.append(f"SELECT '{child}', 'relationships', '{c}', COUNT(*) FROM {child} AS x "
                    f"WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} AS y WHERE y.{field} = x.{c})")
    body = " UNION ALL ".join(rows)
    return (f"SELECT model, test_type, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed "
            f"FROM ({body})")


# The 44 model tests in DuckDB SQL over tables named as the models, generated from the same declarations.
RUN_MODEL_TESTS_SQL = _model_tests_sql()
