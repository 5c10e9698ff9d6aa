"""The warehouse's declared checks: raw-table suites, expectation suites and the
model tests on staging models and marts, plus the item quarantine.

Everything compiles to the generic rules of ``lodestar.operators.quality``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.keys import pack_ids
from lodestar.functions.rows import row_for_each
from lodestar.operators import quality as Q

# Allowed order statuses and payment types (exact, case-sensitive).
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "processing", "created", "approved", "invoiced")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Raw-table validation suites: suite name -> (raw table, rules).
RAW_SUITES = {
    "orders": (
        "raw_orders",
        Q.Suite("orders", (
            Q.not_null("order_id"), Q.not_null("customer_id"), Q.not_null("order_status"),
            Q.unique("order_id"), Q.in_set("order_status", ORDER_STATUSES), Q.not_empty(),
        )),
    ),
    "order_items": (
        "raw_order_items",
        Q.Suite("order_items", (
            Q.not_null("order_id"), Q.not_null("product_id"), Q.not_null("price"), Q.not_null("freight_value"),
            Q.non_negative("price"), Q.non_negative("freight_value"), Q.not_empty(),
        )),
    ),
    "order_payments": (
        "raw_order_payments",
        Q.Suite("order_payments", (
            Q.not_null("order_id"), Q.not_null("payment_value"), Q.not_null("payment_type"),
            Q.non_negative("payment_value"), Q.in_set("payment_type", PAYMENT_TYPES), Q.not_empty(),
        )),
    ),
}

# Declared expectation suites (not-null, unique, in-set, minimum, row count), in the
# declaration format accepted by ``quality.suite_from_declaration``.
def _expect(kind: str, **kwargs) -> dict:
    return {"expectation_type": f"expect_{kind}", "kwargs": kwargs}


EXPECTATION_DECLARATIONS = {
    "orders": ("raw_orders", {"suite_name": "staging_orders", "expectations": [
        _expect("column_values_to_not_be_null", column="order_id"),
        _expect("column_values_to_not_be_null", column="customer_id"),
        _expect("column_values_to_not_be_null", column="order_purchase_timestamp"),
        _expect("column_values_to_be_unique", column="order_id"),
        _expect("column_values_to_be_in_set", column="order_status", value_set=list(ORDER_STATUSES)),
        _expect("table_row_count_to_be_between", min_value=1),
    ]}),
    "order_items": ("raw_order_items", {"suite_name": "staging_order_items", "expectations": [
        _expect("column_values_to_not_be_null", column="order_id"),
        _expect("column_values_to_not_be_null", column="product_id"),
        _expect("column_values_to_not_be_null", column="price"),
        _expect("column_values_to_not_be_null", column="freight_value"),
        _expect("column_min_to_be_between", column="price", min_value=0),
        _expect("column_min_to_be_between", column="freight_value", min_value=0),
        _expect("table_row_count_to_be_between", min_value=1),
    ]}),
    "order_payments": ("raw_order_payments", {"suite_name": "staging_order_payments", "expectations": [
        _expect("column_values_to_not_be_null", column="order_id"),
        _expect("column_values_to_not_be_null", column="payment_value"),
        _expect("column_min_to_be_between", column="payment_value", min_value=0),
        _expect("column_values_to_be_in_set", column="payment_type", value_set=list(PAYMENT_TYPES)),
        _expect("table_row_count_to_be_between", min_value=1),
    ]}),
}

EXPECTATION_SUITES = {
    name: (table, Q.suite_from_declaration(decl, name)) for name, (table, decl) in EXPECTATION_DECLARATIONS.items()
}

# Model tests: model -> not-null columns, unique columns.
MODEL_NOT_NULL = {
    "stg_orders": ("order_id", "customer_id", "order_status"),
    "stg_customers": ("customer_id", "customer_unique_id", "state"),
    "stg_products": ("product_id", "category_name"),
    "stg_order_items": ("order_id", "order_item_id", "product_id", "price", "freight_value"),
    "stg_order_payments": ("order_id", "payment_value", "payment_type"),
    "dim_customer": ("customer_key", "customer_id", "state"),
    "dim_product": ("product_key", "product_id", "category_name"),
    "dim_date": ("date_key", "full_date"),
    "fact_orders": ("order_item_key", "order_id", "customer_key", "date_key", "price", "freight_value"),
}
MODEL_UNIQUE = {
    "stg_orders": ("order_id",),
    "stg_customers": ("customer_id",),
    "stg_products": ("product_id",),
    "dim_customer": ("customer_key", "customer_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_date": ("date_key", "full_date"),
    "fact_orders": ("order_item_key",),
}
MODEL_ACCEPTED = {
    "stg_orders": ("order_status", ORDER_STATUSES),
    "stg_order_payments": ("payment_type", PAYMENT_TYPES),
}
# (child model, column, parent model, parent column)
MODEL_RELATIONSHIPS = (
    ("fact_orders", "customer_key", "dim_customer", "customer_key"),
    ("fact_orders", "date_key", "dim_date", "date_key"),
)


def _test_row(model: str, test_type: str, column: str, failures: Column) -> Column:
    return F.struct(F.lit(model).alias("model"), F.lit(test_type).alias("test_type"),
            F.lit(column).alias("column_name"), failures.cast("long").alias("failures"))


def _unique_failures(df: DataFrame, cols) -> DataFrame:
    """One row with, per column, the number of its non-NULL values held by more than
    one row. Several columns share one scan: a grouping-sets aggregation counts each
    column's values in its own grouping set."""
    if len(cols) == 1:
        c = cols[0]
        return Q.unique_values(df, c).agg(F.count("*").alias(f"u_{c}"))
    counted = df.groupingSets([[c] for c in cols], *cols).agg(
        F.count("*").alias("_n"), *[F.grouping(c).alias(f"_g{i}") for i, c in enumerate(cols)])
    repeated = counted.where(F.col("_n") > 1)
    return repeated.agg(*[F.count_if((F.col(f"_g{i}") == 0) & F.col(c).isNotNull()).alias(f"u_{c}")
                          for i, c in enumerate(cols)])


def model_tests(models: dict[str, DataFrame]) -> DataFrame:
    """Run the 44 model tests; one row per test with its violation count.

    Per model, the not-null tests and the accepted-values test share one aggregation
    pass, and the unique tests share one grouping-sets aggregation; relationships
    count child rows without a parent (an anti-join).
    """
    parts = []
    for model, cols in MODEL_NOT_NULL.items():
        aggs = [F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols]
        accepted = MODEL_ACCEPTED.get(model)
        if accepted:
            c, values = accepted
            failing = F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)), F.col(c))
            aggs.append(F.count_distinct(failing).alias("accepted"))
        one = models[model].agg(*aggs)
        tests = [_test_row(model, "not_null", c, F.col(f"n_{c}")) for c in cols]
        if accepted:
            tests.append(_test_row(model, "accepted_values", accepted[0], F.col("accepted")))
        parts.append(row_for_each(one, tests))
    for model, cols in MODEL_UNIQUE.items():
        dup = _unique_failures(pack_ids(models[model], cols), cols)
        parts.append(row_for_each(dup, [_test_row(model, "unique", c, F.col(f"u_{c}")) for c in cols]))
    for child, c, parent, field in MODEL_RELATIONSHIPS:
        n = Q.relationships(pack_ids(models[child], [c]), c, pack_ids(models[parent], [field]), field).agg(F.count("*").alias("n"))
        parts.append(row_for_each(n, [_test_row(child, "relationships", c, F.col("n"))]))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0)


# Quarantine rules for raw items, in reporting order: (reason, column, kind) where
# kind is "null" (the value is NULL) or "negative" (below 0).
ITEM_QUARANTINE_RULES = (
    ("order_id_null", "order_id", "null"),
    ("product_id_null", "product_id", "null"),
    ("price_null", "price", "null"),
    ("price_negative", "price", "negative"),
    ("freight_null", "freight_value", "null"),
    ("freight_negative", "freight_value", "negative"),
)


def rule_predicate(column: str, kind: str) -> Column:
    """The failing predicate of a ("null" | "negative") rule on ``column``."""
    return F.col(column).isNull() if kind == "null" else F.col(column) < 0


def with_failed_rules(df: DataFrame, rules, name: str = "reasons") -> DataFrame:
    """Add ``name``: the rules (in order) a row breaks; empty for a valid row."""
    flags = [F.when(rule_predicate(c, k), F.lit(reason)) for reason, c, k in rules]
    return df.withColumn(name, F.filter(F.array(*flags), lambda x: x.isNotNull()))


def with_quarantine_reasons(items: DataFrame) -> DataFrame:
    """Add ``reasons``: the broken quarantine rules in order (empty for a valid row)."""
    return with_failed_rules(items, ITEM_QUARANTINE_RULES)
