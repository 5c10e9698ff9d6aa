"""Declarative data-quality rules compiled to Spark expressions.

Row rules (not-null, in-set, minimum) become boolean ``Column`` predicates and are
all evaluated in **one aggregation pass** per table (``count_if`` per rule), so a suite
of any size scans its table once. Uniqueness needs a ``groupBy`` on the column
(partial counts per partition, then a shuffle of one row per value and partition).
Failing rows stay distributed: ``failure_rows`` returns a DataFrame, and only the
per-rule summary -- a handful of rows -- is ever collected.

Counting modes differ on purpose: ``unique`` rule counts *rows* of repeated values
(every copy fails) while the model test ``unique_values`` lists *values*; likewise
``in_set`` counts rows while ``accepted_values`` lists distinct failing values.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.rows import row_for_each
from lodestar.operators.joins import anti_join, lookup_join


@dataclass(frozen=True)
class Rule:
    """One check on one column (``column`` is None for table rules).

    kind: ``not_null``, ``in_set``, ``non_negative``, ``min_between``, ``unique``,
    ``not_empty`` or ``row_count``. ``values`` is the allowed set of ``in_set``;
    ``bound`` the lower bound of ``non_negative`` / ``min_between`` / ``row_count``.
    """

    kind: str
    column: str | None = None
    values: tuple = ()
    bound: float = 0.0

    def fails(self) -> Column | None:
        """Row-level failure predicate (NULL-safe: NULL fails only ``not_null``)."""
        c = F.col(self.column) if self.column else None
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "in_set":
            return c.isNotNull() & ~c.isin(list(self.values))
        if self.kind == "non_negative":
            return c.isNotNull() & (c < F.lit(self.bound))
        return None


def not_null(column: str) -> Rule:
    return Rule("not_null", column)


def in_set(column: str, values: Sequence[str]) -> Rule:
    return Rule("in_set", column, tuple(values))


def non_negative(column: str) -> Rule:
    return Rule("non_negative", column, bound=0.0)


def min_between(column: str, bound: float = 0.0) -> Rule:
    return Rule("min_between", column, bound=bound)


def unique(column: str) -> Rule:
    return Rule("unique", column)


def not_empty() -> Rule:
    return Rule("not_empty")


def row_count_at_least(minimum: int) -> Rule:
    return Rule("row_count", bound=float(minimum))


@dataclass(frozen=True)
class Suite:
    """Rules for one table."""

    name: str
    rules: tuple[Rule, ...]


def _present(df: DataFrame, column: str | None) -> bool:
    return column is None or column in df.columns


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """``(value, n_records)`` for each non-NULL value held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def rows_of_repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Every row whose non-NULL ``column`` value occurs in two or more rows, with the
    number of occurrences. The repeated values are joined back (hot values split off
    by ``lookup_join``), so no single task holds a frequent value's rows."""
    counts = repeated_values(df, column).withColumnRenamed("value", column).withColumnRenamed(
        "n_records", "occurrences"
    )
    return lookup_join(df.where(F.col(column).isNotNull()), counts, column, how="inner")


def evaluate(df: DataFrame, suite: Suite) -> DataFrame:
    """One row per rule: ``suite, rule, column_name, row_count, failures, observed``.

    ``failures`` counts failing rows (``not_empty``: 1 when the table is empty);
    ``observed`` is the minimum for ``min_between`` and the failure count otherwise.
    A rule on a missing column reports NULL failures.
    """
    row_rules = [r for r in suite.rules if r.kind in ("not_null", "in_set", "non_negative") and _present(df, r.column)]
    min_rules = [r for r in suite.rules if r.kind == "min_between" and _present(df, r.column)]
    aggs = [F.count("*").alias("row_count")]
    aggs += [F.count_if(r.fails()).alias(f"f{i}") for i, r in enumerate(row_rules)]
    aggs += [F.min(F.col(r.column)).cast("double").alias(f"m{i}") for i, r in enumerate(min_rules)]
    one_pass = df.agg(*aggs)

    parts = []
    for i, r in enumerate(row_rules):
        parts.append(F.struct(*_head(suite, r), F.col("row_count"), F.col(f"f{i}").alias("failures"),
                                     F.col(f"f{i}").cast("double").alias("observed")))
    for i, r in enumerate(min_rules):
        m = F.col(f"m{i}")
        failed = F.when(m.isNotNull() & (m < F.lit(r.bound)), 1).otherwise(0).cast("long")
        parts.append(F.struct(*_head(suite, r), F.col("row_count"), failed.alias("failures"), m.alias("observed")))
    for r in suite.rules:
        if r.kind in ("not_empty", "row_count"):
            floor = 1.0 if r.kind == "not_empty" else r.bound
            failed = F.when(F.col("row_count") < F.lit(floor), 1).otherwise(0).cast("long")
            parts.append(F.struct(*_head(suite, r), F.col("row_count"), failed.alias("failures"),
                                         F.col("row_count").cast("double").alias("observed")))
        elif r.kind == "unique" and _present(df, r.column):
            dup = repeated_values(df, r.column).agg(F.coalesce(F.sum("n_records"), F.lit(0)).cast("long")).scalar()
            parts.append(F.struct(
                *_head(suite, r), F.col("row_count"), dup.alias("failures"), dup.cast("double").alias("observed")))
        elif not _present(df, r.column):
            parts.append(F.struct(*_head(suite, r), F.col("row_count"), F.lit(None).cast("long").alias("failures"),
                                         F.lit(None).cast("double").alias("observed")))
    out = row_for_each(one_pass, parts)
    return out.withColumn("passed", F.coalesce(F.col("failures") == 0, F.lit(False)))


def _head(suite: Suite, r: Rule) -> list[Column]:
    return [F.lit(suite.name).alias("suite"), F.lit(r.kind).alias("rule"),
            F.lit(r.column).cast("string").alias("column_name")]


def failure_rows(df: DataFrame, suite: Suite, value_as_text: bool = True) -> DataFrame:
    """Every failure of every rule: ``suite, rule, column_name, failure_case``.

    Row rules are found in one scan: each row builds an array of its failures
    (``filter`` over one struct per rule) and ``inline`` emits them. Uniqueness
    failures list every row of a repeated value. An empty table adds one
    ``not_empty`` row.
    """
    def text(c: Column) -> Column:
        return c.cast("string") if value_as_text else c

    row_rules = [r for r in suite.rules if r.kind in ("not_null", "in_set", "non_negative") and _present(df, r.column)]
    parts = []
    if row_rules:
        structs = [
            F.struct(
                F.lit(r.kind).alias("rule"),
                F.lit(r.column).alias("column_name"),
                F.when(r.fails(), F.lit(True)).otherwise(F.lit(False)).alias("failed"),
                (F.lit(None).cast("string") if r.kind == "not_null" else text(F.col(r.column))).alias("failure_case"),
            )
            for r in row_rules
        ]
        failed = F.filter(F.array(*structs), lambda s: s["failed"])
        parts.append(
            df.select(F.inline(failed))
            .select(F.lit(suite.name).alias("suite"), "rule", "column_name", "failure_case")
        )
    for r in suite.rules:
        if r.kind == "unique" and _present(df, r.column):
            rows = rows_of_repeated_values(df.select(r.column), r.column)
            parts.append(rows.select(F.lit(suite.name).alias("suite"), F.lit("unique").alias("rule"),
                                     F.lit(r.column).alias("column_name"),
                                     text(F.col(r.column)).alias("failure_case")))
        elif r.kind == "not_empty":
            empty = df.agg(F.count("*").alias("n")).where(F.col("n") == 0)
            parts.append(empty.select(F.lit(suite.name).alias("suite"), F.lit("not_empty").alias("rule"),
                                      F.lit(None).cast("string").alias("column_name"),
                                      F.lit(None).cast("string").alias("failure_case")))
    return reduce(DataFrame.unionByName, parts)


class SuiteFailed(Exception):
    """Raised once, naming every suite with a failed rule."""


def raise_on_failures(summary: DataFrame) -> None:
    """Collect the (small) per-rule summary and raise if any rule failed."""
    failed = sorted({r["suite"] for r in summary.where(~F.col("passed")).select("suite").collect()})
    if failed:
        raise SuiteFailed("validation failed for suites: " + ", ".join(failed))


# Model tests: each returns the violations the test reports (zero rows passes).

def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def unique_values(df: DataFrame, column: str) -> DataFrame:
    """``unique_field, n_records`` per repeated non-NULL value."""
    return repeated_values(df, column).select(F.col("value").alias("unique_field"), "n_records")


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """``value_field, n_records`` per distinct non-NULL value outside the set."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value_field"))
        .agg(F.count("*").alias("n_records"))
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """``from_field`` per child row whose non-NULL key has no parent row."""
    return anti_join(child.select(column), parent, column, field).select(F.col(column).alias("from_field"))


# A text value converts to a float if, after trimming spaces, it is a decimal number
# with optional sign, fraction and exponent.
DECIMAL_TEXT_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coercion_failures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, failure_case, n_rows`` per distinct text value that will not
    convert to a float (NULL and empty are not failures). One scan; the failing
    values are grouped with partial counts."""
    def failing(c: str) -> Column:
        v = F.btrim(F.col(c), F.lit(" "))
        bad = F.col(c).isNotNull() & (v != "") & ~v.rlike(DECIMAL_TEXT_RE)
        return F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failure_case"), bad.alias("bad"))

    cases = F.filter(F.array(*[failing(c) for c in columns]), lambda s: s["bad"])
    return (
        df.select(F.inline(cases))
        .groupBy("column_name", "failure_case")
        .agg(F.count("*").alias("n_rows"))
    )


# Declared expectation types (the common open-source expectation vocabulary) and the
# rule each compiles to.
EXPECTATION_KINDS = {
    "expect_column_values_to_not_be_null": "not_null",
    "expect_column_values_to_be_unique": "unique",
    "expect_column_values_to_be_in_set": "in_set",
    "expect_column_min_to_be_between": "min_between",
    "expect_table_row_count_to_be_between": "row_count",
}


def suite_from_declaration(decl: dict, name: str | None = None) -> Suite:
    """Compile ``{"suite_name", "expectations": [{"expectation_type", "kwargs"}]}``
    into a ``Suite``. Unknown expectation types raise, so nothing is silently skipped."""
    rules = []
    for e in decl["expectations"]:
        kind = EXPECTATION_KINDS.get(e["expectation_type"])
        if kind is None:
            raise ValueError(f"unsupported expectation {e['expectation_type']}")
        kw = e.get("kwargs", {})
        if kind == "in_set":
            rules.append(in_set(kw["column"], kw["value_set"]))
        elif kind == "min_between":
            rules.append(min_between(kw["column"], float(kw.get("min_value", 0))))
        elif kind == "row_count":
            rules.append(row_count_at_least(int(kw.get("min_value", 0))))
        else:
            rules.append(Rule(kind, kw["column"]))
    return Suite(name or decl["suite_name"], tuple(rules))


def load_suite(path: str, name: str | None = None) -> Suite:
    """Read a declared suite from a JSON file (a small configuration file)."""
    with open(path, encoding="utf-8") as f:
        return suite_from_declaration(json.load(f), name)
