"""Quality rules on made-up rows: every rule kind is seen to pass and to fail."""

import json

import pytest

from lodestar.operators import quality as Q


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(
        [("a", "x", 1.0), ("a", "y", -2.0), ("b", None, 0.0), (None, "x", None)], "k string, s string, v double")


def _verdicts(df, *rules):
    return {(r["rule"], r["column_name"]): (r["failures"], r["passed"])
            for r in Q.evaluate(df, Q.Suite("t", tuple(rules))).collect()}


def test_each_rule_passes_and_fails(df):
    got = _verdicts(df, Q.not_null("k"), Q.not_null("v"), Q.unique("k"), Q.in_set("s", ["x"]),
                    Q.non_negative("v"), Q.min_between("v", -5.0), Q.not_empty(), Q.row_count_at_least(5))
    assert got[("not_null", "k")] == (1, False)
    assert got[("unique", "k")] == (2, False)
    assert got[("in_set", "s")] == (1, False)
    assert _verdicts(df, Q.in_set("s", ["x", "y"]))[("in_set", "s")] == (0, True)
    assert got[("non_negative", "v")] == (1, False)
    assert got[("min_between", "v")] == (0, True)
    assert got[("not_empty", None)] == (0, True)
    assert got[("row_count", None)] == (1, False)
    passing = _verdicts(df.where("k = 'b'"), Q.not_null("k"), Q.unique("k"), Q.non_negative("v"))
    assert all(p for _, p in passing.values())


def test_missing_column_fails(df):
    got = _verdicts(df, Q.not_null("absent"))
    assert got[("not_null", "absent")] == (None, False)


def test_failure_rows_one_per_rule_and_row(df):
    suite = Q.Suite("t", (Q.not_null("v"), Q.non_negative("v"), Q.unique("k"), Q.not_empty()))
    got = sorted(tuple(r) for r in Q.failure_rows(df, suite).collect())
    assert got == [("t", "non_negative", "v", "-2.0"), ("t", "not_null", "v", None),
                   ("t", "unique", "k", "a"), ("t", "unique", "k", "a")]
    empty = Q.failure_rows(df.where("false"), suite).collect()
    assert [tuple(r) for r in empty] == [("t", "not_empty", None, None)]


def test_declared_suite_from_json(spark, df, tmp_path):
    # A made-up declaration in the common expectation format.
    decl = {"suite_name": "demo", "expectations": [
        {"expectation_type": "expect_column_values_to_not_be_null", "kwargs": {"column": "k"}},
        {"expectation_type": "expect_column_values_to_be_in_set", "kwargs": {"column": "s", "value_set": ["x"]}},
        {"expectation_type": "expect_column_min_to_be_between", "kwargs": {"column": "v", "min_value": 0}},
        {"expectation_type": "expect_table_row_count_to_be_between", "kwargs": {"min_value": 1}},
    ]}
    path = tmp_path / "demo.json"
    path.write_text(json.dumps(decl))
    suite = Q.load_suite(str(path))
    got = {r["rule"]: r["passed"] for r in Q.evaluate(df, suite).collect()}
    assert got == {"not_null": False, "in_set": False, "min_between": False, "row_count": True}
    with pytest.raises(ValueError):
        Q.suite_from_declaration({"expectations": [{"expectation_type": "expect_nothing", "kwargs": {}}]}, "x")


def test_coercion_failures(spark):
    text = spark.createDataFrame([(" 1.5 ",), ("n/d",), ("n/d",), ("",), (None,), ("-2e3",), ("12,50",)], "p string")
    got = sorted(tuple(r) for r in Q.coercion_failures(text, ["p"]).collect())
    assert got == [("p", "12,50", 1), ("p", "n/d", 2)]
