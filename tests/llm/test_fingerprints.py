"""Fingerprints against the shingle sets that they stand for. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from lodestar.llm import fingerprints as fp


def _runs(text):
    words = [""] * 4 + (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdeéXYZ", k=4))
    rows = [(None, None), ("", "a"), (" \t", ""), ("a b", "A  B "), ("one two", "one three"), ("w " * 5000, "w w")]
    for n in (30, 90, 3000, 20000):
        a = [word() for _ in range(n)]
        rows += [(" ".join(a), " ".join(a[: int(n * share)] + [word() for _ in range(n // 3)])) for share in (0, 0.3, 0.8, 1)]
    return [(i, a, b) for i, (a, b) in enumerate(rows)]


def test_estimates_are_close_to_the_sets(spark, pairs):
    table = spark.createDataFrame(pairs, "id long, a string, b string")
    x, y = F.col("x"), F.col("y")
    marks = table.select("id", fp.fingerprint(F.col("a")).alias("x"), fp.fingerprint(F.col("b")).alias("y"))
    got = {r["id"]: r for r in marks.select(
        "id", F.size("x").alias("size"), fp.resemblance(x, y).alias("j"), fp.containment(x, y).alias("c"),
        fp.distinct_shingles(x).alias("n")).collect()}
    for i, a, b in pairs:
        a, b = _runs(a), _runs(b)
        exact = len(a | b) <= fp.SIZE
        near = lambda value: pytest.approx(value, abs=1e-9 if exact else 0.2)
        assert got[i]["size"] == min(len(a), fp.SIZE)
        assert got[i]["j"] == near(len(a & b) / len(a | b) if a | b else 1)
        assert got[i]["c"] == near(len(a & b) / len(a) if a else 1)
        assert got[i]["n"] == pytest.approx(len(a), rel=1e-9 if len(a) < fp.SIZE else 0.3)


def test_parts_merge_into_the_whole(spark):
    # Words of one letter: each part's shingles are those of the whole text, as runs start over.
    rows = [(s, f"{s or 'n'}{i} " * 3 + str(i)) for s in ("a", "b", None) for i in range(300)] + [("c", None)]
    table = spark.createDataFrame(rows, "source string, text string").withColumn("fingerprint", fp.fingerprint(F.col("text")))
    got = {r["source"]: r["fingerprint"] for r in fp.merge_groups(table, ["source"]).collect()}
    parts = {}
    for r in table.collect():
        parts.setdefault(r["source"], set()).update(r["fingerprint"])
    assert got == {s: sorted(h)[: fp.SIZE] for s, h in parts.items()}
    two = table.where("source = 'a'").limit(2).collect()
    merged = spark.createDataFrame([(two[0]["fingerprint"], two[1]["fingerprint"])], "a array<long>, b array<long>")
    assert merged.select(fp.merge(F.col("a"), F.col("b"))).first()[0] == sorted({*two[0]["fingerprint"], *two[1]["fingerprint"]})


def test_empty_table(spark):
    table = spark.createDataFrame([], "source string, text string").withColumn("fingerprint", fp.fingerprint(F.col("text")))
    assert table.count() == fp.merge_groups(table, ["source"]).count() == 0
