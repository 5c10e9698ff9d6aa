"""Repairs of conversations, against trying every edit. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from lodestar.llm import conversation_repair

COSTS = {"K": 0, "D": 3, "I": 2, "R": 2}


def _faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        ending = text.rstrip(conversation_repair.BLANKS)
        out.append("blank" if not ending else "duplicate" if (role, text) in seen
                   else "" if ending[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _every_repair(turns, faults):
    """(cost, edits, turns) of every way to edit up to three turns, well-formed or not."""
    put_in = [(2 * n, "I" * n, [(r, "") for r in roles]) for n in range(3)
              for roles in itertools.product(("user", "assistant"), repeat=n)]
    choices = [put_in]
    for (_, role, text), fault in zip(turns, faults):
        one = [(3, "D", [])]
        if fault in ("", "truncated"):
            more = fault == "truncated"
            one += [(more, "K", [(role, text)]), *((2 + more, "R", [(r, text)]) for r in ("user", "assistant"))]
        choices += [one, put_in]
    for edits in itertools.product(*choices):
        yield sum(e[0] for e in edits), "".join(e[1] for e in edits), sum((e[2] for e in edits), [])


def _cheapest(turns):
    fine = re.compile("(s?(ua)+)?")
    return min((cost, edits, rest) for cost, edits, rest in _every_repair(turns, _faults(turns))
               if cost <= 3 * len(turns) and fine.fullmatch("".join(r[0] for r, _ in rest)))


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(2)
    out = {}
    for conv in range(60):
        rows = [(rng.choice([None, 0, 1, 2, 7]), rng.choice(["system", "user", "assistant", "tool"]),
                 rng.choice(["Yes.", "No?", "so", " \n", "é! "])) for _ in range(rng.randint(1, 3))]
        out[conv] = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    return out


def test_audit_matches_trying_every_edit(spark, conversations):
    rows = [(c, *t) for c, turns in conversations.items() for t in turns]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in conversation_repair.audit(table).collect()}
    assert got.keys() == conversations.keys()
    for conv, turns in conversations.items():
        cost, edits, rest = _cheapest(turns)
        r, faults = got[conv], _faults(turns)
        assert (r["cost"], r["audit"]) == (cost, edits)
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in rest).encode()).hexdigest()
        assert [r[f] for f in conversation_repair.FAULTS] == [faults.count(f) for f in conversation_repair.FAULTS]
        assert r["illegal"] == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        numbers = {t for t, _, _ in turns if t is not None}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_conversations_span_batches(spark):
    turns = [(1, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(1, 500)] + [(2, 1, "user", "a.")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r["conv_id"]: r["audit"] for r in conversation_repair.audit(table).collect()}
        rest = conversation_repair.repaired(table).where("conv_id = 2").orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {1: "K" * 499 + "I", 2: "KI"}
    assert [(r["role"], r["text"]) for r in rest] == [("user", "a."), ("assistant", "")]


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, pointer int")
    assert conversation_repair.audit(empty).count() == conversation_repair.repaired(empty).count() == 0
    odd = spark.createDataFrame([("a", None, None, None, 1), ("a", 3, "user", "x" * 100_000 + ".", 2)],
                                "conv_id string, turn int, role string, text string, pointer int")
    assert [tuple(r)[:7] for r in conversation_repair.audit(odd).collect()] == [("a", 0, 1, 0, 0, 1, 5)]
