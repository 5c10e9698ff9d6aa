"""Differences of sources against counting in plain Python. All texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from lodestar.llm import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(docs, min_docs, top):
    docs = [(l or "", s or "", [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t or "")])
            for l, s, t in docs]
    out = []
    for lang in {l for l, _, _ in docs}:
        held = Counter(w for l, _, ws in docs if l == lang for w in set(ws))
        kept = [w for w in held if held[w] >= min_docs]

        def shares(chosen):
            n = Counter(w for l, s, ws in docs if l == lang and chosen(s) for w in ws)
            total = sum(n[w] for w in kept)
            return n, {w: 1 + 10 ** 9 * (n[w] + 5) // (total + 5 * len(kept)) for w in kept}

        _, whole = shares(lambda s: True)
        own = {source: shares(lambda s: s == source) for l, source, _ in docs if l == lang}
        for source, (n, p) in own.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), other) for other, (_, q) in own.items() if other != source]
            terms = [(whole[w] - p[w], w) for w in kept if n[w] and p[w] > whole[w]]
            for part, rows in (("pair", pairs), ("term", sorted(terms, key=lambda r: (r[0], r[1].encode()))[:top])):
                ranked = sorted(rows, key=lambda r: (r[0], r[1].encode()))
                out += [(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("top", [3, 50])
def test_report_matches_plain_counting(spark, top):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcÉzé漢", k=rng.randint(1, 3))) for _ in range(150)]
    docs = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "ß", None]),
             " ".join(rng.choices(words, weights=range(1, 151), k=rng.randint(0, 80)))) for _ in range(250)]
    docs += [("en", "a", "It's A_b-c 4 " * 40), ("xx", "none", None), ("xx", "other", "..."), ("en", "empty", "")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "lang string, source string, text string, value int")
    got = source_divergence.divergence(table, min_docs=4, top_terms=top)
    assert sorted(map(tuple, got.collect())) == _expected(docs, 4, top)


def test_skyband_keeps_whatever_few_dominate():
    rng = np.random.default_rng(5)
    count, rival = rng.integers(0, 40, 3000), rng.integers(0, 40, 3000)
    place = rng.permutation(3000)
    over = ((count >= count[:, None]) & (rival <= rival[:, None]) & (place < place[:, None])).sum(axis=1)
    assert sorted(source_divergence.skyband(count, rival, place, 7)) == np.flatnonzero(over < 7).tolist()


def test_groups_are_reduced_while_they_are_read(spark, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source_divergence, "WAITING", 50)
    rng = np.random.default_rng(6)
    n = 2000
    table = pa.table({"lang": ["en"] * n, "source": rng.choice(["a", "b"], n), "term": [f"t{i}" for i in range(n)],
                      "n": rng.integers(1, 60, n), "in_lang": rng.integers(1, 60, n)})
    got = pa.Table.from_batches(source_divergence._bands(5)(table.to_batches(max_chunksize=30))).to_pandas()
    for source, rows in table.to_pandas().groupby("source"):
        place = np.argsort(np.argsort(rows["term"].to_numpy()))
        want = rows.iloc[source_divergence.skyband(rows["n"].to_numpy(), rows["in_lang"].to_numpy(), place, 5)]
        assert set(got[got["source"] == source]["term"]) == set(want["term"])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.divergence(docs).count() == 0
