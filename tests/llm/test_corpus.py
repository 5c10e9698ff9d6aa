"""Operators that compare or combine documents. All texts are made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import conversations, decontamination, embedding_dedup, jaccard_join, mixing


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def _edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    out = {i: t for i, t in enumerate([None, "", "a b", "A B", "a b c", " \n"])}
    for base in range(6):
        words = [word() for _ in range(rng.choice([20, 60, 400]))]
        for _ in range(25):
            out[len(out)] = " ".join(_edited(words, rng, rng.randrange(0, 1 + len(words) // 30)))
    return out


@pytest.mark.parametrize("share", [0.001, 0.05, 2.0])
def test_jaccard_join_matches_brute_force(spark, texts, share):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _roots(sets, links)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard_join.near_duplicates(docs, frequent_share=share).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_signatures_keep_every_possible_partner():
    rng = np.random.default_rng(2)
    for _ in range(200):
        n = int(rng.integers(7, 400))
        x = np.unique(rng.integers(0, 1 << 60, n).astype(np.uint64))
        lacks = jaccard_join.spare(len(x), 85)
        y = np.sort(rng.choice(x, len(x) - lacks, replace=False))
        frequent = lambda v: v % np.uint64(10) < np.uint64(rng_share)
        rng_share = int(rng.integers(0, 11))
        entries = [set(jaccard_join.signatures(v[~frequent(v)], v[frequent(v)], 85).tolist()) for v in (x, y)]
        least = [jaccard_join.least_shared(len(v), (~frequent(v)).sum(), 85) for v in (x, y)]
        assert len(entries[0] & entries[1]) >= max(least) >= 1


def test_sets_whose_bitmaps_differ_in_length_link(spark):
    words = [f"w{i}" for i in range(560)]
    docs = spark.createDataFrame([(i, " ".join(words[:n])) for i, n in enumerate([125, 140, 250, 270, 500, 560])],
                                 "doc_id long, text string")
    lengths = np.diff(jaccard_join.odd_sketches(np.arange(1054, dtype=np.uint64), np.array([0, 497, 1054]))[1])
    assert lengths.tolist() == [4, 8]
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}


def test_without_duplicates_keeps_columns_and_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text, "x"), (2, text, "y"), (None, text, "z"), (3, None, "u"), (3, None, "u")],
                                 "doc_id long, text string, component_id string")
    kept = jaccard_join.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["1", "3", "None"]


def test_contained_items_match_sets(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    items = {i: [word() for _ in range(n)] for i, n in enumerate([15, 20, 40, 59, 3, 1, 2, 4, 5])}
    docs = {}
    for i, words in items.items():
        for edits in (0, 1, 3):
            docs[len(docs)] = [word() for _ in range(3000)] + _edited(words, rng, edits) + [word() for _ in range(50)]
    docs[len(docs)] = items[4]
    runs = lambda w, n: {tuple(w[k:k + n]) for k in range(len(w) - n + 1)}
    want = {(d, i) for d, w in docs.items() for i, v in items.items() for n in [min(5, len(v))]
            if 100 * len(runs(w, n) & runs(v, n)) >= 80 * len(runs(v, n))}
    frame = lambda rows, name: spark.createDataFrame([(k, " ".join(v).title() + ".") for k, v in rows.items()] + [(None, "a"), (99, None)],
                                                     f"{name} long, text string")
    got = decontamination.contained_items(frame(docs, "doc_id"), frame(items, "item_id"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want


def test_items_of_a_few_words_are_found_inside_texts(spark):
    items = spark.createDataFrame([(1, "Who wrote war?"), (2, "peace"), (3, "..."), (None, "then")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so who wrote war and peace then", 0), (2, "who wrote", 0), (3, "who wrote the war", 0)],
                                 "doc_id long, text string, _found int")
    got = decontamination.contained_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 1), (1, 2)}
    assert sorted(r["doc_id"] for r in decontamination.without_items(docs, items).collect()) == [2, 3]


def test_snapshots_collapse_into_the_longest(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "bot", "yes"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (2, 2, "user", "so"),
             (3, 0, "user", "hi"), (3, 1, "bot", "no"), (4, 0, "user", "hi"), (4, 1, "bot", "no"), (4, 1, "bot", "no"),
             (5, 0, None, None), (6, 0, None, ""), (None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["text"]) for r in conversations.render(
        conversations.maximal_conversations(table)).collect()}
    assert set(got) == {2, 3, 5, 6}
    assert got[2] == (3, "<|user|>\nhi\n<|bot|>\nyes\n<|user|>\nso\n")


def _shares(sizes, weights, cap):
    """Targets by repeated sharing of the excess."""
    total, full = sum(sizes), set()
    while True:
        rest = total - sum(cap * sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        out = [cap * s if i in full else rest * w / weight for i, (s, w) in enumerate(zip(sizes, weights))]
        over = {i for i, t in enumerate(out) if i not in full and t > cap * sizes[i]}
        if not over:
            return out
        full |= over


def test_mix_meets_its_targets(spark):
    sizes = {"a": 40, "b": 900, "c": 10, "d": 300, None: 60}
    rows = [(i, "w " * 5, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))] + [(-1, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan(docs).toPandas()
    want = _shares([5 * n for n in sizes.values()], [1, 2, 3, 1, 2], 3)
    for source, target in zip(sizes, want):
        part = plan[plan.source.isna() if source is None else plan.source == source]
        assert part.target.iloc[0] == pytest.approx(target)
        assert abs(part.taken.sum() - target) <= 5 and (part.taken <= 3 * part["size"]).all()
    moments = np.concatenate(plan.moments.tolist())
    assert ((moments >= 0) & (moments <= 1)).all()
    assert mixing.training_order(docs).count() == len(moments)


def test_moments_invert_the_schedules(spark):
    shares = np.linspace(0, 1, 41)
    table = spark.createDataFrame([(float(x), p) for x in shares for p in range(3)], "share double, place int")
    got = table.select("share", "place", mixing.due_moment(F.col("share"), F.col("place")).alias("moment")).collect()
    steps = np.linspace(0, 1, 100_001)
    for place, phases in enumerate(mixing.SCHEDULES):
        rate = np.array(phases)[np.minimum((steps[:-1] * len(phases)).astype(int), len(phases) - 1)]
        used = np.concatenate([[0], np.cumsum(rate) / rate.sum()])
        for r in (r for r in got if r["place"] == place):
            assert r["moment"] == pytest.approx(steps[min(np.searchsorted(used, r["share"] - 1e-12), 100_000)], abs=1e-4)


def test_order_follows_the_moments_of_each_row(spark):
    rows = [(i % 40 if i % 7 else None, f"w{i} " * (i % 9), "ab"[i % 2] if i % 5 else None, i) for i in range(400)]
    rows += [rows[5]] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _due int")
    passes = {}
    for r in mixing.plan(docs).collect():
        passes.setdefault((r["doc_id"], r["source"], r["text_hash"]), []).extend(r["moments"])
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns
    got = ordered.withColumn("text_hash", F.xxhash64("text")).collect()
    assert len(got) == sum(map(len, passes.values()))
    left = {key: sorted(moments) for key, moments in passes.items()}
    due = [left[r["doc_id"], r["source"], r["text_hash"]].pop(0) for r in got]
    assert due == sorted(due) and not any(left.values())


@pytest.mark.parametrize("apply", [
    lambda d: jaccard_join.near_duplicates(d), lambda d: jaccard_join.without_duplicates(d), lambda d: mixing.plan(d),
    lambda d: mixing.training_order(d), lambda d: decontamination.without_items(d, d.withColumnRenamed("doc_id", "item_id")),
    lambda d: conversations.maximal_conversations(d.selectExpr("doc_id conv_id", "doc_id turn", "source role", "text")),
    lambda d: embedding_dedup.near_duplicates(d.selectExpr("doc_id vec_id", "array(1D) embedding"))])
def test_empty_tables(spark, apply):
    assert apply(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_close_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 16))
    vectors = [c + rng.standard_normal(16) * 0.12 for c in centres for _ in range(8)] + [centres[0]] * 3
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = units @ units.T >= 0.95
    want = _roots(range(len(units)), [(i, j) for i, j in zip(*np.nonzero(close)) if i < j])
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(table).collect()}
    assert len(got) == len(vectors) + len(odd)
    links = close.sum(axis=1) - 1
    assert sum(got[i]["n_links"] for i in range(len(units))) >= 0.98 * links.sum()
    assert all(got[i]["n_links"] <= links[i] for i in range(len(units)))
    assert np.mean([got[i]["component_id"] == want[i] for i in range(len(units))]) >= 0.98
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


def _pairs_at(cosine, n, dimensions, seed):
    """Random unit vectors and a partner of each at ``cosine``."""
    rng = np.random.default_rng(seed)
    a, b = (rng.standard_normal((n, dimensions)) for _ in range(2))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    return a, cosine * a + np.sqrt(1 - cosine ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)


def test_lone_pairs_near_the_least_cosine_are_found(spark):
    a, b = _pairs_at(0.9505, 5000, 64, 8)
    rows = [(i, v) for i, v in enumerate(np.concatenate([a, b]).tolist())]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert got.where("vec_id >= 5000 and component_id = vec_id - 5000 and n_links = 1").count() >= 0.99 * 5000


@pytest.mark.parametrize("total", [10 ** 4, 10 ** 6, 10 ** 7])
def test_links_are_not_lost_as_the_table_grows(total):
    a, _ = _pairs_at(0.95, 2000, 64, 9)
    code = embedding_dedup.product_code(64, total)
    taken = embedding_dedup.filters_needed(a, code, 0.95)
    assert embedding_dedup.share_found(_pairs_at(0.95, 4000, 64, 10)[0], code, taken, 0.95, seed=11) >= 0.99


def test_vectors_of_every_length_link(spark):
    rows = [(i, v) for i, v in enumerate([[1.0, 2.0, 3.0]] * 3 + [[1.0, 5.0], [1.0, 5.1], [5.0, -1.0], [2.0], [3.0], [-1.0]])]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got.collect()} == {
        0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (1, 6), 7: (1, 6), 8: (0, 8)}
