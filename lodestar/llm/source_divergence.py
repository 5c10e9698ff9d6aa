"""How the sources of a language differ in their words.

A source's profile gives each term of its language a share of its words, in billionths and
smoothed, so that a term it lacks has a small share too. Sources are compared with each other by
the sum of the differences of all shares, and with their language by the terms that they use
most beyond its share.

A source's top terms are found without sorting all of its terms. The excess of a term grows with
its count in the source and falls with its count in the language, whatever the totals are, and
ties go to the term that comes first. So a term that ``k`` others dominate in all three respects
is not among the top ``k``. Each task keeps only the terms that fewer than ``k`` others of its
own dominate (the k-skyband); the bands of all tasks are merged in the same way, and the few terms
left are ranked exactly.

Terms are runs of ASCII letters and characters beyond ASCII; A-Z count as a-z. A language keeps the
terms that at least ``MIN_DOCS`` of its documents have. NULL texts, languages and sources count as
empty strings. The comparison lists every pair of sources of a language, so it is meant for tables
whose sources can be listed; their totals are sent to all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.scratch import Scratch
from lodestar.llm.words import LOWER, small_batches, split_words, text_bytes

MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000
# Bytes that stand between terms.
BREAKS = np.ones(256, dtype=bool)
BREAKS[65:91] = BREAKS[97:123] = BREAKS[128:] = False
# Text whose terms are counted together, and terms of a group that wait for the next reduction.
COUNT_BYTES, WAITING = 4 << 20, 20_000


def _terms(column) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of a text column, in order, and how many each row has."""
    data, offsets = text_bytes(column)
    starts, ends, first = split_words(data, offsets, BREAKS)
    at = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=at[1:])
    letters = LOWER[data[~BREAKS[data]]]
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(letters))
    return terms.dictionary_encode(), np.diff(first)


def _count(batches):
    """Occurrences of each term and documents that have it, by language and source."""
    for batch in small_batches(batches, 2, COUNT_BYTES):
        terms, per_row = _terms(batch.column(2))
        size = len(terms.dictionary)
        if not size:
            continue
        langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
        n_sources = len(sources.dictionary)
        group = langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy()
        row = np.repeat(np.arange(len(per_row)), per_row)
        code = terms.indices.to_numpy().astype(np.int64)
        held, times = np.unique(row * size + code, return_counts=True)
        found, inverse = np.unique(group[held // size] * size + held % size, return_inverse=True)
        n = np.bincount(inverse, weights=times).astype(np.int64)
        pair = found // size
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(pair // n_sources)), sources.dictionary.take(pa.array(pair % n_sources)),
             terms.dictionary.take(pa.array(found % size)).cast(pa.string()), pa.array(n),
             pa.array(np.bincount(inverse))], ["lang", "source", "term", "n", "docs"])


def share(count: Column, words: Column, terms: Column) -> Column:
    """A term's smoothed share of ``words``, in billionths, where ``terms`` terms are kept."""
    whole = lambda c: c.cast("decimal(19,0)")
    times = whole(count + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", times, whole(words + SMOOTHING * terms))


def skyband(count: np.ndarray, rival: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Indices of the points that fewer than ``k`` others dominate: no smaller ``count``, no larger
    ``rival`` and a smaller ``place`` (all places differ)."""
    order = np.lexsort((place, rival, -count))
    kept = np.empty(0, np.int64)
    # Whoever dominates a point comes before it, and k of those that do are in the band themselves.
    for i in range(0, len(order), 1000):
        block = order[i: i + 1000]
        over = np.concatenate([kept, block])
        dominated = ((count[over] >= count[block, None]) & (rival[over] <= rival[block, None])
                     & (place[over] < place[block, None])).sum(axis=1)
        kept = np.concatenate([kept, block[dominated < k]])
    return kept


def _bands(k: int):
    """Reduces the rows (lang, source, term, n, in_lang) of each group to their skyband."""

    def reduced(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        place = np.empty(len(table), np.int64)
        place[pc.sort_indices(table["term"]).to_numpy()] = np.arange(len(table))
        return table.take(pa.array(skyband(table["n"].to_numpy(), table["in_lang"].to_numpy(), place, k)))

    def bands(batches):
        waiting: dict[tuple, list] = {}
        sizes: dict[tuple, int] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            langs, sources = (table[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            order = np.argsort(group, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                if not len(rows):
                    continue
                part = table.take(pa.array(rows))
                key = part["lang"][0].as_py(), part["source"][0].as_py()
                waiting.setdefault(key, []).append(part)
                sizes[key] = sizes.get(key, 0) + len(part)
                if sizes[key] > WAITING:
                    waiting[key] = [reduced(pa.concat_tables(waiting[key]))]
                    # What stays counts by half, so a wide band isn't reduced again at every batch.
                    sizes[key] = min(len(waiting[key][0]), WAITING // 2)
        for parts in waiting.values():
            yield from reduced(pa.concat_tables(parts)).combine_chunks().to_batches()

    return bands


def _differences(absent: dict[str, tuple]):
    """Sums, over rows (lang, sources, shares) of one term each, the difference of every two sources.

    ``absent`` gives each language's sources and their shares of a term that they lack."""

    def differences(batches):
        sums = {lang: np.zeros((len(names), len(names)), np.int64) for lang, (names, _) in absent.items()}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            code, lists = langs.indices.to_numpy(), batch.column(1)
            for c, lang in enumerate(langs.dictionary.to_pylist()):
                names, base = absent[lang]
                rows = np.flatnonzero(code == c)
                step = max(1, (1 << 21) // len(names))
                for i in range(0, len(rows), step):
                    taken = pa.array(rows[i: i + step])
                    held, shares = lists.take(taken), batch.column(2).take(taken).flatten().to_numpy()
                    row = np.repeat(np.arange(len(taken)), pc.list_value_length(held).to_numpy())
                    table = np.tile(base, (len(taken), 1))
                    table[row, pc.index_in(held.flatten(), pa.array(names, pa.string())).to_numpy()] = shares
                    for g in range(len(names)):
                        sums[lang][g] += np.abs(table - table[:, g: g + 1]).sum(axis=0)
        for lang, values in sums.items():
            names = pa.array(absent[lang][0], pa.string())
            a, b = np.nonzero(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)),
                 pa.array(values[a, b])], ["lang", "source", "item", "value"])

    return differences


def divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
               min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``, values in billionths of a source's words.

    Part ``pair`` compares a source with each other source of its language, most different first;
    part ``term`` lists the terms that it uses most beyond their share of the language."""
    scratch = Scratch(docs.sparkSession, "divergence")
    text_of = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    texts = docs.select(text_of(lang_col, "lang"), text_of(source_col, "source"), text_of(text_col, "text"))
    counted = (texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    # A term's sources are few next to its occurrences, so its counts are gathered in one row.
    terms = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), F.collect_list(F.struct("source", "n")).alias("counts"))
    terms = scratch.keep("terms", terms.where(F.col("docs") >= min_docs).drop("docs"))
    rows = terms.select("lang", "term", "in_lang", F.inline("counts"))

    langs = terms.groupBy("lang").agg(F.sum("in_lang").alias("lang_words"), F.count("*").alias("kept"))
    words = rows.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = scratch.keep("groups", texts.select("lang", "source").distinct().join(words, ["lang", "source"], "left")
                          .join(langs, "lang", "left").na.fill(0))
    absent: dict[str, tuple] = {}
    lacking = groups.where("kept > 0").withColumn("share", share(F.lit(0).cast("long"), F.col("words"), F.col("kept")))
    for r in lacking.orderBy("lang", "source").collect():
        names, shares = absent.setdefault(r["lang"], ([], []))
        names.append(r["source"])
        shares.append(r["share"])
    absent = {lang: (names, np.array(shares, np.int64)) for lang, (names, shares) in absent.items()}

    profile = (rows.join(groups, ["lang", "source"])
               .select("lang", "term", "source", share(F.col("n"), F.col("words"), F.col("kept")).alias("share"))
               .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share")).alias("held"))
               .select("lang", "held.source", "held.share"))
    sums = (profile.mapInArrow(_differences(absent), "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"]))

    columns = "lang string, source string, term string, n long, in_lang long"
    bands = rows.select("lang", "source", "term", "n", "in_lang").mapInArrow(_bands(top_terms), columns)
    bands = bands.repartition("lang", "source").mapInArrow(_bands(top_terms), columns)
    excess = (share(F.col("n"), F.col("words"), F.col("kept"))
              - share(F.col("in_lang"), F.col("lang_words"), F.col("kept")))
    tops = bands.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), excess.alias("value")).where("value > 0")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    listed = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))
    return listed(pairs, "pair").union(listed(tops, "term").where(F.col("rank") <= top_terms))
