"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets have Jaccard similarity of at least
``percent`` / 100. The join is exact: it finds candidates by prefix filtering and checks
each by its whole sets.

Shingles are ordered rare first. Sets that link differ in at most ``e`` of a set's
``n`` shingles (``e = n - ceil(percent * n / 100)``), so they share one of any ``e + 1``.
A shingle held by a large share of documents selects little, so shingles are put in
classes: a rare one is indexed alone, frequent ones in pairs. Frequent shingles are dealt
by hash into small groups and paired within a group only. A group with ``f`` prefix
shingles then stands for ``f - 1`` of the ``e + 1``, and the prefix is extended until the
sum is reached; whatever ``e`` shingles a partner lacks, some indexed shingle or pair
remains. The number of groups depends on the size class of the set, and a set whose
partners may be of the next smaller class is indexed for both.

Documents that share only a passage must not meet, or entries of common passages would grow
with the corpus and their pairs with its square. So the prefix of rare shingles is longer than
needed, by ``extra`` shingles, and linked sets share at least so many of their entries. A document
with fewer shared entries links with nothing and is left out. Of the others' shared entries the
most widely held may go too, one less than a partner is sure to share: sorted alike for all
documents, the least widely held common entry always stays.

Equal sets are merged before the join. Within one index entry documents are first compared
with one hub; only entries of three or more documents that still hold several components are
compared further, and only across components. Near copies that the hub links are not compared with each other.

Texts that are NULL or have no word have an empty set and link with nothing; a text of
fewer words than a shingle has one shingle, of all its words. Rows with a NULL id link
with nothing. Rows that repeat an id stay separate rows but share the id's component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.components import components
from lodestar.llm.scratch import Scratch
from lodestar.llm.words import hash_words, mix, shingles, small_batches, split_words, text_bytes

# A shingle is frequent if at least this share of the documents holds it. A document has
# a bounded number of shingles on average, so the table of frequent shingles has at most
# (mean set size / share) entries at any corpus size.
FREQUENT_SHARE = 0.001
# Mean number of a set's frequent prefix shingles in one pairing group.
GROUP_SIZE = 3
# Text whose shingles are counted together; a larger piece finds frequent ones more surely.
COUNT_BYTES = 4 << 20
# 64-bit words of the shortest bitmap of a set; each index entry carries that many for a first check.
SHORT = 4
# Earlier entries of a document that tell whether a pair has met before.
LOOK_BACK = 6
# Ids up to this number are sent to all tasks to pick their texts (8 bytes each).
BROADCAST_IDS = 4_000_000


def shingle_sets(column, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, ascending, and the index of each row's first."""
    data, offsets = text_bytes(column)
    starts, ends, first = split_words(data, offsets)
    values, at = shingles(hash_words(data, starts, ends), first, width)
    parts = [np.unique(values[a:b]) for a, b in zip(at[:-1], at[1:])]
    out = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) for p in parts], out=out[1:])
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), out


def odd_sketches(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of each set, as 64-bit words, and the index of each set's first word.

    Each shingle flips one bit, so two bitmaps differ in no more bits than their sets do in
    shingles. Long sets have half a bit to one bit a shingle, which still tells sets that share
    little from similar ones. Lengths are powers of two: to compare bitmaps of different
    lengths, the longer one is folded (Mitzenmacher et al. 2014, odd sketches)."""
    n = np.diff(at)
    words = 1 << np.ceil(np.log2(np.maximum(SHORT, n / 128))).astype(np.int64)
    first = np.zeros(len(n) + 1, np.int64)
    np.cumsum(words, out=first[1:])
    bit = (mix(values) & np.repeat(words * 64 - 1, n).astype(np.uint64)).astype(np.int64) + np.repeat(first[:-1] * 64, n)
    odd = (np.bincount(bit, minlength=int(first[-1]) * 64) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64), first


def spare(n, percent: int):
    """How many of a set's ``n`` shingles a linked set may lack."""
    return n - (n * percent + 99) // 100


def extra(n, percent: int):
    """How many entries two linked sets of ``n`` or more rare shingles share at least."""
    return spare(n, percent) // 2 + 1


def least_shared(n, n_rare, percent: int):
    """How many entries a set of ``n`` shingles, ``n_rare`` of them rare, shares with any linked set.

    A linked set may be smaller; one with few rare shingles has all of them in the index."""
    return np.where(n_rare >= spare(n, percent) + extra(n, percent), extra((n * percent + 99) // 100, percent), 1)


def pair_groups(n: int) -> int:
    """Number of pairing groups of the size class (power of two) of a set of ``n``."""
    return max(1, (1 << (int(n).bit_length() - 1)) // (5 * GROUP_SIZE))


def signatures(rare: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set, given its rare and frequent shingles, each ascending."""
    n = len(rare) + len(frequent)
    need = int(spare(n, percent)) + 1
    if len(rare) >= need:
        return rare[: need - 1 + int(extra(n, percent))]
    out = [rare]
    for groups in {pair_groups(n), pair_groups(max(1, (n * percent + 99) // 100))}:
        group = mix(frequent + np.uint64(groups)) % np.uint64(groups)
        # Every shingle but the first of its group counts towards the sum.
        counts = np.ones(len(frequent), np.int64)
        counts[np.unique(group, return_index=True)[1]] = 0
        length = int(np.searchsorted(np.cumsum(counts), need - len(rare))) + 1
        order = np.argsort(group[:length], kind="stable")
        g, tokens = group[:length][order], frequent[:length][order]
        for lag in range(1, len(g)):
            same = g[lag:] == g[:-lag]
            if not same.any():
                break
            out.append(mix(tokens[:-lag][same] * np.uint64(0x9E3779B97F4A7C15) + tokens[lag:][same]
                           + np.uint64(groups)))
    return np.concatenate(out)


def _frequent(docs: DataFrame, width: int, share: float) -> np.ndarray:
    """Shingles held by at least ``share`` of the documents, counted over all of them.

    Each batch reports the shingles that reach the share within it (one that reaches it
    overall does so in some batch), so the counts may fall short but cover all texts."""

    def count(batches):
        for batch in small_batches(batches, 0, COUNT_BYTES):
            values, at = shingle_sets(batch.column(0), width)
            found, times = np.unique(values, return_counts=True)
            keep = times >= max(2, share * (len(at) - 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[keep].view(np.int64)), pa.array(times[keep])], ["shingle", "times"])

    total = docs.count()
    rows = (docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle")
            .agg(F.sum("times").alias("times")).where(F.col("times") >= max(2.0, share * total)).select("shingle"))
    return np.sort(rows.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def _index(docs: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``id, n, low, high, sketch, least, entries``: set size, set digest, bitmap of the set, index
    entries of each text, and how many of these any linked text has too."""
    table = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(batches):
        common = table.value
        for batch in small_batches(batches, 1):
            values, at = shingle_sets(batch.column(1), width)
            if len(common):
                is_common = common[np.minimum(np.searchsorted(common, values), len(common) - 1)] == values
            else:
                is_common = np.zeros(len(values), bool)
            n = np.diff(at)
            low, high = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
            filled = np.flatnonzero(n)
            if len(filled):
                low[filled] = np.add.reduceat(mix(values), at[:-1][filled])
                high[filled] = np.add.reduceat(mix(values ^ np.uint64(0x5851F42D4C957F2D)), at[:-1][filled])
            entries = [signatures(values[a:b][~is_common[a:b]], values[a:b][is_common[a:b]], percent)
                       if b > a else values[:0] for a, b in zip(at[:-1], at[1:])]
            sketch, first = odd_sketches(values, at)
            rare = np.concatenate([[0], np.cumsum(~is_common)])[at]
            ends = np.zeros(len(n) + 1, np.int32)
            np.cumsum([len(e) for e in entries], out=ends[1:])
            flat = np.concatenate(entries) if entries else values[:0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(sketch)),
                 pa.array(least_shared(n, np.diff(rare), percent)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))],
                ["id", "n", "low", "high", "sketch", "least", "entries"])

    return docs.mapInArrow(index, "id long, n long, low long, high long, sketch array<long>, least long, entries array<long>")


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id, shingles`` of the texts whose id is in ``ids`` (column ``id``)."""

    def sets(batches):
        for batch in small_batches(batches, 1):
            values, at = shingle_sets(batch.column(1), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)),
                                                           pa.array(values.view(np.int64)))], ["id", "shingles"])

    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "id", "left_semi").mapInArrow(sets, "id long, shingles array<long>")


def _folded(sketch: str, length: Column) -> Column:
    """A bitmap folded to ``length`` words; both lengths are powers of two."""
    word = lambda i: F.aggregate(F.sequence(i, F.size(sketch) - 1, length), F.lit(0).cast("long"),
                                 lambda x, j: x.bitwiseXOR(F.get(sketch, j)))
    return F.when(F.size(sketch) == length, F.col(sketch)).otherwise(F.transform(F.sequence(F.lit(0), length - 1), word))


def _may_link(apart: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles that differ in ``apart`` or more can be similar enough."""
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))


def _plausible(pairs: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` that the bitmaps of their sets don't rule out."""
    side = lambda id_, n, p: index.select(F.col("id").alias(id_), F.col("n").alias(n), F.col("sketch").alias(p))
    both = pairs.join(side("a", "n", "p"), "a").join(side("b", "m", "q"), "b")
    length = F.least(F.size("p"), F.size("q"))
    bits = F.zip_with(_folded("p", length), _folded("q", length), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(bits, F.lit(0), lambda s, x: s + x)
    return both.where(_may_link(apart, F.col("n"), F.col("m"), percent)).select("a", "b").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` of ``pairs`` whose whole sets are similar enough."""
    side = lambda id_, x: sets.select(F.col("id").alias(id_), F.col("shingles").alias(x))
    both = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").withColumn(
        "common", F.size(F.array_intersect("x", "y")))
    union = F.size("x") + F.size("y") - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select("a", "b").distinct()


def _likely(entries: DataFrame) -> DataFrame:
    """The ``id, entry`` rows that can lead to a linked set, from ``id, least, entry``."""
    # One shuffle serves the count and the join.
    entries = entries.repartition("entry")
    held = entries.groupBy("entry").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = entries.join(held, "entry").groupBy("id", "least").agg(
        F.sort_array(F.collect_list(F.struct("holders", "entry"))).alias("held"))
    sure = F.slice("held", F.lit(1), (F.size("held") - F.col("least") + 1).cast("int"))
    return shared.where(F.size("held") >= F.col("least")).select("id", F.explode(sure).alias("h")).select("id", "h.entry")


def _hub_pairs(open_: DataFrame) -> DataFrame:
    """Each document with one hub of each of its index entries.

    The hub is the document with the most shared entries: an edited copy spends part of its
    entries on shingles of its own, so this finds the original that the copies are closest to."""
    held = open_.groupBy("id").agg(F.count("*").alias("held"))
    # One shuffle serves the choice of hubs and the join with them, as both read all columns.
    rows = (open_.join(held, "id").select("entry", F.struct(-F.col("held"), F.col("id")).alias("rank"))
            .repartition("entry"))
    hubs = rows.groupBy("entry").agg(F.min("rank").alias("hub"))
    return (rows.join(hubs, "entry").where(F.col("rank") > F.col("hub"))
            .select(F.col("rank.id").alias("a"), F.col("hub.id").alias("b")))


def _cross_pairs(open_: DataFrame, index: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different components that share an index entry.

    The join itself compares short bitmaps, so unlike sets of one entry make no rows. Similar ones
    share many entries, so each row also carries the document's ``LOOK_BACK`` entries before it: two
    documents that have one of these in common have met there already."""
    short = index.select("id", "n", _folded("sketch", F.lit(SHORT)).alias("short"))
    rows = open_.join(short.select("id", "n", *[F.get("short", F.lit(k)).alias(f"s{k}") for k in range(SHORT)]), "id")
    in_order = Window.partitionBy("id").orderBy("entry")
    before = F.array(*[F.lag("entry", k + 1).over(in_order) for k in range(LOOK_BACK)])
    rows = rows.withColumn("before", F.array_compact(before))
    # Both sides are the same rows, shuffled once.
    x, y = (lambda name: F.col(f"x.{name}")), (lambda name: F.col(f"y.{name}"))
    apart = sum(F.bit_count(x(f"s{k}").bitwiseXOR(y(f"s{k}"))) for k in range(SHORT))
    alike = ((x("component") < y("component")) & _may_link(apart, x("n"), y("n"), percent)
             & ~F.arrays_overlap(x("before"), y("before")))
    return (rows.alias("x").join(rows.alias("y"), (x("entry") == y("entry")) & alike)
            .select(x("id").alias("a"), y("id").alias("b")).distinct())


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85,
    frequent_share: float = FREQUENT_SHARE,
) -> DataFrame:
    """One row per row of ``docs``: its id (as ``doc_id``), ``n_shingles`` (set size) and
    ``component_id``, the smallest id reachable by links, its own included."""
    scratch = Scratch(docs.sparkSession, "jaccard")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = texts.where(F.col("id").isNotNull())
    index = scratch.keep("index", _index(texts, width, percent, _frequent(named, width, frequent_share)))

    digest = ["n", "low", "high"]
    known = index.where(F.col("id").isNotNull() & (F.col("n") > 0))
    classes = known.groupBy(*digest).agg(F.min("id").alias("rep"), F.count("*").alias("rows"))
    copies = (known.select("id", *digest).join(classes.where(F.col("rows") > 1), digest)
              .where(F.col("id") != F.col("rep")).select(F.col("id").alias("a"), F.col("rep").alias("b")))
    copies = scratch.keep("copies", copies.distinct())

    # Entries held by one set only lead nowhere, and one of two sets is a single pair, kept as
    # one row with its ``partner``. One shuffle serves the count and the join.
    entries = known.join(copies.select(F.col("a").alias("id")).distinct(), "id", "left_anti").select(
        "id", "least", F.explode("entries").alias("entry"))
    entries = _likely(entries).repartition("entry")
    ends = entries.groupBy("entry").agg(F.min("id").alias("lo"), F.max("id").alias("hi"),
                                        F.count("*").alias("holders")).where("lo != hi")
    shared = scratch.keep("shared", entries.join(ends, "entry").where("holders > 2 or id = lo").select(
        "id", "entry", F.when(F.col("holders") == 2, F.col("hi")).alias("partner")))
    single = shared.where("partner is not null").select(F.col("id").alias("a"), F.col("partner").alias("b"))
    shared = shared.where("partner is null").select("id", "entry")
    sketches = known.select("id", "n", "sketch")

    def linked(pairs: DataFrame, links: DataFrame, step: str) -> DataFrame:
        """Components of ``links`` and those of ``pairs`` that are similar enough."""
        pairs = scratch.keep(f"{step}-pairs", _plausible(pairs, sketches, percent))
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        sets = scratch.keep(f"{step}-sets", _sets_of(named, ids, width))
        found = scratch.keep(f"{step}-found", _verified(pairs, sets, percent))
        scratch.drop(f"{step}-sets")
        return scratch.keep(f"{step}-groups", components(links.union(found), scratch, step))

    groups = linked(_hub_pairs(shared).union(single).distinct(), copies, "hub")
    placed = (shared.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    ends = placed.groupBy("entry").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    open_ = scratch.keep("open", placed.join(ends.where("lo != hi").select("entry"), "entry"))
    scratch.drop("shared")
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = linked(_cross_pairs(open_, sketches, percent), links, "cross")
    result = index.select("id", "n").join(groups.withColumnRenamed("node", "id"), "id", "left")
    return result.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                         F.coalesce("component", "id").alias("component_id"))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of each group of near duplicates, that of the smallest id, with all columns.

    Rows with a NULL id stay. Of rows that repeat both id and text one stays."""
    groups = near_duplicates(docs, id_col, text_col, **options)
    dropped = groups.where("component_id < doc_id").select(F.col("doc_id").alias("_dropped")).distinct()
    kept = docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
    ids = docs.select(id_col).where(F.col(id_col).isNotNull())
    if ids.groupBy(id_col).count().where("count > 1").isEmpty():
        return kept
    named = kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col, text_col])
    return named.union(kept.where(F.col(id_col).isNull()))
