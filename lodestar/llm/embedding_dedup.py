"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere; every vector takes the filters closest to it, and
vectors that are close take some of the same ones. The directions are a product code: the
space is split at random into two halves, each half has its own random unit vectors, and
every pair of them is a filter. Finding a vector's best filters takes the inner products with
the halves' vectors only. Vectors that share a filter are compared.

How many filters a vector takes is tried out for each table: a sample's vectors are paired
with made partners at just the least cosine, and the number rises until nearly all of these
pairs share a filter. More vectors, other dimensions or a lower cosine so cost time, not links.

Equal vectors are merged first. Vectors of a filter are compared in square cells of bounded
size with matrix products, whatever their number; a cell returns how many links each vector
has and a spanning forest of them, so the output grows with the vectors, not with their pairs.
A pair that shares several filters is counted at the first one only.

Vectors that are NULL, zero or hold a NULL or non-finite component link with nothing. Each
length of vectors has filters of its own, so only vectors of equal length link. The search is approximate: every reported link is exact,
and over 99 of 100 links at the least cosine are found, more of the closer ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import components
from lodestar.llm.scratch import Scratch

MIN_COSINE = 0.95
# Filters that a vector takes at least, and the share of made pairs that must share one.
FILTERS_TAKEN = 8
SHARED = 0.997
# Vectors in the table for each filter.
FILTER_VECTORS = 10
# Vectors on each side of a cell.
CELL = 2048
# Vectors that the number of filters is tried out on.
SAMPLE = 2000


def product_code(dimensions: int, total: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in each of two random halves of the space, for a table of ``total`` vectors."""
    rng = np.random.default_rng(seed)
    count = math.ceil(math.sqrt(max(1, total) / FILTER_VECTORS))
    axes = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    # An odd middle axis belongs to both halves.
    halves = [rng.standard_normal((count, len(h))) @ h for h in (axes[:(dimensions + 1) // 2], axes[dimensions // 2:])]
    return tuple((h / np.linalg.norm(h, axis=1, keepdims=True)).astype(np.float32) for h in halves)


def best_filters(units: np.ndarray, code: tuple[np.ndarray, np.ndarray], taken: int) -> np.ndarray:
    """The ``taken`` filters (or all, if fewer) with the largest inner products, for each row."""
    top = min(taken, len(code[0]))
    # The n-th best sum pairs an i-th and a j-th best part with i * j <= n.
    i, j = np.array([(i, j) for i in range(top) for j in range(min(top, taken // (i + 1)))]).T
    out = []
    for lo in range(0, len(units), 1024):
        places, parts = [], []
        for half in code:
            products = units[lo: lo + 1024] @ half.T
            at = np.argpartition(-products, top - 1, axis=1)[:, :top]
            order = np.argsort(-np.take_along_axis(products, at, 1), axis=1)
            places.append(np.take_along_axis(at, order, 1))
            parts.append(np.take_along_axis(products, places[-1], 1))
        size = min(taken, len(i))
        best = np.argpartition(-(parts[0][:, i] + parts[1][:, j]), size - 1, axis=1)[:, :size]
        out.append(np.take_along_axis(places[0], i[best], 1) * len(code[1]) + np.take_along_axis(places[1], j[best], 1))
    return np.concatenate(out)


def share_found(units: np.ndarray, code, taken: int, min_cosine: float, seed: int = 7) -> float:
    """The share of ``units`` that have a filter in common with a random partner at ``min_cosine``."""
    aside = np.random.default_rng(seed).standard_normal(units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    partners = min_cosine * units + math.sqrt(max(0.0, 1 - min_cosine ** 2)) * aside
    pairs = zip(*(best_filters(u.astype(np.float32), code, taken) for u in (units, partners)))
    return float(np.mean([not set(a.tolist()).isdisjoint(b.tolist()) for a, b in pairs]))


def filters_needed(units: np.ndarray, code, min_cosine: float) -> int:
    """How many filters each vector must take for links at ``min_cosine`` to be found."""
    taken, every = FILTERS_TAKEN, len(code[0]) * len(code[1])
    while len(units) and taken < every and share_found(units, code, taken, min_cosine) < SHARED:
        taken += taken // 2
    return min(taken, every)


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``."""
    spark = vectors.sparkSession
    scratch = Scratch(spark, "caps")
    # Single precision is kept as it comes: half the bytes to shuffle, with the same values.
    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("v"))
    sound = (F.col("id").isNotNull() & F.col("v").isNotNull()
             & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("v", lambda x: x != 0))
    usable = rows.where(sound)
    classes = scratch.keep("classes", usable.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    filters, before = {}, 0
    for dimensions, total in classes.groupBy(F.size("v")).count().collect():
        code = product_code(dimensions, total)
        sample = (classes.where(F.size("v") == dimensions).orderBy(F.xxhash64("id")).limit(SAMPLE)
                  .select("v").toArrow().column("v"))
        filters[dimensions] = code, filters_needed(_units(sample), code, min_cosine), before
        before += len(code[0]) * len(code[1])
    shared = spark.sparkContext.broadcast(filters)

    def assign(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1)).to_numpy()
            for dimensions in np.unique(sizes).tolist():
                code, number, before = shared.value[dimensions]
                part = batch.filter(pa.array(sizes == dimensions))
                best = best_filters(_units(part.column(1)).astype(np.float32), code, number) + before
                ids = np.repeat(part.column(0).to_numpy(), best.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(best.ravel())], ["id", "filter"])

    taken = scratch.keep("filters", classes.select("id", "v").mapInArrow(assign, "id long, filter long"))
    sizes = taken.groupBy("filter").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / CELL).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    placed = (taken.join(sizes, "filter").withColumn("parts", parts).withColumn("own", own)
              .withColumn("other", F.explode(every))
              .select("id", "filter", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      (F.col("own") > F.col("other")).alias("second")))
    held = taken.groupBy("id").agg(F.sort_array(F.collect_list("filter")).alias("filters"))
    cells = (placed.join(classes.join(held, "id"), "id").select("filter", "i", "j", "second", "id", "copies", "filters", "v")
             .repartition("filter", "i", "j").sortWithinPartitions("filter", "i", "j"))

    def compare(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            key = np.stack([table.column(c).to_numpy() for c in ("filter", "i", "j")])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            bounds = [0, *cuts.tolist()]
            for lo, hi in zip(bounds, bounds[1:]):
                yield from _cell(table.slice(lo, hi - lo), min_cosine)
            rest = table.slice(bounds[-1])
        if rest is not None and len(rest):
            yield from _cell(rest, min_cosine)

    found = scratch.keep("found", cells.mapInArrow(compare, "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
    settled = (classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "id").alias("component")))
    linked = usable.join(settled, "v").select("id", "links", "component")
    lone = rows.where(~F.coalesce(sound, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return linked.union(lone).select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"),
                                     F.col("component").alias("component_id"),
                                     F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def _units(column) -> np.ndarray:
    """The vectors of a column, all of one length and at least one, scaled to length 1."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    matrix = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cell(cell: pa.Table, min_cosine: float):
    """Links of one cell: how many each vector has, and a root that it is connected to."""
    if len(cell) < 2:
        return
    second = cell.column("second").to_numpy()
    ids, copies = cell.column("id").to_numpy(), cell.column("copies").to_numpy()
    one = cell.column("i")[0].as_py() == cell.column("j")[0].as_py()
    left = np.arange(len(ids)) if one else np.flatnonzero(~second)
    right = left if one else np.flatnonzero(second)
    if not len(left) or not len(right):
        return
    units = _units(cell.column("v"))
    close = units[left] @ units[right].T >= min_cosine
    if one:
        np.fill_diagonal(close, False)
    if not close.any():
        return
    # Pairs that share an earlier filter were counted there.
    filters = cell.column("filters").combine_chunks()
    flat, row = filters.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(filters.offsets.to_numpy()))
    linked = np.zeros(len(ids), bool)
    linked[left[close.any(axis=1)]] = linked[right[close.any(axis=0)]] = True
    earlier = (flat < cell.column("filter")[0].as_py()) & linked[row]
    kinds, place, held = np.unique(flat[earlier], return_inverse=True, return_counts=True)
    row, many = row[earlier], np.cumsum(held > 1) - 1
    row, place = row[held[place] > 1], many[place[held[place] > 1]]
    new = close.copy()
    a, b = np.flatnonzero(linked[left]), np.flatnonzero(linked[right])
    for lo in range(0, int((held > 1).sum()), CELL):
        here = (place >= lo) & (place < lo + CELL)
        has = np.zeros((len(ids), min(CELL, int(place.max()) + 1 - lo)), np.float32)
        has[row[here], place[here] - lo] = 1
        new[np.ix_(a, b)] &= has[left[a]] @ has[right[b]].T == 0
    links = np.zeros(len(ids), np.int64)
    links[left] += new @ copies[right]
    if not one:
        links[right] += copies[left] @ new
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        big = len(ids)
        root[left] = np.minimum(root[left], np.where(close, root[right][None, :], big).min(axis=1))
        root[right] = np.minimum(root[right], np.where(close, root[left][:, None], big).min(axis=0))
        root = root[root]
        if (root == before).all():
            break
    some = (links > 0) | (root != np.arange(len(ids)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[root[some]])],
                                     ["id", "links", "root"])
