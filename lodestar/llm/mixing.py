"""Mixing sources to target weights along a training run.

Each source gets a target number of words: its weight's share of the total, but at most
``max_repeats`` times what it has, with the excess shared among the others by weight. A
source that must give more than it has repeats its documents whole, and the last, partial
pass takes the documents that come first in a random order.

When a source is read may change over the run. Its schedule gives its relative weight in
equal phases; the integral of the schedule is the share of the source's words that is used
up by each moment. Inverting it turns the number of words before a document into the
moment at which the document is due, so sorting all documents by that moment gives the
training order.

Sources may be of any size: words before a document are summed in two steps, over hash
buckets of a source and within a bucket, so no task sorts a whole source. NULL sources form
one source, the last; NULL texts have no words. Documents without words are taken with the
passes that they fall in. Equal rows are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.scratch import Scratch

MAX_REPEATS = 3
BASE_WEIGHTS = (1, 2, 3)
# Relative weight in each phase of the run, for sources in turn: level, rising, falling.
SCHEDULES = ((1.0, 1.0, 1.0, 1.0), (0.5, 0.8, 1.2, 1.5), (1.5, 1.2, 0.8, 0.5))
# Documents of one bucket, about.
BUCKET_DOCS = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and the controls 9 to 13 (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=BASE_WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, place, target`` from ``source, source_size``, a row a source.

    Weights repeat over the sources in code point order, NULL last. The level at which
    capped and uncapped targets add up to the total is found by one pass over the sources
    in the order in which they reach their caps."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("place", F.row_number().over(in_order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_repeats)
    listed = listed.withColumn("weight", weight).withColumn("cap", cap)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    levels = listed.withColumn("level", (total - capped) / open_weight)
    # The first source, in this order, that the level of its own row does not cap.
    held = F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.struct(F.col("cap") / F.col("weight"), "place"))
    level = F.min_by("level", held).over(everything)
    return levels.select("source", "source_size", "place",
                         F.least(F.col("cap"), F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))


def due_moment(share: Column, place: Column, schedules=SCHEDULES) -> Column:
    """The moment (0 to 1) by which a source has used up ``share`` of its words."""
    out = None
    for i, phases in enumerate(schedules):
        total, before, moment = sum(phases), 0.0, None
        for k, weight in enumerate(phases):
            here = (F.lit(float(k)) + (share - before) * (total / weight)) / len(phases)
            moment = F.when(share >= before, here).otherwise(moment) if moment is not None else here
            before += weight / total
        out = F.when(place % len(schedules) == i, moment) if out is None else out.when(
            place % len(schedules) == i, moment)
    return out


def plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
         weights=BASE_WEIGHTS, max_repeats: float = MAX_REPEATS, schedules=SCHEDULES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, source, text_hash, size, source_size, target, taken``
    (words the mix takes, repeats counted) and ``moments``, when each of its passes is due."""
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.keep("sizes", docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_hash"),
        word_count(F.col(text_col)).alias("size")))
    buckets = max(64, sized.count() // BUCKET_DOCS)
    draw = F.xxhash64("doc_id", F.lit("mix"))
    sized = sized.withColumn("draw", draw).withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("part"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")), weights, max_repeats)
    before = F.sum("part").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1))
    parts = parts.select(F.col("source").alias("s"), F.col("bucket").alias("k"), F.coalesce(before, F.lit(0)).alias("base"))
    parts = parts.join(targets.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t")
    inside = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "text_hash").rowsBetween(
        Window.unboundedPreceding, -1))
    rows = sized.withColumn("inside", F.coalesce(inside, F.lit(0))).join(
        parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("k")))

    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rows = rows.withColumn("passes", passes).withColumn("words_before", F.col("base") + F.col("inside") + F.col("size") / 2)
    whole = F.floor("passes")
    partial = F.col("words_before") < (F.col("passes") - whole) * F.col("source_size")
    rows = rows.withColumn("copies", (whole + partial.cast("int")).cast("int"))
    share = lambda k: F.when(F.col("target") > 0, F.least(
        F.lit(1.0), (F.col("words_before") + k * F.col("source_size")) / F.col("target"))).otherwise(F.lit(0.0))
    moments = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: due_moment(share(k), F.col("place"), schedules))
    return rows.select("doc_id", "source", "text_hash", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       F.when(F.col("copies") > 0, moments).otherwise(F.array().cast("array<double>")).alias("moments"))


def training_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   **options) -> DataFrame:
    """The rows of ``docs``, repeated as the mix asks and sorted by the moment they are due.

    The columns are those of ``docs``. Each row has its own passes; rows that repeat id, source and
    text are numbered, so that each is joined with one row of the plan."""
    place = lambda rows: rows.withColumn("nth", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    planned = place(plan(docs, id_col, text_col, source_col, **options).select(
        F.struct("doc_id", "source", "text_hash").alias("key"), "moments"))
    rows = place(docs.select(F.struct(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                      F.xxhash64(text_col).alias("text_hash")).alias("key"), F.struct("*").alias("row")))
    due = rows.join(planned, ["key", "nth"]).select("key", "row", F.explode("moments").alias("due"))
    return due.orderBy("due", "key").select("row.*")
