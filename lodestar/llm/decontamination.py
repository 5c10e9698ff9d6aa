"""Finding benchmark items inside training documents.

An item is contained in a document if the document has at least ``percent`` / 100 of the
item's distinct word shingles. A sketch of the item finds candidates: the smallest hashes
of its shingles under one random order (a bottom-k MinHash). An item of ``n`` shingles may
lack ``n - ceil(percent * n / 100)`` of them, so a sketch of one more shares a hash with
every document that contains the item, however long the document is. Items are partitioned
by size, and the sketch size follows from the largest item of a partition, so short items
don't pay for long ones. Candidates are then checked by counting all shared shingles.

Words are runs of letters and digits in lower case. An item with fewer words than a shingle
counts as one shingle, and is contained where these words stand in a row: such items form partitions
of their own, by their number of words, and are compared with runs of as many words. Items and
documents without words, or with a NULL id, match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import Scratch

WIDTH = 5
PERCENT = 80
# Sketch or shingle rows up to this number are sent to all tasks (24 bytes each).
BROADCAST_ROWS = 2_000_000


def words_of(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row for each word shingle of column ``text``, its hash in ``h``, with repeats."""
    words = words_of("text")
    kept = [c for c in texts.columns if c != "text"]
    # A generated column is computed once for each text, however often it is used below.
    listed = texts.select(*kept, F.explode(F.array(words)).alias("w"))
    shifted = [F.slice("w", k + 1, F.size("w")).alias(f"w{k}") for k in range(width)]
    runs = listed.select(*kept, F.posexplode(F.arrays_zip(*shifted)).alias("at", "run"))
    last = F.col(f"run.w{width - 1}")
    return (runs.where(last.isNotNull() | (F.col("at") == 0))
            .select(*kept, F.xxhash64(*[F.col(f"run.w{k}") for k in range(width)]).alias("h")))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _short_items(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """``doc_id, item_id`` for items of fewer than ``width`` words that stand in a document."""
    short = items.withColumn("length", F.size(words_of("text"))).where(F.col("length").between(1, width - 1))
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long")
    for (length,) in short.select("length").distinct().collect():
        wanted = shingle_hashes(short.where(F.col("length") == length).select("item_id", "text"), length)
        found = found.union(shingle_hashes(docs, length).join(_small(wanted), "h").select("doc_id", "item_id").distinct())
    return found


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", width: int = WIDTH,
                    percent: int = PERCENT) -> DataFrame:
    """``doc_id, item_id, shared, item_size`` for every item contained in a document."""
    scratch = Scratch(docs.sparkSession, "containment")
    texts = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item_id"),
                                                            F.col(item_text_col).alias("text"))
    every_item, texts = texts, texts.where(F.size(words_of("text")) >= width)
    shingles = shingle_hashes(texts, width).distinct()
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("item_size"), F.sort_array(F.collect_set("h")).alias("hs"))
    # Partitions by power of two; a sketch is as long as the partition's largest item needs.
    largest = F.pow(F.lit(2), F.floor(F.log2("item_size")) + 1) - 1
    spare = F.floor(largest * (100 - percent) / 100) + 1
    kept = scratch.keep("items", sizes.withColumn("sketch", F.slice("hs", F.lit(1), spare.cast("int"))))
    sketch = _small(kept.select("item_id", F.explode("sketch").alias("h")))
    full = _small(kept.select("item_id", "item_size", F.explode("hs").alias("h")))

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    hashed = shingle_hashes(texts, width)
    pairs = scratch.keep("candidates", hashed.join(sketch, "h").select("doc_id", "item_id").distinct())
    found = texts.join(_small(pairs.select("doc_id").distinct()), "doc_id", "left_semi")
    shared = (shingle_hashes(found, width).join(full, "h").select("doc_id", "item_id", "item_size", "h").distinct()
              .groupBy("doc_id", "item_id", "item_size").agg(F.count("*").alias("shared")))
    long_items = (shared.join(pairs, ["doc_id", "item_id"], "left_semi")
                  .where(100 * F.col("shared") >= percent * F.col("item_size"))
                  .select("doc_id", "item_id", "shared", "item_size"))
    one = F.lit(1).cast("long")
    return long_items.union(_short_items(texts, every_item, width).select("doc_id", "item_id", one, one))


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that contain no item, with all their columns."""
    found = contained_items(docs, items, id_col, **options).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs[id_col] == found["_found"], "left_anti")
