"""Connected components of a distributed edge list.

Alternates two steps that connect each node to the smallest node it sees (large-star and
small-star, Kiveris et al. 2014) until nothing changes. Each step is a grouped minimum and
a join; edges stay in tables, and a node's neighbours are never gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import Scratch


def _sum(df: DataFrame) -> tuple:
    return tuple(df.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20,0)")),
                        F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())


def components(edges: DataFrame, scratch: Scratch, name: str = "component", max_rounds: int = 50) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``, any order);
    ``component`` is the smallest node reachable. Edges with a NULL end or equal ends are
    ignored; an empty edge list gives an empty result."""
    pairs = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = scratch.keep(f"{name}-0", pairs)
    seen = _sum(current)
    for i in range(1, max_rounds + 1):
        # Large-star: link every larger neighbour of a node to the node's smallest neighbour.
        both = current.select("a", "b").union(current.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Small-star: link every smaller neighbour, and the node, to the smallest one.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where(F.col("a") != F.col("b")).distinct())
        following = scratch.keep(f"{name}-{i}", small)
        scratch.drop(f"{name}-{i - 1}")
        current, before, seen = following, seen, _sum(following)
        if seen == before:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
