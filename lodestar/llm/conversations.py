"""Collapsing logged conversation snapshots and rendering what remains.

A chat service that logs the whole conversation at every reply stores each conversation
many times, each log a prefix of the next. Rolling hashes of the turns name every prefix
of every conversation; a conversation whose own hash is a proper prefix of another is
dropped by an anti-join, and of equal ones the smallest id stays. The rest is rendered as
one text each.

Turns are ordered by turn number, then role and text; NULLs sort first. Exact repeats of a
turn count once. Rows without a conversation id are ignored. A NULL role or text is told
apart from an empty one in comparisons and rendered as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.scratch import Scratch

TURN_FORMAT = "<|{role}|>\n{text}\n"


def maximal_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                          text_col: str = "text") -> DataFrame:
    """``conv_id, position, role, text`` of the conversations that continue in no other."""
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
        F.col(text_col).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    row = F.struct("turn", "role", "text")
    rows = rows.withColumn("again", F.lag(row).over(order).eqNullSafe(row)).where(~F.col("again"))
    rows = rows.withColumn("position", F.row_number().over(order))
    # Each turn is hashed with its position and the hashes are combined without regard to
    # order, so the running combination names the prefix. Two seeds make 128 bits.
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    known = F.struct(F.col("role").isNull(), F.col("text").isNull(), "role", "text")
    for name, seed in (("high", 1), ("low", 2)):
        rows = rows.withColumn(name, F.bit_xor(F.xxhash64(F.lit(seed), "position", known)).over(so_far))
    last = F.lead("position").over(order).isNull()
    rows = Scratch(turns.sparkSession, "conversations").keep("turns", rows.select(
        "conv_id", "position", "role", "text", "high", "low", last.alias("last")))

    prefix = ["position", "high", "low"]
    whole = rows.where("last").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"))
    longer = rows.where(~F.col("last")).select(*prefix).distinct()
    kept = whole.join(longer, prefix, "left_anti").select("conv_id")
    return rows.join(kept, "conv_id", "left_semi").select("conv_id", "position", "role", "text")


def render(turns: DataFrame, turn_format: str = TURN_FORMAT) -> DataFrame:
    """``conv_id, n_turns, text``: each conversation as one text, its turns in order."""
    before, between, after = turn_format.replace("{text}", "{role}").split("{role}")
    piece = F.concat(F.lit(before), F.coalesce("role", F.lit("")), F.lit(between), F.coalesce("text", F.lit("")),
                     F.lit(after))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", piece.alias("piece")))).alias("t"))
    return listed.select("conv_id", F.size("t").cast("long").alias("n_turns"), F.array_join("t.piece", "").alias("text"))
