"""Repairing the turn structure of logged conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of user and
assistant turns. Blank turns and repeats of an earlier turn must go (cost 3 each); any other
turn may be kept (0), go (3) or change its role to user or assistant (2), and empty user or
assistant turns may be put in anywhere (2). A turn that stays but ends without `.`, `!` or `?`
adds 1. Of equally cheap repairs the one whose edits, written as D, I, K and R, sort first is
taken.

Conversations are dealt to tasks by id and read in order of their turns, so a task holds one
Arrow batch at a time, however long a conversation is. The first reading goes from the last
turn to the first. It carries the least cost of repairing what follows, for each state that the
turns before may have left, and gives each turn one byte: the edit to make from each state.
These pointers stay with their rows, and Spark's sort spills them to disk with them where they
don't fit in memory. The second reading goes forward and follows the pointers.

Turns are ordered by turn number (NULL first), then role and text. A NULL role or text counts as
empty; roles are told by their first letter (s, u, a; others can't be kept). Rows without a
conversation id are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, UNFINISHED = 3, 2, 2, 1
LETTERS = "DIKR"

# What has been read so far: nothing, or last a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# The role that an inserted or changed turn takes after each state.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
MAY_FOLLOW = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
# Cost of ending after each state: missing turns are put in.
AT_END = (0, 2 * INSERT, INSERT, 0)
FAULTS = ("blank", "duplicate", "truncated")


class Pointers:
    """Least costs from the end of a conversation backwards, and the edits that reach them."""

    def __init__(self):
        self._known: dict[tuple, tuple] = {}

    def step(self, after: tuple, role: int, fault: str) -> tuple[tuple, int]:
        """From the costs ``after`` a turn, by state: those before it, less their smallest,
        and the turn's pointer, two bits a state."""
        key = (after, role, fault)
        if key not in self._known:
            self._known[key] = self._work_out(*key)
        return self._known[key]

    @staticmethod
    def _work_out(after: tuple, role: int, fault: str) -> tuple[tuple, int]:
        extra = UNFINISHED if fault == "truncated" else 0
        options = []
        for state in range(4):
            costs = {"D": DELETE + after[state]}
            if fault not in ("blank", "duplicate"):
                costs["R"] = REROLE + extra + after[NEXT[state]]
                if (state, role) in MAY_FOLLOW:
                    costs["K"] = extra + after[role]
            options.append(costs)
        least = [min(o.values()) for o in options]
        for _ in range(2):  # no cheapest repair puts in more than two turns at one place
            least = [min(c, INSERT + least[NEXT[s]]) for s, c in enumerate(least)]
        pointer = 0
        for state, costs in enumerate(options):
            costs["I"] = INSERT + least[NEXT[state]]
            edit = min(e for e, c in costs.items() if c == least[state])
            pointer |= LETTERS.index(edit) << 2 * state
        return tuple(c - min(least) for c in least), pointer


def _point(frames):
    """Adds ``pointer`` to rows that come from each conversation's last turn to its first."""
    pointers, current, costs = Pointers(), None, AT_END
    for frame in frames:
        found = np.empty(len(frame), np.int16)
        for i, (conv, role, fault) in enumerate(zip(frame["conv_id"], frame["old_role"], frame["fault"])):
            if conv != current:
                current, costs = conv, AT_END
            costs, found[i] = pointers.step(costs, INITIALS.get(role[:1], -1), fault)
        yield frame.assign(pointer=found)


def _follow(frames):
    """The edits of each conversation, from rows with pointers in the order of their turns."""
    current, state, position = None, START, 0
    columns = ["conv_id", "position", "turn", "has_turn", "edit", "fault", "old_role", "role", "text"]

    def put_in():
        nonlocal state, position
        state, position = NEXT[state], position + 1
        return current, position - 1, 0, False, "I", "", "", NAMES[state], ""

    for frame in frames:
        out = []
        for conv, turn, has_turn, fault, role, text, pointer in zip(*(frame[c] for c in (
                "conv_id", "turn", "has_turn", "fault", "old_role", "text", "pointer"))):
            if conv != current:
                while state in (SYSTEM, USER):
                    out.append(put_in())
                current, state, position = conv, START, 0
            while (edit := LETTERS[pointer >> 2 * state & 3]) == "I":
                out.append(put_in())
            kept = role
            if edit == "K":
                state = INITIALS[role[:1]]
            elif edit == "R":
                state = NEXT[state]
                kept = NAMES[state]
            out.append((conv, position, turn, has_turn, edit, fault, role, kept, text))
            position += 1
        yield pd.DataFrame(out, columns=columns)
    out = []
    while state in (SYSTEM, USER):
        out.append(put_in())
    if out:
        yield pd.DataFrame(out, columns=columns)


def _fault(text: Column, earlier: Column) -> Column:
    ending = F.rtrim(text, F.lit(BLANKS))
    return (F.when(ending == "", "blank").when(earlier, "duplicate")
            .when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))


def _edits(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per edit; the rows of a conversation lie together in one partition, in order."""
    text_of = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), F.coalesce(F.col(turn_col).cast("long"), F.lit(0)).alias("turn"),
        F.col(turn_col).isNotNull().alias("has_turn"), text_of(role_col).alias("old_role"), text_of(text_col).alias("text"))
    # This one shuffle serves all that follows: each step keeps the partitions as they are.
    same = Window.partitionBy("conv_id", "old_role", "text").orderBy("has_turn", "turn")
    rows = rows.repartition("conv_id").withColumn("seen", F.row_number().over(same))
    rows = rows.withColumn("fault", _fault(F.col("text"), F.col("seen") > 1))
    order = ["has_turn", "turn", "old_role", "text", "seen"]
    id_type = rows.schema["conv_id"].dataType.simpleString()
    turn = f"conv_id {id_type}, turn long, has_turn boolean, old_role string, text string"
    pointed = rows.sortWithinPartitions("conv_id", *[F.desc(c) for c in order]).mapInPandas(
        _point, f"{turn}, seen int, fault string, pointer short")
    return pointed.sortWithinPartitions("conv_id", *order).mapInPandas(
        _follow, f"conv_id {id_type}, position long, turn long, has_turn boolean, edit string, fault string, "
                 "old_role string, role string, text string")


def edits(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
          text_col: str = "text") -> DataFrame:
    """``conv_id, position, turn, edit, fault, old_role, role, text``: every turn and every inserted
    one, with the edit (K, R, D or I) that repairs the conversation. ``fault`` is blank,
    duplicate, truncated or empty."""
    return _edits(turns, id_col, turn_col, role_col, text_col).withColumn(
        "turn", F.when(F.col("has_turn"), F.col("turn"))).drop("has_turn")


def repaired(turns: DataFrame, **columns) -> DataFrame:
    """``conv_id, position, role, text`` of the repaired conversations; positions ascend and
    leave out those of deleted turns."""
    return edits(turns, **columns).where("edit != 'D'").select("conv_id", "position", "role", "text")


def _sum_up(frames):
    """One row for each conversation of rows that come in order."""
    legal = {"su", "ua", "au"}
    current, counts = None, None
    columns = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]

    def begin():
        return dict.fromkeys(("turns", *FAULTS, "illegal", "cost"), 0) | {
            "first": None, "last": None, "role": None, "audit": bytearray(), "hash": hashlib.sha256(), "begun": False}

    def result():
        gaps = counts["last"] - counts["first"] + 1 - counts["turns"] if counts["turns"] else 0
        return (current, min(gaps, 2 ** 63 - 1), *(counts[f] for f in FAULTS), counts["illegal"], counts["cost"],
                counts["audit"].decode(), counts["hash"].hexdigest())

    for frame in frames:
        out = []
        for conv, turn, has_turn, edit, fault, old, role, text in zip(*(frame[c] for c in (
                "conv_id", "turn", "has_turn", "edit", "fault", "old_role", "role", "text"))):
            if counts is None or conv != current:
                if counts:
                    out.append(result())
                current, counts = conv, begin()
            counts["audit"] += edit.encode()
            counts["cost"] += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit]
            if edit != "D":
                counts["cost"] += UNFINISHED * (fault == "truncated")
                counts["hash"].update(("\n" * counts["begun"] + f"{role}:{text}").encode())
                counts["begun"] = True
            if edit == "I":
                continue
            if fault:
                counts[fault] += 1
            if counts["role"] is not None and counts["role"] + old[:1] not in legal:
                counts["illegal"] += 1
            counts["role"] = old[:1]
            if has_turn:
                if counts["last"] != turn:
                    counts["turns"] += 1
                counts["first"] = turn if counts["first"] is None else counts["first"]
                counts["last"] = turn
        yield pd.DataFrame(out, columns=columns)
    if counts:
        yield pd.DataFrame([result()], columns=columns)


def audit(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
          text_col: str = "text") -> DataFrame:
    """One row per conversation: ``gaps`` (turn numbers missing between the first and the last),
    turns by fault, ``illegal`` (neighbours whose roles don't follow each other), the repair's
    ``cost`` and edits (``audit``), and the SHA-256 of the repaired turns as ``role:text`` lines."""
    rows = _edits(turns, id_col, turn_col, role_col, text_col)
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInPandas(_sum_up, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, "
                                     "illegal long, cost long, audit string, repaired_sha256 string")
