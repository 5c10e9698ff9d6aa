"""Finding credentials in text, with formats learned by grammar inference.

Plain patterns find the usual credentials: values assigned to a password-like name, access
key ids, and long hexadecimal strings. These are the labelled examples from which the scan
learns what credentials of each kind look like. The examples of a kind form a prefix tree of
character classes; states whose continuations are statistically compatible are merged (the
ALERGIA algorithm), which leaves a small probabilistic automaton. One more is learned from
ordinary strings. Every other string of the texts that is as long as the shortest example is then
scored, whole and cut at its separators. It is reported if an automaton finds it about as
likely, for each character, as its own examples, and likelier than the automaton of ordinary
strings does; and it must mix digits, small letters and capitals as they do. So a bare key of a known format is found where no name stands before it, also at
the end of a sentence or in an address.

All matches of the patterns are kept; learning only adds to them. NULL texts count as empty.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.scratch import Scratch

KINDS = ("assign", "access", "hex")
MIN_ASSIGN, MIN_ACCESS, MIN_HEX = 8, 16, 32
# Examples of each kind, and ordinary strings, that an automaton is learned from, at most.
MAX_EXAMPLES = 2000
# Share of a kind's examples that may score below its bar.
LEFT_OUT = 0.01
# Significance of the compatibility test of two states.
ALPHA = 0.05

_NAMES = ("password", "passwd", "secret", "token", "api_?key")
_any_case = lambda name: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name)
ASSIGN = re.compile("(" + "|".join(map(_any_case, _NAMES)) + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]+")
LONG_HEX = re.compile("[0-9a-f]{%d,}" % MIN_HEX)
# A string is looked at whole, then in the parts between ever more of its separators.
SEPARATORS = ("", "=", "=/.", "=/.+_-")
PARTS = tuple(re.compile(f"[^{re.escape(cut)}]+") if cut else re.compile(".+") for cut in SEPARATORS)


def pattern_spans(text: str) -> list[tuple]:
    """Matches of the patterns by start, as (kind, start, end, value)."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGN]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [("hex", *m.span(), m[0]) for m in LONG_HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def free_strings(text: str, found: list[tuple], shortest: int) -> list[tuple[int, str]]:
    """Strings of at least ``shortest`` characters outside the found spans, with their starts."""
    out = []
    for run in re.finditer("[A-Za-z0-9+/_.=-]{%d,}" % shortest, text):
        at, end = run.span()
        for _, a, b, _ in found:
            if a < end and b > at:
                out.append((at, text[at:a]))
                at = b
        out.append((at, text[at:end]))
    return [(at, s) for at, s in out if len(s) >= shortest]


def candidates(string: str, shortest: int) -> list[tuple[int, str]]:
    """The string and its parts, longer ones first, with their starts."""
    out = {}
    for parts in PARTS:
        for m in parts.finditer(string):
            trimmed = m[0].strip("=/.+_-")
            for at, part in ((m.start(), m[0]), (m.start() + m[0].find(trimmed), trimmed)):
                if len(part) >= shortest:
                    out[at, part] = None
    return sorted(out, key=lambda c: (-len(c[1]), c[0]))


def symbols(value: str) -> str:
    """Character classes of a string: h for 0-9a-f, l for g-z, u for A-Z, others themselves."""
    return "".join("h" if c in "0123456789abcdef" else "l" if "g" <= c <= "z" else "u" if "A" <= c <= "Z" else c
                   for c in value)


def mixture(value: str) -> frozenset[str]:
    """Which of digits, small letters and capitals a string has."""
    return frozenset("0" if c.isdigit() else "a" if c.islower() else "A" for c in value if c.isalnum())


class FormatAutomaton:
    """A probabilistic automaton over character classes, learned from examples."""

    def __init__(self, examples: list[str], alpha: float = ALPHA):
        self._passed, self._ended, self._next = [0], [0], [{}]
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        for word in map(symbols, examples):
            state = 0
            self._passed[0] += 1
            for c in word:
                if c not in self._next[state]:
                    self._next[state][c] = [len(self._next), 0]
                    self._passed.append(0)
                    self._ended.append(0)
                    self._next.append({})
                step = self._next[state][c]
                step[1] += 1
                state = step[0]
                self._passed[state] += 1
            self._ended[state] += 1
        self._merge_states()
        scores = sorted(map(self.score, examples))
        self.bar = scores[int(LEFT_OUT * len(scores))] if scores else math.inf

    def _merge_states(self) -> None:
        settled, border = [0], [(0, c) for c in sorted(self._next[0])]
        while border:
            parent, c = border.pop(0)
            state = self._next[parent][c][0]
            if state in settled:
                continue
            for other in settled:
                if self._compatible(other, state):
                    self._next[parent][c][0] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)
            border = [(s, c) for s in settled for c in sorted(self._next[s]) if self._next[s][c][0] not in settled]

    def _differ(self, a: int, m: int, b: int, n: int) -> bool:
        return abs(a / m - b / n) > self._bound * (1 / math.sqrt(m) + 1 / math.sqrt(n))

    def _compatible(self, a: int, b: int) -> bool:
        todo, seen = [(a, b)], set()
        while todo:
            a, b = todo.pop()
            m, n = self._passed[a], self._passed[b]
            if (a, b) in seen or not m or not n:
                continue
            seen.add((a, b))
            if self._differ(self._ended[a], m, self._ended[b], n):
                return False
            for c in {*self._next[a], *self._next[b]}:
                x, y = self._next[a].get(c), self._next[b].get(c)
                if self._differ(x[1] if x else 0, m, y[1] if y else 0, n):
                    return False
                if x and y:
                    todo.append((x[0], y[0]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to ``into``."""
        todo = [(into, state)]
        while todo:
            a, b = todo.pop()
            self._passed[a] += self._passed[b]
            self._ended[a] += self._ended[b]
            for c, (target, times) in self._next[b].items():
                if c in self._next[a]:
                    self._next[a][c][1] += times
                    todo.append((self._next[a][c][0], target))
                else:
                    self._next[a][c] = [target, times]

    def score(self, value: str) -> float:
        """Mean log-likelihood of a character of ``value`` and of its end."""
        state, total = 0, 0.0
        for c in symbols(value):
            step = self._next[state].get(c)
            if step is None:
                return -math.inf
            total += math.log(step[1] / self._passed[state])
            state = step[0]
        if not self._ended[state]:
            return -math.inf
        return (total + math.log(self._ended[state] / self._passed[state])) / (len(value) + 1)


class Formats:
    """What credentials of each kind look like, next to ordinary strings."""

    def __init__(self, examples: dict[str, list[str]]):
        ordinary = examples.get("", [])
        self.kinds = {kind: FormatAutomaton(examples[kind]) for kind in KINDS if examples.get(kind)}
        self.ordinary = FormatAutomaton(ordinary) if ordinary else None
        self._needed = {kind: {c for c in "0aA" if sum(c in mixture(v) for v in examples[kind])
                               >= (1 - LEFT_OUT) * len(examples[kind])} for kind in self.kinds}
        self.shortest = min((len(v) for kind in self.kinds for v in examples[kind]), default=0)
        self._known: dict[tuple, str | None] = {}

    def kind(self, value: str) -> str | None:
        """The kind that ``value`` looks most like, if any. Strings of equal classes look alike."""
        shape = symbols(value), mixture(value)
        if shape not in self._known:
            if len(self._known) > 100_000:
                self._known.clear()
            plain = self.ordinary.score(value) if self.ordinary else -math.inf
            scores = [(score - a.bar, kind) for kind, a in self.kinds.items()
                      if self._needed[kind] <= shape[1] and (score := a.score(value)) >= a.bar and score > plain]
            self._known[shape] = max(scores)[1] if scores else None
        return self._known[shape]

    def learned_spans(self, text: str, found: list[tuple]) -> list[tuple]:
        """Spans outside ``found`` that look like a credential; they don't overlap."""
        out = []
        for start, string in free_strings(text, found, self.shortest) if self.kinds else ():
            taken = []
            for at, part in candidates(string, self.shortest):
                end = at + len(part)
                if all(end <= a or at >= b for a, b in taken) and (kind := self.kind(part)):
                    taken.append((at, end))
                    out.append((kind, start + at, start + end, part))
        return out


def _learn(texts: DataFrame, max_examples: int) -> Formats:
    """Formats from the patterns' matches; those with the smallest hashes are the examples."""

    def strings(batches):
        for batch in batches:
            seen = {kind: set() for kind in ("", *KINDS)}
            for text in batch.column(0).to_pylist():
                found = pattern_spans(text or "")
                for kind, _, _, value in found:
                    seen[kind].add(value)
                seen[""].update(s for _, s in free_strings(text or "", found, MIN_ASSIGN))
            rows = [(kind, hash_, value) for kind, values in seen.items() for hash_, value in
                    heapq.nsmallest(max_examples, ((zlib.crc32(v.encode()), v) for v in values))]
            yield pa.RecordBatch.from_pylist([dict(zip(("kind", "hash", "value"), r)) for r in rows], schema=pa.schema(
                [("kind", pa.string()), ("hash", pa.int64()), ("value", pa.string())]))

    table = Scratch(texts.sparkSession, "secrets").keep(
        "strings", texts.mapInArrow(strings, "kind string, hash long, value string"))
    return Formats({kind: [r["value"] for r in table.where(F.col("kind") == kind).distinct()
                           .orderBy("hash", "value").limit(max_examples).collect()] for kind in ("", *KINDS)})


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id, base, spans`` for each row of ``docs``: the patterns' matches, and these with
    the learned ones, each as (kind, start, end) in code points, end exclusive, by start."""
    formats = _learn(docs.select(text_col), max_examples)
    fields = ("kind", "start", "end")
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            base, spans = [], []
            for text in batch.column(1).to_pylist():
                found = pattern_spans(text or "")
                every = sorted(found + formats.learned_spans(text or "", found), key=lambda s: (s[1], KINDS.index(s[0])))
                base.append([dict(zip(fields, s)) for s in found])
                spans.append([dict(zip(fields, s)) for s in every])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, spans_type), pa.array(spans, spans_type)],
                                             ["doc_id", "base", "spans"])

    span = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        scan, f"doc_id long, base {span}, spans {span}")
