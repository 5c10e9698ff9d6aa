"""Comparison helpers for tests: multisets of rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want):
    """Equal as multisets of rows; floats compared with a small tolerance."""
    g = Counter(tuple(_norm(x) for x in r) for r in got)
    w = Counter(tuple(_norm(x) for x in r) for r in want)
    if g == w:
        return
    missing, extra = list((w - g).elements()), list((g - w).elements())
    for m in list(missing):
        hit = next((e for e in extra if _close(m, e)), None)
        if hit is not None:
            extra.remove(hit)
            missing.remove(m)
    assert not missing and not extra, f"missing {missing[:3]} ({len(missing)}), extra {extra[:3]} ({len(extra)})"


def duck(sf_dir):
    """A DuckDB connection with every table of ``sf_dir`` as a view named after it."""
    con = duckdb.connect()
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf_dir}/{f}')")
    return con


def rows(df):
    return [tuple(r) for r in df.collect()]
