"""Surrogate keys.

Keys are hashes of natural keys rather than row numbers, so they are stable across
rebuilds and need no global ordering (no single-partition window).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def md5_key(c: Column) -> Column:
    """Lowercase 32-character hex MD5 of the UTF-8 text of ``c``; NULL stays NULL."""
    return F.md5(c.cast("string"))


def composite_key(*parts: Column, sep: str = "-") -> Column:
    """MD5 of the parts joined by ``sep``; NULL if any part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL-in, NULL-out rule. Integer parts are
    cast to text first so ``1`` hashes as ``"1"`` and not ``"1.0"``.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(*pieces))


def packed(c: Column) -> Column:
    """The text ``c`` as bytes that are equal only for equal texts: 16 for an id of 32 lowercase hex
    digits, so that ids take half the room in a shuffle. See ``unpacked``."""
    text = c.cast("binary")
    # Other texts never take exactly 16 bytes: those of 16 or more get one byte added.
    return (F.when(F.octet_length(c) < 16, text)
            .when((F.octet_length(c) == 32) & c.rlike("^[0-9a-f]{32}$"), F.unhex(c))
            .otherwise(F.concat(text, F.lit(b"\0"))))


def unpacked(c: Column) -> Column:
    """The text that ``packed`` made ``c`` from."""
    n = F.octet_length(c)
    return (F.when(n < 16, c.cast("string")).when(n == 16, F.lower(F.hex(c)))
            .otherwise(F.substring(c, F.lit(1), n - 1).cast("string")))


def pack_ids(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """``df`` with the text columns among ``columns`` (default: all named ``*_id`` or ``*_key``) packed."""
    names = [c for c in df.columns if c.endswith(("_id", "_key"))] if columns is None else list(columns)
    return df.withColumns({c: packed(F.col(c)) for c, kind in df.dtypes if c in names and kind == "string"})


def unpack_ids(df: DataFrame) -> DataFrame:
    """``df`` with the columns named ``*_id`` or ``*_key`` that ``pack_ids`` packed as text again."""
    return df.withColumns({c: unpacked(F.col(c)) for c, kind in df.dtypes if c.endswith(("_id", "_key")) and kind == "binary"})
