"""Splitting and hashing the words of Arrow text columns with numpy.

Word lists of whole batches are handled as flat arrays over the column's UTF-8 bytes,
so no Python string is made per word. A word is a maximal run of bytes other than
space and the control characters 9 to 13; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Bytes of one word are weighted by the powers of an odd number, in blocks of this many.
_PERIOD = 4096
_POWERS = np.cumprod(np.full(_PERIOD, 0x9E3779B97F4A7C15 | 1, dtype=np.uint64))
# Bytes hashed at a time: bounds the working memory whatever the batch holds.
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * _M1
    x = x ^ (x >> np.uint64(27))
    x = x * _M2
    return x ^ (x >> np.uint64(31))


def small_batches(batches, column: int, max_bytes: int = 1 << 20):
    """The rows of ``batches`` in batches of at most ``max_bytes`` of text, or of one row.

    This bounds what numpy needs beside the text; an Arrow batch is bounded in rows only."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
        lo = 0
        while lo < batch.num_rows:
            before = ends[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(lo, hi - lo)
            lo = hi


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows (NULL: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[ends[0]: ends[-1]], ends - ends[0]


def split_words(data: np.ndarray, offsets: np.ndarray,
                breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of the first word of each row.

    ``breaks`` marks the byte values that stand between words."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    space = breaks[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begin, end = ~space, ~space
    begin[1:] &= space[:-1] | edge[1:-1]
    end[:-1] &= space[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each range (ascending, apart, none empty); ``fold``
    treats A-Z as a-z."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BLOCK)))
        lo, hi = int(starts[i]), int(ends[j - 1])
        part = data[lo:hi]
        first = starts[i:j] - lo
        place = np.arange(hi - lo, dtype=np.int64) - np.repeat(first, np.diff(np.append(first, hi - lo)))
        values = np.zeros(hi - lo + 1, np.uint64)
        values[:-1] = LOWER[part] if fold else part
        values += np.uint64(1)
        values[:-1] *= _POWERS[place & (_PERIOD - 1)]
        if hi - lo > _PERIOD and int((ends[i:j] - starts[i:j]).max()) > _PERIOD:
            values[:-1] *= (2 * (place // _PERIOD) + 1).astype(np.uint64)
        bounds = np.empty(2 * (j - i), np.int64)
        bounds[::2], bounds[1::2] = first, ends[i:j] - lo
        out[i:j] = np.add.reduceat(values, bounds)[::2]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * _STEP)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; ``fold`` treats A-Z as a-z."""
    return hash_ranges(data, starts, ends, fold)


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and the index of each row's first.

    A row with fewer words (but at least one) gives one hash, of all its words."""
    count = np.diff(first)
    n = len(words)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled[: n - k] = rolled[: n - k] * _M1 + words[k:] if n > k else rolled[: n - k]
    take = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    at = np.zeros(len(count) + 1, np.int64)
    np.cumsum(take, out=at[1:])
    index = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], take)
    out = rolled[index]
    short = np.flatnonzero((count > 0) & (count < width))
    value = count[short].astype(np.uint64)
    for k in range(width - 1):
        more = count[short] > k
        value[more] = mix(value[more] * _M2 + words[first[short[more]] + k])
    out[at[short]] = value
    return mix(out), at
