"""Token ids of a corpus, written as one compressed, searchable file per shard.

Documents are range-partitioned into the order asked for, encoded, and packed into shards
of a bounded number of tokens. A shard is stored as a wavelet matrix: one plane of bits for
each bit of an id, most significant first, where each plane holds the bits in the order
that the planes above have sorted the tokens into. With the number of ones before every
block of bits, the file answers three questions without being expanded: the id at a
position, how often an id occurs before a position, and where its k-th occurrence is.

A shard is one Parquet file of one row, so Spark's own writer stores it in any file
system and keeps a retried task from leaving half a file.

Encoding uses the ``tokenizers`` library. Its byte-level pre-tokenizer never joins
text across the start of a word, so each distinct word (with the space before it) is
encoded once and copied from the worker's table after that; texts with white space
outside ASCII, with separator control characters, or with a token that was added to the
vocabulary (such as an end-of-text mark) are encoded whole.
"""

from __future__ import annotations

import os
import re
import sys
import types
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.words import SPACE, hash_ranges, small_batches, text_bytes

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
# Tokens in a shard, unless one document alone has more.
SHARD_TOKENS = 4_000_000
# Bits of a plane between two stored counts of ones.
RANK_BLOCK = 512
_BYTES = np.arange(256)
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in _BYTES])
_PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~_ALNUM & (_BYTES != ord("'"))
SHARD_SCHEMA = ("part int, seq int, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
                "planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """Bit planes of a sequence of unsigned integers, with rank and select."""

    def __init__(self, n: int, planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.n, self.planes, self.ranks = n, planes, ranks
        self.zeros = [n - int(r[-1]) for r in ranks]

    @classmethod
    def build(cls, values: np.ndarray, width: int | None = None) -> "WaveletMatrix":
        width = width or max(1, int(values.max(initial=0)).bit_length())
        values = values.astype(np.uint16 if width <= 16 else np.uint32)
        planes, ranks = [], []
        for level in range(width - 1, -1, -1):
            ones = (values >> level & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            ranks.append(cls._count(planes[-1]))
            values = np.concatenate([values[~ones], values[ones]])
        return cls(len(values), planes, ranks)

    @staticmethod
    def _count(plane: np.ndarray) -> np.ndarray:
        """Ones before each block of bits, and in all."""
        step = RANK_BLOCK // 8
        ones = np.bitwise_count(np.pad(plane, (0, -len(plane) % step))).reshape(-1, step).sum(axis=1)
        return np.append(0, np.cumsum(ones)).astype(np.uint32)

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i >> 3]) >> (i & 7) & 1

    def _rank1(self, level: int, i: int) -> int:
        block = i // RANK_BLOCK
        part = np.unpackbits(self.planes[level][block * RANK_BLOCK // 8: (i + 7) // 8], bitorder="little")
        return int(self.ranks[level][block]) + int(part[: i - block * RANK_BLOCK].sum())

    def access(self, i: int) -> int:
        """The value at position ``i``."""
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, i), self._rank1(level, i)
            value = value << 1 | bit
            i = self.zeros[level] + ones if bit else i - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        lo, hi = 0, end
        for level in range(len(self.planes)):
            one_lo, one_hi = self._rank1(level, lo), self._rank1(level, hi)
            if value >> (len(self.planes) - 1 - level) & 1:
                lo, hi = self.zeros[level] + one_lo, self.zeros[level] + one_hi
            else:
                lo, hi = lo - one_lo, hi - one_hi
        return lo, hi

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end``."""
        if value >> len(self.planes):
            return 0
        lo, hi = self._range(value, self.n if end is None else end)
        return hi - lo

    def find(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``value``, from 0; -1 if there is none."""
        if value >> len(self.planes):
            return -1
        lo, hi = self._range(value, self.n)
        if not 0 <= k < hi - lo:
            return -1
        i = lo + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = value >> (len(self.planes) - 1 - level) & 1
            i = self._select(level, one, i - self.zeros[level] if one else i)
        return i

    def _select(self, level: int, bit: int, k: int) -> int:
        ones = self.ranks[level].astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * RANK_BLOCK - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        part = np.unpackbits(self.planes[level][block * RANK_BLOCK // 8: (block + 1) * RANK_BLOCK // 8],
                             bitorder="little")
        return block * RANK_BLOCK + int(np.flatnonzero(part == bit)[k - int(before[block])])

    def values(self) -> np.ndarray:
        """The whole sequence."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        out = np.zeros(self.n, kind)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").astype(bool)
            mixed = np.empty(self.n, kind)
            mixed[~ones] = out[: self.zeros[level]]
            mixed[ones] = out[self.zeros[level]:] | kind(1 << (len(self.planes) - 1 - level))
            out = mixed
        return out


@dataclass
class _Known:
    """Encoded words of one task: a table addressed by hash, over one pool of ids."""

    keys: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    pool: np.ndarray
    used: int = 0


class Encoder:
    """Token ids of text columns, each distinct word encoded once while the table lasts."""

    SLOTS = 1 << 22
    POOL = 1 << 24

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._added = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._reset()

    def _reset(self) -> None:
        self._known = _Known(np.zeros(self.SLOTS, np.uint64), np.zeros(self.SLOTS, np.int32),
                             np.zeros(self.SLOTS, np.int32), np.zeros(1 << 20, np.uint32))

    def _encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _add(self, ids: np.ndarray) -> int:
        known = self._known
        while known.used + len(ids) > len(known.pool):
            known.pool = np.concatenate([known.pool, np.zeros_like(known.pool)])
        at = known.used
        known.pool[at: at + len(ids)] = ids
        known.used += len(ids)
        return at

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in one array, and the end of each row in it."""
        data, offsets = text_bytes(column)
        whole = np.union1d(_rows_with_other_space(data, offsets), _rows_with(self._added, data, offsets))
        starts = _units(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys = hash_ranges(data, starts, ends)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        if self._known.used > self.POOL:
            self._reset()
        known = self._known
        slot = (keys >> np.uint64(42)).astype(np.int64)
        at, size = known.starts[slot].astype(np.int64), known.sizes[slot].astype(np.int64)
        missing = np.flatnonzero(known.keys[slot] != keys)
        if len(missing):
            new, sample, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[missing[sample]].tolist(), ends[missing[sample]].tolist())]
            ids, sizes = self._encode_words(words)
            base = self._add(ids)
            places = base + np.cumsum(sizes) - sizes
            at[missing], size[missing] = places[back], sizes[back]
            slots = (new >> np.uint64(42)).astype(np.int64)
            # Where two new words share a slot, one of them is written last in all three.
            known.keys[slots], known.starts[slots], known.sizes[slots] = new, places, sizes
        total = np.append(0, np.cumsum(size))
        index = np.arange(total[-1]) + np.repeat(at - total[:-1], size)
        ids = known.pool[index]
        row_ends = total[np.searchsorted(starts, offsets[1:])]
        if not len(whole):
            return ids, row_ends
        parts = np.split(ids, row_ends[:-1])
        text = [data[offsets[i]: offsets[i + 1]].tobytes().decode() for i in whole]
        for i, encoded in zip(whole, self._encode_whole(text)):
            parts[i] = encoded
        return np.concatenate(parts), np.cumsum([len(p) for p in parts])

    def _encode_words(self, words: list[str], group: int = 512) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [], np.zeros(len(words), np.int64)
        for lo in range(0, len(words), group):
            encoded = self._tokenizer.encode(words[lo: lo + group], is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.uint32))
            sizes[lo: lo + group] = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words[lo: lo + group]))
        return np.concatenate(ids), sizes


def _worker_encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python worker, kept between its tasks.

    Task code arrives by value, so the worker's own state hangs on a module made here."""
    kept = sys.modules.setdefault("lodestar_worker_state", types.ModuleType("lodestar_worker_state"))
    if getattr(kept, "vocabulary", None) != vocabulary:
        kept.vocabulary, kept.encoder = vocabulary, Encoder(vocabulary)
    return kept.encoder


def _rows_with_other_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows with white space outside ASCII or with the control characters 28 to 31."""
    at = np.flatnonzero((data >= 0x1C) & (data <= 0x1F))
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    lead = lead[lead + 1 < len(data)]
    two = data[lead].astype(np.int64) << 8 | data[lead + 1]
    three = two << 8 | data[np.minimum(lead + 2, len(data) - 1)]
    odd = (np.isin(two, [0xC285, 0xC2A0]) | ((three >= 0xE28080) & (three <= 0xE2808A))
           | np.isin(three, [0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]))
    at = np.concatenate([at, lead[odd]])
    return np.unique(np.searchsorted(offsets, at, side="right") - 1)


def _rows_with(tokens: list[bytes], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows that hold one of ``tokens``; a row at whose edge one begins or ends may be among them."""
    raw, at = data.tobytes(), []
    for token in tokens:
        for found in re.finditer(re.escape(token), raw):
            at += [found.start(), found.end() - 1]
    return np.unique(np.searchsorted(offsets, np.array(at, np.int64), side="right") - 1)


def _units(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the pieces that the pre-tokenizer never joins; together they fill the data.

    They are words with one space before them, cut where ASCII letters or digits meet ASCII
    punctuation (the apostrophe aside), and what else stands between words: its last
    character is a piece of its own unless it is a space that joins the next word."""
    if not len(data):
        return np.empty(0, np.int64)
    space, mark, plain = SPACE[data], _PUNCTUATION[data], _ALNUM[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = edge[:-1].copy()
    start[1:] |= space[1:] & ~space[:-1]
    start[:-1] |= space[:-1] & ~space[1:] & ~edge[1:-1]
    start[1:] |= ~space[1:] & space[:-1] & (data[:-1] != 32)
    start[1:] |= mark[1:] & plain[:-1] | plain[1:] & mark[:-1]
    return np.flatnonzero(start)


def encode_shards(docs: DataFrame, path: str, vocabulary: str, order: list[Column] | None = None,
                  id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID,
                  shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` in the given order (default: ascending id) and write shards to ``path``.

    NULL texts count as empty; each document ends with ``end_id``. NULL ids come first."""
    order = order or [F.col(id_col)]
    names = [f"_order{i}" for i in range(len(order))]
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"),
                       *[c.alias(n) for c, n in zip(order, names)])
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.repartitionByRange(parts, *names).sortWithinPartitions(*names, "_id").select("_id", "_text")

    def pack(batches):
        encoder, part, seq = _worker_encoder(vocabulary), TaskContext.get().partitionId(), 0
        held, ids, ends, total = [], [], [], 0

        def shard():
            tokens = WaveletMatrix.build(np.concatenate(held))
            return pa.RecordBatch.from_pylist([{
                "part": part, "seq": seq, "n_tokens": tokens.n, "doc_ids": ids, "doc_ends": ends,
                "planes": [p.tobytes() for p in tokens.planes], "ranks": [r.tobytes() for r in tokens.ranks],
            }], SHARD_ARROW)

        for batch in small_batches(batches, 1):
            tokens, stops = encoder.encode(batch.column(1))
            tokens = np.insert(tokens, stops, end_id)
            stops = stops + np.arange(1, len(stops) + 1)
            begin = 0
            for doc, stop in zip(batch.column(0).to_pylist(), stops.tolist()):
                if ids and total + stop - begin > shard_tokens:
                    yield shard()
                    held, ids, ends, total, seq = [], [], [], 0, seq + 1
                held.append(tokens[begin:stop])
                total += stop - begin
                ids.append(doc)
                ends.append(total)
                begin = stop
        if ids:
            yield shard()

    (rows.mapInArrow(pack, SHARD_SCHEMA).write.mode("errorifexists")
     .option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


SHARD_ARROW = pa.schema([
    ("part", pa.int32()), ("seq", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_ends", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])


def open_shard(row) -> WaveletMatrix:
    """The wavelet matrix of one row of a shard file (a Row or a dict)."""
    return WaveletMatrix(row["n_tokens"], [np.frombuffer(p, np.uint8) for p in row["planes"]],
                         [np.frombuffer(r, np.uint32) for r in row["ranks"]])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the shard files hold of each document: ``doc_id, start`` (ids before it in the
    whole corpus), ``n_tokens`` and ``ids_crc32`` (of its ids as 32-bit little-endian)."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One small row for each shard.
    sizes = shards.select("part", "seq", "n_tokens")
    before = F.sum("n_tokens").over(Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", "seq", F.coalesce(before, F.lit(0)).alias("shard_start"))

    def unpack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = open_shard(row).values().astype("<u4")
                ends = np.array(row["doc_ends"], np.int64)
                begins = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["seq"], np.int32)),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(begins), pa.array(ends - begins),
                     pa.array(sums, pa.int64())],
                    ["part", "seq", "doc_id", "begin", "n_tokens", "ids_crc32"])

    docs = shards.mapInArrow(unpack, "part int, seq int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return docs.join(F.broadcast(starts), ["part", "seq"]).select(
        "doc_id", (F.col("shard_start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
