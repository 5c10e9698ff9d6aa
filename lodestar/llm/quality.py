"""A text quality classifier with learned subword embeddings.

A document is the mean of the vectors of its words, of its pairs of neighbouring words and
of its runs of three bytes, each looked up by hash in one learned table; a softmax layer turns the mean into label
probabilities, starting from the labels' frequencies. Vectors and layer are trained together by stochastic gradient descent in
numpy, on a bounded sample of labelled documents. As the layer is linear in the mean, a
trained model is kept as one number for each table row, and scoring a text of any length
takes one pass over its bytes.

A NULL or empty text has no features; its score is the trained prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.words import hash_words, mix, small_batches, split_words, text_bytes

# Rows of the table, shared by words and byte runs.
BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 3
LEARNING_RATE = 0.3
# Labelled documents that a model is fitted on, at most.
MAX_TRAINING_DOCS = 4000
_BLOCK = 1 << 20


def _byte_runs(data: np.ndarray, offsets: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Table row of the three bytes from each position of ``lo..hi``; -1 where they do not
    lie in one text."""
    part = data[lo: hi + 2].astype(np.uint64)
    n = hi - lo
    part = np.concatenate([part, np.zeros(n + 2 - len(part), np.uint64)])
    run = part[:n] << np.uint64(16) | part[1: n + 1] << np.uint64(8) | part[2: n + 2]
    rows = (mix(run + np.uint64(1)) & np.uint64(BUCKETS - 1)).astype(np.int64)
    for back in (1, 2):
        cut = offsets[(offsets >= lo + back) & (offsets < hi + back)] - back - lo
        rows[cut] = -1
    return rows


def _word_rows(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _pair_rows(words: np.ndarray) -> np.ndarray:
    """Table row of each word with the next one; all repeated words share a row."""
    return _word_rows(mix(words[:-1] ^ words[1:]))


def features(text: str) -> np.ndarray:
    """Table rows of all features of one text, with repeats."""
    data, offsets = text_bytes(pa.array([text], pa.string()))
    starts, ends, _ = split_words(data, offsets)
    runs = _byte_runs(data, offsets, 0, len(data))
    words = hash_words(data, starts, ends, fold=False)
    return np.concatenate([_word_rows(words), _pair_rows(words), runs[runs >= 0]])


@dataclass
class QualityModel:
    """``weights``: what each table row adds to the log-odds of label 1; ``bias``: the prior."""

    weights: np.ndarray
    bias: float

    def score(self, column) -> np.ndarray:
        """Probability of label 1 for each row of a text column."""
        data, offsets = text_bytes(column)
        starts, ends, first = split_words(data, offsets)
        words = hash_words(data, starts, ends, fold=False)
        total = np.append(0.0, np.cumsum(self.weights[_word_rows(words)]))
        sums, counts = np.diff(total[first]), np.diff(first).astype(float)
        if len(words):
            total = np.append(0.0, np.cumsum(self.weights[_pair_rows(words)]))
            last = np.maximum(first[1:] - 1, first[:-1])
            pairs = last - first[:-1]
            some = pairs > 0
            sums[some] += total[last[some]] - total[first[:-1][some]]
            counts += pairs
        for lo in range(0, len(data), _BLOCK):
            hi = min(len(data), lo + _BLOCK)
            rows = _byte_runs(data, offsets, lo, hi)
            valid = rows >= 0
            place = np.clip(offsets, lo, hi) - lo
            sums += np.diff(np.append(0.0, np.cumsum(np.where(valid, self.weights[rows], 0.0)))[place])
            counts += np.diff(np.append(0, np.cumsum(valid))[place])
        return 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + self.bias, -500, 500)))


def fit(texts: list[str], labels: list[int], epochs: int = EPOCHS, rate: float = LEARNING_RATE,
        seed: int = 7) -> QualityModel:
    """Train the embedding table and the softmax layer by stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    ones = sum(labels)
    bias = np.log(np.array([len(labels) - ones + 1, ones + 1], np.float32) / np.float32(len(labels) + 2))
    docs = []
    for text in texts:
        rows, counts = np.unique(features(text or ""), return_counts=True)
        docs.append((rows, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            rows, share = docs[i]
            step = np.float32(rate * (1 - done / steps))
            done += 1
            vectors = table[rows]
            mean = share @ vectors
            out = mean @ layer + bias
            p = np.exp(out - out.max())
            error = -p / p.sum()
            error[labels[i]] += 1
            # The mean moves by the step whatever the text's length.
            back = layer @ error / max(float(share @ share), 1e-6)
            layer += step * np.outer(mean, error)
            table[rows] = vectors + step * np.outer(share, back)
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_docs: int = MAX_TRAINING_DOCS) -> QualityModel:
    """Fit a model on at most ``max_docs`` labelled documents, chosen by a hash of the id.

    Ids without a label, or with both labels, are not used. Without any labelled document
    every text scores 0.5."""
    label = F.col(label_col).cast("int")
    chosen = (labels.where(F.col(id_col).isNotNull() & label.isin(0, 1))
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("other"))
              .where("label = other").orderBy(F.xxhash64("id"), "id").limit(max_docs).select("id", "label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    # At most max_docs rows of two numbers.
    rows = (texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
            .collect())
    rows.sort(key=lambda r: r["id"])
    if not rows:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def run(batches):
        trained = QualityModel(*shared.value)
        for batch in small_batches(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trained.score(batch.column(1)))],
                                             ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, min_score: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``min_score``, with all their columns."""
    shared, place = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias)), docs.columns.index(text_col)

    def run(batches):
        trained = QualityModel(*shared.value)
        for batch in small_batches(batches, place):
            yield batch.filter(pa.array(trained.score(batch.column(place)) >= min_score))

    return docs.mapInArrow(run, docs.schema)
