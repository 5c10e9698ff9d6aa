"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A run of three letters is the
product of the letters' vectors, shifted by their place in the run, and a text is the sum
of its runs' vectors. The texts of a language add up to its prototype; a document gets the
language whose prototype has the largest cosine with it. Runs do not cross words.

Letters are compared in lower case. A text that is NULL or has no letter is ``und`` with
score 0, as is every text if nothing could be learned. Ties go to the first language by name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
RUN = 3
# Letters are told apart by code point modulo this number.
LETTERS = 256
# Documents of each language that its prototype is learned from, about.
DOCS_PER_LANGUAGE = 1500
UNKNOWN = "und"


class Profiles:
    """Vectors of letter runs, kept once computed, and the vectors of texts."""

    def __init__(self, seed: int = 11):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
        self._shifted = [np.roll(letters, k, axis=1) for k in range(RUN)]
        self._row = np.full(LETTERS**RUN, -1, np.int32)
        self._vectors = np.empty((1024, DIMENSIONS), np.float32)
        self._used = 0
        self._is_letter = np.array([chr(c).isalpha() for c in range(1 << 16)])

    def _letters(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        known = self._is_letter[np.minimum(codes, 0xFFFF)]
        for i in np.flatnonzero(codes > 0xFFFF):
            known[i] = chr(codes[i]).isalpha()
        # 0 stands for anything but a letter.
        return np.where(known, codes % (LETTERS - 1) + 1, 0).astype(np.int32)

    def _rows(self, runs: np.ndarray) -> np.ndarray:
        new = np.unique(runs[self._row[runs] < 0])
        if len(new):
            a, b, c = new // LETTERS**2, new // LETTERS % LETTERS, new % LETTERS
            while self._used + len(new) > len(self._vectors):
                self._vectors = np.concatenate([self._vectors, np.empty_like(self._vectors)])
            self._vectors[self._used: self._used + len(new)] = (
                self._shifted[2][a] * self._shifted[1][b] * self._shifted[0][c])
            self._row[new] = np.arange(self._used, self._used + len(new))
            self._used += len(new)
        return self._row[runs]

    def vector(self, text: str | None) -> np.ndarray | None:
        """The sum of the text's run vectors; None if it has no letter."""
        letters = self._letters(text or "")
        if not letters.any():
            return None
        padded = np.concatenate([[0], letters, [0]])
        a, b, c = padded[:-2], padded[1:-1], padded[2:]
        # A word's first and last run include the gap beside it, so short words count too.
        rows = self._rows(((a * LETTERS + b) * LETTERS + c)[b > 0])
        counts = np.bincount(rows)
        found = np.flatnonzero(counts)
        return counts[found].astype(np.float32) @ self._vectors[found]


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = DOCS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their prototypes (one row each), from the documents that name one.

    About ``per_language`` documents of each language are used, chosen by a hash of the id."""
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = rows.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("docs"))
    share = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / float(1 << 30)
    chosen = (rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), share.alias("share"))
              .join(F.broadcast(counts), "lang").where(F.col("share") * F.col("docs") < per_language))

    def bundle(batches):
        profiles, sums = Profiles(), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                vector = profiles.vector(text)
                if vector is not None:
                    vector = vector / max(float(np.linalg.norm(vector)), 1e-9)
                    sums[lang] = sums[lang] + vector if lang in sums else vector
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
                 pa.array(vector.astype(np.float64))], ["lang", "place", "value"])

    found = (chosen.select("lang", "text").mapInArrow(bundle, "lang string, place int, value double")
             .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    table = found.pivot(index="lang", columns="place", values="value").sort_index()
    return list(table.index), table.to_numpy(np.float64).reshape(-1, DIMENSIONS)


def identify(docs: DataFrame, languages: list[str], prototypes: np.ndarray, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` (the cosine, at least 0) for each row of ``docs``."""
    norms = np.linalg.norm(prototypes, axis=1, keepdims=True)
    shared = docs.sparkSession.sparkContext.broadcast((prototypes / np.maximum(norms, 1e-9)).astype(np.float32))

    def run(batches):
        profiles, known = Profiles(), shared.value
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                vector = profiles.vector(text.as_py()) if len(known) else None
                if vector is None:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = known @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                best = int(np.argmax(cosines))
                langs.append(languages[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col))
            .mapInArrow(run, "doc_id long, lang_pred string, score double"))
