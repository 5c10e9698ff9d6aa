"""Finding license texts and notices in documents by patience alignment.

Known are the whole texts in ``license_texts``, by SPDX identifier, and the notices by which
works name their license; both are called notices here.

A window of text is aligned with a notice as patience diff aligns two files: words that
occur once in both are anchors, the longest run of anchors in the same order in both is
kept, and the gaps between anchors are aligned in the same way. The share of the notice's
words that end up matched is its coverage. Windows are found first, by counting a notice's
words within its length; every place where the coverage can reach the threshold is one.

Words are runs of ASCII letters and digits and other non-ASCII characters, A-Z as a-z. NULL
and empty texts hold no notice. Where matches overlap, the one with the most matched words
counts (the first, if equal), so a notice repeated in a text is reported each time. Words that
tell licenses apart, such as version numbers or NonCommercial, must all match in short notices.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.words import hash_words, small_batches, split_words, text_bytes

MIN_COVERAGE = 0.9
# Notices as their licenses word them, by SPDX identifier; one license may have several.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of "
                   "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    *((f"{name}-{version}", f"Released under the {name.replace('-', ' ')} License, version {version}.")
      for name, version in (("MPL", "1.1"), ("MPL", "2.0"))),
    *((name, f"Released under the {name} License.") for name in ("ISC", "BSD-2-Clause", "BSD-3-Clause")),
    *((f"{short}-{version if '.' in version else version + '.0'}", text.format(f"GNU {kind}General Public License", version))
      for short, kind, versions in (("GPL", "", "1 2 3"), ("LGPL", "Lesser ", "2.1 3"), ("LGPL", "Library ", "2"),
                                    ("AGPL", "Affero ", "3"))
      for version in versions.split()
      for text in ("This work is licensed under the {}, version {}.",
                   "you can redistribute it and/or modify it under the terms of the {} as published by the "
                   "Free Software Foundation, either version {} of the License")),
    *((f"CC-{short}-{version}", text.format(short=short, name=name, version=version, area=area))
      for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for version, area in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
      for text in ("Licensed under CC {short} {version}.",
                   "This work is licensed under a Creative Commons {name} {version} {area} License.")),
)
# Words that tell licenses apart, and the number of words below which a notice must match them all.
TELLING = ("nc sa nd noncommercial commercial sharealike alike noderivatives noderivs derivatives lesser library affero "
           "clause isc mit bsd mpl apache mozilla cc0 0 1 2 3 4 5").split()
SHORT = 100

_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def align(text: list, notice: list) -> list[tuple[int, int]]:
    """Matched positions of ``text`` and ``notice``, ascending in both."""
    pairs, todo = [], [(0, len(text), 0, len(notice))]
    while todo:
        a, b, c, d = todo.pop()
        # Equal words at either end of a gap match without an anchor.
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a >= b or c >= d:
            continue
        once = {w for w, n in Counter(text[a:b]).items() if n == 1} & {
            w for w, n in Counter(notice[c:d]).items() if n == 1}
        place = {text[i]: i for i in range(a, b) if text[i] in once}
        anchors = _longest_rise([(place[notice[j]], j) for j in range(c, d) if notice[j] in once])
        if not anchors:
            continue
        pairs += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first numbers ascend."""
    tops, piles, back = [], [], []
    for n, (i, _) in enumerate(pairs):
        k = bisect_left(tops, i)
        tops[k:k + 1], piles[k:k + 1] = [i], [n]
        back.append(piles[k - 1] if k else -1)
    out, n = [], piles[-1] if piles else -1
    while n >= 0:
        out.append(pairs[n])
        n = back[n]
    return out[::-1]


def _words(column) -> tuple[np.ndarray, ...]:
    data, offsets = text_bytes(column)
    starts, ends, first = split_words(data, offsets, _BREAKS)
    return data, offsets, starts, ends, first, hash_words(data, starts, ends)


def license_texts() -> list[tuple[str, str]]:
    """Identifier and text of each whole license."""
    return [(f.stem, f.read_text("utf-8")) for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def find_notices(docs: DataFrame, notices=None, min_coverage: float = MIN_COVERAGE, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, license, coverage, start, end`` (code points, end exclusive) of each notice found.

    ``notices`` are pairs of identifier and text, by default all that are known here."""
    known = [(name, _words(pa.array([text]))[-1]) for name, text in notices or [*NOTICES, *license_texts()]]

    def scan(batches):
        vocabulary = np.unique(np.concatenate([notice for _, notice in known]))
        telling = _words(pa.array([" ".join(TELLING)]))[-1]
        for batch in small_batches(batches, 1):
            data, offsets, starts, ends, first, words = _words(batch.column(1))
            # Places in the vocabulary; its size stands for all other words.
            places = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            places[vocabulary[places] != words] = len(vocabulary)
            present = np.bincount(places, minlength=len(vocabulary) + 1) > 0
            found, rows = [], []
            for name, notice in known:
                must = notice[np.isin(notice, telling)] if len(notice) < SHORT else notice[:0]
                if present[np.searchsorted(vocabulary, must)].all():
                    member = np.append(np.isin(vocabulary, notice), False)[places]
                    found += [(*m, name) for m in _matches(words, first, notice, member, must, telling, min_coverage)]
            free = np.ones(len(words), bool)
            for matched, lo, hi, coverage, name in sorted(found, key=lambda f: (-f[0], f[2] - f[1], f[1])):
                if free[lo:hi].all():
                    free[lo:hi] = False
                    row = int(np.searchsorted(first, lo, side="right")) - 1
                    before = data[offsets[row]: starts[lo]]
                    inside = data[starts[lo]: ends[hi - 1]]
                    begin = int(np.count_nonzero((before & 0xC0) != 0x80))
                    rows.append((batch.column(0)[row].as_py(), name, coverage, begin,
                                 begin + int(np.count_nonzero((inside & 0xC0) != 0x80))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, (
                    pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))],
                ["doc_id", "license", "coverage", "start", "end"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col))
            .mapInArrow(scan, "doc_id long, license string, coverage double, start long, end long"))


def _matches(words: np.ndarray, first: np.ndarray, notice: np.ndarray, member: np.ndarray, must: np.ndarray,
             telling: np.ndarray, min_coverage: float):
    """Matched words, first word, end and coverage of each match of ``notice`` in the rows of a batch.

    ``member`` marks the batch's words that the notice has. Long notices are aligned at every
    ``step``-th word, in windows that are longer by as much."""
    need = int(np.ceil(min_coverage * len(notice) - 1e-9))
    width, step = 2 * len(notice) - need + 1, max(1, len(notice) // 50)
    before = np.append(0, np.cumsum(member))
    hits = np.flatnonzero(member)
    hits = hits[before[np.minimum(hits + width, len(words))] - before[hits] >= need]
    rows = np.searchsorted(first, hits, side="right")
    for at in np.unique(np.maximum(hits // step * step, first[rows - 1])).tolist():
        stop = min(at + width + step - 1, int(first[np.searchsorted(first, at, side="right")]))
        pairs = align(words[at:stop].tolist(), notice.tolist())
        if len(pairs) < need:
            continue
        lo, hi = at + pairs[0][0], at + pairs[-1][0] + 1
        # As many telling words in the text as in the notice, and all of them matched.
        if len(notice) < SHORT and not (np.isin(notice[[j for _, j in pairs]], telling).sum() == len(must)
                                        == np.isin(words[lo:hi], telling).sum()):
            continue
        yield len(pairs), lo, hi, len(pairs) / len(notice)
