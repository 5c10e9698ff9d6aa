"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the ``SIZE`` smallest hashes of a text's distinct shingles. The smallest
hashes of two texts together follow from their fingerprints alone, so fingerprints of parts
merge into that of the whole, and two of them tell how much the texts resemble each other, how
much of one is contained in the other, and how many distinct shingles there are (Broder 1997;
Cohen and Kaplan 2007). With 128 hashes the standard error of a likeness is at most 0.045, and
texts of fewer shingles are compared exactly.

A shingle is a run of five words in lower case. Runs reach back over the start of the text, so
a text has as many shingles as words, and short texts can be compared too. Words stand between
spaces and the control characters 9 to 13. A text without words, or NULL, has an empty
fingerprint, which is like another empty one and unlike all others.

All functions are column expressions, so fingerprints are made wherever a text is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 5
SIZE = 128
BLANKS = " \t\n\x0b\x0c\r"


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _lowest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def fingerprint(text: Column, size: int = SIZE, width: int = WIDTH) -> Column:
    """The fingerprint of a text: an ascending array of hashes."""
    words = F.transform(F.split(F.btrim(F.lower(text), F.lit(BLANKS)), "[ \t-\r]+"), lambda w: F.xxhash64(w))

    def runs(words: Column) -> Column:
        """Hashes of all runs, each made of the run that is one word shorter and its last word."""
        run = words
        for k in range(1, width):
            run = F.zip_with(F.slice(run, 1, F.size(words) - k), F.slice(words, k + 1, F.size(words) - k),
                             lambda a, b: F.xxhash64(a, b))
        return run

    before = F.array(*[F.lit(0).cast("long")] * (width - 1))
    found = _lowest(_with(F.concat(before, words), runs), size)
    return F.when(F.btrim(text, F.lit(BLANKS)) != "", found).otherwise(F.array().cast("array<long>"))


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of all shingles of two fingerprints."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of two texts that both have, 0 to 1."""
    both = merge(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reached = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reached)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def merge_groups(rows: DataFrame, by: list[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of rows, such as all documents of a source.

    Each task sends at most ``size`` hashes of a group on, so groups may be of any size; NULL keys
    form a group. Groups without any shingle get an empty fingerprint."""
    hashes = rows.select(*by, F.explode_outer(column).alias("hash")).distinct()
    lowest = F.row_number().over(Window.partitionBy(*by).orderBy(F.col("hash").asc_nulls_last()))
    kept = hashes.withColumn("place", lowest).where(F.col("place") <= size)
    return kept.groupBy(*by).agg(F.sort_array(F.collect_list("hash")).alias(column))
