"""Text cleaning expressions.

Everything here returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters for city names: Unicode letters and numbers.
LETTERS_AND_DIGITS = r"\p{L}\p{N}"
# Word characters for category labels: Unicode letters only, so digits split words.
LETTERS = r"\p{L}"


def trim_spaces(c: Column) -> Column:
    """Strip the space character (U+0020) at both ends; tabs and other white space stay."""
    return F.btrim(c, F.lit(" "))


def title_case(c: Column, word_chars: str = LETTERS_AND_DIGITS) -> Column:
    """Capitalise each maximal run of word characters and lower-case the rest of it.

    Every other character (hyphen, apostrophe, combining mark, space) is kept and
    separates runs, so ``mogi-guacu`` gives ``Mogi-Guacu`` and ``d'oeste`` gives
    ``D'Oeste``. No Unicode normalisation is applied. ``F.initcap`` is not used
    because it splits on spaces only.
    """
    pattern = f"[{word_chars}]+|[^{word_chars}]+"
    pieces = F.regexp_extract_all(c, F.lit(pattern), 0)
    capitalised = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(c.isNotNull(), F.array_join(capitalised, ""))


def category_label(c: Column) -> Column:
    """Display label of a snake_case category: underscores become spaces, then each
    run of letters is capitalised; digits separate runs (``bebes_0a3`` -> ``Bebes 0A3``)."""
    return title_case(F.translate(c, "_", " "), LETTERS)
