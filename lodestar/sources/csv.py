"""Loading headed CSV exports into typed tables, and writing bulk-load CSV.

The reader keeps every value as text first (no inference inside the CSV parser),
binds columns by the header names, nulls the usual missing-value tokens, then types
the columns:

* declared timestamp columns are parsed as zone-less timestamps; a value that is
  present but does not parse is counted and, by default, fails the load;
* declared text columns (postal prefixes) stay text, keeping leading zeros;
* every other column gets one of five storage types from a single aggregation pass
  over the data (``bigint``, ``double``, ``boolean``, ``string``; timestamps only when
  declared), with regular-expression guards so ``1d`` is not a number and ``y`` is not
  a boolean.

Quoted fields may hold line breaks, which needs ``multiLine`` parsing (one task per
file). A first, splittable scan looks for such fields, and files are split across
tasks whenever there are none.
Malformed rows are kept in a ``_corrupt_record`` column and reported, never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.functions.rows import row_for_each

# Field values read as missing (whole field, case-sensitive), as in the common
# dataframe-library default list; the empty field is among them.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

CORRUPT = "_corrupt_record"
INTEGER_RE = r"^[+-]?[0-9]+$"
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_VALUES = ("True", "False", "TRUE", "FALSE", "true", "false")


def normalize_header(name: str) -> str:
    """Trim, lower-case, and turn each remaining space into one underscore."""
    return name.strip().lower().replace(" ", "_")


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )


def has_multiline_fields(spark: SparkSession, path: str) -> bool:
    """True if some quoted field spans lines: some physical line holds an odd number
    of double quotes (a closed field and a doubled inner quote each add an even
    number). One parallel, splittable scan that stops at the first such line."""
    lines = spark.read.text(path)
    odd = (F.size(F.split(F.col("value"), '"')) % 2) == 0
    return lines.where(odd).limit(1).count() > 0


def read_csv_text(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Read a headed CSV with every column as text, headers normalised.

    The header is read first; the data is then read with an all-text schema in header
    order (plus ``_corrupt_record`` for rows that do not parse), and renamed.
    ``multi_line=None`` turns multi-line parsing (one task per file) on only when a
    quoted field spans lines; otherwise files are split across tasks.
    """
    if multi_line is None:
        multi_line = has_multiline_fields(spark, path)
    header = _reader(spark, multi_line).csv(path).columns
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))] +
                          [T.StructField(CORRUPT, T.StringType())])
    df = (_reader(spark, multi_line).option("enforceSchema", True)
          .option("columnNameOfCorruptRecord", CORRUPT).schema(schema).csv(path))
    names = [normalize_header(h) for h in header]
    return df.select(*[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)], CORRUPT)


def null_tokens(df: DataFrame, tokens=NULL_TOKENS, columns=None) -> DataFrame:
    """Replace whole-field missing-value tokens by NULL; other text is unchanged."""
    cols = columns or [c for c in df.columns if c != CORRUPT]
    toks = list(tokens)
    return df.select(*[
        (F.when(~F.col(c).isin(toks), F.col(c)).alias(c) if c in cols else F.col(c)) for c in df.columns
    ])


def _is_int(c: Column) -> Column:
    return c.rlike(INTEGER_RE) & c.try_cast("long").isNotNull()


def _is_num(c: Column) -> Column:
    return c.rlike(NUMBER_RE)


@dataclass
class TypePlan:
    """Storage type per column and the evidence it was chosen from."""

    types: dict[str, str]
    rows: int
    stats: dict = field(default_factory=dict)


def infer_types(df: DataFrame, timestamp_columns=(), text_columns=(), extra_aggs=()) -> TypePlan:
    """Choose a storage type per column with one aggregation pass.

    bigint: every value present and an integer; double: every present value numeric,
    or no value at all (string if the table has no rows); boolean: every value
    True/False and none missing; otherwise string. Declared columns are fixed.
    ``extra_aggs`` are computed in the same pass; their values land in ``stats``.
    """
    cols = [c for c in df.columns if c != CORRUPT]
    free = [c for c in cols if c not in timestamp_columns and c not in text_columns]
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(free):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"p{i}"),
            F.count_if(_is_int(x)).alias(f"i{i}"),
            F.count_if(_is_num(x)).alias(f"n{i}"),
            F.count_if(x.isin(list(BOOLEAN_VALUES))).alias(f"b{i}"),
        ]
    # A column that no expression reads is skipped by the parser, and with it a wrong number of
    # fields; so declared columns are counted too.
    aggs += [F.count(c).alias(f"d{i}") for i, c in enumerate(cols) if c not in free]
    aggs += list(extra_aggs)
    r = df.agg(*aggs).collect()[0]
    rows = r["_rows"]
    types = {}
    for c in cols:
        if c in timestamp_columns:
            types[c] = "timestamp_ntz"
        elif c in text_columns:
            types[c] = "string"
    stats = {"extra": {k: r[k] for k in r.asDict() if k.startswith("x_")}}
    for i, c in enumerate(free):
        p, n_int, n_num, n_bool = r[f"p{i}"], r[f"i{i}"], r[f"n{i}"], r[f"b{i}"]
        stats[c] = dict(present=p, integer=n_int, numeric=n_num, boolean=n_bool)
        if rows == 0:
            t = "string"
        elif p == 0:
            t = "double"
        elif p == rows and n_int == p:
            t = "bigint"
        elif n_num == p:
            t = "double"
        elif p == rows and n_bool == p:
            t = "boolean"
        else:
            t = "string"
        types[c] = t
    return TypePlan({c: types[c] for c in cols}, rows, stats)


def _typed(c: str, t: str) -> Column:
    x = F.col(c)
    if t == "string":
        return x.alias(c)
    if t == "boolean":
        return F.lower(x).try_cast("boolean").alias(c)
    if t == "timestamp_ntz":
        return x.try_cast("timestamp_ntz").alias(c)
    return x.try_cast(t).alias(c)


def timestamp_report(df: DataFrame, timestamp_columns) -> DataFrame:
    """Per declared timestamp column: parsed, missing and unparsable counts (one pass)."""
    aggs = []
    for c in timestamp_columns:
        x = F.col(c)
        parsed = x.try_cast("timestamp_ntz")
        aggs += [F.count(parsed).alias(f"{c}__p"), F.count_if(x.isNull()).alias(f"{c}__m"),
                 F.count_if(x.isNotNull() & parsed.isNull()).alias(f"{c}__u")]
    one = df.agg(*aggs)
    return row_for_each(one, [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__p").alias("parsed"),
                                       F.col(f"{c}__m").alias("missing"), F.col(f"{c}__u").alias("unparsable"))
                              for c in timestamp_columns])


class LoadError(Exception):
    """A load that must not publish its table (unparsable timestamps, malformed rows)."""


@dataclass
class LoadedTable:
    table: str
    df: DataFrame
    types: TypePlan
    malformed_rows: int
    unparsable: dict


def load_csv(
    spark: SparkSession,
    path: str,
    table: str,
    timestamp_columns=(),
    text_columns=(),
    multi_line: bool | None = None,
    fail_on_unparsable: bool = True,
    fail_on_malformed: bool = True,
    tokens=NULL_TOKENS,
) -> LoadedTable:
    """Read, turn ``tokens`` into NULL, infer and cast one CSV table (no write).

    Raises ``LoadError`` when a declared timestamp value does not parse (unless
    ``fail_on_unparsable`` is False, which loads it as NULL and reports the count) or
    when a row does not parse, e.g. has too many fields (unless ``fail_on_malformed``
    is False, which keeps the parsed fields and reports the count).
    """
    text = null_tokens(read_csv_text(spark, path, multi_line), tokens)
    ts = [c for c in timestamp_columns if c in text.columns]
    checks = [F.count_if(F.col(CORRUPT).isNotNull()).alias("x__bad")]
    checks += [F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("timestamp_ntz").isNull()).alias(f"x_{c}")
               for c in ts]
    # One pass decides the types and counts malformed rows and unparsable timestamps.
    plan = infer_types(text, ts, [c for c in text_columns if c in text.columns], checks)
    found = plan.stats["extra"]
    unparsable = {c: found[f"x_{c}"] for c in ts}
    if fail_on_unparsable and any(unparsable.values()):
        raise LoadError(f"{table}: unparsable timestamps {unparsable}")
    if fail_on_malformed and found["x__bad"]:
        raise LoadError(f"{table}: {found['x__bad']} malformed rows (wrong number of fields)")
    typed = text.select(*[_typed(c, t) for c, t in plan.types.items()])
    return LoadedTable(table, typed, plan, found["x__bad"], unparsable)


def write_bulk_csv(df: DataFrame, path: str, null_marker: str = "\\N") -> None:
    """Headerless CSV for a database bulk load: NULL as an unquoted marker; fields with
    a comma, quote, CR or LF quoted with inner quotes doubled; spaces kept."""
    (df.write.mode("errorifexists")
     .option("header", False).option("nullValue", null_marker).option("emptyValue", "")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_headed_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """A headed CSV export: NULL as an empty field, standard quoting, spaces kept."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("errorifexists")
     .option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
