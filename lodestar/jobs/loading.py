"""Loading jobs: CSV exports of the five raw tables into stored, typed tables."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.rows import row_for_each
from lodestar.session import new_work_dir
from lodestar.sources import csv as csvsrc
from lodestar.sources.raw import read_raw
from lodestar.sources.tables import TableStore

# Stored raw table -> default export file name.
RAW_FILES = {
    "orders": "orders.csv",
    "customers": "customers.csv",
    "products": "products.csv",
    "order_items": "order_items.csv",
    "order_payments": "order_payments.csv",
}
# Columns parsed as zone-less timestamps, per table.
TIMESTAMP_COLUMNS = {
    "orders": (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
}
# Columns kept as text whatever they look like (leading zeros matter).
TEXT_COLUMNS = {"customers": ("customer_zip_code_prefix",)}

CUSTOMER_COLUMNS = ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")

log = logging.getLogger(__name__)


def load_table(spark: SparkSession, path: str, table: str, **kw) -> csvsrc.LoadedTable:
    """Load one export with the table's declared timestamp and text columns."""
    return csvsrc.load_csv(spark, path, table, TIMESTAMP_COLUMNS.get(table, ()), TEXT_COLUMNS.get(table, ()), **kw)


def scan_csv_table(spark: SparkSession, path: str, text_columns=CUSTOMER_COLUMNS) -> DataFrame:
    """Read one headed, quoted CSV into a typed table, values unchanged: only
    empty fields are NULL. Malformed rows fail the read rather than being cut or dropped."""
    return csvsrc.load_csv(spark, path, "table", (), text_columns, tokens=("",)).df


def header_columns(spark: SparkSession, path: str) -> DataFrame:
    """The normalised column names of a headed CSV with their 1-based positions."""
    names = [c for c in csvsrc.read_csv_text(spark, path).columns if c != csvsrc.CORRUPT]
    return spark.createDataFrame(list(enumerate(names, 1)), "position int, column_name string")


def null_counts(df: DataFrame) -> DataFrame:
    """NULL count per column, in one aggregation pass."""
    cols = [c for c in df.columns if c != csvsrc.CORRUPT]
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return row_for_each(one, [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])


def csv_null_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Load a headed CSV with the missing-value tokens as NULL; NULLs per column."""
    return null_counts(csvsrc.null_tokens(csvsrc.read_csv_text(spark, path)))


def timestamp_parse_report(spark: SparkSession, path: str, table: str = "orders") -> DataFrame:
    """Parsed, missing and unparsable counts per declared timestamp column. The load
    itself refuses such a file (see ``load_table``)."""
    text = csvsrc.null_tokens(csvsrc.read_csv_text(spark, path))
    return csvsrc.timestamp_report(text, TIMESTAMP_COLUMNS[table])


def inferred_types(spark: SparkSession, csv_dir: str, files: dict[str, str] | None = None) -> DataFrame:
    """Storage type chosen for each column of each raw export."""
    rows = []
    for table, fname in (files or RAW_FILES).items():
        text = csvsrc.null_tokens(csvsrc.read_csv_text(spark, f"{csv_dir}/{fname}"))
        plan = csvsrc.infer_types(text, TIMESTAMP_COLUMNS.get(table, ()), TEXT_COLUMNS.get(table, ()))
        rows += [(f"raw_{table}", c, t) for c, t in plan.types.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def ingest_raw_files(
    spark: SparkSession, csv_dir: str, store: TableStore, files: dict[str, str] | None = None
) -> DataFrame:
    """Load every mapped export into its stored raw table, replacing it whole.

    A missing file is named in a warning and skipped, and its previous table kept. Returns the load audit:
    one row per loaded table with its stored row and column counts.
    """
    present = []
    for name, file in (files or RAW_FILES).items():
        if _exists(spark, f"{csv_dir}/{file}"):
            present.append((name, f"{csv_dir}/{file}"))
        else:
            log.warning("%s/%s is missing; table %s stays as it is", csv_dir, file, name)

    def load_one(item):
        table, path = item
        return table, store.replace(table, load_table(spark, path, table).df)

    # The tables are independent: their Spark jobs are submitted concurrently.
    with ThreadPoolExecutor(max_workers=max(1, len(present))) as pool:
        loaded = list(pool.map(load_one, present))
    parts = [df.agg(F.count("*").alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))
        for t, df in loaded]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    return reduce(DataFrame.unionByName, parts)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``rows_before, rows_after, rows_added, rows_removed`` of two versions of a table.

    Whole rows are compared, NULL equal to NULL and repeats counted, in one grouped count over both
    versions. Where a column's type has changed, numbers are compared as numbers and other values as
    text; a column that one version lacks is NULL there."""
    types = dict(before.dtypes), dict(after.dtypes)
    numbers = {"bigint", "double", "int"}

    def column(name: str, own: dict) -> Column:
        kinds = {t[name] for t in types if name in t}
        common = next(iter(kinds)) if len(kinds) == 1 else "double" if kinds <= numbers else "string"
        return (F.col(name) if name in own else F.lit(None)).cast(common).alias(name)

    names = list(types[1] | types[0])
    version = lambda df, own, old, new: df.select(
        *[column(n, own) for n in names], F.lit(old).alias("old_row"), F.lit(new).alias("new_row"))
    both = version(before, types[0], 1, 0).union(version(after, types[1], 0, 1))
    counts = both.groupBy(*names).agg(F.sum("old_row").alias("m"), F.sum("new_row").alias("n"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).alias(name)
    more = lambda a, b: F.greatest(F.col(a) - F.col(b), F.lit(0))
    return counts.agg(total("m", "rows_before"), total("n", "rows_after"), total(more("n", "m"), "rows_added"),
                      total(more("m", "n"), "rows_removed"))


def reload_changes(spark: SparkSession, csv_dir: str, store: TableStore, files: dict[str, str] | None = None) -> DataFrame:
    """Load a new delivery of exports and report, per table, what changed since the last load:
    ``table_name, file_found`` and the counts of ``row_changes``. The table of a missing file stays."""
    files = files or RAW_FILES
    before = {t: store.read(t) for t in files if store.exists(t)}
    found = {t: _exists(spark, f"{csv_dir}/{file}") for t, file in files.items()}
    ingest_raw_files(spark, csv_dir, store, files)
    parts = []
    for table in files:
        if not store.exists(table):
            continue
        after = store.read(table)
        parts.append(row_changes(before.get(table, after.limit(0)), after).select(
            F.lit(table).alias("table_name"), F.lit(found[table]).alias("file_found"), "*"))
    if not parts:
        return spark.createDataFrame([], "table_name string, file_found boolean, rows_before bigint, rows_after bigint, "
                                         "rows_added bigint, rows_removed bigint")
    return reduce(DataFrame.union, parts)


def bulk_export_lines(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as headerless bulk-load CSV and return the written lines."""
    csvsrc.write_bulk_csv(df, out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def csv_bulk_export(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the raw customers for a database bulk load; the written lines."""
    return bulk_export_lines(spark, read_raw(spark, raw_dir, "raw_customers"), out_dir or new_work_dir(spark, "export"))
