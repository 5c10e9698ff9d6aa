"""The five raw tables of the order warehouse, as stored Parquet.

A raw table is a typed copy of one exported file: no key, uniqueness or foreign key is
guaranteed. ``read_raw`` reads it lazily so filters and projections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("raw_orders", "raw_customers", "raw_products", "raw_order_items", "raw_order_payments")

# Declared column types of each raw table (Spark DDL, source column order).
RAW_SCHEMAS = {
    "raw_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "raw_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "raw_products": (
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "raw_order_items": (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
    "raw_order_payments": (
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double"
    ),
}


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``{base_dir}/{name}.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy handles on the five raw tables.

    By default they are ``{base_dir}/raw_*.parquet``; ``reader`` (a function from raw
    table name to DataFrame) lets them come from elsewhere, e.g. a ``TableStore``.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None, reader=None):
        self.spark = spark
        self.base_dir = base_dir
        self._reader = reader or (lambda name: read_raw(spark, base_dir, name))
        self._frames: dict[str, DataFrame] = {}

    @staticmethod
    def from_store(spark: SparkSession, store, names: dict[str, str] | None = None) -> "RawTables":
        """Raw tables read from ``store``; ``names`` maps raw table names to stored names
        (default: ``raw_orders`` is stored as ``orders``)."""
        names = names or {t: t.removeprefix("raw_") for t in RAW_TABLES}
        return RawTables(spark, reader=lambda name: store.read(names[name]))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = name if name.startswith("raw_") else f"raw_{name}"
        if table not in RAW_TABLES:
            raise AttributeError(name)
        # One frame per table, so every model reads the same relation.
        if table not in self._frames:
            self._frames[table] = self._reader(table)
        return self._frames[table]


def row_position() -> Column:
    """Position of a row in its stored table: (file path, row index within the file).

    A table's row order is taken as file-name order, then row order within a file;
    for a table written by one Spark job that is the order of its part files.
    Ordering by this struct needs no single partition.
    """
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def numbered_rows(df: DataFrame, name: str = "row_number") -> tuple[DataFrame, int]:
    """Add the 0-based global row number of each row of a stored table, in row order
    (file-name order, then row order within a file), and return the row count with it.

    Per-file row counts (one row per file, tiny) are turned into offsets and joined
    back; the data itself is never sorted or moved to one task, and the total comes
    from the same counts.
    """
    spark = df.sparkSession
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = tagged.groupBy("_file").agg(F.count("*").alias("_n")).collect()
    offsets, acc = [], 0
    for r in sorted(counts, key=lambda r: r["_file"]):
        offsets.append((r["_file"], acc))
        acc += r["_n"]
    off_df = spark.createDataFrame(offsets, "_file string, _offset long")
    numbered = (
        tagged.join(F.broadcast(off_df), "_file")
        .withColumn(name, F.col("_offset") + F.col("_row"))
        .drop("_file", "_row", "_offset")
    )
    return numbered, acc


def with_row_number(df: DataFrame, name: str = "row_number") -> DataFrame:
    """``df`` with its 0-based global row number in row order (see ``numbered_rows``)."""
    return numbered_rows(df, name)[0]
