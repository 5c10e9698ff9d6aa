"""Several stored tables that change together.

A release names, for each table, the folders that hold its rows. Folders are written once and never
changed, and the list of them is one small table that is replaced atomically. So a reader who
takes a release sees all its tables at the same state, and a new release can keep most folders
of the one before and add or exchange a few. Folders of a change that failed are in no release.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lodestar.sources.raw import RawTables
from lodestar.sources.tables import COMPRESSION, TableStore


@dataclass
class Release:
    """Folders of each table by part name, and the changes that led here."""

    tables: dict[str, dict[str, str]] = field(default_factory=dict)
    changes: tuple[str, ...] = ()


class Releases:
    """The releases below ``root``, a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = root.rstrip("/")
        self._lists = TableStore(spark, f"{self._root}/releases")

    def current(self) -> Release:
        """The last published release; one without tables if there is none."""
        if not self._lists.exists("release"):
            return Release()
        release, changes = Release(), []
        for r in self._lists.read("release").collect():
            if r["table_name"] is None:
                changes.append((r["folder"], r["part"]))
            else:
                release.tables.setdefault(r["table_name"], {})[r["part"]] = r["folder"]
        # Changes are numbered, as a stored table has no order of its own.
        release.changes = tuple(part for _, part in sorted(changes))
        return release

    def publish(self, release: Release) -> None:
        """Make ``release`` the current one, all tables at once."""
        rows = [(table, part, folder) for table, parts in release.tables.items() for part, folder in parts.items()]
        rows += [(None, change, f"{i:09d}") for i, change in enumerate(release.changes)]
        self._lists.replace("release", self.spark.createDataFrame(
            rows, "table_name string, part string, folder string").coalesce(1))

    def write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` to a new folder of ``table``, in no release yet; returns the folder."""
        folder = f"{self._root}/data/{table}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)
        return folder

    def read(self, table: str, release: Release | None = None) -> DataFrame:
        """The rows of ``table`` in ``release`` (default: the current one)."""
        parts = (release or self.current()).tables.get(table)
        if not parts:
            raise FileNotFoundError(f"table {table} is in no release of {self._root}")
        return self.spark.read.parquet(*parts.values())

    def raw_tables(self, release: Release | None = None) -> RawTables:
        return RawTables(self.spark, reader=lambda name: self.read(name, release))
