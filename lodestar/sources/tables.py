"""Stored tables with whole-table, atomic replacement.

Parquet folders cannot be overwritten atomically: an overwrite deletes the old files
first, so a failed write loses the table. ``TableStore`` never overwrites. Each
replace writes a new version folder ``{root}/{table}/v{n:012d}-{id}``; Spark's file
committer writes ``_SUCCESS`` only after every task has committed. Readers take the
highest committed version, so they see the old table or the new one, never a mix,
and a failed write (no marker) is invisible. The same folders serve as an append
log (``append`` / ``read_log``): every committed part is read, which lets a stream add
only the rows of each batch. File-system calls go through Hadoop's
``FileSystem`` so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import new_work_dir

COMMIT_MARKER = "_SUCCESS"
# Stored tables are mostly ids in hex digits, which Zstandard halves and Parquet's default leaves as they are.
COMPRESSION = "zstd"


class _Fs:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p) if s.isDirectory())

    def delete(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)


class TableStore:
    """Versioned Parquet tables below ``root`` (a shared folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of ``name``, oldest first."""
        d = self._table_dir(name)
        return [v for v in self._fs.children(d) if v.startswith("v") and self._fs.exists(f"{d}/{v}/{COMMIT_MARKER}")]

    def current_path(self, name: str) -> str | None:
        d = self._table_dir(name)
        # Newest first, as a table that changes often has many versions.
        for v in reversed(self._fs.children(d)):
            if v.startswith("v") and self._fs.exists(f"{d}/{v}/{COMMIT_MARKER}"):
                return f"{d}/{v}"
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version in {self.root}")
        return self.spark.read.parquet(path)

    def _next_version(self, name: str) -> str:
        existing = [v for v in self._fs.children(self._table_dir(name)) if v.startswith("v")]
        n = max((int(v[1:13]) for v in existing if v[1:13].isdigit()), default=0) + 1
        return f"v{n:012d}-{uuid.uuid4().hex[:8]}"

    def replace(self, name: str, df: DataFrame, partition_by: Iterable[str] | None = None) -> DataFrame:
        """Write ``df`` as the new whole version of ``name`` and return it read back.

        If the write fails the exception propagates; the folder of the failed attempt
        (made by this call) is removed and the previous version stays current.
        """
        path = self._write(name, df, partition_by)
        return self.spark.read.parquet(path)

    def _write(self, name: str, df: DataFrame, partition_by: Iterable[str] | None = None) -> str:
        """Write ``df`` to a new version folder of ``name``; on failure remove that
        folder (made by this call) and re-raise."""
        path = f"{self._table_dir(name)}/{self._next_version(name)}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.parquet(path)
        except Exception:
            if self._fs.exists(path) and not self._fs.exists(f"{path}/{COMMIT_MARKER}"):
                self._fs.delete(path)
            raise
        return path

    def append(self, name: str, df: DataFrame) -> None:
        """Add ``df`` as one more committed part of the log table ``name``.

        A part is written like a version; a failed write leaves no committed part.
        """
        self._write(name, df)

    def read_log(self, name: str, schema=None) -> DataFrame:
        """All committed parts of the log table ``name`` (an empty frame of ``schema``
        if there are none)."""
        parts = [f"{self._table_dir(name)}/{v}" for v in self.versions(name)]
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"log {name} has no committed part in {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*parts)

    def register_view(self, name: str, view_name: str | None = None) -> str:
        """Expose the current version as a temporary view (repointed on each call)."""
        view = view_name or name
        self.read(name).createOrReplaceTempView(view)
        return view


def table_store(spark: SparkSession, root: str | None = None, purpose: str = "warehouse") -> TableStore:
    """A ``TableStore`` at ``root``, or in a fresh folder below the session's work root."""
    return TableStore(spark, root or new_work_dir(spark, purpose))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, such as those of a partitioned table."""
    return [name for name in _Fs(spark, path).children(path) if not name.startswith("_")]
