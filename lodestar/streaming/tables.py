"""Tables that streams keep up to date, batch by batch.

Spark may hand the same micro-batch to a sink again after a crash. Here a batch's rows, the
tables derived from them and the number of the batch are published together, so a batch that comes
again changes nothing, and a reader never meets half of one.

A keyed table holds one row per key, the latest. Rewriting it for every batch would cost its
whole size each time; instead a batch adds its own rows as one more part, and parts are merged once
there are ``merge_every`` of them and when the stream stops. So a read meets a bounded number of parts,
however many batches there were, and a plain table between runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators.merge import latest_per_key
from lodestar.sources.releases import Release, Releases

MERGE_EVERY = 16


class StreamTables:
    """The tables below ``root`` that the stream with progress in ``checkpoint`` writes."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str):
        self.spark = spark
        self.releases = Releases(spark, root)
        self._checkpoint = checkpoint

    def once(self, batch: DataFrame, batch_id: int, change: Callable[[Release], None]) -> bool:
        """Let ``change`` edit the current release by the rows of ``batch`` and publish it as batch
        ``batch_id``. Returns False, and changes no table, if that batch has been published.

        Batches are numbered per checkpoint; a stream that starts anew counts from 0 again."""
        release = self.releases.current()
        if batch_id <= self.last_batch(release):
            # Running sums move their state on only while the batch is computed.
            batch.write.format("noop").mode("overwrite").save()
            return False
        change(release)
        self.publish(release, batch_id)
        return True

    def last_batch(self, release: Release) -> int:
        """Number of the stream's last batch whose changes ``release`` holds; -1 if there is none."""
        numbers = [done.rpartition("#") for done in release.changes]
        return max((int(last) for checkpoint, _, last in numbers if checkpoint == self._checkpoint), default=-1)

    def publish(self, release: Release, batch_id: int) -> None:
        """Make ``release`` the current one, which holds the changes of all batches up to ``batch_id``.

        What it holds of other streams stays noted, as they may go on."""
        others = [done for done in release.changes if done.rpartition("#")[0] != self._checkpoint]
        release.changes = (*others, f"{self._checkpoint}#{batch_id}")
        self.releases.publish(release)

    def add(self, release: Release, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as one more part of ``table`` in ``release``; returns the stored rows."""
        folder = self.releases.write(table, df)
        release.tables.setdefault(table, {})[folder.rsplit("/", 1)[-1]] = folder
        return self.spark.read.parquet(folder)

    def set(self, release: Release, table: str, df: DataFrame) -> None:
        """Make ``df``, which may read the table itself, all of ``table`` in ``release``."""
        folder = self.releases.write(table, df)
        release.tables[table] = {"all": folder}


class KeyedTable:
    """One row per ``keys`` in ``table``: the one with the greatest ``order``."""

    def __init__(self, tables: StreamTables, table: str, keys: list[str], order: str, merge_every: int = MERGE_EVERY):
        self.tables, self.table = tables, table
        self.keys, self.order, self.merge_every = keys, order, merge_every

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order, drop_null_keys=False)

    def rows(self, release: Release) -> DataFrame:
        """The table in ``release``; merged parts are read as they are."""
        stored = self.tables.releases.read(self.table, release)
        return stored if len(release.tables[self.table]) == 1 else self._latest(stored)

    def upsert(self, release: Release, batch: DataFrame) -> DataFrame:
        """Add the latest rows of ``batch``; returns them as stored."""
        added = self.tables.add(release, self.table, self._latest(batch))
        if len(release.tables[self.table]) >= self.merge_every:
            self.tables.set(release, self.table, self.rows(release))
        return added

    def finish(self, schema) -> DataFrame:
        """Merge what the last batches added and return the stored table; one without rows of
        ``schema`` if no batch has come yet."""
        release = self.tables.releases.current()
        if self.table not in release.tables:
            return self.tables.spark.createDataFrame([], schema)
        if len(release.tables[self.table]) > 1:
            self.tables.set(release, self.table, self.rows(release))
            self.tables.releases.publish(release)
        return self.tables.releases.read(self.table, release)
