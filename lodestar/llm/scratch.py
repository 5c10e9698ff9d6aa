"""Intermediate tables of multi-step operators, in the session's shared work folder.

A written table cuts lineage and outlives lost executors. ``Scratch.drop`` removes only
folders that the same object wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import new_work_dir


class Scratch:
    """Named intermediate tables of one run of one operator."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._root = new_work_dir(spark, purpose)
        self._made: dict[str, str] = {}

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back."""
        path = f"{self._root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote and no later result reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(conf).delete(path, True)
