"""Session settings and the shared work folder.

Jobs that store tables (marts, quarantines, stream state) write below the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be visible to every
executor (HDFS, S3, a shared mount). Nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for large clusters, applied with ``configure`` when a session is built.
# AQE re-plans joins from runtime sizes, splits skewed join partitions and coalesces
# small shuffle partitions, so the initial partition count can be set for the largest
# stage (tens of thousands at 100 TB) without leaving tiny tasks elsewhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming state (per-order running totals) grows with the data: keep it on disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the work root for one run of one job."""
    return f"{work_root(spark)}/lodestar/{purpose}-{uuid.uuid4().hex[:12]}"
