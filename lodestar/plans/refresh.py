"""The daily warehouse refresh as one Spark job: load, models, tests, validation.

Each stage runs only if every earlier stage succeeded. Every table the refresh
writes (raw tables and marts) is replaced atomically through a ``TableStore``, so
readers always see a complete old or new version. Completed stages are recorded in a
progress table under the refresh root; running again with the same ``run_id`` resumes
at the first unfinished stage, so a refresh killed part-way can be restarted and
ends with the same tables as one uninterrupted run.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.keys import pack_ids
from lodestar.jobs.loading import ingest_raw_files
from lodestar.operators import quality as Q
from lodestar.plans import checks as C
from lodestar.plans import marts
from lodestar.plans.staging import STAGING_MODELS, register_staging_views
from lodestar.plans.warehouse import Warehouse
from lodestar.sources.raw import RawTables
from lodestar.sources.tables import TableStore

log = logging.getLogger(__name__)

STAGES = ("load", "models", "tests", "validation")


class RefreshStopped(Exception):
    """Raised by a hook to interrupt a refresh (as a lost driver would)."""


@dataclass
class StageResult:
    stage: str
    status: str
    failures: int | None


def build_marts_into(
    w: Warehouse, store: TableStore, before_write: Callable[[str, DataFrame], DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Store the dimensions, then the fact from the stored dimensions."""
    hook = before_write or (lambda name, df: df)
    dims = ("dim_customer", "dim_product", "dim_date")
    # The dimensions are independent: their writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        written = pool.map(lambda n: (n, store.replace(n, hook(n, w.mart(n)))), dims)
        out = dict(written)
    s = w.staging
    fact = marts.fact_orders_to_store(s.orders, s.order_items, s.order_payments, out["dim_customer"], out["dim_product"])
    out["fact_orders"] = store.replace("fact_orders", hook("fact_orders", fact))
    return out


class Refresh:
    """A refresh of the warehouse below ``root`` from the CSV exports in ``csv_dir``."""

    def __init__(self, spark: SparkSession, csv_dir: str, root: str, files: dict[str, str] | None = None):
        self.spark = spark
        self.csv_dir = csv_dir
        self.root = root.rstrip("/")
        self.files = files
        self.raw_store = TableStore(spark, f"{self.root}/raw")
        self.marts_store = TableStore(spark, f"{self.root}/warehouse")
        self._progress = TableStore(spark, f"{self.root}/progress")

    # -- progress ---------------------------------------------------------------
    def completed(self, run_id: str) -> dict[str, StageResult]:
        """The last recorded result of each stage of ``run_id``."""
        if not self._progress.exists("stages"):
            return {}
        rows = self._progress.read("stages").where(F.col("run_id") == run_id).orderBy("seq").collect()
        return {r["stage"]: StageResult(r["stage"], r["status"], r["failures"]) for r in rows}

    def _record(self, run_id: str, result: StageResult) -> None:
        seq = 0
        if self._progress.exists("stages"):
            seq = self._progress.read("stages").count()
        new = self.spark.createDataFrame([(run_id, seq, result.stage, result.status, result.failures)],
                                         "run_id string, seq bigint, stage string, status string, failures bigint")
        if seq:
            new = self._progress.read("stages").unionByName(new)
        self._progress.replace("stages", new.coalesce(1))

    # -- stages -----------------------------------------------------------------
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, raw=RawTables.from_store(self.spark, self.raw_store))

    def _load(self) -> int:
        ingest_raw_files(self.spark, self.csv_dir, self.raw_store, self.files).collect()
        return 0

    def _models(self, before_write) -> int:
        w = self._warehouse()
        register_staging_views(w.staging)
        build_marts_into(w, self.marts_store, before_write)
        return 0

    def _tests(self) -> int:
        w = self._warehouse()
        models = {name: w.staging.model(name) for name in STAGING_MODELS}
        models.update({name: self.marts_store.read(name) for name in marts.MARTS})
        result = C.model_tests(models)
        return result.where(~F.col("passed")).count()

    def _validation(self) -> int:
        parts = [Q.evaluate(self.raw_store.read(table.removeprefix("raw_")), suite)
                 for table, suite in C.RAW_SUITES.values()]
        summary = reduce(DataFrame.unionByName, parts)
        return summary.where(~F.col("passed")).count()

    def run(
        self,
        run_id: str,
        after_stage: Callable[[str], None] | None = None,
        before_write: Callable[[str, DataFrame], DataFrame] | None = None,
    ) -> list[StageResult]:
        """Run (or resume) refresh ``run_id``; returns one result per stage.

        ``after_stage(stage)`` is called after each stage is recorded and
        ``before_write(table, df)`` before each mart write; either may raise
        ``RefreshStopped`` to interrupt the run.
        """
        done = {k: v for k, v in self.completed(run_id).items() if v.status == "succeeded"}
        results: list[StageResult] = []
        failed = False
        for stage in STAGES:
            if stage in done:
                results.append(done[stage])
                continue
            if failed:
                results.append(StageResult(stage, "skipped", None))
                continue
            try:
                if stage == "load":
                    n = self._load()
                elif stage == "models":
                    n = self._models(before_write)
                elif stage == "tests":
                    n = self._tests()
                else:
                    n = self._validation()
                res = StageResult(stage, "succeeded" if n == 0 else "failed", n)
            except RefreshStopped:
                raise
            except Exception:
                log.exception("refresh %s: stage %s failed", run_id, stage)
                res = StageResult(stage, "failed", 1)
            self._record(run_id, res)
            results.append(res)
            failed = res.status != "succeeded"
            if after_stage is not None:
                after_stage(stage)
        return results

    def summary(self, results: list[StageResult]) -> DataFrame:
        return self.spark.createDataFrame([(r.stage, r.status, r.failures) for r in results],
                                          "stage string, status string, failures bigint")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two tables with the same columns (repeats counted)."""
    cols = a.columns
    counted = lambda df, n: pack_ids(df.select(*cols)).withColumn("_copies", F.lit(n))
    both = counted(a, 1).union(counted(b, -1))
    return both.groupBy(*cols).agg(F.sum("_copies").alias("_more")).where("_more <> 0").isEmpty()
