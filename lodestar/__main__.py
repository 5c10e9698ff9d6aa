"""Command line: run the daily refresh, a report or the raw-table validation.

    python -m lodestar refresh --csv-dir DIR --root DIR [--run-id ID]
    python -m lodestar report NAME --raw-dir DIR [--marts-dir DIR] [--start D --end D --states SP,RJ]
    python -m lodestar validate --raw-dir DIR

Stored tables go below ``spark.checkpoint.dir`` (or ``--root`` for the refresh); pass
Spark settings with ``spark-submit --conf`` as usual.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from lodestar.jobs import quality
from lodestar.jobs import reports as report_jobs
from lodestar.operators.quality import SuiteFailed, raise_on_failures
from lodestar.plans import reports as R
from lodestar.plans.refresh import Refresh
from lodestar.session import configure

REPORTS = {
    "kpis": R.kpis,
    "monthly_trend": R.monthly_trend,
    "state_revenue": R.state_revenue,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lodestar")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh", help="load CSV exports, build marts, run tests and validation")
    p.add_argument("--csv-dir", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--run-id", default=dt.date.today().isoformat())
    p = sub.add_parser("report", help="print one report")
    p.add_argument("name", choices=[*REPORTS, "top_categories"])
    p.add_argument("--raw-dir")
    p.add_argument("--marts-dir")
    p.add_argument("--start")
    p.add_argument("--end")
    p.add_argument("--states", default="")
    p.add_argument("-n", type=int, default=10)
    p = sub.add_parser("validate", help="run the raw-table suites; exit 1 if any fails")
    p.add_argument("--raw-dir", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"lodestar-{args.command}")).getOrCreate()
    if args.command == "refresh":
        refresh = Refresh(spark, args.csv_dir, args.root)
        results = refresh.run(args.run_id)
        refresh.summary(results).show(truncate=False)
        return 0 if all(r.status == "succeeded" for r in results) else 1
    if args.command == "validate":
        summary = quality.validate_raw_tables(spark, args.raw_dir)
        summary.show(50, truncate=False)
        try:
            raise_on_failures(summary)
        except SuiteFailed as e:
            print(e, file=sys.stderr)
            return 1
        return 0
    w = report_jobs.open_warehouse(spark, args.raw_dir, args.marts_dir)
    states = [s for s in args.states.split(",") if s]
    star = R.star(w.fact_orders, w.dim_date, w.dim_customer, R.ReportFilter.of(args.start, args.end, states))
    if args.name == "top_categories":
        out = R.top_categories(R.with_category(star, w.dim_product), args.n)
    else:
        out = REPORTS[args.name](star)
    out.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
