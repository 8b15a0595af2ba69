"""Run a job from the command line.

    python -m landingzone JOB DATA_DIR [--every SECONDS] [--runs N] [--show N]

``JOB`` is any ``job(spark, data_dir)`` function of :mod:`landingzone.plans`
(``student_summary_etl``, ``grades_ingest``, ...).  With ``--every`` the job
repeats on that schedule in this process, one run at a time.  The Spark
session comes from the environment (``spark-submit`` settings).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from landingzone.plans import intake_archive, intake_reports, student_summary, students, summary_refresh, text_tables, warehouse
from landingzone.plans.summary_refresh import run_every

_MODULES = (student_summary, summary_refresh, intake_archive, intake_reports, students, warehouse, text_tables)


def find_job(name: str):
    for module in _MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="landingzone", description="Run a landingzone job over an archive folder.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--every", type=float, default=None, help="repeat every SECONDS")
    parser.add_argument("--runs", type=int, default=None, help="stop after N runs")
    parser.add_argument("--show", type=int, default=10, help="print N result rows (0: none)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"landingzone-{args.job}").getOrCreate()
    job = find_job(args.job)

    def once() -> None:
        result = job(spark, args.data_dir)
        if args.show:
            result.show(args.show, truncate=False)

    if args.every is None:
        once()
    else:
        run_every(once, every_seconds=args.every, runs=args.runs)


if __name__ == "__main__":
    main()
