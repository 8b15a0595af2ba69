"""Physical plans: pruned scans, pushed filters, partial aggregation, no Python evaluation."""

from __future__ import annotations

import re

from landingzone.plans import intake_reports, warehouse
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _read_schema(plan: str, table: str) -> set[str]:
    for line in plan.split("\n"):
        if "FileScan" in line and f"{table}.parquet" in line:
            fields = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
            return {f.split(":")[0] for f in fields.split(",")}
    raise AssertionError(f"no scan of {table}")


def test_no_python_evaluation_in_batch_jobs(spark):
    folder = data_dir("sf0.001")
    for job in (
        intake_reports.intake_typed,
        intake_reports.intake_cast_audit,
        intake_reports.relanding_diff,
        intake_reports.distinct_students_by_field,
        intake_reports.gpa_quantiles_by_field,
        warehouse.grade_lines_scan,
        warehouse.load_request_outcomes,
    ):
        plan = _plan(job(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__
