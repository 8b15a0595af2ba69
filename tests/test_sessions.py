"""Tables outlive the session that wrote them, and small uploads keep what they don't touch."""

from __future__ import annotations

import os
import subprocess
import sys

from landingzone.functions.intake import INTAKE_COLUMNS
from landingzone.plans import students
from tests.conftest import data_dir

_RUN = """
import sys
from pyspark.sql import SparkSession
from landingzone.plans import student_summary, students, summary_refresh, warehouse
folder, shared = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
    .config("spark.sql.shuffle.partitions", "4").config("spark.sql.session.timeZone", "UTC")
    .config("spark.sql.warehouse.dir", shared).getOrCreate())
jobs = [student_summary.student_summary_etl, summary_refresh.student_summary_incremental,
    student_summary.summary_partitions, students.student_current_records,
    warehouse.grade_table_summary, warehouse.cohort_partition_counts]
for job in jobs:
    rows = job(spark, folder).collect()
    print("RESULT", job.__name__, len(rows), hash(tuple(sorted(map(repr, rows)))))
"""


def test_jobs_give_the_same_in_a_second_session(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root, "PYTHONHASHSEED": "0"}
    command = [sys.executable, "-c", _RUN, data_dir("sf0.001"), str(tmp_path / "warehouse")]
    runs = [subprocess.run(command, env=env, cwd=tmp_path, capture_output=True, text=True, timeout=400) for _ in range(2)]
    found = [[line for line in run.stdout.splitlines() if line.startswith("RESULT")] for run in runs]
    assert len(found[0]) == 6, runs[0].stderr[-2000:]
    assert found[0] == found[1], runs[1].stderr[-2000:]


def test_uploads_keep_the_students_they_do_not_name(spark):
    lines = "landing_id bigint, line_no int, " + ", ".join(f"{c} string" for c in INTAKE_COLUMNS)
    # Students made up for the test, one for each upload.
    rows = [(i, 2, f"S{i}", *["1"] * (len(INTAKE_COLUMNS) - 1)) for i in range(1, 5)]
    intake = spark.createDataFrame(rows, lines)
    files = spark.sql("SELECT id AS landing_id, concat('f', id) AS file_path, timestamp_ntz'2024-01-01' AS landed_at FROM range(1, 5)")
    for last in range(1, 5):
        seen = files.where(f"landing_id <= {last}")
        current = students.merge_uploads(intake, seen, "kept_test.current", "kept_test.merged")
        history = students.maintain_history(intake, seen, "kept_test.history")
        assert current.count() == history.count() == last
