"""Current-upload selection, merges, incremental refresh and approximate reports."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from landingzone.functions.intake import INTAKE_COLUMNS
from landingzone.operators.current import current_lines, current_uploads
from landingzone.plans import students, summary_refresh
from landingzone.sources.archive import intake_tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)


def _files(spark, rows):
    return spark.createDataFrame(
        [(lid, path, T0 + dt.timedelta(days=d), "h", "u") for lid, path, d in rows],
        "landing_id bigint, file_path string, landed_at timestamp, header_line string, uploaded_by string",
    ).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def _intake(spark, rows):
    """Made-up intake rows for the tests: rows of (landing_id, line_no, Student_ID, Field_of_Study, Age, University_GPA, Work_Life_Balance)."""
    full = []
    for lid, line, sid, field, age, gpa, wlb in rows:
        values = dict.fromkeys(INTAKE_COLUMNS)
        values.update(Student_ID=sid, Field_of_Study=field, Age=age, University_GPA=gpa, Work_Life_Balance=wlb)
        full.append((lid, line, *[values[c] for c in INTAKE_COLUMNS]))
    schema = "landing_id bigint, line_no int, " + ", ".join(f"{c} string" for c in INTAKE_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_current_upload_per_path_with_ties_and_as_of(spark):
    files = _files(spark, [(1, "p", 0), (2, "p", 5), (3, "p", 5), (4, "q", 9)])
    got = {r.file_path: r.landing_id for r in current_uploads(files).collect()}
    assert got == {"p": 3, "q": 4}
    early = {r.file_path: r.landing_id for r in current_uploads(files, as_of=T0 + dt.timedelta(days=1)).collect()}
    assert early == {"p": 1}


def test_current_lines_drop_archive_copies_but_keep_repeated_lines(spark):
    files = _files(spark, [(1, "p", 0), (2, "p", 1), (3, "q", 0)])
    intake = _intake(
        spark,
        [
            (1, 2, "S1", "Law", "20", "3.0", "5"),  # superseded upload
            (2, 2, "S1", "Law", "21", "3.1", "5"),
            (2, 2, "S1", "Law", "21", "3.1", "5"),  # recorded twice by the archive
            (2, 3, "S1", "Law", "21", "3.1", "5"),  # same content on another line
        ],
    )
    lines = current_lines(intake, files).collect()
    assert sorted((r.landing_id, r.line_no) for r in lines) == [(2, 2), (2, 3)]


def test_incremental_header_only_reupload_removes_and_older_upload_is_ignored(spark):
    names = dict(table="inc_small.summary", partials_table="inc_small.partials", processed_log="inc_small.processed")
    intake = _intake(spark, [(1, 2, "S1", "Law", "20", "3.0", "5"), (3, 2, "S2", "Arts", "20", "2.0", "5")])
    files = _files(spark, [(1, "p", 5), (2, "p", 9), (3, "q", 5)])
    first = summary_refresh.incremental_summary(intake, files.where("landing_id IN (1, 3)"), **names)
    assert sorted(r.Field_of_Study for r in first.collect()) == ["Arts", "Law"]
    second = summary_refresh.incremental_summary(intake, files, **names)
    assert [r.Field_of_Study for r in second.collect()] == ["Arts"]
    older = _files(spark, [(0, "q", 1)])
    intake_old = _intake(spark, [(0, 2, "S9", "Music", "20", "2.0", "5")])
    third = summary_refresh.incremental_summary(intake.unionByName(intake_old), files.unionByName(older), **names)
    assert [r.Field_of_Study for r in third.collect()] == ["Arts"]


def test_current_records_merge_in_chunks_equals_full_merge_and_is_idempotent(spark):
    folder = data_dir("odd")
    intake, files = intake_tables(spark, folder)
    names = dict(table="merge_test.current", merge_log="merge_test.merged")
    ids = sorted(r.landing_id for r in files.select("landing_id").collect())
    students.merge_uploads(intake, files.where(F.col("landing_id").isin(ids[::2])), **names)
    chunked = students.merge_uploads(intake, files, **names)
    again = students.merge_uploads(intake, files, **names)
    full = students.merge_uploads(intake, files, table="merge_test.full", merge_log="merge_test.full_merged")
    expected = [tuple(r) for r in full.collect()]
    assert_same_rows([tuple(r) for r in chunked.collect()], expected)
    assert_same_rows([tuple(r) for r in again.collect()], expected)


def test_history_last_versions_equal_current_records(spark):
    folder = data_dir("odd")
    intake, files = intake_tables(spark, folder)
    history = students.record_history(intake, files)
    last = history.where(F.col("valid_to").isNull()).drop("valid_from", "valid_to")
    current = students.merge_uploads(intake, files, table="merge_test.law", merge_log="merge_test.law_merged")
    assert last.count() == current.count()
    # A version keeps the upload where it started; its values equal the current record's.
    values = ["student_key", *students.RECORD_COLUMNS]
    assert last.select(*values).exceptAll(current.select(*values)).count() == 0


def test_history_starts_a_version_only_on_change(spark):
    files = _files(spark, [(1, "p", 0), (2, "p", 1), (3, "q", 2), (4, "p", 3)])
    intake = _intake(
        spark,
        [
            (1, 2, " s1 ", "Law", "20", "3.0", "5"),
            (2, 2, "S1", "Law", "20", "3.0", "5"),  # same record, trimmed key: no new version
            (3, 5, "S2", "Arts", "20", "2.0", "5"),  # another student; S1 absent: nothing ends
            (4, 2, "S1", "Law", "20", "3.0", "5"),
            (4, 3, "S1", "Law", "21", "3.0", "5"),  # the larger line number wins
        ],
    )
    rows = {(r.student_key, r.valid_from): r for r in students.record_history(intake, files).collect()}
    s1 = sorted(k for k in rows if k[0] == "S1")
    assert len(s1) == 2
    assert rows[s1[0]].valid_to == rows[s1[1]].valid_from == T0 + dt.timedelta(days=3)
    assert rows[s1[1]].Age == 21 and rows[s1[1]].valid_to is None


def _exact_ranks(values, q):
    n = len(values)
    return sorted(values), math.ceil(q * n)


def test_history_maintained_in_chunks_equals_full_rebuild(spark):
    folder = data_dir("odd")
    intake, files = intake_tables(spark, folder)
    ids = sorted(r.landing_id for r in files.select("landing_id").collect())
    names = dict(table="hist_test.history")
    # Later uploads first, so the older ones arrive late and split versions.
    students.maintain_history(intake, files.where(F.col("landing_id").isin(ids[len(ids) // 2 :])), **names)
    students.maintain_history(intake, files.where(F.col("landing_id").isin(ids[::3])), **names)
    chunked = students.maintain_history(intake, files, **names)
    again = students.maintain_history(intake, files, **names)
    expected = [tuple(r) for r in students.record_history(intake, files).collect()]
    assert_same_rows([tuple(r) for r in chunked.collect()], expected)
    assert_same_rows([tuple(r) for r in again.collect()], expected)
