"""What jobs over large archives move between tasks: small rows, once."""

from __future__ import annotations

import re

from landingzone.functions.casts import cast_columns
from landingzone.functions.intake import INTAKE_COLUMNS, MEASURE_TYPES, student_key, tuple_digest
from landingzone.operators import audit, current, keyed, merge
from landingzone.operators.current import distinct_lines
from landingzone.operators.merge import latest_per_key, observations, typed_observations, versions
from landingzone.plans import intake_archive, students

_LINE = "landing_id long, line_no int, " + ", ".join(f"{c} string" for c in INTAKE_COLUMNS)
_FILE = "landing_id long, file_path string, landed_at timestamp_ntz"


def _plan(df) -> list[str]:
    """Lines of the physical plan, the last step first."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _tables(spark):
    return spark.createDataFrame([], _LINE), spark.createDataFrame([], _FILE)


def test_audits_move_no_values(spark):
    intake, files = _tables(spark)
    for report in (audit.landing_audit(intake, files), audit.relanding_diff(intake, files)):
        keys = [step for step in _plan(report) if "HashAggregate(keys" in step]
        assert keys and not any("Gender" in step for step in keys)


def test_digests_tell_tuples_apart(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", "1:a"), ("a1:", "a"), (None, None), ("-", None), ("é", "x")]
    rows = spark.createDataFrame(pairs * 2, "x string, y string")
    assert rows.select(tuple_digest(["x", "y"])).distinct().count() == len(pairs)


def test_copies_are_looked_for_after_the_shuffle_only(spark):
    plan = _plan(distinct_lines(_tables(spark)[0]))
    shuffle = next(i for i, step in enumerate(plan) if "Exchange hashpartitioning(landing_id" in step)
    assert not any("Aggregate" in step for step in plan[shuffle:]) and sum("Exchange" in step for step in plan) == 1


def test_audits_look_for_copies_after_the_shuffle_only(spark):
    plan = _plan(audit.tuple_counts(_tables(spark)[0]))
    shuffle = max(i for i, step in enumerate(plan) if "Exchange hashpartitioning(landing_id" in step)
    assert "line_no" in plan[shuffle] and not any("Aggregate" in step for step in plan[shuffle:])


def test_history_moves_typed_records(spark):
    """Records that differ in their strings only are versions all the same."""
    rest = [None] * (len(INTAKE_COLUMNS) - 3)
    lines = [(u, 2, "S1", "F", age, *rest) for u, age in enumerate(["20", "20", "20.0", None, None])]
    days = spark.sql("SELECT id AS landing_id, TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id) AS landed_at FROM range(5)")
    intake = spark.createDataFrame(lines, _LINE).withColumn("student_key", student_key()).join(days, "landing_id")
    found = versions(typed_observations(observations(intake)))
    assert sorted((r.landing_id, r.Age) for r in found.collect()) == [(0, 20), (2, 20), (3, None)]
    assert dict(typed_observations(observations(intake)).dtypes)["Age"] == "int"


def test_a_first_run_is_folded_as_it_is(spark, monkeypatch):
    plans, replace = [], keyed.replace_table
    monkeypatch.setattr(keyed, "replace_table", lambda df, to: (plans.append("\n".join(_plan(df))), replace(df, to))[1])
    intake = spark.createDataFrame([(1, 2, "S1", *[None] * 19)], _LINE)
    files = spark.sql("SELECT 1L AS landing_id, 'a' AS file_path, TIMESTAMP_NTZ '2024-01-01' AS landed_at")
    table = students.merge_uploads(intake, files, "moved_test.current", "moved_test.current_merged")
    assert [r.student_key for r in table.collect()] == ["S1"]
    assert not re.search("Window|Exchange", plans[0])


def test_uploads_are_dealt_out_before_they_are_parsed(spark, monkeypatch):
    plans, append = [], intake_archive.append_once
    monkeypatch.setattr(intake_archive, "append_once", lambda df, to, name: (plans.append(_plan(df)), append(df, to, name)))
    uploads = spark.createDataFrame([(k, "Student_ID,Gender\nS1,F\n") for k in range(3)], "landing_id long, content string")
    assert intake_archive.archive_uploads(uploads, "moved_test.archive", "moved_test.archived").count() == 3
    steps = plans[0]
    assert any("Exchange hashpartitioning(landing_id" in s for s in steps[next(i for i, s in enumerate(steps) if "Generate" in s) :])


def test_failed_casts_are_found_by_one_expression(spark):
    """Java doesn't compile generated code that writes the check out for every measure."""
    plan = "\n".join(_plan(audit.with_failed_casts(_tables(spark)[0]))).lower()
    assert 1 <= plan.count("rlike") <= 8


def test_casts_of_all_measures_are_short_enough_to_compile(spark):
    """Java interprets methods over 8000 bytes, which takes several times as long."""
    plan = cast_columns(_tables(spark)[0], MEASURE_TYPES)._jdf.queryExecution().executedPlan()
    stages = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(plan)
    sizes = [stages.apply(k)._3().maxMethodCodeSize() for k in range(stages.size())]
    assert sizes and max(sizes) < 8000


def test_a_value_is_cast_once_to_find_failed_casts(spark):
    plan = "\n".join(_plan(audit.with_failed_casts(_tables(spark)[0])))
    assert plan.count("regexp_replace(Age") == 1


def test_a_larger_archive_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(current, "LINES_PER_TASK", 10)
    lines = spark.createDataFrame([(k % 100, 2, *["x"] * 20) for k in range(200)], _LINE)
    files = spark.sql("SELECT id AS landing_id, string(id) AS file_path, TIMESTAMP_NTZ '2024-01-01' AS landed_at FROM range(100)")
    for found in (distinct_lines(lines), current.current_lines(lines, files, with_upload=True)):
        assert found.count() == 100
        assert any(re.search(r"Exchange hashpartitioning\(landing_id#\d+L, line_no#\d+, 20\)", step) for step in _plan(found))


def _records(spark, keys: list[str]):
    return spark.createDataFrame(
        [(key, k // 4, k // 2, k, f"record {k}") for k, key in enumerate(keys)], "student_key string, landed_at int, landing_id int, line_no int, Gender string"
    )


def test_records_are_not_sorted_before_they_move(spark):
    plan = _plan(latest_per_key(_records(spark, ["S1", "S2", "S1"])))
    shuffle = next(i for i, step in enumerate(plan) if "Exchange hashpartitioning(student_key" in step)
    assert not any("Sort" in step or "WindowGroupLimit" in step for step in plan[shuffle:])


def test_only_the_latest_line_of_a_frequent_key_moves(spark, monkeypatch):
    monkeypatch.setattr(merge, "FREQUENT", 60)
    moved, spread = [], merge.spread
    monkeypatch.setattr(merge, "spread", lambda rows, *rest: (moved.append(rows.count()), spread(rows, *rest))[1])
    records = _records(spark, ["UNKNOWN", "S1", "UNKNOWN", "S2"] * 25)
    found = latest_per_key(records.union(records))
    assert sorted((r.student_key, r.line_no) for r in found.collect()) == [("S1", 97), ("S2", 99), ("UNKNOWN", 98)]
    assert moved == [50 + 50 + 2]
