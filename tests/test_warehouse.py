"""Request-driven loads into delimited tables: order, repeats, missing files, resume."""

from __future__ import annotations

import datetime as dt

from landingzone.operators.tables import table_folder
from landingzone.operators.work import move_data_files, scratch_path
from landingzone.plans import warehouse
from landingzone.plans.warehouse import DelimitedTable, apply_requests, request_outcomes
from landingzone.sources.delimited import parse_lines


def _table(name: str, partitioned: bool = False) -> DelimitedTable:
    if partitioned:
        return DelimitedTable(f"wh_test.{name}", "c1 string, c2 float, partition_col int", "\t", ("partition_col",))
    return DelimitedTable(f"wh_test.{name}", "c1 string, c2 float", ",")


def _requests(spark, target: str, files: list[str]):
    base = dt.datetime(2024, 1, 1)
    rows = [(100 + i, base + dt.timedelta(days=i), target, f, "tester") for i, f in enumerate(files)]
    return spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, target_table string, source_file string, requested_by string").selectExpr(
        "request_id", "CAST(requested_at AS TIMESTAMP_NTZ) AS requested_at", "target_table", "source_file", "requested_by"
    )


def _lines(spark, files: dict[str, list[str]]):
    """Landed lines made up for the tests, keyed by file name."""
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_loads_append_repeats_and_skip_missing(spark):
    t = _table("grades_a")
    lines = _lines(spark, {"a.csv": ["x,1", "y,2"], "b.csv": ["z,3"]})
    reqs = _requests(spark, t.short_name, ["a.csv", "missing.csv", "a.csv", "b.csv"])
    log = apply_requests(spark, t, reqs, lines)
    assert spark.table(t.name).count() == 5
    outcome = {r.source_file + str(r.request_id): (r.status, r.rows_added, r.cumulative_rows) for r in log.collect()}
    assert outcome == {
        "a.csv100": ("loaded", 2, 2),
        "missing.csv101": ("missing", 0, 2),
        "a.csv102": ("loaded", 2, 4),
        "b.csv103": ("loaded", 1, 5),
    }
    # Nothing new: a rerun changes nothing.
    apply_requests(spark, t, reqs, lines)
    assert spark.table(t.name).count() == 5


def test_later_requests_continue_the_running_total(spark):
    t = _table("grades_b")
    lines = _lines(spark, {"a.csv": ["x,1", "y,2"], "b.csv": ["z,3"]})
    first = _requests(spark, t.short_name, ["a.csv"])
    apply_requests(spark, t, first, lines)
    both = _requests(spark, t.short_name, ["a.csv", "b.csv"])
    log = {r.request_id: r.cumulative_rows for r in apply_requests(spark, t, both, lines).collect()}
    assert log == {100: 2, 101: 3}
    assert spark.table(t.name).count() == 3


def test_resume_after_stop_between_append_and_log(spark):
    t = _table("grades_c")
    lines = _lines(spark, {"a.csv": ["x,1", "y,2"]})
    reqs = _requests(spark, t.short_name, ["a.csv"])
    warehouse.ensure_table(spark, t)
    # Simulate a run that appended its batch and stopped before logging it.
    outcomes = request_outcomes(reqs, {t.short_name: lines})
    warehouse._load_batch(t, outcomes, lines, warehouse._batch_name(outcomes))
    spark.catalog.refreshTable(t.name)
    assert spark.table(t.name).count() == 2
    outcomes.write.mode("overwrite").parquet(scratch_path(spark, "loads", warehouse.log_table_for(t), "manifest"))
    apply_requests(spark, t, reqs, lines)
    assert spark.table(t.name).count() == 2
    assert spark.table(warehouse.log_table_for(t)).count() == 1


def test_resume_after_stop_while_files_move(spark):
    """Part of a batch's files are under the table already; the rest follows, and nothing comes twice."""
    t = _table("scores_b", partitioned=True)
    lines = _lines(spark, {"s.tsv": [f"s{i}\t1\t{i % 5}" for i in range(50)]})
    reqs = _requests(spark, t.short_name, ["s.tsv", "s.tsv"])
    warehouse.ensure_table(spark, t)
    outcomes = request_outcomes(reqs, {t.short_name: lines})
    outcomes.write.mode("overwrite").parquet(scratch_path(spark, "loads", warehouse.log_table_for(t), "manifest"))
    batch = spark.read.parquet(scratch_path(spark, "loads", warehouse.log_table_for(t), "manifest"))
    name = warehouse._batch_name(batch)
    staged = scratch_path(spark, "appends", t.name, name)
    loaded = parse_lines(lines.crossJoin(spark.range(2)), t.schema, t.sep)
    loaded.repartition("partition_col").write.partitionBy("partition_col").parquet(staged)
    move_data_files(spark, f"{staged}/partition_col=3", f"{table_folder(spark, t.name)}/partition_col=3", name)
    for _ in range(2):
        apply_requests(spark, t, reqs, lines)
        counts = spark.table(t.name).groupBy("partition_col").count().collect()
        assert {r.partition_col: r["count"] for r in counts} == dict.fromkeys(range(5), 20)
    assert spark.sql(f"SHOW PARTITIONS {t.name}").count() == 5


def test_stray_rows_neither_stop_nor_hide_a_load(spark):
    t = _table("grades_d")
    lines = _lines(spark, {"a.csv": ["x,1"]})
    warehouse.ensure_table(spark, t)
    spark.sql(f"INSERT INTO {t.name} VALUES ('stray', 1.0)")
    apply_requests(spark, t, _requests(spark, t.short_name, ["a.csv"]), lines)
    assert sorted(r.c1 for r in spark.table(t.name).collect()) == ["stray", "x"]


def test_partitions_come_from_the_data(spark):
    t = _table("scores_a", partitioned=True)
    lines = _lines(spark, {"s.tsv": ["a\t1.5\t1", "b\t2.5\t2", "c,d\tbad\t2", "e\t4"]})
    reqs = _requests(spark, t.short_name, ["s.tsv", "s.tsv"])
    apply_requests(spark, t, reqs, lines)
    table = spark.table(t.name)
    assert table.columns == ["c1", "c2", "partition_col"]
    assert table.count() == 8
    parts = sorted((r.partition_col for r in table.select("partition_col").distinct().collect()), key=repr)
    assert parts == sorted([1, 2, None], key=repr)


def test_create_table_keeps_existing_definition(spark):
    t = _table("grades_e")
    warehouse.ensure_table(spark, t)
    spark.sql(f"INSERT INTO {t.name} VALUES ('kept', 1.0)")
    warehouse.ensure_table(spark, t)
    assert spark.table(t.name).count() == 1


def test_ingest_files_appends_again_and_routes_partitions(spark, tmp_path):
    landed = tmp_path / "scores.tsv"
    landed.write_text("a\t1.5\t1\nb\t2.5\t2\nc,d\tbad\t2\ne\t4\n")
    table = "wh_test.partitioned_scores"
    schema = "c1 string, c2 float, partition_col int"
    once = warehouse.ingest_files(spark, table, schema, str(landed), "\t", partition_by=("partition_col",))
    assert once.count() == 4
    twice = warehouse.ingest_files(spark, table, schema, str(landed), "\t", partition_by=("partition_col",))
    assert twice.count() == 8
    assert twice.select("partition_col").distinct().count() == 3
    assert landed.exists()


def test_ingest_files_comma_table(spark, tmp_path):
    landed = tmp_path / "grades.csv"
    landed.write_text('name,x,y\nok,1.5,2\n"q,r",3,4\n,5,6\n\\N,\\N,7\n')
    rows = warehouse.ingest_files(spark, "wh_test.mytable", "c1 string, c2 float, c3 float", str(landed), ",").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [("name", None, None), ("ok", 1.5, 2.0), ('"q', None, 3.0), ("", 5.0, 6.0), (None, None, 7.0)], key=repr
    )
