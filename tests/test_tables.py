"""Catalog table helpers: quoted identifiers, idempotent DDL, append, replace, preview."""

from __future__ import annotations

from pyspark.sql import types as T

from landingzone.operators import tables, work
from landingzone.operators.tables import append_once, append_rows, create_database, create_table, preview, read_table, replace_table, table_folder
from landingzone.operators.work import path_exists


def test_column_names_with_spaces_and_backticks(spark):
    create_database(spark, "tables_test")
    schema = T.StructType(
        [
            T.StructField("first name", T.StringType()),
            T.StructField("score`s", T.FloatType()),
            T.StructField("cohort year", T.IntegerType()),
        ]
    )
    table = "tables_test.scores"
    create_table(spark, table, schema, partition_by=("cohort year",))
    create_table(spark, table, schema, partition_by=("cohort year",))
    rows = spark.createDataFrame([("a", 1.5, 2021), ("b", None, None)], schema)
    append_rows(rows, table)
    append_rows(rows, table)
    back = spark.table(table)
    assert back.columns == ["first name", "score`s", "cohort year"]
    assert back.count() == 4


def test_replace_then_preview(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(25)], "n int, g int")
    table = replace_table(df, "tables_test.numbers", partition_by=("g",))
    assert table.columns == ["n", "g"] and table.count() == 25
    replace_table(df.where("n < 5"), "tables_test.numbers", partition_by=("g",))
    assert spark.table("tables_test.numbers").count() == 5
    assert preview(spark, "tables_test.numbers", 3).count() == 3


def test_a_replaced_table_is_never_lost(spark, monkeypatch):
    """A run may stop at any statement of a replacement: the old or the new rows are there, and old versions don't pile up."""
    name = "tables_test.kept"
    rows = spark.range(9).selectExpr("id", "CAST(id % 2 AS float) AS g")

    def stop(*_):
        raise InterruptedError

    seen = set()
    for limit, step in enumerate(["write_note", "_declare", None, "_declare", "write_note", None], start=1):
        with monkeypatch.context() as patch:
            if step:
                patch.setattr(tables, step, stop)
            try:
                replace_table(rows.where(f"id < {limit}"), name, partition_by=("g",))
            except InterruptedError:
                pass
        if limit > 1:
            found = read_table(spark, name)
            assert found.dtypes == [("id", "bigint"), ("g", "float")]
            seen.add((limit, found.count()))
    assert seen == {(2, 2), (3, 3), (4, 4), (5, 4), (6, 6)}
    folder = table_folder(spark, name)
    assert [path_exists(spark, f"{folder}.{k}") for k in range(4)] == [True, True, True, False]


def test_runs_that_replace_a_table_at_once_keep_to_their_own_files(spark, monkeypatch):
    """A second run replaces the table while the first has written its files but not noted them yet."""
    name, note, inner = "tables_test.shared", tables.write_note, []

    def second_run_comes_first(*args):
        monkeypatch.setattr(tables, "write_note", note)
        inner.append(sorted(r.id for r in replace_table(spark.range(10, 13), name).collect()))
        note(*args)

    replace_table(spark.range(1), name)
    monkeypatch.setattr(tables, "write_note", second_run_comes_first)
    assert sorted(r.id for r in replace_table(spark.range(5), name).collect()) == [0, 1, 2, 3, 4]
    assert inner == [[10, 11, 12]]
    assert replace_table(spark.range(2), name).count() == 2


def test_what_another_run_wrote_last_stays_while_it_may_be_read(spark, monkeypatch):
    name = "tables_test.read_by_two"
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_run_name", lambda _: "another run")
        replace_table(spark.range(5), name)
        read = spark.read.parquet(f"{table_folder(spark, name)}.0")
    for k in range(5):
        replace_table(spark.range(10 + k), name)
    assert sorted(r.id for r in read.collect()) == [0, 1, 2, 3, 4]
    monkeypatch.setattr(tables, "READ_FOR", 0)
    replace_table(spark.range(7), name)
    assert spark.read.parquet(f"{table_folder(spark, name)}.0").count() == 7


def test_a_batch_is_appended_once(spark):
    create_table(spark, "tables_test.batches", "n int, g int", partition_by=("g",))
    rows = spark.createDataFrame([(1, 1), (2, None), (1, 1)], "n int, g int")
    for batch in ("a", "a", "b", "a"):
        append_once(rows, "tables_test.batches", batch)
    assert sorted(map(tuple, spark.table("tables_test.batches").collect()), key=repr) == sorted([(1, 1), (1, 1), (2, None)] * 2, key=repr)


def test_a_note_that_another_run_removes_is_no_note(spark, scratch, monkeypatch):
    path, find = f"{scratch}/notes/removed", work._file_system
    work.write_note(spark, path, "text")
    assert work.read_note(spark, path) == "text"

    class RemovedBeforeOpened:
        def __init__(self, files):
            self.exists, self.files = files.exists, files

        def open(self, jvm_path):
            self.files.delete(jvm_path, False)
            return self.files.open(jvm_path)

    def watched(*args):
        files, jvm_path = find(*args)
        return RemovedBeforeOpened(files), jvm_path

    monkeypatch.setattr(work, "_file_system", watched)
    assert work.read_note(spark, path) is None
