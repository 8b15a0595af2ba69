"""Keyed tables: small changes, stops at any point, and folding."""

from __future__ import annotations

import uuid

import pytest

from landingzone.operators import keyed


class Stop(Exception):
    pass


def _stop(*args):
    raise Stop


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stops_lose_no_rows_and_show_no_unfinished_run(spark, monkeypatch):
    name = f"keyed_test.t{uuid.uuid4().hex[:8]}"
    table = keyed.KeyedTable(name, "k string, v int", "k", f"{name}_log")
    assert _rows(keyed.open_keyed(spark, table)) == []

    def change(rows, upload):
        uploads = spark.createDataFrame([(upload,)], "landing_id long")
        keyed.replace_keys(spark.createDataFrame(rows, "k string, v int"), uploads, table, f"batch-{upload}")

    change([("a", 1), ("a", 2), ("b", 3)], 1)
    assert keyed.fold(spark, table)
    change([("a", 4)], 2)
    change([("a", 4)], 2)
    after = [("a", 4), ("b", 3)]
    assert _rows(spark.table(name)) == after and not keyed.fold(spark, table)

    append = keyed.append_once
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(keyed, "append_once", lambda df, to, batch: _stop() if to == table.log else append(df, to, batch))
        change([("b", 5), ("c", 6), ("d", 7)], 3)
    assert _rows(spark.table(name)) == after

    replace = keyed.replace_table
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(keyed, "replace_table", lambda df, to: _stop() if to == table.changes else replace(df, to))
        keyed.fold(spark, table)
    assert _rows(spark.table(name)) == after
    assert keyed.fold(spark, table)
    assert _rows(spark.table(name)) == after
    change([("b", 5), ("c", 6), ("d", 7)], 3)
    assert _rows(keyed.open_keyed(spark, table)) == [("a", 4), ("b", 5), ("c", 6), ("d", 7)]
