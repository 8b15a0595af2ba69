"""Multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

TABLES = ["student_intake", "intake_files", "grade_lines", "score_lines", "load_requests"]


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.6g}"))
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if v is None:
        return ("null",)
    return ("v", v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return _close(float(a), float(b))
    return a == b


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    a = sorted((tuple(r) for r in actual), key=lambda r: repr(tuple(_norm(v) for v in r)))
    e = sorted((tuple(r) for r in expected), key=lambda r: repr(tuple(_norm(v) for v in r)))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not (len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows([tuple(r) for r in df.collect()], duck_rows(sql, data_dir))
