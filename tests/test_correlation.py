"""Correlations over rows with missing values."""

from __future__ import annotations

import pytest

from landingzone.operators.correlation import correlations


def test_missing_and_constant_values(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1.0, 2.0, 5.0, None), (2.0, 4.0, 5.0, None), (3.0, 6.0, 5.0, 1.0), (nan, 0.0, 5.0, None), (9.0, inf, 5.0, None)]
    found = correlations(spark.createDataFrame(rows, "a double, b double, c double, d double"), ["a", "b", "c", "d"])
    got = {(r.measure_a, r.measure_b): (r.n_values, r.correlation) for r in found.collect()}
    assert got.pop(("a", "b")) == (3, pytest.approx(1))
    assert got == {("a", "c"): (4, None), ("a", "d"): (1, None), ("b", "c"): (4, None), ("b", "d"): (1, None), ("c", "d"): (1, None)}
    empty = correlations(spark.createDataFrame([], "a double, b double"), ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [("a", "b", 0, None)]
