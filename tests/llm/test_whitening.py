"""Whitened embeddings, compared with the eigenvectors of the covariance matrix itself."""

from __future__ import annotations

import math
import uuid

import numpy as np
import pytest

from landingzone.llm import jobs, whitening
from landingzone.operators.work import scratch_path


def rows_of(vectors: list, first: int = 0) -> list[tuple]:
    return [(first + i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)]


def whitened(spark, rows: list[tuple], most: int = 16) -> list:
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    return whitening.whiten(table, scratch_path(spark, "test", uuid.uuid4().hex), most=most).collect()


@pytest.mark.parametrize("size", [3, 20, 90])
def test_components_equal_the_eigenvectors(spark, size):
    draw = np.random.default_rng(size)
    vectors = draw.normal(size=(400, size)) * np.linspace(2, 0.3, size)
    vectors[50:100] = vectors[0]
    odd = [None, [None] * size, [math.nan] * size, [*vectors[0][1:], math.inf], [1.0]]
    found = whitened(spark, [*rows_of(vectors), *rows_of(odd, 1000)])

    x = np.floor(vectors * 64).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(0)
    value, vector = np.linalg.eigh(np.cov(distinct.T, bias=True))
    count = min(size, 16)
    value, vector = value[::-1], vector[:, ::-1]
    want = (x - total / n) @ vector[:, :count] / np.sqrt(value[:count])
    got = np.zeros_like(want)
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], total, strict=True))
        assert math.isclose(r.explained, value[r.component - 1] / value.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    assert len(found) == want.size
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-7


def test_only_components_with_variance_count(spark):
    flat = [[i % 5, 2 * (i % 5), 7.0] for i in range(20)]
    assert {r.component for r in whitened(spark, rows_of(flat))} == {1}
    assert whitened(spark, rows_of([[1.0, 2.0]] * 3)) == []
    assert whitened(spark, rows_of([None])) == []


def test_equal_variances_and_huge_entries(spark):
    corners = [[a, b, c] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    found = whitened(spark, rows_of(corners), most=2)
    assert len(found) == 16 and max(r.identity_error for r in found) < 1e-9
    huge = whitened(spark, rows_of([[1e300, 0.0], [0.0, 1.0], [-1e300, 0.5]]))
    assert {r.vec_id for r in huge} == {0, 1, 2}


def test_job_over_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whitened_embeddings(spark, str(tmp_path)).count() == 0
