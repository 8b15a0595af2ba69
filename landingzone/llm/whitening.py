"""Embeddings whitened along their leading principal components, found by a Jacobi-Davidson method.

The covariance matrix is never formed. Spark multiplies it with a few vectors at a time, in one pass over the centred
embeddings, and only such blocks of vectors come to the driver. From them the method builds a subspace, takes the best
approximate eigenvectors in it (Rayleigh-Ritz), and widens it by the solutions of their projected correction equations,
for which some steps of MINRES are enough. Eigenvectors are locked once their residuals reach double precision.

Embeddings are counted in whole steps of 1/64, shifted by 1,000,000, so that sums over any number of rows are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS_PER_UNIT = 64
SHIFT = 1_000_000
MOST = 16
# Entries beyond this many steps count as this many, so that sums of a batch stay exact.
_LARGEST = float(1 << 40)
_INNER_STEPS = 5
_TOLERANCE = 2e-15
Product = Callable[[np.ndarray], np.ndarray]


class Centre(NamedTuple):
    """The exact mean of ``n`` whole vectors: ``whole + rest / n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sum of (n * x - sum of all)^2 of each row; null where it is too large for a long."""
        d = self.n * (x - self.whole) - self.rest
        size = ((self.n * self.centred(x)) ** 2).sum(1)
        return pa.array((d * d).sum(1), mask=size >= 2.0**63)


def in_steps(vector: str | Column) -> Column:
    """Each entry as a whole number of steps; null if the vector or an entry is null, infinite or not a number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    count = lambda c: F.greatest(F.least(F.floor(c.cast("double") * STEPS_PER_UNIT), F.lit(_LARGEST)), F.lit(-_LARGEST))
    sound = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda c: count(c).cast("long") + SHIFT))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all vectors ``x``: added up in each task, then over the tasks by place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch["x"])) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    value = F.sum(F.col("value").cast("decimal(20,0)") if kind == "long" else "value")
    found = rows.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(value.alias("value")).collect()
    return np.array([int(r["value"]) if kind == "long" else r["value"] for r in sorted(found)], object if kind == "long" else float)


def centre(rows: DataFrame) -> Centre | None:
    """The mean of the vectors ``x``; None without any."""
    n, total = rows.count(), _summed(rows, lambda x: x.sum(0), "long")
    return Centre(n, (total // n).astype(np.int64), (total % n).astype(np.int64)) if n else None


def covariance_product(rows: DataFrame, mean: Centre) -> Product:
    """Multiplies the covariance matrix of the vectors ``x`` with the columns of a block, in one pass over them."""

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            d = mean.centred(x)
            return d.T @ (d @ block)

        return _summed(rows, part, "double").reshape(block.shape) / mean.n

    return product


def _away_from(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return block - basis @ (basis.T @ block)


def _new_directions(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``block`` adds to ``basis``."""
    for _ in range(2):
        block = _away_from(block, basis)
        left, size, _ = np.linalg.svd(block / np.maximum(np.linalg.norm(block, axis=0), 1e-300), full_matrices=False)
        block = left[:, size > 1e-8]
    return block[:, : len(basis) - basis.shape[1]]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of a symmetric system for each column of ``right``; all take each step together."""
    over = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=np.abs(b) > 1e-300)
    beta = np.linalg.norm(right, axis=0)
    solution, before, now = np.zeros_like(right), np.zeros_like(right), over(right, beta + 0 * right)
    way, way_before, rest, width = np.zeros_like(right), np.zeros_like(right), beta.copy(), np.zeros_like(beta)
    cosine, cosine_before, sine, sine_before = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        image = product(now) - width * before
        alpha = (now * image).sum(0)
        image -= alpha * now
        following = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix, turned by the two rotations before it and by its own.
        far, near = sine_before * width, cosine_before * width
        near, diagonal = cosine * near + sine * alpha, cosine * alpha - sine * near
        length = np.hypot(diagonal, following)
        cosine_before, sine_before = cosine, sine
        cosine, sine = over(diagonal, length), over(following, length)
        way, way_before = over(now - near * way - far * way_before, length + 0 * right), way
        solution += cosine * rest * way
        rest = -sine * rest
        before, now, width = now, over(image, following + 0 * right), following
    return solution


def leading_eigenvectors(product: Product, size: int, wanted: int) -> np.ndarray:
    """Orthonormal eigenvectors of the ``wanted`` largest eigenvalues of a symmetric matrix that only ``product`` knows."""
    locked = np.zeros((size, 0))
    basis = _new_directions(np.random.default_rng(1).normal(size=(size, wanted + 4)), locked)
    image = product(basis)
    while True:
        inner = basis.T @ image
        value, turn = np.linalg.eigh((inner + inner.T) / 2)
        value, turn = value[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = _away_from(image - value * basis, locked)
        open_ = np.linalg.norm(residual, axis=0) > _TOLERANCE * np.sqrt(size) * max(np.abs(value).max(), 1e-300)
        if locked.shape[1] + basis.shape[1] >= size:
            open_[:] = False  # Nothing is left to add: these are all eigenvectors.
        left = wanted - locked.shape[1]
        ready = int(np.argmax(open_[:left])) if open_[:left].any() else left
        locked = np.concatenate((locked, basis[:, :ready]), 1)
        if ready == left:
            return locked
        basis, image, value, residual = basis[:, ready:], image[:, ready:], value[ready:], residual[:, ready:]
        left -= ready
        fixed = np.concatenate((locked, basis[:, :left]), 1)

        def correction(block: np.ndarray, fixed: np.ndarray = fixed, value: np.ndarray = value[:left]) -> np.ndarray:
            block = _away_from(block, fixed)
            return _away_from(product(block) - value * block, fixed)

        found = minres(correction, -_away_from(residual[:, :left], fixed), _INNER_STEPS)
        if basis.shape[1] > 4 * wanted:
            basis, image = basis[:, : 2 * wanted], image[:, : 2 * wanted]
        added = _new_directions(np.concatenate((found, residual[:, :left]), 1), np.concatenate((locked, basis), 1))
        basis, image = np.concatenate((basis, added), 1), np.concatenate((image, product(added)), 1)


def whiten(vectors: DataFrame, folder: str, key: str = "vec_id", vector: str = "embedding", most: int = MOST) -> DataFrame:
    """Coordinates of each vector along up to ``most`` principal components, scaled to variance 1 and no correlation.

    One row for each vector and ``component`` (from 1, by falling variance) with the number ``n`` of different vectors,
    from which all statistics come, the vector's exact ``deviation`` (the sum of (n * x - sum of all x)^2 over its entries;
    null if too large for a long), ``whitened``, the share of the variance that the component has (``explained``) and
    ``identity_error``, the largest difference between the covariance of ``whitened`` and the identity.

    Left out are vectors that are null or have null or non-finite entries, those of another length than most, and
    components without variance: a table with one vector or none gives no rows. Repeated rows stay. ``folder`` is new and
    shared by all executors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), in_steps(vector).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    rows = rows.where(F.size("x") == size)
    rows.select("x").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.schema("x array<long>").parquet(f"{folder}/distinct")

    mean, turned, explained, error = centre(distinct) if size else None, np.zeros((size, 0)), np.zeros(0), 0.0
    if mean is not None:
        product = covariance_product(distinct, mean)
        total = _summed(distinct, lambda x: (mean.centred(x) ** 2).sum(keepdims=True), "double")[0] / mean.n
        found = leading_eigenvectors(product, size, min(most, size))
        value, turn = np.linalg.eigh(found.T @ product(found))
        some = np.flatnonzero(value > 1e-12 * max(total, 1e-300))[::-1]
        explained, found = value[some] / max(total, 1e-300), found @ turn[:, some]
        found *= np.where(found[np.abs(found).argmax(0), np.arange(len(some))] < 0, -1, 1) if len(some) else 1
        turned = found / np.sqrt(value[some])
        error = float(np.abs(turned.T @ product(turned) - np.eye(len(some))).max(initial=0)) if len(some) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = turned.shape[1]
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = _matrix(batch["x"])
            row = pa.array(np.repeat(np.arange(len(x)), count))
            columns = [
                batch["key"].take(row),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), mean.n)),
                mean.deviation(x).take(row),
                pa.array((mean.centred(x) @ turned).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = vectors.select(F.col(key)).schema.add("component", "integer").add("n", "long").add("deviation", "long")
    schema = schema.add("whitened", "double").add("explained", "double").add("identity_error", "double")
    return rows.mapInArrow(project, schema)
