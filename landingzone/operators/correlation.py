"""Pearson correlations of all pairs of columns in one pass.

Rows may lack values, and each pair counts the rows that have both. A task keeps sums for all pairs as small matrices and
hands them on once, so what is shuffled depends on the number of columns and tasks, not of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS = ["n", "a", "b", "aa", "bb", "ab"]
_LIMITS = ["low_a", "high_a", "low_b", "high_b"]


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``measure_a, measure_b, n_values, correlation`` for each pair of double columns, ``measure_a`` the earlier one.

    NULL, NaN and infinite values are missing. The correlation is NULL for fewer than two rows, or if a column of the pair
    has a single value in them.
    """
    columns = list(columns)
    finite = rows.select([F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) for c in columns])
    # Sums of squares lose no digits when values lie around 0.
    means = np.array([m or 0.0 for m in finite.agg(*[F.avg(c) for c in columns]).first()])
    first, second = np.triu_indices(len(columns), 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, low = np.zeros((4, len(columns), len(columns))), np.full((len(columns), len(columns)), np.inf)
        high = -low
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], 1) - means
            there = ~np.isnan(x)
            filled, known = np.where(there, x, 0), there.astype(float)
            sums += [known.T @ known, filled.T @ known, (filled**2).T @ known, filled.T @ filled]
            for k in range(len(columns)):
                both = there & there[:, k : k + 1]
                low[:, k] = np.minimum(low[:, k], np.where(both, x, np.inf).min(0, initial=np.inf))
                high[:, k] = np.maximum(high[:, k], np.where(both, x, -np.inf).max(0, initial=-np.inf))
        n, total, squares, products = sums
        ab, ba = (first, second), (second, first)
        values = [n[ab], total[ab], total[ba], squares[ab], squares[ba], products[ab], low[ab], high[ab], low[ba], high[ba]]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (first, second, *values)], names=["i", "j", *_SUMS, *_LIMITS])

    schema = "i long, j long, " + ", ".join(f"{c} double" for c in (*_SUMS, *_LIMITS))
    limits = [F.min(c).alias(c) if c.startswith("low") else F.max(c).alias(c) for c in _LIMITS]
    # Every pair has a row, also when the table is empty.
    none = [(int(i), int(j), *[0.0] * len(_SUMS), *[None] * len(_LIMITS)) for i, j in zip(first, second, strict=True)]
    sums = finite.mapInArrow(add_up, schema).unionAll(rows.sparkSession.createDataFrame(none, schema))
    limits = [F.min(c).alias(c) if c.startswith("low") else F.max(c).alias(c) for c in _LIMITS]
    pairs = sums.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in _SUMS], *limits)
    names = F.array(*[F.lit(c) for c in columns])
    value = F.try_divide(F.expr("ab - a * b / n"), F.expr("sqrt((aa - a * a / n) * (bb - b * b / n))"))
    return pairs.select(
        F.get(names, F.col("i").cast("int")).alias("measure_a"),
        F.get(names, F.col("j").cast("int")).alias("measure_b"),
        F.col("n").cast("long").alias("n_values"),
        # Rounding can lead just past 1.
        F.when(F.expr("low_a < high_a AND low_b < high_b"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("correlation"),
    )
