"""Bounded samples to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _spot(key: str) -> Column:
    """A place in [0, 1) that only the key decides."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sampled_by(rows: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """About ``most`` rows of each group, the same in every run. There are few groups, such as languages."""
    counts = {r[group]: r["count"] for r in rows.groupBy(group).count().collect()}
    share = F.lit(1.0)
    for value, n in counts.items():
        if n > most:
            share = F.when(F.col(group) == value, F.lit(most / n)).otherwise(share)
    return rows.where(_spot(key) < share)
