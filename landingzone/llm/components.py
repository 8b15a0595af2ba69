"""Connected components of links that may not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, folder: str) -> DataFrame:
    """For each node of the links ``(a, b)`` but the smallest of its component: ``node`` and that smallest one, ``root``.

    Links turn into stars: every node hands its larger neighbours, then its smaller ones, to its smallest neighbour,
    until nothing changes. Each round is written below ``folder``, so a lost executor costs one round, and no step needs the
    links of one node together: the smallest neighbours are read back and joined, and Spark can split a large join key.
    """
    spark, step = links.sparkSession, 0

    def kept(rows: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        rows.write.parquet(f"{folder}/{step}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{step}")

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = kept(links.where("a != b").select(larger, smaller).distinct())
    before, now = None, state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = kept(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        up = kept(up)
        least = kept(up.groupBy("a").agg(F.min("b").alias("least")))
        down = up.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = kept(down.unionByName(least.withColumnRenamed("least", "b")).distinct())
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
