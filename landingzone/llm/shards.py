"""Shards by virtual slots: records hash into thousands of slots, and a stored map sends slots to shards.

The map is small and has versions. It is drawn up from the bytes in each slot, and rebalancing edits it:
only slots that must move do, and every record follows its slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(key: str, slots: int = SLOTS) -> Column:
    """The slot of a record, which only its key and the number of slots decide."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame) -> DataFrame:
    """Rows and bytes in each slot, from columns ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def balance(held: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """A map of slots to shards 0 to ``shards - 1`` under which the shards hold nearly equal bytes.

    ``held`` has the bytes of each slot. With a ``previous`` map, a slot keeps its shard unless that shard is
    gone or holds more than its share; then its smallest slots leave until it doesn't. Free slots go, largest
    first, each to the shard that has least. All of this is about one row for each slot, never about records.
    """
    total = held.agg((F.sum("bytes") / F.lit(shards)).alias("share"))
    if previous is None:
        placed = held.withColumn("old", F.lit(None).cast("int"))
    else:
        old = previous.where(F.col("shard") < shards).select("virtual_slot", F.col("shard").alias("old"))
        placed = held.join(old, "virtual_slot", "left")
    largest_first = Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot")
    placed = (
        placed.join(F.broadcast(total))
        .withColumn("filled", F.sum("bytes").over(largest_first))
        .withColumn("old", F.when(F.col("filled") <= F.col("share"), F.col("old")))
    )
    item = F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "rows")
    lists = placed.agg(
        F.sort_array(F.collect_list(F.when(F.col("old").isNull(), item))).alias("free"),
        F.collect_list(F.when(F.col("old").isNotNull(), F.struct("old", "virtual_slot", "bytes", "rows"))).alias("kept"),
    )
    loads = f"""transform(sequence(0, {shards - 1}), s ->
        aggregate(filter(kept, k -> k.old = s), 0L, (sum, k) -> sum + k.bytes))"""
    # Each free slot goes to the first shard with the least bytes so far.
    least = "array_position(a.loads, array_min(a.loads))"
    dealt = f"""aggregate(free, named_struct('loads', {loads}, 'homes', cast(array() as array<int>)),
        (a, x) -> named_struct(
            'loads', transform(a.loads, (v, i) -> if(i = {least} - 1, v - x.less, v)),
            'homes', concat(a.homes, array(cast({least} - 1 as int)))),
        a -> a.homes)"""
    moved = "transform(free, (x, i) -> struct(x.virtual_slot, homes[i] as shard, x.rows, -x.less as bytes))"
    stayed = "transform(kept, k -> struct(k.virtual_slot, k.old as shard, k.rows, k.bytes))"
    return lists.selectExpr("free", "kept", f"{dealt} as homes").selectExpr(f"inline(concat({moved}, {stayed}))")


def store_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Write a version of the map below ``path`` and read it back."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return load_map(slot_map.sparkSession, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def place(records: DataFrame, slot_map: DataFrame, *order: str) -> DataFrame:
    """Give each record with a ``virtual_slot`` its ``shard``, and its ``slot``: its place there, from 0 without gaps.

    Places follow the virtual slots and, within one, the columns ``order``. The map has a row for each virtual
    slot, a fixed number, so every executor gets all of it.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (
        records.withColumn("within", within)
        .join(F.broadcast(begins), "virtual_slot")
        .withColumn("slot", F.col("begin") + F.col("within"))
        .drop("begin", "within")
    )
