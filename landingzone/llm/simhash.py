"""Near-duplicate documents by 64-bit similarity fingerprints and an index of their bytes by position.

A fingerprint has one bit for the majority of each hash bit over a text's runs of three words. Two fingerprints that
differ in at most two bits differ in at most two of their eight bytes, so at least six bytes agree by position. The index
posts every fingerprint under its bytes by position, six at a time: one list for each choice of the two positions left
out. A list therefore holds just those fingerprints whose tally of shared bytes reaches the guaranteed minimum, and at
most 65536 different ones, whatever the data: all that can still vary are two bytes. Inside a list, partners are looked
up by the bits that may differ, which takes time in proportion to the list and never forms all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from landingzone.llm.components import connected

WIDTH = 3
SEED = 42
POSTINGS_PER_TASK = 2_000_000
_CHUNK = 1 << 20
_GAP = re.compile(rb"[ \t-\r]")

# The pairs of byte positions that a list leaves out; its fingerprints agree in the other six.
LEFT_OUT = list(combinations(range(8), 2))


def word_run_hashes(text: bytes, width: int = WIDTH) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``width`` words, some text at a time; a shorter text is one run.

    Words are what stands between ASCII white space; A-Z count as a-z.
    """
    words: list[bytes] = []
    at, runs = 0, 0
    while at < len(text):
        gap = _GAP.search(text, at + _CHUNK)
        end = gap.start() if gap else len(text)
        words = words[max(0, len(words) - width + 1) :] + text[at:end].lower().split()
        found = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, found, repeat(SEED)), np.uint64)
        runs += len(hashes)
        yield hashes
        at = end
    if words and not runs:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """The bits that are set in over half of the text's hashes; 0 for a text without words."""
    ones, n = np.zeros(64, np.int64), 0
    for hashes in word_run_hashes(text, width):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones, n = ones + bits.sum(0, dtype=np.int64), n + len(hashes)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text.as_py() or b"") for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "bits"])


def _free(left_out: tuple[int, int]) -> int:
    return sum(0xFF << 8 * k for k in left_out)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def postings(fingerprints: DataFrame) -> DataFrame:
    """The index: each of the different fingerprints ``bits`` in its list of each kind, by its six shared bytes."""
    lists = [
        F.struct(F.lit(k).alias("kind"), F.col("bits").bitwiseAND(F.lit(_signed(~_free(pair) & (1 << 64) - 1))).alias("shared"))
        for k, pair in enumerate(LEFT_OUT)
    ]
    return fingerprints.select("bits", F.inline(F.array(*lists)))


def _differences(kind: int) -> np.ndarray:
    """What may stand between two linked fingerprints of a list: one bit or two.

    Pairs that share seven bytes meet in seven lists and are looked for in one: that with the next position left out.
    """
    i, j = LEFT_OUT[kind]
    one = [[1 << 8 * k + b for b in range(8)] for k in (i, j)]
    found = [a | b for a in one[0] for b in one[1]]
    for k, bits in ((i, one[0]), (j, one[1])):
        if {i, j} == {k, (k + 1) % 8}:
            found += bits + [a | b for a, b in combinations(bits, 2)]
    return np.array(found, np.uint64)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the lists of a task: ``a`` and ``b`` differ in one or two bits."""
    held = [np.stack([batch[c].to_numpy() for c in ("kind", "shared", "bits")]) for batch in batches if len(batch)]
    if not held:
        return
    rows = np.concatenate(held, 1)
    alone = np.ones(rows.shape[1] + 1, bool)
    alone[1:-1] = (rows[:2, 1:] != rows[:2, :-1]).any(0)
    rows = rows[:, ~(alone[1:] & alone[:-1])]
    for kind in np.unique(rows[0]):
        bits = np.sort(rows[2, rows[0] == kind].view(np.uint64))
        for difference in _differences(int(kind)):
            partner = bits ^ difference
            at = np.minimum(np.searchsorted(bits, partner), len(bits) - 1)
            met = (bits[at] == partner) & (bits < partner)
            if met.any():
                yield pa.RecordBatch.from_arrays([pa.array(x[met].view(np.int64)) for x in (bits, partner)], names=["a", "b"])


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, its fingerprint ``bits``, and ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked; a component is named by the smallest id that
    links lead to. Null text counts as empty, and texts without words have the fingerprint 0, which links like any other.
    Repeated rows stay; a row without an id takes part and has the component of its text. ``folder`` is new and shared by
    all executors; intermediate tables are written there.
    """
    spark = docs.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    marked = kept(texts.mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    distinct = kept(marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct")
    tasks = 1 + distinct.count() * len(LEFT_OUT) // POSTINGS_PER_TASK
    tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lists = postings(distinct.select("bits")).repartition(tasks, "kind", "shared").sortWithinPartitions("kind", "shared")
    roots = connected(lists.mapInArrow(_link, "a long, b long"), f"{folder}/links").withColumnRenamed("node", "bits")
    # Fingerprints grow with the documents, so no executor gets all of them, however few they are now.
    named = kept(distinct.join(roots.hint("merge"), "bits", "left").withColumn("root", F.coalesce("root", "bits")), "named")
    heads = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = kept(named.join(heads.hint("merge"), "root").select("bits", "component_id"), "classes")
    return marked.join(classes.hint("merge"), "bits").select("doc_id", "bits", "component_id")


def hex_digits(bits: str | Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
