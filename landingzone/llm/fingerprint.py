"""Fingerprints whose agreement tells how alike two texts are under edits.

All texts take the same random walk: at step ``j`` a text writes down the character run at its pointer, and a
random bit that only ``j`` and that run decide says whether the pointer moves on. After an insertion or deletion
two walks soon meet again, so edit distance becomes Hamming distance between what they wrote. A fingerprint
samples that string at positions that only its length decides: for each of ``SAMPLES`` places, the step with
the smallest random rank. The share of equal samples estimates one minus the Hamming distance by length.

Bands of samples find candidates for near copies, and the fingerprints themselves verify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landingzone.llm.components import connected
from landingzone.llm.jaccard import in_blocks, meet_at_leaves
from landingzone.llm.words import mix, slices, text_bytes

SAMPLES = 128
RUN = 4
PERIOD = 1 << 12
BATCH_BYTES = 6 << 20


@lru_cache(maxsize=1)
def _coins() -> np.ndarray:
    """Whether the pointer moves, by step (they repeat after PERIOD) and written symbol."""
    return np.random.default_rng(11).integers(0, 2, (PERIOD, 256), dtype=np.uint8)


@lru_cache(maxsize=8)
def _turns(octave: int) -> dict[int, np.ndarray]:
    """The places that each step below ``2 ** octave`` takes over, since no step before has a smaller rank."""
    turns: dict[int, list[int]] = {}
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    place = np.arange(SAMPLES, dtype=np.uint64)
    width = 1 << 12
    for at in range(0, 1 << octave, width):
        step = np.arange(at, min(at + width, 1 << octave), dtype=np.uint64)
        rank = mix(mix(step + np.uint64(1))[:, None] ^ mix(place + np.uint64(1 << 40)))
        best = np.minimum.accumulate(np.concatenate((lowest[None], rank)), 0)
        for s, p in zip(*np.nonzero(best[1:] < best[:-1]), strict=True):
            turns.setdefault(at + int(s), []).append(int(p))
        lowest = best[-1]
    return {s: np.array(p) for s, p in turns.items()}


def points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def fingerprints(texts: list[np.ndarray]) -> np.ndarray:
    """One row of ``SAMPLES`` bytes for each text, given as code points. An empty text has zeros, no other text has any."""
    size = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-size, kind="stable")
    out = np.zeros((len(texts), SAMPLES), np.uint8)
    order = order[: int((size > 0).sum())]
    if not len(order):
        return out
    code = np.concatenate([np.concatenate((texts[i], np.zeros(RUN, np.uint32))) for i in order])
    run = np.zeros(len(code) - RUN + 1, np.uint32)
    for k in range(RUN):
        run = run * np.uint32(0x01000193) + code[k : len(code) - RUN + 1 + k]
    run = (run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    symbol = (run >> np.uint32(24)).astype(np.uint8)
    symbol[symbol == 0] = 1
    end = np.cumsum(size[order] + RUN) - RUN
    at = end - size[order]
    live = np.arange(len(order))
    held = np.zeros((len(order), SAMPLES), np.uint8)
    coins = _coins()
    steps = int(size.max()) * 3 + 64
    turns = _turns(max(12, int(steps).bit_length()))
    limit = end
    for j in range(steps):
        seen = symbol[at]
        if (places := turns.get(j)) is not None:
            # A walk that has ended writes nothing more.
            on = at < limit
            held[live[on][:, None], places] = seen[on][:, None]
        at = at + coins[j % PERIOD][seen]
        if j % 32 == 31:
            on = at < limit
            if not on.all():
                live, at, limit = live[on], at[on], limit[on]
                if not len(live):
                    break
            continue
        np.minimum(at, limit, out=at)
    out[order] = held
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row."""
    return (a == b).mean(1)


def fingerprint(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of each document with the ``fingerprint`` of its text in hexadecimal. Null counts as empty."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds = text_bytes(batch["__text"])
            for i, j in slices(bounds, BATCH_BYTES):
                prints = fingerprints([points(t or "") for t in batch["__text"].slice(i, j - i).to_pylist()])
                columns = [batch[k].slice(i, j - i) for k in keep] + [pa.array([p.tobytes().hex() for p in prints])]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, "fingerprint"])

    schema = docs.select(*keep).schema.add("fingerprint", "string")
    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(walk, schema)


def near_copies(prints: DataFrame, folder: str, least: float = 0.8, bands: int = 24, width: int = 5) -> DataFrame:
    """The class of each different ``fingerprint`` (as bytes): texts whose fingerprints agree in at least ``least`` of their
    samples are linked, and ``class_id`` is the smallest ``doc_id`` that links lead to.

    A band is the values of ``width`` sampled places. Two fingerprints that share one are candidates, and all fingerprints
    of a band are compared; a band of many is dealt out in blocks, so that no task gets it whole. At a likeness of 0.8 a
    pair shares no band once in 14,000 times. ``folder`` is new and shared by all executors.
    """
    spark = prints.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    own = F.xxhash64("fingerprint").alias("set")
    distinct = kept(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).select(own, "fingerprint", "doc_id"), "distinct")
    draw = np.random.default_rng(5)
    picks = [sorted(draw.choice(SAMPLES, width, replace=False)) for _ in range(bands)]
    keys = [F.xxhash64(F.lit(n), *[F.substring("fingerprint", int(p) + 1, 1) for p in pick]) for n, pick in enumerate(picks)]
    banded = distinct.select("set", F.explode(F.array(*keys)).alias("leaf"))
    shared = banded.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
    # Shared bands grow with the documents, so no executor gets all of them, however few they are now.
    met = kept(banded.join(shared.hint("merge"), "leaf"), "met")
    met = met.join(distinct.select("set", F.col("fingerprint").alias("bits")).hint("merge"), "set")
    candidates = in_blocks(met, "leaf", "n").select("leaf", "pair", "block", "set", "bits")
    roots = connected(candidates.mapInArrow(meet_at_leaves(least), "a long, b long"), f"{folder}/links")
    named = distinct.join(roots.withColumnRenamed("node", "set").hint("merge"), "set", "left")
    named = kept(named.select("fingerprint", "doc_id", F.coalesce("root", "set").alias("root")), "named")
    heads = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return kept(named.join(heads.hint("merge"), "root").select("fingerprint", "class_id"), "classes")
