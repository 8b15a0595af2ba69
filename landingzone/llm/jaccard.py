"""Similarity join on word shingles by chosen paths.

Each text is the set of its runs of five words. Sets walk down random trees: a node picks one or two sampled tokens
(coordinates of a MinHash signature), and sets go on together only while they share them. Similar sets meet at a
leaf with good odds in every tree, others hardly ever. Leaves that many sets reach are split further, and there are as
many trees as the wanted recall takes. Leaves are compared by brute force, in blocks where many sets still meet, and all
links are verified on the shingles themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landingzone.llm.components import connected
from landingzone.llm.words import mix, shingles, slices, split_words, text_bytes

WIDTH = 5
LEAST = 0.8
TOKENS = 64
# Of the pairs with a similarity of just LEAST, so many meet at the deepest leaves of some tree.
RECALL = 0.98
DEPTH = 3
DEEPEST = 6
# A signature's estimate may fall this far below the similarity (over three standard deviations) and still count.
SLACK = 0.17
BLOCK = 512
BATCH_BYTES = 1 << 19


def meeting_odds(depth: int, similarity: float = LEAST) -> float:
    """How likely two sets are still together somewhere at a depth of one tree; see :func:`descend`."""
    odds = 1.0
    for _ in range(depth):
        apart = 1 - similarity * odds
        odds = 1 - 0.75 * apart - 0.25 * apart**2
    return odds


TREES = math.ceil(math.log(1 - RECALL) / math.log(1 - meeting_odds(DEEPEST)))
_DRAW = np.random.default_rng(3)
_FACTORS = _DRAW.integers(1, 1 << 32, TOKENS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _DRAW.integers(0, 1 << 32, TOKENS, dtype=np.uint32)


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices ``(i, j)`` of the texts with their distinct shingles as 48-bit values, where each set begins, and a key of each set.

    A text without words has an empty set and a key of its characters, so only equal ones count as the same.
    """
    data, bounds = text_bytes(column)
    for i, j in slices(bounds, BATCH_BYTES):
        for a in range(i, j, 1 << 15):
            b = min(j, a + (1 << 15))
            part, own = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
            value, text = shingles(split_words(part, own), width)
            value = text.astype(np.uint64) << np.uint64(48) | value >> np.uint64(16)
            value.sort()
            value = value[np.concatenate(([True], value[1:] != value[:-1]))] if len(value) else value
            first = np.searchsorted(value, np.arange(b - a + 1, dtype=np.uint64) << np.uint64(48))
            value &= np.uint64((1 << 48) - 1)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(value + np.uint64(1)), dtype=np.uint64)))
            key = mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))
            for k in np.flatnonzero(np.diff(first) == 0):
                key[k] = hash_bytes(part[own[k] : own[k + 1]])
            yield a, b, value, first, key.view(np.int64)


def hash_bytes(data: np.ndarray) -> np.uint64:
    place = np.arange(1, len(data) + 1, dtype=np.uint64)
    return mix(np.array([mix(place * np.uint64(257) + data).sum(dtype=np.uint64) + np.uint64(len(data))]))[0]


def signatures(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of sets that aren't empty."""
    low = mix(value).astype(np.uint32)
    out = np.empty((len(first) - 1, TOKENS), np.uint32)
    for k in range(TOKENS):
        out[:, k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], first[:-1])
    return out


def descend(row: np.ndarray, node: np.ndarray, tokens: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Row of ``tokens`` and node of every path that goes on from the given nodes for some levels.

    A node goes on with one token, and every fourth node with two: on average 1.25, so that sets with a similarity
    of 0.8 stay together on one branch, on average, at every depth.
    """
    for _ in range(levels):
        twice = (node >> np.uint64(20)) % np.uint64(4) == 0
        row, second = np.concatenate((row, row[twice])), np.concatenate((np.zeros(len(row), bool), np.ones(twice.sum(), bool)))
        node = np.concatenate((node, node[twice]))
        pick = (np.where(second, node >> np.uint64(40), node >> np.uint64(50)) % np.uint64(TOKENS)).astype(np.int64)
        node = mix(node * np.uint64(31) + (pick.astype(np.uint64) << np.uint64(33)) + second.astype(np.uint64)) ^ tokens[row, pick]
        node = mix(node + np.uint64(1))
    return row, node


def leaves(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and leaf of every path that the sets take down the trees."""
    row = np.repeat(np.arange(len(tokens)), TREES)
    root = mix(np.tile(np.arange(1, TREES + 1, dtype=np.uint64), len(tokens)) * np.uint64(0x9E3779B97F4A7C15))
    row, node = descend(row, root, tokens, DEPTH)
    return row, node.view(np.int64)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let the sets of large leaves go on to the deepest ones. The short form of a signature tells its tokens apart."""
    for batch in batches:
        if len(batch):
            tokens = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint8).reshape(len(batch), -1)
            row, node = descend(np.arange(len(batch)), batch["leaf"].to_numpy().view(np.uint64), tokens, DEEPEST - DEPTH)
            columns = [batch[c].take(pa.array(row)) for c in ("set", "bits")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(node.view(np.int64))], names=["set", "bits", "leaf"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, value, first, key in shingle_sets(batch["text"]):
            some = np.diff(first) > 0
            paths, short = [None] * (j - i), [None] * (j - i)
            if some.any():
                tokens = signatures(value, first[np.concatenate((some, [True]))])
                row, leaf = leaves(tokens)
                order = np.argsort(row, kind="stable")
                split = np.split(leaf[order], np.searchsorted(row[order], np.arange(1, len(tokens))))
                bits = ((tokens * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
                for k, where in enumerate(np.flatnonzero(some)):
                    paths[where], short[where] = split[k], bits[k].tobytes()
            columns = [batch["doc_id"].slice(i, j - i), pa.array(key), pa.array(short, pa.binary()), pa.array(paths, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "set", "bits", "paths"])


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the smallest place that links ``a - b`` connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def in_blocks(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Copy the sets of a group to the pairs of blocks that compare them all; most groups are one block.

    Adds ``block``, a set's own, and ``pair``, the two blocks that meet.
    """
    blocks = F.ceil(F.col(size) / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("set"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.least(k, own).cast("long") * (1 << 31) + F.greatest(k, own))
    rows = rows.select("*", own.alias("block"), F.explode(pairs).alias("pair"))
    return rows.repartition(group, "pair").sortWithinPartitions(group, "pair", "set")


def _runs(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """Whole groups of sorted rows, as many as a batch brings at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = [batch[c].to_numpy() for c in (group, "pair")]
        starts = np.flatnonzero((keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])) + 1
        if held and any(held[-1][c][-1] != batch[c][0] for c in (group, "pair")):
            yield pa.Table.from_batches(held)
            held = []
        if len(starts):
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held = []
        held.append(batch.slice(starts[-1] if len(starts) else 0))
    if held:
        yield pa.Table.from_batches(held)


def meet_at_leaves(least: float):
    """Links between sets at one leaf whose signatures are alike: each set with the first of its kind there."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, "leaf"):
            leaf, pair, own, key = (table[c].to_numpy() for c in ("leaf", "pair", "block", "set"))
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(len(key), -1)
            one_block = (pair >> 31) == (pair & ((1 << 31) - 1))
            left, right, at = [], [], np.arange(len(key))
            for shift in range(1, len(key)):
                at = at[at < len(key) - shift]
                at = at[(leaf[at] == leaf[at + shift]) & (pair[at] == pair[at + shift])]
                if not len(at):
                    break
                a = at[one_block[at] | (own[at] != own[at + shift])]
                a = a[(bits[a] == bits[a + shift]).mean(1) >= least]
                left.append(a)
                right.append(a + shift)
            if left and sum(map(len, left)):
                root = local_components(len(key), np.concatenate(left), np.concatenate(right))
                linked = np.flatnonzero(root != np.arange(len(key)))
                yield pa.RecordBatch.from_arrays([pa.array(key[linked]), pa.array(key[root[linked]])], names=["a", "b"])

    return meet


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of the membership matrix, some columns at a time."""
    value, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total, width = np.zeros((len(sets), len(sets))), 4096
    for at in range(0, len(value), width):
        i, j = np.searchsorted(column, [at, at + width])
        member = np.zeros((len(sets), width), np.float32)
        member[row[i:j], column[i:j] - at] = 1
        total += member @ member.T
    return total


def _verify(least: float):
    """For each set of a group: how many others are similar, and the first set that such links lead to."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, "root"):
            keys = np.stack([table[c].to_numpy() for c in ("root", "pair", "set")])
            group = np.cumsum(np.concatenate(([0], (keys[:2, 1:] != keys[:2, :-1]).any(0))))
            new = np.concatenate(([True], (keys[2, 1:] != keys[2, :-1]) | (group[1:] != group[:-1])))
            table, keys, group = table.filter(pa.array(new)), keys[:, new], group[new]
            own, values = table["block"].to_numpy(), table["shingles"].to_pylist()
            rows = []
            for part in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
                sets = [np.frombuffer(values[i], np.uint64) for i in part]
                size = np.array([len(s) for s in sets])
                both = overlaps(sets)
                near = both >= least * (size[:, None] + size - both) - 1e-6
                pair, block = keys[1, part[0]], own[part]
                near &= (pair >> 31 == pair & ((1 << 31) - 1)) | (block[:, None] != block)
                np.fill_diagonal(near, False)
                root = local_components(len(part), *np.nonzero(near))
                rows.append((keys[2, part], near.sum(1), keys[2, part][root]))
            columns = [pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "n_links", "b"])

    return verify


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of texts whose set is the wanted one; another text under the same id is not."""
    for batch in batches:
        wanted = batch["set"].to_numpy()
        for i, j, value, first, key in shingle_sets(batch["text"]):
            same = np.flatnonzero(key == wanted[i:j])
            held = pa.array([value[first[k] : first[k + 1]].tobytes() for k in same], pa.binary())
            columns = [batch[c].take(pa.array(same + i)) for c in ("set", "root", "n")] + [held]
            yield pa.RecordBatch.from_arrays(columns, names=["set", "root", "n", "shingles"])


def similar_documents(docs: DataFrame, folder: str, least: float = LEAST) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    Texts with a Jaccard similarity of at least ``least`` are linked, and linked texts are one class, named by its smallest
    id. ``n_links`` counts the other texts a text is linked to, equal sets of shingles once. A text of fewer than five
    words is one shingle; one without words (null counts as empty) is only like texts of the same characters. ``folder`` is
    new and shared by all executors; intermediate tables are written there.
    """
    spark = docs.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = kept(docs.mapInArrow(_describe, "doc_id long, set long, bits binary, paths array<long>"), "described")
    # Equal sets become one before they are joined; all their rows have the same signature.
    distinct = described.where("bits is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    distinct = kept(distinct, "distinct")
    first = described.where("bits is not null").dropDuplicates(["set"])
    met = kept(first.select("set", "bits", F.explode(F.array_distinct("paths")).alias("leaf")), "leaves")
    shared = kept(met.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    large = F.col("n") > BLOCK
    # As a table of their own their size is known, so that all leaves only move where the large ones are too many to send.
    crowded = met.join(kept(shared.where(large).select("leaf"), "large"), "leaf").select("set", "bits", "leaf")
    deep = kept(crowded.mapInArrow(_split, met.schema), "deep-leaves")
    deep_shared = kept(deep.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1"), "deep-shared")
    # Shared leaves and groups grow with the documents, so no executor gets all of them, however few they are now.
    met = met.unionByName(deep).join(shared.where(~large).unionByName(deep_shared).hint("merge"), "leaf")
    candidates = in_blocks(met, "leaf", "n").select("leaf", "pair", "block", "set", "bits")
    stars = connected(candidates.mapInArrow(meet_at_leaves(least - SLACK), "a long, b long"), f"{folder}/candidates")

    sizes = kept(stars.groupBy("root").agg((F.count("*") + 1).alias("n")), "sizes")
    groups = stars.select(F.col("node").alias("set"), "root").unionByName(sizes.select(F.col("root").alias("set"), "root"))
    groups = kept(groups.join(sizes, "root").join(distinct.select("set", "doc_id"), "set"), "groups")
    texts = docs.join(groups.withColumnRenamed("doc_id", "id").hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")))
    sets = texts.select("text", "set", "root", "n").mapInArrow(_gather, "set long, root long, n long, shingles binary")
    verified = in_blocks(sets, "root", "n").select("root", "pair", "block", "set", "shingles")
    links = kept(verified.mapInArrow(_verify(least), "a long, n_links long, b long"), "links")

    roots = connected(links.select("a", "b"), f"{folder}/classes")
    counts = links.groupBy(F.col("a").alias("set")).agg(F.sum("n_links").alias("n_links"))
    named = distinct.join(counts, "set", "left").join(roots.withColumnRenamed("node", "set"), "set", "left")
    named = kept(named.select("set", "doc_id", F.coalesce("root", "set").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "named")
    heads = kept(named.groupBy("root").agg(F.min("doc_id").alias("class_id")), "heads")
    classes = kept(named.join(heads, "root").select("set", "class_id", "n_links"), "by_set")
    wordless = described.where("bits is null").groupBy("set").agg(F.min("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    classes = kept(classes.unionByName(wordless), "all_sets")
    return described.select("doc_id", "set").join(classes, "set").select("doc_id", "class_id", "n_links")
