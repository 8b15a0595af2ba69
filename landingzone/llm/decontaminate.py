"""Benchmark passages in training documents, found through an index of each shard of documents.

A window is ten consecutive words of a benchmark item; an item with fewer words, but not none, is one window. Each
shard's words go into an FM-index, all windows are searched there, and what they cover is merged into spans.
A window consists of benchmark words only, so the index leaves out runs of other words, where none can occur.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landingzone.llm.fm_index import FMIndex
from landingzone.llm.words import Words, owners, slices, split_words, text_bytes, words_of
from landingzone.operators.work import scratch_path

WINDOW = 10
SHARD_BYTES = 2 << 20
BLOCK_CHARS = 4 << 20
LOCATE_ROWS = 1 << 20
_SPANS = "array<struct<item:long,first:int,last:int,begin:long,end:long>>"
_SPAN = pa.struct([("item", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("begin", pa.int64()), ("end", pa.int64())])


Search = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Windows(NamedTuple):
    """Distinct windows as rows of symbols; ``items[bounds[i]:bounds[i + 1]]`` are the items with window ``i``."""

    vocabulary: np.ndarray
    maybe: np.ndarray
    patterns: np.ndarray
    items: np.ndarray
    bounds: np.ndarray


def windows_of(item_ids: list[int], texts: list[str | None], width: int = WINDOW) -> Windows:
    words = words_of(pa.array(texts, pa.string()))
    vocabulary = np.unique(words.hashes)
    symbols = np.searchsorted(vocabulary, words.hashes) + 2
    rows, owner = [np.zeros((0, width), np.int64)], [np.zeros(0, np.int64)]
    for i, (a, b) in enumerate(zip(words.first, words.first[1:], strict=False)):
        if b > a:
            padded = np.concatenate((np.zeros(max(0, width - (b - a)), np.int64), symbols[a:b]))
            rows.append(np.lib.stride_tricks.sliding_window_view(padded, width))
            owner.append(np.full(len(rows[-1]), item_ids[i], np.int64))
    rows, owner = np.concatenate(rows), np.concatenate(owner)
    patterns, which = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), owner], 1), axis=0)
    maybe = np.zeros(1 << 16, bool)
    maybe[(vocabulary >> np.uint64(48)).astype(np.int64)] = True
    return Windows(vocabulary, maybe, patterns, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(patterns) + 1)))


def occurrences(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item, first word and end of every occurrence of a window in a shard."""
    none = np.zeros(0, np.int64)
    if not len(windows.patterns) or not len(words.hashes):
        return none, none, none
    known = np.flatnonzero(windows.maybe[(words.hashes >> np.uint64(48)).astype(np.int64)])
    symbol = np.minimum(np.searchsorted(windows.vocabulary, words.hashes[known]), len(windows.vocabulary) - 1)
    same = windows.vocabulary[symbol] == words.hashes[known]
    known, symbol = known[same], symbol[same] + 2
    lengths = (windows.patterns > 0).sum(1)
    text = owners(words.first)[known]
    breaks = np.flatnonzero((np.diff(known) != 1) | (np.diff(text) != 0)) + 1 if len(known) else none
    edges = np.concatenate(([0], breaks, [len(known)]))
    run = np.diff(edges)
    long = np.repeat(run >= lengths.min(), run)
    if not long.any():
        return none, none, none
    # Each run that is long enough for a window stands in the index text after a separator.
    number = np.repeat(np.arange(len(run)), run)[long]
    shift = np.cumsum(np.concatenate(([1], np.diff(number) != 0)))
    place = np.arange(len(number)) + shift
    joined = np.ones(place[-1] + 1, np.int64)
    joined[place] = symbol[long]
    word_at = np.zeros(len(joined), np.int64)
    word_at[place] = known[long]
    index = FMIndex(joined)
    low, high = index.search(windows.patterns)
    found = np.flatnonzero(high > low)
    parts = [(none, none, none)]
    times = np.cumsum(high[found] - low[found])
    at = 0
    while at < len(found):
        to = max(at + 1, int(np.searchsorted(times, (times[at - 1] if at else 0) + LOCATE_ROWS, "right")))
        some = found[at:to]
        n = high[some] - low[some]
        rows = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[some], n)
        first, pattern = word_at[index.locate(rows)], np.repeat(some, n)
        by_item = windows.bounds[pattern + 1] - windows.bounds[pattern]
        entry = np.arange(by_item.sum()) - np.repeat(np.cumsum(by_item) - by_item, by_item)
        item = windows.items[entry + np.repeat(windows.bounds[pattern], by_item)]
        first = np.repeat(first, by_item)
        parts.append((item, first, first + np.repeat(lengths[pattern], by_item)))
        at = to
    item, first, last = (np.concatenate(x) for x in zip(*parts, strict=True))
    return item, first, last


def merged(item: np.ndarray, first: np.ndarray, last: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join occurrences of one item in one text that overlap or touch."""
    order = np.lexsort((first, item, text))
    item, first, last, text = item[order], first[order], last[order], text[order]
    new = np.ones(len(item), bool)
    # Windows of an item that overlap differ by less than their length, so only neighbours can join.
    new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (first[1:] > last[:-1])
    begin = np.flatnonzero(new)
    return item[begin], first[begin], np.maximum.reduceat(last, begin) if len(begin) else last, text[begin]


def find_passages(docs: DataFrame, benchmark: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``text`` of each document with ``n_words`` and ``spans``, the benchmark passages in it.

    A span has the item, its first word and the end in words, and the same in UTF-8 bytes. The benchmark, ``(item_id, text)``,
    is searched in blocks of about BLOCK_CHARS characters, so it may have any size. A null text has no words, and an item
    without an id is no item.
    """
    found, search = _passes(docs, benchmark, keep)
    return found.mapInArrow(search, found.schema)


def _passes(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...]) -> tuple[DataFrame, Search]:
    """The documents with what all blocks of the benchmark but the last find in them, and the search for the last.

    Only one block at a time is in memory. With more than one, the texts are written once, and each block adds the rows
    that it is found in to a table of hits.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "passages", uuid.uuid4().hex)
    n_blocks, blocks = _blocks(benchmark, f"{folder}/benchmark")
    found = docs.select(*keep, "text", F.lit(0).cast("long").alias("n_words"))
    no_spans = F.lit(None).cast(_SPANS).alias("spans")
    if n_blocks == 1:
        return found.select("*", no_spans), _finder(_windows(blocks), [*keep, "text"])
    numbered = found.withColumn("__row", F.monotonically_increasing_id())
    numbered.write.parquet(f"{folder}/texts")
    numbered = spark.read.schema(numbered.schema).parquet(f"{folder}/texts")
    for k in range(n_blocks - 1):
        search = _finder(_windows(blocks.where(F.col("block") == k)), ["__row"])
        hits = numbered.select("__row", "text", no_spans).mapInArrow(search, f"__row long, n_words long, spans {_SPANS}")
        hits.where(F.size("spans") > 0).select("__row", "spans").write.mode("append").parquet(f"{folder}/hits")
    hits = spark.read.schema(f"__row long, spans {_SPANS}").parquet(f"{folder}/hits")
    hits = hits.groupBy("__row").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    last = _windows(blocks.where(F.col("block") == n_blocks - 1))
    return numbered.join(hits, "__row", "left").drop("__row"), _finder(last, [*keep, "text"])


def _blocks(benchmark: DataFrame, path: str) -> tuple[int, DataFrame]:
    """The number of blocks that the benchmark takes, and its different items as a new table at ``path``, by ``block``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    # Every item counts a little more than its text, so that a block has a bounded number of them.
    size = items.agg(F.sum(F.length("text") + 8)).first()[0] or 0
    n_blocks = max(1, -(-size // BLOCK_CHARS))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)))
    items.repartition("block").write.partitionBy("block").parquet(path)
    return n_blocks, benchmark.sparkSession.read.schema(items.schema).parquet(path)


def _windows(block: DataFrame) -> Windows:
    rows = block.select("item_id", "text").collect()
    return windows_of([r.item_id for r in rows], [r.text for r in rows])


def _finder(windows: Windows, keep: list[str]) -> Search:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            for i, j in slices(bounds, SHARD_BYTES):
                words = split_words(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                item, first, last = occurrences(words, windows)
                text = np.searchsorted(words.first, first, "right") - 1
                item, first, last, text = merged(item, first, last, text)
                begin, end = words.starts[first], words.ends[last - 1]
                begin, end = (x - (bounds[i + text] - bounds[i]) for x in (begin, end))
                fields = [item, (first - words.first[text]).astype(np.int32), (last - words.first[text]).astype(np.int32), begin, end]
                own = pa.StructArray.from_arrays([pa.array(x) for x in fields], fields=list(_SPAN))
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(j - i + 1)), pa.int32()), own)
                part = batch.slice(i, j - i)
                before = part["spans"]
                if before.null_count < len(before):
                    both = [(a or []) + b for a, b in zip(before.to_pylist(), spans.to_pylist(), strict=True)]
                    spans = pa.array(both, pa.list_(_SPAN))
                columns = [part[k] for k in keep] + [pa.array(np.diff(words.first)), spans]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, "n_words", "spans"])

    return find


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of all items together, without overlaps."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def report(found: DataFrame, *keep: str) -> DataFrame:
    """For each document: its words, those inside benchmark windows, and the items they come from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            n_hit, n_items, names = [0] * len(batch), [0] * len(batch), [clean] * len(batch)
            for i in np.flatnonzero(batch["n"].to_numpy()):
                spans = batch["spans"][int(i)].as_py()
                items = sorted({str(s["item"]) for s in spans})
                n_hit[i] = sum(b - a for a, b in joined([(s["first"], s["last"]) for s in spans]))
                n_items[i], names[i] = len(items), hashlib.sha256(",".join(items).encode()).hexdigest()
            columns = [batch[k] for k in (*keep, "n_words")] + [pa.array(n_hit), pa.array(n_items), pa.array(names)]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "n_words", "n_hit", "n_items", "items_sha256"])

    thin = found.select(*keep, "n_words", "spans", F.greatest(F.size("spans"), F.lit(0)).alias("n"))
    schema = found.select(*keep, "n_words").schema.add("n_hit", "long").add("n_items", "long").add("items_sha256", "string")
    return thin.mapInArrow(count, schema).withColumn("contaminated", F.col("n_hit") > 0)


def remove_passages(docs: DataFrame, benchmark: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and ``text`` of each document without its benchmark passages; a text without any stays as it is.

    The last search and the removal share one Python process, so a task holds each text once.
    """
    found, search = _passes(docs, benchmark, keep)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in search(batches):
            hit = np.flatnonzero(pc.list_value_length(batch["spans"]).to_numpy(zero_copy_only=False))
            text = batch["text"]
            if len(hit):
                texts = text.to_pylist()
                for i in hit:
                    raw, at, parts = texts[i].encode(), 0, []
                    for begin, end in joined([(s["begin"], s["end"]) for s in batch["spans"][int(i)].as_py()]):
                        parts.append(raw[at:begin])
                        at = end
                    texts[i] = b"".join([*parts, raw[at:]]).decode()
                text = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[k] for k in keep], text], names=[*keep, "text"])

    return found.mapInArrow(clean, found.select(*keep, "text").schema)
