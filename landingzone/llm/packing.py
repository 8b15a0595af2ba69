"""Documents packed into fixed-length token sequences by minimum bin slack.

A document becomes token ids and an end id. As many whole sequences as fit are cut from its front; what remains is
packed with other remainders. For each sequence the longest remainder left sets the space to fill, and a subset-sum
table kept as the bits of one integer finds the remainders that fill it best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landingzone.llm.tokens import Vocabulary, encoder

CAPACITY = 2048
END_ID = 1
POOL = 8192
DOCS_PER_TASK = 20_000
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` of each document. Null text is empty and has only the end id.

    The name of a special token in a text is that token, as the vocabulary's own library reads it.
    """
    schema = PIECE + (", ids array<int>" if with_ids else "")
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(vocabulary, special=True)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*ids_of(text.as_py() or ""), END_ID], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    row = (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
                    rows.append((*row, piece) if with_ids else row)
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, schema)


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that they come closest to ``room`` without passing it.

    Bit ``s`` of ``reach`` says that some selection has the sum ``s``. Counts are split into powers of two, and each step
    keeps the bits before it, from which the selection is read back.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reach >> room:
            times = min(times, left)
            steps.append((length, times, reach))
            reach = (reach | reach << (length * times)) & mask
            left, times = left - times, times * 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            taken[length] = taken.get(length, 0) + times
    return taken


def fill(lengths: list[int], capacity: int = CAPACITY) -> Iterator[list[int]]:
    """Groups of the places in ``lengths``; each group fits into one sequence."""
    places: dict[int, list[int]] = {}
    for place in range(len(lengths) - 1, -1, -1):
        places.setdefault(lengths[place], []).append(place)
    counts = {n: len(p) for n, p in places.items()}

    def take(length: int, times: int) -> list[int]:
        counts[length] -= times
        if not counts[length]:
            del counts[length]
        return [places[length].pop() for _ in range(times)]

    for longest in sorted(places, reverse=True):
        while longest in counts:
            group = take(longest, 1)
            for length, times in best_fill(counts, capacity - longest).items():
                group += take(length, times)
            yield group


def pack(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents, each with its ``sequence_id`` and its ``offset`` there.

    Pieces are dealt out by a hash and packed in pools of POOL, so a task holds one pool whatever the table's size.
    """
    pieces = cut(docs, vocabulary, capacity, with_ids)
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    key = ["ids_crc32", "doc_id", "start"]
    dealt = pieces.repartition(1 + docs.count() // DOCS_PER_TASK, *key).sortWithinPartitions(*key)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for pool in pools(batches):
            lengths = pool["length"].to_pylist()
            sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for group in fill(lengths, capacity):
                at = 0
                for piece in group:
                    sequence[piece], offset[piece] = number, at
                    at += lengths[piece]
                number += 1
            pool = pool.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from pool.combine_chunks().to_batches()

    return dealt.mapInArrow(place, schema)


def pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of up to POOL rows."""
    held, rows = [], 0
    for batch in batches:
        for at in range(0, len(batch), POOL):
            part = batch.slice(at, POOL)
            if rows + len(part) > POOL:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
            held.append(part)
            rows += len(part)
    if rows:
        yield pa.Table.from_batches(held)


def sequences(pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """The token ids of each sequence, from pieces that carry their ``ids``, padded to ``capacity``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.flatten(F.transform(parts, lambda p: p["ids"]))
    padded = F.concat(ids, F.array_repeat(F.lit(pad_id), F.lit(capacity) - F.size(ids)))
    return pieces.groupBy("sequence_id").agg(padded.alias("ids"))
