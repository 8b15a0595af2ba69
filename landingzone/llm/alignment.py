"""Token ids of two tokenizers aligned by the bytes they cover, and how often each pair of ids ends together.

Each pair of ids has an inverted index: for every chunk of documents a compressed bitmap of those that hold the pair, and
bitmaps for the binary digits of how many more times they do. Counting the bits gives a pair's documents and links. The
bitmaps then take the pair's count back to the documents, where the counts of all their links are added up. So only one
row for each pair and chunk moves between tasks, never a row for each link, and a very common pair is a few bitmaps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landingzone.llm.tokens import Vocabulary, byte_level_tokens, encoder, read_file, read_vocabulary
from landingzone.llm.words import slices, text_bytes

SLICE_BYTES = 1 << 20
SLICE_DOCS = 4096
CHUNK_LINKS = 3_000_000
CHUNK_DOCS = 1 << 16
_B_IDS = 1 << 20

_DOCUMENT = "place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
_POSTING = "id_a int, id_b int, plane int, dense boolean, docs binary"
_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
_ENCODED = pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in f"{_DOCUMENT}, {_POSTING}".split(", "))])


class Tokenizers(NamedTuple):
    """A byte-level vocabulary (A) and a sentence-piece model (B)."""

    a: Vocabulary
    b: bytes


def read_tokenizers(folder: str | None = None) -> Tokenizers:
    """``byte_bpe_50k`` and ``piece_bpe_32k.model`` of a folder, by default the one that TOKENIZER_DIR names."""
    return Tokenizers(read_vocabulary(folder), read_file("piece_bpe_32k.model", folder))


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


class Encoders:
    """Both encoders with the bytes of their ids, loaded once for each Python process."""

    def __init__(self, tokenizers: Tokenizers) -> None:
        self.a = encoder(tokenizers.a, special=False)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.b)
        tokens = byte_level_tokens(tokenizers.a), [_piece_bytes(self.b, i) for i in range(self.b.get_piece_size())]
        self.bytes_a, self.bytes_b = (pa.array(x, pa.binary()) for x in tokens)
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in x]) for x in tokens)
        # Each id in decimal, followed by a comma, by a bar or by a semicolon.
        most = max(map(len, tokens))
        self.decimals = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(most)], pa.binary())
        self.most = most


@lru_cache(maxsize=1)
def _encoders(tokenizers: Tokenizers) -> Encoders:
    return Encoders(tokenizers)


def _joined(tokens: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The bytes of all ids in a row, and where each id's bytes begin there."""
    taken = tokens.take(pa.array(ids))
    _, bounds, data = taken.buffers()
    return memoryview(data or b"").cast("B"), np.frombuffer(bounds, np.int32)[: len(ids) + 1]


class Aligned(NamedTuple):
    """For some texts: their numbers of A ids, B ids and groups, the digests of their groups, and all links."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    digests: list[str]
    text: np.ndarray
    id_a: np.ndarray
    id_b: np.ndarray


def align_texts(texts: list[str], tools: Encoders) -> Aligned:
    """Encode texts with both tokenizers and link the ids whose bytes end together.

    A text that is empty, or that either tokenizer doesn't give back byte for byte (after one leading space), has no ids.
    """
    whole = [b" " + text.encode() for text in texts]
    ids = []
    by_a, by_b = [tools.a(" " + text) if text else [] for text in texts], tools.b.encode(texts, num_threads=1)
    for found, tokens in ((by_a, tools.bytes_a), (by_b, tools.bytes_b)):
        counts = np.array([len(x) for x in found])
        flat = np.fromiter((i for x in found for i in x), np.int64, counts.sum())
        data, bounds = _joined(tokens, flat)
        ends = bounds[np.cumsum(counts)]
        sound = [data[i:j] == w for i, j, w in zip([0, *ends], ends, whole, strict=False)]
        ids.append((flat, counts, np.array(sound, bool)))
    sound = ids[0][2] & ids[1][2]
    (a, n_a), (b, n_b) = ((flat[np.repeat(sound, counts)], np.where(sound, counts, 0)) for flat, counts, _ in ids)

    # Both run over the same bytes now, so one count of bytes serves all texts.
    end_a, end_b = np.cumsum(tools.lengths_a[a]), np.cumsum(tools.lengths_b[b])
    at = np.searchsorted(end_b, end_a)
    last_a = np.flatnonzero(end_b[at] == end_a) if len(a) else at
    last_b = at[last_a]
    text = np.repeat(np.arange(len(texts)), n_a)[last_a]
    n_groups = np.bincount(text, minlength=len(texts))

    # The ids of each group, first A's and then B's, each with the mark that follows it.
    group_a, group_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
    shown = np.empty(len(a) + len(b), np.int64)
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[last_a], mark_b[last_b] = tools.most, 2 * tools.most
    shown[np.arange(len(a)) + np.concatenate(([0], last_b + 1))[group_a]] = a + mark_a
    shown[np.arange(len(b)) + (last_a + 1)[group_b]] = b + mark_b
    data, bounds = _joined(tools.decimals, shown)
    ends = bounds[np.cumsum(n_a + n_b)]
    # The last group's semicolon is left off.
    digests = [hashlib.sha256(data[i : j - 1]).hexdigest() if i < j else "" for i, j in zip([0, *ends], ends, strict=False)]
    return Aligned(n_a, n_b, n_groups, digests, text, a[last_a], b[last_b])


def _bitmaps(pair: np.ndarray, place: np.ndarray, docs: int) -> Iterator[tuple[np.ndarray, bool, pa.Array]]:
    """For each pair, sorted, the documents of a chunk that hold it: their places as 16-bit numbers, or bits if shorter."""
    if not len(pair):
        return
    bounds = np.concatenate(([0], np.flatnonzero(pair[1:] != pair[:-1]) + 1, [len(pair)]))
    size, own = np.diff(bounds), pair[bounds[:-1]]
    dense = size * 16 > docs + 7
    ends = np.concatenate(([0], np.cumsum(2 * size[~dense]))).astype(np.int32)
    places = place[~np.repeat(dense, size)].astype("<u2")
    yield own[~dense], False, pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(places)])
    packed = []
    for k in np.flatnonzero(dense):
        bits = np.zeros(docs, bool)
        bits[place[bounds[k] : bounds[k + 1]]] = True
        packed.append(np.packbits(bits).tobytes())
    yield own[dense], True, pa.array(packed, pa.binary())


def index_links(pair: np.ndarray, place: np.ndarray, docs: int) -> Iterator[dict]:
    """The bitmaps of a chunk's links. Plane 0 has the documents that hold a pair, plane k the (k - 1)th binary digit of
    how many more times they hold it."""
    held, more = np.unique(pair * CHUNK_DOCS + place, return_counts=True)
    pair, place, more = held // CHUNK_DOCS, held % CHUNK_DOCS, more - 1
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        own = (more >> (plane - 1) & 1).astype(bool) if plane else slice(None)
        for pairs, dense, bitmaps in _bitmaps(pair[own], place[own], docs):
            n = len(pairs)
            ids = (pairs // _B_IDS).astype(np.int32), (pairs % _B_IDS).astype(np.int32)
            yield {"id_a": ids[0], "id_b": ids[1], "plane": np.full(n, plane, np.int32), "dense": np.full(n, dense), "docs": bitmaps}


def _encode(tokenizers: Tokenizers):
    """Rows of two kinds: one for each document, and the bitmaps of each chunk of documents."""

    def rows(chunk: int, columns: dict) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        filled = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _ENCODED]
        return pa.RecordBatch.from_arrays([pa.array(np.full(n, chunk)), *filled], names=["chunk", *_ENCODED.names])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, chunk = _encoders(tokenizers), TaskContext.get().partitionId() << 32
        links: list[tuple[np.ndarray, np.ndarray]] = []
        docs = 0

        def indexed() -> Iterator[pa.RecordBatch]:
            for columns in index_links(*map(np.concatenate, zip(*links, strict=True)), docs) if links else ():
                yield rows(chunk, columns)

        for batch in batches:
            for i, j in slices(text_bytes(batch["text"])[1], SLICE_BYTES):
                for at in range(i, j, SLICE_DOCS):
                    part = batch.slice(at, min(j - at, SLICE_DOCS))
                    found = align_texts(part["text"].fill_null("").to_pylist(), tools)
                    place = np.arange(docs, docs + len(part), dtype=np.int32)
                    counts = {"n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "groups_sha256": found.digests}
                    yield rows(chunk, {"place": place, "doc_id": part["doc_id"], **counts})
                    links.append((found.id_a * _B_IDS + found.id_b, place[found.text]))
                    docs += len(part)
                    if docs > CHUNK_DOCS - SLICE_DOCS or sum(len(x) for x, _ in links) >= CHUNK_LINKS:
                        yield from indexed()
                        links, docs, chunk = [], 0, chunk + 1
        yield from indexed()

    return encode


def pair_counts(postings: DataFrame) -> DataFrame:
    """For each pair of ids: ``n_docs``, ``n_links``, and whether no other A id has more links with its B id (``best``)."""
    bits = F.when(F.col("dense"), F.bitmap_count("docs")).otherwise((F.octet_length("docs") / 2).cast("long"))
    counts = postings.groupBy("id_a", "id_b").agg(
        F.sum(F.when(F.col("plane") == 0, bits)).alias("n_docs"), F.sum(bits * _times()).alias("n_links")
    )
    most = F.max("n_links").over(Window.partitionBy("id_b"))
    return counts.withColumn("best", F.col("n_links") == most)


def _times() -> Column:
    """How many links a bit of a plane stands for."""
    return F.expr("shiftleft(1L, greatest(plane - 1, 0))")


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the documents of each chunk: the sum of the counts of their links, and how many of these are the best."""
    chunk, sums = None, np.zeros((2, 0), np.int64)

    def done() -> Iterator[pa.RecordBatch]:
        own = np.flatnonzero(sums[0])
        if len(own):
            columns = [np.full(len(own), chunk), own.astype(np.int32), sums[0, own], sums[1, own]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["chunk", "place", "count_sum", "n_best"])

    for batch in batches:
        chunks = batch["chunk"].to_numpy()
        starts = [0, *(np.flatnonzero(chunks[1:] != chunks[:-1]) + 1), len(chunks)]
        for i, j in zip(starts[:-1], starts[1:], strict=True):
            if i == j:
                continue
            if chunks[i] != chunk:
                yield from done()
                chunk, sums = chunks[i], np.zeros((2, CHUNK_DOCS), np.int64)
            part = batch.slice(i, j - i)
            value = np.stack([part[c].to_numpy() for c in ("count", "best")])
            dense = part["dense"].to_numpy(zero_copy_only=False)
            for k in np.flatnonzero(dense):
                held = np.flatnonzero(np.unpackbits(np.frombuffer(part["docs"][int(k)].as_py(), np.uint8)))
                sums[:, held] += value[:, k, None]
            docs = part["docs"].filter(pa.array(~dense)).to_pylist()
            held = np.frombuffer(b"".join(docs), "<u2")
            each = np.repeat(value[:, ~dense], [len(d) // 2 for d in docs], axis=1)
            for total, add in zip(sums, each, strict=True):
                np.add.at(total, held, add)
    yield from done()


def align_documents(docs: DataFrame, tokenizers: Tokenizers, folder: str) -> tuple[DataFrame, DataFrame]:
    """Two tables: the documents, and the pairs of ids with their counts over all of them (see :func:`pair_counts`).

    For each row of ``docs``: ``doc_id``, its numbers of ids ``n_a`` and ``n_b``, of groups (cut where an id of both ends)
    and of links (an A id and a B id that end together), ``n_best`` (links whose pair is the best of its B id, ties
    included), ``count_sum`` (the corpus-wide links of each link's pair, added up) and ``groups_sha256``.

    The name of a special token in a text is ordinary text. A text that is null or empty, or that a tokenizer doesn't give
    back byte for byte, has no ids: all its numbers are 0 and the digest is empty. Repeated rows stay and count each time.
    ``folder`` is new and shared by all executors; intermediate tables are written there.
    """
    spark = docs.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = kept(texts.mapInArrow(_encode(tokenizers), f"chunk long, {_DOCUMENT}, {_POSTING}"), "encoded")
    postings = encoded.where("plane is not null").select("chunk", "id_a", "id_b", "plane", "dense", "docs")
    pairs = kept(pair_counts(postings), "pairs")
    # Pairs grow with the documents, so no executor gets all of them, however few they are now.
    scored = postings.join(pairs.hint("merge"), ["id_a", "id_b"]).select(
        "chunk", "dense", "docs", (F.col("n_links") * _times()).alias("count"), F.when(F.col("best"), _times()).otherwise(0).alias("best")
    )
    sums = scored.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        _add_up, "chunk long, place int, count_sum long, n_best long"
    )
    found = encoded.where("place is not null").join(sums.hint("merge"), ["chunk", "place"], "left")
    numbers = ["n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links")]
    numbers += [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.select("doc_id", *numbers, "groups_sha256"), pairs
