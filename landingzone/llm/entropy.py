"""Cross-entropy difference: how much better a target language model expects a text than a background model does.

Both are bigram models of the same form over one shared vocabulary, counted over the corpus: the background from all
texts, the target from those that are marked. Words and word pairs count under their full 64-bit hashes, so the counts
grow with the corpus and never are in one place. Texts go in chunks: a chunk sends each of its words and pairs once to
the part of the hashes that adds it up over all chunks, and gets the sums back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landingzone.llm.words import mix, owners, slices, split_words, text_bytes

CHUNK_BYTES = 4 << 20
# The hashes are split into at least 2 ** LEAST_BITS parts, and further so that a part counts about PART_BYTES of text.
LEAST_BITS = 6
PART_BYTES = 8 << 20
PAIR_SHARE = 0.6
_BEGIN = np.uint64(0x5DEECE66D)


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each word its text, and the hashes that are counted: the word, the one before it, and both as a pair."""
    words = split_words(data, bounds)
    before = np.empty_like(words.hashes)
    before[1:] = words.hashes[:-1]
    before[words.first[:-1][np.diff(words.first) > 0]] = _BEGIN
    return owners(words.first), (words.hashes, before, mix(before * np.uint64(3) + words.hashes))


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed after their number: their first bytes together, then their second, and so on."""
    columns = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(columns).to_bytes(8, "little") + pa.compress(columns, "zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    columns = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(columns, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows as one compressed value."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        _, bounds = text_bytes(batch["__text"])
        for i, j in slices(bounds, CHUNK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                out.write_batch(batch.slice(i, j - i))
            columns = [pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([int(bounds[j] - bounds[i])])]
            yield pa.RecordBatch.from_arrays(columns, names=["rows", "size"])


def _opened(rows: bytes) -> tuple[pa.Table, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A chunk's rows, whether each is marked, and its :func:`tokens`."""
    table = pa.ipc.open_stream(rows).read_all()
    return table, table["__target"].to_numpy(), *tokens(*text_bytes(table["__text"]))


def _count(bits: int):
    """What each chunk counts, one row for each part of the hashes of each kind."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch["chunk"].to_pylist(), batch["rows"], strict=True):
                _, target, text, kinds = _opened(rows.as_py())
                marked = target[text]
                for kind, hashes in enumerate(kinds):
                    known, at = np.unique(hashes, return_inverse=True)
                    values = known, np.bincount(at, minlength=len(known)), np.bincount(at[marked], minlength=len(known))
                    edges = np.searchsorted(known >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                    used = np.flatnonzero(np.diff(edges))
                    columns = [pa.array(np.full(len(used), chunk)), pa.array(used + (kind << bits))]
                    columns += [pa.array([_packed(v[edges[p] : edges[p + 1]]) for p in used], pa.binary()) for v in values]
                    yield pa.RecordBatch.from_arrays(columns, names=["chunk", "part", "hashes", "background", "target"])

    return count


def _add(part: pa.Table) -> pa.Table:
    """The sums over all chunks for the hashes that each chunk sent, how many words it sent, and how many are distinct."""
    hashes = [_unpacked(h.as_py(), np.uint64) for h in part["hashes"]]
    ends = np.cumsum([len(h) for h in hashes])[:-1]
    known, at = np.unique(np.concatenate(hashes), return_inverse=True)
    columns = {"chunk": part["chunk"], "part": part["part"]}
    for name in ("background", "target"):
        sent = [_unpacked(c.as_py(), np.int64) for c in part[name]]
        total = np.bincount(at, np.concatenate(sent), len(known)).astype(np.int64)
        columns[name] = pa.array([_packed(t) for t in np.split(total[at], ends)], pa.binary())
        columns[f"{name}_words"] = pa.array([int(c.sum()) for c in sent], pa.int64())
    columns["distinct"] = pa.array([len(known)] + [0] * len(ends), pa.int64())
    return pa.table(columns)


def losses(
    text: np.ndarray, marked: np.ndarray, places: list[np.ndarray], counts: list[list[np.ndarray]], words: list[int], distinct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and its mean loss per word in nats under both models (0 without words).

    ``places`` has the place of each word, word before and pair in the counts, which ``counts`` holds by model.
    A text is judged by the others: what it brought to a model itself is taken off. ``marked`` are the target's texts.
    """
    n = np.bincount(text, minlength=len(marked))
    out = np.zeros((2, len(n)))
    mine = []
    for place in places:
        _, which, times = np.unique(text << 32 | place, return_inverse=True, return_counts=True)
        mine.append(times[which])
    for k, part in enumerate((np.ones(len(n)), marked.astype(float))):
        part = part[text]
        single, first, both = (c[p] - part * m for c, p, m in zip(counts[k], places, mine, strict=True))
        word = (single + 0.5) / (words[k] - part * n[text] + 0.5 * distinct)
        # A first word that the model has hardly seen leaves the weight to the single word.
        share = PAIR_SHARE * first / (first + 5)
        chance = (1 - share) * word + share * both / np.maximum(first, 1)
        out[k] = np.bincount(text, -np.log(chance), len(n)) / np.maximum(n, 1)
    return n, out


def score(docs: DataFrame, folder: str, *keep: str) -> DataFrame:
    """The columns ``keep`` of each document with ``n_words``, both losses per word, and ``difference``.

    Takes ``text`` and ``target``, the mark of the texts that the target model learns from. The difference is target less
    background, so low values are most like the target. A text without words, or null, has 0 for all. ``folder`` is new and
    shared by all executors; the chunks and the counts are written there.
    """
    spark = docs.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    marked = docs.select(*keep, F.col("text").alias("__text"), F.coalesce("target", F.lit(False)).alias("__target"))
    chunks = marked.mapInArrow(_chunk, "rows binary, size long").withColumn("chunk", F.monotonically_increasing_id())
    chunks = kept(chunks, "chunks")
    size = chunks.agg(F.sum("size")).first()[0] or 0
    bits = max(LEAST_BITS, (size // PART_BYTES).bit_length())
    sent = chunks.select("chunk", "rows").mapInArrow(
        _count(bits), "chunk long, part long, hashes binary, background binary, target binary"
    )
    summed = "chunk long, part long, background binary, background_words long, target binary, target_words long, distinct long"
    counts = kept(sent.groupBy("part").applyInArrow(_add, summed), "counts")
    totals = counts.where(F.col("part") < 1 << bits).agg(*[F.sum(c) for c in ("background_words", "target_words", "distinct")])
    *words, distinct = (n or 0 for n in totals.first())
    names = ["n_words", "target_loss", "background_loss", "difference"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, parts in zip(batch["rows"], batch["parts"], strict=True):
                table, target, text, kinds = _opened(rows.as_py())
                found = [[[np.zeros(0, np.int64)] for _ in kinds] for _ in range(2)]
                for part in parts.as_py() or []:
                    for k, name in enumerate(("background", "target")):
                        found[k][part["part"] >> bits].append(_unpacked(part[name], np.int64))
                places = [np.unique(hashes, return_inverse=True)[1] for hashes in kinds]
                found = [[np.concatenate(f) for f in model] for model in found]
                n, (background, goal) = losses(text, target, places, found, words, distinct)
                columns = [table[k].combine_chunks() for k in keep]
                columns += [pa.array(x) for x in (n, goal, background, goal - background)]
                yield from pa.table(columns, names=[*keep, *names]).to_batches()

    schema = docs.select(*keep).schema.add(names[0], "long")
    for name in names[1:]:
        schema = schema.add(name, "double")
    parts = counts.groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("part", "background", "target"))).alias("parts"))
    # Both sides grow with the documents, so no executor gets all of one.
    return chunks.join(parts.hint("merge"), "chunk", "left").select("rows", "parts").mapInArrow(rate, schema)
