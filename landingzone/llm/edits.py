"""How far fingerprints follow edits: each document against an edited copy and against its neighbour.

Documents stand in descending order of their id. The edited copy of a document ends with the beginning of the
next document in place of its own last third; after the last document comes the first again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landingzone.llm.fingerprint import BATCH_BYTES, fingerprints, likeness, near_copies, points
from landingzone.llm.words import slices, text_bytes

RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)
_ENDS = ", part int, head string, tail string"


def _rows(ids: list, texts: list[str], prints: np.ndarray) -> dict[str, list]:
    """Result rows of all texts but the last, which only serves as the next of the one before."""
    edited = []
    for text, after in zip(texts, texts[1:], strict=False):
        cut = len(text) // 3
        edited.append(text[: len(text) - cut] + after[:cut])
    changed = fingerprints([points(t) for t in edited])
    return {
        "doc_id": ids[:-1],
        "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": [p.tobytes() for p in prints[:-1]],
        "edited_fingerprint": [p.tobytes() for p in changed],
        "near_edited": likeness(prints[:-1], changed).tolist(),
        "near_next": likeness(prints[:-1], prints[1:]).tolist(),
    }


def _within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted part. Its first text and its last document, whose next is elsewhere, are handed on."""
    part, names = TaskContext.get().partitionId(), ["head", "tail"]
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64())]
        + [("edited_sha256", pa.string()), ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary())]
        + [("near_edited", pa.float64()), ("near_next", pa.float64()), ("part", pa.int32())]
        + [(n, pa.string()) for n in names]
    )

    def batch_of(columns: dict[str, list]) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in schema], schema=schema)

    ids, texts, prints = [], [], np.zeros((0, 0), np.uint8)
    for batch in batches:
        _, bounds = text_bytes(batch["text"])
        for i, j in slices(bounds, BATCH_BYTES // 2):
            new = [t or "" for t in batch["text"].slice(i, j - i).to_pylist()]
            own = fingerprints([points(t) for t in new])
            if not texts:
                yield batch_of({"part": [part], "head": new[:1]})
            ids, texts = ids + batch["doc_id"].slice(i, j - i).to_pylist(), texts + new
            prints = np.concatenate((prints, own)) if len(prints) else own
            if len(texts) > 1:
                yield batch_of(_rows(ids, texts, prints))
            ids, texts, prints = ids[-1:], texts[-1:], prints[-1:]
    if texts:
        yield batch_of({"doc_id": ids, "part": [part], "tail": texts})


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, after in zip(*[batch[n].to_pylist() for n in ("doc_id", "tail", "head")], strict=True):
            rows = _rows([doc_id, None], [text, after], fingerprints([points(text), points(after)]))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), kinds, strict=True)], names=list(rows))


def compare_with_edits(docs: DataFrame, folder: str) -> DataFrame:
    """A row of fingerprints and likenesses for each document, from ``doc_id`` and ``text``, with the ``class_id`` of its
    near copies: the smallest id of the documents that similar fingerprints link it with, its own included.

    ``folder`` is new and shared by all executors. Null texts count as empty, and null ids come last. Rows with the
    same id stand in the order of their texts. Of an only document the next is the document itself.
    """
    order = F.desc_nulls_last("doc_id")
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(order)
    ordered = ordered.sortWithinPartitions(order, F.asc_nulls_first("text"))
    ordered.mapInArrow(_within, RESULT + _ENDS).write.parquet(f"{folder}/compared")
    rows = docs.sparkSession.read.schema(RESULT + _ENDS).parquet(f"{folder}/compared")
    # One head and one tail for each part that has rows, so these windows never see the documents.
    heads = rows.where(F.col("head").isNotNull()).select("part", "head")
    tails = rows.where(F.col("tail").isNotNull()).select("part", "doc_id", "tail")
    place = F.row_number().over(Window.orderBy("part"))
    n = heads.count()
    heads = heads.select(((place + n - 2) % max(n, 1)).alias("place"), "head")
    across = tails.select((place - 1).alias("place"), "doc_id", "tail").join(heads, "place").select("doc_id", "tail", "head")
    compared = rows.where(F.col("part").isNull()).drop("part", "head", "tail").unionByName(across.mapInArrow(_across, RESULT))
    classes = near_copies(compared.select("doc_id", "fingerprint"), f"{folder}/near-copies")
    shown = [F.lower(F.hex(c)).alias(c) if "fingerprint" in c else c for c in compared.columns]
    return compared.join(classes.hint("merge"), "fingerprint").select(*shown, "class_id")
