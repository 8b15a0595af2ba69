"""The operators applied to whole tables of documents and pages.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents``, ``pages``, ``benchmark`` and
``labels`` as Parquet, and returns one row for each document or page unless it says otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landingzone.llm import (
    alignment,
    decontaminate,
    edits,
    entropy,
    html_text,
    jaccard,
    language,
    packing,
    quality,
    shards,
    simhash,
    warc,
    whitening,
)
from landingzone.llm.tokens import read_vocabulary
from landingzone.operators.work import scratch_path
from landingzone.sources.archive import read_archive

CLEAN_GRADE = 2


def _folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, in the storage that all executors share."""
    return scratch_path(spark, name, uuid.uuid4().hex)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and an edited copy of it, with the likeness of both and of the next document."""
    return edits.compare_with_edits(read_archive(spark, data_dir, "documents"), _folder(spark, "fingerprints"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, after learning from three quarters of the documents.

    The others, chosen by a checksum of their id, are ``held_out`` and show how good the predictions are.
    """
    docs = read_archive(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return language.identify(docs, language.train(docs.where(~F.col("held_out"))), "doc_id", "held_out")


def train_grader(spark: SparkSession, data_dir: str) -> quality.Grader:
    """Learn the grades that labels give: 0 for poor text, 1 for abuse in good text, 2 for clean text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, CLEAN_GRADE)
    labels = read_archive(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    return quality.train(read_archive(spark, data_dir, "documents"), labels, "lang")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, the probability that it is clean, and whether to select it."""
    grader = train_grader(spark, data_dir)
    graded = quality.grade(read_archive(spark, data_dir, "documents"), grader, "doc_id", "lang")
    return graded.withColumn("selected", grader.selects(F.col("lang"))).drop("lang")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents out to 16 shards of nearly equal bytes. A document's size is its UTF-8 bytes and one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read_archive(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shards.virtual_slot("doc_id").alias("virtual_slot"),
    )
    slot_map = shards.balance(shards.slot_bytes(records), 16)
    slot_map = shards.store_map(slot_map, _folder(spark, "slot-maps"), 1)
    placed = shards.place(records, slot_map, "doc_id", "text_crc32", "size")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, one block a line."""
    return html_text.extract(read_archive(spark, data_dir, "pages"), "page_id", "url")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then read all records back and return what they say of their payloads."""
    folder = _folder(spark, "warc")
    index = warc.write_archives(warc.mark_revisits(read_archive(spark, data_dir, "pages"), folder), folder)
    return warc.read_records(index, folder, with_payload=False)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token sequences; a row for each piece of a document."""
    return packing.pack(read_archive(spark, data_dir, "documents"), read_vocabulary())


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in windows of benchmark items, and in which items."""
    docs, benchmark = (read_archive(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontaminate.report(decontaminate.find_passages(docs, benchmark, "doc_id"), "doc_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose five-word shingles have a Jaccard similarity of 0.8 or more, with each one's links."""
    return jaccard.similar_documents(read_archive(spark, data_dir, "documents"), _folder(spark, "similar"))


def document_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-word losses of each document under a model of clean documents and one of all documents.

    The labelled clean documents are the target. Low differences mark documents that read like them.
    """
    docs = read_archive(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_archive(spark, data_dir, "labels")
    clean = labels.where("quality = 1 and toxic = 0").select("doc_id", F.lit(True).alias("target")).distinct()
    # Labels grow with the documents, so they are never sent to all executors.
    marked = docs.join(clean.hint("shuffle_hash"), "doc_id", "left")
    return entropy.score(marked, _folder(spark, "losses"), "doc_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document's runs of three words, and the component of those with nearly the same one."""
    found = simhash.near_duplicates(read_archive(spark, data_dir, "documents"), _folder(spark, "near-duplicates"))
    return found.select("doc_id", simhash.hex_digits("bits").alias("fingerprint"), "component_id")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers line up in each document, scored by how often each pair of ids does in all of them."""
    docs = read_archive(spark, data_dir, "documents")
    return alignment.align_documents(docs, alignment.read_tokenizers(), _folder(spark, "aligned-tokens"))[0]


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the 16 leading principal components of all, without correlation and with variance 1."""
    return whitening.whiten(read_archive(spark, data_dir, "embeddings"), _folder(spark, "whitening"))
