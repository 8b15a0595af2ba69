"""From raw documents to packed training sequences, in stages that each write their result.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage before it
kept and ``data_dir`` holds the tables to learn from, and returns documents again; the last returns token pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landingzone.llm import decontaminate, jaccard, jobs, language, packing, quality
from landingzone.llm.tokens import read_vocabulary
from landingzone.operators.tables import quote_ident
from landingzone.operators.work import scratch_path
from landingzone.sources.archive import read_archive


def _folder(spark: SparkSession) -> str:
    return scratch_path(spark, "corpus", uuid.uuid4().hex)


def _carried(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, whose names then can't clash with those that a stage adds."""
    return docs.select(F.struct(*[F.col(quote_ident(c)) for c in docs.columns if c != "text"]).alias("__rest"), "text")


def _unfolded(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*[F.col("text" if c == "text" else f"__rest.{quote_ident(c)}").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that can be told, and write it to ``lang``. Texts without letters go."""
    model = language.train(read_archive(spark, data_dir, "documents"))
    told = language.identify(_carried(docs), model, "__rest", "text").where(F.col("lang_pred") != language.UNKNOWN)
    return _unfolded(told.withColumn("__rest", F.col("__rest").withField("lang", F.col("lang_pred"))), docs)


def good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are clean rather than poor or abusive, by the cutoff of their language."""
    grader = jobs.train_grader(spark, data_dir)
    graded = quality.grade(_carried(docs), grader, "__rest", "text")
    return _unfolded(graded.where(grader.selects(F.col("__rest.lang"))), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar documents."""
    classes = jaccard.similar_documents(docs, _folder(spark))
    # One key without nulls serves the join and the removal of repeated rows, so the texts move once.
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("__key")
    heads = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(key).distinct()
    kept = docs.select("*", key).join(heads.hint("merge"), "__key", "left_semi")
    return kept.dropDuplicates(["__key", "text"]).select(*map(quote_ident, docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents; ``n_chars`` follows."""
    cleaned = decontaminate.remove_passages(_carried(docs), read_archive(spark, data_dir, "benchmark"), "__rest")
    cleaned = _unfolded(cleaned, docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into token sequences; a row for each piece of a document."""
    return packing.pack(docs, read_vocabulary())


STAGES = [
    ("known_language", known_language),
    ("good_text", good_text),
    ("one_of_each", one_of_each),
    ("without_benchmarks", without_benchmarks),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``, writing each result for the next stage to read."""
    docs, folder = read_archive(spark, data_dir, "documents"), _folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
