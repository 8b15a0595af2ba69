"""Each stage of the corpus pipeline over a small table made up for the test, with odd rows and clashing names."""

from __future__ import annotations

import pytest

import corpus_pipeline

ENGLISH = "The people of the town walked along the river in the morning and talked about the weather and the harvest. "
GERMAN = "Die Leute aus der Stadt gingen am Morgen den Fluss entlang und sprachen über das Wetter und die Ernte. "
LONG = " ".join(f"w{i}" for i in range(60))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    rows = [(i, f"{i} {(ENGLISH, GERMAN)[i % 2]}", ("en", "de")[i % 2]) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, "w5 W6, w7")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def staged(spark, folder: str, stage, texts: list) -> list:
    """The rows that a stage keeps; column names hold a dot and a name that the stages use themselves."""
    rows = [(i, text, None, "2024", 0.5, 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, `crawl.date` string, score double, n_chars long")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return sorted(kept.collect())


def test_known_language_keeps_texts_with_letters(spark, folder):
    kept = staged(spark, folder, corpus_pipeline.known_language, [ENGLISH, GERMAN, "12 !!", "", None])
    assert [(r.doc_id, r.lang, r["crawl.date"]) for r in kept] == [(0, "en", "2024"), (1, "de", "2024")]


def test_good_text_keeps_the_columns(spark, folder):
    kept = staged(spark, folder, corpus_pipeline.good_text, [ENGLISH, None, ""])
    assert {r.doc_id for r in kept} <= {0, 1, 2}


def test_one_of_each_keeps_the_smallest_id(spark, folder):
    kept = staged(spark, folder, corpus_pipeline.one_of_each, [LONG, ENGLISH, LONG, LONG + " more", "", None])
    assert [r.doc_id for r in kept] == [0, 1, 4]


def test_without_benchmarks_cuts_the_passage(spark, folder):
    kept = staged(spark, folder, corpus_pipeline.without_benchmarks, [LONG, ENGLISH, None])
    assert "w6" not in kept[0].text.split() and "w8" in kept[0].text.split() and kept[0].n_chars == len(kept[0].text)
    assert kept[1].text == ENGLISH and kept[2].text is None


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(pieces.columns)
    for name, stage in corpus_pipeline.STAGES:
        empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
        assert stage(spark, empty, folder).count() == 0, name
