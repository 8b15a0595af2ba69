"""Text operators on Spark, over small tables made up for the tests, with odd rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from landingzone.llm import decontaminate, edits, entropy, jaccard, language, packing, quality, shards, warc
from landingzone.llm.tokens import read_vocabulary

LONG = " ".join(f"w{i}" for i in range(60))
DOCS = [
    (1, LONG), (2, LONG), (3, LONG + " more"), (4, "!!!"), (5, None), (6, ""), (6, ""), (None, "a b"), (8, "a b"), (9, "x" * 50_000),
]


@pytest.fixture(scope="module", autouse=True)
def importable():
    """Spark's workers need the library on their path."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    os.environ["PYTHONPATH"] = os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(*row, "other") for row in DOCS], "doc_id long, text string, score string")


def test_similar_documents(docs, tmp_path):
    found = {(r.doc_id, r.class_id, r.n_links) for r in jaccard.similar_documents(docs, f"file://{tmp_path}/a").collect()}
    assert found == {(1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 4, 0), (5, 5, 0), (6, 5, 0), (None, 8, 0), (8, 8, 0), (9, 9, 0)}
    assert jaccard.similar_documents(docs.limit(0), f"file://{tmp_path}/b").count() == 0


def test_every_row_gets_a_result(docs, tmp_path):
    for some, n in ((docs, len(DOCS)), (docs.limit(0), 0)):
        assert edits.compare_with_edits(some, f"file://{tmp_path}/{n}").count() == n
        model = language.train(some.selectExpr("doc_id", "text", "'en' AS lang"))
        assert language.identify(some, model, "doc_id", "text").count() == n
        grader = quality.train(some, some.selectExpr("doc_id", "doc_id % 3 AS grade").distinct())
        assert quality.grade(some, grader, "doc_id").count() == n
        marked = some.selectExpr("doc_id", "text", "doc_id = 1 AS target")
        assert entropy.score(marked, f"file://{tmp_path}/losses-{n}", "doc_id").count() == n
        pieces = packing.pack(some, read_vocabulary(), with_ids=True)
        assert pieces.where("start = 0").count() == n
        assert {len(r.ids) for r in packing.sequences(pieces).collect()} <= {packing.CAPACITY}


def test_texts_without_a_labelled_language_are_unknown(docs):
    model = language.train(docs.selectExpr("doc_id", "text", "CAST(null AS string) AS lang"))
    found = language.identify(docs, model, "doc_id").collect()
    assert len(found) == len(DOCS) and {(r.lang_pred, r.score) for r in found} == {(language.UNKNOWN, 0.0)}


def test_packing_takes_what_the_vocabulary_takes(spark):
    texts = [" " * 1_000_000, "\n" * 1_000_000, "one<|endoftext|>two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(docs, read_vocabulary(), with_ids=True).where("doc_id = 2 OR start = 0").collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert {r.doc_id: r.doc_tokens for r in pieces} == {i: len(ids) + 1 for i, ids in enumerate(wanted)}
    assert [r.ids for r in pieces if r.doc_id == 2] == [[*wanted[2], packing.END_ID]] and 50256 in wanted[2]


def test_losses_count_every_word_and_pair_for_itself(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(entropy, "CHUNK_BYTES", 1 << 20)
    draw = np.random.default_rng(6)
    texts = [" ".join(f"v{w}" for w in draw.integers(0, 400_000, 20_000)) for _ in range(40)] + ["v1 v2 v1", None]
    rows = [(i, text, i % 3 == 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean").repartition(3)
    found = {r.doc_id: r for r in entropy.score(docs, f"file://{tmp_path}/losses", "doc_id").collect()}
    split = [(text or "").split() for text in texts]
    pairs = [list(zip(["", *words], words, strict=False)) for words in split]
    distinct = len({w for words in split for w in words})
    for name, learnt in (("background_loss", range(len(texts))), ("target_loss", range(0, len(texts), 3))):
        single, first, both = (Counter() for _ in range(3))
        for i in learnt:
            single.update(split[i])
            first.update(a for a, _ in pairs[i])
            both.update(pairs[i])
        for i in (0, 1, 40):
            own = [Counter(x) if i in learnt else Counter() for x in (split[i], [a for a, _ in pairs[i]], pairs[i])]
            total, loss = single.total() - own[0].total(), 0.0
            for a, b in pairs[i]:
                seen = first[a] - own[1][a]
                share = entropy.PAIR_SHARE * seen / (seen + 5)
                word = (single[b] - own[0][b] + 0.5) / (total + 0.5 * distinct)
                loss -= math.log((1 - share) * word + share * (both[a, b] - own[2][a, b]) / max(seen, 1))
            assert found[i][name] == pytest.approx(loss / len(split[i]))
    assert found[41].n_words == found[41].difference == 0


def test_passages_are_found_and_cut(spark, docs):
    benchmark = spark.createDataFrame([(1, "w5 W6, w7"), (2, None), (None, "w1")], "item_id long, text string")
    found = decontaminate.find_passages(docs, benchmark, "doc_id")
    report = {r.doc_id: (r.n_words, r.n_hit, r.contaminated) for r in decontaminate.report(found, "doc_id").collect()}
    assert report[1] == (60, 3, True) and report[5] == (0, 0, False)
    cleaned = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, benchmark, "doc_id").collect()}
    assert cleaned[1] == LONG.replace("w5 w6 w7", "", 1) and cleaned[5] is None and cleaned[4] == "!!!"


def test_a_benchmark_in_blocks_gives_the_same(spark, docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 12)
    benchmark = spark.createDataFrame([(1, "w5 w6 w7"), (2, "w7 w8"), (3, "w20")], "item_id long, text string")
    report = decontaminate.report(decontaminate.find_passages(docs, benchmark, "doc_id"), "doc_id")
    assert {(r.n_hit, r.n_items) for r in report.where("doc_id = 1").collect()} == {(5, 3)}
    cleaned = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, benchmark, "doc_id").collect()}
    assert cleaned[1].split() == [w for w in LONG.split() if w not in ("w5", "w6", "w7", "w8", "w20")]


def test_rebalancing_only_fills_the_new_shard(spark):
    held = spark.range(200).selectExpr("cast(id AS int) AS virtual_slot", "1L AS rows", "100 + id % 7 AS bytes")
    old = shards.balance(held, 4).cache()
    new = shards.balance(held, 5, old)
    sizes = [r[0] for r in new.groupBy("shard").sum("bytes").select("sum(bytes)").collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 220
    both = old.join(new.withColumnRenamed("shard", "to"), "virtual_slot").where("shard != to")
    assert both.count() < 60


def test_equal_pages_are_revisits(spark, tmp_path):
    rows = [(1, "u", "a" * 1000), (2, "u", "a" * 1000), (None, None, "a" * 1000), (4, "v", "b"), (5, "v", "b"), (6, "w", None)]
    folder = f"file://{tmp_path}/w"
    pages = warc.mark_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    index = warc.write_archives(pages, folder)
    read = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_records(index, folder).collect()}
    assert read == {(1, 1000, "revisit", 2), (2, 1000, "response", None), (None, 1000, "revisit", 2)} | {
        (4, 1, "response", None), (5, 1, "response", None), (6, 0, "response", None)
    }
