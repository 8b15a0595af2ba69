"""Classes of near copies by edit fingerprints, compared with all pairs."""

from __future__ import annotations

import random

import numpy as np

from landingzone.llm import edits, jaccard


def made_up_texts() -> list[str | None]:
    """Unlike texts, each with copies that are edited more and more, so that links lead on from copy to copy."""
    draw = random.Random(8)
    texts: list[str | None] = [None, "", "a", "a", "ab"]
    for _ in range(12):
        text = "".join(draw.choice("abcdefghijklmnop      ") for _ in range(draw.randrange(300, 900)))
        for _ in range(draw.randrange(1, 12)):
            texts.append(text)
            for _ in range(draw.randrange(1, 12)):
                at = draw.randrange(len(text))
                text = text[:at] + draw.choice(["", "xy", "q"]) + text[at + 1 :]
    draw.shuffle(texts)
    return texts


def plain_classes(prints: dict[int, bytes]) -> dict[int, int]:
    rows = {i: np.frombuffer(p, np.uint8) for i, p in prints.items()}
    found, changed = {i: i for i in rows}, True
    while changed:
        changed = False
        for i, a in rows.items():
            for j, b in rows.items():
                if (a == b).mean() >= 0.8 and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_classes_equal_all_pairs(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string").repartition(4)
    for name, block in (("whole", jaccard.BLOCK), ("blocks", 4)):
        monkeypatch.setattr(jaccard, "BLOCK", block)
        found = edits.compare_with_edits(docs, f"file://{tmp_path}/{name}").collect()
        want = plain_classes({r.doc_id: bytes.fromhex(r.fingerprint) for r in found})
        assert {r.doc_id: r.class_id for r in found} == want
        assert 12 < len(set(want.values())) < len(want) - 20


def test_split_leaves_keep_the_wanted_recall(spark, tmp_path, monkeypatch):
    """Pairs just above the least similarity: 45 of 55 runs of five words are in both texts."""
    monkeypatch.setattr(jaccard, "BLOCK", 1)
    draw, rows = random.Random(5), []
    for i in range(600):
        words = [f"w{draw.randrange(10**6)}" for _ in range(54)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:27], "other", *words[28:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard.similar_documents(docs, f"file://{tmp_path}/similar").collect()
    linked = [r for r in found if r.n_links]
    assert len(found) == 1200 and all(r.class_id == r.doc_id // 2 * 2 and r.n_links == 1 for r in linked)
    assert len(linked) / 1200 > 0.95
