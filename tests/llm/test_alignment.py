"""Aligned token ids, compared with a plain count over all links."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer, decoders

from landingzone.llm import alignment, jobs, tokens
from landingzone.operators.work import scratch_path

TEXTS = [
    None,
    "",
    " ",
    "Plain words, and some more words.",
    "Plain words, and some more words.",
    "naïve café – 12,345 € 東京 🙂",
    "the the the the the cat; the end",
    "a name like <|endoftext|> or </s> is ordinary text",
    "this mark ▁ comes back as a space",
    "tabs\tand\r\nlines\n\n\nand   gaps",
    "line\n" * 3000,
    " " * 20_000 + "x",
    "wort" * 5000,
]


def plain_alignment(texts: list[str | None]) -> tuple[list[tuple], Counter, Counter]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = {chr(c) if 33 <= c < 127 or 161 <= c < 173 or c > 173 else None: c for c in range(256)}
    hidden = [c for c in range(256) if c not in shown.values() or not (33 <= c < 127 or 161 <= c < 173 or c > 173)]
    byte_of = {k: v for k, v in shown.items() if k} | {chr(256 + k): c for k, c in enumerate(hidden)}

    def piece(i: int) -> bytes:
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def ends(ids: list[int], of) -> tuple[dict[int, int], bytes]:
        text, found = b"", {}
        for k, i in enumerate(ids):
            text += of(i)
            found[len(text)] = k
        return found, text

    docs = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        (end_a, whole_a), (end_b, whole_b) = ends(ids_a, lambda i: bytes(byte_of[c] for c in a.id_to_token(i))), ends(ids_b, piece)
        if not text or not whole_a == whole_b == b" " + text.encode():
            docs.append(([], [], [], ""))
            continue
        links, groups, i, j = [], [], 0, 0
        for end in sorted(end_a.keys() & end_b.keys()):
            k, m = end_a[end] + 1, end_b[end] + 1
            links.append((ids_a[k - 1], ids_b[m - 1]))
            groups.append(",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
            i, j = k, m
        docs.append((ids_a, ids_b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(link for doc in docs for link in doc[2])
    holds = Counter(link for doc in docs for link in set(doc[2]))
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    rows = [
        (len(x), len(y), len(links), len(links), sum(count[k] == best[k[1]] for k in links), sum(count[k] for k in links), digest)
        for x, y, links, digest in docs
    ]
    return rows, count, holds


def test_documents_and_pairs_equal_a_plain_count(spark):
    texts = [*TEXTS, *(f"the {i % 7} cats and {i % 3} dogs" for i in range(300))]
    rows, count, holds = plain_alignment(texts)
    docs = spark.createDataFrame([(i, text, "a clashing name") for i, text in enumerate(texts)], "doc_id int, text string, place string")
    folder = scratch_path(spark, "test", uuid.uuid4().hex)
    found, pairs = alignment.align_documents(docs.repartition(3), alignment.read_tokenizers(), folder)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == [(i, *row) for i, row in enumerate(rows)]
    assert {(r.id_a, r.id_b): (r.n_docs, r.n_links) for r in pairs.collect()} == {k: (holds[k], n) for k, n in count.items()}


def test_job_over_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.aligned_tokens(spark, str(tmp_path)).count() == 0


def test_encoder_takes_texts_that_the_fast_one_gives_up_on():
    vocabulary = tokens.read_vocabulary()
    full = Tokenizer.from_str(vocabulary.full.decode())
    for text in [" " * 1_000_000, "\n" * 1_000_000, "one<|endoftext|>two", "plain  text", " " * 999 + "a" + "\t" * 2000]:
        assert tokens.encoder(vocabulary, special=True)(text) == full.encode(text, add_special_tokens=False).ids
    assert 50256 in tokens.encoder(vocabulary, special=True)("<|endoftext|>")
    assert 50256 not in tokens.encoder(vocabulary, special=False)("<|endoftext|>")
