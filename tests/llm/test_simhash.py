"""Near duplicates by fingerprints, compared with all pairs."""

from __future__ import annotations

import itertools
import random
import re
import uuid

import pyarrow as pa
import pytest
from xxhash import xxh64

from landingzone.llm import jobs, simhash
from landingzone.operators.work import scratch_path

SCHEMA = "doc_id long, text string, bits string"


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(run.encode(), seed=42).intdigest() for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest id that links lead to, for ids with their fingerprints."""
    component = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if (a ^ b).bit_count() <= 2 and component[j] < component[i]:
                    component[i], changed = component[j], True
    return component


def near_copies() -> list[str]:
    """Long texts in which a few words differ, so that some fingerprints are one or two bits apart."""
    draw = random.Random(4)
    words = [f"w{draw.randrange(3000)}" for _ in range(900)]
    texts = [" ".join(words)]
    for _ in range(60):
        other = list(words)
        for _ in range(draw.randrange(1, 8)):
            other[draw.randrange(len(other))] = f"x{draw.randrange(99)}"
        texts.append(" ".join(other))
    return texts


ODD = [None, "", " \t\n", "One", "ONE", "two words", "Two\x0bWords", "a b c", "É é x  y", "\x1cq r s", "a b c", "long " * 70_000]


def test_fingerprints_equal_their_definition():
    for text in [*ODD, *near_copies()[:5]]:
        assert simhash.fingerprint((text or "").encode()) % (1 << 64) == plain_fingerprint(text)


def test_components_equal_all_pairs(spark):
    texts = [*ODD, *near_copies()]
    rows = [(100 - i, text, "a clashing name") for i, text in enumerate(texts)]
    want_bits = [(i, plain_fingerprint(text)) for i, text, _ in rows]
    want = plain_components(want_bits)
    # Repeated rows stay, and a row without an id has the component of its text.
    docs = spark.createDataFrame([*rows, rows[0], (None, "one", "")], SCHEMA)
    folder = scratch_path(spark, "test", uuid.uuid4().hex)
    found = simhash.near_duplicates(docs, folder).select("doc_id", simhash.hex_digits("bits"), "component_id").collect()
    expected = [(i, f"{bits:016x}", want[i]) for i, bits in want_bits]
    expected += [expected[0], (None, f"{plain_fingerprint('one'):016x}", want[97])]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert 2 < len(set(want.values())) < len({bits for _, bits in want_bits})


@pytest.mark.parametrize("apart", [1, 2, 3])
def test_every_pair_of_bits_links(apart):
    """Two fingerprints meet in exactly one list if at most two bits differ, wherever these are."""
    base = 0x0123456789ABCDEF
    for bits in itertools.islice(itertools.combinations(range(64), apart), 0, None, 7):
        pair = [base, base ^ sum(1 << b for b in bits)]
        rows = []
        for kind, left_out in enumerate(simhash.LEFT_OUT):
            keep = ~sum(0xFF << 8 * k for k in left_out)
            rows += [(kind, (x & keep) % (1 << 64) >> 1, x) for x in pair]
        rows.sort()
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*((k, s, x - (x >> 63 << 64)) for k, s, x in rows))], names=["kind", "shared", "bits"])
        assert sum(len(b) for b in simhash._link(iter([batch]))) == (apart <= 2)


def test_job_over_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.near_duplicate_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "fingerprint", "component_id"] and found.count() == 0
