"""Language of a text: first its family, then its language within the family.

Both steps are linear support vector machines over hashed runs of one to three letters. Each family
is told from all others; within a family, one machine for each pair of languages votes by its margin.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landingzone.llm.linear import minimise, sigmoid
from landingzone.llm.sampling import sampled_by
from landingzone.llm.words import slices, text_bytes, with_text

BUCKETS = 4096
BATCH_BYTES = 1 << 20
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"

# ISO 639-1 codes by language family; a language that is missing here is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "rm", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "iranian": ["fa", "ku", "ps", "tg"],
    "semitic": ["am", "ar", "he", "mt"],
    "celtic": ["br", "cy", "ga", "gd"],
}


class Machine(NamedTuple):
    """``yes`` against ``no`` (None: any other family), by the sign of the margin."""

    yes: str
    no: str | None


class Identifier(NamedTuple):
    families: dict[str, list[str]]
    machines: list[Machine]
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (s := chr(c)).isalpha():
            table[c] = ord(s.lower()[0])
    return table


def points(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 texts, and where each text begins among them."""
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32), begins[bounds]


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of each hashed letter run in each text, with length 1, and whether the text has letters."""
    code, first = points(data, bounds)
    letter, n = _letters()[code], len(bounds) - 1
    text = np.repeat(np.arange(n), np.diff(first))
    used = letter > 0
    has = np.bincount(text[used], minlength=n) > 0
    # Whatever stands between two words is one gap.
    used[1:] |= (letter[:-1] > 0) & (text[1:] == text[:-1])
    letter, text = letter[used], text[used]
    counts = np.zeros(n * BUCKETS)
    run = np.zeros(len(letter), np.uint32)
    for k in range(3):
        run = run[: len(letter) - k] * np.uint32(0x01000193) + letter[k:] + np.uint32(k + 1)
        same = text[: len(run)] == text[k:]
        bucket = ((run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(20)
        counts += np.bincount(text[: len(run)][same] * BUCKETS + bucket[same], minlength=n * BUCKETS)
    x = np.sqrt(counts.reshape(n, BUCKETS))
    return (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)).astype(np.float32), has


def _separate(x: np.ndarray, side: np.ndarray, cost: float = 30.0) -> np.ndarray:
    """Weights (the last is the offset) of a linear support vector machine with squared hinge loss.

    ``side`` is 1 or -1 for each text, or 0 for texts that take no part.
    """
    share = np.abs(side) * np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))

    def slope(w: np.ndarray) -> np.ndarray:
        short = np.maximum(0, 1 - side * (x @ w[:-1] + w[-1]))
        pull = (share * short * side).astype(np.float32)
        return w - 2 * cost * np.append(pull @ x, pull.sum())

    return minimise(slope, np.zeros(x.shape[1] + 1, np.float32), 1 / (1 + 4 * cost), 100).astype(np.float32)


def describe(codes: list[str]) -> tuple[dict[str, list[str]], list[Machine]]:
    """The families of some languages, and the machines that tell families and then languages apart."""
    family_of = {code: name for name, own in FAMILIES.items() for code in own}
    families: dict[str, list[str]] = {}
    for code in codes:
        families.setdefault(family_of.get(code.lower(), code), []).append(code)
    machines = []
    for name, own in families.items():
        machines += [Machine(name, None)] * (len(families) > 1) + [Machine(a, b) for a, b in combinations(own, 2)]
    return families, machines


def fit(x: np.ndarray, lang: np.ndarray) -> Identifier:
    """Fit all machines to the letter runs of texts in known languages."""
    families, machines = describe(sorted(set(lang)))
    weights = np.zeros((len(machines), BUCKETS + 1), np.float32)
    for k, (yes, no) in enumerate(machines):
        side = np.where(np.isin(lang, families[yes]), 1, -1) if no is None else (lang == yes).astype(int) - (lang == no)
        weights[k] = _separate(x, side)
    return Identifier(families, machines, weights)


def decide(x: np.ndarray, model: Identifier) -> tuple[np.ndarray, np.ndarray]:
    """Language and confidence of each text; ``und`` and 0 from a model that has learned no language."""
    if not model.families:
        return np.full(len(x), UNKNOWN, object), np.zeros(len(x))
    margin = x @ model.weights[:, :-1].T + model.weights[:, -1]
    names = list(model.families)
    by_family = np.zeros((len(x), len(names)))
    votes = {code: np.zeros(len(x)) for codes in model.families.values() for code in codes}
    for k, (yes, no) in enumerate(model.machines):
        if no is None:
            by_family[:, names.index(yes)] = margin[:, k]
        else:
            p = sigmoid(3 * margin[:, k])
            votes[yes] += p
            votes[no] += 1 - p
    family = by_family.argmax(1)
    lang = np.full(len(x), UNKNOWN, object)
    score = sigmoid(3 * by_family.max(1, initial=-1)) if len(names) > 1 else np.ones(len(x))
    for f, name in enumerate(names):
        codes, own = model.families[name], family == f
        vote = np.stack([votes[c][own] for c in codes], 1)
        lang[own] = np.array(codes, object)[vote.argmax(1)]
        if len(codes) > 1:
            score[own] *= vote.max(1) / (len(codes) - 1)
    return lang, score


def _sliced(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, bounds = text_bytes(column)
    for i, j in slices(bounds, BATCH_BYTES):
        for a in range(i, j, 256):
            b = min(a + 256, j)
            yield a, b, *letter_runs(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, x, has in _sliced(batch["text"]):
            lines = pa.array([r.tobytes() for r in x.astype(np.float16)], pa.binary())
            kept = pa.RecordBatch.from_arrays([batch["lang"].slice(i, j - i), lines], names=["lang", "runs"])
            yield kept.filter(pa.array(has))


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The languages of all described texts and the weights of their machines, as one row."""
    parts, lang = [np.zeros((0, BUCKETS), np.float32)], []
    for batch in batches:
        lang += batch["lang"].to_pylist()
        parts.append(np.frombuffer(b"".join(batch["runs"].to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32))
    weights = fit(np.concatenate(parts), np.array(lang, object)).weights
    yield pa.RecordBatch.from_pydict({"codes": [sorted(set(lang))], "weights": [weights.tobytes()]})


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Identifier:
    """Learn from ``(doc_id, text, lang)``, about ``per_language`` texts of each language.

    The sample is fitted in one task, and only the weights come to the driver. Rows without a language or without letters
    teach nothing; without any others, every text is ``und``.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = sampled_by(rows.select("doc_id", "text", "lang"), "doc_id", "lang", per_language)
    described = rows.select("lang", "text").mapInArrow(_described, "lang string, runs binary")
    found = described.repartition(1).mapInArrow(_fitted, "codes array<string>, weights binary").first()
    if found is None:
        return Identifier({}, [], np.zeros((0, BUCKETS + 1), np.float32))
    return Identifier(*describe(found["codes"]), np.frombuffer(found["weights"], np.float32).reshape(-1, BUCKETS + 1))


def identify(docs: DataFrame, model: Identifier, *keep: str) -> DataFrame:
    """The columns ``keep`` of each document with its ``lang_pred`` and ``score`` (0 to 1).

    Only the text decides. A null text, or one without letters, is ``und`` with a score of 0.
    """

    sent, name = with_text(docs, keep)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            for i, j, x, has in _sliced(batch[name]):
                found, sure = decide(x, model)
                lang[i:j], score[i:j] = np.where(has, found, UNKNOWN), np.where(has, sure, 0)
            columns = [batch[k] for k in keep] + [pa.array(lang, pa.string()), pa.array(np.clip(score, 0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "lang_pred", "score"])

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return sent.mapInArrow(predict, schema)
