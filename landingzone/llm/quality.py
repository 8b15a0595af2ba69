"""Text quality as an ordered grade, by cumulative-link regression on hashed text.

One weight for each hashed feature and one threshold for each grade above the lowest:
``P(grade > k) = sigmoid(weights . features - threshold_k)`` with growing thresholds.
The features of a text are the words that occur in it, the beginnings of its words, how large a part of
its words begins alike, and how large a part of it repeats itself, shouts or is made of symbols.

The texts to learn from are drawn by grade, since abuse is rare. Labels that were held out from the fit then
set, for each language, the probability from which a text is selected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landingzone.llm.linear import minimise, sigmoid
from landingzone.llm.sampling import sampled_by
from landingzone.llm.words import mix, owners, slices, split_words, text_bytes, with_text

BITS = 18
PREFIX_BYTES = 5
# Beginnings that are counted, in bytes, and the shares of a text's words that make another feature each.
COUNTED_BYTES = (2, 3, 4)
COUNTED_SHARES = (0.01, 0.015, 0.02, 0.03, 0.04, 0.05, 0.06, 0.08)
BATCH_BYTES = 1 << 20
GRADE_ROWS = 5_000
# One in so many labels is held out, and a language needs so many of each grade there for a cutoff of its own.
HELD_OUT = 4
LEAST_HELD = 20


class Grader(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray
    cutoff: float = 0.5
    by_language: dict[str, float] = {}

    def selects(self, language: Column | None = None) -> Column:
        """Whether a graded text's ``top_probability`` reaches the cutoff of its language."""
        least = F.lit(self.cutoff)
        for name, cutoff in self.by_language.items() if language is not None else ():
            least = F.when(language == name, cutoff).otherwise(least)
        return F.col("top_probability") >= least


def _shares(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, the shares of symbols and of capital letters."""
    symbol, capital = np.zeros(256, bool), np.zeros(256, bool)
    symbol[33:127] = True
    for c in (*range(48, 58), *range(65, 91), *range(97, 123), *b".,'-"):
        symbol[c] = False
    capital[65:91] = True
    size = np.maximum(np.diff(bounds), 1)
    total = [np.concatenate(([0], np.cumsum(kind[data], dtype=np.int64))) for kind in (symbol, capital)]
    return np.stack([np.diff(t[bounds]) / size for t in total], 1)


def _counted(text: np.ndarray, begin: np.ndarray, n: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of text and feature for beginnings that several words of a text share, one for each share they reach."""
    key = text << 40 | (mix(begin) >> np.uint64(24)).astype(np.int64)
    key.sort()
    new = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
    times, key = np.diff(np.append(new, len(key))), key[new]
    text, begin, share = key >> 40, (key & ((1 << 40) - 1)).astype(np.uint64), times / n[key >> 40]
    for level, least in enumerate(COUNTED_SHARES, 1):
        some = (times > 1) & (share >= least)
        bucket = mix(begin[some] * np.uint64(64) + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
        yield text[some] << BITS | bucket.astype(np.int64)


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and feature, each once, in text order."""
    words = split_words(data, bounds)
    text, n = owners(words.first), len(bounds) - 1
    begin, counted = np.zeros(len(text), np.uint64), []
    for k in range(PREFIX_BYTES):
        at = words.starts + k
        byte = data[np.minimum(at, len(data) - 1)].astype(np.uint64)
        byte |= np.where((byte >= 65) & (byte <= 90), np.uint64(32), np.uint64(0))
        begin = (begin << np.uint64(8)) | np.where(at < words.ends, byte, np.uint64(0))
        if k + 1 in COUNTED_BYTES:
            longer = words.ends > at + 1
            counted += _counted(text[longer], begin[longer] + np.uint64(k << 56), np.diff(words.first))
    repeats = np.zeros(len(text), bool)
    repeats[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    share = np.concatenate(
        [_shares(data, bounds), (np.bincount(text[repeats], minlength=n) / np.maximum(np.diff(words.first), 1))[:, None]], 1
    )
    level = np.minimum(share * 20, 10).astype(np.uint64)
    shape = (mix(level + np.arange(1, 4, dtype=np.uint64) * np.uint64(1000)) >> np.uint64(64 - BITS)).astype(np.int64)
    bucket = np.concatenate((words.hashes, mix(begin + np.uint64(1)))) >> np.uint64(64 - BITS)
    key = np.concatenate((np.concatenate((text, text)) << BITS | bucket.astype(np.int64), (np.arange(n)[:, None] << BITS | shape).ravel(), *counted))
    key.sort()
    key = key[np.concatenate(([True], key[1:] != key[:-1]))] if len(key) else key
    return key >> BITS, key & ((1 << BITS) - 1)


def _sums(row: np.ndarray, column: np.ndarray, n: int) -> tuple[Callable[[np.ndarray], np.ndarray], np.ndarray]:
    """A function that adds up a vector's values at the columns of each row, and the number of columns by row."""
    count = np.bincount(row, minlength=n)
    columns, used = column[np.argsort(row, kind="stable")], np.flatnonzero(count)
    begin = (np.cumsum(count) - count)[used]

    def add(vector: np.ndarray) -> np.ndarray:
        out = np.zeros(n)
        if len(used):
            out[used] = np.add.reduceat(vector[columns], begin)
        return out

    return add, count


def fit(text: np.ndarray, feature: np.ndarray, grade: np.ndarray, decay: float = 1e-6, steps: int = 250) -> Grader:
    """Fit weights and ordered thresholds to graded texts given by their features."""
    n, top = len(grade), int(grade.max())
    size = 1 << BITS
    # A word that few of the texts hold would only teach the model to know those texts again.
    common = np.bincount(feature, minlength=size)[feature] > n // 200
    text, feature = text[common], feature[common]
    scale = 1 / np.sqrt(max(1, len(text) / n))
    # The same pairs by text and by feature, so that both sums run over neighbours.
    by_text, texts = _sums(text, feature, n)
    by_feature, _ = _sums(feature, text, size)

    def slope(x: np.ndarray) -> np.ndarray:
        w, cut = x[:size], x[size:]
        z = by_text(w) * scale
        edges = np.concatenate((cut[:1], cut[:1] + np.cumsum(np.exp(cut[1:]))))
        p = sigmoid(z[:, None] - edges)
        # Likelihood of a grade: the difference of neighbouring cumulative probabilities.
        upper = np.concatenate((np.ones((n, 1)), p), 1)
        lower = np.concatenate((p, np.zeros((n, 1))), 1)
        at = np.arange(n), grade
        likely = np.maximum(upper[at] - lower[at], 1e-9)
        g_upper = upper[at] * (1 - upper[at]) / likely
        g_lower = lower[at] * (1 - lower[at]) / likely
        by_z = -(g_upper - g_lower)
        by_edge = np.zeros((n, top))
        has = grade > 0
        by_edge[np.flatnonzero(has), grade[has] - 1] += g_upper[has]
        has = grade < top
        by_edge[np.flatnonzero(has), grade[has]] -= g_lower[has]
        e = by_edge.mean(0)
        tail = np.cumsum(e[::-1])[::-1]
        return np.concatenate(
            (by_feature(by_z) * scale / n + decay * w, tail[:1], tail[1:] * np.exp(cut[1:]))
        )

    # Each weight steps by the inverse of a bound on its own curvature, so rare words learn as fast as common ones.
    bend = by_feature(texts * (scale * scale / 4 / n)) + decay
    x = minimise(slope, np.zeros(size + top), np.concatenate((1 / bend, np.full(top, 0.5))), steps)
    cut = x[size:]
    return Grader((x[:size] * scale).astype(np.float32), np.concatenate((cut[:1], cut[:1] + np.cumsum(np.exp(cut[1:])))))


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch["text"])
        for i, j in slices(bounds, BATCH_BYTES):
            text, feature = features(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
            first = np.searchsorted(text, np.arange(j - i + 1)).astype(np.int32)
            columns = [batch[c].slice(i, j - i) for c in ("grade", "held", "language")]
            columns.append(pa.ListArray.from_arrays(first, pa.array(feature.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=["grade", "held", "language", "features"])


def best_cutoff(chance: np.ndarray, grade: np.ndarray, top: int) -> float | None:
    """The probability that best parts the highest grade from each other one; None if a grade has too few texts.

    It has the largest gap between the share kept of the highest grade and the largest share kept of another.
    """
    parts = [np.sort(chance[grade == g]) for g in range(top + 1)]
    if min(map(len, parts)) < LEAST_HELD:
        return None
    at = np.unique(chance)
    kept = np.stack([1 - np.searchsorted(p, at) / len(p) for p in parts])
    return float(at[np.argmax(kept[top] - kept[:top].max(0))])


def train(docs: DataFrame, grades: DataFrame, language: str | None = None, grade_rows: int = GRADE_ROWS) -> Grader:
    """Fit a grader to documents ``(doc_id, text)`` and their ``(doc_id, grade)``, with grades from 0 upwards.

    It learns from about ``grade_rows`` labels of each grade, chosen by a hash of their id; so few that all executors get
    them. Some of these only set the cutoffs, one for each value of the documents' column ``language`` if it is given.
    Rows without a grade or text don't count. With fewer than two grades every text gets 0 for the highest.
    """
    chosen = sampled_by(grades.where(F.col("grade").isNotNull()), "doc_id", "grade", grade_rows)
    held = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(HELD_OUT)) == 0, F.lit(False))
    chosen = chosen.select("doc_id", F.col("grade").cast("int").alias("grade"), held.alias("held"))
    spoken = (F.col(language) if language else F.lit(None)).cast("string").alias("language")
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text", spoken).join(F.broadcast(chosen), "doc_id")
    rows = rows.select("grade", "held", "language", "text")
    table = rows.mapInArrow(_featured, "grade int, held boolean, language string, features array<int>").toArrow()
    fitted = table.filter(pc.invert(table["held"]))
    grade = fitted["grade"].to_numpy()
    if not len(grade) or grade.max() == 0:
        return Grader(np.zeros(1 << BITS, np.float32), np.zeros(1))
    grader = fit(*_pairs(fitted), grade)
    judged = table.filter(table["held"])
    grade, top = judged["grade"].to_numpy(), len(grader.thresholds)
    text, feature = _pairs(judged)
    chance = sigmoid(np.bincount(text, grader.weights[feature], len(grade)) - grader.thresholds[-1])
    spoken = np.array(judged["language"].to_pylist(), object)
    cutoffs = {name: best_cutoff(chance[spoken == name], grade[spoken == name], top) for name in {*spoken} - {None}}
    overall = best_cutoff(chance, grade, top)
    return grader._replace(
        cutoff=0.5 if overall is None else overall, by_language={k: c for k, c in sorted(cutoffs.items()) if c is not None}
    )


def _pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of all rows."""
    lists = table["features"].combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return np.repeat(np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()


def grade(docs: DataFrame, grader: Grader, *keep: str) -> DataFrame:
    """The columns ``keep`` of each document with its ``expected_grade`` and ``top_probability``.

    The expected grade lies between 0 and the highest; the other is the probability of the highest.
    A null text counts as empty, and a text without words gets 0 for both.
    """
    weights, thresholds = grader.weights, grader.thresholds
    sent, name = with_text(docs, keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch[name])
            chance = np.zeros((len(batch), len(thresholds)))
            for i, j in slices(bounds, BATCH_BYTES):
                part, own = data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
                text, feature = features(part, own)
                z = np.bincount(text, weights[feature], j - i)
                # Three features tell the shares; only words bring more.
                chance[i:j] = sigmoid(z[:, None] - thresholds) * (np.bincount(text, minlength=j - i) > 3)[:, None]
            columns = [batch[k] for k in keep] + [pa.array(chance.sum(1)), pa.array(chance[:, -1])]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "expected_grade", "top_probability"])

    schema = docs.select(*keep).schema.add("expected_grade", "double").add("top_probability", "double")
    return sent.mapInArrow(score, schema)
