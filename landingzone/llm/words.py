"""Words of many texts at once, as 64-bit hashes, straight from Arrow's UTF-8 buffers.

A word is a longest run of digits, ASCII letters and non-ASCII characters; ``A-Z`` count as ``a-z``.
In UTF-8 that is a run of bytes, so a whole batch of texts is split with a few array operations
and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_BYTES = 1 << 20
_PRIME = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Words of a batch in text order; ``first[i]:first[i + 1]`` are those of text ``i``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins (one more entry than texts). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds to a hash (0: no part of a word), and lower case as a byte."""
    value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_PRIME)) | np.uint64(1)
    inside = np.zeros(256, bool)
    inside[48:58] = inside[65:91] = inside[97:123] = inside[128:] = True
    value[65:91] = value[97:123]
    value[~inside] = 0
    return value, inside


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _PRIME, np.uint64)
    down = np.full(n, pow(_PRIME, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _segments(inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of about SEGMENT_BYTES that end where no word does."""
    at, n = 0, len(inside)
    while at < n:
        to = min(at + SEGMENT_BYTES, n)
        while to < n and inside[to - 1]:
            step = inside[to : to + 4096]
            gap = np.flatnonzero(~step)
            to += int(gap[0]) + 1 if len(gap) else len(step)
        yield at, to
        at = to


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of texts given by :func:`text_bytes`."""
    value, is_word = _tables()
    opens = np.zeros(len(data) + 1, bool)
    opens[bounds] = True
    inside_all = is_word[data]
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, to in _segments(inside_all):
        inside, new = inside_all[at:to], opens[at : to + 1]
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        start = np.flatnonzero(after & (~before | new))
        end = np.flatnonzero(before & (~after | new))
        up, down = _powers(max(SEGMENT_BYTES, 1 << (to - at).bit_length()))
        total = np.zeros(to - at + 1, np.uint64)
        np.cumsum(value[data[at:to]] * up[: to - at], out=total[1:])
        hashes.append(mix((total[end] - total[start]) * down[start]))
        starts.append(start + at)
        ends.append(end + at)
    starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, bounds))


def words_of(column: pa.Array | pa.ChunkedArray) -> Words:
    return split_words(*text_bytes(column))


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside a text, and its text's number.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    h, first = words.hashes, words.first
    n = np.diff(first)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), counts)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first[:-1][text]
    length = np.minimum(n, width)[text]
    out = np.zeros(len(text), np.uint64)
    for k in range(width):
        more = length > k
        out[more] = mix(out[more] * np.uint64(_PRIME) + h[begin[more] + k])
    return out, text


def slices(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Neighbouring texts together while they have up to ``most`` bytes; a longer text goes alone."""
    at, n = 0, len(bounds) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield at, to
        at = to


def with_text(docs: DataFrame, keep: tuple[str, ...]) -> tuple[DataFrame, str]:
    """The columns ``keep`` and the text, sent once, and the name that the text has there."""
    if "text" in keep:
        return docs.select(*keep), "text"
    return docs.select(*keep, F.col("text").alias("__text")), "__text"
