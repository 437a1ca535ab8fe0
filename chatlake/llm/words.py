"""Vectorised hashing of the words and word windows of a batch of texts.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All functions work on whole Arrow string
arrays with numpy and need a few dozen bytes of memory per text byte, so
callers cut their batches with `slices` first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240229).integers(0, 1 << 64, 256, np.uint64)
#: An odd multiplier has an inverse modulo 2**64, which makes prefix sums subtractable.
_BASE = 0x9E3779B97F4A7C15


@lru_cache(4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the multiplier and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _sized(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(SLICE_BYTES + 1, 1 << (n + 1).bit_length()) if n >= SLICE_BYTES else SLICE_BYTES + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of text; a longer text comes alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(size):
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and for each text the index of its first word.

    The second array has one more entry than there are texts. A null text has
    no words. `lower` maps A-Z to a-z first.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    word = ~_SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _sized(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RANDOM[(_LOWER if lower else _SAME)[data]] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, offsets)


def windows(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling (Rabin-Karp) hashes of every run of `width` words within one text.

    Returns the hashes in order and, for each text, the index of its first
    window (one more entry than there are texts).
    """
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if not bounds[-1]:
        return np.empty(0, np.uint64), bounds
    at = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], counts)
    up, down = _sized(len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=total[1:])
    return mix((total[at + width] - total[at]) * down[at] + np.uint64(width)), bounds
