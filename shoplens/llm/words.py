"""Vectorised words and hashes of Arrow text columns.

A word is a maximal run of characters other than blank and the ASCII controls
TAB to CR. The functions work on UTF-8 bytes with numpy, a megabyte at a
time, so a batch of long texts needs no more memory than a batch of short ones
(one text always stays whole).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text bytes worked on at once
SEGMENT_BYTES = 1 << 17  # bytes per prefix-sum; small enough to stay in the CPU cache

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    if n != SEGMENT_BYTES:  # one very long word: not worth keeping
        return series(_BASE), series(pow(_BASE, -1, 1 << 64))
    if n not in _POWERS:
        _POWERS[n] = series(_BASE), series(pow(_BASE, -1, 1 << 64))
    return _POWERS[n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``, given in ascending order."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + SEGMENT_BYTES, side="right")))
        size = int(ends[to - 1]) - low
        power, inverse = _powers(max(SEGMENT_BYTES, 1 << max(size, 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[low : low + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * inverse[s]
        at = to
    return mix(out)


class Texts:
    """Some rows of a text column as one run of UTF-8 bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets, self.first)

    def spans(self, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and where each text's words begin (one more than texts)."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(self) + 1, np.int64)
        inside = ~separator[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1] | edge[1:-1]
        end[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and where each text's words begin."""
        starts, ends, bounds = self.spans()
        return span_hashes(self.data, starts, ends), bounds

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes per text."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.offsets])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string column in order, about ``limit`` bytes at a time; NULL reads as ''."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Texts(data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row], row)
        row = to
    pa.default_memory_pool().release_unused()  # a worker that waits for its next task keeps what it doesn't give back


def text_of(bounds: np.ndarray) -> np.ndarray:
    """The text number of every word, from where each text's words begin."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ngrams(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and where each text's runs begin."""
    lengths = np.maximum(np.diff(bounds) - n + 1, 0)
    run_bounds = np.concatenate([[0], np.cumsum(lengths)])
    if not run_bounds[-1]:
        return np.zeros(0, np.uint64), run_bounds
    at = np.arange(run_bounds[-1]) + np.repeat(bounds[:-1] - run_bounds[:-1], lengths)
    h = words[at]
    for k in range(1, n):
        h = h * np.uint64(_BASE) + words[at + k]
    return (mix(h) if n > 1 else h), run_bounds


def byte_ngrams(texts: Texts, n: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of ``n`` bytes within a text, and where each text's runs begin."""
    count = len(texts.data) - n + 1
    lengths = np.maximum(np.diff(texts.offsets) - n + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    if not bounds[-1]:
        return np.zeros(0, np.uint32), bounds
    h = np.zeros(count, np.uint32)
    for k in range(n):
        h = (h ^ texts.data[k : k + count]) * np.uint32(0x01000193)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x2C1B3C6D)
    h ^= h >> np.uint32(13)
    inside = np.ones(count, bool)
    for k in range(1, n):  # runs that would reach into the next text
        cut = texts.offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < count)]] = False
    return (h[inside] if len(texts) > 1 else h) % np.uint32(buckets), bounds


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between one bound and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
