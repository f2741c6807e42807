"""Vectorised word and shingle hashing over Arrow string columns.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return. The functions here work on a whole column
of texts at once with numpy, so a task never loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Odd multipliers; products wrap at 64 bits, where every odd number has an inverse.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random-looking 64-bit value per byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_POWER_CACHE: dict[int, np.ndarray] = {}


def _cached_powers(base: int, n: int) -> np.ndarray:
    have = _POWER_CACHE.get(base)
    if have is None or len(have) < n:
        have = _POWER_CACHE[base] = powers(base, max(n, 1 << 16))
    return have[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, concatenated, and the ``n + 1`` offsets of its rows.

    A null counts as an empty text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    if len(ends) == 0:
        ends = np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data and ends[-1] > ends[0] else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def running_sums(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(total, down)`` such that ``(total[b] - total[a]) * down[a]`` hashes the bytes ``a .. b - 1``."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_CODES[raw] * _cached_powers(BYTE_BASE, len(raw)), out=total[1:])
    return total, _cached_powers(pow(BYTE_BASE, -1, 1 << 64), len(raw) + 1)


class Words(NamedTuple):
    """All words of a column: 64-bit hash, byte range, and where each row's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_starts: np.ndarray  # n + 1 positions into the arrays above


def words(raw: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Split every row into words and hash each word."""
    n = len(raw)
    if n == 0:
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, np.zeros(len(offsets), np.int64))
    inside = ~_SPACES[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total, down = running_sums(_LOWER[raw] if lower else raw)
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


GRAM_BITS = 48


def grams(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """48-bit hash of every shingle of ``size`` words, repeats included, and its row.

    A row with fewer than ``size`` words but at least one has a single shingle,
    its whole word sequence. A row without words has none.
    """
    counts = np.diff(found.row_starts)
    n = len(found.hashes)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = found.hashes.copy()
    for k in range(1, size):
        value[: n - k] = value[: n - k] * np.uint64(WORD_BASE) + found.hashes[k:]
    full = np.maximum(counts - size + 1, 0)
    row = np.repeat(np.arange(len(counts)), full)
    at = np.arange(len(row)) + (found.row_starts[:-1] - np.cumsum(full) + full)[row]
    value = value[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            whole[has] = whole[has] * np.uint64(WORD_BASE) + found.hashes[found.row_starts[short[has]] + k]
        value = np.concatenate([value, whole + counts[short].astype(np.uint64)])
        row = np.concatenate([row, short])
    return mix(value) >> np.uint64(64 - GRAM_BITS), row


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every row: (48-bit hashes sorted within each row, ``n + 1`` row starts)."""
    rows = len(found.row_starts) - 1
    value, row = grams(found, size)
    # Row and hash share one 64-bit key, which sorts far faster than two keys.
    out, starts, done = [], [np.zeros(1, np.int64)], 0
    block = 1 << (64 - GRAM_BITS)
    for first in range(0, max(rows, 1), block):
        mine = (row >= first) & (row < first + block) if rows > block else slice(None)
        key = np.sort(((row[mine] - first).astype(np.uint64) << np.uint64(GRAM_BITS)) | value[mine])
        if len(key):
            key = key[np.concatenate([[True], key[1:] != key[:-1]])]
        edges = np.arange(1, min(block, rows - first) + 1, dtype=np.uint64)
        last = np.searchsorted(key, (edges - np.uint64(1)) << np.uint64(GRAM_BITS) | np.uint64((1 << GRAM_BITS) - 1), side="right")
        starts.append(last + done)
        done += len(key)
        out.append(key & np.uint64((1 << GRAM_BITS) - 1))
    return np.concatenate(out), np.concatenate(starts)[: rows + 1]


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their texts hold about ``limit`` bytes; a longer text comes alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
