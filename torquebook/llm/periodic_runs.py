"""Find stretches of text in which the same words come round again and again.

A run is a longest stretch of words with a smallest period: words that many
places apart are identical. Runs end in a square, two equal halves, that the
next word breaks. In the suffix array, both halves of such a square start in one
LCP interval whose depth is the period, on different sides of a split. So every
split's smaller side is read, and the inverse suffix array tells whether the
suffix one depth further on, or back, lies on the other side. Rotating these
squares to the left gives the runs; no suffix tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebook.llm.words import WORD_BASE, Words, by_bytes, mix, powers, text_bytes, words

MIN_LENGTH = 24
MIN_EXPONENT = 3


def repeated_window(min_length: int, min_exponent: int) -> int:
    """Words that every run has at least twice in a row of equal windows, whatever its period."""
    return min(max(min_length - q, (min_exponent - 1) * q) for q in range(1, min_length + 1))


def repeated_words(found: Words, row: np.ndarray, window: int) -> np.ndarray:
    """Mark the words inside windows that occur twice in their row; runs lie within such stretches."""
    n = len(found.hashes)
    covered = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(np.arange(n) + window <= found.row_starts[1:][row])
    if len(at) == 0:
        return np.zeros(n, bool)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found.hashes * powers(WORD_BASE, n))])
    down = powers(pow(WORD_BASE, -1, 1 << 64), n)
    key = mix((total[at + window] - total[at]) * down[at]) ^ mix(row[at].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        place = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
        hit = at[twice[place] == key]
        covered += np.bincount(hit, minlength=n + 1) - np.bincount(hit + window, minlength=n + 1)
    return np.cumsum(covered)[:-1] > 0


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """For sorted values, the position at which each one's group of equals starts."""
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    return np.maximum.accumulate(np.where(first, np.arange(len(ordered)), 0))


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and ranks of all suffixes by their first 1, 2, 4, ... symbols.

    The last ranks are all different: they are the inverse suffix array. Each
    pass doubles the compared length, and sorts only suffixes still tied.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = _group_starts(symbols[order])
    levels, span = [rank.astype(np.int32)], 1
    tied = np.arange(n)
    while True:
        same = np.concatenate([[False], rank[order[tied[1:]]] == rank[order[tied[:-1]]], [False]])
        tied = tied[same[1:] | same[:-1]]
        if len(tied) == 0:
            return order, levels
        suffix = order[tied]
        ahead = suffix + span
        key = rank[suffix] * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        order[tied] = suffix[by_key]
        rank[suffix[by_key]] = tied[_group_starts(key[by_key])]
        levels.append(rank.astype(np.int32))
        span *= 2


def common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Symbols that each suffix shares with the one before it in the suffix array (0 for the first)."""
    n = len(order)
    shared = np.zeros(n, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = order[:-1] + shared[1:], order[1:] + shared[1:]
        inside = np.maximum(a, b) < n
        equal = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        shared[1:] += equal.astype(np.int64) << k
    return shared


def _splits(depths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place between neighbours in the suffix array, the interval that it splits in two."""
    n = len(depths)
    left, right, open_at = [0] * n, [n] * n, [0]
    for b in range(1, n):
        depth = depths[b]
        while depths[open_at[-1]] > depth:
            right[open_at.pop()] = b
        left[b] = open_at[-1]
        open_at.append(b)
    return np.array(left), np.array(right)


def find_runs(symbols: np.ndarray, min_length: int, min_exponent: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, period)`` of every run, by start; no run is longer than ``longest``."""
    n = len(symbols)
    order, levels = sort_suffixes(symbols)
    place = levels[-1]
    depths = common_prefixes(order, levels)
    left, right = _splits(depths.tolist())
    split = np.flatnonzero((depths > 0) & (depths * min_exponent <= longest))
    left, right, depth = left[split], right[split], depths[split]
    smaller_left = split - left <= right - split
    start, stop = np.where(smaller_left, left, split), np.where(smaller_left, split, right)
    other, other_stop = np.where(smaller_left, split, left), np.where(smaller_left, right, split)
    count = stop - start
    of = np.repeat(np.arange(len(split)), count)
    suffix = order[np.arange(len(of)) + (start - np.cumsum(count) + count)[of]]
    squares = []
    for partner, first in ((suffix + depth[of], suffix), (suffix - depth[of], suffix - depth[of])):
        inside = (partner >= 0) & (partner < n)
        at = place[np.clip(partner, 0, n - 1)]
        hit = inside & (at >= other[of]) & (at < other_stop[of])
        squares.append((first[hit], depth[of[hit]]))
    begin, period = (np.concatenate(x) for x in zip(*squares, strict=True))
    end = begin + 2 * period
    for k in range(len(levels) - 1, -1, -1):  # rotate to the left for as long as the period holds
        back = begin - (1 << k)
        equal = (back >= 0) & (levels[k][np.maximum(back, 0)] == levels[k][np.maximum(back, 0) + period])
        begin = np.where(equal, back, begin)
    long = (end - begin >= min_length) & (end - begin >= min_exponent * period)
    begin, end, period = begin[long], end[long], period[long]
    by = np.lexsort((period, end, begin))
    begin, end, period = begin[by], end[by], period[by]
    # Squares of two or more periods end the same run; the smallest period comes first.
    new = np.ones(len(begin), bool)
    new[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    begin, end, period = begin[new], end[new], period[new]
    by = np.lexsort((period, begin))
    return begin[by], end[by], period[by]


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """Find every run of at least ``min_length`` words and ``min_exponent`` periods in every text.

    Words are separated by ASCII white space and compared exactly. Returns
    ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in
    words, counted from 0, by start and then period) and ``collapsed``, the text
    with only the first period of each run, its words joined by single spaces.
    A null or empty text has no words. Rows may repeat and ``doc_id`` may be
    null; other columns are ignored. A task holds about a megabyte of text at a
    time, or one longer text; memory grows with the logarithm of its runs.
    """
    window = repeated_window(min_length, min_exponent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            raw, offsets = text_bytes(batch.column("text"))
            found = words(raw, offsets, lower=False)
            counts = np.diff(found.row_starts)
            row = np.repeat(np.arange(len(counts)), counts)
            at = np.flatnonzero(repeated_words(found, row, window))
            gone = np.zeros(len(row) + 1, np.int64)
            begin = end = period = of = np.zeros(0, np.int64)
            if len(at):
                apart = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(row[at]) > 0)])
                stretch = np.cumsum(apart)
                symbols = mix(found.hashes[at] ^ mix(stretch.astype(np.uint64)))
                begin, end, period = find_runs(symbols, min_length, min_exponent, int(np.bincount(stretch).max()))
                begin, end = at[begin], at[end - 1] + 1
                of = row[begin]
                gone += np.bincount(begin + period, minlength=len(gone)) - np.bincount(end, minlength=len(gone))
            keep = np.cumsum(gone)[:-1] == 0
            data, collapsed, has_runs = raw.tobytes(), [], np.bincount(of, minlength=len(counts)) > 0
            for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                parts = data[a:b].split()
                if has_runs[k]:
                    parts = compress(parts, keep[found.row_starts[k] : found.row_starts[k + 1]].tolist())
                collapsed.append(b" ".join(parts))
            items = pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (begin - found.row_starts[of], end - begin, period)], ["start", "length", "period"]
            )
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(counts) + 1)), pa.int32()), items)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), runs, pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most periods, and checksums of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    most = F.array_min(
        F.transform(
            "runs", lambda r: F.struct((-r["length"] / r["period"]).alias("periods"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))
        )
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
