"""Find benchmark items inside documents by greedy string tiling.

A document and an item that share a run of ``min_words`` words are tiled: the
longest common run is marked in both, then the next longest that overlaps no
marked word, until none of ``min_words`` is left. The marked share of the item
is its coverage, whatever order the document has its parts in. Common runs are
found by comparing rolling hashes of ``min_words`` words.

Items are sent to the documents in blocks of bounded size, so documents are
never shuffled and any number of items can be checked.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebook.llm.words import Words, by_bytes, grams, text_bytes, words

BLOCK_BYTES = 32 << 20


class Items(NamedTuple):
    """Seeds of a block of benchmark items: sorted hashes with their item and place in it."""

    ids: np.ndarray
    sizes: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _seeds(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and word position of every run of ``size`` words; shorter texts have none."""
    seeds, row = grams(found, size)
    counts = np.diff(found.row_starts)
    full = np.maximum(counts - size + 1, 0)
    seeds, row = seeds[: full.sum()], row[: full.sum()]
    return seeds, row, np.arange(len(row)) - (np.cumsum(full) - full)[row]


def index_items(ids: np.ndarray, texts: pa.Array, min_words: int) -> Items:
    found = words(*text_bytes(texts))
    seeds, row, place = _seeds(found, min_words)
    order = np.argsort(seeds, kind="stable")
    return Items(ids, np.diff(found.row_starts), seeds[order], row[order], place[order])


def tiled_words(in_item: np.ndarray, in_doc: np.ndarray, min_words: int) -> int:
    """Words of an item that tiles cover, given the positions of all common seeds in both texts."""
    order = np.lexsort((in_item, in_doc - in_item))
    a, b = in_item[order], in_doc[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(b - a) != 0) | (np.diff(a) != 1)]))
    length = np.diff(np.append(new, len(a))) + min_words - 1
    runs = [(-int(n), int(x), int(y)) for n, x, y in zip(length, a[new], b[new], strict=True)]
    heapq.heapify(runs)
    marked_a, marked_b, covered = set(), set(), 0
    while runs:
        size, x, y = heapq.heappop(runs)
        free = [k for k in range(-size) if x + k not in marked_a and y + k not in marked_b]
        if len(free) == -size:
            marked_a.update(range(x, x - size))
            marked_b.update(range(y, y - size))
            covered -= size
            continue
        start = 0
        for k in range(1, len(free) + 1):  # what a marked tile leaves of this run competes again
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= min_words:
                    heapq.heappush(runs, (start - k, x + free[start], y + free[start]))
                start = k
    return covered


def _leaks(texts: pa.Array, items: Items, min_words: int, coverage: float) -> Iterator[tuple[int, int, float]]:
    """``(row, item, covered share)`` of every item that a text covers far enough."""
    seeds, row, place = _seeds(words(*text_bytes(texts)), min_words)
    low = np.searchsorted(items.seeds, seeds)
    hit = np.flatnonzero((low < len(items.seeds)) & (items.seeds[np.minimum(low, len(items.seeds) - 1)] == seeds)) if len(items.seeds) else []
    if len(hit) == 0:
        return
    low, many = low[hit], np.searchsorted(items.seeds, seeds[hit], side="right") - low[hit]
    at = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    row, in_doc, item, in_item = np.repeat(row[hit], many), np.repeat(place[hit], many), items.item[at], items.place[at]
    order = np.lexsort((in_item, item, row))
    row, in_doc, item, in_item = row[order], in_doc[order], item[order], in_item[order]
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(item) != 0), [True]]))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        size = items.sizes[item[a]]
        reach = np.unique(in_item[a:b])
        most = np.minimum(np.diff(np.append(reach, reach[-1] + min_words)), min_words).sum()
        if most >= coverage * size:  # else even overlapping tiles could not cover enough
            share = tiled_words(in_item[a:b], in_doc[a:b], min_words) / size
            if share >= coverage:
                yield int(row[a]), int(item[a]), float(share)


def leaked_items(benchmark: DataFrame, text: Column | str, min_words: int = 5, coverage: float = 0.8) -> Column:
    """Items of ``benchmark (item_id, text)`` that a text column covers at least to the share ``coverage``.

    The column is an array of ``item_id`` and ``coverage``, empty without any.
    Letters A-Z count as lower case. Null texts, items shorter than
    ``min_words`` and items without an id match nothing.
    """
    items = benchmark.where("item_id is not null and text is not null")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    total = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))

    def search(block: int) -> Column:
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        ids = part.column("item_id").to_numpy()
        sent = items.sparkSession.sparkContext.broadcast(index_items(ids, part.column("text").combine_chunks(), min_words))

        @F.arrow_udf("array<struct<item_id: long, coverage: double>>")
        def leaks(texts: pa.Array) -> pa.Array:
            out: list[list[dict]] = []
            for batch in by_bytes(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
                found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
                for row, item, share in _leaks(batch.column("text"), sent.value, min_words, coverage):
                    found[row].append({"item_id": int(sent.value.ids[item]), "coverage": share})
                out += found
            return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())])))

        return leaks(text)

    return F.concat(*[search(block) for block in range(blocks)])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 5, coverage: float = 0.8) -> DataFrame:
    """``doc_id, item_ids, coverage, contaminated`` for every document.

    ``item_ids`` lists the benchmark items that the document holds, ascending;
    ``coverage`` is the largest covered share of one, 0 without any. See
    ``leaked_items`` for what counts. Rows may repeat, and each gets its own
    result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), leaked_items(benchmark, "text", min_words, coverage).alias("leaks"))
    return rows.select(
        "doc_id",
        F.array_sort(F.array_distinct("leaks.item_id")).alias("item_ids"),
        F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0)).alias("coverage"),
        (F.size("leaks") > 0).alias("contaminated"),
    )
