"""Near-duplicate vectors by product quantisation.

Vectors are put into the inverted list of their nearest coarse centre, and what
is left after subtracting it is stored as one code per subspace. A vector then
searches its own list and every earlier list that can hold a partner; vectors of
later lists come to it. Distances to coded vectors come from a table per
subspace, and only pairs that the coding error leaves open are compared exactly.
Centres and codes are fitted on a bounded sample; they decide the speed, while
the search limits follow from the triangle inequality and lose no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebook.llm.components import components, spanning_links
from torquebook.session import stage

SAMPLE_ROWS = 20_000
MAX_LISTS = 256
SUBSPACES = 8
CODES = 32
BLOCK_ROWS = 1024
SLICE_PAIRS = 1 << 16  # pairs of a query and a member that a task compares at once


class Codebook(NamedTuple):
    centres: np.ndarray  # lists x dimensions
    codes: list[np.ndarray]  # per subspace: codes x dimensions of the subspace
    cuts: np.ndarray  # first dimension of each subspace, and the end


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre, and the squared distances to all."""
    apart = np.maximum((x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1), 0)
    return apart.argmin(1), apart


def _centres(x: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(rounds):
        home, _ = _nearest(x, centres)
        sums, sizes = np.zeros_like(centres), np.bincount(home, minlength=len(centres))
        np.add.at(sums, home, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def fit_codebook(x: np.ndarray, seed: int = 5) -> Codebook:
    """Coarse centres and subspace codes of unit vectors ``x``."""
    rng = np.random.default_rng(seed)
    centres = _centres(x, max(1, min(MAX_LISTS, int(np.sqrt(len(x))))), rng)
    rest = x - centres[_nearest(x, centres)[0]]
    cuts = np.linspace(0, x.shape[1], min(SUBSPACES, x.shape[1]) + 1).astype(int)
    return Codebook(centres, [_centres(rest[:, a:b], CODES, rng) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], cuts)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _place(batches: Iterator[pa.RecordBatch], book: Codebook, reach: float) -> Iterator[pa.RecordBatch]:
    """Every vector with its own list (``home``) and all lists that it searches."""
    between = np.sqrt(_nearest(book.centres, book.centres)[1])
    for batch in batches:
        if batch.num_rows == 0:
            continue
        x = _matrix(batch.column("unit"))
        home, apart = _nearest(x, book.centres)
        # A partner in another list lies beyond the plane halfway between the two centres.
        plane = (apart - apart[np.arange(len(x)), home][:, None]) / np.maximum(2 * between[home], 1e-12)
        plane[np.arange(len(x)), home] = 0
        # Of two lists, the later one's vectors search the earlier one, which finds each link between them once.
        row, target = np.nonzero((plane <= reach + 1e-6) & (np.arange(len(book.centres)) <= home[:, None]))
        ends = np.searchsorted(row, np.arange(len(x) + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(target, pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("id", "label", "unit", "copies")), pa.array(home, pa.int32()), lists],
            ["id", "label", "unit", "copies", "home", "lists"],
        )


def _search(table: pa.Table, book: Codebook, least: float, reach: float) -> pa.Table:
    """Compare a block of queries with a block of one list's members."""
    ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
    member, home = table.column("member").to_numpy(zero_copy_only=False), table.column("home").to_numpy()
    x = _matrix(table.column("unit").combine_chunks())
    own, asks = np.flatnonzero(member), np.flatnonzero(~member)
    a, b, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(len(ids), np.int64)
    if len(own) and len(asks):
        here = table.column("list")[0].as_py()
        centre = book.centres[here]
        rest = x[own] - centre
        coded = np.zeros(len(own))
        codes = []
        for k, (start, stop) in enumerate(zip(book.cuts[:-1], book.cuts[1:], strict=True)):
            code, apart = _nearest(rest[:, start:stop], book.codes[k])
            codes.append(code)
            coded += apart[np.arange(len(own)), code]
        error = np.sqrt(coded)
        step = max(1, SLICE_PAIRS // len(own))
        for first in range(0, len(asks), step):
            some = asks[first : first + step]
            distance = np.zeros((len(some), len(own)))
            for k, (start, stop) in enumerate(zip(book.cuts[:-1], book.cuts[1:], strict=True)):
                distance += _nearest(x[some, start:stop] - centre[start:stop], book.codes[k])[1][:, codes[k]]
            q, m = np.nonzero(np.sqrt(distance) <= reach + error + 1e-6)
            cosine = np.einsum("ij,ij->i", x[some[q]], x[own[m]])
            linked = (cosine >= least) & (ids[some[q]] != ids[own[m]])
            q, m = some[q[linked]], own[m[linked]]
            np.add.at(found, q, copies[m])
            # Members don't search the lists of vectors that come from elsewhere, so these links count for both here.
            other = home[q] != here
            np.add.at(found, m[other], copies[q[other]])
            left, right = spanning_links(ids[q], ids[m])
            a.append(left)
            b.append(right)
    a, b = spanning_links(np.concatenate(a), np.concatenate(b))
    counted = ids[found > 0]
    return pa.table(
        {
            "a": pa.array(np.concatenate([counted, a]), pa.int64()),
            "b": pa.array(np.concatenate([counted, b]), pa.int64()),
            "n": pa.array(np.concatenate([found[found > 0], np.zeros(len(a), np.int64)]), pa.int64()),
        }
    )


def similar_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Reads ``vec_id, embedding, label`` and returns ``vec_id, n_links,
    component_id, kept`` for every row. ``component_id`` is the smallest
    ``vec_id`` that links reach. A vector that is null, empty, zero or has null
    or non-finite components, and one without a label or id, links with
    nothing. Equal vectors are searched once and counted as often as they
    occur. All vectors must have the same number of dimensions.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, e: s + e * e)))
    # Null components make the norm null, others that are not finite make it so too.
    valid = rows.where("vec_id is not null and label is not null and norm > 0 and norm < double('infinity')")
    # Inside a transform of the vector, the norm would be worked out again for every component.
    norms = F.array_repeat("norm", F.size("v"))
    unit = stage(valid.select("vec_id", "label", F.zip_with("v", norms, lambda e, norm: e / norm).alias("unit")), "vectors")
    unique = stage(unit.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "unique")
    sample = unique.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("unit").toArrow().column("unit").combine_chunks()
    if len(sample) == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    book = fit_codebook(_matrix(sample))
    reach = float(np.sqrt(max(2 - 2 * least, 0)))
    schema = "id long, label string, unit array<double>, copies long, home int, lists array<int>"
    placed = stage(unique.mapInArrow(lambda batches: _place(batches, book, reach), schema), "lists")

    # Large lists are cut into blocks of members and of queries, and each pair of blocks is a task.
    cells = ["label", "list"]
    searches = placed.select("*", F.explode("lists").alias("list")).drop("lists")
    sizes = searches.groupBy(cells).agg(F.count_if(F.col("home") == F.col("list")).alias("members"), F.count(F.lit(1)).alias("queries"))
    sizes = sizes.where("members > 0").select(*cells, F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("m"), F.ceil(F.col("queries") / BLOCK_ROWS).cast("int").alias("q"))
    sizes = stage(sizes, "sizes")
    mine = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    fields = [*cells, "row", "col", "id", "unit", "copies", "home", "member"]
    members = placed.withColumn("list", F.col("home")).join(sizes, cells)
    members = members.withColumn("row", mine("m")).withColumn("col", F.explode(F.expr("sequence(0, q - 1)"))).withColumn("member", F.lit(True))
    queries = searches.join(sizes, cells).withColumn("col", mine("q")).withColumn("row", F.explode(F.expr("sequence(0, m - 1)"))).withColumn("member", F.lit(False))
    found = stage(
        members.select(fields)
        .unionByName(queries.select(fields))
        .groupBy(*cells, "row", "col")
        .applyInArrow(lambda table: _search(table, book, least, reach), "a long, b long, n long"),
        "links",
    )
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = components(found.where("n = 0").select("a", "b"))
    merged = unique.join(counts, "id", "left").join(groups, "id", "left")
    merged = merged.select("label", "unit", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    linked = unit.join(merged, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not coalesce(vec_id is not null and label is not null and norm > 0 and norm < double('infinity'), false)")
    alone = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
