"""Connected components of an undirected graph given as a table of links.

``components`` contracts the graph round by round. A round first links the
vertices inside every partition with union-find, which turns any number of
links into at most one per vertex, then lets each vertex follow its smallest
neighbour. Tables are written to the shared checkpoint folder between rounds,
so a lost executor costs one round, and nothing but row counts reaches the
driver. A vertex with very many links is no hot key: minima combine before the
shuffle, and Spark can split the joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebook.session import stage


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest vertex reachable from each of the vertices ``0 .. size - 1``."""
    parent = np.arange(size)
    while len(left):
        a, b = parent[left], parent[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        parent[np.maximum(a, b)] = np.minimum(a, b)
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent = up
    return parent


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each vertex to its smallest connected vertex, equal in reach to the given links."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = roots(len(ids), at[: len(a)], at[len(a) :])
    child = root != np.arange(len(ids))
    return ids[child], ids[root[child]]


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a, b = spanning_links(
            np.concatenate([a, batch.column("a").to_numpy(zero_copy_only=False)]),
            np.concatenate([b, batch.column("b").to_numpy(zero_copy_only=False)]),
        )
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every vertex of ``links (a, b)`` that has a link to another one.

    ``component_id`` is the smallest id that can be reached. Links with a null
    end and links of a vertex to itself count as absent. An empty table gives
    an empty result.
    """
    spark = links.sparkSession
    edges = stage(
        links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")).mapInArrow(_thin, "a long, b long"),
        "links",
    )
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # Every vertex points to a smaller one or to itself, so following the pointer twice is safe.
        hop = lowest.select(F.col("a").alias("low"), F.col("low").alias("next"))
        step = stage(lowest.join(hop, "low").select("a", F.col("next").alias("low")), "step")
        steps.append(step)
        left = edges.join(step, "a").select(F.col("low").alias("a"), "b")
        moved = left.join(step.select(F.col("a").alias("b"), F.col("low").alias("to")), "b").select("a", F.col("to").alias("b"))
        # Linked vertices point to linked ones, so no component falls apart.
        edges = stage(moved.where("a <> b").distinct().mapInArrow(_thin, "a long, b long"), "links")
    if not steps:
        return spark.createDataFrame([], "id long, component_id long")
    found = steps[0].select(F.col("a").alias("id"), F.col("low").alias("component_id"))
    for step in steps[1:]:
        onward = step.select(F.col("a").alias("component_id"), F.col("low").alias("further"))
        found = found.join(onward, "component_id", "left").select("id", F.coalesce("further", "component_id").alias("component_id"))
    return found
