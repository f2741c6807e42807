"""Show how corpus filters overlap: what each removes in every order in which they could run.

Documents count only by the set of filters that they fail, so the corpus
shrinks to one row per set and part before any order is looked at. A min-plus
product of these sets with the place of each filter in each order then gives
the step that removes a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPY = "E"
FILTERS = "ABCDE"


def text_failures() -> dict[str, Column]:
    """Failure conditions on ``text`` and its ``words``: short, repetitive, shouting, full of symbols."""
    return {
        "A": F.size("words") < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 10 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count documents per ``part`` (language, empty if null) and ``mask``, the set of ``FILTERS`` they fail.

    Bit k of the mask stands for the k-th filter. The last one, ``E``, fails
    documents whose text also belongs to a smaller ``doc_id``, wherever that is
    in the table; rows with the same id don't count as each other's copies, and
    a null id is no copy. ``good`` and ``toxic`` count the documents with such a
    label; several labels of one id count once each.
    """
    text = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    worded = text.withColumn("words", F.expr(r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"))
    bits = [F.when(fails, 1 << FILTERS.index(name)).otherwise(0) for name, fails in text_failures().items()]
    judged = worded.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), sum(bits[1:], bits[0]).alias("mask"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = judged.join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
    kinds = ["part", "mask", "good", "toxic"]
    # Copies shrink to one row per text and kind before their texts meet, however many there are.
    alike = (
        marked.groupBy("doc_id", "digest", *kinds)
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("digest", *kinds)
        .agg(
            F.sum("rows").alias("rows"),
            F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "rows"))).alias("lowest"),
            F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("unnamed"),
        )
    )
    first = F.min("lowest.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("unnamed") + F.when(F.col("lowest.doc_id") == first, F.col("lowest.rows")).otherwise(0)
    split = alike.withColumn("originals", originals).selectExpr(
        "part", "good", "toxic", f"stack(2, mask, originals, mask + {1 << FILTERS.index(COPY)}, rows - originals) as (mask, rows)"
    )
    return split.groupBy("part", "mask").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("good")).alias("good"), F.sum(F.col("rows") * F.col("toxic")).alias("toxic")
    )


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step (from 0) at which each order removes each failure set.

    A set that no filter removes gets a step beyond the last.
    """
    orders = np.array(list(permutations(range(filters))))
    places = np.argsort(orders, axis=1).T  # filter x order: the inverse permutations
    sets = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    return orders, np.min(np.where(sets == 1, 0, filters)[:, :, None] + places[None], axis=1).clip(max=filters)


def removal_report(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every step of every filter order removes, for each part of the corpus.

    ``counts`` has ``part``, ``mask``, ``rows``, ``good`` and ``toxic``, one row
    per part and mask. The result has one row per part, ``filter_order`` and
    ``step`` (from 1): documents ``kept`` after the step and ``removed`` by it;
    ``redundant``, which fail its filter but are gone already;
    ``unique_fails``, which fail no other filter; labelled documents lost; and
    ``shapley``, what the filter removes in all orders together.
    """
    n = len(filters)

    def report(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders, steps = removal_steps(n)
        line = np.arange(len(orders))[:, None]
        names = np.repeat(["".join(filters[k] for k in order) for order in orders], n)
        for table in tables:
            for part, kinds in zip(table["part"], table["kinds"], strict=True):
                weights = np.zeros((1 << n, 3), np.int64)
                for kind in kinds:
                    weights[kind["mask"]] = kind["rows"], kind["good"], kind["toxic"]
                removed = np.zeros((len(orders), n + 1, 3), np.int64)
                np.add.at(removed, (line, steps.T), weights[None])
                removed = removed[:, :n]
                here = removed[:, :, 0]
                failing = np.array([weights[np.arange(1 << n) >> k & 1 == 1, 0].sum() for k in range(n)])
                total = np.bincount(orders.ravel(), here.ravel(), minlength=n).astype(np.int64)
                yield pd.DataFrame(
                    {
                        "part": part,
                        "filter_order": names,
                        "step": np.tile(np.arange(1, n + 1), len(orders)),
                        "kept": (weights[:, 0].sum() - np.cumsum(here, axis=1)).ravel(),
                        "removed": here.ravel(),
                        "redundant": (failing[orders] - here).ravel(),
                        "unique_fails": weights[1 << orders, 0].ravel(),
                        "good_lost": removed[:, :, 1].ravel(),
                        "toxic_lost": removed[:, :, 2].ravel(),
                        "shapley": total[orders].ravel(),
                    }
                )

    columns = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns)
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "rows", "good", "toxic")).alias("kinds"))
    return by_part.mapInPandas(report, schema)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Report on ``FILTERS`` over whole documents; an empty table gives no rows, other columns are ignored."""
    return removal_report(failure_counts(docs, labels))
