"""Mix document sources to target weights with capped water-filling.

Every source gets words in proportion to its weight. A source that would be
repeated more often than allowed stops at that limit, and what it cannot take
goes to the others by weight. Documents are then repeated whole; of what is
left, a seeded draw takes further whole documents and the leading words of at
most one more, so each source meets its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquebook.session import stage

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
# A source's draw is cut in two steps: first among this many ranges, then exactly inside one of them.
DRAW_BITS = 12


def word_count(text: str = "text"):
    """Number of words in a text column; 0 for a null."""
    words = F.length(F.regexp_replace(text, f"{SPACE}*+{WORD}++{SPACE}*+", "x"))
    return F.when(F.col(text).rlike(WORD), words).otherwise(0).cast("long")


def _draw(seed: int):
    """A repeatable random number of 63 bits per document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """One row per source with its size, weight and target words.

    Sources in code-point order, null last, take the weights in turn. The
    level that fills the targets follows from running sums over the sources,
    sorted by how soon they reach their limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    limited = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = F.max("level").over(everything)
    return (
        limited.withColumn("level", left / F.sum("weight").over(after))
        .withColumn("target", F.least("most", F.col("weight") * level))
        .select("source", "source_size", "weight", "target")
    )


def _with_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source: whole repetitions, and where the draw for one more repetition stops."""
    # Whole words first: what is left after whole repetitions is then always less than one more.
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, (words - words % F.col("source_size")) / F.col("source_size")).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn("rest", words - F.col("epochs") * F.col("source_size"))
    shift = 63 - DRAW_BITS
    running = Window.partitionBy("source").orderBy("range")
    ranges = sizes.groupBy("source", F.shiftright("draw", shift).alias("range")).agg(F.sum("size").alias("size"))
    ranges = ranges.withColumn("upto", F.sum("size").over(running))
    same = F.col("r.source").eqNullSafe(F.col("t.source"))
    cut = (
        ranges.alias("r")
        .join(targets.alias("t"), same)
        .where("upto > rest and upto - r.size <= rest")
        .select("t.source", "range", (F.col("rest") - F.col("upto") + F.col("size")).alias("room"))
    )
    # Inside the range that holds the cut, equal draws (repeated rows) share what is left evenly.
    inside = (
        sizes.alias("r")
        .join(F.broadcast(cut).alias("t"), same & (F.shiftright("draw", shift) == F.col("range")))
        .groupBy("t.source", "room", "draw")
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
        .withColumn("upto", F.sum("size").over(Window.partitionBy("source").orderBy("draw")))
        .where("upto > room and upto - size <= room")
        .select("source", F.col("draw").alias("cut"), F.expr("(room - upto + size) div rows").alias("part"))
    )
    return (
        targets.alias("t")
        .join(inside.alias("r"), same, "left")
        .select("t.source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(0)).alias("cut"), F.coalesce("part", F.lit(0)).alias("part"))
    )


def _plan(docs: DataFrame, share: float, weights: Sequence[float], max_epochs: float, seed: int) -> tuple[DataFrame, DataFrame]:
    sizes = stage(docs.select("doc_id", "source", word_count().alias("size"), _draw(seed).alias("draw")), "sizes")
    return sizes, stage(_with_cuts(sizes, stage(source_targets(sizes, share, weights, max_epochs), "targets")), "cuts")


def mixture(
    docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 2, seed: int = 17
) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id, size, source_size, target, taken`` per input row. The mix
    has ``share`` times the words of all documents, and no source or document
    is taken more than ``max_epochs`` times. Words are runs of characters other
    than ASCII white space. A null text has size 0; a null source is a source
    of its own, the last in order. Repeated rows are treated alike, and equal
    input gives an equal mix. An empty table gives an empty result.
    """
    sizes, sources = _plan(docs, share, weights, max_epochs, seed)
    more = F.when(F.col("draw") < F.col("cut"), F.col("size")).when(F.col("draw") == F.col("cut"), F.col("part")).otherwise(0)
    return (
        sizes.alias("d")
        .join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + more).alias("taken"))
    )


def mix_documents(
    docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 2, seed: int = 17
) -> DataFrame:
    """The mixed corpus itself: the input's columns, each document once per repetition.

    The rules are those of ``mixture``. The one document per source that is
    taken in part keeps its leading words in that repetition. Columns may have
    any names.
    """
    _, sources = _plan(docs, share, weights, max_epochs, seed)
    # The input row travels in a struct, so that its names can't clash with those used here.
    rows = docs.select(_draw(seed).alias("draw"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    leading = F.expr(rf"regexp_extract(doc.text, concat('^(?:{SPACE}*+{WORD}++){{', part, '}}+'), 0)".replace("\\", "\\\\"))
    extra = F.when(F.col("draw") < F.col("cut"), 1).when((F.col("draw") == F.col("cut")) & (F.col("part") > 0), 2).otherwise(0)
    copies = F.expr("array_repeat(false, int(epochs) + if(extra = 1, 1, 0)) || array_repeat(true, if(extra = 2, 1, 0))")
    taken = (
        rows.join(sources, F.col("doc.source").eqNullSafe(F.col("source")))
        .withColumn("extra", extra)
        .withColumn("in_part", F.explode(copies))
    )
    text = F.when(F.col("in_part"), leading).otherwise(F.col("doc.text"))
    return taken.select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
