"""Shuffle documents into training shards with a two-pass external shuffle.

The first pass scatters rows by seeded hashes into buckets that fit in memory,
each part of one shard. The second shuffles every bucket by random keys and
lays the buckets of a shard one after the other. A document's id and the number
of shards alone decide its shard; with one more shard, documents move only
into the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquebook.session import stage

BUCKET_BYTES = 8 << 20


def shard_of(shards: int, seed: int = 11):
    """The shard whose seeded hash with ``doc_id`` is largest (rendezvous hashing)."""
    scores = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), "doc_id"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.greatest(*scores)["shard"] if shards > 1 else F.lit(0)


def shard_documents(docs: DataFrame, shards: int = 24, bucket_bytes: int = BUCKET_BYTES, seed: int = 11) -> DataFrame:
    """Give every row a shard and a random place in it.

    Returns ``shard``, ``slot`` (0, 1, 2, ... without gaps in each shard),
    ``size`` (UTF-8 bytes of the text plus 8), ``grown_shard`` (the shard if
    there were one more) and ``doc``, a struct with all columns of the row.
    Rows with a null text have size 8. Rows that share a ``doc_id``, null
    included, share a shard, but spread over its buckets by text. The same rows
    get the same places however they are partitioned; only rows with equal
    ``doc_id`` and text may swap theirs. An empty table gives an empty result.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    total = docs.select(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(buckets))
    placed = docs.select(
        shard_of(shards, seed).alias("shard"), bucket.alias("bucket"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.xxhash64(F.lit(seed + 3), "doc_id", "text").alias("key"),
    )
    counts = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    running = Window.partitionBy("shard").orderBy("bucket")
    starts = stage(counts.select("shard", "bucket", (F.sum("rows").over(running) - F.col("rows")).alias("start")), "buckets")
    # A seeded random key per row shuffles a bucket the same way in every run, unlike shuffle(), whose
    # order depends on the task that a bucket comes to.
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("key")) - 1
    shuffled = placed.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + place)
    grown = F.when(F.col("newer") > F.col("older"), shards).otherwise(F.col("shard"))
    hashed = lambda s: F.xxhash64(F.lit(seed), s, "doc.doc_id")
    return (
        shuffled.withColumn("older", hashed(F.col("shard")))
        .withColumn("newer", hashed(F.lit(shards)))
        .select(
            "shard",
            "slot",
            (F.coalesce(F.octet_length("doc.text"), F.lit(0)) + 8).cast("long").alias("size"),
            grown.alias("grown_shard"),
            "doc",
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard under ``path``.

    Each task writes one stretch of slots, in order, so a large shard is spread
    over many tasks and its files, taken by name, keep the order too.
    """
    placed = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.select("shard", "slot", F.col("doc")).write.partitionBy("shard").parquet(path)
