"""Stages of the corpus pipeline keep any columns; mixing and sharding give the same result however rows are partitioned. Made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from torquebook.llm.mixing import mix_documents, mixture
from torquebook.llm.sharding import shard_documents, write_shards

NAMES = "draw cut epochs part extra in_part rest target range size shard slot key bucket start place doc".split()


def _docs(spark, n=600):
    docs = spark.range(n).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("w "), F.repeat(F.concat("id", F.lit(" ")), (F.col("id") % 9).cast("int"))).alias("text"), (F.col("id") % 3).cast("string").alias("source")
    )
    return docs.select("*", *[F.concat(F.lit(f"{name}-"), "doc_id").alias(name) for name in NAMES])


def test_mixing_keeps_columns_of_any_name(spark):
    docs = _docs(spark)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert all(r[name] == f"{name}-{r.doc_id}" for r in rows for name in NAMES)
    words = {}
    for r in rows:
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {r.doc_id: r.taken for r in mixture(docs).collect() if r.taken}


def test_slots_do_not_depend_on_partitions(spark, tmp_path):
    docs = _docs(spark).select("doc_id", "text", "slot", F.create_map("doc_id", "slot").alias("extra"))
    first, second = (shard_documents(docs.repartition(n), 4, bucket_bytes=900) for n in (1, 13))
    places = [{r.doc.doc_id: (r.shard, r.slot) for r in found.collect()} for found in (first, second)]
    assert places[0] == places[1] and len(places[0]) == 600
    assert [k for k, _ in sorted(places[0].items(), key=lambda x: x[1])] != sorted(places[0])
    write_shards(first, f"{tmp_path}/shards")
    written = {r.doc.doc_id: (r.shard, r.slot) for r in spark.read.parquet(f"{tmp_path}/shards").collect()}
    assert written == places[0]
