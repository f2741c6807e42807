"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run``
writes every stage's result to the shared checkpoint folder before the next one
reads it, so a failure costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebook.llm.decontamination import leaked_items
from torquebook.llm.jobs import toxicity_model
from torquebook.llm.mixing import mix_documents
from torquebook.llm.sharding import shard_documents
from torquebook.llm.shingle_join import drop_similar
from torquebook.llm.toxicity import REJECT_AT, score_toxicity
from torquebook.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the toxicity model does not reject."""
    model = toxicity_model(spark, docs, tables_dir)
    return score_toxicity(model, docs).where(F.col("score") < REJECT_AT).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return drop_similar(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    benchmark = spark.read.parquet(os.path.join(tables_dir, "benchmark.parquet"))
    return docs.where(F.size(leaked_items(benchmark, "text")) == 0)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until their sources have the target weights."""
    return mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffle documents into shards; adds ``shard`` and ``slot`` to their columns."""
    fields = [F.col(f"doc.`{name}`") for name in docs.columns if name not in ("shard", "slot")]
    return shard_documents(docs).select("shard", "slot", *fields)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_leaked),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name)
    return docs
