"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebook.llm.decontamination import find_leaks
from torquebook.llm.filter_audit import audit_filters
from torquebook.llm.labels import filtered_early
from torquebook.llm.licenses import find_licenses
from torquebook.llm.mixing import mixture
from torquebook.llm.page_text import extract_text
from torquebook.llm.repeated_text import remove_repeats
from torquebook.llm.sharding import shard_documents
from torquebook.llm.shingle_join import similar_documents
from torquebook.llm.text_quality import score_quality
from torquebook.llm.token_counts import count_tokens
from torquebook.llm.toxicity import REJECT_AT, ToxicityModel, learn_toxicity, score_toxicity
from torquebook.llm.vector_dedup import similar_vectors
from torquebook.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(_table(spark, tables_dir, "documents"), vocabulary)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixture(_table(spark, tables_dir, "documents"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with a checksum of its text."""
    sharded = shard_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return sharded.select(
        "doc.doc_id",
        "size",
        F.crc32(F.coalesce(F.col("doc.text"), F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_documents(_table(spark, tables_dir, "documents"), 4, Fraction(85, 100))


HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """A model of the labelled documents, without the third that is held out to judge it."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").where(f"not {HELD_OUT}")
    with filtered_early(spark):
        # The hint keeps one plan at every size, instead of one that changes once the labels outgrow a broadcast.
        return learn_toxicity(docs.select("doc_id", "text").join(labels.hint("merge"), "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those whose labels were not used."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity_model(spark, docs, tables_dir)
    scored = score_toxicity(model, docs.select("doc_id", "text")).select("doc.doc_id", "score")
    held_out = F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1")
    return score_quality(_table(spark, tables_dir, "documents"), trusted)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return find_licenses(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that each document holds."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings of each label."""
    return similar_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that repeat earlier text."""
    cut = remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order in which they could run."""
    return audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def web_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    return extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
