"""Readers for the stored tables.

Every reader applies the declared schema, so Parquet column pruning and
predicate pushdown reach the scan and a type drift fails at read time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebook.schema import DEFAULT_REGIONS, FACT_SCHEMA, LANDING_SCHEMA, REGION_SCHEMA

# Region tables larger than this are joined with a shuffle instead of a broadcast.
REGION_BROADCAST_MAX_ROWS = 100_000


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_sales(spark: SparkSession, path_or_table: str) -> DataFrame:
    """Typed scan of the sales fact from a Parquet path or a catalog table name.

    Every row and all twenty columns come back unchanged, cast to the declared
    types; nothing is cleaned or deduplicated.
    """
    if "/" in path_or_table or path_or_table.endswith(".parquet"):
        df = spark.read.schema(FACT_SCHEMA).parquet(path_or_table)
    else:
        df = spark.table(path_or_table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_sales(spark, table_path(tables_dir, "ev_sales"))


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines: file, line number, arrival time and 19 text fields."""
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(tables_dir, "sales_csv_landing"))


def read_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dealer and customer of each sale, by transaction id."""
    return spark.read.schema("transaction_id string, dealer_id bigint, customer_id bigint").parquet(table_path(tables_dir, "sale_parties"))


def read_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(REGION_SCHEMA).parquet(table_path(tables_dir, "region_ref"))


def default_regions(spark: SparkSession) -> DataFrame:
    """The fifteen seeded states, numbered 1-15 in seed order."""
    rows = [(i + 1, *r) for i, r in enumerate(DEFAULT_REGIONS)]
    return spark.createDataFrame(rows, REGION_SCHEMA)
