"""Versions of the stored sales fact: corrections and repairs of sales already loaded.

A version is a list of Parquet files. A change writes new files for those that
hold a changed sale and then adds one small file to ``versions``, which lists the
new version. Until that file is there, readers see the version before, so a
stopped change leaves no trace, and no file is ever altered or removed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from torquebook.operators.quality import apply_rejections, check_lines, repeated_keys
from torquebook.plans.ingest import BROADCAST_NEW_IDS_MAX
from torquebook.schema import EXPORT_FIELDS, FACT_COLUMNS, FACT_SCHEMA
from torquebook.session import stage

# Beside the fact's columns, a version keeps where a correction came from and what a repair changed.
VERSION_SCHEMA = T.StructType(
    [
        *FACT_SCHEMA.fields,
        T.StructField("corrected_from", T.StringType()),
        T.StructField("corrected_landed", T.TimestampType()),
        T.StructField("repaired", T.ArrayType(T.StringType())),
    ]
)
LISTING_SCHEMA = "version int, file string"


def _path(uri: str) -> str:
    """A file's path as readers take it; Spark reports local files with one slash or with three."""
    return re.sub("^file:/+", "file:/", unquote(uri))


@dataclass
class VersionedSales:
    """The stored fact in versions under ``root``, starting from the files in ``base_path``."""

    spark: SparkSession
    root: str
    base_path: str

    def _listing(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LISTING_SCHEMA).parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def version(self) -> int:
        """Number of the current version; 0 is the base."""
        listing = self._listing()
        return 0 if listing is None else listing.agg(F.max("version")).first()[0]

    def files(self) -> list[str]:
        """Paths of the current version's files."""
        current = self.version()
        if not current:
            return [_path(f) for f in self.spark.read.parquet(self.base_path).inputFiles()]
        return [r.file for r in self._listing().where(F.col("version") == current).select("file").collect()]

    def read(self, files: list[str] | None = None) -> DataFrame:
        """Sales of the current version, or of some of its files."""
        return self.spark.read.schema(VERSION_SCHEMA).parquet(*(files or self.files()))

    def change(self, affected: Callable[[DataFrame], DataFrame], changed: Callable[[DataFrame], DataFrame]) -> int:
        """Write a new version and return how many files were replaced; without any, the version stays.

        ``affected`` keeps the sales that change; ``changed`` maps all sales of a
        file that holds one to their new values. Only such files are rewritten.
        """
        hit = affected(self.read().select("*", F.col("_metadata.file_path").alias("file"))).select("file").distinct()
        touched = {_path(r.file) for r in hit.collect()}
        if not touched:
            return 0
        files = set(self.files())
        folder = f"{self.root}/files/{uuid.uuid4().hex}"
        changed(self.read(sorted(touched))).select(*VERSION_SCHEMA.fieldNames()).write.parquet(folder)
        written = {_path(f) for f in self.spark.read.parquet(folder).inputFiles()}
        number = self.version() + 1
        listing = self.spark.createDataFrame([(number, f) for f in sorted(files - touched | written)], LISTING_SCHEMA)
        listing.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return len(touched)


def corrections(lines: DataFrame, limits=None) -> DataFrame:
    """The export line that counts for each id: of the last file with a valid line for it.

    Files are ordered by their earliest ``landed_at``, then name. A file's valid
    ids are unique within it.
    """
    checked = stage(check_lines(lines, limits), "checked-lines")
    valid = apply_rejections(checked, repeated_keys(checked)).where("is_valid")
    arrivals = checked.groupBy("source_file").agg(F.min("landed_at").alias("file_landed"))
    holders = valid.select("transaction_id", "source_file").join(arrivals, "source_file")
    last = holders.groupBy("transaction_id").agg(F.max(F.struct("file_landed", "source_file")).alias("last"))
    return valid.join(last.select("transaction_id", "last.*"), ["transaction_id", "source_file"]).select("source_file", "file_landed", *EXPORT_FIELDS)


def correct_sales(store: VersionedSales, lines: DataFrame, limits=None) -> int:
    """Apply re-sent export lines to the stored sales that they repeat; returns the number of files rewritten.

    A corrected sale takes all fields of its correction but keeps its
    ``created_at``. No sale is added or removed, and a sale keeps a correction
    from a later file, so applying lines again changes nothing.
    """
    fields = [F.col(f).alias(f"_{f}") for f in EXPORT_FIELDS if f != "transaction_id"]
    found = stage(corrections(lines, limits).select("transaction_id", "source_file", "file_landed", *fields), "corrections")
    order = found.select("transaction_id", "source_file", "file_landed")
    if order.count() <= BROADCAST_NEW_IDS_MAX:
        order = F.broadcast(order)
    known = F.struct(F.col("corrected_landed").alias("file_landed"), F.col("corrected_from").alias("source_file"))
    newer = F.col("source_file").isNotNull() & (F.col("corrected_from").isNull() | (F.struct("file_landed", "source_file") > known))

    def corrected(sales: DataFrame) -> DataFrame:
        values = {f: F.when(newer, F.col(f"_{f}")).otherwise(F.col(f)) for f in EXPORT_FIELDS if f != "transaction_id"}
        values |= {"corrected_from": F.when(newer, F.col("source_file")).otherwise(F.col("corrected_from"))}
        values |= {"corrected_landed": F.when(newer, F.col("file_landed")).otherwise(F.col("corrected_landed"))}
        return sales.join(found, "transaction_id", "left").withColumns(values)

    return store.change(lambda sales: sales.join(order, "transaction_id").where(newer), corrected)


def _alike(name: str) -> Column:
    """Spellings are alike if they differ only in case and in runs of spaces."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def respellings(sales: DataFrame, column: str, reference: DataFrame | None = None) -> DataFrame:
    """Spellings of ``column`` to replace, as ``(column, new_column)``.

    The most frequent of alike spellings stays, the first in code point order if
    several are. A ``reference`` with ``id`` and ``name`` comes first; of alike
    names there, the smallest id counts.
    """
    names = sales.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn("alike", _alike(column))
    best = names.groupBy("alike").agg(F.min(F.struct(-F.col("n"), F.col(column).alias("name")))["name"].alias("new"))
    if reference is not None:
        known = reference.groupBy(_alike("name").alias("alike")).agg(F.min(F.struct("id", "name"))["name"].alias("known"))
        best = best.join(known, "alike", "left").select("alike", F.coalesce("known", "new").alias("new"))
    return names.join(best, "alike").where(F.col(column) != F.col("new")).select(column, F.col("new").alias(f"new_{column}"))


def repair_sales(store: VersionedSales, regions: DataFrame) -> int:
    """Give alike names one spelling and make period and net price agree with the sale; returns the files rewritten.

    States are spelled as in ``regions`` where it knows them. ``repaired`` lists
    the columns that changed. Repairing again changes nothing.
    """
    sales = store.read()
    reference = regions.select(F.col("region_id").alias("id"), F.col("region_name").alias("name"))
    respelled = {"region": stage(respellings(sales, "region", reference), "regions"), "brand": stage(respellings(sales, "brand"), "brands")}
    day = F.col("sale_date")
    new = {
        "year": F.year(day),
        "quarter": F.concat(F.lit("Q"), F.quarter(day)),
        "month": F.month(day),
        "region": F.coalesce("new_region", "region"),
        "brand": F.coalesce("new_brand", "brand"),
        "net_price_usd": (F.col("sale_price_usd") - F.col("federal_tax_credit")).cast(FACT_SCHEMA["net_price_usd"].dataType),
    }
    differing = F.filter(F.array(*[F.when(~value.eqNullSafe(F.col(c)), F.lit(c)) for c, value in new.items()]), lambda c: c.isNotNull())

    def judged(sales: DataFrame) -> DataFrame:
        for column, names in respelled.items():
            sales = sales.join(names, column, "left")
        return sales.withColumn("now", differing)

    def repaired(sales: DataFrame) -> DataFrame:
        return judged(sales).withColumns(new | {"repaired": F.when(F.size("now") > 0, F.col("now")).otherwise(F.col("repaired"))})

    return store.change(lambda sales: judged(sales).where(F.size("now") > 0), repaired)


def corrected_fact(store: VersionedSales) -> DataFrame:
    return store.read().select(*FACT_COLUMNS, "corrected_from")


def repaired_fact(store: VersionedSales) -> DataFrame:
    return store.read().select(*FACT_COLUMNS, F.coalesce("repaired", F.array().cast("array<string>")).alias("repaired"))
