"""Restartable load of export files into the stored sales fact.

Layout under the store's root folder (a folder shared by all executors):

- ``added/batch_id=N``      accepted lines of batch N, laid out by stored year
- ``quarantine/batch_id=N`` rejected lines with raw text and reasons
- ``load_log``              one row per loaded file and batch; a batch exists only
                            once its rows are here
- ``dim_date``              date dimension of the current fact

The fact is the base table plus the ``added`` batches named in the log.
A batch is published by a single-file append to the log, after its data is
written; a run that stops before that leaves only unreferenced folders, and
the next run recomputes the same batch number and overwrites them.  So a
restart never applies a file twice or half, and readers never see a partial
batch.  Existing fact rows are never updated or removed.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from torquebook.operators.dimensions import date_dimension
from torquebook.operators.quality import apply_rejections, check_lines, rejected_keys
from torquebook.schema import EXPORT_FIELDS, FACT_COLUMNS, FACT_SCHEMA
from torquebook.session import stage
from torquebook.sources.exports import load_sales_csv, read_export_csv
from torquebook.sources.tables import scan_sales

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("file_first_landed", T.TimestampType(), True),
        T.StructField("lines", T.LongType(), False),
        T.StructField("accepted", T.LongType(), False),
        T.StructField("rejected", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

# Batches with at most this many valid lines broadcast their ids into the
# scan of the fact's ids instead of shuffling the fact.
BROADCAST_NEW_IDS_MAX = 2_000_000


LINE = [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("landed_at", T.TimestampType())]
ADDED_SCHEMA = T.StructType([*FACT_SCHEMA.fields, *LINE])
QUARANTINE_SCHEMA = T.StructType(
    [
        *LINE,
        T.StructField("raw_fields", T.StructType([T.StructField(n, T.StringType()) for n in EXPORT_FIELDS])),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)


@dataclass
class SalesStore:
    """The stored fact: a base table plus committed load batches."""

    spark: SparkSession
    root: str
    base_path: str

    def path(self, part: str) -> str:
        return f"{self.root.rstrip('/')}/{part}"

    def read(self, part: str, schema: T.StructType | None = None) -> DataFrame | None:
        """One of the store's folders, or None if nothing was written there yet."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.parquet(self.path(part))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def load_log(self) -> DataFrame:
        log = self.read("load_log", LOG_SCHEMA)
        return log if log is not None else self.spark.createDataFrame([], LOG_SCHEMA)

    def last_batch(self) -> int:
        """Number of the last committed batch, 0 if there is none."""
        return self.load_log().agg(F.max("batch_id")).first()[0] or 0

    def _batches(self, part: str, schema: T.StructType) -> DataFrame:
        """Rows of all committed batches, with their ``batch_id``.

        Batches commit in order of their numbers, so one that was written but
        never logged can only be the newest.
        """
        with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
        df = self.read(part, with_batch)
        df = self.spark.createDataFrame([], with_batch) if df is None else df
        return df.where(F.col("batch_id") <= self.last_batch())

    def added_lines(self) -> DataFrame:
        """Sales that loads added, with the line that each came from."""
        return self._batches("added", ADDED_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Rejected lines with their raw text and reasons."""
        return self._batches("quarantine", QUARANTINE_SCHEMA)

    def fact(self) -> DataFrame:
        """Base rows unchanged plus every committed batch's accepted lines."""
        return scan_sales(self.spark, self.base_path).unionByName(self.added_lines().select(*FACT_COLUMNS))

    def outcomes(self) -> DataFrame:
        """Every loaded line with its typed fields, its ``reasons`` and whether it was ``added``."""
        kept = ["source_file", "line_no", "landed_at", "batch_id", *EXPORT_FIELDS]
        added = self.added_lines().select(*kept, F.array().cast("array<string>").alias("reasons"))
        raw = self.quarantine().select("source_file", "line_no", "landed_at", "batch_id", "reasons", "raw_fields.*")
        rejected = load_sales_csv(raw, keep=("landed_at", "batch_id", "reasons")).select(*kept, "reasons")
        return added.unionByName(rejected).withColumn("added", F.size("reasons") == 0)

    def loaded_lines(self, files: DataFrame) -> DataFrame | None:
        """File, number and id of every loaded line of ``files``, or None if none of them is loaded.

        Only batches that hold one of the files are read. Ids are as typed, so
        empty ones are NULL.
        """
        holding = self.load_log().join(files, "source_file", "left_semi").select("batch_id").distinct()
        if holding.isEmpty():
            return None
        named = F.expr("nullif(raw_fields.transaction_id, '')").alias("transaction_id")
        kept = ["source_file", "line_no", "batch_id"]
        lines = self.added_lines().select(*kept, "transaction_id").unionByName(self.quarantine().select(*kept, named))
        return lines.join(holding, "batch_id", "left_semi").join(files, "source_file", "left_semi").drop("batch_id")


def pending_files(landing: DataFrame, store: SalesStore) -> DataFrame:
    """Landed files not yet in the load log, with their load-order key."""
    files = landing.groupBy("source_file").agg(F.min("landed_at").alias("file_first_landed"))
    return files.join(store.load_log().select("source_file"), "source_file", "left_anti")


def judge_lines(lines: DataFrame, existing: DataFrame, earlier: DataFrame | None = None, limits=None) -> DataFrame:
    """Typed lines with the reasons why the load would reject them, and ``is_valid``.

    The lines are typed and written once, which also freezes the load time. Ids
    are settled on narrow rows, and what is rejected joins the lines again. See
    ``rejected_keys`` for ``earlier``.
    """
    checked = stage(check_lines(lines, limits), "checked-lines")
    few = checked.where(F.size("reasons") == 0).count() <= BROADCAST_NEW_IDS_MAX
    return apply_rejections(checked, stage(rejected_keys(checked, existing, earlier, broadcast_new_ids=few), "rejected-keys"))


def load_batch(lines: DataFrame, store: SalesStore, batch_id: int, limits=None) -> None:
    """Judge, publish and log one batch of export lines.

    Lines of the same files that were loaded before keep their outcome, but
    count as holders of their ids.
    """
    spark = store.spark
    earlier = store.loaded_lines(lines.select("source_file").distinct())
    judged = judge_lines(lines, store.fact(), earlier, limits)
    (
        judged.where("is_valid")
        .select(*ADDED_SCHEMA.fieldNames())
        # Groups rows of a year into few files; adaptive execution splits a
        # year that is too large for one task instead of sending it to one.
        .hint("rebalance", "year")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(store.path(f"added/batch_id={batch_id}"))
    )
    judged.where("not is_valid").select(*QUARANTINE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
        store.path(f"quarantine/batch_id={batch_id}")
    )
    refused = spark.read.schema(QUARANTINE_SCHEMA).parquet(store.path(f"quarantine/batch_id={batch_id}"))
    counts = judged.groupBy("source_file").agg(F.min("landed_at").alias("file_first_landed"), F.count(F.lit(1)).alias("lines"))
    entry = counts.join(refused.groupBy("source_file").agg(F.count(F.lit(1)).alias("rejected")), "source_file", "left").na.fill(0, ["rejected"])
    entry = entry.withColumns({"batch_id": F.lit(batch_id), "accepted": F.col("lines") - F.col("rejected"), "loaded_at": F.current_timestamp()})
    # The commit: one file appended to the log.
    entry.select(*LOG_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(store.path("load_log"))


def ingest_sales_exports(
    landing: DataFrame,
    store: SalesStore,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
    limits=None,
) -> DataFrame:
    """Type, validate and append landed export files to the stored fact.

    Files load in order of their earliest arrival, then name; ``files_per_batch``
    bounds how many are judged and published together (each batch sees the
    previous batches' keys).  Already logged files are skipped, so the job
    can be re-run after any stop.  The date dimension is rebuilt afterwards.
    Returns the fact after the load.
    """
    done = 0
    while max_batches is None or done < max_batches:
        files = pending_files(landing, store)
        if files_per_batch:
            order = Window.orderBy("file_first_landed", "source_file")
            files = files.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= files_per_batch)
        if files.isEmpty():
            break
        load_batch(landing.join(files.select("source_file"), "source_file", "left_semi"), store, store.last_batch() + 1, limits)
        done += 1
    refresh_date_dimension(store)
    return store.fact()


def load_next_delivery(lines: DataFrame, store: SalesStore, limits=None) -> None:
    """Load lines that landed after earlier loads, further lines of loaded files included.

    A line is loaded once: whatever repeats a loaded file and line number is
    skipped, even with another text. Further lines of a loaded file are judged
    together with its earlier lines, whose outcome stays. Loading a delivery
    again changes nothing.
    """
    loaded = store.loaded_lines(lines.select("source_file").distinct())
    if loaded is not None:
        lines = lines.join(loaded.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    if not lines.isEmpty():
        load_batch(lines, store, store.last_batch() + 1, limits)
        refresh_date_dimension(store)


def load_csv_folder(folder: str, store: SalesStore, limits=None) -> DataFrame:
    """Load the export files in a folder, in order of their names; files loaded before are skipped.

    ``source_file`` is a file's path within the folder. Returns the outcome of
    every loaded line (see ``SalesStore.outcomes``).
    """
    top = urlparse(folder).path.rstrip("/")
    path = F.parse_url("source_file", F.lit("PATH"))
    # A plus sign is no escape in a path, unlike in the query part that url_decode is made for.
    name = F.url_decode(F.replace(F.substr(path, F.lit(len(quote(top)) + 2)), F.lit("+"), F.lit("%2B")))
    landed = read_export_csv(store.spark, folder).withColumn("source_file", name)
    log = store.read("load_log", LOG_SCHEMA)
    if log is not None:
        landed = landed.join(log.select("source_file"), "source_file", "left_anti")
    # The load looks several times at what landed, so the new files' lines are read and numbered only once.
    landed = stage(landed, "landed-lines")
    # All files count as landed at once, so that their names decide the order.
    ingest_sales_exports(landed.withColumn("landed_at", F.timestamp_seconds(F.lit(0))), store, limits=limits)
    return store.outcomes()


def late_files(loaded: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that got further ``lines`` after they were ``loaded``, with the number of lines.

    A line that repeats a loaded file and line number is no further line.
    """
    late = lines.join(loaded.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
    late = late.groupBy("source_file").agg(F.count(F.lit(1)).alias("late_lines"), F.min("landed_at").alias("first_late_at"))
    counts = loaded.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_lines"))
    return counts.join(late, "source_file").select("source_file", "loaded_lines", "late_lines", "first_late_at")


def refresh_date_dimension(store: SalesStore) -> None:
    """Rebuild the date dimension from the current fact."""
    date_dimension(store.fact()).write.mode("overwrite").parquet(store.path("dim_date"))
