"""Continuous loading of export lines with Structured Streaming.

Export lines are read as a stream.  Each micro-batch is handled by
``ExportStreamLoader.process`` (a ``foreachBatch`` sink):

1. the micro-batch's lines are written to ``stream_buffer/epoch=E``
   (overwritten on a replay, so a re-run epoch never duplicates lines);
2. a file is complete once the newest arrival seen is ``lateness`` past the
   file's own newest line; complete files are loaded only as an unbroken
   prefix of the load order (earliest arrival, then name), so a file never
   overtakes an earlier, still incomplete one;
3. those files are judged and published exactly like the batch load
   (``plans.ingest.load_next_delivery``), which skips lines that are loaded, so
   a replayed epoch changes nothing;
4. summary states (headline figures after each file, monthly trends) catch up on
   every committed load batch they have not seen, so they survive a stop between
   the load commit and their own update.

A backlog (``available_now``) is only buffered while it is read and then loaded
by ``flush``, so the order in which lines arrive does not matter.  A stream that
runs on decides by arrival times.  Should further lines of a file arrive after it
was loaded, they are loaded as a later part of that file; the load log then lists
the file once more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from torquebook.operators.aggregates import metrics
from torquebook.operators.reports import KPI_COMPONENTS, format_kpis, kpi_components
from torquebook.plans.ingest import SalesStore, load_next_delivery
from torquebook.schema import LANDING_SCHEMA


class ExportStreamLoader:
    """foreachBatch handler that loads complete export files in order."""

    def __init__(self, store: SalesStore, lateness_minutes: int = 60, limits=None, states=()):
        self.store = store
        self.lateness_minutes = lateness_minutes
        self.limits = limits
        self.states: list[Callable[[SalesStore], None]] = list(states)
        self.backlog = False

    def _buffer(self) -> DataFrame | None:
        """Buffered lines from the oldest epoch that still holds a line of an unloaded file."""
        try:
            buffered = self.store.spark.read.schema(LANDING_SCHEMA).parquet(self.store.path("stream_buffer"))
        except AnalysisException:
            return None
        low = self._low_epoch()
        return buffered if low is None else buffered.where(F.col("epoch") >= low)

    def _low_epoch(self) -> int | None:
        try:
            row = self.store.spark.read.parquet(self.store.path("stream_buffer_low")).first()
        except AnalysisException:
            return None
        return None if row is None else int(row[0])

    def _advance_low_epoch(self, buffered: DataFrame, epoch_id: int | None) -> None:
        """Record the oldest epoch with a line of a file not yet loaded.

        Older buffer partitions hold only lines of loaded files, and a
        loaded file is never loaded again, so later reads prune them. Losing
        this marker only makes reads scan more; it never drops a line.
        """
        pending = (
            buffered.select("source_file", "epoch")
            .join(self.store.load_log().select("source_file"), "source_file", "left_anti")
            .agg(F.min("epoch"))
            .first()[0]
        )
        if pending is None:
            if epoch_id is None:
                return
            pending = epoch_id + 1
        self.store.spark.createDataFrame([(int(pending),)], "epoch long").write.mode("overwrite").parquet(
            self.store.path("stream_buffer_low")
        )

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        path = self.store.path(f"stream_buffer/epoch={epoch_id}")
        batch.select(*LANDING_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
        if not self.backlog:
            self._load_ready(final=False, epoch_id=epoch_id)

    def flush(self) -> None:
        """Load every buffered line that is not loaded yet (end of stream)."""
        self._load_ready(final=True)

    def _load_ready(self, final: bool, epoch_id: int | None = None) -> None:
        buffered = self._buffer()
        if buffered is not None:
            ready = buffered
            if not final:
                loaded = self.store.load_log().select("source_file").distinct()
                files = buffered.groupBy("source_file").agg(
                    F.min("landed_at").alias("file_first_landed"), F.max("landed_at").alias("_last")
                )
                horizon = F.max("_last").over(Window.partitionBy()) - F.expr(f"INTERVAL {self.lateness_minutes} MINUTES")
                files = files.withColumn("_complete", F.col("_last") <= horizon)
                order = Window.orderBy("file_first_landed", "source_file").rowsBetween(Window.unboundedPreceding, 0)
                waiting = files.join(loaded, "source_file", "left_anti").withColumn("_prefix", F.min(F.col("_complete").cast("int")).over(order) == 1)
                ready = buffered.join(waiting.where("not _prefix").select("source_file"), "source_file", "left_anti")
            load_next_delivery(ready, self.store, self.limits)
            self._advance_low_epoch(buffered, epoch_id)
        for update in self.states:
            update(self.store)


def run_export_stream(
    landing: str,
    store: SalesStore,
    loader: ExportStreamLoader | None = None,
    file_pattern: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start (or resume) the stream over landed export-line files in ``landing``.

    ``landing`` is a folder or a single file; files matching ``file_pattern``
    are picked up as they appear.

    The checkpoint lives in the store's folder, so a restarted stream resumes
    where it stopped.  With ``available_now`` the stream processes what has
    landed, stops, and the remaining files are flushed.
    """
    spark = store.spark
    loader = loader or ExportStreamLoader(store)
    loader.backlog = available_now
    reader = spark.readStream.schema(LANDING_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark takes a plain path for a folder; as a pattern it may be a single file too.
    lines = reader.parquet(f"{landing[:-1]}[{landing[-1]}]")
    writer = lines.writeStream.foreachBatch(loader.process).option(
        "checkpointLocation", store.path("stream_checkpoint")
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        loader.flush()
        return query
    return writer.start()


# Summary states kept current per load batch --------------------------------


def _missing_batches(store: SalesStore, part: str) -> tuple[list[int], int | None]:
    """Committed load batches not yet folded into a state, and the last one that is."""
    committed = range(1, store.last_batch() + 1)
    try:
        done = sorted(
            r[0] for r in store.spark.read.parquet(store.path(part)).select("batch_id").distinct().collect()
        )
    except AnalysisException:
        done = []
    last = done[-1] if done else None
    return [b for b in committed if last is None or b > last], last


def _accepted_lines(store: SalesStore, batch_id: int) -> DataFrame:
    return store.added_lines().where(F.col("batch_id") == batch_id)


def update_kpi_state(store: SalesStore) -> None:
    """Fold each new load batch into the headline-figure components, file by file.

    The components are sums and counts, so the state after a file is the state
    before it plus the file's own sums. Each batch adds one row per file, in
    load order; the fact is read once, at the start.
    """
    missing, last = _missing_batches(store, "kpi_state")
    spark = store.spark
    file = ["file_first_landed", "source_file"]
    if last is None:
        # State 0: the stored fact before any load batch.
        no_file = [F.lit(None).cast("timestamp").alias(file[0]), F.lit(None).cast("string").alias(file[1]), F.lit(0).alias("file_no")]
        kpi_components(_base_fact(store)).select(*no_file, *KPI_COMPONENTS).write.mode("overwrite").parquet(store.path("kpi_state/batch_id=0"))
        last = 0
    for b in missing:
        before = _last_state(store, last)
        sums = _accepted_lines(store, b).groupBy("source_file").agg(*metrics(*KPI_COMPONENTS))
        files = store.load_log().where(F.col("batch_id") == b).select(*file).join(sums, "source_file", "left")
        # The state before the batch comes first, since it has no file.
        steps = before.select(*file, *KPI_COMPONENTS).unionByName(files)
        order = Window.orderBy(*file)
        running = order.rowsBetween(Window.unboundedPreceding, 0)
        kinds = {f.name: f.dataType for f in before.schema.fields}
        totals = [F.sum(c).over(running).cast(kinds[c]).alias(c) for c in KPI_COMPONENTS]
        numbered = steps.select(*file, (F.row_number().over(order) - 1).alias("file_no"), *totals).where("file_no > 0")
        numbered.write.mode("overwrite").parquet(store.path(f"kpi_state/batch_id={b}"))
        last = b


def _last_state(store: SalesStore, batch_id: int) -> DataFrame:
    """The KPI components after the last file of a batch, without file."""
    states = store.spark.read.parquet(store.path(f"kpi_state/batch_id={batch_id}"))
    last = states.orderBy(F.desc("file_no")).limit(1)
    return last.withColumns({c: F.lit(None).cast(states.schema[c].dataType) for c in ("file_first_landed", "source_file")})


def _base_fact(store: SalesStore) -> DataFrame:
    from torquebook.sources.tables import scan_sales

    return scan_sales(store.spark, store.base_path)


def current_kpis(store: SalesStore) -> DataFrame:
    """The nine headline rows from the latest KPI state."""
    _, last = _missing_batches(store, "kpi_state")
    if last is None:
        return format_kpis(kpi_components(store.fact()))
    return format_kpis(_last_state(store, last))


def update_monthly_state(store: SalesStore) -> None:
    """Fold each new load batch into per-month figures of accepted export sales.

    A late sale updates the month of its sale date, however old; months are
    merged with a full outer join of two small monthly tables.
    """
    missing, last = _missing_batches(store, "monthly_state")
    spark = store.spark
    prev = spark.read.parquet(store.path(f"monthly_state/batch_id={last}")) if last is not None else None
    for b in missing:
        delta = (
            _accepted_lines(store, b)
            .groupBy(F.trunc("sale_date", "month").alias("month_start"))
            .agg(
                F.count(F.lit(1)).alias("transactions"),
                F.sum("sale_price_usd").cast("decimal(22,2)").alias("revenue"),
                F.count_if(F.col("vehicle_type") == "BEV").alias("bev"),
                F.max("landed_at").alias("last_landed_at"),
            )
        )
        if prev is None:
            nxt = delta
        else:
            nxt = (
                prev.unionByName(delta)
                .groupBy("month_start")
                .agg(
                    F.sum("transactions").alias("transactions"),
                    F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                    F.sum("bev").alias("bev"),
                    F.max("last_landed_at").alias("last_landed_at"),
                )
            )
        path = store.path(f"monthly_state/batch_id={b}")
        nxt.write.mode("overwrite").parquet(path)
        prev = spark.read.parquet(path)


def current_monthly_trends(store: SalesStore) -> DataFrame:
    """Per month of sale among accepted export lines: volume, revenue, BEV rate, last arrival."""
    _, last = _missing_batches(store, "monthly_state")
    if last is None:
        schema = "month_start date, transactions bigint, revenue decimal(22,2), bev_rate double, last_landed_at timestamp"
        return store.spark.createDataFrame([], schema)
    state = store.spark.read.parquet(store.path(f"monthly_state/batch_id={last}"))
    return state.select(
        "month_start",
        "transactions",
        "revenue",
        F.try_divide(F.col("bev").cast("double"), F.col("transactions").cast("double")).alias("bev_rate"),
        "last_landed_at",
    )
