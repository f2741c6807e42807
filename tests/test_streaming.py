"""The stream over landed lines ends with the batch load's fact, and resumes from its checkpoint."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from torquebook.plans.ingest import SalesStore, ingest_sales_exports
from torquebook.sources.tables import read_landing, table_path
from torquebook.streaming.exports import (
    ExportStreamLoader,
    current_kpis,
    current_monthly_trends,
    run_export_stream,
    update_kpi_state,
    update_monthly_state,
)
from torquebook.operators.reports import kpi_summary


def test_stream_resumes_and_matches_batch_load(spark, sf0001, tmp_path):
    landing = read_landing(spark, sf0001)
    # Split the landed lines into arrival chunks that appear one after another.
    files = [r.source_file for r in landing.select("source_file").distinct().orderBy("source_file").collect()]
    inbox = f"{tmp_path}/inbox"
    chunks = [files[: len(files) // 2], files[len(files) // 2 :]]
    base = table_path(sf0001, "ev_sales")
    store = SalesStore(spark, f"{tmp_path}/stream-{uuid.uuid4().hex[:8]}", base)
    states = [update_kpi_state, update_monthly_state]

    landing.where(F.col("source_file").isin(chunks[0])).write.mode("append").parquet(inbox)
    run_export_stream(inbox, store, ExportStreamLoader(store, states=states), max_files_per_trigger=1)
    landing.where(F.col("source_file").isin(chunks[1])).write.mode("append").parquet(inbox)
    run_export_stream(inbox, store, ExportStreamLoader(store, states=states), max_files_per_trigger=1)

    batch = SalesStore(spark, f"{tmp_path}/batch-{uuid.uuid4().hex[:8]}", base)
    ingest_sales_exports(landing, batch)

    def rows(df):
        return sorted(tuple(r) for r in df.drop("created_at").collect())

    assert rows(store.fact()) == rows(batch.fact())
    assert sorted(current_kpis(store).collect()) == sorted(kpi_summary(batch.fact()).collect())
    monthly = {r.month_start: r.transactions for r in current_monthly_trends(store).collect()}
    assert sum(monthly.values()) == batch.fact().count() - spark.read.parquet(base).count()

    # Buffer partitions below the low-water epoch hold only lines of loaded files.
    low = ExportStreamLoader(store)._low_epoch()
    if low is not None:
        below = spark.read.parquet(store.path("stream_buffer")).where(F.col("epoch") < low)
        unloaded = below.join(store.load_log().select("source_file"), "source_file", "left_anti")
        assert unloaded.count() == 0
