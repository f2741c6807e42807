"""Export lines are never lost, whatever the order in which they arrive, and odd field ends are refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from torquebook.operators.aggregates import metrics
from torquebook.operators.regions import join_regions
from torquebook.plans.ingest import SalesStore, ingest_sales_exports
from torquebook.sources.exports import load_sales_csv
from torquebook.sources.tables import read_landing, read_regions, table_path
from torquebook.streaming.exports import ExportStreamLoader, run_export_stream


def _rows(df):
    return sorted(tuple(r) for r in df.drop("created_at").collect())


def test_lines_of_a_file_in_several_batches_all_load(spark, sf0001, tmp_path):
    landing = read_landing(spark, sf0001)
    inbox, base = f"{tmp_path}/inbox", table_path(sf0001, "ev_sales")
    # Every file's lines are spread over three part files, which arrive as three micro-batches.
    for part in (2, 0, 1):
        landing.where(F.col("line_no") % 3 == part).coalesce(1).write.mode("append").parquet(inbox)
    store = SalesStore(spark, f"{tmp_path}/stream", base)
    run_export_stream(inbox, store, max_files_per_trigger=1)
    batch = SalesStore(spark, f"{tmp_path}/batch", base)
    ingest_sales_exports(landing, batch)
    assert _rows(store.fact()) == _rows(batch.fact())

    # A line that comes after its file was loaded is loaded too, once, and the stream goes on.
    line = landing.where("transaction_id like 'EV%'").limit(1).drop("transaction_id", "line_no")
    line = line.withColumns({"transaction_id": F.lit("EVLATE0001"), "line_no": F.lit(10**6)}).select(*landing.columns)
    for _ in range(2):
        line.write.mode("append").parquet(inbox)
        run_export_stream(inbox, store, ExportStreamLoader(store))
        assert store.outcomes().where("line_no = 1000000").count() == 1
    late = store.outcomes().where("line_no = 1000000").first()
    assert late.added == (late.reasons == [])


def test_a_replayed_batch_of_loaded_lines_is_not_late(spark, sf0001, tmp_path):
    landing = read_landing(spark, sf0001)
    store = SalesStore(spark, f"{tmp_path}/stream", table_path(sf0001, "ev_sales"))
    loader = ExportStreamLoader(store)
    loader.process(landing, 0)
    loader.flush()
    before = store.fact().count()
    loader.process(landing, 0)
    assert store.fact().count() == before


def test_a_line_feed_at_the_end_of_a_field_is_a_parse_error(spark, sf0001):
    line = read_landing(spark, sf0001).limit(1)
    line = line.withColumn("year", F.lit("2024\n")).withColumn("sale_price_usd", F.lit("45230.50\n")).withColumn("quarter", F.lit("Q4\n"))
    errors = load_sales_csv(line).first()["parse_errors"]
    assert {"year", "sale_price_usd", "quarter"} <= set(errors)


def test_a_repeated_region_name_is_refused_before_any_row_is_read(spark, sf0001):
    regions = read_regions(spark, sf0001)
    with pytest.raises(ValueError, match="more than once"):
        join_regions(spark.createDataFrame([("Texas",)], "region string"), regions.unionByName(regions.limit(1)), ("state_code",))


def test_rating_sums_hold_trillions_of_rows(spark):
    # decimal(3,1) ratings: the sum's type must hold 3 x 10^12 rows of 5.0.
    ratings = spark.createDataFrame([(5,)], "r int").select(F.col("r").cast("decimal(3,1)").alias("satisfaction_score"))
    kind = ratings.agg(*metrics("sat_sum")).schema["sat_sum"].dataType
    assert kind.precision - kind.scale >= 14
