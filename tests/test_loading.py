"""Typing, validation, ordered loading and restarts of export lines (made-up lines)."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOOD_LINE, landing_frame, sales_frame
from torquebook.operators import dimensions, quality
from torquebook.plans.ingest import SalesStore, ingest_sales_exports, judge_lines, late_files, load_batch, load_next_delivery, pending_files
from torquebook.sources.exports import load_sales_csv
from torquebook.sources.tables import default_regions, read_landing, table_path

T0 = dt.datetime(2025, 1, 6, 3, 0, 0)


def line(**changes):
    fields = dict(GOOD_LINE)
    fields.update(changes)
    return fields


def test_typing_normalises_spellings(spark):
    lines = landing_frame(
        spark,
        [
            ("f1.csv", 2, T0, line(incentive_applied="True", quarter="4", federal_tax_credit="")),
            ("f1.csv", 3, T0, line(transaction_id="EV1000002", incentive_applied="0", satisfaction_score="4.25")),
            ("f1.csv", 4, T0, line(transaction_id="EV1000003", sale_price_usd="$45,230.50", sale_date="2023-02-30")),
            ("f1.csv", 5, T0, line(transaction_id="EV1000004", sale_price_usd="1.2e5", incentive_applied="yes", region="")),
        ],
    )
    rows = {r.line_no: r for r in load_sales_csv(lines).collect()}
    assert rows[2].incentive_applied is True and rows[2].quarter == "Q4"
    assert rows[2].federal_tax_credit == Decimal("0.00") and rows[2].parse_errors == []
    assert rows[3].incentive_applied is False and rows[3].satisfaction_score == Decimal("4.3")
    assert rows[4].parse_errors == ["sale_date", "sale_price_usd"] and rows[4].sale_price_usd is None
    assert rows[5].parse_errors == ["sale_price_usd", "incentive_applied"]
    assert rows[5].region is None


def test_validation_reasons(spark):
    lines = landing_frame(
        spark,
        [
            ("f1.csv", 2, T0, line()),
            ("f1.csv", 3, T0, line()),  # exact copy: both lines are duplicates
            ("f1.csv", 4, T0, line(transaction_id="EV10000099X")),
            ("f1.csv", 5, T0, line(transaction_id="EV1000005", brand=None)),
            ("f1.csv", 6, T0, line(transaction_id="EV1000006", satisfaction_score="0.9")),
            ("f1.csv", 7, T0, line(transaction_id="EV1000007", satisfaction_score="5.1")),
            ("f1.csv", 8, T0, line(transaction_id="EV1000008", sale_price_usd="N/A")),
            ("f1.csv", 9, T0, line(transaction_id="EV1000009", satisfaction_score="1.0")),
            ("f1.csv", 10, T0, line(transaction_id="EV1000010", satisfaction_score="5.0")),
            ("f1.csv", 11, T0, line(transaction_id="EV1000011", satisfaction_score="")),
            ("f2.csv", 2, T0, line()),  # same id in another file is not a duplicate
        ],
    )
    v = {(r.source_file, r.line_no): r.reasons for r in quality.validate_sales(load_sales_csv(lines)).collect()}
    assert v[("f1.csv", 2)] == ["duplicate_key"] and v[("f1.csv", 3)] == ["duplicate_key"]
    assert v[("f1.csv", 4)] == ["length"]
    assert v[("f1.csv", 5)] == ["missing"]
    assert v[("f1.csv", 6)] == ["rating"] and v[("f1.csv", 7)] == ["rating"]
    assert v[("f1.csv", 8)] == ["parse"]
    assert v[("f1.csv", 9)] == v[("f1.csv", 10)] == v[("f1.csv", 11)] == []
    assert v[("f2.csv", 2)] == []


def test_files_load_in_arrival_order(spark):
    fact = sales_frame(spark)
    later = T0 + dt.timedelta(hours=1)
    lines = landing_frame(
        spark,
        [
            ("b.csv", 2, T0, line(transaction_id="EV2000001")),
            ("a.csv", 2, later, line(transaction_id="EV2000001")),
            ("a.csv", 3, later, line(transaction_id="EV0000001")),  # already in the fact
            ("a.csv", 4, later, line(transaction_id="ev2000001")),  # keys compare exactly
        ],
    )
    j = {(r.source_file, r.line_no): (r.is_valid, r.reasons) for r in judge_lines(lines, fact).collect()}
    assert j[("b.csv", 2)] == (True, [])
    assert j[("a.csv", 2)] == (False, ["exists"])
    assert j[("a.csv", 3)] == (False, ["exists"])
    assert j[("a.csv", 4)] == (True, [])


def test_region_reference_with_repeated_name_fails(spark):
    regions = default_regions(spark)
    twice = regions.unionByName(regions.where(F.col("region_name") == "Texas"))
    with pytest.raises(Exception, match="more than once"):
        dimensions.enrich_with_region(sales_frame(spark), twice).collect()


def _store(spark, sf0001, tmp):
    return SalesStore(spark, f"{tmp}/store-{uuid.uuid4().hex[:8]}", table_path(sf0001, "ev_sales"))


def _snapshot(store):
    fact = sorted(tuple(r) for r in store.fact().drop("created_at").collect())
    quarantine = sorted((r.source_file, r.line_no, tuple(r.reasons)) for r in store.quarantine().collect())
    return fact, quarantine


def test_restart_gives_the_same_fact_and_quarantine(spark, sf0001, tmp_path):
    landing = read_landing(spark, sf0001)
    once = _store(spark, sf0001, tmp_path)
    ingest_sales_exports(landing, once)

    resumed = _store(spark, sf0001, tmp_path)
    ingest_sales_exports(landing, resumed, files_per_batch=2, max_batches=2)  # stopped after two batches
    # Rows of a third batch written but never logged: a stop before its commit.
    stray = resumed.fact().limit(5).drop("year").withColumn("year", F.lit(2024))
    stray.write.mode("overwrite").partitionBy("year").parquet(resumed.path("added/batch_id=3"))
    base = spark.read.parquet(table_path(sf0001, "ev_sales")).count()
    committed = resumed.load_log().agg(F.sum("accepted")).first()[0]
    assert resumed.fact().count() == base + committed  # the unlogged rows stay invisible
    ingest_sales_exports(landing, resumed, files_per_batch=3)

    assert _snapshot(once) == _snapshot(resumed)
    assert resumed.load_log().groupBy("source_file").count().where("count > 1").count() == 0


def test_load_batch_is_idempotent_before_commit(spark, sf0001, tmp_path):
    landing = read_landing(spark, sf0001)
    store = _store(spark, sf0001, tmp_path)
    first = pending_files(landing, store).orderBy("file_first_landed", "source_file").limit(1)
    load_batch(landing.join(first, "source_file", "left_semi"), store, 1)
    before = _snapshot(store)
    ingest_sales_exports(landing, store)
    full = _store(spark, sf0001, tmp_path)
    ingest_sales_exports(landing, full)
    assert _snapshot(store) == _snapshot(full)
    assert before[0] != _snapshot(full)[0]


def test_a_next_delivery_adds_only_its_new_lines(spark, tmp_path):
    base = f"{tmp_path}/base"
    sales_frame(spark).write.parquet(base)
    store = SalesStore(spark, f"{tmp_path}/store", base)
    first = landing_frame(
        spark,
        [
            ("a.csv", 2, T0, line(transaction_id="EV2000001")),
            ("a.csv", 3, T0, line(transaction_id="EV2000002", brand="")),
            ("b.csv", 2, T0, line(transaction_id="EV2000003")),
        ],
    )
    load_next_delivery(first, store)
    later = T0 + dt.timedelta(hours=5)
    following = landing_frame(
        spark,
        [
            ("a.csv", 2, later, line(transaction_id="EV2000009")),  # delivered before, whatever it says now
            ("a.csv", 4, later, line(transaction_id="EV2000001")),  # its file has that id already
            ("a.csv", 5, later, line(transaction_id="EV2000002")),  # so has a rejected line
            ("a.csv", 6, later, line(transaction_id="EV2000003")),  # added from another file
            ("a.csv", 7, later, line(transaction_id="EV2000004")),
            ("c.csv", 2, T0, line(transaction_id="EV2000004")),  # landed before the new lines of a.csv
            ("c.csv", 3, T0, line(transaction_id="")),
        ],
    )
    assert [tuple(r) for r in late_files(first, following).collect()] == [("a.csv", 2, 4, later)]
    load_next_delivery(following, store)
    got = {(r.source_file, r.line_no): r.reasons for r in store.outcomes().where("batch_id = 2").collect()}
    assert got == {
        ("a.csv", 4): ["duplicate_key"],
        ("a.csv", 5): ["duplicate_key"],
        ("a.csv", 6): ["exists"],
        ("a.csv", 7): ["exists"],
        ("c.csv", 2): [],
        ("c.csv", 3): ["missing"],
    }
    before = _snapshot(store)
    load_next_delivery(following, store)
    assert _snapshot(store) == before and store.last_batch() == 2
