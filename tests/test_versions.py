"""Corrections and repairs of stored sales: only files with a changed sale are rewritten, and again changes nothing."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.fixtures import EIGHT_SALES, GOOD_LINE, landing_frame, sales_frame
from torquebook.plans.layout import FILTERED, clustered, compact_sales
from torquebook.plans.versions import VersionedSales, correct_sales, corrected_fact, repair_sales, repaired_fact
from torquebook.schema import FACT_COLUMNS
from torquebook.sources.tables import default_regions, table_path

T0 = dt.datetime(2025, 1, 6, 3, 0, 0)


def _store(spark, path, sales):
    sales.repartitionByRange(4, "transaction_id").write.parquet(f"{path}/ba se")
    return VersionedSales(spark, f"{path}/versions", f"{path}/ba se")


def test_the_last_file_corrects_a_sale(spark, tmp_path):
    store = _store(spark, tmp_path, sales_frame(spark))
    later = T0 + dt.timedelta(hours=1)
    line = lambda i, **changes: dict(GOOD_LINE, transaction_id=i, **changes)
    lines = landing_frame(
        spark,
        [
            ("b.csv", 2, T0, line("EV0000001", brand="old")),
            ("a.csv", 2, later, line("EV0000001", satisfaction_score="")),
            ("a.csv", 3, later, line("EV0000002", sale_price_usd="N/A")),  # not valid
            ("a.csv", 4, later, line("ev0000003")),  # another id
            ("a.csv", 5, later, line("EV9999999")),  # not stored
        ],
    )
    old = store.read().where("transaction_id = 'EV0000001'").first()
    assert correct_sales(store, lines) == 1  # of four files
    rows = {r.transaction_id: r for r in corrected_fact(store).collect()}
    assert len(rows) == 8 and {k for k, r in rows.items() if r.corrected_from} == {"EV0000001"}
    new = rows["EV0000001"]
    assert (new.corrected_from, new.brand, new.region, new.satisfaction_score, new.created_at) == ("a.csv", "A", "Texas", None, old.created_at)
    # Neither the same lines nor an older file's alone change the sale again.
    assert correct_sales(store, lines) == correct_sales(store, lines.where("source_file = 'b.csv'")) == 0
    assert store.version() == 1


def test_a_stopped_change_leaves_the_old_version(spark, tmp_path):
    store = _store(spark, tmp_path, sales_frame(spark))
    fail = F.when(F.col("transaction_id") == "EV0000008", F.raise_error(F.lit("stopped"))).otherwise(F.col("brand"))
    with pytest.raises(Exception, match="stopped"):
        store.change(lambda sales: sales, lambda sales: sales.withColumn("brand", fail))
    assert store.version() == 0 and store.read().count() == 8
    assert store.change(lambda sales: sales.where("brand = 'A'"), lambda sales: sales.withColumn("brand", F.lit("Z"))) > 0
    assert store.read().where("brand = 'A'").count() == 0 and store.read().count() == 8


def test_repairs_use_the_reference_and_the_most_frequent_spelling(spark, tmp_path):
    def sale(i, region, brand):
        row = list(EIGHT_SALES[0])
        row[0], row[5], row[6] = f"EV{i:07}", region, brand
        return tuple(row)

    names = [(" texas", "Ab  C"), ("TEXAS", "ab c"), ("TEXAS", "ab c"), ("Utah ", "Ab  C"), ("utah", "x"), ("Calif.", "X")]
    rows = [sale(i, *n) for i, n in enumerate(names)]
    rows[5] = (*rows[5][:2], 2025, "Q4", 12, *rows[5][5:15], "1.00", *rows[5][16:])
    store = _store(spark, tmp_path, sales_frame(spark, rows))
    regions = default_regions(spark)
    assert repair_sales(store, regions) > 0
    got = {int(r.transaction_id[2:]): (r.region, r.brand, r.repaired) for r in repaired_fact(store).collect()}
    assert got == {
        0: ("Texas", "Ab  C", ["region"]),
        1: ("Texas", "Ab  C", ["region", "brand"]),
        2: ("Texas", "Ab  C", ["region", "brand"]),
        3: ("Utah ", "Ab  C", []),
        4: ("Utah ", "X", ["region", "brand"]),
        5: ("Calif.", "X", ["year", "quarter", "month", "net_price_usd"]),
    }
    assert repair_sales(store, regions) == 0


def test_filters_on_any_column_skip_files_of_a_compacted_fact(spark, sf001, tmp_path):
    store = VersionedSales(spark, str(tmp_path), table_path(sf001, "ev_sales"))
    before = store.read()
    assert compact_sales(store) == len(before.inputFiles())
    assert sorted(map(str, store.read().collect())) == sorted(map(str, before.collect()))
    ranges = [pq.ParquetFile(f.removeprefix("file:")).metadata.row_group(0) for f in store.files()]
    for column in FILTERED:
        at = FACT_COLUMNS.index(column)
        limits = [(r.column(at).statistics.min, r.column(at).statistics.max) for r in ranges]
        values = [r[0] for r in before.select(column).distinct().collect()]
        read = [sum(low <= v <= high for low, high in limits) / len(limits) for v in values]
        assert sum(read) / len(read) < 0.75, column


def test_a_sale_is_placed_by_adding_up_what_is_known_of_its_values(spark, sf0001, capsys):
    clustered(VersionedSales(spark, "", table_path(sf0001, "ev_sales")).read()).explain()
    plan = capsys.readouterr().out
    assert "_bits_region" in plan and "FLOOR" not in plan  # halves are worked out per value, not per sale
