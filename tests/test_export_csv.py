"""Reading export files: every line keeps its file and line number even when
a file is read as many splits."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest

from tests.fixtures import GOOD_LINE, sales_frame
from torquebook.plans import ingest
from torquebook.plans.ingest import SalesStore, load_csv_folder
from torquebook.schema import EXPORT_FIELDS
from torquebook.sources.exports import read_export_csv


def _write_exports(folder, files):
    expected = {}
    for name, count in files.items():
        path = os.path.join(folder, name)
        with open(path, "w") as out:
            out.write(",".join(EXPORT_FIELDS) + "\n")
            for i in range(count):
                # Made-up lines: the first field carries the file and line for checking.
                fields = [f"{name}:{i + 2}"] + [f"v{i}" for _ in EXPORT_FIELDS[1:]]
                if i % 7 == 3:
                    fields[5] = ""
                out.write(",".join(fields) + "\n")
                expected[(name, i + 2)] = fields
    return expected


def test_line_numbers_survive_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    expected = _write_exports(folder, {"a.csv": 900, "b.csv": 5, "c.csv": 1, "d.csv": 0})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_export_csv(spark, folder).collect()
        splits = spark.read.text(folder).select("_metadata.file_block_start").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert splits > 3
    got = {}
    for r in rows:
        key = (os.path.basename(r["source_file"]), r["line_no"])
        assert key not in got
        got[key] = [r[f] for f in EXPORT_FIELDS]
    assert set(got) == set(expected)
    for key, fields in got.items():
        assert fields[0] == f"{key[0]}:{key[1]}"
        want = [None if v == "" else v for v in expected[key]]
        assert fields == want


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_and_blank_lines_across_splits(spark, tmp_path, end):
    rng = random.Random(9)
    expected = {}
    for name in ("a b+c.csv", "sub/d.csv"):
        os.makedirs(tmp_path / "in" / "sub", exist_ok=True)
        with open(tmp_path / "in" / name, "w", newline="") as out:
            writer = csv.writer(out, lineterminator=end)
            writer.writerow(EXPORT_FIELDS)
            for number in range(2, 600):
                if rng.random() < 0.1:
                    out.write(end)  # a blank line counts
                    continue
                # Made-up fields, some with line breaks, quotes and commas, longer than a split.
                odd = ['x "y" z', "a,b", "one\ntwo", "\n\n", '"', " blank ", "é\n" * 300]
                fields = [rng.choice(odd) if rng.random() < 0.1 else f"v{number}" for _ in EXPORT_FIELDS]
                writer.writerow(fields)
                expected[name, number] = fields
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = read_export_csv(spark, f"{tmp_path}/in").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {("a b+c.csv" if "b+c" in r.source_file else "sub/d.csv", r.line_no): [r[f] for f in EXPORT_FIELDS] for r in rows}
    assert len(rows) == len(expected) and got == expected


def test_a_folder_loads_once_in_order_of_names(spark, tmp_path):
    sales_frame(spark).write.parquet(f"{tmp_path}/base")
    store = SalesStore(spark, f"{tmp_path}/store", f"{tmp_path}/base")
    os.makedirs(tmp_path / "ex port")
    for name, ids in {"b+1.csv": ["EV3000001", "EV3000002"], "a%20.csv": ["EV3000001", "EV0000001", ""]}.items():
        with open(tmp_path / "ex port" / name, "w", newline="") as out:
            csv.writer(out).writerows([EXPORT_FIELDS, *[[dict(GOOD_LINE, transaction_id=i).get(f) for f in EXPORT_FIELDS] for i in ids]])
    want = {
        ("a%20.csv", 2): (True, []),
        ("a%20.csv", 3): (False, ["exists"]),
        ("a%20.csv", 4): (False, ["missing"]),
        ("b+1.csv", 2): (False, ["exists"]),
        ("b+1.csv", 3): (True, []),
    }
    for _ in range(2):
        outcomes = load_csv_folder(f"{tmp_path}/ex port", store)
        assert {(r.source_file, r.line_no): (r.added, r.reasons) for r in outcomes.collect()} == want
        assert store.fact().count() == 10 and store.last_batch() == 1


def test_a_load_reads_each_line_once_and_writes_only_new_files(spark, tmp_path, monkeypatch):
    sales_frame(spark).write.parquet(f"{tmp_path}/base")
    store = SalesStore(spark, f"{tmp_path}/store", f"{tmp_path}/base")
    read, staged = spark.sparkContext.accumulator(0), []

    def counted(session, folder):
        def count(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        lines = read_export_csv(session, folder)
        return lines.mapInArrow(count, lines.schema)

    def kept(df, purpose):
        staged.append((purpose, stage(df, purpose)))
        return staged[-1][1]

    stage = ingest.stage
    monkeypatch.setattr(ingest, "read_export_csv", counted)
    monkeypatch.setattr(ingest, "stage", kept)

    def load(name, ids):
        if name:
            os.makedirs(tmp_path / "in", exist_ok=True)
            with open(tmp_path / "in" / name, "w", newline="") as out:
                csv.writer(out).writerows([EXPORT_FIELDS, *[[dict(GOOD_LINE, transaction_id=i).get(f) for f in EXPORT_FIELDS] for i in ids]])
        before = read.value
        staged.clear()
        assert load_csv_folder(f"{tmp_path}/in", store).count() >= 3
        return read.value - before, {r.source_file for r in dict(staged)["landed-lines"].select("source_file").collect()}

    assert load("a.csv", ["EV3000001", "EV3000002", "EV3000002"]) == (3, {"a.csv"})
    assert load("b.csv", ["EV3000001", "EV3000003"]) == (5, {"b.csv"})
    assert load(None, []) == (5, set())
    assert store.last_batch() == 2 and store.fact().count() == sales_frame(spark).count() + 2
