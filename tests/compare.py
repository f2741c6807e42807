"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("ev_sales", "sales_csv_landing", "sales_csv_next", "sale_parties", "region_ref")


def duckdb_result(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b)) or abs(a - b) <= 1e-12
    return a == b


# Load-time stamps differ between any two runs and are never compared.
UNCOMPARED = ("created_at",)


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-9):
    cols, expected = duckdb_result(sql, tables_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in UNCOMPARED]
    cols = [cols[i] for i in keep]
    got = sorted((tuple(_norm(r[i]) for i in keep) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(r[i]) for i in keep) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for name, a, b in zip(cols, g, w):
            assert _close(a, b, rel), f"{name}: spark={a!r} duckdb={b!r}\n spark row={g}\n duckdb row={w}"
