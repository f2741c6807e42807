"""Small hand-built inputs for golden tests.

All rows here are made up for the tests: invented brands (A, B, C), models
and prices chosen to hit band edges, ties, gaps in time and unrated sales.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from torquebook.schema import EXPORT_FIELDS, FACT_SCHEMA, LANDING_SCHEMA

# transaction_id, sale_date, year, quarter, month, region, brand, model, vehicle_type, price, range,
# charging, segment, incentive, credit, net price, rating, margin, dealer revenue
EIGHT_SALES = [
    ("EV0000001", "2022-01-15", 2022, "Q1", 1, "California", "A", "A1", "BEV", "35000.00", 250, "DC Fast", "Individual", True, "7500", "27500.00", "4.0", "0.1000", "3500.00"),
    ("EV0000002", "2022-01-20", 2022, "Q1", 1, "California", "A", "A1", "BEV", "55000.00", 300, "Both", "Fleet", False, "0", "55000.00", "5.0", "0.0500", "2750.00"),
    ("EV0000003", "2022-02-10", 2022, "Q1", 2, "Texas", "B", "B1", "PHEV", "30000.00", 40, "Level 2", "Individual", True, "3750", "26250.00", None, "0.0800", "2400.00"),
    ("EV0000004", "2022-05-01", 2022, "Q2", 5, "Texas", "B", "B2", "HEV", "40000.00", 0, "N/A", "Government", False, "0", "40000.00", "3.0", "0.0600", "2400.00"),
    ("EV0000005", "2024-01-15", 2024, "Q1", 1, "California", "A", "A2", "BEV", "110000.00", 350, "DC Fast", "Individual", True, "7500", "102500.00", "4.5", "0.1200", "13200.00"),
    ("EV0000006", "2024-02-29", 2024, "Q1", 2, "California", "B", "B3", "BEV", "80000.00", 280, "Level 2", "Fleet", False, "0", "80000.00", "3.5", "0.0700", "5600.00"),
    ("EV0000007", "2024-03-31", 2024, "Q1", 3, "California", "C", "C1", "HEV", "70000.00", 0, "N/A", "Commercial", False, "0", "70000.00", "1.0", "0.0400", "2800.00"),
    ("EV0000008", "2024-12-30", 2024, "Q4", 12, "Utah", "C", "C2", "BEV", "100000.00", 320, "Both", "Individual", True, "7500", "92500.00", None, "0.0900", "9000.00"),
]


def sale_row(r):
    (tid, day, year, quarter, month, region, brand, model, vtype, price, rng, charging, segment, inc, credit, net, sat, margin, dealer) = r
    return (
        tid,
        dt.date.fromisoformat(day),
        year,
        quarter,
        month,
        region,
        brand,
        model,
        vtype,
        D(price),
        rng,
        charging,
        segment,
        inc,
        D(credit).quantize(D("0.01")),
        D(net),
        None if sat is None else D(sat),
        D(margin),
        D(dealer),
        None,
    )


def sales_frame(spark, rows=EIGHT_SALES):
    return spark.createDataFrame([sale_row(r) for r in rows], FACT_SCHEMA)


def landing_frame(spark, lines):
    """Export lines: (source_file, line_no, landed_at, {field: text}) -> landing rows."""
    out = []
    for source_file, line_no, landed_at, fields in lines:
        out.append((source_file, line_no, landed_at, *[fields.get(f) for f in EXPORT_FIELDS]))
    return spark.createDataFrame(out, LANDING_SCHEMA)


GOOD_LINE = {
    "transaction_id": "EV1000001",
    "sale_date": "2024-11-02",
    "year": "2024",
    "quarter": "Q4",
    "month": "11",
    "region": "Texas",
    "brand": "A",
    "model": "A1",
    "vehicle_type": "BEV",
    "sale_price_usd": "45230.50",
    "electric_range_miles": "280",
    "charging_type": "DC Fast",
    "customer_segment": "Individual",
    "incentive_applied": "1",
    "federal_tax_credit": "7500.00",
    "net_price_usd": "37730.50",
    "satisfaction_score": "4.2",
    "dealer_margin_pct": "0.0840",
    "dealer_revenue_usd": "3799.36",
}
