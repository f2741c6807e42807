"""Stored totals of the sales fact, kept up to date with each load.

The totals are fine enough for every report and view. Each load adds a part of
its own, made from its added sales alone, and readers sum the parts. A part is
named for its load, so a restart writes it again instead of counting it twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebook.plans.ingest import SalesStore
from torquebook.sources.tables import scan_sales

# Edges of the price bands in all reports.
BAND_EDGES = (35_000, 40_000, 55_000, 70_000, 80_000, 100_000, 110_000)
KEYS = (
    "month_start year quarter region brand model vehicle_type charging_type customer_segment incentive_applied price_from".split()
)
# Total -> (column that it is made from, how parts combine, type)
TOTALS = {
    "revenue": ("sale_price_usd", F.sum, "decimal(22,2)"),
    "net_revenue": ("net_price_usd", F.sum, "decimal(22,2)"),
    "tax_credits": ("federal_tax_credit", F.sum, "decimal(20,2)"),
    "dealer_revenue": ("dealer_revenue_usd", F.sum, "decimal(20,2)"),
    "margin_sum": ("dealer_margin_pct", F.sum, "decimal(16,4)"),
    "range_sum": ("electric_range_miles", F.sum, "bigint"),
    "min_price": ("sale_price_usd", F.min, "decimal(12,2)"),
    "max_price": ("sale_price_usd", F.max, "decimal(12,2)"),
    "rating_sum": ("satisfaction_score", F.sum, "decimal(13,1)"),
    "min_rating": ("satisfaction_score", F.min, "decimal(3,1)"),
    "max_rating": ("satisfaction_score", F.max, "decimal(3,1)"),
}
COLUMNS = (
    "transactions revenue net_revenue tax_credits dealer_revenue margin_sum range_sum min_price max_price rated rating_sum min_rating max_rating".split()
)


def _price_from() -> Column:
    """The highest band edge that is not above the price, 0 below all."""
    edges = [F.when(F.col("sale_price_usd") >= edge, edge).otherwise(0) for edge in BAND_EDGES]
    return F.greatest(*edges)


def sales_totals(sales: DataFrame) -> DataFrame:
    """Counts, sums and extremes of ``sales`` per month of sale, price band and every category."""
    keyed = sales.withColumns({"month_start": F.trunc("sale_date", "month"), "price_from": _price_from()})
    made = [combine(source).cast(kind).alias(name) for name, (source, combine, kind) in TOTALS.items()]
    counts = [F.count(F.lit(1)).alias("transactions"), F.count("satisfaction_score").alias("rated")]
    return keyed.groupBy(*KEYS).agg(*counts, *made).select(*KEYS, *COLUMNS)


def refresh_totals(store: SalesStore) -> DataFrame:
    """Bring the stored totals up to the last load, and return them.

    The fact's base is read once, for the first part. Later refreshes read only
    the sales that loads have added since.
    """
    parts = store.read("totals")
    have = set() if parts is None else {r.batch_id for r in parts.select("batch_id").distinct().collect()}
    done = max(have, default=-1)
    for batch in range(done + 1, store.last_batch() + 1):
        sales = store.added_lines().where(F.col("batch_id") == batch) if batch else scan_sales(store.spark, store.base_path)
        # A load without added sales leaves no rows, and later refreshes find nothing to add either.
        sales_totals(sales).write.mode("overwrite").parquet(store.path(f"totals/batch_id={batch}"))
    combined = [combine(name).cast(kind).alias(name) for name, (_, combine, kind) in TOTALS.items()]
    counts = [F.sum(c).alias(c) for c in ("transactions", "rated")]
    return store.read("totals").groupBy(*KEYS).agg(*counts, *combined).select(*KEYS, *COLUMNS)
