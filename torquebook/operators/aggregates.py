"""Named partial aggregates of the sales fact.

Reports group the fact once and derive every figure from these sums and
counts, so each report is one partial + final hash aggregate (map-side
combine absorbs skewed states and brands) followed by cheap work on the
grouped rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebook.functions.numeric import count_true


def _components() -> dict[str, Column]:
    return {
        "n": F.count(F.lit(1)),
        "revenue": F.sum("sale_price_usd"),
        "net_revenue": F.sum("net_price_usd"),
        "credits": F.sum("federal_tax_credit"),
        "dealer": F.sum("dealer_revenue_usd"),
        "sat_sum": F.sum(F.col("satisfaction_score").cast("decimal(11,1)")),
        "sat_n": F.count("satisfaction_score"),
        "sat_min": F.min("satisfaction_score"),
        "sat_max": F.max("satisfaction_score"),
        "bev": count_true(F.col("vehicle_type") == "BEV"),
        "inc": count_true(F.col("incentive_applied")),
        "range_sum": F.sum(F.col("electric_range_miles").cast("bigint")),
        "margin_sum": F.sum("dealer_margin_pct"),
        "price_min": F.min("sale_price_usd"),
        "price_max": F.max("sale_price_usd"),
    }


def metrics(*names: str) -> list[Column]:
    """Aggregate expressions for the named components, aliased by name."""
    comps = _components()
    return [comps[name].alias(name) for name in names]


COUNTS = ("n", "sat_n", "bev", "inc")
EXTREMES = {"sat_min": F.min, "sat_max": F.max, "price_min": F.min, "price_max": F.max}


def partial_totals(sales: DataFrame, keys: list[Column | str], names: tuple[str, ...]) -> DataFrame:
    """The named components per group, to be added up to coarser groups by ``group_sales``."""
    return sales.groupBy(*keys).agg(*[c.alias(f"total_{name}") for name, c in zip(names, metrics(*names))])


def group_sales(sales: DataFrame, keys: list[Column | str], names: tuple[str, ...]) -> DataFrame:
    """The named components per group, from sales or from their ``partial_totals``, with the same values and types."""
    if "total_n" not in sales.columns:
        return sales.groupBy(*keys).agg(*metrics(*names))
    combined = []
    for name in names:
        total = EXTREMES.get(name, F.sum)(f"total_{name}").cast(sales.schema[f"total_{name}"].dataType)
        combined.append((F.coalesce(total, F.lit(0)) if name in COUNTS else total).alias(name))
    return sales.groupBy(*keys).agg(*combined)
