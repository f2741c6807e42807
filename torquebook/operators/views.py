"""Unrounded summary views for BI tools.

Each view is one grouped aggregate over the fact.  They stay lazy: a
published view re-reads the fact whenever it is queried.  Their means cannot
be re-averaged to a coarser grain, so reports are never built on top of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebook.functions.calendar import month_label
from torquebook.functions.numeric import fraction
from torquebook.operators.aggregates import metrics


def vw_regional_summary(sales: DataFrame) -> DataFrame:
    """By state, stored year and quarter, powertrain and segment."""
    g = sales.groupBy("region", "year", "quarter", "vehicle_type", "customer_segment").agg(
        *metrics("n", "revenue", "sat_sum", "sat_n", "credits", "dealer")
    )
    return g.select(
        "region",
        "year",
        "quarter",
        "vehicle_type",
        "customer_segment",
        F.col("n").alias("transactions"),
        F.col("revenue").alias("total_revenue"),
        fraction("revenue", "n").alias("avg_price"),
        fraction("sat_sum", "sat_n").alias("avg_satisfaction"),
        F.col("credits").alias("total_incentives"),
        F.col("dealer").alias("dealer_revenue"),
    )


def vw_brand_performance(sales: DataFrame) -> DataFrame:
    """By brand, model, powertrain, stored year and state; margin as a fraction."""
    g = sales.groupBy("brand", "model", "vehicle_type", "year", "region").agg(
        *metrics("n", "revenue", "sat_sum", "sat_n", "margin_sum")
    )
    return g.select(
        "brand",
        "model",
        "vehicle_type",
        "year",
        "region",
        F.col("n").alias("units_sold"),
        F.col("revenue").alias("revenue"),
        fraction("revenue", "n").alias("avg_price"),
        fraction("sat_sum", "sat_n").alias("satisfaction"),
        fraction("margin_sum", "n").alias("avg_margin"),
    )


def vw_monthly_trends(sales: DataFrame) -> DataFrame:
    """By month of sale (text ``yyyy-MM-01``) and the stored year and quarter."""
    g = sales.groupBy(month_label("sale_date").alias("month"), "year", "quarter").agg(
        *metrics("n", "revenue", "bev", "sat_sum", "sat_n")
    )
    return g.select(
        "month",
        "year",
        "quarter",
        F.col("n").alias("transactions"),
        F.col("revenue").alias("revenue"),
        fraction("revenue", "n").alias("avg_price"),
        fraction("bev", "n").alias("bev_rate"),
        fraction("sat_sum", "sat_n").alias("avg_satisfaction"),
    )


VIEWS = {
    "vw_regional_summary": vw_regional_summary,
    "vw_brand_performance": vw_brand_performance,
    "vw_monthly_trends": vw_monthly_trends,
}


# Columns of each view that add up to the fact's rows and revenue.
VIEW_TOTALS = {
    "vw_regional_summary": ("transactions", "total_revenue"),
    "vw_brand_performance": ("units_sold", "revenue"),
    "vw_monthly_trends": ("transactions", "revenue"),
}


def view_statements(fact: str) -> dict[str, str]:
    """SQL of the three views over the catalog table ``fact``, for views that outlast a session."""
    price = "sum(sale_price_usd)"
    mean = f"cast({price} as double) / count(*)"
    rating = "cast(sum(cast(satisfaction_score as decimal(11,1))) as double) / nullif(count(satisfaction_score), 0)"
    columns = {
        "vw_regional_summary": (
            "region, year, quarter, vehicle_type, customer_segment",
            f"count(*) transactions, {price} total_revenue, {mean} avg_price, {rating} avg_satisfaction, "
            "sum(federal_tax_credit) total_incentives, sum(dealer_revenue_usd) dealer_revenue",
        ),
        "vw_brand_performance": (
            "brand, model, vehicle_type, year, region",
            f"count(*) units_sold, {price} revenue, {mean} avg_price, {rating} satisfaction, "
            "cast(sum(dealer_margin_pct) as double) / count(*) avg_margin",
        ),
        "vw_monthly_trends": (
            "date_format(sale_date, 'yyyy-MM-01') month, year, quarter",
            f"count(*) transactions, {price} revenue, {mean} avg_price, "
            f"count_if(vehicle_type = 'BEV') / count(*) bev_rate, {rating} avg_satisfaction",
        ),
    }
    return {name: f"SELECT {keys}, {figures} FROM {fact} GROUP BY ALL" for name, (keys, figures) in columns.items()}


def publish_views(sales: DataFrame, global_views: bool = False) -> dict[str, DataFrame]:
    """Create or replace the three named views over ``sales``.

    The views are registered lazily (no data is computed here) and replace
    any earlier definition under the same name.
    """
    published = {}
    for name, build in VIEWS.items():
        view = build(sales)
        if global_views:
            view.createOrReplaceGlobalTempView(name)
        else:
            view.createOrReplaceTempView(name)
        published[name] = view
    return published
