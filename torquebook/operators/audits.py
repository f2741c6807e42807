"""Data checks and slices of the stored fact.

These find spelling drift in the state names, rows that break relations the
source states but never enforces, and slice the core figures by calendar
and dimension attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquebook.functions.calendar import day_name, season
from torquebook.functions.numeric import count_true, fraction, growth_pct_rounded, mean_rounded, pct_rounded
from torquebook.operators.aggregates import metrics
from torquebook.operators.regions import join_regions
from torquebook.sources.tables import REGION_BROADCAST_MAX_ROWS
from torquebook.schema import CHARGING_TYPES, CUSTOMER_SEGMENTS, TAX_CREDITS, VEHICLE_TYPES


def unmatched_regions(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Sales per state spelling that has no exact match in the region reference."""
    g = sales.groupBy("region").agg(*metrics("n", "revenue"))
    total = F.sum("n").over(Window.partitionBy())
    flagged = join_regions(g, regions, ["region_id"]).select("*", total.alias("_all"))
    return flagged.where(F.col("region_id").isNull()).select(
        "region",
        F.col("n").alias("transactions"),
        F.col("revenue").alias("revenue"),
        pct_rounded("n", "_all", 2).alias("share_pct"),
    )


def fact_consistency_audit(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Count rows breaking each unenforced relation; always all seven rules.

    One pass: the region check joins the name list (broadcast when its size
    check allows), and every rule is a conditional count in a single global
    aggregate.
    """
    names = regions.select(F.col("region_name"), F.lit(True).alias("_known")).distinct()
    if regions.count() <= REGION_BROADCAST_MAX_ROWS:
        names = F.broadcast(names)
    checked = sales.join(names, sales["region"] == names["region_name"], "left")
    d = F.col("sale_date")
    rules = {
        "net_price": F.col("net_price_usd") != F.col("sale_price_usd") - F.col("federal_tax_credit"),
        "credit_value": ~F.col("federal_tax_credit").isin(*TAX_CREDITS),
        "period": (F.col("year") != F.year(d))
        | (F.col("month") != F.month(d))
        | (F.col("quarter") != F.concat(F.lit("Q"), F.quarter(d).cast("string"))),
        "region_fk": F.col("_known").isNull(),
        "vehicle_type_domain": ~F.col("vehicle_type").isin(*VEHICLE_TYPES),
        "segment_domain": ~F.col("customer_segment").isin(*CUSTOMER_SEGMENTS),
        "charging_domain": ~F.col("charging_type").isin(*CHARGING_TYPES),
    }
    counts = checked.agg(F.count(F.lit(1)).alias("_rows"), *[count_true(c).alias(k) for k, c in rules.items()])
    entries = [F.struct(F.lit(k).alias("rule"), F.col(k).alias("violations")) for k in rules]
    return counts.select(F.inline(F.array(*entries)), F.col("_rows").alias("rows_checked"))


def regional_yearly_growth(sales: DataFrame) -> DataFrame:
    """Per state and stored year: volume, revenue, growth over the state's previous year, rank."""
    g = sales.groupBy("region", "year").agg(*metrics("n", "revenue"))
    prior = Window.partitionBy("region").orderBy("year")
    return g.select(
        "region",
        "year",
        F.col("n").alias("transactions"),
        F.col("revenue").alias("revenue"),
        growth_pct_rounded("n", F.lag("n").over(prior), 2).alias("yoy_txn_growth_pct"),
        growth_pct_rounded("revenue", F.lag("revenue").over(prior), 2).alias("yoy_rev_growth_pct"),
        F.rank().over(Window.partitionBy("year").orderBy(F.desc("revenue"))).alias("revenue_rank_in_year"),
    )


def seasonal_sales_profile(sales: DataFrame) -> DataFrame:
    """Sales by season and weekday of the sale date."""
    g = sales.groupBy(season("sale_date").alias("season"), day_name("sale_date").alias("day_name")).agg(
        *metrics("n", "revenue", "bev")
    )
    return g.select(
        "season",
        "day_name",
        F.col("n").alias("transactions"),
        F.col("revenue").alias("revenue"),
        mean_rounded("revenue", "n", 2).alias("avg_price"),
        pct_rounded("bev", "n", 2).alias("bev_share_pct"),
    )


def census_region_measures(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Core measures by census region (NULL for unlisted states) and calendar year of sale.

    Sales are first reduced to (state, year) totals, then the few state rows
    are joined to the reference and re-aggregated, so the join never sees raw
    sales.
    """
    per_state = sales.groupBy("region", F.year("sale_date").alias("sale_year")).agg(*metrics("n", "revenue", "bev"))
    joined = join_regions(per_state, regions, ["census_region"])
    g = joined.groupBy("census_region", "sale_year").agg(
        F.sum("n").alias("n"), F.sum("revenue").alias("revenue"), F.sum("bev").alias("bev")
    )
    return g.select(
        "census_region",
        "sale_year",
        F.col("n").alias("total_transactions"),
        F.col("revenue").cast("decimal(22,2)").alias("total_revenue"),
        fraction("revenue", "n").alias("avg_sale_price"),
        fraction("bev", "n").alias("bev_penetration"),
    )
