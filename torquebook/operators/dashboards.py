"""Datasets behind the dashboard pages.

Each page is a small table derived from one grouped pass over the fact.
Multi-level pages pre-aggregate to their finest grain first and only then
expand into grouping sets, so the expansion multiplies grouped rows, not
sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquebook.functions.numeric import (
    as_decimal,
    fraction,
    mean_rounded,
    pct_rounded,
    rational_round,
)
from torquebook.operators.aggregates import metrics
from torquebook.operators.regions import join_regions
from torquebook.schema import VEHICLE_TYPES



def _whole():
    """Window over all rows of a grouped (small) result."""
    return Window.partitionBy()

PAGE_YEARS = (2019, 2020, 2021, 2022, 2023, 2024)
ADDITIVE = ("n", "revenue", "net_revenue", "bev", "inc", "sat_sum", "sat_n")


def overview_page(sales: DataFrame) -> DataFrame:
    """Seven KPIs overall (level ``all``), per month of sale and per powertrain."""
    base = sales.groupBy(F.trunc("sale_date", "month").alias("month_start"), "vehicle_type").agg(*metrics(*ADDITIVE))
    sets = base.groupingSets(
        [[], [F.col("month_start")], [F.col("vehicle_type")]], "month_start", "vehicle_type"
    ).agg(*[F.sum(c).alias(c) for c in ADDITIVE], F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 3, "all").when(F.col("_gid") == 1, "month").otherwise("vehicle_type")
    return sets.select(
        level.alias("level"),
        "month_start",
        "vehicle_type",
        F.col("n").alias("total_transactions"),
        F.col("revenue").cast("decimal(22,2)").alias("total_revenue"),
        fraction("revenue", "n").alias("avg_sale_price"),
        F.col("net_revenue").cast("decimal(22,2)").alias("net_revenue"),
        fraction("bev", "n").alias("bev_penetration"),
        fraction("inc", "n").alias("incentive_rate"),
        fraction("sat_sum", "sat_n").alias("avg_satisfaction"),
    )


def regional_page(sales: DataFrame, regions: DataFrame, years=PAGE_YEARS) -> DataFrame:
    """State code, revenue share and a state by stored-year revenue matrix.

    The matrix is built with one conditional sum per year inside the same
    aggregate (a pivot with known values), so there is a single shuffle.
    """
    yearly = [F.sum(F.when(F.col("year") == y, F.col("sale_price_usd"))).alias(f"revenue_{y}") for y in years]
    g = sales.groupBy("region").agg(F.sum("sale_price_usd").alias("total_revenue"), *yearly)
    g = join_regions(g, regions, ["state_code"])
    return g.select(
        "region",
        "state_code",
        "total_revenue",
        pct_rounded("total_revenue", F.sum("total_revenue").over(_whole()), 2).alias("revenue_share_pct"),
        *[f"revenue_{y}" for y in years],
    )


def brand_page(sales: DataFrame) -> DataFrame:
    """Units, price, satisfaction, unit share and revenue rank per brand and stored year."""
    g = sales.groupBy("year", "brand").agg(*metrics("n", "revenue", "sat_sum", "sat_n"))
    year = Window.partitionBy("year")
    return g.select(
        "year",
        "brand",
        F.col("n").alias("units"),
        mean_rounded("revenue", "n", 2).alias("avg_price"),
        mean_rounded("sat_sum", "sat_n", 3).alias("avg_satisfaction"),
        pct_rounded("n", F.sum("n").over(year), 2).alias("unit_share_pct"),
        F.rank().over(year.orderBy(F.desc("revenue"))).alias("revenue_rank"),
    )


def adoption_page(sales: DataFrame) -> DataFrame:
    """Yearly powertrain share, its change in points and the revenue change.

    Changes compare with the same powertrain's previous stored year present.
    The share change is the exact difference of the two unrounded shares,
    rounded once.
    """
    g = sales.groupBy("year", "vehicle_type").agg(*metrics("n", "revenue"))
    g = g.withColumn("_year_n", F.sum("n").over(Window.partitionBy("year")))
    prior = Window.partitionBy("vehicle_type").orderBy("year")
    u, big_n = as_decimal("n"), as_decimal("_year_n")
    pu, p_n = as_decimal(F.lag("n").over(prior)), as_decimal(F.lag("_year_n").over(prior))
    change = rational_round((u * p_n - pu * big_n) * F.lit(100), big_n * p_n, 2)
    return g.select(
        "year",
        "vehicle_type",
        F.col("n").alias("units"),
        pct_rounded("n", "_year_n", 2).alias("type_share_pct"),
        change.cast("double").alias("share_change_pts"),
        F.col("revenue").alias("revenue"),
        (F.col("revenue") - F.lag("revenue").over(prior)).cast("decimal(23,2)").alias("revenue_change"),
    )


def segment_page(sales: DataFrame, types=VEHICLE_TYPES) -> DataFrame:
    """Customer segment by powertrain matrix of units and mean price."""
    t = F.col("vehicle_type")
    aggs = []
    for v in types:
        aggs += [
            F.count_if(t == v).alias(f"_n_{v}"),
            F.sum(F.when(t == v, F.col("sale_price_usd"))).alias(f"_rev_{v}"),
        ]
    g = sales.groupBy("customer_segment").agg(*aggs)
    return g.select(
        "customer_segment",
        *[F.col(f"_n_{v}").alias(f"units_{v.lower()}") for v in types],
        *[mean_rounded(f"_rev_{v}", f"_n_{v}", 0).alias(f"avg_price_{v.lower()}") for v in types],
    )


def incentive_page(sales: DataFrame) -> DataFrame:
    """Share of sales, mean credit, price and rating with and without incentive."""
    g = sales.groupBy("incentive_applied").agg(*metrics("n", "revenue", "credits", "sat_sum", "sat_n"))
    return g.select(
        "incentive_applied",
        F.col("n").alias("transactions"),
        pct_rounded("n", F.sum("n").over(_whole()), 2).alias("share_pct"),
        mean_rounded("credits", "n", 0).alias("avg_credit"),
        mean_rounded("revenue", "n", 0).alias("avg_price"),
        mean_rounded("sat_sum", "sat_n", 3).alias("avg_satisfaction"),
    )


def bev_opportunity_regions(sales: DataFrame) -> DataFrame:
    """States with above-average volume but a BEV rate below the overall rate.

    Both tests compare exact integers (cross-multiplied), so a state exactly
    at the average or exactly at the overall rate is excluded.
    """
    g = sales.groupBy("region").agg(*metrics("n", "bev"))
    g = g.select(
        "*",
        F.sum("n").over(_whole()).alias("_all_n"),
        F.sum("bev").over(_whole()).alias("_all_bev"),
        F.count(F.lit(1)).over(_whole()).alias("_regions"),
    )
    n, bev = as_decimal("n"), as_decimal("bev")
    keep = (n * as_decimal("_regions") > as_decimal("_all_n")) & (bev * as_decimal("_all_n") < as_decimal("_all_bev") * n)
    return g.where(keep).select(
        "region",
        F.col("n").alias("transactions"),
        pct_rounded("bev", "n", 2).alias("bev_rate_pct"),
        mean_rounded("_all_n", "_regions", 2).alias("avg_region_transactions"),
        pct_rounded("_all_bev", "_all_n", 2).alias("overall_bev_rate_pct"),
    )


def segment_price_premium(sales: DataFrame, base: str = "Individual") -> DataFrame:
    """Each segment's mean price as a percentage above the base segment's mean."""
    g = sales.groupBy("customer_segment").agg(*metrics("n", "revenue"))
    is_base = F.col("customer_segment") == base
    base_rev = F.max(F.when(is_base, F.col("revenue"))).over(_whole())
    base_n = F.max(F.when(is_base, F.col("n"))).over(_whole())
    n, bn = as_decimal("n"), as_decimal(base_n)
    premium = rational_round((F.col("revenue") * bn - base_rev * n) * F.lit(100), n * base_rev, 2)
    return g.select(
        "customer_segment",
        F.col("n").alias("transactions"),
        mean_rounded("revenue", "n", 0).alias("avg_price"),
        premium.cast("double").alias("premium_pct"),
    )


def charging_satisfaction(sales: DataFrame) -> DataFrame:
    """Rated count and mean rating per charging type among BEV sales."""
    g = sales.where(F.col("vehicle_type") == "BEV").groupBy("charging_type").agg(*metrics("n", "sat_sum", "sat_n"))
    return g.select(
        "charging_type",
        F.col("n").alias("transactions"),
        F.col("sat_n").alias("rated_count"),
        mean_rounded("sat_sum", "sat_n", 3).alias("avg_satisfaction"),
    )


PAGES = {
    "overview_page": lambda s, r: overview_page(s),
    "regional_page": regional_page,
    "brand_page": lambda s, r: brand_page(s),
    "adoption_page": lambda s, r: adoption_page(s),
    "segment_page": lambda s, r: segment_page(s),
    "incentive_page": lambda s, r: incentive_page(s),
}
