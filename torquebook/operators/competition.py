"""Market structure and momentum figures over the sales fact.

Each figure comes from a chain of grouped aggregates. Every step combines
partially on the map side, so only one row per group key and partition
crosses a shuffle. Window functions then run over those small aggregated
rows, never over raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquebook.functions.numeric import WIDE_INT, as_decimal


def _ratio(num, den):
    """Quotient of two exact sums, each cast to double once; NULL when the divisor is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def brand_concentration(sales: DataFrame) -> DataFrame:
    """Brand concentration per state and calendar year of sale.

    Returns the number of brands sold, the leading brand's unit share
    (a fraction) and the Herfindahl-Hirschman index of unit shares (0 to
    10,000; above 2,500 is the usual mark of a concentrated market). The
    index is the exact value 10,000 * sum(units_b^2) / units^2.
    """
    per_brand = sales.groupBy("region", F.year("sale_date").alias("sale_year"), "brand").agg(
        F.count(F.lit(1)).alias("n")
    )
    g = per_brand.groupBy("region", "sale_year").agg(
        F.sum("n").alias("units"),
        F.count(F.lit(1)).alias("brands"),
        F.max("n").alias("leader_units"),
        F.sum(as_decimal("n", 38) * as_decimal("n", 38)).cast(WIDE_INT).alias("sq"),
    )
    units = as_decimal("units", 38)
    return g.select(
        "region",
        "sale_year",
        F.col("units").cast("bigint").alias("transactions"),
        "brands",
        _ratio(as_decimal("leader_units", 38), units).alias("leader_share"),
        _ratio(F.col("sq") * F.lit(10000), units.cast("double") * units.cast("double")).alias("hhi"),
    )


def state_monthly_momentum(sales: DataFrame) -> DataFrame:
    """Revenue per state and month of sale with growth over the calendar month before.

    Growth compares with the immediately preceding calendar month. It is NULL
    when the state made no sales that month, so a gap never compares with an
    older month, and NULL when that month's revenue is zero.
    """
    g = sales.groupBy("region", F.trunc("sale_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("sale_price_usd").alias("revenue"),
    )
    w = Window.partitionBy("region").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_revenue = F.lag("revenue").over(w)
    adjacent = F.add_months(prev_month, 1) == F.col("month_start")
    prior = F.when(adjacent, prev_revenue)
    return g.select(
        "region",
        "month_start",
        "transactions",
        F.col("revenue").cast("double").alias("revenue"),
        prior.cast("double").alias("prior_month_revenue"),
        _ratio(F.col("revenue") - prior, prior).alias("mom_growth"),
    )


def model_range_value(sales: DataFrame) -> DataFrame:
    """What buyers pay per mile of electric range, per brand, model and powertrain.

    ``price_per_range_mile`` is total price over total rated range. It is
    NULL for models with no electric range (hybrids without a plug).
    """
    g = sales.groupBy("brand", "model", "vehicle_type").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("sale_price_usd").alias("price_sum"),
        F.sum(F.col("electric_range_miles").cast("long")).alias("range_sum"),
    )
    return g.select(
        "brand",
        "model",
        "vehicle_type",
        "units",
        _ratio("price_sum", "units").alias("avg_price_usd"),
        _ratio("range_sum", "units").alias("avg_range_miles"),
        _ratio("price_sum", "range_sum").alias("price_per_range_mile"),
    )


def charging_mix_trend(sales: DataFrame) -> DataFrame:
    """Charging type mix of battery-electric sales per state and calendar year of sale.

    ``share`` is the charging type's fraction of the state's battery-electric
    sales that year. It shows where buyers rely on fast charging, as a guide
    for where to place chargers.
    """
    g = (
        sales.where(F.col("vehicle_type") == "BEV")
        .groupBy("region", F.year("sale_date").alias("sale_year"), "charging_type")
        .agg(F.count(F.lit(1)).alias("bev_sales"))
    )
    state_year = Window.partitionBy("region", "sale_year")
    return g.select(
        "region",
        "sale_year",
        "charging_type",
        "bev_sales",
        _ratio("bev_sales", F.sum("bev_sales").over(state_year)).alias("share"),
    )
