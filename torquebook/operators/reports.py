"""The market reports.

Each report groups its input once (partial aggregation before the shuffle),
then applies ranks, shares and running figures to the grouped rows. The input
is the sales fact, or totals of it that several reports share.
Windows without a partition only ever run on grouped results, whose size is
bounded by the number of states, brands, years or months, never on raw sales.

Figures are exact decimals rounded half away from zero and returned as
doubles; rates are 0-100 percentages unless named otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquebook.functions.bands import (
    DRIVER_BAND_BOUNDS,
    DRIVER_BAND_LABELS,
    PRICE_TIER_BOUNDS,
    PRICE_TIER_LABELS,
    band,
)
from torquebook.functions.calendar import month_label, month_start
from torquebook.functions.numeric import (
    as_decimal,
    fraction,
    growth_pct_rounded,
    mean_of,
    mean_rounded,
    millions_rounded,
    pct_rounded,
    percent_text,
    ratio_rounded,
    rational_round,
    rounded,
)
from torquebook.operators.aggregates import group_sales, partial_totals
from torquebook.operators.regions import join_regions



def _whole():
    """Window over all rows of a grouped (small) result."""
    return Window.partitionBy()


# Five-factor market potential: (weight, scaling) of mean price, volume,
# incentive rate, mean rating and BEV rate; see ``market_potential``.
POTENTIAL_WEIGHTS = {"price": 0.30, "volume": 0.25, "incentive": 0.20, "satisfaction": 0.15, "bev": 0.10}
PRICE_SCALE = 10000
VOLUME_SCALE = 5000
TIER_LABELS = ("🔥 Tier 1 - Priority", "⭐ Tier 2 - Growth", "📌 Tier 3 - Develop")


KPI_COMPONENTS = ("n", "revenue", "net_revenue", "credits", "dealer", "sat_sum", "sat_n", "bev", "inc")


def kpi_components(sales: DataFrame) -> DataFrame:
    """The additive sums and counts behind the headline figures (one row)."""
    return group_sales(sales, [], KPI_COMPONENTS)


def format_kpis(components: DataFrame) -> DataFrame:
    """Nine ``(kpi, value, unit)`` rows from a one-row frame of KPI components."""

    def fmt(num, den, digits):
        exact = rational_round(as_decimal(num, 38, 4), as_decimal(den, 38, 4), digits)
        return F.format_number(exact, digits)

    rows = [
        ("Total Transactions", F.format_number(F.coalesce(F.col("n"), F.lit(0)), 0), "Records"),
        ("Total Revenue ($B)", fmt("revenue", F.lit(10**9), 2), "Billion USD"),
        ("Net Revenue ($B)", fmt("net_revenue", F.lit(10**9), 2), "Billion USD"),
        ("Avg Sale Price", fmt("revenue", "n", 0), "USD"),
        ("BEV Market Share", F.concat(fmt(F.col("bev") * F.lit(100), "n", 1), F.lit("%")), "Percent"),
        ("Incentive Rate", F.concat(fmt(F.col("inc") * F.lit(100), "n", 1), F.lit("%")), "Percent"),
        ("Tax Credits Issued", fmt("credits", F.lit(10**6), 1), "Million USD"),
        ("Dealer Revenue ($M)", fmt("dealer", F.lit(10**6), 1), "Million USD"),
        ("Avg Satisfaction", fmt("sat_sum", "sat_n", 2), "/ 5.0"),
    ]
    structs = [
        F.struct(F.lit(k).alias("kpi"), v.cast("string").alias("value"), F.lit(u).alias("unit")) for k, v, u in rows
    ]
    return components.select(F.inline(F.array(*structs)))


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Nine headline figures as formatted text rows ``(kpi, value, unit)``.

    One aggregate pass over the fact; the nine rows come from unpacking its
    single result row, so the fact is scanned once.  Every figure is rounded
    half away from zero from its exact value.  On an empty fact the count is
    0 and the other values are NULL.
    """
    return format_kpis(kpi_components(sales))


def regional_market(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Per-state volume, revenue share, BEV and incentive rates and revenue rank.

    Sales are aggregated per state before the (broadcast) join to the region
    reference, so the join touches one row per state, not one per sale.
    States missing from the reference keep a NULL census region.
    """
    g = group_sales(sales, ["region"], ("n", "revenue", "credits", "sat_sum", "sat_n", "bev", "inc"))
    g = join_regions(g, regions, ["census_region"])
    return (
        g.select(
            "region",
            "census_region",
            F.col("n").alias("total_transactions"),
            F.col("revenue").alias("total_revenue"),
            mean_rounded("revenue", "n", 2).alias("avg_sale_price"),
            pct_rounded("revenue", F.sum("revenue").over(_whole()), 2).alias("revenue_share_pct"),
            pct_rounded("bev", "n", 2).alias("bev_penetration_pct"),
            pct_rounded("inc", "n", 2).alias("incentive_rate_pct"),
            F.col("credits").alias("total_tax_credits"),
            mean_rounded("sat_sum", "sat_n", 3).alias("avg_satisfaction"),
            F.rank().over(Window.orderBy(F.desc("revenue"))).alias("revenue_rank"),
        )
        .orderBy(F.desc("total_revenue"), "region")
    )


def _yearly(sales: DataFrame) -> DataFrame:
    g = group_sales(sales, ["year"], ("n", "revenue", "credits", "sat_sum", "sat_n"))
    by_year = Window.orderBy("year")
    return g.select(
        "*",
        F.lag("n").over(by_year).alias("prev_n"),
        F.lag("revenue").over(by_year).alias("prev_revenue"),
        F.sum("revenue").over(by_year.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_revenue"),
    )


def yearly_growth(sales: DataFrame) -> DataFrame:
    """Year-over-year growth per stored year, against the previous year present."""
    y = _yearly(sales)
    return y.select(
        "year",
        F.col("n").alias("transactions"),
        millions_rounded("revenue", 2).alias("revenue_millions"),
        mean_rounded("revenue", "n", 2).alias("avg_price_usd"),
        F.col("prev_n").alias("prev_year_transactions"),
        growth_pct_rounded("n", "prev_n", 2).alias("yoy_txn_growth_pct"),
        growth_pct_rounded("revenue", "prev_revenue", 2).alias("yoy_rev_growth_pct"),
        millions_rounded("cum_revenue", 2).alias("cumulative_revenue_m"),
        millions_rounded("credits", 2).alias("tax_credits_millions"),
        mean_rounded("sat_sum", "sat_n", 3).alias("avg_satisfaction"),
    ).orderBy("year")


def yearly_growth_compact(sales: DataFrame) -> DataFrame:
    """Five-column yearly summary; growth is in transactions."""
    return yearly_growth(sales).select(
        "year",
        "transactions",
        "revenue_millions",
        F.col("yoy_txn_growth_pct").alias("yoy_growth_pct"),
        "cumulative_revenue_m",
    )


def brand_competition(sales: DataFrame) -> DataFrame:
    """Per-brand shares, price range, satisfaction and two rankings."""
    g = group_sales(sales, ["brand"], ("n", "revenue", "dealer", "sat_sum", "sat_n", "inc", "price_min", "price_max"))
    sat_mean = mean_of("sat_sum", "sat_n")
    return (
        g.select(
            "brand",
            F.col("n").alias("units_sold"),
            millions_rounded("revenue", 2).alias("revenue_millions"),
            pct_rounded("n", F.sum("n").over(_whole()), 2).alias("unit_market_share_pct"),
            pct_rounded("revenue", F.sum("revenue").over(_whole()), 2).alias("rev_market_share_pct"),
            mean_rounded("revenue", "n", 2).alias("avg_price"),
            rounded("price_min", 2).alias("min_price"),
            rounded("price_max", 2).alias("max_price"),
            mean_rounded("sat_sum", "sat_n", 3).alias("avg_satisfaction"),
            pct_rounded("inc", "n", 2).alias("incentive_rate_pct"),
            millions_rounded("dealer", 2).alias("dealer_revenue_millions"),
            F.rank().over(Window.orderBy(F.desc("revenue"))).alias("revenue_rank"),
            F.dense_rank().over(Window.orderBy(sat_mean.desc_nulls_last())).alias("satisfaction_rank"),
        )
        .orderBy(F.desc("revenue_millions"), "brand")
    )


def _potential_inputs(sales: DataFrame) -> DataFrame:
    return group_sales(sales, ["region"], ("n", "revenue", "sat_sum", "sat_n", "bev", "inc"))


def _potential_score(weights=None, price_scale=PRICE_SCALE, volume_scale=VOLUME_SCALE):
    """Exact five-factor score rounded to 2 decimals (NULL without ratings).

    With P = revenue/n, I = inc/n, S = sat_sum/sat_n, B = bev/n the score is
    wP*P/price_scale + wN*n/volume_scale + wI*10*I + wS*2*S + wB*10*B.  Every
    term is put over the common denominator n * sat_n * D so the rounding is
    exact; D clears the weights' and scales' decimals.
    """
    from fractions import Fraction

    w = dict(POTENTIAL_WEIGHTS, **(weights or {}))
    c_price = Fraction(str(w["price"])) / price_scale
    c_volume = Fraction(str(w["volume"])) / volume_scale
    c_inc = Fraction(str(w["incentive"])) * 10
    c_sat = Fraction(str(w["satisfaction"])) * 2
    c_bev = Fraction(str(w["bev"])) * 10
    d = 1
    for c in (c_price, c_volume, c_inc, c_sat, c_bev):
        d = d * c.denominator // _gcd(d, c.denominator)

    def k(c):
        return F.lit(int(c * d)).cast("decimal(20,0)")

    n = as_decimal("n")
    r = as_decimal("sat_n")
    revenue = F.col("revenue")
    numerator = (
        k(c_price) * revenue * r
        + k(c_volume) * n * n * r
        + k(c_inc) * as_decimal("inc") * r
        + k(c_sat) * F.col("sat_sum") * n
        + k(c_bev) * as_decimal("bev") * r
    )
    denominator = n * r * F.lit(d).cast("decimal(20,0)")
    return F.when(F.col("sat_n") > 0, rational_round(numerator, denominator, 2))


def _gcd(a: int, b: int) -> int:
    while b:
        a, b = b, a % b
    return a


def market_potential(sales: DataFrame, weights=None, tier_ranks=(3, 7), volume_scale=VOLUME_SCALE) -> DataFrame:
    """Five-factor weighted potential score per state, with rank and tier.

    Ranks follow the rounded score (ties share a rank); states without any
    rating have a NULL score, rank last and still get a tier.
    """
    g = _potential_inputs(sales).withColumn("_score", _potential_score(weights, volume_scale=volume_scale))
    rank = F.rank().over(Window.orderBy(F.col("_score").desc_nulls_last()))
    scored = g.select(
        "region",
        mean_rounded("revenue", "n", 0).alias("avg_price_usd"),
        F.col("n").alias("total_volume"),
        percent_text("inc", "n").alias("incentive_rate"),
        mean_rounded("sat_sum", "sat_n", 2).alias("satisfaction"),
        percent_text("bev", "n").alias("bev_penetration"),
        F.col("_score").cast("double").alias("potential_score"),
        rank.alias("market_priority_rank"),
    )
    first, second = tier_ranks
    tier = (
        F.when(F.col("market_priority_rank") <= first, TIER_LABELS[0])
        .when(F.col("market_priority_rank") <= second, TIER_LABELS[1])
        .otherwise(TIER_LABELS[2])
    )
    return scored.withColumn("market_tier", tier).orderBy("market_priority_rank", "region")


def market_potential_raw(sales: DataFrame, weights=None, volume_scale=VOLUME_SCALE) -> DataFrame:
    """The five-factor score with unformatted inputs (rates 0-1) and a rank."""
    g = _potential_inputs(sales).withColumn("_score", _potential_score(weights, volume_scale=volume_scale))
    return g.select(
        "region",
        fraction("revenue", "n").alias("avg_price"),
        F.col("n").alias("volume"),
        fraction("inc", "n").alias("incentive_rate"),
        fraction("sat_sum", "sat_n").alias("avg_satisfaction"),
        fraction("bev", "n").alias("bev_rate"),
        F.col("_score").cast("double").alias("potential_score"),
        F.rank().over(Window.orderBy(F.col("_score").desc_nulls_last())).alias("priority_rank"),
    ).orderBy("priority_rank", "region")


def vehicle_type_trends(sales: DataFrame) -> DataFrame:
    """Powertrain mix within each stored quarter."""
    g = group_sales(sales, ["year", "quarter", "vehicle_type"], ("n", "revenue", "range_sum", "sat_sum", "sat_n"))
    quarter = Window.partitionBy("year", "quarter")
    return g.select(
        "year",
        "quarter",
        "vehicle_type",
        F.col("n").alias("transactions"),
        millions_rounded("revenue", 2).alias("revenue_millions"),
        mean_rounded("revenue", "n", 2).alias("avg_price"),
        pct_rounded("n", F.sum("n").over(quarter), 2).alias("type_share_pct"),
        mean_rounded("range_sum", "n", 0).alias("avg_range_miles"),
        mean_rounded("sat_sum", "sat_n", 2).alias("avg_satisfaction"),
    ).orderBy("year", "quarter", "vehicle_type")


def segment_breakdown(sales: DataFrame) -> DataFrame:
    """Customer segment by powertrain, with each pair's share of all sales."""
    g = group_sales(sales, ["customer_segment", "vehicle_type"], ("n", "revenue", "credits", "sat_sum", "sat_n", "inc"))
    return g.select(
        "customer_segment",
        "vehicle_type",
        F.col("n").alias("transactions"),
        millions_rounded("revenue", 2).alias("revenue_millions"),
        mean_rounded("revenue", "n", 0).alias("avg_price"),
        mean_rounded("sat_sum", "sat_n", 2).alias("avg_satisfaction"),
        pct_rounded("inc", "n", 1).alias("incentive_usage_pct"),
        millions_rounded("credits", 2).alias("total_credits_millions"),
        pct_rounded("n", F.sum("n").over(_whole()), 2).alias("overall_share_pct"),
    ).orderBy(F.desc("revenue_millions"), "customer_segment", "vehicle_type")


def rolling_revenue(sales: DataFrame, periods: int = 3) -> DataFrame:
    """Monthly revenue with a moving average over the last ``periods`` rows.

    Months without sales have no row and do not count among the preceding
    rows.  The average divides the exact sum of the window's monthly revenue
    by its row count.
    """
    g = group_sales(sales, [month_label("sale_date").alias("month_start")], ("n", "revenue"))
    ordered = Window.orderBy("month_start")
    trailing = ordered.rowsBetween(-(periods - 1), 0)
    return g.select(
        "month_start",
        F.col("n").alias("transactions"),
        millions_rounded("revenue", 2).alias("revenue_millions"),
        ratio_rounded(F.sum("revenue").over(trailing), F.count(F.lit(1)).over(trailing) * F.lit(1000000), 2).alias(
            "rolling_3m_avg_millions"
        ),
        millions_rounded(F.sum("revenue").over(ordered.rowsBetween(Window.unboundedPreceding, 0)), 2).alias(
            "cumulative_revenue_millions"
        ),
    ).orderBy("month_start")


def price_tiers(sales: DataFrame, bounds=PRICE_TIER_BOUNDS, labels=PRICE_TIER_LABELS) -> DataFrame:
    """Sales in price bands by powertrain."""
    tier = band("sale_price_usd", bounds, labels).alias("price_tier")
    g = group_sales(sales, [tier, "vehicle_type"], ("n", "revenue", "sat_sum", "sat_n", "inc"))
    return g.select(
        "price_tier",
        "vehicle_type",
        F.col("n").alias("transactions"),
        mean_rounded("revenue", "n", 0).alias("avg_price"),
        millions_rounded("revenue", 2).alias("revenue_millions"),
        pct_rounded("n", F.sum("n").over(_whole()), 2).alias("market_share_pct"),
        mean_rounded("sat_sum", "sat_n", 2).alias("avg_satisfaction"),
        pct_rounded("inc", "n", 1).alias("incentive_rate_pct"),
        mean_of("revenue", "n").alias("_mean"),
    ).orderBy("_mean", "vehicle_type").drop("_mean")


def incentive_impact(sales: DataFrame) -> DataFrame:
    """Sales with and without incentive per powertrain, and the price lift.

    The lift compares a group's mean price with the mean price of the same
    powertrain's sales without incentive (0 on that baseline row, NULL when
    the powertrain has none).  It is rounded from the exact difference of
    the two means.
    """
    g = group_sales(sales, ["vehicle_type", "incentive_applied"], ("n", "revenue", "net_revenue", "credits", "sat_sum", "sat_n"))
    per_type = Window.partitionBy("vehicle_type")
    base_rev = F.max(F.when(~F.col("incentive_applied"), F.col("revenue"))).over(per_type)
    base_n = F.max(F.when(~F.col("incentive_applied"), F.col("n"))).over(per_type)
    lift = rational_round(
        F.col("revenue") * as_decimal(base_n) - base_rev * as_decimal("n"), as_decimal("n") * as_decimal(base_n), 0
    )
    return g.select(
        "vehicle_type",
        "incentive_applied",
        F.col("n").alias("transactions"),
        mean_rounded("revenue", "n", 0).alias("avg_gross_price"),
        mean_rounded("net_revenue", "n", 0).alias("avg_net_price"),
        mean_rounded("credits", "n", 0).alias("avg_credit_received"),
        mean_rounded("sat_sum", "sat_n", 3).alias("avg_satisfaction"),
        F.when(base_n.isNotNull(), lift.cast("double")).alias("price_lift_from_incentive"),
    ).orderBy("vehicle_type", F.desc("incentive_applied"))


def top_models_by_region(sales: DataFrame, k: int = 3) -> DataFrame:
    """Best-selling models per state, ranks up to ``k`` with ties kept.

    The rank window is partitioned by state over grouped rows; Spark plans
    the rank filter as a per-partition group limit before the window.
    """
    g = group_sales(sales, ["model", "brand", "region"], ("n", "revenue"))
    ranked = g.select(
        "model",
        "brand",
        "region",
        F.col("n").alias("units"),
        millions_rounded("revenue", 2).alias("revenue_m"),
        F.rank().over(Window.partitionBy("region").orderBy(F.desc("n"))).alias("rank_in_region"),
    )
    return ranked.where(F.col("rank_in_region") <= k).orderBy("region", "rank_in_region", "brand", "model")


def satisfaction_drivers(sales: DataFrame, more_than: int = 50, limit: int = 20) -> DataFrame:
    """Best-rated (band, powertrain, charging, segment) groups with enough sales.

    Sales without a charging type (``N/A``) are left out.  Groups need more
    than ``more_than`` rows, rated or not; the ``limit`` best by rounded mean
    rating are returned, ties broken by the four keys.
    """
    keys = ["price_tier", "vehicle_type", "charging_type", "customer_segment"]
    tier = band("sale_price_usd", DRIVER_BAND_BOUNDS, DRIVER_BAND_LABELS).alias("price_tier")
    charged = sales.where(F.col("charging_type") != "N/A")
    g = group_sales(charged, [tier, *keys[1:]], ("n", "sat_sum", "sat_n", "sat_min", "sat_max")).where(F.col("n") > more_than)
    return (
        g.select(
            *keys,
            mean_rounded("sat_sum", "sat_n", 3).alias("avg_satisfaction"),
            F.col("n").alias("sample_size"),
            rounded("sat_min", 1).alias("min_score"),
            rounded("sat_max", 1).alias("max_score"),
        )
        .orderBy(F.col("avg_satisfaction").desc_nulls_last(), *keys)
        .limit(limit)
    )


def dealer_performance(sales: DataFrame, limit: int = 30) -> DataFrame:
    """Top (state, brand) pairs by dealer profit with simple and weighted margins."""
    g = group_sales(sales, ["region", "brand"], ("n", "revenue", "dealer", "margin_sum"))
    return (
        g.select(
            "region",
            "brand",
            F.col("n").alias("transactions"),
            pct_rounded("margin_sum", "n", 2).alias("avg_margin_pct"),
            millions_rounded("dealer", 3).alias("total_dealer_revenue_m"),
            mean_rounded("dealer", "n", 0).alias("avg_revenue_per_sale"),
            pct_rounded("dealer", "revenue", 2).alias("effective_margin_pct"),
        )
        .orderBy(F.desc("total_dealer_revenue_m"), "region", "brand")
        .limit(limit)
    )


def brand_share_trend(sales: DataFrame) -> DataFrame:
    """Each brand's share of every stored year's units and revenue."""
    g = group_sales(sales, ["year", "brand"], ("n", "revenue"))
    year = Window.partitionBy("year")
    return g.select(
        "year",
        "brand",
        F.col("n").alias("units"),
        pct_rounded("n", F.sum("n").over(year), 2).alias("brand_share_pct"),
        pct_rounded("revenue", F.sum("revenue").over(year), 2).alias("revenue_share_pct"),
    ).orderBy("year", F.desc("units"), "brand")


def segment_yearly_behavior(sales: DataFrame) -> DataFrame:
    """Yearly profile per customer segment with the change in purchases."""
    g = group_sales(sales, ["customer_segment", "year"], ("n", "revenue", "sat_sum", "sat_n", "range_sum", "inc"))
    prior = Window.partitionBy("customer_segment").orderBy("year")
    return g.select(
        "customer_segment",
        "year",
        F.col("n").alias("purchases"),
        mean_rounded("revenue", "n", 0).alias("avg_spend_usd"),
        mean_rounded("sat_sum", "sat_n", 2).alias("satisfaction"),
        mean_rounded("range_sum", "n", 0).alias("avg_range_miles"),
        percent_text("inc", "n").alias("incentive_rate"),
        (F.col("n") - F.lag("n").over(prior)).alias("yoy_change"),
    ).orderBy("customer_segment", "year")


def report_catalog():
    """The fifteen scripted reports in script order: name -> function of (sales, regions)."""
    return {
        "kpi_summary": lambda s, r: kpi_summary(s),
        "regional_market": regional_market,
        "yearly_growth": lambda s, r: yearly_growth(s),
        "brand_competition": lambda s, r: brand_competition(s),
        "market_potential": lambda s, r: market_potential(s),
        "vehicle_type_trends": lambda s, r: vehicle_type_trends(s),
        "segment_breakdown": lambda s, r: segment_breakdown(s),
        "rolling_revenue": lambda s, r: rolling_revenue(s),
        "price_tiers": lambda s, r: price_tiers(s),
        "incentive_impact": lambda s, r: incentive_impact(s),
        "top_models_by_region": lambda s, r: top_models_by_region(s),
        "satisfaction_drivers": lambda s, r: satisfaction_drivers(s),
        "dealer_performance": lambda s, r: dealer_performance(s),
        "brand_share_trend": lambda s, r: brand_share_trend(s),
        "segment_yearly_behavior": lambda s, r: segment_yearly_behavior(s),
    }


# Reports that share one pass over the sales: the columns they group by, the components they need, their names.
# The columns of a pass are few categories or months, so its totals stay small however many sales there are.
SHARED_PASSES = (
    (
        ("region", "brand", "model"),
        ("n", "revenue", "net_revenue", "credits", "dealer", "sat_sum", "sat_n", "bev", "inc", "margin_sum", "price_min", "price_max"),
        ("kpi_summary", "regional_market", "brand_competition", "market_potential", "top_models_by_region", "dealer_performance"),
    ),
    (
        ("sale_date", "year", "quarter", "brand", "vehicle_type", "customer_segment"),
        ("n", "revenue", "credits", "sat_sum", "sat_n", "range_sum", "inc"),
        ("yearly_growth", "vehicle_type_trends", "rolling_revenue", "brand_share_trend", "segment_yearly_behavior"),
    ),
    (
        ("sale_price_usd", "vehicle_type", "charging_type", "customer_segment", "incentive_applied"),
        ("n", "revenue", "net_revenue", "credits", "sat_sum", "sat_n", "sat_min", "sat_max", "inc"),
        ("segment_breakdown", "price_tiers", "incentive_impact", "satisfaction_drivers"),
    ),
)


def shared_totals(sales: DataFrame, keys: tuple[str, ...], names: tuple[str, ...]) -> DataFrame:
    """Partial totals from which reports give the same figures as from ``sales``.

    Reports tell dates apart by month and prices by band, so a date stands for
    its month and a price for the lower end of its band.
    """
    edges = sorted({*PRICE_TIER_BOUNDS, *DRIVER_BAND_BOUNDS})
    coarse = {"sale_date": month_start("sale_date"), "sale_price_usd": band("sale_price_usd", edges, [0, *edges])}
    return partial_totals(sales, [coarse[k].alias(k) if k in coarse else k for k in keys], names)
