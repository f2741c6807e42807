"""Reports on who sells and who buys: dealer ranks, repeat purchases and customer cohorts.

Sales meet the dealer register on the transaction id, the one join of two
large tables. Customers are then reduced to one row per day or year before any
window runs, so a fleet that buys every day stays a small group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torquebook.functions.numeric import fraction, pct_rounded
from torquebook.operators.aggregates import metrics
from torquebook.session import stage

RANK_RANGES = 200


def _sold_by_party(sales: DataFrame, parties: DataFrame, party: str) -> DataFrame:
    return sales.join(parties.where(F.col(party).isNotNull()).select("transaction_id", party), "transaction_id")


def _ranked(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add the rank of ``value``, largest first, over all rows without sorting them in one task.

    Rows are split into ranges of values; a rank is the number of rows in
    higher ranges plus the rank within the own range.
    """
    shares = [k / RANK_RANGES for k in range(1, RANK_RANGES)]
    cuts = sorted(set(rows.agg(F.percentile_approx(value, shares, 10_000)).first()[0] or []))
    bounds = F.array(*[F.lit(c) for c in cuts])
    split = rows.withColumn("_range", F.size(F.filter(bounds, lambda c: c <= F.col(value))) if cuts else F.lit(0))
    higher = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = split.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.select("_range", F.coalesce(F.sum("_size").over(higher), F.lit(0)).alias("_higher"))
    within = F.rank().over(Window.partitionBy("_range").orderBy(F.desc(value)))
    ranked = split.withColumn("_within", within).join(F.broadcast(sizes), "_range")
    return ranked.withColumn(name, F.col("_higher") + F.col("_within")).drop("_range", "_within", "_higher")


def dealer_ranking(sales: DataFrame, parties: DataFrame) -> DataFrame:
    """Every dealer's sales, profit and margins, ranked by profit; ties share a rank."""
    totals = _sold_by_party(sales, parties, "dealer_id").groupBy("dealer_id").agg(*metrics("n", "dealer", "revenue", "margin_sum"))
    ranked = _ranked(stage(totals, "dealer-totals"), "dealer", "profit_rank")
    return ranked.select(
        "dealer_id",
        F.col("n").alias("transactions"),
        F.col("dealer").cast("decimal(22,2)").alias("total_dealer_revenue"),
        pct_rounded("margin_sum", "n", 2).alias("avg_margin_pct"),
        pct_rounded("dealer", "revenue", 2).alias("effective_margin_pct"),
        "profit_rank",
    )


def repeat_purchases(sales: DataFrame, parties: DataFrame) -> DataFrame:
    """How often and how soon the customers of each segment buy again.

    A purchase repeats if its customer bought on an earlier day, in any segment.
    """
    days = _sold_by_party(sales, parties, "customer_id").groupBy("customer_id", "customer_segment", "sale_date").agg(*metrics("n"))
    day = F.unix_date("sale_date")
    before = Window.partitionBy("customer_id").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_gap", day - F.max(day).over(before))

    def repeats(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_gap").isNotNull(), value)), F.lit(0))

    customers = days.groupBy("customer_segment", "customer_id").agg(
        F.sum("n").alias("n"), repeats(F.col("n")).alias("again"), repeats(F.col("n") * F.col("_gap")).alias("gaps")
    )
    segments = customers.groupBy("customer_segment").agg(
        F.sum("n").alias("purchases"),
        F.sum("again").alias("repeat_purchases"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("again") > 0).alias("repeat_customers"),
        F.sum("gaps").alias("gaps"),
    )
    return segments.select(
        "customer_segment",
        "purchases",
        "repeat_purchases",
        fraction("repeat_purchases", "purchases").alias("repeat_rate"),
        "customers",
        "repeat_customers",
        fraction("gaps", "repeat_purchases").alias("avg_days_since_previous"),
    )


def customer_cohorts(sales: DataFrame, parties: DataFrame) -> DataFrame:
    """Customers, sales and revenue per year of first purchase and years since then."""
    sold = _sold_by_party(sales, parties, "customer_id")
    years = sold.groupBy("customer_id", F.year("sale_date").alias("_year")).agg(*metrics("n", "revenue"))
    years = years.withColumn("cohort_year", F.min("_year").over(Window.partitionBy("customer_id")))
    cells = years.groupBy("cohort_year", (F.col("_year") - F.col("cohort_year")).alias("years_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n").alias("transactions"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    everyone = F.max("customers").over(Window.partitionBy("cohort_year"))  # all of a cohort buy in its first year
    return cells.withColumn("retention", fraction("customers", everyone))
