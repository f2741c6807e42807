"""Reports on models over time: life cycle, dealer margins and the steps of a revenue change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquebook.functions.numeric import as_decimal
from torquebook.operators.aggregates import metrics


def model_lifecycle(sales: DataFrame) -> DataFrame:
    """First, last and peak month of every model, and its units in the first twelve months."""
    months = sales.groupBy("brand", "model", F.trunc("sale_date", "month").alias("month")).agg(*metrics("n"))
    months = months.withColumn("first_month", F.min("month").over(Window.partitionBy("brand", "model")))
    early = F.col("month") < F.add_months("first_month", 12)
    peak = F.max(F.struct("n", (-F.unix_date("month")).alias("day")))  # of equal months the earliest
    cells = months.groupBy("brand", "model").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum("n").alias("units"),
        peak.alias("peak"),
        F.sum(F.when(early, F.col("n"))).alias("units_first_12_months"),
    )
    return cells.select(
        "brand",
        "model",
        "first_month",
        "last_month",
        "units",
        F.date_from_unix_date(-F.col("peak.day")).alias("peak_month"),
        F.col("peak.n").alias("peak_units"),
        "units_first_12_months",
    )


def dealer_margin_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the dealer margin per brand and powertrain, from mergeable sketches."""
    cells = sales.groupBy("brand", "vehicle_type").agg(
        *metrics("n"), F.percentile_approx("dealer_margin_pct", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    names = ("margin_p25", "margin_p50", "margin_p75")
    return cells.select("brand", "vehicle_type", "n", *[F.col("q")[i].cast("decimal(6,4)").alias(name) for i, name in enumerate(names)])


def revenue_change_bridge(sales: DataFrame) -> DataFrame:
    """Each brand's yearly revenue change as volume, price, new models and dropped models.

    Volume is valued at the model's mean price of the year before. Those values
    are summed with 14 decimals; rounding them to 8 first keeps exact halves.
    """
    sold = sales.groupBy("brand", "model", F.year("sale_date").alias("year")).agg(*metrics("n", "revenue"))
    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(22,2)")
    n, revenue = F.col("n"), F.col("revenue").cast("decimal(22,2)")

    def entry(year, *values):
        return F.struct(year.alias("sale_year"), *[v.alias(k) for k, v in zip(("n", "r", "n0", "r0"), values, strict=True)])

    both = F.array(entry(F.col("year"), n, revenue, none, nothing), entry(F.col("year") + 1, none, nothing, n, revenue))
    pairs = sold.select("brand", "model", F.inline(both)).groupBy("brand", "model", "sale_year")
    pairs = pairs.agg(*[F.sum(c).alias(c) for c in ("n", "r", "n0", "r0")])

    now, before = as_decimal("n", 13), as_decimal("n0", 12)
    value = (now * F.col("r0").cast("decimal(24,2)")).cast("decimal(38,2)")
    rest = (value % before).cast("decimal(14,2)")
    expected = F.try_divide(value - rest, before).cast("decimal(38,14)") + F.try_divide(rest, before).cast("decimal(38,14)")
    kept, new = (F.col("n") > 0) & (F.col("n0") > 0), F.col("n0") == 0

    def total(condition, amount):
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))

    steps = pairs.groupBy("brand", "sale_year").agg(
        (F.sum("r") - F.sum("r0")).cast("decimal(23,2)").alias("revenue_change"),
        total(kept, expected - F.col("r0")).alias("volume"),
        total(kept, F.col("r") - expected).alias("price"),
        total(new, F.col("r")).cast("decimal(22,2)").alias("new_models"),
        (-total(F.col("n") == 0, F.col("r0"))).cast("decimal(23,2)").alias("dropped_models"),
    )
    span = sales.agg(F.year(F.min("sale_date")).alias("first"), F.year(F.max("sale_date")).alias("last"))
    inside = (F.col("sale_year") > F.col("first")) & (F.col("sale_year") <= F.col("last"))
    return steps.join(F.broadcast(span), inside).select(
        "brand",
        "sale_year",
        "revenue_change",
        F.round(F.round("volume", 8), 2).cast("double").alias("volume_effect"),
        F.round(F.round("price", 8), 2).cast("double").alias("price_effect"),
        "new_models",
        "dropped_models",
    )
