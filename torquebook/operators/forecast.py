"""Projections of sales into the coming year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebook.functions.numeric import count_true


def fit_share(month: np.ndarray, total: np.ndarray, hits: np.ndarray) -> tuple[float, float] | None:
    """``(a, b)`` that make ``hits`` of ``total`` likeliest if their share is 1 / (1 + exp(-(a + b x month))).

    None if no single finite pair does: there are no hits, nothing but hits, or
    some month (or a boundary between months) parts all hits from all misses, so
    that ever steeper curves fit ever better.
    """
    with_hits, with_misses = month[hits > 0], month[hits < total]
    if len(with_hits) == 0 or len(with_misses) == 0 or with_hits.min() >= with_misses.max() or with_hits.max() <= with_misses.min():
        return None
    centre = np.average(month, weights=total)
    scale = np.sqrt(np.average((month - centre) ** 2, weights=total))
    x = (month - centre) / scale
    total, hits = total / total.sum(), hits / total.sum()

    def loss(fit: np.ndarray) -> float:
        z = fit[0] + fit[1] * x
        return float(np.sum(total * np.logaddexp(0, z) - hits * z))

    fit, now = np.array([np.log(hits.sum() / (1 - hits.sum())), 0.0]), np.inf
    for _ in range(200):  # Newton's method; the loss is convex, so shorter steps always succeed
        share = 1 / (1 + np.exp(-(fit[0] + fit[1] * x)))
        slope = np.array([np.sum(total * share - hits), np.sum((total * share - hits) * x)])
        weight = total * share * (1 - share)
        curve = np.array([[weight.sum(), (weight * x).sum()], [(weight * x).sum(), (weight * x * x).sum()]])
        step, now = np.linalg.solve(curve, slope), loss(fit)
        while loss(fit - step) > now + 1e-15 * abs(now) and np.abs(step).max() > 1e-15:
            step = step / 2
        fit = fit - step
        if np.abs(step).max() <= 1e-12 * max(1.0, np.abs(fit).max()):
            break
    return float(fit[0] - fit[1] * centre / scale), float(fit[1] / scale)


def bev_adoption_forecast(sales: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Battery-electric share of each region now and ``months_ahead``, from a logistic curve over its sales.

    The sales shrink to one row per region and month first, so fitting a
    region reads no more rows than there are months. The curve's figures are
    NULL where no single finite curve fits best.
    """
    last = sales.agg(F.max("sale_date")).first()[0]
    month = (F.year("sale_date") * 12 + F.month("sale_date") - (last.year * 12 + last.month if last else 0)).alias("month")
    monthly = sales.groupBy("region", month).agg(F.count(F.lit(1)).alias("n"), count_true(F.col("vehicle_type") == "BEV").alias("bev"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        months, total, hits = (group[c].to_numpy(np.float64) for c in ("month", "n", "bev"))
        found = fit_share(months, total, hits)
        shares = [None, None, None] if found is None else [found[1], *(1 / (1 + np.exp(-(found[0] + found[1] * t))) for t in (0, months_ahead))]
        return pd.DataFrame([[group["region"].iloc[0], int(group["n"].sum()), *shares]])

    return monthly.groupBy("region").applyInPandas(
        fit, "region string, sales long, monthly_growth double, share_now double, share_next_year double"
    )


def revenue_forecast(sales: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Monthly revenue of each region for the coming months, from a straight trend and twelve seasons.

    Revenue is modelled as a slope times the month's number plus a constant for
    each calendar month, by least squares over all months that the table spans;
    months without sales count as 0. Taking each calendar month's mean off both
    sides leaves the slope alone, so a region needs only sums per calendar month.
    The forecast is NULL if the table spans less than 13 months.
    """
    first, last = sales.agg(F.trunc(F.min("sale_date"), "month"), F.trunc(F.max("sale_date"), "month")).first()
    span = (last.year - first.year) * 12 + last.month - first.month + 1 if first else 0
    number = F.year("sale_date") * 12 + F.month("sale_date") - (first.year * 12 + first.month if first else 0)
    monthly = sales.groupBy("region", number.alias("t")).agg(F.sum("sale_price_usd").cast("decimal(22,2)").alias("revenue"))

    season = lambda t: F.pmod(t, F.lit(12))
    every = monthly.groupBy("region").agg(F.explode(F.sequence(F.lit(0), F.lit(max(span, 1) - 1))).alias("t"))
    dense = every.join(monthly, ["region", "t"], "left").select("region", "t", F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("y"))
    seasons = dense.groupBy("region", season(F.col("t")).alias("season")).agg(
        F.avg("t").alias("mean_t"), F.avg("y").alias("mean_y"), F.covar_pop("t", "y").alias("ty"), F.var_pop("t").alias("tt"), F.count(F.lit(1)).alias("n")
    )
    slopes = seasons.groupBy("region").agg(F.try_divide(F.sum(F.col("ty") * F.col("n")), F.sum(F.col("tt") * F.col("n"))).alias("slope"))

    coming = monthly.groupBy("region").agg(F.explode(F.sequence(F.lit(span), F.lit(span + months_ahead - 1))).alias("t"))
    before = monthly.select("region", (F.col("t") + 12).alias("t"), F.col("revenue").alias("before"))
    rows = coming.join(before, ["region", "t"], "left").join(slopes, "region").withColumn("season", season(F.col("t")))
    value = F.col("mean_y") + F.col("slope") * (F.col("t") - F.col("mean_t"))
    return rows.join(seasons.select("region", "season", "mean_t", "mean_y"), ["region", "season"], "left").select(
        "region",
        F.add_months(F.lit(first), F.col("t")).alias("month_start"),
        F.when(F.col("t") >= 12, F.coalesce("before", F.lit(0))).cast("decimal(22,2)").alias("revenue_year_before"),
        F.round(F.when(F.lit(span >= 13), value), 2).alias("forecast_revenue"),
    )
