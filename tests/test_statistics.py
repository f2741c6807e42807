"""Quantiles, correlations and the rating model against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from torquebook.operators.analytics import REGRESSION_TERMS, satisfaction_regression
from torquebook.plans import runs
from torquebook.sources.tables import read_sales


def test_quantiles_fall_in_the_rank_window(spark, sf001):
    prices = {}
    for r in read_sales(spark, sf001).select("vehicle_type", "sale_price_usd").collect():
        prices.setdefault(r.vehicle_type, []).append(r.sale_price_usd)
    for r in runs.price_quantiles_by_type(spark, sf001).collect():
        values = sorted(prices[r.vehicle_type])
        n = len(values)
        assert r.n == n
        for q, p in zip((0.25, 0.5, 0.75, 0.9), (r.p25, r.p50, r.p75, r.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == p]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_regression_matches_least_squares(spark, sf001):
    sales = read_sales(spark, sf001).where("satisfaction_score is not null").toPandas()
    values = {"vehicle_type": ["BEV", "PHEV", "HEV"], "charging_type": ["Both", "DC Fast", "Level 2", "N/A"]}
    values["customer_segment"] = ["Individual", "Fleet", "Commercial", "Government"]
    for column, known in values.items():
        sales = sales[sales[column].isin(known)]
    flags = [sales[column] == value for column, known in values.items() for value in known[1:]]
    price = sales["sale_price_usd"].astype(float) / 10000
    x = np.column_stack([np.ones(len(sales)), price, sales["incentive_applied"], *flags]).astype(float)
    y = sales["satisfaction_score"].astype(float).to_numpy()
    expected, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: r for r in runs.satisfaction_regression(spark, sf001).collect()}
    for term, value in zip(REGRESSION_TERMS, expected):
        assert got[term].rows_used == len(y)
        assert math.isclose(got[term].coefficient, value, rel_tol=1e-6, abs_tol=1e-9)


def test_regression_marks_an_absent_term(spark, sf001):
    no_fleet = read_sales(spark, sf001).where(F.col("customer_segment") != "Fleet")
    got = {r.term: r.coefficient for r in satisfaction_regression(no_fleet).collect()}
    assert got["segment_Fleet"] is None
    assert got["intercept"] is not None


def test_regression_tells_collinear_terms_from_rare_ones(spark, sf001):
    sales = read_sales(spark, sf001)
    tied = sales.withColumn("incentive_applied", F.col("vehicle_type") == "HEV")
    got = {r.term: r.coefficient for r in satisfaction_regression(tied).collect()}
    assert got["incentive"] is None and got["type_HEV"] is None
    assert got["type_PHEV"] is not None
    one = tied.where("vehicle_type = 'BEV' and satisfaction_score is not null").limit(1).withColumn("incentive_applied", F.lit(True))
    got = {r.term: r.coefficient for r in satisfaction_regression(tied.unionByName(one)).collect()}
    assert None not in got.values()


def test_margin_quantiles_are_exact_in_small_groups(spark, sf0001):
    margins = {}
    for r in read_sales(spark, sf0001).collect():
        margins.setdefault((r.brand, r.vehicle_type), []).append(r.dealer_margin_pct)
    found = runs.dealer_margin_quantiles(spark, sf0001).collect()
    assert len(found) == len(margins)
    for r in found:
        values = sorted(margins[r.brand, r.vehicle_type])
        assert r.n == len(values)
        assert [r.margin_p25, r.margin_p50, r.margin_p75] == [values[math.ceil(q * r.n) - 1] for q in (0.25, 0.5, 0.75)]
