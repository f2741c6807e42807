"""Measures keep full precision in unrounded means and round scores exactly at any size."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EIGHT_SALES, sales_frame
from torquebook.operators.dashboards import overview_page
from torquebook.operators.measures import _potential, evaluate_measures


def _score(revenue: Decimal, n: int, used: int, prior: Decimal | None) -> float:
    growth = (Fraction(revenue) - Fraction(prior)) / Fraction(prior) if prior else 0
    exact = Fraction(revenue) / n / 10_000 * (1 + growth) * (1 + Fraction(used, n))
    return float(Fraction(int(exact * 100 + Fraction(1, 2)), 100))


def test_scores_round_exactly_in_cells_of_any_size(spark):
    rng = random.Random(4)
    cells = [(Decimal("100.50"), 1, 0, Decimal("1.00")), (Decimal("50.00"), 1, 0, None), (Decimal("50.00"), 1, 0, Decimal(0))]
    for size in (3, 10**6, 10**12):
        for _ in range(400):
            n = rng.randint(1, size)
            # Means on a grid of 50 put many scores exactly halfway between two hundredths.
            price = rng.choice([rng.randint(1, 2000) * 50, rng.randint(1, 10**5)])
            prior = rng.choice([None, Decimal(n * price), Decimal(n * rng.randint(1, 10**5))])
            cells.append((Decimal(n * price), n, rng.choice([0, n, rng.randint(0, n)]), prior))
    frame = spark.createDataFrame([(i, *c) for i, c in enumerate(cells)], "i int, revenue decimal(38,2), n long, inc long, _prior_revenue decimal(38,2)")
    got = {r.i: r.score for r in frame.select("i", _potential().alias("score")).collect()}
    assert got == {i: _score(*c) for i, c in enumerate(cells)}


def test_mean_ratings_are_not_cut(spark):
    scores = ["3.9"] * 5 + ["4.1", "4.0"]
    sales = sales_frame(spark, [(f"EV{i:08}", *EIGHT_SALES[0][1:16], s, *EIGHT_SALES[0][17:]) for i, s in enumerate(scores)])
    mean = float(sum(Fraction(s) for s in scores) / len(scores))
    measured = evaluate_measures(sales, ["avg_satisfaction"]).first()["avg_satisfaction"]
    assert measured == pytest.approx(mean, rel=1e-15)
    assert overview_page(sales).where(F.col("level") == "all").first()["avg_satisfaction"] == pytest.approx(mean, rel=1e-15)
