"""The adoption curve is the likeliest one, and absent where no finite curve is."""

from __future__ import annotations

import numpy as np
import pytest

from tests.fixtures import EIGHT_SALES, sales_frame
from torquebook.operators.forecast import bev_adoption_forecast, fit_share, revenue_forecast


def _sales(spark, found):
    rows = []
    for region, month, kind, count in found:
        for _ in range(count):
            row = list(EIGHT_SALES[0])
            row[0], row[1], row[5], row[8] = f"EV{len(rows):07}", f"2024-{month:02}-15", region, kind
            rows.append(tuple(row))
    return sales_frame(spark, rows)


def test_regions_without_a_finite_curve_have_none(spark):
    found = [
        ("both", 1, "BEV", 1), ("both", 1, "HEV", 3), ("both", 12, "BEV", 3), ("both", 12, "PHEV", 1),
        ("all", 1, "BEV", 2), ("all", 3, "BEV", 1),
        ("none", 1, "HEV", 2), ("none", 3, "bev", 1),
        ("one month", 5, "BEV", 2), ("one month", 5, "HEV", 2),
        ("parted", 1, "HEV", 2), ("parted", 5, "HEV", 1), ("parted", 5, "BEV", 1), ("parted", 9, "BEV", 1),
    ]
    got = {r.region: r for r in bev_adoption_forecast(_sales(spark, found)).collect()}
    assert {k: r.sales for k, r in got.items()} == {"both": 8, "all": 3, "none": 3, "one month": 4, "parted": 5}
    assert [k for k, r in got.items() if r.monthly_growth is not None] == ["both"]
    both = got["both"]  # two months: the curve goes through both shares
    assert both.share_now == pytest.approx(0.75, rel=1e-9)
    assert both.monthly_growth == pytest.approx(2 * np.log(3) / 11, rel=1e-9)
    assert both.share_next_year == pytest.approx(1 / (1 + np.exp(-np.log(3) * (1 + 24 / 11))), rel=1e-9)
    assert bev_adoption_forecast(_sales(spark, [])).count() == 0


def test_no_nearby_curve_is_likelier():
    rng = np.random.default_rng(1)
    for _ in range(200):
        month = np.arange(-rng.integers(2, 70), 1).astype(float)
        total = rng.integers(1, 10 ** rng.integers(1, 7), len(month)).astype(float)
        hits = rng.binomial(total.astype(int), 1 / (1 + np.exp(-(rng.normal(0, 3) + rng.normal(0, 0.2) * month)))).astype(float)
        found = fit_share(month, total, hits)
        if found is None:
            continue
        share = 1 / (1 + np.exp(-(found[0] + found[1] * month)))
        assert abs(np.sum(total * share - hits)) <= 1e-7 * total.sum()
        assert abs(np.sum((total * share - hits) * month)) <= 1e-7 * np.sum(total * np.abs(month))


@pytest.mark.parametrize("span", [5, 12, 13, 40])
def test_revenue_forecast_equals_least_squares(spark, span):
    rng = np.random.default_rng(span)
    rows, revenue = [], {}
    for region in ("Texas", "utah"):
        for t in range(span):
            if t in (0, span - 1) and region == "Texas" or rng.random() < 0.6:
                row = list(EIGHT_SALES[0])
                price = int(rng.integers(20_000, 90_000))
                row[0], row[1], row[5], row[9] = f"EV{len(rows):07}", f"{2020 + (t + 3) // 12}-{(t + 3) % 12 + 1:02}-28", region, f"{price}.00"
                rows.append(tuple(row))
                revenue[region, t] = price
    got = {(r.region, str(r.month_start)): r for r in revenue_forecast(sales_frame(spark, rows)).collect()}
    assert len(got) == 12 * len({k for k, _ in revenue})
    t = np.arange(span)
    design = np.column_stack([t, *[(t % 12 == m) for m in range(12)]]).astype(float)
    for region in {k for k, _ in revenue}:
        fit = np.linalg.lstsq(design, np.array([revenue.get((region, k), 0) for k in t], float), rcond=None)[0]
        for k in range(span, span + 12):
            row = got[region, f"{2020 + (k + 3) // 12}-{(k + 3) % 12 + 1:02}-01"]
            assert row.revenue_year_before == (revenue.get((region, k - 12), 0) if k >= 12 else None)
            if span < 13:
                assert row.forecast_revenue is None
            else:
                assert row.forecast_revenue == pytest.approx(fit[0] * k + fit[1 + k % 12], abs=0.011)
