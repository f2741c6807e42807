"""Concentration, momentum and range value on the eight made-up sales,
checked against figures worked out by hand and by plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.fixtures import EIGHT_SALES, sales_frame
from torquebook.operators import competition


@pytest.fixture(scope="module")
def sales(spark):
    return sales_frame(spark)


def test_brand_concentration_matches_brute_force(sales):
    got = {(r["region"], r["sale_year"]): r for r in competition.brand_concentration(sales).collect()}
    units = defaultdict(Counter)
    for r in EIGHT_SALES:
        units[(r[5], int(r[1][:4]))][r[6]] += 1
    assert set(got) == set(units)
    for key, per_brand in units.items():
        total = sum(per_brand.values())
        row = got[key]
        assert row["transactions"] == total
        assert row["brands"] == len(per_brand)
        assert row["leader_share"] == pytest.approx(max(per_brand.values()) / total)
        assert row["hhi"] == pytest.approx(10000 * sum(n * n for n in per_brand.values()) / total**2)


def test_brand_concentration_hand_values(sales):
    got = {(r["region"], r["sale_year"]): r for r in competition.brand_concentration(sales).collect()}
    # California 2024: brands A, B, C once each.
    assert got[("California", 2024)]["hhi"] == pytest.approx(10000 / 3)
    # A single-brand market is fully concentrated.
    assert got[("California", 2022)]["hhi"] == 10000.0
    assert got[("California", 2022)]["leader_share"] == 1.0


def test_momentum_compares_only_adjacent_months(sales):
    rows = {(r["region"], r["month_start"]): r for r in competition.state_monthly_momentum(sales).collect()}
    jan = rows[("California", dt.date(2024, 1, 1))]
    feb = rows[("California", dt.date(2024, 2, 1))]
    mar = rows[("California", dt.date(2024, 3, 1))]
    # January 2024 follows a gap of two years: no prior month.
    assert jan["prior_month_revenue"] is None and jan["mom_growth"] is None
    assert feb["prior_month_revenue"] == 110000.0
    assert feb["mom_growth"] == pytest.approx((80000 - 110000) / 110000)
    assert mar["mom_growth"] == pytest.approx((70000 - 80000) / 80000)
    # Texas sold in February and May 2022 only: May has no prior month.
    assert rows[("Texas", dt.date(2022, 5, 1))]["mom_growth"] is None
    jan22 = rows[("California", dt.date(2022, 1, 1))]
    assert jan22["transactions"] == 2 and jan22["revenue"] == 90000.0


def test_model_range_value(sales):
    got = {r["model"]: r for r in competition.model_range_value(sales).collect()}
    assert got["A1"]["units"] == 2
    assert got["A1"]["avg_price_usd"] == 45000.0
    assert got["A1"]["avg_range_miles"] == 275.0
    assert got["A1"]["price_per_range_mile"] == pytest.approx(90000 / 550)
    # A hybrid without a plug has no electric range to price.
    assert got["B2"]["price_per_range_mile"] is None
    assert got["B2"]["avg_range_miles"] == 0.0
    total = sum(Decimal(r[9]) for r in EIGHT_SALES)
    assert sum(Decimal(str(r["avg_price_usd"])) * r["units"] for r in got.values()) == total


def test_charging_mix_trend(sales):
    got = {(r["region"], r["sale_year"], r["charging_type"]): r for r in competition.charging_mix_trend(sales).collect()}
    # Battery-electric sales only: California 2022 has DC Fast and Both once each.
    assert got[("California", 2022, "DC Fast")]["share"] == 0.5
    assert got[("California", 2022, "Both")]["bev_sales"] == 1
    assert got[("California", 2024, "DC Fast")]["share"] == 0.5
    assert got[("Utah", 2024, "Both")]["share"] == 1.0
    # Hybrids never appear.
    assert not any(k[2] == "N/A" for k in got)
    assert sum(r["bev_sales"] for r in got.values()) == sum(1 for r in EIGHT_SALES if r[8] == "BEV")
