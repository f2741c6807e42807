"""Golden values on the eight made-up sales: ties, band edges, gaps in time,
unrated sales and an unlisted state."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import sales_frame
from torquebook.operators import dashboards, dimensions, lifecycle, measures, reports
from torquebook.sources.tables import default_regions


@pytest.fixture(scope="module")
def sales(spark):
    return sales_frame(spark)


@pytest.fixture(scope="module")
def regions(spark):
    return default_regions(spark)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_kpi_summary(sales):
    k = {r.kpi: r.value for r in reports.kpi_summary(sales).collect()}
    assert len(k) == 9
    assert k["Total Transactions"] == "8"
    assert k["Avg Sale Price"] == "65,000"
    assert k["BEV Market Share"] == "62.5%"
    assert k["Incentive Rate"] == "50.0%"
    assert k["Avg Satisfaction"] == "3.50"
    assert k["Total Revenue ($B)"] == "0.00"
    assert k["Tax Credits Issued"] == "0.0"


def test_kpi_summary_on_empty_fact(sales):
    rows = reports.kpi_summary(sales.where(F.lit(False))).collect()
    assert len(rows) == 9
    values = {r.kpi: r.value for r in rows}
    assert values.pop("Total Transactions") == "0"
    assert all(v is None for v in values.values())


def test_regional_market_left_join(sales, regions):
    r = by(reports.regional_market(sales, regions), "region")
    assert r["California"].revenue_share_pct == 67.31
    assert r["Utah"].revenue_share_pct == 19.23
    assert r["Texas"].revenue_share_pct == 13.46
    assert r["Utah"].census_region is None
    assert r["California"].revenue_rank == 1


def test_yearly_growth_skips_missing_year(sales):
    y = by(reports.yearly_growth(sales), "year")
    assert y[2024].yoy_rev_growth_pct == 125.0
    assert y[2022].yoy_txn_growth_pct is None
    assert y[2024].cumulative_revenue_m == 0.52


def test_calendar_growth_and_prior_year(sales):
    g = by(measures.evaluate_measures(sales, ["yoy_revenue_growth", "prior_year_revenue"], ["sale_year"]), "sale_year")
    assert g[2024].yoy_revenue_growth == 0.0
    assert g[2024].prior_year_revenue is None


def test_market_potential_scores(sales):
    m = by(reports.market_potential(sales), "region")
    assert m["California"].potential_score == 4.78
    assert m["Texas"].potential_score == 2.95
    assert m["Utah"].potential_score is None
    assert m["Utah"].market_priority_rank == 3
    assert m["Utah"].market_tier.endswith("Tier 1 - Priority")
    assert m["California"].incentive_rate == "40.0%"


def test_rolling_averages_rows_versus_calendar(sales):
    q = by(reports.rolling_revenue(sales), "month_start")
    assert q["2022-05-01"].rolling_3m_avg_millions == 0.05
    assert q["2024-01-01"].rolling_3m_avg_millions == 0.06
    m = {str(r.month_start): r.rolling_3m_avg_price for r in measures.rolling_3m_avg_price(sales).collect()}
    assert m["2022-05-01"] == pytest.approx(40000.0)
    assert m["2024-01-01"] == pytest.approx(110000.0)


def test_price_tier_edges(sales):
    tiers = {r.price_tier for r in reports.price_tiers(sales.where(F.col("transaction_id").isin("EV0000001", "EV0000002", "EV0000006", "EV0000005"))).collect()}
    assert tiers == {"💛 Mid-Range ($35K-$55K)", "🟠 Premium ($55K-$80K)", "🔴 Luxury ($80K-$110K)", "👑 Ultra-Luxury (>$110K)"}


def test_incentive_lift(sales):
    rows = {(r.vehicle_type, r.incentive_applied): r.price_lift_from_incentive for r in reports.incentive_impact(sales).collect()}
    assert rows[("BEV", True)] == 14167.0
    assert rows[("BEV", False)] == 0.0
    assert rows[("HEV", False)] == 0.0
    assert rows[("PHEV", True)] is None


def test_top_models_keep_ties(sales):
    ca = [r.rank_in_region for r in reports.top_models_by_region(sales).collect() if r.region == "California"]
    assert sorted(ca) == [1, 2, 2, 2]


def test_satisfaction_drivers_needs_more_than_fifty(sales):
    assert reports.satisfaction_drivers(sales).count() == 0


def test_dealer_margin_half_up(sales):
    d = {(r.region, r.brand): r for r in reports.dealer_performance(sales).collect()}
    assert d[("California", "A")].avg_margin_pct == 9.0
    assert d[("California", "A")].effective_margin_pct == 9.73


def test_date_dimension_iso_week(sales):
    d = by(dimensions.date_dimension(sales), "date_key")
    assert len(d) == 8
    r = d[min(k for k in d if str(k) == "2024-12-30")]
    assert (r.day_name, r.day_of_week, r.week_of_year, r.season, r.half_year) == ("Monday", 2, 1, "Winter", "H2")


def test_dense_calendar_whole_years(sales):
    assert dimensions.dense_calendar(sales).count() == 1096


def test_brand_share_with_brand_filter_removed(sales):
    out = measures.evaluate_measures(sales, ["brand_market_share"], [], {"brand": "A"}).collect()
    assert out[0].brand_market_share == pytest.approx(3 / 8)


def test_prior_year_month_includes_leap_day(spark, sales):
    late = sales_frame(
        spark,
        [("EV0000009", "2025-02-10", 2025, "Q1", 2, "Texas", "A", "A1", "BEV", "50000.00", 300, "Both", "Fleet", False, "0", "50000.00", "4.0", "0.0500", "2500.00")],
    )
    out = measures.prior_year_revenue(sales.unionByName(late), filters={"month_start": F.col("month_start") == "2025-02-01"}).collect()
    assert len(out) == 1
    assert out[0].prior_year_revenue == Decimal("80000.00")


def test_segment_premium_and_missing_base(sales):
    p = by(dashboards.segment_price_premium(sales), "customer_segment")
    assert p["Individual"].premium_pct == 0.0
    none = dashboards.segment_price_premium(sales.where(F.col("customer_segment") != "Individual")).collect()
    assert all(r.premium_pct is None for r in none)


def test_results_do_not_depend_on_partitioning(sales):
    a = sorted(reports.brand_competition(sales).collect())
    b = sorted(reports.brand_competition(sales.repartition(5)).collect())
    assert a == b


def _plain_sales(spark, rows):
    """Made-up sales of one brand: (date, model, price)."""
    return sales_frame(
        spark,
        [
            (f"EV{k:08d}", day, int(day[:4]), "Q1", 1, "Texas", "A", model, "BEV", price, 300, "Both", "Fleet", False, "0", price, "4.0", "0.0500", "2500.00")
            for k, (day, model, price) in enumerate(rows)
        ],
    )


def test_prior_year_of_single_days_around_a_leap_day(spark):
    days = ["2023-02-28", "2024-02-28", "2024-02-29", "2025-02-28"]
    sales = _plain_sales(spark, [(day, "A1", f"{10 ** k}.00") for k, day in enumerate(days, 1)])
    prior = {str(r.sale_date): r.prior_year_revenue for r in measures.prior_year_revenue(sales, ["sale_date"]).collect()}
    assert prior == {"2023-02-28": None, "2024-02-28": 10, "2024-02-29": 10, "2025-02-28": 100}
    months = {str(r.month_start): r.prior_year_revenue for r in measures.prior_year_revenue(sales).collect()}
    assert months == {"2023-02-01": None, "2024-02-01": 10, "2025-02-01": 1100}


def test_rolling_price_follows_any_selection(spark):
    sales = _plain_sales(spark, [("2024-02-15", "A1", "100.00"), ("2024-02-16", "A1", "200.00"), ("2024-05-15", "A1", "600.00"), ("2024-12-01", "A1", "50.00")])
    by_day = measures.rolling_3m_avg_price(sales, [], {"sale_date": F.col("sale_date") <= "2024-05-15"}).first()
    assert by_day[0] == pytest.approx(400.0)
    quarters = {r.sale_quarter: r.rolling_3m_avg_price for r in measures.rolling_3m_avg_price(sales, ["sale_quarter"]).collect()}
    assert quarters == {1: 150.0, 2: 600.0, 4: 50.0}
    assert measures.rolling_3m_avg_price(sales, ["sale_year"]).first()[1] == 50.0


def test_revenue_change_adds_up(spark):
    rows = [("2023-01-01", "kept", "100.00"), ("2023-01-02", "kept", "101.01"), ("2023-01-01", "gone", "7.00")]
    rows += [("2024-01-01", "kept", "90.00"), ("2024-01-01", "new", "5.00")]
    found = lifecycle.revenue_change_bridge(_plain_sales(spark, rows)).collect()
    want = (Decimal("-113.01"), -100.51, -10.51, Decimal("5.00"), Decimal("-7.00"))
    assert [tuple(r) for r in found] == [("A", 2024, *want)]


def test_reports_agree_on_sales_and_shared_totals(spark, sales, regions):
    """Sixty copies of each sale, so that every report has rows; some prices and dates are missing."""
    copies = sales.crossJoin(spark.range(60).withColumnRenamed("id", "copy")).withColumns(
        {
            "sale_price_usd": F.when(F.col("copy") != 7, F.col("sale_price_usd") + F.col("copy") * 777),
            "sale_date": F.when(F.col("copy") != 8, F.date_add("sale_date", F.col("copy").cast("int"))),
        }
    )
    named = []
    for keys, components, names in reports.SHARED_PASSES:
        totals = reports.shared_totals(copies.drop("copy"), keys, components).cache()
        assert totals.count() < 480
        for name in names:
            build = reports.report_catalog()[name]
            plain, shared = build(copies.drop("copy"), regions), build(totals, regions)
            assert plain.dtypes == shared.dtypes
            expected = sorted(map(repr, plain.collect()))
            assert expected and sorted(map(repr, shared.collect())) == expected, name
        named += names
    assert sorted(named) == sorted(reports.report_catalog())
