"""Runnable jobs over a folder of tables.

Each function takes a Spark session and the folder holding the Parquet tables
(``ev_sales``, ``sales_csv_landing``, ``sale_parties``, ``region_ref``) and returns the job's
result as a DataFrame.  Jobs that write (loading, star schema, streams) write
under a new folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebook.operators import (
    analytics,
    audits,
    buyers,
    competition,
    dashboards,
    dimensions,
    forecast,
    lifecycle,
    measures,
    quality,
    reports,
    views,
)
from torquebook.plans import ingest as ingest_job
from torquebook.plans import layout, totals, versions, warehouse
from torquebook.streaming import exports as streams
from torquebook.schema import FACT_COLUMNS, LANDING_SCHEMA
from torquebook.session import fresh_dir, stage
from torquebook.sources import exports
from torquebook.sources.tables import read_landing, read_parties, read_regions, read_sales, table_path


def _sales(spark, tables_dir):
    return read_sales(spark, tables_dir)


# Scans, dimensions and loading ------------------------------------------------


def scan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sales(spark, tables_dir)


def load_sales_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.load_sales_csv(read_landing(spark, tables_dir))


def validate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = quality.check_fields(exports.load_sales_csv(read_landing(spark, tables_dir)))
    checked = stage(checked.select("source_file", "line_no", "transaction_id", "reasons"), "checked-lines")
    judged = quality.apply_rejections(checked, quality.repeated_keys(checked))
    return judged.select("source_file", "line_no", "transaction_id", "is_valid", "reasons")


def _judged_lines(spark, tables_dir):
    return ingest_job.judge_lines(read_landing(spark, tables_dir), _sales(spark, tables_dir))


def merge_new_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _judged_lines(spark, tables_dir).where("is_valid").select(
        "transaction_id",
        "source_file",
        "line_no",
        "sale_date",
        "region",
        "brand",
        "model",
        "vehicle_type",
        "sale_price_usd",
        "net_price_usd",
        "satisfaction_score",
    )


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejection_summary(_judged_lines(spark, tables_dir))


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    added = _judged_lines(spark, tables_dir).where("is_valid")
    return quality.restated_months(_sales(spark, tables_dir), added)


def ingest_sales_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = ingest_job.SalesStore(spark, fresh_dir(spark, "ingest"), table_path(tables_dir, "ev_sales"))
    return ingest_job.ingest_sales_exports(read_landing(spark, tables_dir), store)


def _next_lines(spark, tables_dir):
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path(tables_dir, "sales_csv_next"))


def load_next_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed exports, then what landed afterwards; one row per line of the second load."""
    store = ingest_job.SalesStore(spark, fresh_dir(spark, "deliveries"), table_path(tables_dir, "ev_sales"))
    first = read_landing(spark, tables_dir)
    ingest_job.ingest_sales_exports(first, store)
    before = store.last_batch()
    ingest_job.load_next_delivery(_next_lines(spark, tables_dir), store)
    late = F.col("earlier_file").isNotNull().alias("late")
    earlier = store.load_log().where(F.col("batch_id") <= before).select(F.col("source_file").alias("earlier_file")).distinct()
    lines = store.outcomes().where(F.col("batch_id") > before)
    joined = lines.join(earlier, F.col("source_file") == F.col("earlier_file"), "left")
    return joined.select("source_file", "line_no", "transaction_id", "sale_date", "brand", "sale_price_usd", late, "added", "reasons")


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_job.late_files(read_landing(spark, tables_dir), _next_lines(spark, tables_dir))


def _versions(spark, tables_dir, purpose):
    return versions.VersionedSales(spark, fresh_dir(spark, purpose), table_path(tables_dir, "ev_sales"))


def correct_stored_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _versions(spark, tables_dir, "corrected")
    versions.correct_sales(store, read_landing(spark, tables_dir))
    return versions.corrected_fact(store)


def repair_stored_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _versions(spark, tables_dir, "repaired")
    versions.repair_sales(store, read_regions(spark, tables_dir))
    return versions.repaired_fact(store)


def compact_stored_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _versions(spark, tables_dir, "compacted")
    layout.compact_sales(store)
    return store.read().select(*FACT_COLUMNS)


def refresh_report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store totals of the fact, load the landed exports, and add their sales to the totals."""
    store = ingest_job.SalesStore(spark, fresh_dir(spark, "totals"), table_path(tables_dir, "ev_sales"))
    totals.refresh_totals(store)
    ingest_job.ingest_sales_exports(read_landing(spark, tables_dir), store)
    return totals.refresh_totals(store)


def bev_adoption_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.bev_adoption_forecast(_sales(spark, tables_dir))


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.revenue_forecast(_sales(spark, tables_dir))


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.date_dimension(_sales(spark, tables_dir))


def dense_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.dense_calendar(_sales(spark, tables_dir))


def brand_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.brand_dimension(_sales(spark, tables_dir))


def enrich_with_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.enrich_with_region(_sales(spark, tables_dir), read_regions(spark, tables_dir))


# Reports ----------------------------------------------------------------------


def kpi_summary(spark, tables_dir):
    return reports.kpi_summary(_sales(spark, tables_dir))


def regional_market(spark, tables_dir):
    return reports.regional_market(_sales(spark, tables_dir), read_regions(spark, tables_dir))


def yearly_growth(spark, tables_dir):
    return reports.yearly_growth(_sales(spark, tables_dir))


def yearly_growth_compact(spark, tables_dir):
    return reports.yearly_growth_compact(_sales(spark, tables_dir))


def brand_competition(spark, tables_dir):
    return reports.brand_competition(_sales(spark, tables_dir))


def market_potential(spark, tables_dir):
    return reports.market_potential(_sales(spark, tables_dir))


def market_potential_raw(spark, tables_dir):
    return reports.market_potential_raw(_sales(spark, tables_dir))


def vehicle_type_trends(spark, tables_dir):
    return reports.vehicle_type_trends(_sales(spark, tables_dir))


def segment_breakdown(spark, tables_dir):
    return reports.segment_breakdown(_sales(spark, tables_dir))


def rolling_revenue(spark, tables_dir):
    return reports.rolling_revenue(_sales(spark, tables_dir))


def price_tiers(spark, tables_dir):
    return reports.price_tiers(_sales(spark, tables_dir))


def incentive_impact(spark, tables_dir):
    return reports.incentive_impact(_sales(spark, tables_dir))


def top_models_by_region(spark, tables_dir):
    return reports.top_models_by_region(_sales(spark, tables_dir))


def satisfaction_drivers(spark, tables_dir):
    return reports.satisfaction_drivers(_sales(spark, tables_dir))


def dealer_performance(spark, tables_dir):
    return reports.dealer_performance(_sales(spark, tables_dir))


def brand_share_trend(spark, tables_dir):
    return reports.brand_share_trend(_sales(spark, tables_dir))


def brand_concentration(spark, tables_dir):
    return competition.brand_concentration(_sales(spark, tables_dir))


def state_monthly_momentum(spark, tables_dir):
    return competition.state_monthly_momentum(_sales(spark, tables_dir))


def model_range_value(spark, tables_dir):
    return competition.model_range_value(_sales(spark, tables_dir))


def charging_mix_trend(spark, tables_dir):
    return competition.charging_mix_trend(_sales(spark, tables_dir))


def segment_yearly_behavior(spark, tables_dir):
    return reports.segment_yearly_behavior(_sales(spark, tables_dir))


# Views ------------------------------------------------------------------------


def vw_regional_summary(spark, tables_dir):
    return views.vw_regional_summary(_sales(spark, tables_dir))


def vw_brand_performance(spark, tables_dir):
    return views.vw_brand_performance(_sales(spark, tables_dir))


def vw_monthly_trends(spark, tables_dir):
    return views.vw_monthly_trends(_sales(spark, tables_dir))


# Measures ---------------------------------------------------------------------


def total_transactions(spark, tables_dir):
    return measures.total_transactions(_sales(spark, tables_dir))


def total_revenue(spark, tables_dir):
    return measures.total_revenue(_sales(spark, tables_dir))


def avg_sale_price(spark, tables_dir):
    return measures.avg_sale_price(_sales(spark, tables_dir))


def net_revenue(spark, tables_dir):
    return measures.net_revenue(_sales(spark, tables_dir))


def bev_penetration(spark, tables_dir):
    return measures.bev_penetration(_sales(spark, tables_dir))


def brand_market_share(spark, tables_dir):
    return measures.brand_market_share(_sales(spark, tables_dir))


def yoy_revenue_growth(spark, tables_dir):
    return measures.yoy_revenue_growth(_sales(spark, tables_dir))


def prior_year_revenue(spark, tables_dir):
    return measures.prior_year_revenue(_sales(spark, tables_dir))


def rolling_3m_avg_price(spark, tables_dir):
    return measures.rolling_3m_avg_price(_sales(spark, tables_dir))


def rolling_price_any_period(spark, tables_dir):
    return measures.rolling_price_any_period(_sales(spark, tables_dir))


def revenue_potential_score(spark, tables_dir):
    return measures.revenue_potential_score(_sales(spark, tables_dir))


def census_region_measures(spark, tables_dir):
    return audits.census_region_measures(_sales(spark, tables_dir), read_regions(spark, tables_dir))


def evaluate_measures(spark, tables_dir):
    """All measures by census region, brand and calendar year, for BEV and PHEV sales."""
    return measures.evaluate_measures(
        _sales(spark, tables_dir),
        [
            "total_transactions",
            "total_revenue",
            "avg_sale_price",
            "net_revenue",
            "bev_penetration",
            "incentive_rate",
            "avg_satisfaction",
            "brand_market_share",
            "prior_year_revenue",
            "yoy_revenue_growth",
            "revenue_potential_score",
        ],
        by=["census_region", "brand", "sale_year"],
        filters={"vehicle_type": ["BEV", "PHEV"]},
        regions=read_regions(spark, tables_dir),
    )


# Dashboard pages and checks ---------------------------------------------------


def overview_page(spark, tables_dir):
    return dashboards.overview_page(_sales(spark, tables_dir))


def regional_page(spark, tables_dir):
    return dashboards.regional_page(_sales(spark, tables_dir), read_regions(spark, tables_dir))


def brand_page(spark, tables_dir):
    return dashboards.brand_page(_sales(spark, tables_dir))


def adoption_page(spark, tables_dir):
    return dashboards.adoption_page(_sales(spark, tables_dir))


def segment_page(spark, tables_dir):
    return dashboards.segment_page(_sales(spark, tables_dir))


def incentive_page(spark, tables_dir):
    return dashboards.incentive_page(_sales(spark, tables_dir))


def bev_opportunity_regions(spark, tables_dir):
    return dashboards.bev_opportunity_regions(_sales(spark, tables_dir))


def segment_price_premium(spark, tables_dir):
    return dashboards.segment_price_premium(_sales(spark, tables_dir))


def charging_satisfaction(spark, tables_dir):
    return dashboards.charging_satisfaction(_sales(spark, tables_dir))


def unmatched_regions(spark, tables_dir):
    return audits.unmatched_regions(_sales(spark, tables_dir), read_regions(spark, tables_dir))


def fact_consistency_audit(spark, tables_dir):
    return audits.fact_consistency_audit(_sales(spark, tables_dir), read_regions(spark, tables_dir))


def regional_yearly_growth(spark, tables_dir):
    return audits.regional_yearly_growth(_sales(spark, tables_dir))


def seasonal_sales_profile(spark, tables_dir):
    return audits.seasonal_sales_profile(_sales(spark, tables_dir))


def price_quantiles_by_type(spark, tables_dir):
    return analytics.price_quantiles_by_type(_sales(spark, tables_dir))


def satisfaction_correlation(spark, tables_dir):
    return analytics.satisfaction_correlation(_sales(spark, tables_dir))


def satisfaction_regression(spark, tables_dir):
    return analytics.satisfaction_regression(_sales(spark, tables_dir))


# Dealers, customers and models ------------------------------------------------


def dealer_ranking(spark, tables_dir):
    return buyers.dealer_ranking(_sales(spark, tables_dir), read_parties(spark, tables_dir))


def repeat_purchases(spark, tables_dir):
    return buyers.repeat_purchases(_sales(spark, tables_dir), read_parties(spark, tables_dir))


def customer_cohorts(spark, tables_dir):
    return buyers.customer_cohorts(_sales(spark, tables_dir), read_parties(spark, tables_dir))


def model_lifecycle(spark, tables_dir):
    return lifecycle.model_lifecycle(_sales(spark, tables_dir))


def dealer_margin_quantiles(spark, tables_dir):
    return lifecycle.dealer_margin_quantiles(_sales(spark, tables_dir))


def revenue_change_bridge(spark, tables_dir):
    return lifecycle.revenue_change_bridge(_sales(spark, tables_dir))


# Publishing and streaming jobs -------------------------------------------------


def build_star_schema(spark, tables_dir):
    folder = fresh_dir(spark, "star")
    database = "sales_star_" + folder.rsplit("-", 1)[-1]
    return warehouse.build_star_schema(
        spark, _sales(spark, tables_dir), read_regions(spark, tables_dir), database, f"{folder}/warehouse"
    )


def publish_views(spark, tables_dir):
    return warehouse.publish_views(spark, _sales(spark, tables_dir))


def store_summary_views(spark, tables_dir):
    folder = fresh_dir(spark, "views")
    database = "sales_views_" + folder.rsplit("-", 1)[-1]
    return warehouse.store_summary_views(spark, _sales(spark, tables_dir), database, f"{folder}/warehouse")


def sql_report_batch(spark, tables_dir):
    return warehouse.sql_report_batch(
        spark,
        read_landing(spark, tables_dir),
        table_path(tables_dir, "ev_sales"),
        read_regions(spark, tables_dir),
        fresh_dir(spark, "report-batch"),
    )


def dashboard_refresh(spark, tables_dir):
    return warehouse.dashboard_refresh(
        spark,
        read_landing(spark, tables_dir),
        table_path(tables_dir, "ev_sales"),
        read_regions(spark, tables_dir),
        fresh_dir(spark, "dashboard"),
    )


def _stream_store(spark, tables_dir, purpose, states=()):
    store = ingest_job.SalesStore(spark, fresh_dir(spark, purpose), table_path(tables_dir, "ev_sales"))
    loader = streams.ExportStreamLoader(store, states=states)
    streams.run_export_stream(table_path(tables_dir, "sales_csv_landing"), store, loader)
    return store


def stream_sales_exports(spark, tables_dir):
    return _stream_store(spark, tables_dir, "stream-load").fact()


def stream_kpi_summary(spark, tables_dir):
    store = _stream_store(spark, tables_dir, "stream-kpi", states=[streams.update_kpi_state])
    return streams.current_kpis(store)


def stream_monthly_trends(spark, tables_dir):
    store = _stream_store(spark, tables_dir, "stream-monthly", states=[streams.update_monthly_state])
    return streams.current_monthly_trends(store)
