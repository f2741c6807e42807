"""Publishing jobs: the star schema, the SQL views, the scripted report run
and the dashboard refresh.

Every job reports what it wrote as a lazily computed DataFrame of row counts,
read back from the written tables rather than from the inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from torquebook.operators import dashboards, dimensions, measures, reports, views
from torquebook.plans.ingest import SalesStore, ingest_sales_exports
from torquebook.session import stage

FILE_ROWS_MAX = 5_000_000


def _counts(spark: SparkSession, entries: list[tuple[str, DataFrame]], key: str = "table_name") -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(key), "row_count") for name, df in entries]
    return reduce(DataFrame.unionByName, frames)


def star_tables(sales: DataFrame, regions: DataFrame) -> dict[str, DataFrame]:
    return {
        "fact": sales,
        "dim_date": dimensions.date_dimension(sales),
        "dim_region": regions,
        "dim_brand": dimensions.brand_dimension(sales),
    }


def build_star_schema(spark: SparkSession, sales: DataFrame, regions: DataFrame, database: str, location: str) -> DataFrame:
    """Persist the fact and its dimensions as catalog tables when absent.

    Creates the database if absent.  A table that already exists is left
    untouched (never overwritten or appended).  The fact is laid out by
    stored year, each file sorted by state and brand so Parquet statistics
    can skip row groups for state and brand filters. A year gets a few large
    files however many tasks read the sales, and adaptive execution splits a
    busy year over several tasks.  Returns one row per table with the rows it
    holds after the job.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, df in star_tables(sales, regions).items():
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            continue
        writer = df.write.mode("ignore").format("parquet").option("maxRecordsPerFile", FILE_ROWS_MAX)
        if name == "fact":
            df.hint("rebalance", "year").sortWithinPartitions("year", "region", "brand").write.mode("ignore").format("parquet").option(
                "maxRecordsPerFile", FILE_ROWS_MAX
            ).partitionBy("year").saveAsTable(table)
        else:
            writer.saveAsTable(table)
    return _counts(spark, [(name, spark.table(f"{database}.{name}")) for name in star_tables(sales, regions)])


def publish_views(spark: SparkSession, sales: DataFrame) -> DataFrame:
    """Create or replace the three summary views; one row per view with its row count."""
    views.publish_views(sales)
    return _counts(spark, [(name, spark.table(name)) for name in views.VIEWS], key="view_name")


def store_summary_views(spark: SparkSession, sales: DataFrame, database: str, location: str) -> DataFrame:
    """Keep the fact as a catalog table with the three summary views over it.

    The table is stored when absent. The views replace earlier definitions and
    belong to the catalog, so every session reads them, with all sales appended
    later. Returns each view's rows, transactions and revenue as another
    session sees them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    fact = f"{database}.ev_sales"
    if not spark.catalog.tableExists(fact):
        sales.write.format("parquet").option("maxRecordsPerFile", FILE_ROWS_MAX).saveAsTable(fact)
    for name, statement in views.view_statements(fact).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {statement}")
    reader = spark.newSession()
    totals = []
    for name, (units, revenue) in views.VIEW_TOTALS.items():
        sums = [F.count(F.lit(1)).alias("row_count"), F.sum(units).alias("transactions"), F.sum(revenue).cast("decimal(22,2)").alias("revenue")]
        totals.append(reader.table(f"{database}.{name}").agg(*sums).select(F.lit(name).alias("view_name"), "*"))
    return reduce(DataFrame.unionByName, totals)


def sql_report_batch(spark: SparkSession, landing: DataFrame, base_fact_path: str, regions: DataFrame, folder: str) -> DataFrame:
    """The whole scripted run, in a working order.

    1. load the landed exports into the stored fact (restartable job);
    2. build the star schema from the loaded fact;
    3. run the fifteen reports over the catalog fact, which is read once for
       each set of reports with like groups, and store each result;
    4. publish the three views over the catalog fact.

    Returns ``(step, name, row_count)`` for everything written.
    """
    store = SalesStore(spark, f"{folder}/store", base_fact_path)
    fact = ingest_sales_exports(landing, store)
    database = "sales_" + folder.rstrip("/").split("/")[-1].replace("-", "_")
    stars = build_star_schema(spark, fact, regions, database, f"{folder}/warehouse").select(
        F.lit("star_schema").alias("step"), F.col("table_name").alias("name"), "row_count"
    )
    catalog_fact = spark.table(f"{database}.fact")
    totals = {}
    for keys, components, names in reports.SHARED_PASSES:
        totals |= dict.fromkeys(names, stage(reports.shared_totals(catalog_fact, keys, components), "report-totals"))
    written = []
    for name, build in reports.report_catalog().items():
        path = f"{folder}/reports/{name}"
        build(totals[name], regions).write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path)))
    report_rows = _counts(spark, written, key="name").select(F.lit("report").alias("step"), "name", "row_count")
    view_rows = publish_views(spark, catalog_fact).select(
        F.lit("view").alias("step"), F.col("view_name").alias("name"), "row_count"
    )
    return stars.unionByName(report_rows).unionByName(view_rows)


DASHBOARD_SLICERS = {
    "measures_by_year_brand": (["sale_year", "brand"], None),
    "measures_by_census_region_year": (["census_region", "sale_year"], None),
    "measures_by_state_year_bev": (["region", "sale_year"], {"vehicle_type": "BEV"}),
}
DASHBOARD_MEASURES = [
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
]


def dashboard_refresh(spark: SparkSession, landing: DataFrame, base_fact_path: str, regions: DataFrame, folder: str) -> DataFrame:
    """Refresh everything the dashboard reads after a load.

    Loads the landed exports, then rewrites the star dimensions, the measures
    for each slicer state, the monthly time-intelligence measures and the six
    page datasets from the loaded fact.  Returns ``(dataset, row_count)``.
    """
    store = SalesStore(spark, f"{folder}/store", base_fact_path)
    fact = ingest_sales_exports(landing, store)
    outputs: dict[str, DataFrame] = {
        "fact": fact,
        "dim_date": dimensions.date_dimension(fact),
        "dim_region": regions,
        "dim_brand": dimensions.brand_dimension(fact),
    }
    for name, (by, filters) in DASHBOARD_SLICERS.items():
        outputs[name] = measures.evaluate_measures(fact, DASHBOARD_MEASURES, by, filters, regions)
    outputs["measures_by_month"] = measures.evaluate_measures(
        fact, ["total_revenue", "prior_year_revenue", "rolling_3m_avg_price"], ["month_start"]
    )
    for name, build in dashboards.PAGES.items():
        outputs[name] = build(fact, regions)
    written = []
    for name, df in outputs.items():
        path = f"{folder}/dashboard/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, spark.read.parquet(path)))
    return _counts(spark, written, key="dataset")
