"""Dimensions of the sales star: calendar, dense calendar, brand and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebook.functions.calendar import calendar_columns
from torquebook.operators.regions import join_regions


def date_dimension(sales: DataFrame) -> DataFrame:
    """Calendar attributes for each date on which a sale was made.

    Distinct sale dates are found with a partial aggregate before the shuffle,
    so the skew of busy days costs nothing.
    """
    return sales.select(F.col("sale_date").alias("date_key")).distinct().select(*calendar_columns("date_key"))


def dense_calendar(sales: DataFrame) -> DataFrame:
    """Every day of every calendar year spanned by the sales, gaps included.

    The bounds come from one global min/max aggregate; the days are generated
    from those two values (at most a few thousand rows), not from the fact.
    """
    bounds = sales.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = bounds.select(
        F.explode(
            F.sequence(F.trunc("lo", "year"), F.date_add(F.add_months(F.trunc("hi", "year"), 12), -1))
        ).alias("date_key")
    )
    return days.select(*calendar_columns("date_key"))


def brand_dimension(sales: DataFrame) -> DataFrame:
    """The distinct (brand, vehicle_type, model) combinations sold, exact text."""
    return sales.select("brand", "vehicle_type", "model").distinct()


def enrich_with_region(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach state code, time zone and census region to every sale.

    The region reference is broadcast (after a size check) and matched by
    exact name; sales of unlisted states keep NULL attributes.  A reference
    that lists a name twice fails the job instead of duplicating sales.
    """
    attributes = ["state_code", "timezone", "census_region"]
    return join_regions(sales.select("transaction_id", "region"), regions, attributes).select(
        "transaction_id", "region", *attributes
    )
