"""Calendar attributes derived from a date column (the date dimension's columns)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def month_label(d: Column | str) -> Column:
    """First day of the date's month as text ``yyyy-MM-01``."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM-01")


def season(d: Column | str) -> Column:
    """Meteorological season of the northern hemisphere."""
    m = F.month(F.col(d) if isinstance(d, str) else d)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def half_year(d: Column | str) -> Column:
    m = F.month(F.col(d) if isinstance(d, str) else d)
    return F.when(m <= 6, "H1").otherwise("H2")


def day_name(d: Column | str) -> Column:
    """Full English weekday name (``Monday``)."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "MMMM")


def calendar_columns(d: str = "date_key") -> list[Column]:
    """The twelve date-dimension columns for the date column ``d``."""
    c = F.col(d)
    return [
        c.alias("date_key"),
        F.year(c).alias("year"),
        F.quarter(c).alias("quarter_num"),
        F.concat(F.lit("Q"), F.quarter(c).cast("string")).alias("quarter_label"),
        F.month(c).alias("month_num"),
        month_name(c).alias("month_name"),
        F.dayofmonth(c).alias("day_of_month"),
        F.dayofweek(c).alias("day_of_week"),
        day_name(c).alias("day_name"),
        F.weekofyear(c).alias("week_of_year"),
        season(c).alias("season"),
        half_year(c).alias("half_year"),
    ]
