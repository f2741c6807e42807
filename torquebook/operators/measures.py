"""Dashboard measures evaluated under a filter context.

A measure is a named aggregate evaluated for every cell of a grouping under
slicer filters, the way a BI model evaluates it.  Some measures read rows
outside the selection: the prior-year revenue reads the dates a year before,
the brand share reads all brands, the rolling price reads two earlier
months.  The evaluator therefore applies the date and brand filters only
after those totals are formed.

Plan shape: the fact is filtered by the other slicers and reduced, in one
partial aggregate, to daily totals per grouping key.  A calendar lists, for
every time cell, the days it selects, the same days a year earlier and the
days of its trailing window.  Joining the two on the day gives every measure
in one more aggregate.  Both tables are bounded by days x key values, not by
sales.  Measures of the selected days alone need no calendar.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from torquebook.functions.numeric import WIDE_INT, as_decimal, fraction
from torquebook.operators.aggregates import metrics
from torquebook.operators.regions import join_regions

# Attributes derived from sale_date; filters on them are applied after the time shifts.
DATE_ATTRIBUTES = ("sale_date", "sale_year", "month_start", "sale_month", "sale_quarter")
REGION_ATTRIBUTES = ("state_code", "timezone", "census_region")
COMPONENTS = ("n", "revenue", "net_revenue", "bev", "inc", "sat_sum", "sat_n")

MEASURES = (
    "total_transactions",
    "total_revenue",
    "avg_sale_price",
    "net_revenue",
    "bev_penetration",
    "incentive_rate",
    "avg_satisfaction",
    "brand_market_share",
    "all_brand_rows",
    "prior_year_revenue",
    "yoy_revenue_growth",
    "rolling_3m_avg_price",
    "revenue_potential_score",
)

# Measures that read days outside the selection.
OTHER_DAYS = {"prior_year_revenue", "yoy_revenue_growth", "rolling_3m_avg_price", "revenue_potential_score"}


def _date_attributes(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    d = F.col(date_col)
    return (
        df.withColumn("sale_year", F.year(d))
        .withColumn("month_start", F.trunc(d, "month"))
        .withColumn("sale_month", F.month(d))
        .withColumn("sale_quarter", F.quarter(d))
    )


def _predicate(column: str, spec) -> Column:
    """A filter spec is a Column predicate, a list of allowed values or one value."""
    if isinstance(spec, Column):
        return spec
    if callable(spec):
        return spec(F.col(column))
    if isinstance(spec, (list, tuple, set, frozenset)):
        return F.col(column).isin(*spec)
    return F.col(column) == spec


def _all(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def _whole_february(day: Column, days: Column) -> Column:
    """``day`` is the last of a 28-day February that ``days`` holds completely."""
    same_month = F.filter(days, lambda x: F.trunc(x, "month") == F.trunc(day, "month"))
    return (F.month(day) == 2) & (F.last_day(day) == day) & (F.dayofmonth(day) == 28) & (F.size(same_month) == 28)


def _year_before(days: Column) -> Column:
    """The same dates one year earlier, each once; a whole February brings a whole February."""

    def shifted(day: Column) -> Column:
        before = F.add_months(day, -12)
        return F.when(_whole_february(day, days), F.array(before, F.last_day(before))).otherwise(F.array(before))

    return F.array_distinct(F.flatten(F.transform(days, shifted)))


def _trailing_days(last: Column, months: int) -> Column:
    """Days of the ``months`` months up to ``last``: calendar months if it ends one, else by day number."""
    whole = F.trunc(F.add_months(last, 1 - months), "month")
    return F.sequence(F.when(last == F.last_day(last), whole).otherwise(F.date_add(F.add_months(last, -months), 1)), last)


def period_days(sales: DataFrame, keys: list[str], selected: Column | None = None, trailing_months: int = 3) -> DataFrame:
    """Days that each time cell reads: ``(*keys, _role, _day)``.

    A cell is a combination of the date attributes ``keys``. Its role ``now``
    lists the selected days of the calendar years that ``sales`` span, sold on
    or not; ``prior`` the same dates a year earlier; ``trailing`` the window
    that ends with its last selected day.
    """
    years = sales.agg(F.trunc(F.min("sale_date"), "year").alias("a"), F.last_day(F.add_months(F.trunc(F.max("sale_date"), "year"), 11)).alias("b"))
    calendar = _date_attributes(years.where("a is not null").select(F.explode(F.sequence("a", "b")).alias("sale_date")))
    if selected is not None:
        calendar = calendar.where(selected)
    cells = calendar.withColumn("_date", F.col("sale_date")).groupBy(*keys).agg(F.collect_set("_date").alias("_days"))
    days = F.col("_days")

    def tagged(role: str, found: Column) -> Column:
        return F.transform(found, lambda day: F.struct(F.lit(role).alias("_role"), day.alias("_day")))

    trailing = _trailing_days(F.array_max(days), trailing_months)
    roles = F.concat(tagged("now", days), tagged("prior", _year_before(days)), tagged("trailing", trailing))
    return cells.where(F.size(days) > 0).select(*keys, F.inline(roles))


def evaluate_measures(
    sales: DataFrame,
    names: Iterable[str],
    by: Iterable[str] = (),
    filters: Mapping[str, object] | None = None,
    regions: DataFrame | None = None,
) -> DataFrame:
    """Evaluate named measures per cell of ``by`` under slicer ``filters``.

    ``by`` and ``filters`` may use any fact column, the date attributes
    ``sale_date, sale_year, month_start, sale_month, sale_quarter`` and, with
    ``regions``, the region attributes ``state_code, timezone, census_region``.
    A filter is a Column predicate, a callable taking the column, a list of
    allowed values, or one value.  Only cells with sales in context are
    returned.  Ratios are 0-1 fractions; missing sums are NULL.
    """
    names = list(names)
    unknown = [n for n in names if n not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    by = list(by)
    filters = dict(filters or {})
    used = set(by) | set(filters)

    df = sales
    wanted_region = [a for a in REGION_ATTRIBUTES if a in used]
    if wanted_region:
        if regions is None:
            raise ValueError("region attributes need the region reference")
        df = join_regions(df, regions, wanted_region)
    df = _date_attributes(df)

    date_filters = {k: v for k, v in filters.items() if k in DATE_ATTRIBUTES}
    brand_filter = {k: v for k, v in filters.items() if k == "brand"}
    other_filters = {k: v for k, v in filters.items() if k not in date_filters and k not in brand_filter}

    time_keys = [k for k in by if k in DATE_ATTRIBUTES]
    plain_keys = [k for k in by if k not in DATE_ATTRIBUTES]
    share = bool({"brand_market_share", "all_brand_rows"} & set(names))
    brand_ok = _all(_predicate(k, v) for k, v in brand_filter.items())
    date_ok = _all(_predicate(k, v) for k, v in date_filters.items())
    df = df.where(_all(_predicate(k, v) for k, v in other_filters.items()))
    if not share:
        df = df.where(brand_ok)

    if OTHER_DAYS & set(names):
        daily = df.groupBy(*plain_keys, "sale_date", brand_ok.alias("_brand_ok")).agg(*metrics(*COMPONENTS))
        days = period_days(sales, time_keys, date_ok).withColumnsRenamed({k: f"_cell_{k}" for k in time_keys})
        daily = daily.withColumnRenamed("sale_date", "_sold").join(days, F.col("_sold") == F.col("_day"))
        daily = daily.withColumnsRenamed({f"_cell_{k}": k for k in time_keys})
    else:
        daily = df.where(date_ok).groupBy(*by, brand_ok.alias("_brand_ok")).agg(*metrics(*COMPONENTS)).withColumn("_role", F.lit("now"))

    def total(component: str, role: str, condition: Column) -> Column:
        return F.sum(F.when((F.col("_role") == role) & condition, F.col(component)))

    chosen = F.col("_brand_ok")
    out = daily.groupBy(*by).agg(
        *[total(c, "now", chosen).alias(c) for c in COMPONENTS],
        total("n", "now", F.lit(True)).alias("_n_all_brands"),
        total("revenue", "prior", chosen).alias("_prior_revenue"),
        total("n", "trailing", chosen).alias("_roll_n"),
        total("revenue", "trailing", chosen).alias("_roll_revenue"),
    )
    if share and "brand" in by:
        cell = Window.partitionBy(*[k for k in by if k != "brand"])
        out = out.withColumn("_n_all_brands", F.sum("_n_all_brands").over(cell))
    out = out.where(F.col("n") > 0)

    return out.select(*by, *[_measure(name).alias(name) for name in names])


def _measure(name: str) -> Column:
    n, revenue = F.col("n"), F.col("revenue")
    if name == "total_transactions":
        return n
    if name == "total_revenue":
        return revenue.cast("decimal(22,2)")
    if name == "net_revenue":
        return F.col("net_revenue").cast("decimal(22,2)")
    if name == "avg_sale_price":
        return fraction(revenue, n)
    if name == "bev_penetration":
        return fraction("bev", "n")
    if name == "incentive_rate":
        return fraction("inc", "n")
    if name == "avg_satisfaction":
        return fraction("sat_sum", "sat_n")
    if name == "brand_market_share":
        return fraction("n", "_n_all_brands")
    if name == "all_brand_rows":
        return F.col("_n_all_brands")
    if name == "prior_year_revenue":
        return F.col("_prior_revenue").cast("decimal(22,2)")
    if name == "yoy_revenue_growth":
        return _growth().cast("double")
    if name == "rolling_3m_avg_price":
        return fraction("_roll_revenue", "_roll_n")
    if name == "revenue_potential_score":
        return _potential()
    raise ValueError(name)


def _growth() -> Column:
    """(revenue - prior) / prior from the exact difference; 0 without prior revenue."""
    prior = F.col("_prior_revenue")
    change = (F.col("revenue") - prior).cast("double")
    return F.coalesce(F.try_divide(change, F.when(prior != 0, prior.cast("double"))), F.lit(0.0))


def _whole_part(num: Column, den: Column) -> Column:
    """Whole part of num / den for whole decimals from 0."""
    return ((num - num % den) / den).cast(WIDE_INT)


def _potential() -> Column:
    """round((P / 10000) x (1 + G) x (1 + I), 2) for mean price P, growth G, incentive rate I.

    With revenue R, rows n, incentive rows i and prior revenue Q this is
    R^2 (n + i) / (10000 n^2 Q), else R (n + i) / (10000 n^2). Those products
    outgrow a 38-digit decimal in large cells, so they are built from whole parts
    and remainders of divisions by n. Cutting what is left of a numerator below 1
    never moves a quotient across a whole number, so halves are still rounded
    exactly, for up to 10^17 of revenue in a cell.
    """
    cents = [(F.abs(F.col(c)).cast("decimal(34,2)") * F.lit(100).cast("decimal(3,0)")).cast(WIDE_INT) for c in ("revenue", "_prior_revenue")]
    (r, q), n, i = cents, as_decimal("n", 38), as_decimal("inc", 38)
    price, rest = _whole_part(r, n), r % n
    # R (n + i) / n = raised + part / n, and R / n = price + rest / n.
    raised, part = r + price * i + _whole_part(rest * i, n), (rest * i) % n
    mixed = price * part + rest * raised
    tail = (mixed % n) * n + rest * part  # over n^2
    twice = F.lit(2).cast("decimal(1,0)")
    squared = twice * (price * raised + _whole_part(mixed, n)).cast("decimal(37,0)") + _whole_part(twice * tail.cast("decimal(37,0)"), n * n)
    grown = _whole_part(squared + 10_000 * q, 20_000 * q)
    level = _whole_part(twice * raised.cast("decimal(37,0)") + _whole_part(twice * part.cast("decimal(37,0)"), n) + 10_000 * n, 20_000 * n)
    with_prior = q.isNotNull() & (q != 0)
    sign = F.when(F.when(with_prior, F.col("_prior_revenue")).otherwise(F.col("revenue")) < 0, -1.0).otherwise(1.0)
    return sign * F.when(with_prior, grown).otherwise(level).cast("double") / 100


def _single(sales: DataFrame, measure: str, by, filters=None, regions=None) -> DataFrame:
    return evaluate_measures(sales, [measure], by, filters, regions)


def total_transactions(sales: DataFrame, by=("region", "sale_year"), filters=None) -> DataFrame:
    """Row count per cell."""
    return _single(sales, "total_transactions", by, filters)


def total_revenue(sales: DataFrame, by=("region", "sale_year"), filters=None) -> DataFrame:
    """Exact sum of gross price per cell."""
    return _single(sales, "total_revenue", by, filters)


def avg_sale_price(sales: DataFrame, by=("region", "sale_year"), filters=None) -> DataFrame:
    """Mean gross price per cell (sum / rows)."""
    return _single(sales, "avg_sale_price", by, filters)


def net_revenue(sales: DataFrame, by=("region", "sale_year"), filters=None) -> DataFrame:
    """Exact sum of the stored net price per cell."""
    return _single(sales, "net_revenue", by, filters)


def bev_penetration(sales: DataFrame, by=("region", "sale_year"), filters=None) -> DataFrame:
    """Share of BEV rows per cell, 0-1 (0 for a cell without BEVs)."""
    return _single(sales, "bev_penetration", by, filters)


def brand_market_share(sales: DataFrame, by=("region", "sale_year", "brand"), filters=None) -> DataFrame:
    """Rows in context over rows with only the brand filter and brand grouping removed."""
    out = evaluate_measures(sales, ["total_transactions", "all_brand_rows", "brand_market_share"], by, filters)
    return out.select(*by, F.col("total_transactions").alias("brand_rows"), "all_brand_rows", "brand_market_share")


def yoy_revenue_growth(sales: DataFrame, by=("brand", "sale_year"), filters=None) -> DataFrame:
    """Growth of revenue over the same dates a year earlier, 0 without prior revenue."""
    out = evaluate_measures(sales, ["total_revenue", "prior_year_revenue", "yoy_revenue_growth"], by, filters)
    return out.select(
        *by,
        F.col("total_revenue").alias("revenue"),
        F.col("prior_year_revenue").alias("prior_revenue"),
        "yoy_revenue_growth",
    )


def prior_year_revenue(sales: DataFrame, by=("month_start",), filters=None) -> DataFrame:
    """Revenue per cell and revenue of the same dates one year earlier."""
    out = evaluate_measures(sales, ["total_revenue", "prior_year_revenue"], by, filters)
    return out.select(*by, F.col("total_revenue").alias("revenue"), "prior_year_revenue")


def rolling_3m_avg_price(sales: DataFrame, by=("month_start",), filters=None) -> DataFrame:
    """Mean price per sale over the three months that end with each cell's last day."""
    return _single(sales, "rolling_3m_avg_price", by, filters)


GRAINS = {
    "day": ["sale_date"],
    "month": ["month_start"],
    "quarter": ["sale_year", "sale_quarter"],
    "year": ["sale_year"],
}


def rolling_price_any_period(sales: DataFrame) -> DataFrame:
    """Trailing three-month mean price of every day, month, quarter and year with sales.

    Daily totals are formed once and joined with the days of all periods.
    """
    daily = sales.groupBy("sale_date").agg(*metrics("n", "revenue"))
    periods = []
    for grain, keys in GRAINS.items():
        days = period_days(sales, keys).where("_role != 'prior'")
        start = F.col(keys[0])
        if grain in ("quarter", "year"):
            month = F.col("sale_quarter") * 3 - 2 if grain == "quarter" else F.lit(1)
            start = F.make_date("sale_year", month, F.lit(1))
        periods.append(days.select(F.lit(grain).alias("grain"), start.alias("period_start"), "_role", "_day"))
    joined = reduce(DataFrame.unionByName, periods).join(daily, F.col("_day") == F.col("sale_date"))

    def window(component: str) -> Column:
        return F.sum(F.when(F.col("_role") == "trailing", F.col(component)))

    cells = joined.groupBy("grain", "period_start").agg(
        F.count_if(F.col("_role") == "now").alias("days_sold"), window("n").alias("n"), window("revenue").alias("revenue")
    )
    price = fraction("revenue", "n").alias("rolling_3m_avg_price")
    return cells.where("days_sold > 0").select("grain", "period_start", price)


def revenue_potential_score(sales: DataFrame, by=("region", "sale_year"), filters=None) -> DataFrame:
    """(mean price / 10000) x (1 + revenue growth) x (1 + incentive rate), to 2 decimals."""
    return _single(sales, "revenue_potential_score", by, filters)
