"""Statistical views of the sales: price quantiles, rating correlations and a rating model.

All three reduce the fact with distributed aggregates (a quantile sketch,
exact moment sums) and finish on a handful of grouped rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from torquebook.functions.numeric import as_decimal
from torquebook.schema import CHARGING_TYPES, CUSTOMER_SEGMENTS, VEHICLE_TYPES

QUANTILES = (0.25, 0.50, 0.75, 0.90)


def price_quantiles_by_type(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles and 90th percentile per powertrain.

    ``percentile_approx`` keeps a mergeable sketch per partition, so skewed
    powertrains cost no more than others; its rank error is at most
    n / accuracy positions.
    """
    q = F.percentile_approx("sale_price_usd", list(QUANTILES), accuracy)
    g = sales.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ["p25", "p50", "p75", "p90"]
    return g.select(
        "vehicle_type", "n", *[F.col("_q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(names)]
    )


def _corr(n, sx, sy, sxx, syy, sxy):
    """Pearson correlation from exact moment sums; NULL for n < 2 or a constant variable."""
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    ok = (n >= 2) & (vx > 0) & (vy > 0)
    return F.when(ok, cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))


def satisfaction_correlation(sales: DataFrame) -> DataFrame:
    """Correlation of rating with price, incentive use and DC fast charging per powertrain.

    Moments are summed as exact decimals, so the centred sums suffer no
    cancellation; only the final ratio is floating point.
    """
    rated = sales.where(F.col("satisfaction_score").isNotNull())
    y = F.col("satisfaction_score")
    wide = y.cast("decimal(11,1)")  # a sum of decimal(3,1) ends below 10^12
    xs = {
        "price": F.col("sale_price_usd"),
        "incentive": F.col("incentive_applied").cast("int").cast("decimal(1,0)"),
        "dc_fast": F.when(F.col("charging_type") == "DC Fast", 1).otherwise(0).cast("decimal(1,0)"),
    }
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(wide).alias("sy"), F.sum(y * y).alias("syy")]
    for k, x in xs.items():
        aggs += [F.sum(x).alias(f"sx_{k}"), F.sum(x * x).alias(f"sxx_{k}"), F.sum(x * y).alias(f"sxy_{k}")]
    g = rated.groupBy("vehicle_type").agg(*aggs)
    n = as_decimal("n")
    out = [
        _corr(n, F.col(f"sx_{k}"), F.col("sy"), F.col(f"sxx_{k}"), F.col("syy"), F.col(f"sxy_{k}")).alias(f"corr_{k}")
        for k in xs
    ]
    return g.select("vehicle_type", F.col("n").alias("rated_rows"), *out)


REGRESSION_TERMS = (
    "intercept",
    "price_10k",
    "incentive",
    "type_PHEV",
    "type_HEV",
    "charging_DC_Fast",
    "charging_Level_2",
    "charging_N_A",
    "segment_Fleet",
    "segment_Commercial",
    "segment_Government",
)


def _terms(cell: Row) -> list[int | None]:
    """Values of the terms for all sales of a cell; the price, which differs between them, is None."""
    return [
        1,
        None,
        int(cell.incentive),
        *[int(cell.vehicle_type == v) for v in ("PHEV", "HEV")],
        *[int(cell.charging_type == v) for v in ("DC Fast", "Level 2", "N/A")],
        *[int(cell.customer_segment == v) for v in ("Fleet", "Commercial", "Government")],
    ]


def satisfaction_regression(sales: DataFrame) -> DataFrame:
    """Ordinary least squares of rating on price, powertrain, charging, segment and incentive.

    All terms but the price are fixed within a combination of categories, so
    five sums for each of at most 96 combinations hold all that the normal
    equations need. They are solved with fractions: a coefficient is NULL
    exactly when the data do not determine it (its term is absent or collinear
    with others), however many rows there are. A missing incentive counts as none.
    """
    rated = sales.where(
        F.col("satisfaction_score").isNotNull()
        & F.col("vehicle_type").isin(*VEHICLE_TYPES)
        & F.col("charging_type").isin(*CHARGING_TYPES)
        & F.col("customer_segment").isin(*CUSTOMER_SEGMENTS)
    )
    price, rating = F.col("sale_price_usd"), F.col("satisfaction_score")
    incentive = F.coalesce("incentive_applied", F.lit(False)).alias("incentive")
    cells = rated.groupBy(incentive, "vehicle_type", "charging_type", "customer_segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(price).alias("p"),
        F.sum(price * price).alias("pp"),
        F.sum(price * rating).alias("py"),
        F.sum(rating.cast("decimal(11,1)")).alias("y"),
    )
    size = len(REGRESSION_TERMS)
    equations = [[Fraction(0)] * (size + 1) for _ in range(size)]
    used = 0
    for cell in cells.collect():
        used += cell.n
        p, pp, py = Fraction(cell.p) / 10**4, Fraction(cell.pp) / 10**8, Fraction(cell.py) / 10**4
        x = _terms(cell)
        for i, a in enumerate(x):
            for j, b in enumerate(x):
                equations[i][j] += pp if a is b is None else p * (b if a is None else a) if None in (a, b) else cell.n * a * b
            equations[i][size] += py if a is None else a * Fraction(cell.y)
    rows = [(term, value, used) for term, value in zip(REGRESSION_TERMS, _determined(equations), strict=True)]
    return sales.sparkSession.createDataFrame(rows, "term string not null, coefficient double, rows_used bigint not null")


def _determined(equations: list[list[Fraction]]) -> list[float | None]:
    """Solve consistent linear equations exactly; None for unknowns that they leave open."""
    size = len(equations)
    pivots: dict[int, list[Fraction]] = {}
    left = [list(row) for row in equations]
    for column in range(size):
        row = next((r for r in left if r[column]), None)
        if row is None:
            continue
        left.remove(row)
        row = [v / row[column] for v in row]
        for group in (left, list(pivots.values())):
            for other in group:
                factor = other[column]
                other[:] = [v - factor * w for v, w in zip(other, row, strict=True)]
        pivots[column] = row
    free = [c for c in range(size) if c not in pivots]
    return [float(pivots[c][size]) if c in pivots and not any(pivots[c][f] for f in free) else None for c in range(size)]
