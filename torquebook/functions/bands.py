"""Price bands used by the reports.

Upper bounds are exclusive, so a price equal to a bound falls in the higher
band.  Labels are part of the published output and are kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price-tier report: (exclusive upper bound in USD, label); the last label has no bound.
PRICE_TIER_BOUNDS = (35000, 55000, 80000, 110000)
PRICE_TIER_LABELS = (
    "💚 Economy (<$35K)",
    "💛 Mid-Range ($35K-$55K)",
    "🟠 Premium ($55K-$80K)",
    "🔴 Luxury ($80K-$110K)",
    "👑 Ultra-Luxury (>$110K)",
)

# Satisfaction-drivers report uses its own, coarser bands.
DRIVER_BAND_BOUNDS = (40000, 70000, 100000)
DRIVER_BAND_LABELS = ("Economy", "Mid-Range", "Premium", "Luxury")


def band(price: Column | str, bounds, labels) -> Column:
    """First band whose exclusive upper bound exceeds the price."""
    if len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    p = F.col(price) if isinstance(price, str) else price
    expr = None
    for bound, label in zip(bounds, labels):
        cond = p < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1])
