"""Region reference lookups.

The region table is a list of states: its size is bounded by geography, and
it is broadcast only after a row-count check, with a shuffle join beyond the
limit.  A repeated region name would duplicate sales, so every lookup fails
the job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebook.sources.tables import REGION_BROADCAST_MAX_ROWS

REPEATED_NAME_ERROR = "region reference lists a region_name more than once"


def region_lookup(regions: DataFrame, attributes=("state_code", "timezone", "census_region")) -> DataFrame:
    """One row per region_name with the requested attributes.

    A name listed twice makes any job that reads the lookup fail with
    ``REPEATED_NAME_ERROR`` (checked lazily, on the executors).
    """
    aggs = [F.count(F.lit(1)).alias("_copies")] + [F.first(a).alias(a) for a in attributes]
    grouped = regions.groupBy("region_name").agg(*aggs)
    guarded = [
        F.when(F.col("_copies") > 1, F.raise_error(F.lit(REPEATED_NAME_ERROR)))
        .otherwise(F.col(a))
        .cast("string")
        .alias(a)
        for a in attributes
    ]
    if not attributes:
        guarded = [F.when(F.col("_copies") > 1, F.raise_error(F.lit(REPEATED_NAME_ERROR))).alias("_guard")]
    return grouped.select("region_name", *guarded)


def join_regions(left: DataFrame, regions: DataFrame, attributes, on: str = "region") -> DataFrame:
    """Left join of ``left`` to the region attributes by exact name.

    Rows whose name is not listed keep NULL attributes. A repeated name raises
    ``ValueError`` at once.
    """
    lookup = region_lookup(regions, attributes)
    size = regions.groupBy("region_name").count().agg(F.sum("count").alias("rows"), F.max("count").alias("copies")).first()
    if (size["copies"] or 0) > 1:  # the plan's own guard is skipped when no attribute is read
        raise ValueError(REPEATED_NAME_ERROR)
    if (size["rows"] or 0) <= REGION_BROADCAST_MAX_ROWS:
        lookup = F.broadcast(lookup)
    joined = left.join(lookup, left[on] == lookup["region_name"], "left")
    return joined.drop("region_name") if on != "region_name" else joined
