"""File layout of the stored sales for filters on several columns.

Sorting by one column helps filters on that column alone. Here every column
cuts the sales in half in turn, then each half in half again, and so on (a
Z-order), so each file holds a narrow range of all of them. Parquet's minimum
and maximum per file then let a filter on any of the columns skip files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from torquebook.plans.versions import VersionedSales
from torquebook.session import stage
from torquebook.sources.tables import REGION_BROADCAST_MAX_ROWS

FILTERED = ("region", "brand", "vehicle_type", "sale_date", "year", "customer_segment")
HALVINGS = 5
FILE_ROWS = 5_000_000


def _halves(sales: DataFrame, columns: tuple[str, ...], column: str) -> DataFrame:
    """The halves that each value of ``column`` lies in, among all sales in order of that column, as bits of a key.

    The key holds the first half of every column first, then the second, and so
    on; the bits of all columns add up to it. They are worked out once per value,
    as there are far fewer values than sales.
    """
    counts = sales.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy(column))
    placed = counts.select(column, ((upto - F.col("n") / 2) / F.sum("n").over(Window.partitionBy())).alias("at"))
    last = len(columns) - 1 - columns.index(column)
    bits = [F.floor(F.col("at") * 2**level) % 2 * 2 ** ((HALVINGS - level) * len(columns) + last) for level in range(1, HALVINGS + 1)]
    return placed.select(column, sum(bits, F.lit(0)).cast("long").alias(f"_bits_{column}"))


def clustered(sales: DataFrame, columns: tuple[str, ...] = FILTERED, file_rows: int = FILE_ROWS) -> DataFrame:
    """``sales`` in as many partitions as files are wanted, each with narrow ranges of ``columns``.

    There are at least enough files to halve each column once. The columns hold
    few different values, which are counted first; more than a broadcast should
    hold are joined with a shuffle.
    """
    placed, rows = sales, sales.count()
    for column in columns:
        halves = stage(_halves(sales, columns, column), f"halves-{column}")
        placed = placed.join(F.broadcast(halves) if halves.count() <= REGION_BROADCAST_MAX_ROWS else halves, column)
    files = max(2 ** len(columns), -(-rows // file_rows))
    keyed = placed.withColumn("_key", sum((F.col(f"_bits_{column}") for column in columns), F.lit(0)))
    return keyed.repartitionByRange(files, "_key").sortWithinPartitions("_key").select(*sales.columns)


def compact_sales(store: VersionedSales, file_rows: int = FILE_ROWS) -> int:
    """Write all sales anew into few files, laid out for filters; returns the number of files replaced.

    The version before stays readable until the new one is complete. No sale
    and no value changes.
    """
    return store.change(lambda sales: sales, lambda sales: clustered(sales, file_rows=file_rows))
