"""Exact-decimal aggregate helpers.

Money is summed as decimal and every rounded figure is a single fraction
rounded half away from zero with integer arithmetic (``rational_round``), so
a published figure is the exact value rounded once.  Doubles appear only at
the very end, also in unrounded ratios of exact sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INT = "decimal(38,0)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: Column | str, precision: int = 20, scale: int = 0) -> Column:
    """Cast to decimal so that later arithmetic stays exact."""
    return col_(c).cast(f"decimal({precision},{scale})")


def div(num: Column | str, den: Column | str) -> Column:
    """Decimal quotient; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col_(num), col_(den))


def mean_of(total: Column | str, count: Column | str) -> Column:
    """Mean from a decimal sum and an integer count (decimal, NULL for no rows)."""
    return div(col_(total), as_decimal(count))


def fraction(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, with the full precision of a double however wide the sums are; NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def count_true(predicate: Column) -> Column:
    """Rows where the predicate holds (NULL counts as false)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def rational_round(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half away from zero to ``digits``, computed exactly.

    Operands must be exact decimals.  A figure built from several ratios is put
    over one common denominator by the caller; this rounds that single fraction
    with integer arithmetic, so no intermediate rounding can move a value
    across a tie.  Returns a decimal with ``digits`` decimals, NULL when den is
    0 or NULL.
    """
    scale = 10**digits
    numerator = F.abs(num) * F.lit(2 * scale).cast("decimal(20,0)") + F.abs(den)
    divisor = F.when(den == 0, F.lit(None)).otherwise(F.abs(den) * F.lit(2).cast("decimal(1,0)"))
    floor_q = F.try_divide(numerator - numerator % divisor, divisor)
    signed = F.when((num < 0) != (den < 0), -floor_q).otherwise(floor_q)
    return (signed.cast(WIDE_INT) / F.lit(scale).cast("decimal(19,0)")).cast(f"decimal(38,{digits})")


def ratio_rounded(num: Column | str, den: Column | str, digits: int) -> Column:
    """num / den rounded half away from zero, as double."""
    return rational_round(as_decimal(num, 38, 4), as_decimal(den, 38, 4), digits).cast("double")


def mean_rounded(total: Column | str, count: Column | str, digits: int) -> Column:
    """Exact mean rounded half away from zero, as double (NULL for no rows)."""
    return ratio_rounded(total, count, digits)


def pct_rounded(hits: Column | str, count: Column | str, digits: int) -> Column:
    """100 x hits / count rounded half away from zero, as double."""
    return ratio_rounded(as_decimal(hits, 38, 4) * F.lit(100).cast("decimal(3,0)"), count, digits)


def millions_rounded(total: Column | str, digits: int) -> Column:
    """total / 1,000,000 rounded half away from zero, as double."""
    return ratio_rounded(total, F.lit(1000000), digits)


def rounded(c: Column | str, digits: int) -> Column:
    """Round an exact decimal half away from zero, as double."""
    return F.round(col_(c), digits).cast("double")


def growth_pct_rounded(current: Column | str, previous: Column | str, digits: int = 2) -> Column:
    """100 x (current - previous) / previous, rounded; NULL for a missing or zero base."""
    cur = as_decimal(current, 38, 4)
    prev = as_decimal(previous, 38, 4)
    return rational_round((cur - prev) * F.lit(100).cast("decimal(3,0)"), prev, digits).cast("double")


def percent_text(hits: Column | str, count: Column | str) -> Column:
    """Percent of rows with one decimal, written like ``58.0%``."""
    pct = rational_round(as_decimal(hits, 38, 4) * F.lit(100).cast("decimal(3,0)"), as_decimal(count, 38, 4), 1)
    return F.concat(pct.cast("decimal(20,1)").cast("string"), F.lit("%"))
