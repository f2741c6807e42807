"""Validation of typed export lines against the fact's declared constraints.

A database refuses a row that breaks a constraint; here every line gets a
verdict with all of its reasons instead, so bad lines can be quarantined and
explained.  Reasons:

- ``parse``: a non-empty field failed to parse;
- ``missing``: a required field (all but rating and tax credit) is empty;
- ``length``: text longer than the column's declared limit;
- ``rating``: a rating outside 1.0-5.0 (NULL passes);
- ``duplicate_key``: the same non-NULL id on several lines of one file
  (every such line is rejected, so the verdict never depends on row order);
- ``exists``: (loading only) a valid line whose id is already in the fact or
  was added from an earlier file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from torquebook.schema import EXPORT_FIELDS, TEXT_LIMITS
from torquebook.sources.exports import load_sales_csv

OPTIONAL_FIELDS = ("satisfaction_score", "federal_tax_credit")


def _reason(cond, name):
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


KEY = ["source_file", "transaction_id"]


def check_fields(typed: DataFrame, limits=None) -> DataFrame:
    """Add the sorted ``reasons`` that a typed line shows by itself, without looking at other lines."""
    limits = dict(TEXT_LIMITS, **(limits or {}))
    required = [f for f in EXPORT_FIELDS if f not in OPTIONAL_FIELDS]
    errors = F.col("parse_errors")
    # A required field is NULL either because its text was empty or because it
    # failed to parse (and is then listed in parse_errors), so some field is
    # missing exactly when the NULL count exceeds the listed failures.
    null_required = sum(F.col(f).isNull().cast("int") for f in required)
    failed_required = F.size(F.array_except(errors, F.array(*[F.lit(f) for f in OPTIONAL_FIELDS])))
    missing = null_required > failed_required
    too_long = F.lit(False)
    for f, limit in limits.items():
        too_long = too_long | (F.length(F.col(f)) > limit)
    rating = F.col("satisfaction_score")
    bad_rating = rating.isNotNull() & ((rating < F.lit(1).cast("decimal(3,1)")) | (rating > F.lit(5).cast("decimal(3,1)")))
    found = [_reason(too_long, "length"), _reason(missing, "missing"), _reason(F.size(errors) > 0, "parse"), _reason(bad_rating, "rating")]
    return typed.withColumn("reasons", F.filter(F.array(*found), lambda x: x.isNotNull()))


def repeated_keys(lines: DataFrame) -> DataFrame:
    """Ids that several lines of one file have, as rejections; missing ids repeat nothing."""
    counts = lines.where(F.col("transaction_id").isNotNull()).groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where("copies > 1").select(*KEY, F.lit("duplicate_key").alias("reason"))


def apply_rejections(checked: DataFrame, rejected: DataFrame) -> DataFrame:
    """Add each line's rejection by its id, if any, to its reasons, and ``is_valid``.

    ``rejected`` has one ``reason`` per file and id. It is the exception, so it
    is usually small enough for Spark to send it to the lines.
    """
    reasons = F.when(F.col("reason").isNotNull(), F.array_sort(F.array_append("reasons", F.col("reason")))).otherwise(F.col("reasons"))
    joined = checked.join(rejected, KEY, "left").withColumn("reasons", reasons).drop("reason")
    return joined.withColumn("is_valid", F.size("reasons") == 0)


def validate_sales(typed: DataFrame, limits=None) -> DataFrame:
    """Give every typed line its sorted reasons and ``is_valid``; keeps all columns of ``typed``."""
    return apply_rejections(check_fields(typed, limits), repeated_keys(typed))


def check_lines(lines: DataFrame, limits=None) -> DataFrame:
    """Type export lines and add the reasons that each shows by itself.

    ``lines`` holds ``source_file, line_no, landed_at`` and the 19 text
    fields. The result also keeps ``raw_fields``, the original text for
    quarantine. No row is shuffled, so a job can write the result once and
    settle ids on it.
    """
    with_raw = lines.withColumn("raw_fields", F.struct(*EXPORT_FIELDS))
    return check_fields(load_sales_csv(with_raw, keep=("landed_at", "raw_fields")), limits).drop("parse_errors")


def rejected_keys(checked: DataFrame, existing_ids: DataFrame, earlier: DataFrame | None = None, broadcast_new_ids: bool = False) -> DataFrame:
    """Ids that lines of files loaded in order must not have: one ``reason`` per file and id.

    Files load in order of their earliest ``landed_at``, then name. An id on
    several lines of a file is ``duplicate_key``; ``earlier`` holds lines that
    were judged when part of the file was loaded before, which count too. A
    valid line is ``exists`` when its id is in ``existing_ids`` or an earlier
    file has a valid line with it. Because a file's valid ids are unique within
    it, this sequential rule is a set computation: the first holder of an id
    wins, and the stored fact comes before all files.

    Only file, id and arrival are read and shuffled. With ``broadcast_new_ids``
    (for a batch whose size the caller has checked) the batch's ids are sent
    into the scan of ``existing_ids``, so that the fact's ids stay in place.
    """
    lines = checked.select(*KEY, F.lit(1).alias("new"), (F.size("reasons") == 0).alias("clean"))
    if earlier is not None:
        lines = lines.unionByName(earlier.select(*KEY, F.lit(0).alias("new"), F.lit(False).alias("clean")))
    keys = lines.where(F.col("transaction_id").isNotNull()).groupBy(*KEY)
    keys = keys.agg(F.count(F.lit(1)).alias("copies"), F.sum("new").alias("new"), F.bool_or("clean").alias("clean")).where("new > 0")
    arrivals = checked.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    holders = keys.where("copies = 1 and clean").join(arrivals, "source_file").select("transaction_id", F.struct("landed_at", "source_file").alias("holder"))
    new_ids = holders.select("transaction_id")
    known = existing_ids.select("transaction_id").join(F.broadcast(new_ids.distinct()) if broadcast_new_ids else new_ids, "transaction_id", "left_semi")
    no_file = F.struct(F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("string").alias("source_file"))
    stored = known.distinct().select("transaction_id", no_file.alias("holder"))
    contested = holders.unionByName(stored).groupBy("transaction_id").agg(F.min("holder").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    late = holders.join(contested, "transaction_id").where(~F.col("holder.source_file").eqNullSafe(F.col("first.source_file")))
    exists = late.select(F.col("holder.source_file").alias("source_file"), "transaction_id", F.lit("exists").alias("reason"))
    return keys.where("copies > 1").select(*KEY, F.lit("duplicate_key").alias("reason")).unionByName(exists)


def rejection_summary(judged: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, with the file's line count.

    A line with several reasons counts once under each; files without
    rejections do not appear.
    """
    totals = judged.groupBy("source_file").agg(F.count(F.lit(1)).alias("total_lines"))
    per_reason = (
        judged.select("source_file", F.explode("reasons").alias("reason"))
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("rejected_lines"))
    )
    return per_reason.join(totals, "source_file").select("source_file", "reason", "rejected_lines", "total_lines")


def restated_months(fact: DataFrame, added: DataFrame) -> DataFrame:
    """Months of sale that a load changes, with their figures before and after.

    Both sides are reduced to monthly totals before they are joined.
    """
    month = F.trunc("sale_date", "month").alias("month_start")
    new = added.groupBy(month).agg(
        F.count(F.lit(1)).alias("added_transactions"), F.sum("sale_price_usd").alias("added_revenue")
    )
    old = fact.groupBy(month).agg(
        F.count(F.lit(1)).alias("transactions_before"), F.sum("sale_price_usd").alias("revenue_before")
    )
    zero = F.lit(0).cast("decimal(22,2)")
    j = new.join(old, "month_start", "left")
    before_n = F.coalesce(F.col("transactions_before"), F.lit(0).cast("bigint"))
    before_rev = F.coalesce(F.col("revenue_before"), zero)
    return j.select(
        "month_start",
        before_n.alias("transactions_before"),
        before_rev.cast("decimal(22,2)").alias("revenue_before"),
        "added_transactions",
        F.col("added_revenue").cast("decimal(22,2)").alias("added_revenue"),
        (before_n + F.col("added_transactions")).alias("transactions_after"),
        (before_rev + F.col("added_revenue")).cast("decimal(22,2)").alias("revenue_after"),
    )
