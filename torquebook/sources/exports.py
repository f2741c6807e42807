"""Export lines: reading comma-separated exports and typing their fields.

An export file has one header line and 19 fields per line in the fact's
column order.  Fields are read as text and typed by position with strict
patterns (``\\z`` is the very end, where ``$`` would allow a line feed):
a value that does not match becomes NULL and its column name is
recorded in ``parse_errors``, so validation can tell bad text from an
empty field.  Empty text is NULL, except an empty tax credit, which takes
the column's default of 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from torquebook.schema import EXPORT_FIELDS, FACT_SCHEMA

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TRUE_TEXT = ("1", "true")
FALSE_TEXT = ("0", "false")


def _typed(name: str, dtype: T.DataType) -> Column:
    """Typed value of one export field, given its text with empty text as NULL."""
    raw = F.col(name)
    if isinstance(dtype, T.StringType):
        if name != "quarter":
            return raw
        value = F.when(raw.rlike(r"^Q[1-4]\z"), raw).when(raw.rlike(r"^[1-4]\z"), F.concat(F.lit("Q"), raw))
    elif isinstance(dtype, T.DateType):
        value = F.when(raw.rlike(DATE_TEXT), F.try_to_date(raw, "yyyy-MM-dd"))
    elif isinstance(dtype, T.IntegerType):
        value = F.when(raw.rlike(INTEGER_TEXT), F.expr(f"try_cast(`{name}` as int)"))
    elif isinstance(dtype, T.DecimalType):
        value = F.when(raw.rlike(DECIMAL_TEXT), F.expr(f"try_cast(`{name}` as {dtype.simpleString()})"))
    elif isinstance(dtype, T.BooleanType):
        low = F.lower(raw)
        value = F.when(low.isin(*TRUE_TEXT), F.lit(True)).when(low.isin(*FALSE_TEXT), F.lit(False))
    else:
        raise TypeError(f"no text rule for {name}: {dtype}")
    return value.cast(dtype)


def load_sales_csv(lines: DataFrame, keep=()) -> DataFrame:
    """Type raw export lines into the fact schema.

    ``lines`` holds ``source_file``, ``line_no`` and the 19 text fields.  The
    result has the same two keys, the 19 typed fields, ``created_at`` (the
    load time) and ``parse_errors`` (failed column names in column order).
    The ``keep`` columns are passed through unchanged.

    Three narrow projections (text, typed value, error list) keep every
    parsed value computed once per line.
    """
    types = {f.name: f.dataType for f in FACT_SCHEMA.fields}
    passthrough = ["source_file", "line_no", *keep]
    text = lines.select(
        *passthrough, *[F.when(F.col(n) == "", F.lit(None).cast("string")).otherwise(F.col(n)).alias(n) for n in EXPORT_FIELDS]
    )
    parsed = text.select(
        *passthrough,
        *[F.col(n).alias(f"_text_{n}") for n in EXPORT_FIELDS],
        *[_typed(n, types[n]).alias(n) for n in EXPORT_FIELDS],
    )
    flags = [
        F.when(F.col(f"_text_{n}").isNotNull() & F.col(n).isNull(), F.lit(n))
        for n in EXPORT_FIELDS
        if not isinstance(types[n], T.StringType) or n == "quarter"
    ]
    errors = F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("parse_errors")
    credit = F.coalesce(F.col("federal_tax_credit"), F.when(F.col("_text_federal_tax_credit").isNull(), F.lit(0)))
    typed = [
        (credit.cast(types[n]) if n == "federal_tax_credit" else F.col(n)).alias(n) for n in EXPORT_FIELDS
    ]
    return parsed.select(*passthrough, *typed, F.current_timestamp().alias("created_at"), errors)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read export files into the landing shape (file, line number, 19 text fields).

    Fields are read by position as text (no inference, no header matching).
    Fields that hold a comma, quote or line break are quoted, with inner quotes
    doubled. The header is line 1. Blank lines count but hold no data; a line
    break inside quotes starts no new line. Lines end in a line feed, with or
    without a carriage return.

    A large file is read as several splits in parallel, and a split may begin
    inside quotes. So lines are counted for both cases, within each split; the
    quotes of a file's earlier splits then tell which count holds. No task holds
    more than a split, and only one row per split is summed over a file. A quote
    that is never closed takes the lines up to the next quote into its field.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("odd"),
        )
    )
    split = ["source_file", "split"]
    so_far = Window.partitionBy(*split).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    # 1 if the line starts inside quotes, provided that its split starts outside; a line starts a record if it starts outside.
    inside = raw.withColumn("inside", (F.sum("odd").over(so_far) - F.col("odd")) % 2)
    counted = inside.withColumns({"starts": F.sum(1 - F.col("inside")).over(so_far), "starts_if_inside": F.sum("inside").over(so_far)})
    sums = counted.groupBy(*split).agg(F.sum("odd").alias("odd"), F.max("starts").alias("starts"), F.max("starts_if_inside").alias("starts_if_inside"))
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    opened = sums.withColumn("opened", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    own = F.when(F.col("opened") == 0, F.col("starts")).otherwise(F.col("starts_if_inside"))
    begins = opened.select(*split, "opened", F.coalesce(F.sum(own).over(earlier), F.lit(0)).alias("before"))

    lines = counted.join(begins, split).withColumn("continued", F.col("inside") != F.col("opened"))
    number = F.col("before") + F.when(F.col("opened") == 0, F.col("starts")).otherwise(F.col("starts_if_inside"))
    numbered = lines.select("source_file", number.alias("line_no"), "landed_at", "split", "place", "value", (F.col("continued") | (F.col("odd") == 1)).alias("part"))
    whole = numbered.where("not part").select("source_file", "line_no", "landed_at", "value")
    parts = F.sort_array(F.collect_list(F.struct("split", "place", "value")))
    joined = numbered.where("part").groupBy("source_file", "line_no").agg(F.first("landed_at").alias("landed_at"), F.array_join(parts["value"], "\n").alias("value"))
    records = whole.unionByName(joined).withColumn("value", F.regexp_replace("value", r"\r\z", ""))
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in EXPORT_FIELDS])
    fields = F.from_csv("value", schema.simpleString()[7:-1].replace(":", " "), {"escape": '"'})
    data = records.where((F.col("line_no") > 1) & (F.col("value") != "")).withColumn("fields", fields)
    return data.select("source_file", "line_no", "landed_at", "fields.*")
