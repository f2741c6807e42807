"""Declared schemas of the sales star and the raw export lines.

The fact is schema-on-write: every reader applies ``FACT_SCHEMA`` instead of
inferring types, so money stays exact decimal and a drifting file fails fast.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
CREDIT = T.DecimalType(10, 2)
DEALER_MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 1)
MARGIN = T.DecimalType(6, 4)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), False),
        T.StructField("sale_date", T.DateType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("quarter", T.StringType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("region", T.StringType(), False),
        T.StructField("brand", T.StringType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("vehicle_type", T.StringType(), False),
        T.StructField("sale_price_usd", MONEY, False),
        T.StructField("electric_range_miles", T.IntegerType(), False),
        T.StructField("charging_type", T.StringType(), False),
        T.StructField("customer_segment", T.StringType(), False),
        T.StructField("incentive_applied", T.BooleanType(), False),
        T.StructField("federal_tax_credit", CREDIT, False),
        T.StructField("net_price_usd", MONEY, False),
        T.StructField("satisfaction_score", RATING, True),
        T.StructField("dealer_margin_pct", MARGIN, False),
        T.StructField("dealer_revenue_usd", DEALER_MONEY, False),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# The 19 fields of an export line, in file order: the fact minus created_at.
EXPORT_FIELDS = FACT_COLUMNS[:19]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
    + [T.StructField(name, T.StringType(), True) for name in EXPORT_FIELDS]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.IntegerType(), False),
        T.StructField("region_name", T.StringType(), False),
        T.StructField("state_code", T.StringType(), True),
        T.StructField("timezone", T.StringType(), True),
        T.StructField("census_region", T.StringType(), True),
    ]
)

# Declared character limits of the fact's text columns.
TEXT_LIMITS = {
    "transaction_id": 10,
    "region": 50,
    "brand": 50,
    "model": 60,
    "vehicle_type": 10,
    "charging_type": 30,
    "customer_segment": 20,
}

# Category domains named by the fact's documentation (not enforced on load).
VEHICLE_TYPES = ("BEV", "PHEV", "HEV")
CHARGING_TYPES = ("DC Fast", "Level 2", "Both", "N/A")
CUSTOMER_SEGMENTS = ("Individual", "Fleet", "Commercial", "Government")
TAX_CREDITS = (0, 3750, 7500)

# The fifteen states seeded into the region dimension by the original script:
# (name, state code, time zone, census region).  California's zone is written
# as America/Los_Angeles, the valid IANA name.
DEFAULT_REGIONS = [
    ("California", "CA", "America/Los_Angeles", "West"),
    ("Texas", "TX", "America/Chicago", "South"),
    ("Florida", "FL", "America/New_York", "South"),
    ("New York", "NY", "America/New_York", "Northeast"),
    ("Washington", "WA", "America/Los_Angeles", "West"),
    ("Colorado", "CO", "America/Denver", "West"),
    ("Oregon", "OR", "America/Los_Angeles", "West"),
    ("Nevada", "NV", "America/Los_Angeles", "West"),
    ("Arizona", "AZ", "America/Phoenix", "West"),
    ("Georgia", "GA", "America/New_York", "South"),
    ("Illinois", "IL", "America/Chicago", "Midwest"),
    ("Massachusetts", "MA", "America/New_York", "Northeast"),
    ("Virginia", "VA", "America/New_York", "South"),
    ("Michigan", "MI", "America/Detroit", "Midwest"),
    ("Ohio", "OH", "America/New_York", "Midwest"),
]
