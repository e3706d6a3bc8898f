"""Fixed schemas of the library's tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column order of a headerless incident CSV line.
INCIDENT_COLUMNS = [
    "incident_id",
    "incident_type",
    "vin_number",
    "make",
    "model",
    "year",
    "incident_date",
    "description",
]

INCIDENTS = StructType(
    [
        StructField("incident_id", LongType()),
        StructField("incident_type", StringType()),
        StructField("vin_number", StringType()),
        StructField("make", StringType()),
        StructField("model", StringType()),
        StructField("year", IntegerType()),
        StructField("incident_date", DateType()),
        StructField("description", StringType()),
    ]
)

INCIDENT_LINES = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("line", StringType(), False),
    ]
)

SNAPSHOTS = StructType(
    [
        StructField("source", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

RATES = StructType(
    [
        StructField("currency", StringType()),
        StructField("code", StringType()),
        StructField("rate", DoubleType()),
        StructField("date", DateType()),
        StructField("name", StringType()),
    ]
)

NORMALIZED_RATES = StructType(
    [
        StructField("source", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("currency", StringType()),
        StructField("code", StringType()),
        StructField("rate", DoubleType()),
        StructField("date", DateType()),
        StructField("name", StringType()),
    ]
)

QUOTES = StructType(
    [
        StructField("currency", StringType()),
        StructField("code", StringType()),
        StructField("rate", DoubleType()),
        StructField("date", DateType()),
        StructField("name", StringType()),
        StructField("quoted_at", TimestampType()),
        StructField("quote_id", LongType()),
        StructField("source", StringType()),
        StructField("received_at", TimestampType()),
    ]
)

CURRENCIES = StructType(
    [
        StructField("code", StringType()),
        StructField("currency", StringType()),
        StructField("name", StringType()),
        StructField("numeric_code", IntegerType()),
        StructField("minor_units", IntegerType()),
        StructField("peg_code", StringType()),
    ]
)

FEED_ENDPOINTS = StructType(
    [
        StructField("endpoint_id", LongType()),
        StructField("url", StringType()),
        StructField("provider", StringType()),
        StructField("base_code", StringType()),
        StructField("active", BooleanType()),
        StructField("added_on", DateType()),
    ]
)

QUOTE_COLUMNS = [f.name for f in QUOTES.fields]
