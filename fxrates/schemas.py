"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A tick: one quote of one currency against USD at one instant.
TICK = StructType(
    [
        StructField("seq", LongType()),
        StructField("currency", StringType()),
        StructField("rate", DoubleType()),
        StructField("timestamp", TimestampType()),
        StructField("date", DateType()),
    ]
)
TICK_COLUMNS = ["currency", "rate", "timestamp", "date", "seq"]

# Landed responses of the primary provider.
QUOTE_PAYLOAD = StructType(
    [
        StructField("seq", LongType()),
        StructField("received_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

# Snapshots of the second provider.
COMPARISON_PAYLOAD = StructType(
    [
        StructField("seq", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

# Stored forecasts, one row per (run_date, date, currency).
FORECAST = StructType(
    [
        StructField("run_date", DateType()),
        StructField("date", DateType()),
        StructField("currency", StringType()),
        StructField("forecasted_rate", DoubleType()),
    ]
)
FORECAST_COLUMNS = ["run_date", "date", "currency", "forecasted_rate"]

WATCHLIST = StructType(
    [
        StructField("currency", StringType()),
        StructField("position", IntegerType()),
    ]
)

# Refused payloads and entries.
REJECTED = StructType(
    [
        StructField("seq", LongType()),
        StructField("currency", StringType()),
        StructField("reason", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "rate_ticks": TICK,
    "quote_payloads": QUOTE_PAYLOAD,
    "comparison_payloads": COMPARISON_PAYLOAD,
    "forecast_store": FORECAST,
    "watchlist": WATCHLIST,
}


def _fields(spec: str) -> StructType:
    types = {
        "string": StringType(), "double": DoubleType(), "bigint": LongType(),
        "int": IntegerType(), "date": DateType(), "timestamp": TimestampType(),
    }
    cols = [c.strip().split() for c in spec.split(",")]
    return StructType([StructField(n, types[t]) for n, t in cols])


# Daily bars table (partitioned by date).
DAILY_BARS = _fields(
    "currency string, open double, high double, low double, close double, "
    "mean_rate double, ticks bigint, date date"
)

# Latest-rate table (partitioned by a hash bucket of the code).
LATEST_RATES = _fields(
    "currency string, rate double, timestamp timestamp, seq bigint, date date, bucket int"
)

# Reconciliation rows.
RECONCILED = _fields(
    "seq bigint, fetched_at timestamp, currency string, feed_rate double, "
    "stored_rate double, stored_at timestamp, age_seconds bigint, difference double, "
    "rel_difference double"
)
