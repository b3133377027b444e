"""fxrates: currency-rate time series on Spark.

Decode provider JSON into typed ticks, keep a deduplicated date-partitioned
Parquet tick store, fit per-currency linear trends and forecast them, profile
the store and reconcile it against an independent feed. Every operation is a
function from DataFrames to a DataFrame, usable in batch and in Structured
Streaming.
"""

__version__ = "0.1.0"
