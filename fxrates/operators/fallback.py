"""One daily rate table out of two providers, by precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.functions import utc_day


def daily_rates_with_fallback(usable: DataFrame, feed: DataFrame, base: str = "USD") -> DataFrame:
    """currency, date, rate and source ('store' or 'feed') for every day that either side quotes.

    The store's rate is that of the day's latest tick, the feed's that of the
    day's latest snapshot; zero rates count on neither side. The feed only fills
    days that the store lacks, so new snapshots never change a stored rate.
    """
    stored = usable.where(F.col("rate") != 0).groupBy("currency", "date").agg(F.max_by("rate", "timestamp").alias("stored"))
    quoted = feed.where((F.col("rate") != 0) & (F.col("currency") != base))
    fed = quoted.groupBy("currency", utc_day(F.col("fetched_at")).alias("date")).agg(
        F.max_by("rate", F.struct("fetched_at", "seq")).alias("fed")
    )
    return stored.join(fed, ["currency", "date"], "full_outer").select(
        "currency",
        "date",
        F.coalesce("stored", "fed").alias("rate"),
        F.when(F.col("stored").isNotNull(), "store").otherwise("feed").alias("source"),
    )
