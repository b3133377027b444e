"""Store profiling and reconciliation against the second provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxrates.operators.asof import latest_at_or_before


def store_profile(ticks: DataFrame) -> DataFrame:
    """total_records and exact distinct dates and currencies, NULL counting as a value."""
    def distinct_with_null(c: str):
        has_null = F.coalesce(F.max(F.col(c).isNull().cast("long")), F.lit(0))
        return (F.count_distinct(c) + has_null).cast("bigint")

    return ticks.agg(
        F.count("*").alias("total_records"),
        distinct_with_null("date").alias("unique_dates"),
        distinct_with_null("currency").alias("unique_currencies"),
    )


def approx_store_profile(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and HyperLogLog++ estimates of distinct quotes, currencies, dates."""
    quote = F.when(
        F.col("currency").isNotNull() & F.col("timestamp").isNotNull(),
        F.struct("currency", "timestamp"),
    )
    return ticks.agg(
        F.count("*").alias("total_records"),
        F.approx_count_distinct(quote, rsd).alias("distinct_quotes"),
        F.approx_count_distinct("currency", rsd).alias("distinct_currencies"),
        F.approx_count_distinct("date", rsd).alias("distinct_dates"),
    )


def distinct_currencies(ticks: DataFrame) -> DataFrame:
    """Every currency value present, exact, NULL included."""
    return ticks.select("currency").distinct()


def recent_ticks(ticks: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest ticks (currency, rate, timestamp), repeats counted."""
    ordered = ticks.orderBy(
        F.col("timestamp").desc_nulls_last(),
        F.col("currency").asc_nulls_last(),
        F.col("seq").desc(),
    )
    return ordered.limit(n).select("currency", "rate", "timestamp")


def filter_currencies(ticks: DataFrame, codes: DataFrame) -> DataFrame:
    """Ticks whose currency equals one of ``codes.currency`` exactly."""
    return ticks.join(codes.select("currency"), "currency", "left_semi").select(
        "seq", "currency", "rate", "timestamp", "date"
    )


def latest_per_currency(usable: DataFrame) -> DataFrame:
    """The newest usable tick of each currency (all five columns).

    Timestamps are unique within a currency after versions are resolved, so
    each column is taken from the newest tick by its own hash-aggregated
    ``max_by``; partial aggregation keeps a busy currency cheap.
    """
    latest = usable.groupBy("currency").agg(
        F.max_by("rate", "timestamp").alias("rate"),
        F.max("timestamp").alias("timestamp"),
        F.max_by("date", "timestamp").alias("date"),
        F.max_by("seq", "timestamp").alias("seq"),
    )
    return latest.select("currency", "rate", "timestamp", "date", "seq")


def stale_currencies(usable: DataFrame, threshold_hours: float = 24) -> DataFrame:
    """Currencies whose newest quote lags the store's newest by over ``threshold_hours``."""
    latest = latest_per_currency(usable)
    # One row per currency: a single-partition window over it is cheap, while
    # a scalar subquery would recompute the latest ticks from the store.
    store_max = F.max("timestamp").over(Window.partitionBy())
    lag = (F.unix_micros(store_max) - F.unix_micros("timestamp")) / 3.6e9
    return latest.select(
        "currency", F.col("timestamp").alias("last_timestamp"), lag.alias("lag_hours")
    ).where(F.col("lag_hours") > threshold_hours)


def latest_snapshot(feed: DataFrame) -> DataFrame:
    """Entries of the newest decodable snapshot (greatest fetched_at, then seq)."""
    newest = feed.agg(F.max(F.struct("fetched_at", "seq")).alias("v")).select("v.seq")
    return feed.where(F.col("seq") == newest.scalar())


def coverage_counts(feed: DataFrame, usable: DataFrame) -> DataFrame:
    """Number of currencies in the latest snapshot and in the store."""
    feed_count = latest_snapshot(feed).agg(F.count("*")).scalar()
    return latest_per_currency(usable).agg(
        F.count("*").alias("store_currencies")
    ).select(
        F.coalesce(feed_count, F.lit(0)).cast("bigint").alias("feed_currencies"),
        "store_currencies",
    )


def coverage_diff(feed: DataFrame, usable: DataFrame) -> DataFrame:
    """Codes carried by only one side: 'feed_only' or 'store_only'."""
    feed_codes = latest_snapshot(feed).where(F.col("rate").isNotNull()).select(
        "currency", F.lit(True).alias("in_feed")
    )
    store_codes = latest_per_currency(usable).select("currency", F.lit(True).alias("in_store"))
    both = feed_codes.join(store_codes, "currency", "full_outer")
    return both.where(F.col("in_feed").isNull() | F.col("in_store").isNull()).select(
        "currency",
        F.when(F.col("in_feed").isNotNull(), F.lit("feed_only"))
        .otherwise(F.lit("store_only"))
        .alias("side"),
    )


def watchlist_rates(watchlist: DataFrame, feed: DataFrame, usable: DataFrame) -> DataFrame:
    """Each watchlist currency's rate in the latest snapshot and in the store (0.0 if absent)."""
    return _lookup(watchlist, feed, usable).select(
        "currency",
        "position",
        F.coalesce("feed_raw", F.lit(0.0)).alias("feed_rate"),
        F.coalesce("stored_raw", F.lit(0.0)).alias("stored_rate"),
    )


def _lookup(watchlist: DataFrame, feed: DataFrame, usable: DataFrame) -> DataFrame:
    snap = latest_snapshot(feed).select("currency", F.col("rate").alias("feed_raw"))
    store = latest_per_currency(usable).select("currency", F.col("rate").alias("stored_raw"))
    return (
        watchlist.select("currency", F.col("position").cast("int"))
        .join(snap, "currency", "left")
        .join(store, "currency", "left")
    )


def reconcile(watchlist: DataFrame, feed: DataFrame, usable: DataFrame) -> DataFrame:
    """Watchlist reconciliation with difference and a status telling the cases apart."""
    rows = _lookup(watchlist, feed, usable)
    f = F.coalesce("feed_raw", F.lit(0.0))
    s = F.coalesce("stored_raw", F.lit(0.0))
    has_f = F.col("feed_raw").isNotNull()
    has_s = F.col("stored_raw").isNotNull()
    both_nonzero = (f != 0) & (s != 0)
    status = (
        F.when(~has_f & ~has_s, "missing_in_both")
        .when(~has_f, "missing_in_feed")
        .when(~has_s, "missing_in_store")
        .when(both_nonzero, "compared")
        .otherwise("zero_rate")
    )
    return rows.select(
        "currency",
        "position",
        f.alias("feed_rate"),
        s.alias("stored_rate"),
        F.when(both_nonzero, F.abs(f - s)).otherwise(F.lit(0.0)).alias("difference"),
        status.alias("status"),
    )


RECONCILE_COLUMNS = [
    "seq", "fetched_at", "currency", "feed_rate", "stored_rate", "stored_at",
    "age_seconds", "difference", "rel_difference",
]


def reconcile_history(feed: DataFrame, usable: DataFrame) -> DataFrame:
    """Every snapshot entry against the latest non-zero usable tick at or before fetch time."""
    entries = feed.where(F.col("rate").isNotNull() & (F.col("rate") != 0)).select(
        "seq", "fetched_at", "currency", F.col("rate").alias("feed_rate")
    )
    ticks = usable.where(F.col("rate") != 0).select("currency", "timestamp", "rate")
    matched = latest_at_or_before(entries, ticks, "fetched_at", ["seq", "currency"])
    diff = F.abs(F.col("feed_rate") - F.col("stored_rate"))
    age = F.floor(
        (F.unix_micros("fetched_at") - F.unix_micros("stored_at")) / F.lit(1_000_000)
    ).cast("bigint")
    return matched.select(
        "seq", "fetched_at", "currency", "feed_rate", "stored_rate", "stored_at",
        age.alias("age_seconds"),
        diff.alias("difference"),
        (diff / F.abs("stored_rate")).alias("rel_difference"),
    )


def feed_disagreement_summary(history: DataFrame) -> DataFrame:
    """Per currency, how far the feed disagrees with the store over all snapshots."""
    return history.groupBy("currency").agg(
        F.count("*").alias("snapshots"),
        F.avg("rel_difference").alias("mean_rel"),
        F.max("rel_difference").alias("max_rel"),
        F.avg((F.col("rel_difference") > 0.01).cast("double")).alias("share_over_1pct"),
        F.avg("age_seconds").alias("mean_age_seconds"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
