"""Quote versions: keep the last arrival of each quote, audit the others.

A quote is identified by its exact ``(currency, timestamp)``; NULLs group as
values. All versions are resolved with grouped aggregates rather than
windows, so partial aggregation collapses repeats before the shuffle and a
key with very many rows (for instance a NULL timestamp) never lands in one
task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxrates.functions import is_finite, utc_day

KEY = ["currency", "timestamp"]
TICK_COLUMNS = ["currency", "rate", "timestamp", "date", "seq"]
SEQ_BUCKET = 1 << 16


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One row per exact (currency, timestamp): the one with the highest seq.

    Rows sharing a seq are identical copies, so taking each column from the
    highest-seq row separately (``max_by``, which keeps a NULL value) gives
    one consistent row; these aggregates run hash-based with partial
    aggregation before the shuffle. All columns come back unchanged,
    including NULL, NaN and zero rates.
    """
    newest = ticks.groupBy(*KEY).agg(
        F.max_by("rate", "seq").alias("rate"),
        F.max_by("date", "seq").alias("date"),
        F.max("seq").alias("seq"),
    )
    return newest.select("currency", "rate", "timestamp", "date", "seq")


def usable_ticks(ticks: DataFrame, compacted: bool = False) -> DataFrame:
    """Last version of each quote, kept when it can be used for analysis.

    Versions are resolved first, so a NaN correction hides the value it
    replaced. Rows with a NULL currency or timestamp can never be usable and
    are dropped before the shuffle. ``compacted=True`` declares that the
    input already holds one version per quote (a store written by
    :func:`fxrates.sources.store.upsert_ticks` or ``compact_store``), which
    skips the dedupe shuffle.
    """
    keyed = ticks.where(F.col("currency").isNotNull() & F.col("timestamp").isNotNull())
    latest = keyed if compacted else dedupe_ticks(keyed)
    return latest.select(*TICK_COLUMNS).where(
        F.col("date").isNotNull() & is_finite(F.col("rate"))
    )


def versions_of(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """The rows of ``ticks`` that are versions of one of ``quotes``; NULLs match nothing.

    Rows from other UTC days than the quotes' own are dropped first, by a table
    no longer than the calendar, so that few quotes never shuffle a whole store.
    """
    day = utc_day(F.col("timestamp"))
    days = quotes.select(day.alias("_day")).distinct()
    near = ticks.withColumn("_day", day).join(F.broadcast(days), "_day", "left_semi").drop("_day")
    return near.join(quotes.select(*KEY).distinct(), KEY, "left_semi")


def usable_ticks_of_days(ticks: DataFrame, days: list) -> DataFrame:
    """:func:`usable_ticks` filed under one of ``days``.

    Only quotes with a version filed on such a day are resolved; their other
    versions count wherever they are filed.
    """
    filed = F.col("date").isin(days)
    return usable_ticks(versions_of(ticks, ticks.where(filed).select(*KEY))).where(filed)


def drop_exact_repeats(ticks: DataFrame) -> DataFrame:
    """Rows that are equal in every column collapse to one."""
    return ticks.select("seq", "currency", "rate", "timestamp", "date").dropDuplicates()


def superseded_ticks(ticks: DataFrame) -> DataFrame:
    """Every stored version replaced by a later arrival of the same quote.

    Returns currency, timestamp, old_seq, old_rate, new_seq, new_rate and
    change = new_rate - old_rate (NULL or NaN when a rate is).
    """
    # seq is never NULL in a store; saying so here also lets both uses of
    # ``rows`` plan alike, so the distinct rows are shuffled once.
    rows = drop_exact_repeats(ticks.where(F.col("seq").isNotNull()))
    winners = rows.groupBy(*KEY).agg(
        F.max("seq").alias("new_seq"),
        F.max_by("rate", "seq").alias("new_rate"),
        F.count("*").alias("versions"),
    ).where(F.col("versions") > 1)
    w = winners.select(
        F.col("currency").alias("w_currency"),
        F.col("timestamp").alias("w_timestamp"),
        "new_seq",
        "new_rate",
    )
    joined = rows.join(
        w,
        F.col("currency").eqNullSafe(F.col("w_currency"))
        & F.col("timestamp").eqNullSafe(F.col("w_timestamp")),
    ).where(F.col("seq") != F.col("new_seq"))
    return joined.select(
        "currency",
        "timestamp",
        F.col("seq").alias("old_seq"),
        F.col("rate").alias("old_rate"),
        "new_seq",
        "new_rate",
        (F.col("new_rate") - F.col("rate")).alias("change"),
    )


def out_of_order_ticks(ticks: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Ticks that landed after a newer quote of the same currency had landed.

    For each row, the latest timestamp among same-currency rows with a smaller
    seq is a prefix maximum in seq order. It is computed in three levels so no
    currency is ever ordered in one task: inside fixed-width seq buckets (at
    most ``bucket`` rows each), over the buckets of a region (at most ``bucket``
    summary rows) and over the regions.
    """
    rows = drop_exact_repeats(
        ticks.where(F.col("currency").isNotNull() & F.col("timestamp").isNotNull())
    ).withColumn("bucket", F.floor(F.col("seq") / bucket)).where(F.col("bucket").isNotNull())
    inside = Window.partitionBy("currency", "bucket").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = rows.withColumn("max_before_in_bucket", F.max("timestamp").over(inside))
    summary = rows.groupBy("currency", "bucket").agg(F.max("timestamp").alias("bucket_max"))
    summary = summary.withColumn("region", F.floor(F.col("bucket") / bucket))
    regions = summary.groupBy("currency", "region").agg(F.max("bucket_max").alias("region_max"))
    along = Window.partitionBy("currency").orderBy("region").rowsBetween(Window.unboundedPreceding, -1)
    regions = regions.select("currency", "region", F.max("region_max").over(along).alias("max_before_region"))
    earlier = Window.partitionBy("currency", "region").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary = summary.withColumn("max_in_region", F.max("bucket_max").over(earlier))
    summary = summary.join(regions, ["currency", "region"]).select(
        "currency", "bucket", F.greatest("max_in_region", "max_before_region").alias("max_before_bucket")
    )
    joined = rows.join(summary, ["currency", "bucket"])
    before = F.greatest("max_before_in_bucket", "max_before_bucket")
    lag = F.unix_seconds(before) - F.unix_seconds(F.col("timestamp"))
    return joined.where(before > F.col("timestamp")).select(
        "seq", "currency", "timestamp", "rate", lag.cast("bigint").alias("lag_seconds")
    )
