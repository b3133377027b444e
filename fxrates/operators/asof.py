"""As-of lookup: the latest tick of a currency at or before an instant.

Spark has no native as-of join, and ordering a whole currency in one window
would put a busy currency in one task. The lookup is split by UTC hour
instead, and every window is bounded:

1. inside each (currency, hour), events and ticks are ordered together and
   each event takes the last tick at or before it (a tick at the same
   instant counts);
2. for an event with no earlier tick in its hour, the last tick of the
   nearest earlier hour comes from one row per (currency, hour) that has
   ticks (the hour's last tick, read off the same window), ordered along
   the currency. That window holds one row per hour of the calendar, not
   one per tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxrates.functions import utc_hour


def latest_at_or_before(
    events: DataFrame,
    ticks: DataFrame,
    at: str,
    key: list[str],
) -> DataFrame:
    """Attach stored_rate and stored_at, the latest tick at or before ``events[at]``.

    ``events`` needs ``currency``, the instant column ``at`` and the columns
    in ``key`` that identify an event; ``ticks`` needs currency, timestamp
    and a non-NULL rate, with one tick per (currency, timestamp). Events with
    no earlier tick are dropped. Events and ticks go through one window over
    (currency, UTC hour); both the in-hour answer and each hour's last tick
    come from that window, so the ticks are read once.
    """
    # The instant goes through the window as ``_t`` alone: a column that only events
    # have would keep the two uses of the window from sharing one shuffle.
    ids = [c for c in dict.fromkeys([*key, "currency"]) if c != at]
    ev = events.withColumn("_hour", utc_hour(F.col(at)))
    ev_rows = ev.select(*ids, F.col(at).alias("_t"), "_hour", F.lit(1).alias("_kind"))
    for c in ids:
        ev_rows = ev_rows.where(F.col(c).isNotNull())
    tk_rows = ticks.select(
        "currency",
        F.col("timestamp").alias("_t"),
        utc_hour(F.col("timestamp")).alias("_hour"),
        F.col("rate").alias("_rate"),
        F.lit(0).alias("_kind"),
    )
    # The explicit hour filter matches what the joins below infer, so both
    # uses of the window share one plan and the ticks are shuffled once.
    both = ev_rows.unionByName(tk_rows, allowMissingColumns=True).where(
        F.col("_hour").isNotNull() & F.col("currency").isNotNull()
    )
    hour = Window.partitionBy("currency", "_hour")
    upto = hour.orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    tick_t = F.when(F.col("_kind") == 0, F.col("_t"))
    tick_rate = F.when(F.col("_kind") == 0, F.col("_rate"))
    win = both.select(
        *ids,
        "_hour",
        "_kind",
        "_t",
        F.last(tick_t, ignorenulls=True).over(upto).alias("_in_ts"),
        F.last(tick_rate, ignorenulls=True).over(upto).alias("_in_rate"),
        F.max(tick_t).over(hour).alias("_last_ts"),
    )
    same_hour = win.where(F.col("_kind") == 1).drop("_kind", "_last_ts")
    same_hour = same_hour.withColumnRenamed("_t", at) if at in key else same_hour.drop("_t")
    summaries = win.where((F.col("_kind") == 0) & (F.col("_t") == F.col("_last_ts"))).select(
        "currency", "_hour", F.col("_t").alias("last_ts"), F.col("_in_rate").alias("last_rate"),
        F.lit(1).alias("_k"),
    )
    event_hours = ev.select("currency", "_hour").distinct().withColumn("_k", F.lit(0))
    along = Window.partitionBy("currency").orderBy("_hour", "_k").rowsBetween(
        Window.unboundedPreceding, 0
    )
    earlier = event_hours.unionByName(summaries, allowMissingColumns=True).select(
        "currency",
        "_hour",
        "_k",
        F.last("last_ts", ignorenulls=True).over(along).alias("_out_ts"),
        F.last("last_rate", ignorenulls=True).over(along).alias("_out_rate"),
    ).where(F.col("_k") == 0).drop("_k")
    joined = ev.join(same_hour, list(dict.fromkeys([*key, "currency", "_hour"]))).join(
        earlier, ["currency", "_hour"], "left"
    )
    stored_at = F.coalesce("_in_ts", "_out_ts")
    stored_rate = F.when(F.col("_in_ts").isNotNull(), F.col("_in_rate")).otherwise(F.col("_out_rate"))
    out = joined.withColumn("stored_rate", stored_rate).withColumn("stored_at", stored_at)
    return out.where(F.col("stored_at").isNotNull()).drop(
        "_hour", "_in_ts", "_in_rate", "_out_ts", "_out_rate"
    )


def with_latest(rows: DataFrame, ticks: DataFrame, at: str) -> DataFrame:
    """Every row of ``rows`` with stored_rate and stored_at, the latest tick at or before ``rows[at]``.

    Repeated rows all stay, and so do rows without currency, instant or an
    earlier tick, with NULLs. Each distinct (currency, instant) is looked up
    once. Rows that cannot match skip the join, so they never pile up in one task.
    """
    complete = F.col("currency").isNotNull() & F.col(at).isNotNull()
    keys = rows.where(complete).select("currency", at).distinct()
    found = latest_at_or_before(keys, ticks, at, [at])
    return rows.where(complete).join(found, ["currency", at], "left").unionByName(
        rows.where(~complete), allowMissingColumns=True
    )
