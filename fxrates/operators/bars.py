"""Bars, resampling and returns over usable ticks.

Inputs are usable ticks (see :func:`fxrates.operators.versions.usable_ticks`).
Tick-level work is grouped by (currency, day) or (currency, hour) so a busy
currency is spread over many tasks; windows that run along a whole currency
only ever see one summary row per day or hour, whose count is bounded by the
calendar rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxrates.functions import utc_hour


def daily_ohlc(usable: DataFrame) -> DataFrame:
    """Open, high, low, close, mean and count per (currency, stored date)."""
    return usable.groupBy("currency", "date").agg(
        F.min_by("rate", "timestamp").alias("open"),
        F.max("rate").alias("high"),
        F.min("rate").alias("low"),
        F.max_by("rate", "timestamp").alias("close"),
        F.avg("rate").alias("mean_rate"),
        F.count("*").alias("ticks"),
    )


def daily_closes(usable: DataFrame) -> DataFrame:
    """Rate of the latest tick of each (currency, stored date)."""
    return usable.groupBy("currency", "date").agg(
        F.max_by("rate", "timestamp").alias("close")
    )


def daily_means(usable: DataFrame) -> DataFrame:
    """Mean rate of each (currency, stored date): the realised daily rate."""
    return usable.groupBy("currency", "date").agg(F.avg("rate").alias("realised"))


def hourly_last_rate(usable: DataFrame) -> DataFrame:
    """Last quote of every UTC hour that has one, per currency."""
    return usable.groupBy("currency", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.max_by("rate", "timestamp").alias("rate"),
        F.max("timestamp").alias("last_timestamp"),
        F.count("*").alias("ticks"),
    )


def missing_hours(usable: DataFrame) -> DataFrame:
    """UTC hours without a quote between each currency's first and last quote."""
    hours = usable.select("currency", utc_hour(F.col("timestamp")).alias("hour")).where(
        F.col("hour").isNotNull()
    )
    present = hours.distinct()
    span = hours.groupBy("currency").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last")
    )
    grid = span.select(
        "currency",
        F.explode(
            F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))
        ).alias("hour"),
    )
    return grid.join(present, ["currency", "hour"], "left_anti")


def monthly_average(usable: DataFrame) -> DataFrame:
    """Mean, min, max and count per (currency, calendar month of stored date)."""
    return usable.groupBy("currency", F.trunc("date", "month").alias("month")).agg(
        F.avg("rate").alias("mean_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.count("*").alias("ticks"),
    )


def rate_quantiles(usable: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per (currency, month)."""
    q = F.percentile_approx("rate", [0.05, 0.5, 0.95], accuracy)
    return (
        usable.groupBy("currency", F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("ticks"), q.alias("q"))
        .select(
            "currency",
            "month",
            "ticks",
            F.col("q")[0].alias("p05"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p95"),
        )
    )


def daily_close_filled(closes: DataFrame) -> DataFrame:
    """Every calendar day from a currency's first to last close, gaps carried forward."""
    span = closes.groupBy("currency").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    grid = span.select("currency", F.explode(F.sequence("first", "last")).alias("date"))
    dense = grid.join(closes, ["currency", "date"], "left")
    w = Window.partitionBy("currency").orderBy("date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return dense.select(
        "currency",
        "date",
        F.last("close", ignorenulls=True).over(w).alias("close"),
        F.col("close").isNull().alias("filled"),
    )


def _day_number(col: str = "date"):
    return F.unix_date(F.col(col))


def moving_average_close(closes: DataFrame, days: int = 7) -> DataFrame:
    """Mean of the closes dated within the ``days`` calendar days ending each date."""
    w = Window.partitionBy("currency").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    return closes.select(
        "currency",
        "date",
        F.count("close").over(w).alias("n"),
        F.avg("close").over(w).alias("ma7"),
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Change of each close against the preceding date that has one."""
    w = Window.partitionBy("currency").orderBy("date")
    prev = closes.select(
        "currency",
        "date",
        "close",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("close").over(w).alias("prev_close"),
    ).where(F.col("prev_date").isNotNull())
    return prev.withColumn(
        "pct_change",
        F.when(
            F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1
        ),
    )


def daily_log_returns(closes: DataFrame) -> DataFrame:
    """Natural-log return of each positive close against the preceding positive close."""
    positive = closes.where(F.col("close") > 0)
    w = Window.partitionBy("currency").orderBy("date")
    return positive.select(
        "currency",
        "date",
        F.ln(F.col("close") / F.lag("close").over(w)).alias("r"),
    ).where(F.col("r").isNotNull())


def rolling_volatility(closes: DataFrame, days: int = 30) -> DataFrame:
    """Sample standard deviation of daily log returns over a trailing window."""
    returns = daily_log_returns(closes)
    w = Window.partitionBy("currency").orderBy(_day_number()).rangeBetween(-(days - 1), 0)
    n = F.count("r").over(w)
    return returns.select(
        "currency",
        "date",
        n.alias("n"),
        F.when(n >= 2, F.stddev_samp("r").over(w)).alias("volatility"),
    )


def top_daily_movers(returns: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest absolute daily changes of each date."""
    w = Window.partitionBy("date").orderBy(F.abs("pct_change").desc(), "currency")
    ranked = returns.where(F.col("pct_change").isNotNull()).select(
        "date", "currency", "pct_change", F.row_number().over(w).alias("rank")
    )
    return ranked.where(F.col("rank") <= k).select(
        "date", F.col("rank").cast("int"), "currency", "pct_change"
    )


def ewma_daily_close(closes: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially weighted mean of each currency's closes in date order.

    s_1 = close_1 and s_k = alpha * close_k + (1 - alpha) * s_(k-1), folded over
    a currency's daily closes (one value per day, so bounded by the calendar).
    """
    days = F.sort_array(F.collect_list(F.struct("date", "close")))
    series = closes.groupBy("currency").agg(days.alias("days"))

    def smooth(done: Column, day: Column) -> Column:
        value = alpha * day["close"] + (1 - alpha) * F.element_at(done, -1)
        return F.concat(done, F.array(F.when(F.size(done) == 0, day["close"]).otherwise(value)))

    means = F.aggregate("days", F.array().cast("array<double>"), smooth)
    return series.select("currency", F.explode(F.arrays_zip("days", means.alias("means"))).alias("d")).select(
        "currency", "d.days.date", "d.days.close", F.col("d.means").alias("ewma")
    )


def tick_returns(usable: DataFrame) -> DataFrame:
    """Log return of every positive tick against the previous one of its currency.

    Ticks are ordered inside each (currency, UTC hour) by a window, which
    gives the previous tick for all but the first tick of an hour. For those,
    only the first and last tick of every hour are ordered along the
    currency (at most two rows per hour, so bounded by the calendar, not by
    the data), where the row before an hour's first tick is the last tick of
    the nearest earlier hour. The two results are unioned, so the ticks are
    scanned and deduplicated once.
    """
    ticks = usable.where(F.col("rate") > 0).select(
        "currency", "timestamp", "rate", utc_hour(F.col("timestamp")).alias("hour")
    )
    inside = Window.partitionBy("currency", "hour").orderBy("timestamp")
    ordered = ticks.select(
        "currency",
        "timestamp",
        "rate",
        F.lag("timestamp").over(inside).alias("prev_ts_in"),
        F.lag("rate").over(inside).alias("prev_rate_in"),
        F.lead("timestamp").over(inside).alias("next_ts_in"),
    )
    within = ordered.where(F.col("prev_ts_in").isNotNull()).select(
        "currency",
        "timestamp",
        "rate",
        F.col("prev_ts_in").alias("prev_timestamp"),
        F.col("prev_rate_in").alias("prev_rate"),
    )
    along = Window.partitionBy("currency").orderBy("timestamp")
    edges = ordered.where(F.col("prev_ts_in").isNull() | F.col("next_ts_in").isNull())
    across = edges.select(
        "currency",
        "timestamp",
        "rate",
        "prev_ts_in",
        F.lag("timestamp").over(along).alias("prev_timestamp"),
        F.lag("rate").over(along).alias("prev_rate"),
    ).where(F.col("prev_ts_in").isNull() & F.col("prev_timestamp").isNotNull()).drop("prev_ts_in")
    out = within.unionByName(across)
    return out.select(
        "*",
        F.ln(F.col("rate") / F.col("prev_rate")).alias("log_return"),
        (F.unix_seconds("timestamp") - F.unix_seconds("prev_timestamp")).alias("gap_seconds"),
    )


def spike_ticks(usable: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Ticks more than ``threshold`` away from their (currency, day) median."""
    joined = usable.withColumn("day_median", F.median("rate").over(Window.partitionBy("currency", "date")))
    m = F.col("day_median")
    flagged = joined.where(F.abs(F.col("rate") - m) > F.lit(threshold) * F.abs(m))
    return flagged.select(
        "currency",
        "timestamp",
        "date",
        "seq",
        "rate",
        "day_median",
        F.when(m != 0, F.col("rate") / m - 1).alias("deviation"),
    )


def watchlist_close_pivot(closes: DataFrame, codes: list[str]) -> DataFrame:
    """One row per date, one close column per watchlist code (in ``codes`` order)."""
    listed = closes.where(F.col("currency").isin(codes))
    wide = listed.groupBy("date").pivot("currency", codes).agg(F.first("close"))
    return wide.select("date", *[F.col(f"`{c}`").cast("double").alias(c) for c in codes])
