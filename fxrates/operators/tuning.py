"""Choice of each currency's training window by backtest.

The ticks are reduced once to sums per (currency, day). Sums over a range frame
of those days then give the least-squares line of every window that ends with a
day, for all windows in one sort. Everything after that works on a few rows per
currency and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxrates.operators.trend import HORIZON_DAYS

WINDOWS = (1, 7, 30, 90, 365)
#: Scores this close to the least one, relative to it, count as equal.
SCORE_TOLERANCE = 1e-9


def _sums(days: int) -> list[Column]:
    """Sums over the ticks of the ``days`` days up to the row's own."""
    frame = Window.partitionBy("currency").orderBy("x").rangeBetween(1 - days, 0)
    sums = {"first": F.min("x"), "n": F.sum("n"), "x": F.sum("nx"), "xx": F.sum("nxx"), "y": F.sum("sum_y"), "xy": F.sum("xy")}
    return [total.over(frame).alias(f"{name}_{days}") for name, total in sums.items()]


def _line(days: int) -> Column:
    """Line through those ticks, against days from the row's own."""
    first, n, nx, nxx, y, xy = (F.col(f"{name}_{days}") for name in ("first", "n", "x", "xx", "y", "xy"))
    # Moved to the row's day, the sums stay small and keep their digits.
    x = F.col("x")
    mean_x, mean_y = (nx - x * n) / n, y / n
    variance = (nxx - 2 * x * nx + x * x * n) / n - mean_x * mean_x
    slope = F.when(first == x, F.lit(0.0)).otherwise(((xy - x * y) / n - mean_x * mean_y) / variance)
    return F.struct(F.lit(days).alias("window_days"), slope.alias("slope"), mean_x.alias("mean_x"), mean_y.alias("mean_y"))


def _forecast(line: str, lead: str) -> Column:
    return F.col(f"{line}.mean_y") + F.col(f"{line}.slope") * (F.col(lead) - F.col(f"{line}.mean_x"))


def tuned_forecast(
    usable: DataFrame,
    origins: list[dt.date],
    windows: tuple[int, ...] = WINDOWS,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each currency with the window that would have served it best.

    At every origin, each window is fitted up to the currency's last day with
    ticks and scored by its mean absolute error on the following ``days`` days
    that have a realised daily mean. The least error wins, the shortest window
    among equals; without any score it is the shortest of all. Returns currency,
    date, forecasted_rate, window_days and mae (NULL without a score).
    """
    start = F.lit(min(origins)) if origins else F.lit(dt.date(1970, 1, 1))
    daily = usable.groupBy("currency", F.datediff("date", start).cast("bigint").alias("x")).agg(
        F.count("*").alias("n"), F.sum("rate").alias("sum_y")
    )
    after = F.lead("x").over(Window.partitionBy("currency").orderBy("x"))
    products = {"nx": F.col("n") * F.col("x"), "nxx": F.col("n") * F.col("x") * F.col("x"), "xy": F.col("x") * F.col("sum_y")}
    summed = daily.withColumns(products).select("currency", "x", after.alias("next_x"), *(c for w in windows for c in _sums(w)))
    fitted = summed.select("currency", "x", "next_x", F.array(*(_line(w) for w in sorted(windows))).alias("lines"))

    at = F.array(*(F.lit((o - min(origins)).days) for o in origins)).cast("array<bigint>")
    current = F.filter(at, lambda o: (o >= F.col("x")) & (F.col("next_x").isNull() | (o < F.col("next_x"))))
    lead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("lead")
    tried = fitted.select("currency", "x", "lines", F.explode(current)).select("currency", "x", "lines", lead)
    realised = daily.select("currency", F.col("x").alias("day"), (F.col("sum_y") / F.col("n")).alias("realised"))
    tried = tried.withColumn("day", F.col("x") + F.col("lead")).join(realised, ["currency", "day"])
    tried = tried.select("currency", "lead", "realised", F.explode("lines").alias("line"))
    scores = tried.groupBy("currency", "line.window_days").agg(F.avg(F.abs(_forecast("line", "lead") - F.col("realised"))).alias("mae"))
    best = scores.groupBy("currency").agg(F.min("mae").alias("least"), F.sort_array(F.collect_list(F.struct("window_days", "mae"))).alias("scores"))
    good = F.filter("scores", lambda s: s["mae"] <= F.col("least") * (1 + SCORE_TOLERANCE))
    best = best.select("currency", F.get(good, F.lit(0)).alias("best"))

    latest = fitted.where("next_x is null").join(best, "currency", "left")
    window = F.coalesce("best.window_days", F.lit(min(windows)))
    line = F.get(F.filter("lines", lambda f: f["window_days"] == window), F.lit(0))
    return latest.select("currency", "x", "best", line.alias("line"), lead).select(
        "currency",
        F.date_add(start, (F.col("x") + F.col("lead")).cast("int")).alias("date"),
        _forecast("line", "lead").alias("forecasted_rate"),
        F.col("line.window_days").alias("window_days"),
        F.col("best.mae").alias("mae"),
    )
