"""Per-currency linear trend of rate against day index, and its forecasts.

One grouped aggregate fits every currency at once: the slope is
``covar_pop(x, y) / var_pop(x)`` (0 when all x are equal) and the line is
evaluated as ``mean(y) + slope * (x - mean(x))``, which is the
least-squares line with an intercept, as in an unregularised linear
regression. Each usable tick is one observation of equal weight. The day
index ``x`` is the stored date in days since the Unix epoch; the slope and
the predictions do not depend on that origin, and a per-dataset origin
``d0`` (the earliest date over all currencies) is only used to report
indexes and intercepts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 30


def _x() -> Column:
    return F.unix_date(F.col("date"))


def _line_aggregates(y: str = "rate") -> list[Column]:
    x = _x()
    return [
        F.count("*").alias("n"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.covar_pop(x.cast("double"), F.col(y)).alias("cov_xy"),
        F.var_pop(x.cast("double")).alias("var_x"),
    ]


def _slope() -> Column:
    return F.when(
        F.col("first_date") == F.col("last_date"), F.lit(0.0)
    ).otherwise(F.col("cov_xy") / F.col("var_x"))


def fit_lines(usable: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Line per group: keys, n, first_date, last_date, mean_x, mean_y, slope."""
    keys = by or ["currency"]
    return usable.groupBy(*keys).agg(*_line_aggregates()).select(
        *keys, "n", "first_date", "last_date", "mean_x", "mean_y", _slope().alias("slope")
    )


def _earliest_over_currencies() -> Column:
    """Earliest first_date across the rows of a per-currency table.

    Used on tables with one row per currency, so the single-partition window
    moves a few hundred rows; a scalar subquery would instead re-run the
    whole per-currency aggregate (scan and dedupe) a second time.
    """
    return F.min("first_date").over(Window.partitionBy())


def with_day_index(usable: DataFrame) -> DataFrame:
    """Each usable tick with days_since_start = stored date - earliest stored date."""
    # The minimum carries seq along so that both uses of ``usable`` plan alike
    # and share one dedupe shuffle; it is a single row.
    first = usable.agg(F.min(F.struct("date", "seq")).alias("first")).select(F.col("first.date").alias("d0"))
    return usable.crossJoin(F.broadcast(first)).select(
        "currency", "rate", "timestamp", "date", "seq",
        F.datediff("date", "d0").cast("int").alias("days_since_start"),
    )


def series_bounds(usable: DataFrame) -> DataFrame:
    """First and last stored date, last day index and tick count per currency."""
    per_currency = usable.groupBy("currency").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("ticks"),
    )
    d0 = _earliest_over_currencies()
    return per_currency.select(
        "currency",
        "first_date",
        "last_date",
        F.datediff("last_date", d0).cast("int").alias("last_index"),
        "ticks",
    )


def fit_trend(usable: DataFrame) -> DataFrame:
    """Slope, intercept (against d0), n, first and last index and d0 per currency."""
    lines = fit_lines(usable)
    with_origin = lines.withColumn("d0", _earliest_over_currencies())
    mean_index = F.col("mean_x") - F.unix_date("d0")
    return with_origin.select(
        "currency",
        "slope",
        (F.col("mean_y") - F.col("slope") * mean_index).alias("intercept"),
        "n",
        F.datediff("first_date", "d0").cast("int").alias("first_index"),
        F.datediff("last_date", "d0").cast("int").alias("last_index"),
        "d0",
    )


def forecast_horizon(usable: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """The ``days`` calendar days after each currency's latest stored date."""
    bounds = series_bounds(usable)
    h = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon")
    return bounds.select("currency", "last_date", "last_index", h).select(
        "currency",
        F.col("horizon").cast("int").alias("horizon"),
        F.date_add("last_date", F.col("horizon")).alias("date"),
        (F.col("last_index") + F.col("horizon")).cast("int").alias("day_index"),
    )


def project_lines(lines: DataFrame, keys: list[str], days: int = HORIZON_DAYS) -> DataFrame:
    """Evaluate fitted lines on the ``days`` days after each group's last date."""
    h = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("h")
    rows = lines.select(*keys, "last_date", "mean_x", "mean_y", "slope", h)
    target = F.unix_date("last_date") + F.col("h")
    return rows.select(
        *keys,
        F.date_add("last_date", F.col("h")).alias("date"),
        (F.col("mean_y") + F.col("slope") * (target - F.col("mean_x"))).alias(
            "forecasted_rate"
        ),
    )


def forecast_rates(usable: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast (date, currency, forecasted_rate) for 30 days after each last tick."""
    lines = fit_lines(usable)
    return project_lines(lines, ["currency"], days).select(
        "date", "currency", "forecasted_rate"
    )


def forecast_by_run_date(
    usable: DataFrame, lookback_days: int = 1, days: int = HORIZON_DAYS
) -> DataFrame:
    """The daily forecast of every run date in one job.

    Run dates are the stored dates that carry usable ticks. Run date d trains
    on the ticks filed in [d - lookback_days + 1, d]; a tick therefore feeds
    ``lookback_days`` run dates, and the fit is grouped by (run_date,
    currency).
    """
    if lookback_days < 1:
        raise ValueError("lookback_days must be at least 1")
    if lookback_days == 1:
        training = usable.withColumn("run_date", F.col("date"))
    else:
        run_dates = usable.select(F.col("date").alias("run_date")).distinct()
        spread = F.explode(
            F.sequence(F.col("date"), F.date_add(F.col("date"), lookback_days - 1))
        ).alias("run_date")
        training = usable.select("*", spread).join(run_dates, "run_date", "left_semi")
    lines = fit_lines(training, ["run_date", "currency"])
    return project_lines(lines, ["run_date", "currency"], days).select(
        "run_date", "date", "currency", "forecasted_rate"
    )


def fit_quality(usable: DataFrame) -> DataFrame:
    """Residual errors and R squared of each currency's own trend line.

    Ticks meet the fitted value of their own (currency, date), so the ticks of
    a busy currency are spread by day.
    """
    lines = usable.groupBy("currency").agg(
        *_line_aggregates(), F.min("rate").alias("min_y"), F.max("rate").alias("max_y"),
        F.var_pop("rate").alias("var_y"),
    ).select(
        "currency", "mean_x", "mean_y", _slope().alias("slope"), "min_y", "max_y", "var_y",
        F.explode(F.sequence("first_date", "last_date")).alias("date"),
    )
    fitted = lines.withColumn("fitted", F.col("mean_y") + F.col("slope") * (_x() - F.col("mean_x")))
    joined = usable.select("currency", "rate", "date").join(fitted, ["currency", "date"])
    residual = F.col("rate") - F.col("fitted")
    per_currency = joined.groupBy("currency").agg(
        F.count("*").alias("n"),
        F.avg(residual * residual).alias("mse"),
        F.avg(F.abs(residual)).alias("mae"),
        F.sum(residual * residual).alias("ss_res"),
        F.first("var_y").alias("var_y"),
        F.first("min_y").alias("min_y"),
        F.first("max_y").alias("max_y"),
    )
    return per_currency.select(
        "currency",
        "n",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(
            F.col("min_y") != F.col("max_y"),
            1 - F.col("ss_res") / (F.col("n") * F.col("var_y")),
        ).alias("r2"),
    )


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last calendar day of every month from ``first``'s month to ``last``'s."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def rolling_origin_backtest(
    usable: DataFrame,
    origins: list[dt.date],
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Refit the whole-history trend at each origin and score it on realised means.

    Ticks are first reduced to one row of sufficient statistics per
    (currency, date); each row is then sent to every origin at or after its
    date (a small literal list), so the per-origin fits are sums over days,
    not a re-scan of the ticks per origin.
    """
    daily = usable.groupBy("currency", "date").agg(
        F.count("*").alias("n_d"),
        F.sum("rate").alias("sum_y"),
        F.avg("rate").alias("realised"),
    )
    origin_array = F.array(*[F.lit(o) for o in sorted(origins)])
    spread = daily.select(
        "currency", "date", "n_d", "sum_y",
        F.explode(F.filter(origin_array, lambda o: o >= F.col("date"))).alias("origin"),
    )
    x = F.datediff("date", "origin").cast("double")
    stats = spread.groupBy("origin", "currency").agg(
        F.sum("n_d").alias("n"),
        F.sum(F.col("n_d") * x).alias("sx"),
        F.sum(F.col("n_d") * x * x).alias("sxx"),
        F.sum("sum_y").alias("sy"),
        F.sum(x * F.col("sum_y")).alias("sxy"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    mean_x = F.col("sx") / F.col("n")
    mean_y = F.col("sy") / F.col("n")
    var_x = F.col("sxx") / F.col("n") - mean_x * mean_x
    cov_xy = F.col("sxy") / F.col("n") - mean_x * mean_y
    lines = stats.select(
        "origin", "currency", "last_date",
        mean_x.alias("mean_x"), mean_y.alias("mean_y"),
        F.when(F.col("first_date") == F.col("last_date"), F.lit(0.0))
        .otherwise(cov_xy / var_x).alias("slope"),
    )
    h = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("h")
    fc = lines.select("origin", "currency", "last_date", "mean_x", "mean_y", "slope", h).select(
        "origin",
        "currency",
        F.date_add("last_date", F.col("h")).alias("date"),
        (
            F.col("mean_y")
            + F.col("slope")
            * (F.datediff(F.date_add("last_date", F.col("h")), "origin") - F.col("mean_x"))
        ).alias("forecast"),
    )
    realised = daily.select("currency", "date", "realised")
    err = F.col("forecast") - F.col("realised")
    return fc.join(realised, ["currency", "date"]).groupBy("origin", "currency").agg(
        F.count("*").alias("days"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )
