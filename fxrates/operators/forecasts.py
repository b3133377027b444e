"""Analysis of stored forecasts: revisions, latest views, scoring, gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.operators.bars import daily_means


def forecast_revisions(store: DataFrame) -> DataFrame:
    """How each (currency, target date) forecast moved across runs."""
    return store.groupBy("currency", "date").agg(
        F.count("*").alias("runs"),
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.min_by("forecasted_rate", "run_date").alias("first_value"),
        F.max_by("forecasted_rate", "run_date").alias("last_value"),
        (F.max("forecasted_rate") - F.min("forecasted_rate")).alias("spread"),
    ).withColumn("revision", F.col("last_value") - F.col("first_value"))


def latest_forecasts(store: DataFrame) -> DataFrame:
    """For each (currency, date), the forecast of the most recent run covering it."""
    latest = store.groupBy("currency", "date").agg(
        F.max("run_date").alias("run_date"),
        F.max_by("forecasted_rate", "run_date").alias("forecasted_rate"),
    )
    return latest.select(
        "currency",
        "date",
        "run_date",
        "forecasted_rate",
        F.datediff("date", "run_date").cast("int").alias("lead_days"),
    )


def matched_forecasts(store: DataFrame, usable: DataFrame) -> DataFrame:
    """Stored forecasts whose (currency, date) has a realised daily mean, with error."""
    realised = daily_means(usable)
    return store.join(realised, ["currency", "date"]).select(
        "run_date",
        "date",
        "currency",
        "forecasted_rate",
        "realised",
        (F.col("forecasted_rate") - F.col("realised")).alias("error"),
    )


def forecast_backtest(store: DataFrame, usable: DataFrame) -> DataFrame:
    """Error of stored forecasts per (run_date, currency)."""
    m = matched_forecasts(store, usable)
    ape = F.when(F.col("realised") != 0, F.abs("error") / F.abs("realised"))
    return m.groupBy("run_date", "currency").agg(
        F.count("*").alias("days"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"),
        F.avg(ape).alias("mape"),
    )


def forecast_error_by_horizon(store: DataFrame, usable: DataFrame) -> DataFrame:
    """Error of stored forecasts per (currency, lead in days)."""
    m = matched_forecasts(store, usable)
    lead = F.datediff("date", "run_date").cast("int")
    return m.groupBy("currency", lead.alias("lead")).agg(
        F.count("*").alias("days"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


def missing_forecast_runs(store: DataFrame, usable: DataFrame) -> DataFrame:
    """(run date, currency) pairs that had ticks but no stored forecast."""
    runs = store.select("run_date").distinct()
    bounds = store.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    known = store.select("currency").distinct()
    written = store.select("run_date", "currency").distinct()
    candidates = (
        usable.where(F.col("date").between(lo, hi))
        .groupBy(F.col("date").alias("run_date"), "currency")
        .agg(F.count("*").alias("ticks"))
        .join(known, "currency", "left_semi")
    )
    missing = candidates.join(written, ["run_date", "currency"], "left_anti")
    flagged = missing.join(
        runs.withColumn("run_exists", F.lit(True)), "run_date", "left"
    )
    return flagged.select(
        "run_date", "currency", "ticks", F.coalesce("run_exists", F.lit(False)).alias("run_exists")
    )


def union_forecasts(*forecasts: DataFrame) -> DataFrame:
    """Concatenate forecast runs by column name, keeping duplicates."""
    out = forecasts[0]
    for f in forecasts[1:]:
        out = out.unionByName(f)
    return out


def tag_run(forecast: DataFrame, run_date: dt.date) -> DataFrame:
    """A (date, currency, forecasted_rate) forecast tagged with its run date."""
    return forecast.select(
        F.lit(run_date).alias("run_date"), "date", "currency", "forecasted_rate"
    )


def forecast_skill(store: DataFrame, usable: DataFrame) -> DataFrame:
    """Stored-forecast error against a no-change forecast, per (currency, lead).

    A stored forecast is matched when its target day has a realised daily
    mean and its run date has one too; the no-change forecast is the run
    date's realised mean carried to the target day. skill = 1 - mae / naive_mae
    (NULL when the no-change forecast is exact), so positive values mean the
    trend beats carrying the last day forward.
    """
    realised = daily_means(usable)
    base = realised.select(
        "currency", F.col("date").alias("run_date"), F.col("realised").alias("naive")
    )
    m = store.join(realised, ["currency", "date"]).join(base, ["currency", "run_date"])
    err = F.col("forecasted_rate") - F.col("realised")
    naive_err = F.col("naive") - F.col("realised")
    per = m.groupBy(
        "currency", F.datediff("date", "run_date").cast("int").alias("lead")
    ).agg(
        F.count("*").alias("days"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(naive_err)).alias("naive_mae"),
    )
    return per.withColumn(
        "skill",
        F.when(F.col("naive_mae") != 0, 1 - F.col("mae") / F.col("naive_mae")),
    )


def forecast_bands(store: DataFrame, usable: DataFrame, tail: float = 0.05) -> DataFrame:
    """Each currency's newest stored forecast with a band from earlier misses at the same lead.

    A past error is realised minus forecasted rate, for target days up to the
    newest run. The band leaves out the share ``tail`` of them at each end, so it
    holds 90 % by default; without past errors it is NULL. Returns the forecast's
    columns, past_errors (their number), low and high.
    """
    newest = store.groupBy("currency").agg(F.max("run_date").alias("newest"))
    lead = F.datediff("date", "run_date").alias("lead")
    past = matched_forecasts(store, usable).join(newest, "currency").where("date <= newest")
    # One error per run at most, so a list is as long as the store has run dates.
    past = past.groupBy("currency", lead).agg(F.sort_array(F.collect_list(-F.col("error"))).alias("errors"))
    current = store.join(newest, "currency").where("run_date = newest").withColumn("lead", lead)
    n = F.coalesce(F.size("errors"), F.lit(0))
    cut = F.ceil(F.round(n * tail, 9)).cast("int")
    error = lambda at: F.when(n > 0, F.get("errors", at))
    return current.join(past, ["currency", "lead"], "left").select(
        "currency",
        "run_date",
        "date",
        "forecasted_rate",
        n.cast("bigint").alias("past_errors"),
        (F.col("forecasted_rate") + error(cut - 1)).alias("low"),
        (F.col("forecasted_rate") + error(n - cut)).alias("high"),
    )
