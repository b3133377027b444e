"""Forecast jobs: the deployed daily run and a backfill of every run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates import schemas
from fxrates.functions import days_around, on_days
from fxrates.operators.trend import forecast_by_run_date
from fxrates.operators.versions import usable_ticks
from fxrates.sources.store import clear_partitions, read_forecasts, read_ticks, write_forecast
from fxrates.workspace import path_exists


def training_days(run_dates: list[dt.date], lookback_days: int = 1) -> list[dt.date]:
    """Every stored date some run date in ``run_dates`` trains on."""
    return days_around(run_dates, before=lookback_days - 1)


def run_forecasts(usable: DataFrame, run_dates: list[dt.date], lookback_days: int = 1) -> DataFrame:
    """Forecasts of the given run dates, each from its own lookback window."""
    needed = training_days(run_dates, lookback_days)
    window = usable.where(on_days(F.col("date"), needed))
    out = forecast_by_run_date(window, lookback_days)
    return out.where(on_days(F.col("run_date"), run_dates))


def write_daily_forecast(
    usable: DataFrame, forecast_path: str, run_date: dt.date, lookback_days: int = 1
) -> bool:
    """Forecast run ``run_date`` from usable ticks and replace that run in the forecast store.

    Replaces the run date's partition as a whole and keeps every other run.
    Writes nothing and returns False when the run date has no usable ticks.
    """
    needed = training_days([run_date], lookback_days)
    window = usable.where(on_days(F.col("date"), needed))
    if window.where(F.col("date") == F.lit(run_date)).limit(1).count() == 0:
        return False
    write_forecast(run_forecasts(window, [run_date], lookback_days), forecast_path)
    return True


def daily_forecast(
    spark: SparkSession,
    store_path: str,
    forecast_path: str,
    run_date: dt.date,
    lookback_days: int = 1,
) -> bool:
    """The deployed daily job over a tick store.

    The tick store holds one version per quote, as the upsert writes it, so
    only the lookback days are read (partition pruning).
    """
    lo = run_date - dt.timedelta(days=lookback_days - 1)
    usable = usable_ticks(read_ticks(spark, store_path, lo, run_date), compacted=True)
    return write_daily_forecast(usable, forecast_path, run_date, lookback_days)


def backfill_forecasts(usable: DataFrame, forecast_path: str, lookback_days: int = 1) -> None:
    """Recompute every run date's forecast in one job and write them into the store.

    Each recomputed run date replaces its partition; runs without ticks keep
    their stored rows.
    """
    write_forecast(forecast_by_run_date(usable, lookback_days), forecast_path)


def backfill_forecast_store(
    spark: SparkSession, store_path: str, forecast_path: str, lookback_days: int = 1
) -> None:
    """:func:`backfill_forecasts` over a tick store holding one version per quote."""
    usable = usable_ticks(read_ticks(spark, store_path), compacted=True)
    backfill_forecasts(usable, forecast_path, lookback_days)


def refresh_forecasts(
    spark: SparkSession,
    store_path: str,
    forecast_path: str,
    run_dates: list,
    lookback_days: int = 1,
    originals: str | None = None,
) -> None:
    """Rerun the daily forecast of several run dates in one job (used after an upsert).

    With ``originals``, a folder of this job's own, each run date's stored rows
    are kept there before their first rewrite and restored when the run date has
    no usable ticks any more.
    """
    days = sorted(d for d in run_dates if d is not None)
    if not days:
        return
    needed = training_days(days, lookback_days)
    ticks = read_ticks(spark, store_path).where(on_days(F.col("date"), needed))
    usable = usable_ticks(ticks, compacted=True)
    present = [r[0] for r in usable.where(on_days(F.col("date"), days)).select("date").distinct().collect()]
    if originals:
        _keep_originals(spark, forecast_path, originals, days)
    if present:
        write_forecast(run_forecasts(usable, present, lookback_days), forecast_path)
    emptied = [d for d in days if d not in present]
    if originals and emptied:
        _restore_originals(spark, forecast_path, originals, emptied)


def _keep_originals(spark: SparkSession, forecast_path: str, originals: str, days: list) -> None:
    """Copy the run dates' stored rows, unless an earlier call did so before a rewrite."""
    noted = f"{originals}/days"
    known = set()
    if path_exists(spark, noted):
        known = {r[0] for r in spark.read.schema("run_date date").parquet(noted).collect()}
    new = [d for d in days if d not in known]
    if not new:
        return
    if path_exists(spark, forecast_path):
        write_forecast(read_forecasts(spark, forecast_path).where(on_days(F.col("run_date"), new)), f"{originals}/rows")
    spark.createDataFrame([(d,) for d in new], "run_date date").coalesce(1).write.mode("append").parquet(noted)


def _restore_originals(spark: SparkSession, forecast_path: str, originals: str, days: list) -> None:
    held = []
    if path_exists(spark, f"{originals}/rows"):
        rows = read_forecasts(spark, f"{originals}/rows").where(on_days(F.col("run_date"), days))
        held = [r[0] for r in rows.select("run_date").distinct().collect()]
        if held:
            write_forecast(rows, forecast_path)
    written = [d for d in days if d not in held and path_exists(spark, f"{forecast_path}/run_date={d.isoformat()}")]
    clear_partitions(spark, forecast_path, "run_date", written, schemas.FORECAST)
