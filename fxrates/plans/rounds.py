"""The daily round: ingest what has landed, renew the forecast, verify the store."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates.plans.forecasting import daily_forecast
from fxrates.plans.ingest import ingest_payloads
from fxrates.plans.verification import VerificationReport, verify_store
from fxrates.sources.store import read_forecasts


@dataclass
class RoundReport:
    """What a round found: the store's verification, and the watchlist with tomorrow's forecast."""

    verification: VerificationReport
    watchlist: DataFrame


def daily_round(
    spark: SparkSession,
    payloads: DataFrame,
    comparison_payloads: DataFrame,
    watchlist: DataFrame,
    store_path: str,
    forecast_path: str,
    quarantine_path: str,
    staging: str,
    run_date: dt.date,
    tz: str = "UTC",
) -> RoundReport:
    """Merge landed payloads, renew ``run_date``'s forecast from the merged store and verify that store.

    Refused payloads go to quarantine and never stop the round. Each step
    replaces what it wrote before, so a repeated round changes neither store and
    reports the same.
    """
    ingest_payloads(spark, payloads, store_path, quarantine_path, staging, tz)
    daily_forecast(spark, store_path, forecast_path, run_date)
    report = verify_store(spark, store_path, comparison_payloads, watchlist, compacted=True)
    run, tomorrow = F.lit(run_date), F.date_add(F.lit(run_date), 1)
    ahead = read_forecasts(spark, forecast_path).where((F.col("run_date") == run) & (F.col("date") == tomorrow))
    rates = report.reconciliation.join(ahead.select("currency", "forecasted_rate"), "currency", "left")
    return RoundReport(report, rates)
