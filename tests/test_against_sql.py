"""Every analytic query checked against an independent DuckDB statement of its result."""

from __future__ import annotations

import os

import pytest

from fxrates.operators import (
    bars_sql,
    crossrates_sql,
    fallback_sql,
    forecasts_sql,
    quality_sql,
    repair_sql,
    trend_sql,
    tuning_sql,
    verify_sql,
    versions_sql,
)
from fxrates.plans import jobs_sql, tables
from fxrates.sources import payloads_sql
from tests.conftest import assert_same_rows, data_dir, duck

# name -> (query over a tables folder, DuckDB statement, key columns)
CASES = {
    "dedupe_ticks": (tables.dedupe_ticks, versions_sql.DEDUPE_TICKS, ["currency", "timestamp"]),
    "superseded_ticks": (tables.superseded_ticks, versions_sql.SUPERSEDED_TICKS, ["currency", "timestamp", "old_seq"]),
    "out_of_order_ticks": (tables.out_of_order_ticks, versions_sql.OUT_OF_ORDER_TICKS, ["seq"]),
    "day_index": (tables.day_index, versions_sql.DAY_INDEX, ["currency", "timestamp"]),
    "daily_ohlc": (tables.daily_ohlc, bars_sql.DAILY_OHLC, ["currency", "date"]),
    "hourly_last_rate": (tables.hourly_last_rate, bars_sql.HOURLY_LAST_RATE, ["currency", "hour"]),
    "missing_hours": (tables.missing_hours, bars_sql.MISSING_HOURS, ["currency", "hour"]),
    "monthly_average": (tables.monthly_average, bars_sql.MONTHLY_AVERAGE, ["currency", "month"]),
    "tick_returns": (tables.tick_returns, bars_sql.TICK_RETURNS, ["currency", "timestamp"]),
    "daily_returns": (tables.daily_returns, bars_sql.DAILY_RETURNS, ["currency", "date"]),
    "rolling_volatility": (tables.rolling_volatility, bars_sql.ROLLING_VOLATILITY, ["currency", "date"]),
    "moving_average_close": (tables.moving_average_close, bars_sql.MOVING_AVERAGE_CLOSE, ["currency", "date"]),
    "ewma_daily_close": (tables.ewma_daily_close, bars_sql.EWMA_DAILY_CLOSE, ["currency", "date"]),
    "daily_close_filled": (tables.daily_close_filled, bars_sql.DAILY_CLOSE_FILLED, ["currency", "date"]),
    "top_daily_movers": (tables.top_daily_movers, bars_sql.TOP_DAILY_MOVERS, ["date", "rank"]),
    "watchlist_close_pivot": (tables.watchlist_close_pivot, bars_sql.WATCHLIST_CLOSE_PIVOT, ["date"]),
    "spike_ticks": (tables.spike_ticks, bars_sql.SPIKE_TICKS, ["currency", "timestamp"]),
    "fit_trend": (tables.fit_trend, trend_sql.FIT_TREND, ["currency"]),
    "series_bounds": (tables.series_bounds, trend_sql.SERIES_BOUNDS, ["currency"]),
    "forecast_horizon": (tables.forecast_horizon, trend_sql.FORECAST_HORIZON, ["currency", "horizon"]),
    "forecast_rates": (tables.forecast_rates, trend_sql.FORECAST_RATES, ["currency", "date"]),
    "forecast_by_run_date": (tables.forecast_by_run_date, trend_sql.FORECAST_BY_RUN_DATE, ["run_date", "currency", "date"]),
    "fit_quality": (tables.fit_quality, trend_sql.FIT_QUALITY, ["currency"]),
    "rolling_origin_backtest": (tables.rolling_origin_backtest, trend_sql.ROLLING_ORIGIN_BACKTEST, ["origin", "currency"]),
    "forecast_revisions": (tables.forecast_revisions, forecasts_sql.FORECAST_REVISIONS, ["currency", "date"]),
    "latest_forecasts": (tables.latest_forecasts, forecasts_sql.LATEST_FORECASTS, ["currency", "date"]),
    "forecast_backtest": (tables.forecast_backtest, forecasts_sql.FORECAST_BACKTEST, ["run_date", "currency"]),
    "forecast_error_by_horizon": (tables.forecast_error_by_horizon, forecasts_sql.FORECAST_ERROR_BY_HORIZON, ["currency", "lead"]),
    "missing_forecast_runs": (tables.missing_forecast_runs, forecasts_sql.MISSING_FORECAST_RUNS, ["run_date", "currency"]),
    "forecast_skill": (tables.forecast_skill, forecasts_sql.FORECAST_SKILL, ["currency", "lead"]),
    "union_forecasts": (tables.union_forecasts, forecasts_sql.UNION_FORECASTS, None),
    "store_profile": (tables.store_profile, verify_sql.STORE_PROFILE, None),
    "distinct_currencies": (tables.distinct_currencies, verify_sql.DISTINCT_CURRENCIES, None),
    "recent_ticks": (tables.recent_ticks, verify_sql.RECENT_TICKS, None),
    "scan_day": (tables.scan_day, verify_sql.SCAN_DAY, None),
    "scan_store": (tables.scan_store, verify_sql.SCAN_STORE, None),
    "filter_currencies": (tables.filter_currencies, verify_sql.FILTER_CURRENCIES, None),
    "latest_per_currency": (tables.latest_per_currency, verify_sql.LATEST_PER_CURRENCY, ["currency"]),
    "stale_currencies": (tables.stale_currencies, verify_sql.STALE_CURRENCIES, ["currency"]),
    "coverage_counts": (tables.coverage_counts, verify_sql.COVERAGE_COUNTS, None),
    "coverage_diff": (tables.coverage_diff, verify_sql.COVERAGE_DIFF, ["currency"]),
    "watchlist_rates": (tables.watchlist_rates, verify_sql.WATCHLIST_RATES, ["currency"]),
    "verify_store": (tables.verify_store, verify_sql.VERIFY_STORE, ["currency"]),
    "reconcile_history": (tables.reconcile_history, verify_sql.RECONCILE_HISTORY, ["seq", "currency"]),
    "feed_disagreement_summary": (tables.feed_disagreement_summary, verify_sql.FEED_DISAGREEMENT_SUMMARY, ["currency"]),
    "rebase_rates": (tables.rebase_rates, crossrates_sql.REBASE_RATES, ["timestamp", "currency"]),
    "cross_rates": (tables.cross_rates, crossrates_sql.CROSS_RATES, ["timestamp", "base", "quote"]),
    "return_correlations": (tables.return_correlations, crossrates_sql.RETURN_CORRELATIONS, ["currency_a", "currency_b"]),
    "code_aliases": (tables.code_aliases, quality_sql.CODE_ALIASES, ["currency"]),
    "tick_quality_profile": (tables.tick_quality_profile, quality_sql.TICK_QUALITY_PROFILE, ["date"]),
    "decode_rate_payloads": (tables.decode_rate_payloads, payloads_sql.DECODE_RATE_PAYLOADS, ["seq", "currency"]),
    "normalize_ticks": (tables.normalize_ticks, payloads_sql.NORMALIZE_TICKS, ["seq", "currency"]),
    "rejected_payloads": (tables.rejected_payloads, payloads_sql.REJECTED_PAYLOADS, None),
    "rejection_summary": (tables.rejection_summary, payloads_sql.REJECTION_SUMMARY, ["day", "reason"]),
    "duplicate_payloads": (tables.duplicate_payloads, payloads_sql.DUPLICATE_PAYLOADS, ["first_seq"]),
    "decode_comparison_payloads": (tables.decode_comparison_payloads, payloads_sql.DECODE_COMPARISON_PAYLOADS, ["seq", "currency"]),
    "daily_rates_with_fallback": (tables.daily_rates_with_fallback, fallback_sql.DAILY_RATES_WITH_FALLBACK, ["currency", "date"]),
    "tuned_forecast": (tables.tuned_forecast, tuning_sql.TUNED_FORECAST, ["currency", "date"]),
    "forecast_bands": (tables.forecast_bands, forecasts_sql.FORECAST_BANDS, ["currency", "date"]),
    "upsert_changes": (tables.upsert_changes, jobs_sql.UPSERT_CHANGES, ["currency", "timestamp"]),
}

# Jobs that lay out and rewrite whole stores; slower, so run on one data set.
STORE_CASES = {
    "compact_store": (tables.compact_store, versions_sql.DEDUPE_TICKS, ["currency", "timestamp"]),
    "ingest_payloads": (tables.ingest_payloads, jobs_sql.INGEST_PAYLOADS, ["currency", "timestamp"]),
    "daily_forecast": (tables.daily_forecast, jobs_sql.DAILY_FORECAST, ["run_date", "currency", "date"]),
    "append_ingest": (tables.append_ingest, jobs_sql.APPEND_INGEST, None),
    "daily_round": (tables.daily_round, jobs_sql.DAILY_ROUND, ["currency"]),
    "withdraw_payloads": (tables.withdraw_payloads, jobs_sql.WITHDRAW_PAYLOADS, ["currency", "timestamp"]),
    "repair_store": (tables.repair_store, repair_sql.REPAIRED_TICKS, ["currency", "timestamp"]),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, dataset):
    folder = data_dir(dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    fn, sql, key = CASES[name]
    assert_same_rows(fn(spark, folder), duck(folder), sql, key)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STORE_CASES))
def test_store_job_matches_sql(spark, name, dataset):
    folder = data_dir(dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    fn, sql, key = STORE_CASES[name]
    assert_same_rows(fn(spark, folder), duck(folder), sql, key)
