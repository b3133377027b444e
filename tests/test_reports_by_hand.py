"""Version audits, returns, reconciliation and forecast scoring on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from fxrates.operators.bars import tick_returns
from fxrates.operators.forecasts import forecast_backtest, missing_forecast_runs
from fxrates.operators.verify import reconcile_history
from fxrates.operators.versions import out_of_order_ticks, superseded_ticks, usable_ticks
from fxrates.plans.forecasting import backfill_forecasts
from fxrates.plans.ingest import upsert_changes
from fxrates.sources.store import read_forecasts, write_forecast

TICK = "currency string, rate double, timestamp timestamp, date date, seq bigint"
FORECAST = "run_date date, date date, currency string, forecasted_rate double"
NAN = math.nan


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def on(day):
    return dt.date(2024, 1, day)


def ticks(spark, *rows):
    """Ticks from (currency, rate, instant, seq), filed under the instant's day."""
    return spark.createDataFrame([(c, r, t, t.date() if t else None, s) for c, r, t, s in rows], TICK)


def rows(df):
    """The rows as tuples in a fixed order, NaN written as text so that it equals itself."""
    return sorted((tuple("NaN" if x != x else x for x in r) for r in df.collect()), key=str)


def test_returns_skip_zero_and_replaced_rates(spark):
    quotes = ticks(
        spark, ("EUR", 1.0, at(1, 9), 1), ("EUR", 0.0, at(1, 10), 2), ("EUR", 9.0, at(1, 11), 3), ("EUR", 2.0, at(1, 11), 4),
        ("EUR", 4.0, at(3, 11), 5), ("EUR", 7.0, at(3, 12), 6), ("EUR", NAN, at(3, 12), 7), ("eur", 5.0, at(2), 8), (None, 5.0, at(2), 9),
    )
    assert rows(tick_returns(usable_ticks(quotes))) == [
        ("EUR", at(1, 11), 2.0, at(1, 9), 1.0, math.log(2.0), 7200),
        ("EUR", at(3, 11), 4.0, at(1, 11), 2.0, math.log(2.0), 172800),
    ]


def test_replaced_versions_point_to_the_last_one(spark):
    repeat = ("EUR", 1.0, at(1), 1)
    quotes = ticks(
        spark, repeat, repeat, ("EUR", None, at(1), 3), ("EUR", 1.5, at(1), 5), ("EUR ", 8.0, at(1), 6),
        (None, 2.0, None, 7), (None, NAN, None, 8), ("IDR", 3.0, at(2), 9),
    )
    assert rows(superseded_ticks(quotes)) == sorted([
        ("EUR", at(1), 1, 1.0, 5, 1.5, 0.5), ("EUR", at(1), 3, None, 5, 1.5, None), (None, None, 7, 2.0, 8, "NaN", "NaN"),
    ], key=str)


def test_late_ticks_are_measured_against_all_earlier_arrivals(spark):
    quotes = ticks(
        spark, ("EUR", 1.0, at(3), 1), ("EUR", 1.0, at(2), 25), ("EUR", 1.0, at(2), 25), ("EUR", None, at(3), 26), ("EUR", 1.0, at(4), 40),
        ("EUR", 1.0, at(3, 23), 41), ("IDR", 1.0, at(1), 42), ("EUR", 1.0, None, 43),
    )
    expected = [(25, "EUR", at(2), 1.0, 86400), (41, "EUR", at(3, 23), 1.0, 3600)]
    assert rows(out_of_order_ticks(quotes)) == expected
    assert rows(out_of_order_ticks(quotes, bucket=10)) == expected  # arrivals spread over several buckets


def test_upsert_preview_names_inserts_and_replacements(spark):
    stored = ticks(spark, ("EUR", 1.0, at(1), 1), ("EUR", 1.1, at(1), 2), ("IDR", 5.0, at(1), 90), ("GBP", 3.0, at(1), 4))
    landed = ticks(spark, ("EUR", 1.2, at(1), 10), ("EUR", 1.3, at(1), 11), ("IDR", 6.0, at(1), 12), ("EUR", 1.4, at(2), 13))
    assert rows(upsert_changes(landed, stored)) == [
        ("EUR", at(1), "replace", 2, 1.1, 11, 1.3, on(1)), ("EUR", at(2), "insert", None, None, 13, 1.4, on(2)),
    ]


def test_snapshots_meet_the_last_rate_of_their_time(spark):
    quotes = ticks(
        spark, ("EUR", 2.0, at(1, 9), 1), ("EUR", 0.0, at(1, 10), 2), ("EUR", 4.0, at(5, 10), 3), ("EUR", 8.0, at(5, 10, 1), 4), ("IDR", 1.0, at(6), 5),
    )
    entries = [
        (1, at(1, 8), "EUR", 1.0), (2, at(3, 10), "EUR", 1.0), (3, at(5, 10), "EUR", 5.0), (3, at(5, 10), "IDR", 5.0), (4, at(7), "EUR", 0.0), (4, at(7), "GBP", 1.0),
    ]
    feed = spark.createDataFrame(entries, "seq bigint, fetched_at timestamp, currency string, rate double")
    assert rows(reconcile_history(feed, usable_ticks(quotes))) == [
        (2, at(3, 10), "EUR", 1.0, 2.0, at(1, 9), 49 * 3600, 1.0, 0.5), (3, at(5, 10), "EUR", 5.0, 4.0, at(5, 10), 0, 1.0, 0.25),
    ]


def test_forecasts_are_scored_against_daily_means(spark):
    quotes = usable_ticks(ticks(spark, ("EUR", 1.0, at(2, 9), 1), ("EUR", 3.0, at(2, 10), 2), ("EUR", 4.0, at(3), 3), ("IDR", 0.0, at(2), 4), ("GBP", 1.0, at(2), 5)))
    store = spark.createDataFrame([
        (on(1), on(2), "EUR", 3.0), (on(1), on(3), "EUR", 2.0), (on(1), on(4), "EUR", 9.0),  # nothing is known of the 4th
        (on(1), on(2), "IDR", 2.0), (on(3), on(4), "EUR", 9.0),
    ], FORECAST)
    assert rows(forecast_backtest(store, quotes)) == [(on(1), "EUR", 2, 1.5, -0.5, 0.5), (on(1), "IDR", 1, 2.0, 2.0, None)]
    # GBP was never forecast; the 2nd has no run at all, the 3rd has one with EUR in it.
    assert rows(missing_forecast_runs(store, quotes)) == [(on(2), "EUR", 2, False), (on(2), "IDR", 1, False)]


def test_backfill_replaces_whole_runs_and_keeps_the_others(spark, scratch):
    old = [(on(1), on(2), "EUR", 7.0), (on(5), on(6), "EUR", 8.0), (on(5), on(6), "GBP", 9.0)]
    write_forecast(spark.createDataFrame(old, FORECAST), f"{scratch}/forecasts")
    quotes = usable_ticks(ticks(spark, ("EUR", 1.0, at(5, 9), 1), ("EUR", 3.0, at(5, 10), 2), ("IDR", 6.0, at(7), 3)))
    for _ in range(2):
        backfill_forecasts(quotes, f"{scratch}/forecasts")
        found = read_forecasts(spark, f"{scratch}/forecasts").select("run_date", "date", "currency", "forecasted_rate")
        flat = [(on(run), on(run + lead), code, rate) for run, code, rate in [(5, "EUR", 2.0), (7, "IDR", 6.0)] for lead in range(1, 25)]
        assert rows(found.where("date < '2024-01-30'")) == sorted([old[0], *(r for r in flat if r[1] < on(30))], key=str)
        assert found.count() == 61
