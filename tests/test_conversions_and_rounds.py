"""Ledger conversion, tuned windows, bands, fallback rates, repair, imports and the daily round on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.errors import AnalysisException, PySparkException

from fxrates import schemas
from fxrates.operators.fallback import daily_rates_with_fallback
from fxrates.operators.forecasts import forecast_bands
from fxrates.operators.ledger import convert_ledger, restate_ledger
from fxrates.operators.repair import repaired_ticks, unusable_ticks
from fxrates.operators.tuning import tuned_forecast
from fxrates.plans import tables
from fxrates.plans.imports import import_forecast_history, import_tick_history
from fxrates.plans.rounds import daily_round
from fxrates.sources.store import compact_store, read_forecasts, read_ticks, write_forecast
from tests.conftest import data_dir

TICK = "currency string, rate double, timestamp timestamp, date date, seq bigint"
DAY = dt.date(2024, 1, 1)


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def tick(code, rate, when, seq=1):
    return (code, rate, when, when.date(), seq)


def ticks(spark, *rows):
    return spark.createDataFrame(list(rows), TICK)


def test_every_ledger_entry_stays(spark):
    quotes = ticks(spark, tick("EUR", 0.5, at(2, 9)), tick("EUR", 0.0, at(2, 10)), tick("EUR", 0.8, at(2, 12)), tick("IDR", 100.0, at(1)))
    booked = [
        (1, at(2, 9), "EUR", 10.0), (1, at(2, 9), "EUR", 10.0),  # a repeated row, booked at the very quote
        (2, at(2, 11, 59), "EUR", None), (3, at(2, 8), "EUR", 5.0), (4, at(9), "IDR", 50.0),
        (5, None, "EUR", 1.0), (6, at(3), None, 1.0), (7, at(3), "XXX", 1.0),
    ]
    entries = spark.createDataFrame(booked, "event_id bigint, booked_at timestamp, currency string, amount double")
    found = Counter((r.event_id, r.rate, r.rate_at, r.usd_amount) for r in convert_ledger(entries, quotes).collect())
    assert found == Counter({
        (1, 0.5, at(2, 9), 20.0): 2, (2, 0.5, at(2, 9), None): 1, (3, None, None, None): 1, (4, 100.0, at(1), 0.5): 1,
        (5, None, None, None): 1, (6, None, None, None): 1, (7, None, None, None): 1,
    })
    assert convert_ledger(entries.limit(0), quotes).count() == 0
    assert convert_ledger(entries, quotes.limit(0)).where("rate is null").count() == len(booked)


def test_only_changed_entries_are_restated(spark):
    before = ticks(spark, tick("EUR", 0.5, at(2)), tick("GBP", 2.0, at(2)))
    after = ticks(spark, tick("EUR", 0.5, at(2)), tick("EUR", 0.5, at(3)), tick("EUR", 0.25, at(5)), tick("GBP", 2.0, at(2)), tick("IDR", 10.0, at(1)))
    booked = [(1, at(4), "EUR", 1.0), (2, at(6), "EUR", 1.0), (2, at(6), "EUR", 1.0), (3, at(4), "GBP", 1.0), (4, at(4), "IDR", 20.0), (5, None, "IDR", 1.0)]
    entries = spark.createDataFrame(booked, "event_id bigint, booked_at timestamp, currency string, amount double")
    found = sorted((r.event_id, r.old_usd_amount, r.new_usd_amount, r.change) for r in restate_ledger(entries, before, after).collect())
    assert found == [(2, 2.0, 4.0, 2.0), (2, 2.0, 4.0, 2.0), (4, None, 2.0, None)]
    assert restate_ledger(entries, after, after).count() == 0


def test_tuned_window_follows_the_series(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    row = lambda code, n, rate: (code, float(rate), dt.datetime.combine(day(n), dt.time()), day(n), n)
    rows = [row("LIN", n, 3 * n) for n in range(120)]  # any window of two days or more fits a line exactly
    rows += [row("ALT", n, 10 + (n % 2)) for n in range(120)]  # long windows see the mean
    rows += [row("NEW", 119, 7)]  # no score at all
    found = {}
    for r in tuned_forecast(ticks(spark, *rows), [day(40), day(80)], windows=(1, 7, 30)).collect():
        found.setdefault(r.currency, []).append(r)
    assert {c: len(v) for c, v in found.items()} == {"LIN": 30, "ALT": 30, "NEW": 30}
    assert {(r.window_days, round(r.forecasted_rate - 3 * (r.date - DAY).days, 6)) for r in found["LIN"]} == {(7, 0.0)}
    assert {r.window_days for r in found["ALT"]} == {30} and math.isclose(found["ALT"][0].mae, 0.5, rel_tol=0.01)
    assert {(r.window_days, r.forecasted_rate, r.mae) for r in found["NEW"]} == {(1, 7.0, None)}


def test_tuning_reads_the_ticks_once(spark):
    df = tables.tuned_forecast(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1 or final.count("ReusedExchange") >= final.count("Scan parquet") - 1


def test_band_leaves_out_a_twentieth_at_each_end(spark):
    runs = [(DAY + dt.timedelta(days=n), DAY + dt.timedelta(days=n + 1), "EUR", 100.0) for n in range(22)]
    runs += [(DAY, DAY + dt.timedelta(days=1), "GBP", 5.0)]
    realised = [("EUR", 100.0 + n, dt.datetime.combine(r[1], dt.time()), r[1], n) for n, r in enumerate(runs[:21])]
    found = {r.currency: (r.past_errors, r.low, r.high) for r in forecast_bands(spark.createDataFrame(runs, schemas.FORECAST), ticks(spark, *realised)).collect()}
    # 21 past errors, 0 to 20: two are left out at each end, that is all but the second ones.
    assert found == {"EUR": (21, 101.0, 119.0), "GBP": (0, None, None)}


def test_stored_rates_come_before_the_feed(spark):
    feed = [(1, at(1, 5), "EUR", 9.0), (2, at(2, 5), "EUR", 1.0), (3, at(2, 6), "EUR", 2.0), (4, at(2, 6), "EUR", 3.0),
            (5, at(2), "USD", 1.0), (6, at(2), "eur", 4.0), (7, at(3), "EUR", 0.0), (8, at(4), None, 1.0)]
    feed = spark.createDataFrame(feed, "seq bigint, fetched_at timestamp, currency string, rate double")
    stored = ticks(spark, tick("EUR", 7.0, at(1, 1)), tick("EUR", 8.0, at(1, 2)), tick("EUR", 0.0, at(1, 3)), tick("EUR", 0.0, at(2, 3)))
    found = sorted(map(tuple, daily_rates_with_fallback(stored, feed).collect()))
    assert found == [("EUR", DAY, 8.0, "store"), ("EUR", dt.date(2024, 1, 2), 3.0, "feed"), ("eur", dt.date(2024, 1, 2), 4.0, "feed")]


def test_repair_keeps_supersedes_or_refuses_every_row(spark):
    rows = [
        ("idr", 1.0, at(1, 23), DAY, 1), (" IDR\n", 2.0, at(1, 23), dt.date(2024, 1, 9), 2), ("IDR", math.nan, at(1, 23), DAY, 3),
        ("IDR", 0.0, at(2), None, 4), ("IDR", 0.0, at(2), None, 4), (" \t", 1.0, at(2), DAY, 5), (None, 1.0, at(2), DAY, 6), ("EUR", 1.0, None, DAY, 7), ("EUR", None, at(2), DAY, 8),
    ]
    once = repaired_ticks(ticks(spark, *rows))
    kept = sorted(map(tuple, once.collect()))
    assert kept == [("IDR", 0.0, at(2), dt.date(2024, 1, 2), 4), ("IDR", 2.0, at(1, 23), DAY, 2)]
    assert sorted(map(tuple, repaired_ticks(once).collect())) == kept
    refused = sorted((r.seq, r.reason) for r in unusable_ticks(ticks(spark, *rows)).collect())
    assert refused == [(3, "bad_rate"), (5, "missing_currency"), (6, "missing_currency"), (7, "missing_timestamp"), (8, "bad_rate")]
    shifted = repaired_ticks(ticks(spark, *rows), "Asia/Jakarta").collect()
    assert {r.date for r in shifted} == {dt.date(2024, 1, 2)}


def test_histories_are_imported_whole_and_only_once(spark, scratch):
    old = spark.createDataFrame([(DAY, "EUR", -1.0)], "date date, currency string, forecasted_rate double")
    for run in ("2023-12-30", "2023-12-31"):
        old.write.parquet(f"{scratch}/2020-01-01/runs/{run}/forecast.parquet")
    quotes = [("EUR", math.nan, at(1, 5), DAY), ("eur ", 2.0, at(1, 6), DAY), ("EUR", 0.0, at(2, 6), dt.date(2024, 1, 3))]
    for n, row in enumerate(quotes):
        frame = spark.createDataFrame([row], "currency string, rate double, timestamp timestamp, date date")
        frame.write.parquet(f"{scratch}/quotes/{row[3]}/{n:02d}-00-00.parquet")
    for _ in range(2):
        import_forecast_history(spark, f"{scratch}/2020-01-01/runs", f"{scratch}/forecasts")
        rows = sorted(map(tuple, read_forecasts(spark, f"{scratch}/forecasts").collect()))
        assert rows == [(dt.date(2023, 12, d), DAY, "EUR", -1.0) for d in (30, 31)]
        import_tick_history(spark, f"{scratch}/quotes", f"{scratch}/ticks", f"{scratch}/staging")
        found = {(r.currency, r.seq, str(r.rate), r.date) for r in read_ticks(spark, f"{scratch}/ticks").collect()}
        seconds = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp())
        assert found == {(c, seconds(t), str(rate), d) for c, rate, t, d in quotes}
    for job in (lambda: import_forecast_history(spark, f"{scratch}/none", f"{scratch}/x"), lambda: import_tick_history(spark, f"{scratch}/none", f"{scratch}/x", f"{scratch}/y")):
        with pytest.raises(AnalysisException):
            job()
    old.write.parquet(f"{scratch}/undated/latest/forecast.parquet")
    with pytest.raises(PySparkException):
        import_forecast_history(spark, f"{scratch}/undated", f"{scratch}/forecasts")


def test_second_round_changes_nothing(spark, scratch):
    compact_store(ticks(spark, tick("EUR", 1.0, at(1))), f"{scratch}/ticks")
    write_forecast(spark.createDataFrame([(DAY, at(2).date(), "GBP", 9.0)], schemas.FORECAST), f"{scratch}/forecasts")
    # Made-up provider responses for the test.
    bodies = [(10, at(1, 9), '{"timestamp":1704099600,"rates":{"EUR":3,"GBP":"x"}}'), (11, at(1, 9), "refused")]
    payloads = spark.createDataFrame(bodies, schemas.QUOTE_PAYLOAD)
    feed = spark.createDataFrame([(1, at(1, 10), '{"conversion_rates":{"EUR":2.5,"GBP":1}}')], schemas.COMPARISON_PAYLOAD)
    watchlist = spark.createDataFrame([("EUR", 1), ("GBP", 2)], schemas.WATCHLIST)
    for _ in range(2):
        report = daily_round(
            spark, payloads, feed, watchlist, f"{scratch}/ticks", f"{scratch}/forecasts", f"{scratch}/refused", f"{scratch}/staging", DAY
        )
        rows = sorted(map(tuple, report.watchlist.collect()))
        assert rows == [("EUR", 1, 2.5, 3.0, 0.5, "compared", 2.0), ("GBP", 2, 1.0, 0.0, 0.0, "missing_in_store", None)]
        assert report.verification.profile.first().total_records == 2
        assert spark.read.parquet(f"{scratch}/refused").count() == 2
        assert read_forecasts(spark, f"{scratch}/forecasts").count() == 30
