"""Plan shape: built-in expressions only, one scan, pruning reaches the files."""

from __future__ import annotations

import datetime as dt

from fxrates.operators.ledger import convert_ledger
from fxrates.operators.trend import forecast_rates
from fxrates.operators.versions import usable_ticks
from fxrates.sources.store import compact_store, read_quote_folders, read_table, read_ticks
from fxrates.plans import tables
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_stays_in_the_jvm_with_one_scan(spark):
    plan = plan_text(tables.forecast_rates(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


def test_day_scan_prunes_partitions(spark, scratch):
    store = f"{scratch}/ticks"
    compact_store(tables._ticks(spark, data_dir("sf0.001")), store)
    df = read_ticks(spark, store, dt.date(2024, 6, 30), dt.date(2024, 6, 30))
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(date" in plan
    assert df.count() <= tables.scan_day(spark, data_dir("sf0.001")).count()


def test_compacted_store_skips_the_dedupe_shuffle(spark, scratch):
    store = f"{scratch}/ticks"
    compact_store(tables._ticks(spark, data_dir("sf0.001")), store)
    raw = plan_text(forecast_rates(usable_ticks(read_ticks(spark, store))))
    compacted = plan_text(forecast_rates(usable_ticks(read_ticks(spark, store), compacted=True)))
    assert compacted.count("Exchange hashpartitioning") < raw.count("Exchange hashpartitioning")
    a = sorted(forecast_rates(usable_ticks(read_ticks(spark, store))).collect())
    b = sorted(forecast_rates(usable_ticks(read_ticks(spark, store), compacted=True)).collect())
    assert [r[:2] for r in a] == [r[:2] for r in b]
    assert all(abs(x[2] - y[2]) <= 1e-9 * max(1.0, abs(x[2])) for x, y in zip(a, b))


def test_reports_read_the_ticks_once_and_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    assert plan_text(tables.spike_ticks(spark, folder)).count("Scan parquet") == 1
    assert "Pandas" not in plan_text(tables.ewma_daily_close(spark, folder))


def test_duplicate_bodies_are_not_shuffled(spark):
    plan = plan_text(tables.duplicate_payloads(spark, data_dir("sf0.001")))
    assert "Exchange hashpartitioning" in plan and "hashpartitioning(payload" not in plan


def test_quote_folders_become_a_store(spark, scratch):
    day = dt.date(2024, 1, 2)
    for hour, rate in ((9, 10.0), (10, 20.0)):
        row = ("IDR", rate, dt.datetime(2024, 1, 2, hour), day)
        quote = spark.createDataFrame([row], "currency string, rate double, timestamp timestamp, date date")
        quote.write.parquet(f"{scratch}/quotes/{day}/{hour:02d}-00-00.parquet")
    compact_store(read_quote_folders(spark, f"{scratch}/quotes"), f"{scratch}/ticks")
    ticks = read_ticks(spark, f"{scratch}/ticks")
    assert [r.rate for r in ticks.orderBy("seq").collect()] == [10.0, 20.0]
    assert ticks.where("seq >= 0").count() == 0
    forecast = forecast_rates(usable_ticks(ticks, compacted=True)).collect()
    assert len(forecast) == 30 and all(r.forecasted_rate == 15.0 for r in forecast)


def test_large_histories_are_resolved_in_more_parts(spark, scratch, monkeypatch):
    row = ("IDR", 1.0, dt.datetime(2024, 1, 2, 9), dt.date(2024, 1, 2))
    later = (*row[:3], dt.date(2024, 1, 3))
    quotes = spark.createDataFrame([row, (row[0], 2.0, *row[2:]), later], "currency string, rate double, timestamp timestamp, date date")
    quotes.write.parquet(f"{scratch}/quotes/2024-01-02/09-00-00.parquet")
    few = read_quote_folders(spark, f"{scratch}/quotes")
    monkeypatch.setattr("fxrates.sources.store.PART_BYTES", 100)
    many = read_quote_folders(spark, f"{scratch}/quotes")
    assert few.rdd.getNumPartitions() == 1 and many.rdd.getNumPartitions() > 10
    assert [(r.rate, r.date.day) for r in many.collect()] == [(r.rate, r.date.day) for r in few.collect()] == [(1.0, 3)]


def test_ledger_lookup_shuffles_the_ticks_once(spark):
    ticks = usable_ticks(read_table(spark, data_dir("sf0.001"), "rate_ticks"), compacted=True)
    booked = [(1, dt.datetime(2024, 1, 2), "EUR", 1.0), (2, dt.datetime(2024, 3, 2), "IDR", 1.0)]
    entries = spark.createDataFrame(booked, "event_id bigint, booked_at timestamp, currency string, amount double")
    found = convert_ledger(entries, ticks)
    assert all(r.rate > 0 for r in found.collect())
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Scan parquet") == 1
