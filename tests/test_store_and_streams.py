"""Tick-store upserts, appends and the streaming jobs, including stops and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fxrates import schemas
from fxrates.operators.trend import forecast_by_run_date
from fxrates.operators.versions import usable_ticks
from fxrates.plans.ingest import append_ingest, ingest_payloads
from fxrates.sources.store import read_append_store, read_forecasts, read_quote_days, read_ticks, upsert_ticks, write_forecast
from fxrates.streaming import jobs

# Made-up provider responses for the test, delivered in three batches.
BATCHES = [
    [(1, '{"timestamp":1704067200,"rates":{"IDR":15500}}'),
     (2, '{"timestamp":1704153599,"rates":{"IDR":15510.5,"EUR":0.91}}')],
    [(4, '{"timestamp":1704160800,"rates":{"IDR":"15520.5"}}'),
     (5, '{"timestamp":1704164400,"rates":{"IDR":null}}'),
     (6, '{"error":true}'),
     (7, "not json"),
     (8, '{"timestamp":1704168000,"rates":{"EUR":0.92}}')],
    [(3, '{"timestamp":1704067200,"rates":{"IDR":15505}}')],
]
RECEIVED = dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)


def payload_frame(spark, rows):
    return spark.createDataFrame(
        [(s, RECEIVED.replace(tzinfo=None), p) for s, p in rows],
        "seq bigint, received_at timestamp, payload string",
    )


def land(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "seq": pa.array([s for s, _ in rows], pa.int64()),
        "received_at": pa.array([RECEIVED] * len(rows), pa.timestamp("us", tz="UTC")),
        "payload": pa.array([p for _, p in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def snapshot(df):
    return sorted(tuple(r) for r in df.collect())


def test_batch_upserts(spark, scratch):
    store, quarantine = f"{scratch}/ticks", f"{scratch}/quarantine"
    counts = []
    for i, batch in enumerate(BATCHES):
        ingest_payloads(spark, payload_frame(spark, batch), store, quarantine, f"{scratch}/s{i}")
        counts.append(read_ticks(spark, store).count())
    assert counts == [3, 5, 5]
    rows = {(r.currency, r.timestamp): r for r in read_ticks(spark, store).collect()}
    assert rows[("IDR", dt.datetime(2024, 1, 1))].rate == 15505.0
    before = snapshot(read_ticks(spark, store))
    ingest_payloads(spark, payload_frame(spark, BATCHES[0]), store, quarantine, f"{scratch}/again")
    assert snapshot(read_ticks(spark, store)) == before
    reasons = spark.read.parquet(quarantine).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {"bad_rate": 1, "missing_fields": 1, "malformed": 1}


def test_correction_moves_between_days(spark, scratch):
    store = f"{scratch}/ticks"
    old = spark.createDataFrame(
        [("IDR", 1.0, dt.datetime(2024, 1, 1, 23), dt.date(2024, 1, 2), 1),
         ("EUR", 2.0, dt.datetime(2024, 1, 1, 5), dt.date(2024, 1, 1), 2)],
        "currency string, rate double, timestamp timestamp, date date, seq bigint",
    )
    upsert_ticks(spark, old, store, f"{scratch}/s1")
    new = spark.createDataFrame(
        [("IDR", 3.0, dt.datetime(2024, 1, 1, 23), dt.date(2024, 1, 1), 9)], old.schema
    )
    touched = upsert_ticks(spark, new, store, f"{scratch}/s2")
    assert set(touched) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}
    rows = snapshot(read_ticks(spark, store).select("currency", "rate", "date", "seq"))
    assert rows == [("EUR", 2.0, dt.date(2024, 1, 1), 2), ("IDR", 3.0, dt.date(2024, 1, 1), 9)]


def test_append_keeps_versions(spark, scratch):
    store = f"{scratch}/ticks"
    for batch in BATCHES:
        append_ingest(spark, payload_frame(spark, batch), store, f"{scratch}/raw", f"{scratch}/q")
    assert read_append_store(spark, store).count() == 6
    append_ingest(spark, payload_frame(spark, BATCHES[0]), store, f"{scratch}/raw", f"{scratch}/q", load="x")
    append_ingest(spark, payload_frame(spark, BATCHES[0]), store, f"{scratch}/raw", f"{scratch}/q", load="x")
    assert read_append_store(spark, store).count() == 9
    assert spark.read.parquet(f"{scratch}/raw").count() == 8 + 2


def run_stream(spark, scratch, start):
    landing = f"{scratch}/landing"
    for i, batch in enumerate(BATCHES):
        land(landing, f"{i:04d}", batch)
        source = jobs.landed_stream(spark, landing, schemas.QUOTE_PAYLOAD, files_per_batch=1)
        q = start(source)
        q.awaitTermination()
        assert q.exception() is None
    land(landing, "0003", BATCHES[0])
    q = start(jobs.landed_stream(spark, landing, schemas.QUOTE_PAYLOAD, files_per_batch=1))
    q.awaitTermination()


def test_stream_ingest_equals_batch(spark, scratch):
    store = f"{scratch}/ticks"

    def start(source):
        return jobs.start_ingest(source, store, f"{scratch}/q", f"{scratch}/ck", f"{scratch}/st")

    run_stream(spark, scratch, start)
    batch_store = f"{scratch}/batch"
    all_rows = [r for b in BATCHES for r in b]
    ingest_payloads(spark, payload_frame(spark, all_rows), batch_store, f"{scratch}/q2", f"{scratch}/s")
    assert snapshot(read_ticks(spark, store)) == snapshot(read_ticks(spark, batch_store))
    assert read_ticks(spark, store).count() == 5


def test_stream_append_lands_once(spark, scratch):
    store = f"{scratch}/ticks"

    def start(source):
        return jobs.start_append_ingest(source, store, f"{scratch}/raw", f"{scratch}/q", f"{scratch}/ck")

    run_stream(spark, scratch, start)
    assert read_append_store(spark, store).count() == 6 + 3


def test_stream_forecast_refreshes_touched_runs(spark, scratch):
    store, fc = f"{scratch}/ticks", f"{scratch}/fc"
    old = spark.createDataFrame(
        [(dt.date(2023, 12, 31), dt.date(2024, 1, 1), "IDR", 1.0)], schemas.FORECAST
    )
    write_forecast(old, fc)

    def start(source):
        return jobs.start_forecast(source, store, fc, f"{scratch}/q", f"{scratch}/ck", f"{scratch}/st")

    run_stream(spark, scratch, start)
    want = forecast_by_run_date(usable_ticks(read_ticks(spark, store)), 1).unionByName(old)
    assert snapshot(read_forecasts(spark, fc)) == snapshot(want.select(*schemas.FORECAST_COLUMNS))


def test_stream_bars_and_latest(spark, scratch):
    from fxrates.operators.bars import daily_ohlc
    from fxrates.operators.verify import latest_per_currency

    store, bars, latest = f"{scratch}/ticks", f"{scratch}/bars", f"{scratch}/latest"

    def start_bars(source):
        return jobs.start_daily_bars(source, store, bars, f"{scratch}/q", f"{scratch}/ck", f"{scratch}/st")

    run_stream(spark, scratch, start_bars)
    want = daily_ohlc(usable_ticks(read_ticks(spark, store)))
    assert snapshot(jobs.read_daily_bars(spark, bars)) == snapshot(want)

    store2 = f"{scratch}/ticks2"
    ingest_payloads(spark, payload_frame(spark, BATCHES[0]), store2, f"{scratch}/q3", f"{scratch}/s3")
    jobs.build_latest_rates(spark, store2, latest)

    def start_latest(source):
        return jobs.start_latest_rates(source, store2, latest, f"{scratch}/q4", f"{scratch}/ck2", f"{scratch}/st2")

    run_stream(spark, f"{scratch}/b", start_latest)
    want = latest_per_currency(usable_ticks(read_ticks(spark, store2)))
    assert snapshot(jobs.read_latest_rates(spark, latest)) == snapshot(want)
    assert {r.currency for r in want.collect()} == {"IDR", "EUR"}


def test_stream_splits_into_many_batches(spark, scratch):
    landing = f"{scratch}/landing"
    for i, batch in enumerate(BATCHES):
        land(landing, f"{i:04d}", batch)
    store = f"{scratch}/ticks"
    source = jobs.landed_stream(spark, landing, schemas.QUOTE_PAYLOAD, files_per_batch=1)
    q = jobs.start_ingest(source, store, f"{scratch}/q", f"{scratch}/ck", f"{scratch}/st")
    q.awaitTermination()
    assert q.exception() is None
    assert q.lastProgress is not None and q.lastProgress["batchId"] == 2
    rows = {(r.currency, r.timestamp): r.rate for r in read_ticks(spark, store).collect()}
    assert len(rows) == 5 and rows[("IDR", dt.datetime(2024, 1, 1))] == 15505.0


def test_missing_store_is_an_error(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        read_ticks(spark, f"{scratch}/absent").count()


def test_daily_forecast_replaces_only_its_run(spark, scratch):
    from fxrates.plans.forecasting import daily_forecast

    store, fc = f"{scratch}/ticks", f"{scratch}/fc"
    ingest_payloads(spark, payload_frame(spark, [r for b in BATCHES for r in b]), store, f"{scratch}/q", f"{scratch}/s")
    old = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.date(2024, 1, 2), "GBP", 5.0),
         (dt.date(2023, 12, 31), dt.date(2024, 1, 1), "IDR", 1.0)],
        schemas.FORECAST,
    )
    write_forecast(old, fc)
    assert daily_forecast(spark, store, fc, dt.date(2024, 1, 1)) is True
    rows = read_forecasts(spark, fc).collect()
    assert {r.run_date for r in rows} == {dt.date(2024, 1, 1), dt.date(2023, 12, 31)}
    assert not any(r.currency == "GBP" for r in rows)
    assert len([r for r in rows if r.run_date == dt.date(2024, 1, 1)]) == 60
    before = snapshot(read_forecasts(spark, fc))
    assert daily_forecast(spark, store, fc, dt.date(2024, 1, 9)) is False
    assert daily_forecast(spark, store, fc, dt.date(2024, 1, 1)) is True
    assert snapshot(read_forecasts(spark, fc)) == before


def test_replayed_batch_refreshes_days_touched_before_a_failure(spark, scratch):
    store, fc = f"{scratch}/ticks", f"{scratch}/fc"
    old = spark.createDataFrame(
        [("IDR", 1.0, dt.datetime(2024, 1, 1, 0), dt.date(2024, 1, 2), 1)],
        "currency string, rate double, timestamp timestamp, date date, seq bigint",
    )
    upsert_ticks(spark, old, store, f"{scratch}/s0")
    stale = spark.createDataFrame(
        [(dt.date(2024, 1, 2), dt.date(2024, 1, 3), "IDR", 1.0)], schemas.FORECAST
    )
    write_forecast(stale, fc)
    landing = f"{scratch}/landing"
    # Seq 3 re-quotes 2024-01-01 00:00, a quote stored under 2024-01-02.
    land(landing, "0000", BATCHES[2])
    calls = []

    def flaky(spark_, touched, batch_id):
        calls.append(sorted(touched))
        if len(calls) == 1:
            raise RuntimeError("made-up failure after the upsert, for the test")
        from fxrates.plans.forecasting import refresh_forecasts

        refresh_forecasts(spark_, store, fc, touched)

    def run():
        source = jobs.landed_stream(spark, landing, schemas.QUOTE_PAYLOAD)
        q = jobs.start_ingest(source, store, f"{scratch}/q", f"{scratch}/ck", f"{scratch}/st", on_batch=flaky)
        try:
            q.awaitTermination()
        except Exception:
            pass
        return q

    run()
    run()
    assert calls[0] == calls[1] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = read_forecasts(spark, fc).collect()
    assert {r.run_date for r in rows} == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}
    assert {r.forecasted_rate for r in rows if r.run_date == dt.date(2024, 1, 1)} == {15505.0}
    assert {r.forecasted_rate for r in rows if r.run_date == dt.date(2024, 1, 2)} == {1.0}


TICK = "currency string, rate double, timestamp timestamp, date date, seq bigint"


def spoil(store, day):
    """Fill the day's files with text made up for the test, so that reading them fails."""
    files = glob.glob(f"{store}/date={day}/*.parquet")
    assert files
    for name in files:
        for old in (name, os.path.join(os.path.dirname(name), f".{os.path.basename(name)}.crc")):
            if os.path.exists(old):
                os.remove(old)
        with open(name, "w") as f:
            f.write("not parquet")


def test_late_quote_opens_only_days_that_may_hold_it(spark, scratch):
    first = dt.datetime(2024, 1, 1, 20)
    rows = [("IDR", 1.0, first + dt.timedelta(days=n), first.date() + dt.timedelta(days=n), n) for n in range(31)]
    # The quote of January 1 is filed a day late.
    rows[0] = rows[0][:3] + (dt.date(2024, 1, 2), 0)
    store = f"{scratch}/ticks"
    upsert_ticks(spark, spark.createDataFrame(rows, TICK), store, f"{scratch}/s")
    newest = ("IDR", 2.0, first + dt.timedelta(days=31), dt.date(2024, 2, 1), 40)
    upsert_ticks(spark, spark.createDataFrame([newest], TICK), store, f"{scratch}/s")
    # Files that were filled with text do not stop an upsert that has no quotes of their days.
    spoil(store, "2024-01-15")
    batch = [newest[:1] + (3.0,) + newest[2:4] + (50,), ("IDR", 4.0, first, first.date(), 51)]
    touched = upsert_ticks(spark, spark.createDataFrame(batch, TICK), store, f"{scratch}/s")
    assert touched == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 1)]
    kept = read_ticks(spark, store).where("date <> '2024-01-15'").select("rate", "date", "seq")
    want = [(1.0, r[3], r[4]) for r in rows[1:] if r[4] != 14] + [(4.0, first.date(), 51), (3.0, dt.date(2024, 2, 1), 50)]
    assert snapshot(kept) == sorted(want)


def test_index_covers_quotes_filed_under_any_day(spark, scratch):
    at = dt.datetime(2024, 1, 1, 23)
    old = [("IDR", 1.0, at, dt.date(2020, 5, 5), 1), (None, 2.0, at, None, 2), ("EUR", 3.0, None, dt.date(2024, 3, 1), 3)]
    new = [("IDR", 4.0, at, dt.date(2024, 1, 1), 9), (None, 5.0, at, dt.date(2024, 1, 1), 9), ("EUR", 6.0, None, None, 9)]
    store = f"{scratch}/ticks"
    for rows in (old, new, old):
        upsert_ticks(spark, spark.createDataFrame(rows, TICK), store, f"{scratch}/s")
    assert sorted(r.rate for r in read_ticks(spark, store).collect()) == [4.0, 5.0, 6.0]


def test_latest_rates_start_from_nothing(spark, scratch):
    def start(source):
        return jobs.start_latest_rates(source, f"{scratch}/ticks", f"{scratch}/latest", f"{scratch}/q", f"{scratch}/ck", f"{scratch}/st")

    run_stream(spark, scratch, start)
    rows = {r.currency: (r.rate, r.seq) for r in jobs.read_latest_rates(spark, f"{scratch}/latest").collect()}
    assert rows == {"IDR": (15520.5, 4), "EUR": (0.92, 8)}


def snapshots(spark, rows):
    return spark.createDataFrame(rows, schemas.COMPARISON_PAYLOAD)


def test_stream_reconciles_with_ticks_of_earlier_days(spark, scratch):
    day = lambda d, h, m=0: dt.datetime(2024, 1, d, h, m)
    ticks = [
        ("IDR", 10.0, day(1, 5), dt.date(2024, 1, 1), 1),
        ("IDR", 20.0, day(1, 23, 59), dt.date(2024, 1, 2), 2),  # filed a day late
        ("IDR", 0.0, day(4, 1), dt.date(2024, 1, 4), 3),  # a zero rate is never compared
        ("IDR", 40.0, day(4, 12), dt.date(2024, 1, 4), 4),
        ("EUR", 2.0, day(4, 12), dt.date(2024, 1, 4), 5),
    ]
    upsert_ticks(spark, spark.createDataFrame(ticks, TICK), f"{scratch}/ticks", f"{scratch}/s")
    body = '{"conversion_rates":{"IDR":50,"EUR":1}}'
    fetched = [(1, day(1, 4), body), (2, day(1, 5), body), (3, day(3, 9), body), (4, day(4, 11, 59), body), (5, day(4, 12), body)]
    for n, row in enumerate(fetched):
        snapshots(spark, [row]).coalesce(1).write.parquet(f"{scratch}/in/{n}")
    for _ in range(2):  # a restart adds nothing
        source = jobs.landed_stream(spark, f"{scratch}/in/*", schemas.COMPARISON_PAYLOAD, files_per_batch=2)
        q = jobs.start_reconcile(source, f"{scratch}/ticks", f"{scratch}/out", f"{scratch}/ck", f"{scratch}/st")
        q.awaitTermination()
        assert q.exception() is None
        rows = jobs.read_loads(spark, f"{scratch}/out", schemas.RECONCILED).collect()
        found = sorted((r.seq, r.currency, r.stored_rate, r.age_seconds, r.difference) for r in rows)
        assert found == [
            (2, "IDR", 10.0, 0, 40.0), (3, "IDR", 20.0, 33 * 3600 + 60, 30.0), (4, "IDR", 20.0, 60 * 3600, 30.0),
            (5, "EUR", 2.0, 0, 1.0), (5, "IDR", 40.0, 0, 10.0),
        ]


def test_snapshot_reads_only_the_ticks_of_its_day(spark, scratch):
    ticks = [("IDR", float(d), dt.datetime(2024, 1, d, 6), dt.date(2024, 1, d), d) for d in range(1, 10)]
    store = f"{scratch}/ticks"
    upsert_ticks(spark, spark.createDataFrame(ticks, TICK), store, f"{scratch}/s")
    jobs.last_of_each_day(read_ticks(spark, store)).write.parquet(f"{scratch}/closes")
    read_quote_days(spark, store).write.parquet(f"{scratch}/index")
    spoil(store, "2024-01-04")
    closes, index = spark.read.parquet(f"{scratch}/closes"), spark.read.parquet(f"{scratch}/index")
    known = jobs.ticks_known_on(read_ticks(spark, store), closes, index, [dt.date(2024, 1, 8)])
    assert sorted(r.rate for r in known.collect()) == [float(d) for d in range(1, 10)]
