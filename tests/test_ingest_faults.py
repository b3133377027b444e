"""Payloads and batches that must not stop ingest or change its result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxrates import schemas
from fxrates.plans.ingest import ingest_payloads
from fxrates.sources.payloads import decode_rate_payloads, normalize_ticks, rejected_payloads
from fxrates.sources.store import compact_store, read_forecasts, read_ticks, upsert_ticks, write_forecast, write_store
from fxrates.streaming import jobs

AT = dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc)
EPOCH = int(AT.timestamp())
TICK = "currency string, rate double, timestamp timestamp, date date, seq bigint"


def landed(spark, *bodies, first=1):
    rows = [(seq, AT, body) for seq, body in enumerate(bodies, first)]
    return spark.createDataFrame(rows, schemas.QUOTE_PAYLOAD)


def body(rates='{"IDR":1.5}', epoch=EPOCH):
    return f'{{"timestamp":{epoch},"base":"USD","rates":{rates}}}'


# The odd bodies below are made up for these tests.
@pytest.mark.parametrize("text", [body() + " trailing", body() + body(), f"{body()},{body()}", body().replace('"', "'"), body()[:-1], "[]", "",
                                  body() + "]", body() + "] x", body() + ",1]", body() + "}", "[" + body() + "]", "5", "null"])
def test_text_that_is_not_one_object_is_malformed(spark, text):
    assert [r["reason"] for r in rejected_payloads(landed(spark, text)).collect()] == ["malformed"]


def test_last_entry_of_a_repeated_key_counts(spark):
    rows = decode_rate_payloads(landed(spark, body('{"IDR":1,"EUR":3,"IDR":2}'))).collect()
    assert sorted((r["currency"], r["rate"]) for r in rows) == [("EUR", 3.0), ("IDR", 2.0)]


def test_number_with_a_line_feed_is_refused(spark):
    assert normalize_ticks(landed(spark, body('{"IDR":"5.5\\n"}'))).count() == 0


def test_instants_beyond_the_calendar_do_not_stop_ingest(spark, scratch):
    batch = landed(spark, body(), body(epoch=EPOCH * 1000), body(epoch=EPOCH * 1000000))
    for _ in range(2):  # a replay changes nothing
        ingest_payloads(spark, batch, f"{scratch}/ticks", f"{scratch}/refused", f"{scratch}/staging")
        assert [r["rate"] for r in read_ticks(spark, f"{scratch}/ticks").collect()] == [1.5]
        assert spark.read.parquet(f"{scratch}/refused").count() == 2


@pytest.mark.parametrize("text", [" " + body() + "\n", "\t" + body('{ "IDR" : 1.5 }')])
def test_white_space_around_an_object_is_fine(spark, text):
    assert [r["rate"] for r in normalize_ticks(landed(spark, text)).collect()] == [1.5]


def test_ancient_and_far_instants_are_stored(spark, scratch):
    epochs = {-62000000000: "0005-04-19", -62135596800: "0001-01-01", -20000000000: "1336-03-23", 253402300799: "9999-12-31", EPOCH: "2024-01-02"}
    bodies = [body(epoch=e) for e in (*epochs, -62135596801, 253402300800)]
    for _ in range(2):
        ingest_payloads(spark, landed(spark, *bodies), f"{scratch}/ticks", f"{scratch}/refused", f"{scratch}/staging")
        rows = read_ticks(spark, f"{scratch}/ticks").select(F.unix_seconds("timestamp"), F.col("date").cast("string")).collect()
        assert {r[0]: r[1] for r in rows} == epochs and len(rows) == len(epochs)
    refused = spark.read.parquet(f"{scratch}/refused").collect()
    assert sorted((r["seq"], r["reason"]) for r in refused) == [(6, "missing_fields"), (7, "missing_fields")]


def test_stream_goes_on_after_an_ancient_instant(spark, scratch):
    landed(spark, body(epoch=-62000000000), body()).coalesce(1).write.parquet(f"{scratch}/in")
    source = jobs.landed_stream(spark, f"{scratch}/in")
    jobs.start_forecast(source, f"{scratch}/ticks", f"{scratch}/forecasts", f"{scratch}/refused", f"{scratch}/checkpoint", f"{scratch}/staging", lookback_days=2).awaitTermination()
    assert read_ticks(spark, f"{scratch}/ticks").count() == 2
    runs = {r[0]: r[1] for r in read_forecasts(spark, f"{scratch}/forecasts").groupBy(F.year("run_date")).count().collect()}
    assert runs == {5: 30, 2024: 30}


def test_upsert_keeps_one_version_of_a_quote_without_time(spark, scratch):
    tick = lambda seq, rate: spark.createDataFrame([("IDR", rate, None, AT.date(), seq)], TICK)
    for seq, rate in ((1, 1.0), (2, 2.0)):
        upsert_ticks(spark, tick(seq, rate), f"{scratch}/ticks", f"{scratch}/staging")
    assert [(r["seq"], r["rate"]) for r in read_ticks(spark, f"{scratch}/ticks").collect()] == [(2, 2.0)]


def test_compacted_store_appears_whole(spark, scratch):
    ticks = spark.createDataFrame([("IDR", 1.0, AT, AT.date(), 1)], TICK)
    compact_store(ticks, f"{scratch}/ticks")
    assert read_ticks(spark, f"{scratch}/ticks").count() == 1
    with pytest.raises(ValueError):
        compact_store(ticks, f"{scratch}/ticks")


def test_streams_into_one_store_keep_both_sets_and_read_folders(spark, scratch):
    for n, code in enumerate(("IDR", "EUR"), 1):
        table = f"{scratch}/in{n}/quote_payloads.parquet"
        landed(spark, body(f'{{"{code}":{n}}}'), first=n).write.parquet(table)
        source = jobs.landed_stream(spark, f"{scratch}/in{n}/quote_payloads.parque[t]")
        jobs.start_append_ingest(source, f"{scratch}/ticks", f"{scratch}/raw", f"{scratch}/refused", f"{scratch}/checkpoint{n}").awaitTermination()
    assert {r["currency"] for r in spark.read.parquet(f"{scratch}/ticks").collect()} == {"IDR", "EUR"}


@pytest.mark.parametrize("old_rows", [True, False])
def test_forecasts_do_not_depend_on_the_batch_split(spark, scratch, old_rows):
    results = []
    for files in (1, 2):
        work = f"{scratch}/{old_rows}-{files}"
        day, other = AT.date(), AT.date() + dt.timedelta(days=1)
        # The stored quote is filed a day late; its first correction moves it, the second empties that day again.
        write_store(spark.createDataFrame([("IDR", 1.0, AT, other, 0)], TICK), f"{work}/ticks")
        runs = [(other if old_rows else dt.date(2023, 1, 1), other + dt.timedelta(days=1), "IDR", 99.0)]
        write_forecast(spark.createDataFrame(runs, schemas.FORECAST), f"{work}/forecasts")
        bodies = landed(spark, body('{"IDR":2.0}'), body('{"IDR":3.0}'))
        for n in range(files):
            part = bodies if files == 1 else bodies.where(F.col("seq") == n + 1)
            part.coalesce(1).write.mode("append").parquet(f"{work}/in")
        source = jobs.landed_stream(spark, f"{work}/in", files_per_batch=1)
        jobs.start_forecast(source, f"{work}/ticks", f"{work}/forecasts", f"{work}/refused", f"{work}/checkpoint", f"{work}/staging").awaitTermination()
        results.append(sorted(map(tuple, read_forecasts(spark, f"{work}/forecasts").collect())))
        assert {r[0] for r in results[-1]} == {day, runs[0][0]}
    assert results[0] == results[1]
