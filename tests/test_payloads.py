"""Decoding, typing and quarantine of landed payloads."""

from __future__ import annotations

import datetime as dt

from fxrates.operators.versions import dedupe_ticks
from fxrates.sources.payloads import (
    classify_payloads,
    decode_comparison_payloads,
    decode_rate_payloads,
    normalize_ticks,
    rejected_payloads,
)

# Made-up provider responses for the test, including broken ones.
PAYLOADS = [
    (1, '{"timestamp":1704067200,"rates":{"IDR":15500}}'),
    (2, '{"timestamp":1704153599,"rates":{"IDR":15510.5,"EUR":0.91}}'),
    (3, '{"timestamp":1704067200,"rates":{"IDR":15505}}'),
    (4, '{"timestamp":1704160800,"rates":{"IDR":"15520.5"}}'),
    (5, '{"timestamp":1704164400,"rates":{"IDR":null}}'),
    (6, '{"error":true}'),
    (7, "not json"),
    (8, '{"timestamp":1704168000,"rates":{"EUR":0.92}}'),
]


def frame(spark, rows=PAYLOADS):
    return spark.createDataFrame(
        [(s, dt.datetime(2024, 1, 3), p) for s, p in rows],
        "seq bigint, received_at timestamp, payload string",
    )


def test_normalize_keeps_good_entries(spark):
    ticks = normalize_ticks(frame(spark)).collect()
    assert len(ticks) == 6
    latest = dedupe_ticks(normalize_ticks(frame(spark))).collect()
    assert len(latest) == 5
    assert sum(1 for t in latest if t.currency == "IDR") == 3
    assert {t.rate for t in latest if t.timestamp == dt.datetime(2024, 1, 1)} == {15505.0}
    by_seq = {(t.seq, t.currency): t for t in ticks}
    assert by_seq[(4, "IDR")].rate == 15520.5
    assert by_seq[(1, "IDR")].timestamp == dt.datetime(2024, 1, 1, 0, 0, 0)
    assert by_seq[(2, "EUR")].date == dt.date(2024, 1, 1)


def test_day_follows_time_zone(spark):
    ticks = normalize_ticks(frame(spark), tz="Asia/Jakarta").collect()
    late = [t for t in ticks if t.seq == 2]
    assert {t.date for t in late} == {dt.date(2024, 1, 2)}


def test_rejections_with_reasons(spark):
    rows = {(r.seq, r.currency, r.reason) for r in rejected_payloads(frame(spark)).collect()}
    assert rows == {(5, "IDR", "bad_rate"), (6, None, "missing_fields"), (7, None, "malformed")}


def test_every_entry_accounted_once(spark):
    classified = classify_payloads(frame(spark)).collect()
    good = [r for r in classified if r.reason is None]
    bad_entries = [r for r in classified if r.reason == "bad_rate"]
    raw = decode_rate_payloads(frame(spark)).collect()
    refused_whole = {r.seq for r in classified if r.reason in ("malformed", "missing_fields")}
    entries = [r for r in raw if r.seq not in refused_whole]
    assert len(good) + len(bad_entries) == len(entries)


def test_value_typing(spark):
    odd = [
        (1, '{"timestamp":"1704067200","rates":{"A":"2.3e-05","B":"N/A","C":true,"D":" 1","E":1e999,"F":{"x":1}}}'),
        (2, '{"timestamp":1704067200.5,"rates":{"A":1}}'),
        (3, '{"timestamp":1704067200,"rates":{}}'),
        (4, '{"timestamp":1704067200,"rates":{"A":1},"x":"trunc'),
        (5, '[{"timestamp":1704067200,"rates":{"A":1}}]'),
    ]
    raw = {(r.seq, r.currency): r for r in decode_rate_payloads(frame(spark, odd)).collect()}
    assert raw[(1, "A")].rate == 2.3e-05
    assert raw[(1, "A")].quote_epoch is None
    assert all(raw[(1, c)].rate is None for c in "BCDEF")
    assert raw[(2, "A")].quote_epoch is None
    assert (4, "A") not in raw and (5, "A") not in raw
    reasons = {r.seq: r.reason for r in rejected_payloads(frame(spark, odd)).collect() if r.currency is None}
    assert reasons == {1: "missing_fields", 2: "missing_fields", 3: "missing_fields", 4: "malformed", 5: "malformed"}


def test_comparison_decoding(spark):
    rows = [
        (1, dt.datetime(2024, 1, 2), '{"result":"success","conversion_rates":{"USD":1,"EUR":"0.91","X":null}}'),
        (2, dt.datetime(2024, 1, 3), '{"result":"error","error-type":"quota"}'),
        (3, dt.datetime(2024, 1, 4), '{"result":"success","conversion_rates":{"USD":1,'),
    ]
    df = spark.createDataFrame(rows, "seq bigint, fetched_at timestamp, payload string")
    out = {(r.seq, r.currency): r.rate for r in decode_comparison_payloads(df).collect()}
    assert out == {(1, "USD"): 1.0, (1, "EUR"): 0.91, (1, "X"): None}
