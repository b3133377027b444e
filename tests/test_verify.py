"""Store profile, newest ticks and reconciliation with the second provider."""

from __future__ import annotations

import datetime as dt

import pytest

from fxrates.operators.verify import (
    coverage_counts,
    reconcile,
    recent_ticks,
    store_profile,
)
from fxrates.operators.versions import usable_ticks
from fxrates.sources.payloads import decode_comparison_payloads

T = dt.datetime
SCHEMA = "currency string, rate double, timestamp timestamp, date date, seq bigint"
STORE = [
    ("CHF", 0.85, T(2024, 1, 1, 9), dt.date(2024, 1, 1), 1),
    ("GBP", 0.79, T(2024, 1, 1, 9), dt.date(2024, 1, 1), 2),
    ("EUR", 0.90, T(2024, 1, 1, 10), dt.date(2024, 1, 1), 3),
    ("EUR", 0.92, T(2024, 1, 1, 11), dt.date(2024, 1, 1), 4),
    ("IDR", 15500.0, T(2024, 1, 1, 11), dt.date(2024, 1, 1), 5),
    ("JPY", 0.0, T(2024, 1, 1, 11), dt.date(2024, 1, 1), 6),
]
# Made-up second-provider snapshot for the test.
FEED = '{"conversion_rates":{"USD":1,"EUR":0.91,"IDR":15525.5,"JPY":141,"SGD":1.34}}'
WATCH = [("EUR", 1), ("GBP", 2), ("JPY", 3), ("IDR", 4), ("SGD", 5), ("CAD", 6)]


@pytest.fixture()
def inputs(spark):
    store = spark.createDataFrame(STORE, SCHEMA)
    feed = decode_comparison_payloads(
        spark.createDataFrame([(1, T(2024, 1, 2), FEED)], "seq bigint, fetched_at timestamp, payload string")
    )
    watch = spark.createDataFrame(WATCH, "currency string, position int")
    return store, feed, watch


def test_reconciliation_statuses(inputs):
    store, feed, watch = inputs
    rows = {r.currency: r for r in reconcile(watch, feed, usable_ticks(store)).collect()}
    assert (rows["EUR"].feed_rate, rows["EUR"].stored_rate, rows["EUR"].status) == (0.91, 0.92, "compared")
    assert rows["EUR"].difference == pytest.approx(0.01)
    assert (rows["GBP"].feed_rate, rows["GBP"].difference, rows["GBP"].status) == (0.0, 0.0, "missing_in_feed")
    assert (rows["JPY"].difference, rows["JPY"].status) == (0.0, "zero_rate")
    assert rows["IDR"].difference == pytest.approx(25.5)
    assert (rows["SGD"].stored_rate, rows["SGD"].status) == (0.0, "missing_in_store")
    assert rows["CAD"].status == "missing_in_both" and rows["CAD"].difference == 0.0


def test_profile_counts_null_as_value(spark, inputs):
    store, _, _ = inputs
    assert tuple(store_profile(store).first()) == (6, 1, 5)
    nulls = spark.createDataFrame([(None, None, None, None, 7)], SCHEMA)
    assert tuple(store_profile(store.unionByName(nulls)).first()) == (7, 2, 6)
    assert tuple(store_profile(store.limit(0)).first()) == (0, 0, 0)


def test_coverage_and_recent(inputs):
    store, feed, _ = inputs
    assert tuple(coverage_counts(feed, usable_ticks(store)).first()) == (5, 5)
    recent = [(r.currency, r.timestamp.hour) for r in recent_ticks(store, 5).collect()]
    assert recent == [("EUR", 11), ("IDR", 11), ("JPY", 11), ("EUR", 10), ("CHF", 9)]
