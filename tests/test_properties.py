"""Property checks: dedupe equals a brute-force reading, row order and partitioning do not matter."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxrates.operators.trend import forecast_rates
from fxrates.operators.versions import dedupe_ticks, usable_ticks

SCHEMA = "currency string, rate double, timestamp timestamp, date date, seq bigint"
T0 = dt.datetime(2024, 1, 1)

row = st.tuples(
    st.sampled_from(["EUR", "IDR", "idr", "IDR ", None]),
    st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.floats(0.5, 2.0)),
    st.one_of(st.none(), st.integers(0, 5).map(lambda h: T0 + dt.timedelta(hours=13 * h))),
    st.one_of(st.none(), st.integers(0, 3).map(lambda d: dt.date(2024, 1, 1) + dt.timedelta(days=d))),
    st.integers(1, 40),
)


def brute_dedupe(rows):
    by_seq = {}
    for r in rows:
        by_seq[r[4]] = r  # rows sharing a seq are copies
    best = {}
    for r in by_seq.values():
        k = (r[0], r[2])
        if k not in best or r[4] > best[k][4]:
            best[k] = r
    return best


def canon(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_dedupe_matches_brute_force(spark, rows):
    # Make rows with equal seq identical, as the store promises.
    first = {}
    rows = [first.setdefault(r[4], r) for r in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((canon(tuple(r)) for r in dedupe_ticks(df).collect()), key=repr)
    want = sorted((canon(r) for r in brute_dedupe(rows).values()), key=repr)
    assert got == want, (got, want)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25), st.integers(1, 5))
def test_forecast_ignores_order_and_partitioning(spark, rows, parts):
    first = {}
    rows = [first.setdefault(r[4], r) for r in rows]
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted((canon(tuple(r)) for r in forecast_rates(usable_ticks(df)).collect()), key=repr)
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(parts)
    b = sorted((canon(tuple(r)) for r in forecast_rates(usable_ticks(shuffled)).collect()), key=repr)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        assert math.isclose(x[2], y[2], rel_tol=1e-9, abs_tol=1e-9)
