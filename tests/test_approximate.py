"""Approximate reports stay within their stated error against exact values."""

from __future__ import annotations

import bisect
import math

import pytest

from fxrates.plans import tables
from fxrates.sources.payloads_sql import PAYLOAD_ENTRIES_CTE
from fxrates.operators.versions_sql import USABLE_TICKS_CTE
from tests.conftest import data_dir, duck


def rank_ok(values: list[float], v: float, q: float, tol: float = 0.01) -> bool:
    """v occurs in values at some ascending rank within tol*n of ceil(q*n)."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, v)
    hi = bisect.bisect_right(values, v)
    if lo == hi:
        return False
    target = max(1, math.ceil(q * n))
    nearest = min(max(target, lo + 1), hi)
    return abs(nearest - target) <= tol * n + 1e-9


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_approx_store_profile_within_five_percent(spark, dataset):
    folder = data_dir(dataset)
    got = tables.approx_store_profile(spark, folder).first()
    exact = duck(folder).execute("""
        SELECT count(*), count(DISTINCT (currency, "timestamp")) FILTER (WHERE currency IS NOT NULL AND "timestamp" IS NOT NULL),
               count(DISTINCT currency), count(DISTINCT date) FROM rate_ticks""").fetchone()
    assert got.total_records == exact[0]
    for a, e in zip(got[1:], exact[1:]):
        assert abs(a - e) <= 0.05 * e


def test_rate_quantiles_ranks(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    rows = con.execute("WITH " + USABLE_TICKS_CTE + """
        SELECT currency, CAST(date_trunc('month', date) AS DATE), list(rate) FROM usable GROUP BY 1, 2""").fetchall()
    groups = {(c, m): v for c, m, v in rows}
    out = tables.rate_quantiles(spark, folder).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.currency, r.month)]
        assert r.ticks == len(vals)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert rank_ok(vals, v, q), (r, q)


def test_latency_quantiles_ranks(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    rows = con.execute("WITH " + PAYLOAD_ENTRIES_CTE + """
        SELECT CAST(to_timestamp(f.epoch) AT TIME ZONE 'UTC' AS DATE) AS day,
               list(epoch_us(q.received_at) / 1e6 - f.epoch)
        FROM f JOIN quote_payloads q USING (seq) WHERE f.epoch IS NOT NULL GROUP BY 1""").fetchall()
    groups = dict(rows)
    out = tables.payload_latency_quantiles(spark, folder).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[r.day]
        assert r.payloads == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(abs(v - x) < 1e-6 for x in vals)
            assert rank_ok([round(x, 6) for x in vals], round(v, 6), q), (r, q)
