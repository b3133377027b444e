"""Withdrawing a delivery from an append store, on hand-made rows."""

from __future__ import annotations

import datetime as dt

from fxrates import schemas
from fxrates.operators.versions import versions_of
from fxrates.plans.ingest import append_ingest
from fxrates.plans.withdrawal import withdraw_payloads
from fxrates.sources.store import append_ticks, read_append_store, read_forecasts, write_forecast

DAY = dt.date(2024, 1, 1)


def test_versions_of_few_quotes_leave_other_days_unshuffled(spark):
    rows = [(n, "EUR", float(n), at(1 + n % 9, 5), DAY) for n in range(18)] + [(18, "EUR", 1.0, None, DAY), (19, None, 1.0, at(3, 5), DAY)]
    ticks = spark.createDataFrame(rows, schemas.TICK)
    quotes = ticks.where("seq in (2, 18, 19)").select("currency", "timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of any size
    try:
        found = versions_of(ticks, quotes)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.seq for r in found.collect()) == [2, 11]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin [_day")


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_withdrawn_quotes_go_and_what_they_replaced_counts_again(spark, scratch):
    second = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    # The first stored tick shares its seq with a withdrawn payload and still stays.
    stored = [(10, "EUR", 1.0, at(1), DAY), (2, "GBP", 5.0, at(2), at(2).date()), (3, "GBP", 6.0, at(4), at(4).date())]
    append_ticks(spark.createDataFrame(stored, schemas.TICK), f"{scratch}/ticks", "seed")
    # Made-up provider responses for the test.
    body = lambda when, rates: f'{{"timestamp":{second(when)},"rates":{rates}}}'
    bodies = [
        (10, at(9), body(at(2), '{"GBP":50}')),  # replaced a stored quote
        (11, at(9), body(at(3), '{"GBP":70}')),  # the only quotes of their day
        (12, at(10), body(at(4), '{"GBP":8}')),  # received at the period's end
        (13, at(9), body(at(4), '{"EUR":9}')), (14, at(11), body(at(4), '{"EUR":10}')),  # replaced itself
        (15, at(9), "refused"),
    ]
    append_ingest(spark, spark.createDataFrame(bodies, schemas.QUOTE_PAYLOAD), f"{scratch}/ticks", f"{scratch}/raw", f"{scratch}/refused")
    runs = [(at(d).date(), at(d + 1).date(), "GBP", -1.0) for d in (1, 2, 3, 4)]
    write_forecast(spark.createDataFrame(runs, schemas.FORECAST), f"{scratch}/forecasts")
    utc = lambda day: at(day).replace(tzinfo=dt.timezone.utc)
    for days in ([at(2).date(), at(3).date()], []):
        found = withdraw_payloads(
            spark, f"{scratch}/ticks", f"{scratch}/raw", f"{scratch}/forecasts", f"{scratch}/staging", utc(9), utc(10)
        )
        assert found == days
        left = sorted((r.seq, r.currency, r.rate) for r in read_append_store(spark, f"{scratch}/ticks").collect())
        assert left == [(2, "GBP", 5.0), (3, "GBP", 6.0), (10, "EUR", 1.0), (12, "GBP", 8.0), (14, "EUR", 10.0)]
        forecasts = {(r.run_date.day, r.forecasted_rate) for r in read_forecasts(spark, f"{scratch}/forecasts").collect()}
        assert forecasts == {(1, -1.0), (2, 5.0), (3, -1.0), (4, -1.0)}
