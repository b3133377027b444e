"""Trend fitting and forecasting on hand-sized series with known lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fxrates.operators.trend import (
    fit_trend,
    forecast_by_run_date,
    forecast_rates,
    month_ends,
    rolling_origin_backtest,
)

D = dt.date


def ticks(spark, rows):
    data = []
    for i, (cur, day, rate) in enumerate(rows):
        ts = dt.datetime.combine(day, dt.time(1)) + dt.timedelta(minutes=i)
        data.append((cur, rate, ts, day, i + 1))
    return spark.createDataFrame(
        data, "currency string, rate double, timestamp timestamp, date date, seq bigint"
    )


SERIES = [
    ("EUR", D(2024, 1, 1), 1.0), ("EUR", D(2024, 1, 2), 3.0), ("EUR", D(2024, 1, 3), 5.0),
    ("GBP", D(2024, 1, 1), 3.0), ("GBP", D(2024, 1, 3), 1.0),
    ("IDR", D(2024, 1, 2), 10.0), ("IDR", D(2024, 1, 2), 12.0), ("IDR", D(2024, 1, 2), 17.0),
    ("JPY", D(2024, 1, 1), 1.0), ("JPY", D(2024, 1, 1), 1.0), ("JPY", D(2024, 1, 2), 4.0),
    ("JPY", D(2024, 1, 3), 4.0),
    ("SGD", D(2024, 1, 1), 1.34),
]


def test_forecast_lines(spark):
    out = {(r.currency, r.date): r.forecasted_rate for r in forecast_rates(ticks(spark, SERIES)).collect()}
    assert len(out) == 150
    assert out[("EUR", D(2024, 1, 4))] == pytest.approx(7)
    assert out[("EUR", D(2024, 2, 2))] == pytest.approx(65)
    assert out[("GBP", D(2024, 1, 4))] == pytest.approx(0)
    assert out[("GBP", D(2024, 2, 2))] == pytest.approx(-29)
    assert out[("IDR", D(2024, 1, 3))] == pytest.approx(13)
    assert out[("IDR", D(2024, 2, 1))] == pytest.approx(13)
    assert out[("JPY", D(2024, 1, 4))] == pytest.approx(6.181818, rel=1e-6)
    assert out[("JPY", D(2024, 2, 2))] == pytest.approx(53.636364, rel=1e-6)
    assert out[("SGD", D(2024, 1, 2))] == pytest.approx(1.34)
    assert out[("SGD", D(2024, 1, 31))] == pytest.approx(1.34)


def test_fit_matches_intercept_and_origin(spark):
    fit = {r.currency: r for r in fit_trend(ticks(spark, SERIES)).collect()}
    assert fit["EUR"].slope == pytest.approx(2) and fit["EUR"].intercept == pytest.approx(1)
    assert fit["JPY"].slope == pytest.approx(1.636364, rel=1e-6)
    assert fit["JPY"].intercept == pytest.approx(1.272727, rel=1e-6)
    assert fit["IDR"].slope == 0 and fit["IDR"].first_index == 1
    assert {r.d0 for r in fit.values()} == {D(2024, 1, 1)}


def test_matches_mllib_linear_regression(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    df = ticks(spark, [r for r in SERIES if r[0] == "JPY"])
    x = df.withColumn("x", F.datediff("date", F.lit(D(2024, 1, 1))).cast("double"))
    model = LinearRegression(featuresCol="f", labelCol="rate").fit(
        VectorAssembler(inputCols=["x"], outputCol="f").transform(x)
    )
    fit = fit_trend(df).first()
    assert fit.slope == pytest.approx(model.coefficients[0], rel=1e-9)
    assert fit.intercept == pytest.approx(model.intercept, rel=1e-9)


def test_empty_and_unusable_inputs(spark):
    base = ticks(spark, SERIES)
    assert forecast_rates(base.where(F.lit(False))).count() == 0
    extra = spark.createDataFrame(
        [("EUR", None, dt.datetime(2024, 1, 3, 5), D(2024, 1, 3), 99)],
        base.schema,
    )
    from fxrates.operators.versions import usable_ticks

    a = sorted(forecast_rates(usable_ticks(base)).collect())
    b = sorted(forecast_rates(usable_ticks(base.unionByName(extra))).collect())
    assert a == b


def test_shifting_dates_shifts_output(spark):
    shifted = [(c, d + dt.timedelta(days=40), r) for c, d, r in SERIES]
    a = {(r.currency, r.date): r.forecasted_rate for r in forecast_rates(ticks(spark, SERIES)).collect()}
    b = {(r.currency, r.date): r.forecasted_rate for r in forecast_rates(ticks(spark, shifted)).collect()}
    assert {(c, d + dt.timedelta(days=40)): v for (c, d), v in a.items()}.keys() == b.keys()
    for (c, d), v in a.items():
        assert b[(c, d + dt.timedelta(days=40))] == pytest.approx(v)


def test_run_date_forecast_is_flat_mean(spark):
    out = forecast_by_run_date(ticks(spark, SERIES), 1).where(F.col("currency") == "IDR").collect()
    assert {r.run_date for r in out} == {D(2024, 1, 2)}
    assert all(r.forecasted_rate == pytest.approx(13) for r in out)
    assert len(out) == 30


def test_longer_lookback_uses_window(spark):
    out = forecast_by_run_date(ticks(spark, SERIES), 3)
    eur = {r.date: r.forecasted_rate for r in out.where(
        (F.col("currency") == "EUR") & (F.col("run_date") == D(2024, 1, 3))).collect()}
    assert eur[D(2024, 1, 4)] == pytest.approx(7)


def test_rolling_origin_matches_direct_fit(spark):
    rows = [("EUR", D(2024, 1, 1) + dt.timedelta(days=i), 1.0 + 0.5 * i + (i % 3)) for i in range(90)]
    df = ticks(spark, rows)
    origins = month_ends(D(2024, 1, 1), D(2024, 2, 1))
    assert origins == [D(2024, 1, 31), D(2024, 2, 29)]
    got = {r.origin: r for r in rolling_origin_backtest(df, origins).collect()}
    for o in origins:
        fc = forecast_rates(df.where(F.col("date") <= F.lit(o)))
        realised = df.groupBy("currency", "date").agg(F.avg("rate").alias("y"))
        err = fc.join(realised, ["currency", "date"]).select(
            (F.col("forecasted_rate") - F.col("y")).alias("e"))
        want = err.agg(F.count("*").alias("n"), F.avg(F.abs("e")).alias("mae")).first()
        assert got[o].days == want.n
        assert got[o].mae == pytest.approx(want.mae, rel=1e-9)
