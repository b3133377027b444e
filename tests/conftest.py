"""Shared fixtures: a local Spark session, DuckDB over the same tables, result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import time

import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["rate_ticks", "quote_payloads", "comparison_payloads", "forecast_store", "watchlist"]


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("fxrates-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fxrates-test-ck-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's stores."""
    return tempfile.mkdtemp(prefix="fxrates-test-")


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) and False else v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _rows_from_spark(df):
    return [tuple(_canon(v) for v in r) for r in df.collect()]


def _rows_from_duck(con, sql):
    rel = con.execute(sql)
    rows = rel.fetchall()
    return [tuple(_canon(v) for v in r) for r in rows], [d[0] for d in rel.description]


def _close(a, b, rel=1e-7, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a and b.time() == dt.time(0)
    return a == b


def assert_same_rows(spark_df, con, sql, key=None):
    """Spark result and DuckDB result hold the same multiset of rows (floats approx)."""
    got = _rows_from_spark(spark_df)
    want, names = _rows_from_duck(con, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key is not None:
        idx = [names.index(k) for k in key]
        got.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        want.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
