"""Undoing a faulty delivery in a store that keeps every version."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fxrates import schemas
from fxrates.functions import on_days
from fxrates.operators.versions import KEY, usable_ticks_of_days, versions_of
from fxrates.plans.forecasting import run_forecasts, training_days
from fxrates.sources.store import APPEND_SCHEMA, replace_loads, write_forecast
from fxrates.workspace import remove_own

RAW_SCHEMA = StructType([*schemas.QUOTE_PAYLOAD.fields, StructField("load", StringType())])


def changed_days(versions: DataFrame) -> DataFrame:
    """Dates whose current rows change when the versions marked ``recalled`` go: one column ``date``.

    A quote's current row is its version with the highest seq. Both the day it
    was filed under and the day of the row that takes its place count.
    """
    row = F.struct("date", "rate", "seq")
    current = versions.groupBy(*KEY).agg(
        F.max_by(row, "seq").alias("before"),
        F.max_by(row, F.when(~F.col("recalled"), F.col("seq"))).alias("after"),
    )
    changed = current.where(~F.col("before").eqNullSafe(F.col("after")))
    return changed.select(F.explode(F.array("before.date", "after.date")).alias("date")).where("date is not null").distinct()


def withdraw_payloads(
    spark: SparkSession,
    store_path: str,
    raw_path: str,
    forecast_path: str,
    staging: str,
    start: dt.datetime,
    end: dt.datetime,
    lookback_days: int = 1,
) -> list[dt.date]:
    """Take the quotes of payloads received from ``start`` until before ``end`` out of an append store.

    ``raw_path`` holds the payloads that :func:`fxrates.plans.ingest.append_ingest`
    kept; a tick belongs to the payload with its load and seq, so ticks from
    elsewhere stay whatever their seq. Versions that a withdrawn quote had replaced
    count again. Only days with withdrawn ticks are rewritten. Every date whose
    current rows change gets its forecast anew, other runs stay, and so does the run
    of a date that has no usable tick left. Returns those dates. The forecasts are
    written before the store, so a run that failed in between can simply be
    repeated; withdrawing the same period again changes nothing.
    """
    own = f"{staging.rstrip('/')}/withdraw-{uuid.uuid4().hex}"
    try:
        raw = spark.read.schema(RAW_SCHEMA).parquet(raw_path)
        period = (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end))
        raw.where(period).select("load", "seq").distinct().write.parquet(f"{own}/recalled")
        recalled = spark.read.schema("load string, seq bigint").parquet(f"{own}/recalled")
        store = spark.read.schema(APPEND_SCHEMA).parquet(store_path)
        # Only the loads of withdrawn payloads are joined; the rest of the store is never shuffled for it.
        in_load = F.col("load").isin([r[0] for r in recalled.select("load").distinct().collect()])
        store.where(in_load).join(recalled, ["load", "seq"], "left_semi").write.parquet(f"{own}/gone")
        gone = spark.read.schema(store.schema).parquet(f"{own}/gone")
        parts = [tuple(r) for r in gone.select("date", "load").distinct().collect()]
        if not parts:
            return []
        left = store.where(in_load).join(recalled, ["load", "seq"], "left_anti")
        rest = store.where(~in_load).unionByName(left)
        # Quotes from payloads always have a currency and an instant.
        marked = gone.withColumn("recalled", F.lit(True)).unionByName(
            versions_of(rest, gone.select(*KEY)).withColumn("recalled", F.lit(False))
        )
        days = sorted(r[0] for r in changed_days(marked).collect())
        if days:
            usable = usable_ticks_of_days(rest, training_days(days, lookback_days))
            write_forecast(run_forecasts(usable, days, lookback_days), forecast_path)
        touched = on_days(F.col("date"), {d for d, _ in parts}) & F.col("load").isin({n for _, n in parts})
        left.where(touched).write.parquet(f"{own}/rest")
        replace_loads(spark, spark.read.schema(store.schema).parquet(f"{own}/rest"), store_path, parts)
        return days
    finally:
        remove_own(spark, own)
