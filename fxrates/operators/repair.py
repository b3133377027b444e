"""Cleaning of ticks that an append-only ingest has collected."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxrates.functions import is_finite, local_day


def clean_code(code: Column) -> Column:
    """A currency code without surrounding spaces, tabs and line breaks, a-z as A-Z."""
    return F.translate(F.btrim(code, F.lit(" \t\r\n")), string.ascii_lowercase, string.ascii_uppercase)


def _fault() -> Column:
    """Why a stored row cannot be used; NULL for a good one."""
    return (
        F.when(F.coalesce(clean_code(F.col("currency")), F.lit("")) == "", "missing_currency")
        .when(F.col("timestamp").isNull(), "missing_timestamp")
        .when(~is_finite(F.col("rate")), "bad_rate")
    )


def repaired_ticks(ticks: DataFrame, tz: str = "UTC") -> DataFrame:
    """One tick per (clean code, timestamp), the last usable one, filed under its true day in ``tz``."""
    good = ticks.where(_fault().isNull()).withColumn("currency", clean_code(F.col("currency")))
    last = good.groupBy("currency", "timestamp").agg(F.max_by("rate", "seq").alias("rate"), F.max("seq").alias("seq"))
    return last.select("currency", "rate", "timestamp", local_day(F.col("timestamp"), tz).alias("date"), "seq")


def unusable_ticks(ticks: DataFrame) -> DataFrame:
    """The rows that :func:`repaired_ticks` cannot use, as they were stored, each once with its ``reason``."""
    return ticks.select("seq", "currency", "rate", "timestamp", "date", _fault().alias("reason")).where("reason is not null").distinct()
