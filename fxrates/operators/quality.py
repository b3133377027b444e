"""Data-quality and delivery reports over the raw store and landed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.functions import is_iso_code, utc_day
from fxrates.sources.payloads import FIRST_EPOCH, LAST_EPOCH, classify_payloads, parse_rate_payloads


def tick_quality_profile(ticks: DataFrame) -> DataFrame:
    """Per stored date: missing values, NaN/zero rates, odd codes, repeats, corrections."""
    cols = ["seq", "currency", "rate", "timestamp", "date"]
    rows = ticks.groupBy(*cols).agg(F.count("*").alias("mult"))
    newest = rows.groupBy("currency", "timestamp").agg(F.max("seq").alias("max_seq"))
    newest = newest.select(
        F.col("currency").alias("k_currency"), F.col("timestamp").alias("k_ts"), "max_seq"
    )
    flagged = rows.join(
        newest,
        F.col("currency").eqNullSafe(F.col("k_currency"))
        & F.col("timestamp").eqNullSafe(F.col("k_ts")),
    )

    def n(cond):
        return F.sum(F.when(cond, F.col("mult")).otherwise(0)).cast("bigint")

    rate = F.col("rate")
    return flagged.groupBy("date").agg(
        F.sum("mult").cast("bigint").alias("rows"),
        n(F.col("currency").isNull()).alias("null_currency"),
        n(rate.isNull()).alias("null_rate"),
        n(F.isnan(rate)).alias("nan_rate"),
        n(rate == 0).alias("zero_rate"),
        n(F.col("timestamp").isNull()).alias("null_timestamp"),
        n(F.col("currency").isNotNull() & ~is_iso_code(F.col("currency"))).alias("bad_code"),
        F.sum(F.col("mult") - 1).cast("bigint").alias("exact_repeats"),
        F.sum((F.col("seq") < F.col("max_seq")).cast("long")).cast("bigint").alias("superseded"),
        n(
            F.col("timestamp").isNotNull()
            & (F.col("date") != utc_day(F.col("timestamp")))
        ).alias("day_mismatch"),
    )


def duplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Payload bodies (exact text) that landed more than once.

    Bodies are told apart by their SHA-256, so none of them is shuffled.
    """
    return (
        payloads.groupBy(F.sha2("payload", 256).alias("digest"))
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("copies"),
            F.min_by("received_at", "seq").alias("first_received_at"),
        )
        .where(F.col("copies") >= 2)
        .drop("digest")
    )


def rejection_summary(payloads: DataFrame) -> DataFrame:
    """Refused rows per (received day, reason), with that day's payload total."""
    refused = (
        classify_payloads(payloads)
        .where(F.col("reason").isNotNull())
        .select("seq", "reason", utc_day(F.col("received_at")).alias("day"))
    )
    per_reason = refused.groupBy("day", "reason").agg(
        F.count("*").alias("refused"), F.count_distinct("seq").alias("payloads")
    )
    totals = payloads.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("total_payloads")
    )
    return per_reason.join(totals, "day")


def payload_latency_quantiles(payloads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 delivery latency per UTC quote day."""
    parsed = parse_rate_payloads(payloads).where(F.col("epoch").between(FIRST_EPOCH, LAST_EPOCH))
    latency = (F.unix_micros("received_at") - F.col("epoch") * 1_000_000) / 1e6
    q = F.percentile_approx(latency, [0.5, 0.9, 0.99], accuracy)
    day = utc_day(F.timestamp_seconds("epoch"))
    return parsed.groupBy(day.alias("day")).agg(
        F.count("*").alias("payloads"), q.alias("q")
    ).select(
        "day", "payloads",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def code_aliases(ticks: DataFrame) -> DataFrame:
    """Codes that differ from a stored three-letter code only by case or surrounding spaces.

    One row per such code: currency (as stored), canonical (upper-cased and
    trimmed, and itself a code of the store), rows carrying it, and the first
    and last quote instants seen with it, so a cleanup can merge the series.
    """
    codes = ticks.where(F.col("currency").isNotNull()).groupBy("currency").agg(
        F.count("*").alias("rows"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    canonical = F.upper(F.trim(F.col("currency")))
    known = codes.where(is_iso_code(F.col("currency"))).select(F.col("currency").alias("canonical"))
    odd = codes.where(~is_iso_code(F.col("currency"))).withColumn("canonical", canonical)
    return odd.join(known, "canonical").select(
        "currency", "canonical", "rows", "first_seen", "last_seen"
    )
