"""Ingest jobs: landed payloads into the tick store."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates.operators.versions import dedupe_ticks
from fxrates.sources.payloads import classify_payloads, good_ticks, refusals
from fxrates.sources.store import append_ticks, upsert_ticks, write_by_load


def _content_name(payloads: DataFrame) -> str:
    """The same name for the same rows, in any order."""
    rows, mark = payloads.agg(F.count("*"), F.bit_xor(F.xxhash64("seq", "payload"))).first()
    return f"batch-{rows}-{(mark or 0) & (2**64 - 1):016x}"


def ingest_payloads(
    spark: SparkSession,
    payloads: DataFrame,
    store_path: str,
    quarantine_path: str,
    staging: str,
    tz: str = "UTC",
    load: str | None = None,
    before_write=None,
) -> list:
    """Decode, validate and upsert a batch of payloads; quarantine refusals.

    Good ticks are merged into the date-partitioned store (highest seq per
    quote wins, untouched days stay as they are); refused payloads and
    entries go to ``quarantine_path`` under load ``load`` together with their
    reason. Replaying the same batch leaves both unchanged. Returns the
    touched dates; without ``load`` the batch's own content names it. ``before_write`` is passed to
    :func:`fxrates.sources.store.upsert_ticks`.
    """
    load = load or _content_name(payloads)
    classified = classify_payloads(payloads, tz).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_by_load(refusals(classified), quarantine_path, load)
        return upsert_ticks(spark, good_ticks(classified), store_path, staging, before_write)
    finally:
        classified.unpersist()


def append_ingest(
    spark: SparkSession,
    payloads: DataFrame,
    store_path: str,
    raw_path: str,
    quarantine_path: str,
    tz: str = "UTC",
    load: str | None = None,
) -> str:
    """Configured variant: append every good tick, keep raw payloads, quarantine refusals.

    Nothing is deduplicated. Each call is a new load unless ``load`` names
    one already written, in which case that load is replaced (streams use
    this to land a replayed micro-batch once). Returns the load id.
    """
    load = load or uuid.uuid4().hex
    classified = classify_payloads(payloads, tz).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_by_load(payloads, raw_path, load)
        write_by_load(refusals(classified), quarantine_path, load)
        append_ticks(good_ticks(classified), store_path, load)
    finally:
        classified.unpersist()
    return load


def upsert_changes(new_ticks: DataFrame, store: DataFrame) -> DataFrame:
    """Preview of an upsert: quotes a batch would insert or replace, old and new values."""
    new = dedupe_ticks(new_ticks).select(
        "currency", "timestamp",
        F.col("seq").alias("new_seq"), F.col("rate").alias("new_rate"), F.col("date").alias("new_date"),
    )
    old = dedupe_ticks(store.join(new.select("currency", "timestamp"), ["currency", "timestamp"], "left_semi"))
    old = old.select(
        "currency", "timestamp", F.col("seq").alias("old_seq"), F.col("rate").alias("old_rate")
    )
    both = new.join(old, ["currency", "timestamp"], "left")
    changed = both.where(F.col("old_seq").isNull() | (F.col("new_seq") > F.col("old_seq")))
    return changed.select(
        "currency",
        "timestamp",
        F.when(F.col("old_seq").isNull(), "insert").otherwise("replace").alias("action"),
        "old_seq",
        "old_rate",
        "new_seq",
        "new_rate",
        F.col("new_date").alias("date"),
    )
