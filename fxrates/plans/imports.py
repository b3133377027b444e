"""Bringing over the history of an existing deployment."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fxrates.sources.store import read_forecast_folders, read_quote_folders, upsert_ticks, write_forecast


def import_tick_history(spark: SparkSession, old_root: str, store_path: str, staging: str, seq_shift: int = 0) -> list:
    """Merge the many small tick datasets below ``old_root`` into the tick store.

    The old datasets stay as they are. Importing them again changes nothing.
    Imported ticks are numbered by their quote time (see
    :func:`fxrates.sources.store.read_quote_folders`), so a store whose payloads
    are numbered from 1 needs a negative ``seq_shift`` for later corrections to
    win. Returns the touched dates.
    """
    return upsert_ticks(spark, read_quote_folders(spark, old_root, seq_shift), store_path, staging, compacted=True)


def import_forecast_history(spark: SparkSession, old_root: str, forecast_path: str) -> None:
    """Write the dated forecast datasets below ``old_root`` into the forecast store.

    Each run takes its run date from its folder and replaces that run in the
    store; other runs and the old datasets stay as they are.
    """
    write_forecast(read_forecast_folders(spark, old_root), forecast_path)
