"""The verification job: profile the store and reconcile it with the second provider."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fxrates.operators.verify import coverage_counts, reconcile, recent_ticks, store_profile
from fxrates.operators.versions import usable_ticks
from fxrates.sources.payloads import decode_comparison_payloads
from fxrates.sources.store import read_ticks


@dataclass
class VerificationReport:
    """All results of one verification run, as DataFrames."""

    profile: DataFrame
    recent: DataFrame
    coverage: DataFrame
    reconciliation: DataFrame


def verify_store(
    spark: SparkSession,
    store_path: str,
    comparison_payloads: DataFrame,
    watchlist: DataFrame,
    recent_n: int = 5,
    compacted: bool = False,
) -> VerificationReport:
    """Profile, newest ticks, coverage and watchlist reconciliation of a store.

    A missing store raises instead of reporting zeros. ``compacted`` says that
    the store holds one version per quote.
    """
    ticks = read_ticks(spark, store_path)
    usable = usable_ticks(ticks, compacted)
    feed = decode_comparison_payloads(comparison_payloads)
    return VerificationReport(
        profile=store_profile(ticks),
        recent=recent_ticks(ticks, recent_n),
        coverage=coverage_counts(feed, usable),
        reconciliation=reconcile(watchlist, feed, usable),
    )
