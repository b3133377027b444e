"""Conversion of a ledger of foreign-currency amounts to USD, and its restatement.

A ledger has ``booked_at`` (timestamp), ``currency``, ``amount`` and any other
columns, ``event_id`` among them by custom; entries need no unique key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.operators.asof import latest_at_or_before, with_latest


def in_ledger_currencies(ticks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Only the ticks of currencies that the ledger has; its few codes are broadcast."""
    return ticks.join(F.broadcast(ledger.select("currency").distinct()), "currency", "left_semi")


def _priced(usable: DataFrame) -> DataFrame:
    """Ticks that can price an entry: a zero rate cannot."""
    return usable.where(F.col("rate") != 0).select("currency", "timestamp", "rate")


def convert_ledger(ledger: DataFrame, usable: DataFrame) -> DataFrame:
    """Each entry with rate, rate_at and usd_amount, at the last rate quoted when it was booked.

    Rates are units per USD, so the amount is divided by the rate. Entries that
    cannot be converted stay, with NULLs.
    """
    found = with_latest(ledger, _priced(usable), "booked_at")
    return found.select(
        *ledger.columns,
        F.col("stored_rate").alias("rate"),
        F.col("stored_at").alias("rate_at"),
        (F.col("amount") / F.col("stored_rate")).alias("usd_amount"),
    )


def restate_ledger(ledger: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Entries whose rate differs between two states of the usable ticks, with both conversions.

    Both lookups run over the distinct booking instants, and only instants whose
    rate changed meet the ledger again. A rate found on one side only counts as a change.
    """
    keys = ledger.where("currency is not null and booked_at is not null").select("currency", "booked_at").distinct()

    def rates(ticks: DataFrame, name: str) -> DataFrame:
        priced = in_ledger_currencies(_priced(ticks), ledger)
        found = latest_at_or_before(keys, priced, "booked_at", ["booked_at"])
        return found.select(
            "currency", "booked_at", F.col("stored_rate").alias(f"{name}_rate"), F.col("stored_at").alias(f"{name}_rate_at")
        )

    both = rates(before, "old").join(rates(after, "new"), ["currency", "booked_at"], "full_outer")
    changed = ledger.join(both.where(~F.col("old_rate").eqNullSafe(F.col("new_rate"))), ["currency", "booked_at"])
    old, new = F.col("amount") / F.col("old_rate"), F.col("amount") / F.col("new_rate")
    return changed.select(
        *ledger.columns,
        "old_rate", "old_rate_at", old.alias("old_usd_amount"),
        "new_rate", "new_rate_at", new.alias("new_usd_amount"),
        (new - old).alias("change"),
    )
