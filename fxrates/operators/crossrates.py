"""Rates against other bases, cross rates and return correlations.

Pairs are only formed among a short list of codes (the watchlist): ticks or
returns of those codes are pivoted to one row per instant or date, with one
column per code, and pairs are projections of that row. No self-join runs
over the ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.operators.bars import daily_log_returns


def rebase_rates(usable: DataFrame, base: str = "EUR") -> DataFrame:
    """Every quote re-expressed per unit of ``base`` at the same instant, USD included."""
    positive = usable.where(F.col("rate") > 0)
    base_ticks = positive.where(F.col("currency") == base).select(
        "timestamp", F.col("rate").alias("base_rate")
    )
    others = positive.where(F.col("currency") != base).join(base_ticks, "timestamp")
    rebased = others.select(
        "timestamp", "currency", (F.col("rate") / F.col("base_rate")).alias("rate")
    )
    usd = base_ticks.select(
        "timestamp", F.lit("USD").alias("currency"), (1.0 / F.col("base_rate")).alias("rate")
    )
    return rebased.unionByName(usd)


def _wide(df: DataFrame, key: str, value: str, codes: list[str]) -> DataFrame:
    """One row per ``key`` with one column per listed code (its ``value``)."""
    return df.groupBy(key).pivot("currency", codes).agg(F.first(value))


def cross_rates(usable: DataFrame, codes: list[str]) -> DataFrame:
    """rate(quote)/rate(base) for every ordered pair of listed codes quoted at one instant.

    Ticks of the listed codes are pivoted to one row per instant (one column
    per code, at most one tick each), and each instant's row yields its
    ordered pairs by projection; no self-join.
    """
    codes = list(dict.fromkeys(codes))
    listed = usable.where((F.col("rate") > 0) & F.col("currency").isin(codes))
    wide = _wide(listed, "timestamp", "rate", codes)
    pairs = F.array(*[
        F.struct(
            F.lit(a).alias("base"),
            F.lit(b).alias("quote"),
            (F.col(f"`{b}`") / F.col(f"`{a}`")).alias("rate"),
        )
        for a in codes for b in codes if a != b
    ])
    return wide.select("timestamp", F.inline(pairs)).where(F.col("rate").isNotNull())


def return_correlations(closes: DataFrame, codes: list[str]) -> DataFrame:
    """Pearson correlation of daily log returns for each unordered pair of listed codes.

    Returns are pivoted to one row per date (one column per code) and every
    pair's co-moments are aggregates over that table, each restricted to the
    dates where both codes have a return.
    """
    codes = sorted(set(codes))
    returns = daily_log_returns(closes.where(F.col("currency").isin(codes)))
    wide = _wide(returns, "date", "r", codes)
    pairs = [(a, b) for a in codes for b in codes if a < b]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ca, cb = F.col(f"`{a}`"), F.col(f"`{b}`")
        both = ca.isNotNull() & cb.isNotNull()
        aggs += [
            F.count(F.when(both, 1)).alias(f"n{i}"),
            F.covar_pop(F.when(both, ca), F.when(both, cb)).alias(f"c{i}"),
            F.var_pop(F.when(both, ca)).alias(f"va{i}"),
            F.var_pop(F.when(both, cb)).alias(f"vb{i}"),
        ]
    if not pairs:
        return closes.sparkSession.createDataFrame(
            [], "currency_a string, currency_b string, n bigint, correlation double"
        )
    stats = wide.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(a).alias("currency_a"),
            F.lit(b).alias("currency_b"),
            F.col(f"n{i}").alias("n"),
            F.when(
                (F.col(f"n{i}") >= 2) & (F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0),
                F.col(f"c{i}") / F.sqrt(F.col(f"va{i}") * F.col(f"vb{i}")),
            ).alias("correlation"),
        )
        for i, (a, b) in enumerate(pairs)
    ])
    return stats.select(F.inline(rows)).select(
        "currency_a", "currency_b", F.col("n").cast("bigint"), "correlation"
    )
