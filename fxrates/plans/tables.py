"""Every job and report run over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads ``<tables_dir>/<name>.parquet``
for the tables it needs (rate_ticks, quote_payloads, comparison_payloads,
forecast_store, watchlist) and returns a DataFrame. Jobs that write a store
first lay the given tables out as stores in a fresh folder under the
session's ``spark.checkpoint.dir``, run the job there and return what the
store holds afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates import schemas
from fxrates.operators import bars, crossrates, fallback, forecasts, quality, repair, trend, tuning, verify, versions
from fxrates.plans import forecasting
from fxrates.plans import ingest as ingest_jobs
from fxrates.plans.rounds import daily_round as round_job
from fxrates.plans.verification import verify_store as verification_job
from fxrates.plans.withdrawal import withdraw_payloads as withdrawal_job
from fxrates.sources import payloads as pl
from fxrates.sources import store
from fxrates.streaming import jobs as streams
from fxrates.workspace import new_work_dir

DEFAULT_RUN_DATE = dt.date(2024, 6, 30)
UNION_RUN_DATE = dt.date(2025, 1, 1)
WITHDRAWN_FROM = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
WITHDRAWN_TO = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
BACKTEST_FIRST_ORIGIN = dt.date(2023, 1, 31)
BACKTEST_LAST_ORIGIN = dt.date(2024, 11, 30)


def _ticks(spark: SparkSession, d: str) -> DataFrame:
    return store.read_table(spark, d, "rate_ticks")


def _usable(spark: SparkSession, d: str) -> DataFrame:
    return versions.usable_ticks(_ticks(spark, d))


def _closes(spark: SparkSession, d: str) -> DataFrame:
    return bars.daily_closes(_usable(spark, d))


def _quotes(spark: SparkSession, d: str) -> DataFrame:
    return store.read_table(spark, d, "quote_payloads")


def _feed(spark: SparkSession, d: str) -> DataFrame:
    return pl.decode_comparison_payloads(store.read_table(spark, d, "comparison_payloads"))


def _forecast_store(spark: SparkSession, d: str) -> DataFrame:
    return store.read_table(spark, d, "forecast_store")


def _watchlist(spark: SparkSession, d: str) -> DataFrame:
    return store.read_table(spark, d, "watchlist")


def _watch_codes(spark: SparkSession, d: str) -> list[str]:
    rows = _watchlist(spark, d).orderBy("position").select("currency").collect()
    seen: list[str] = []
    for r in rows:
        if r[0] not in seen:
            seen.append(r[0])
    return seen


def _seed_store(spark: SparkSession, d: str, work: str) -> str:
    """Lay rate_ticks out as a compacted, date-partitioned tick store."""
    path = f"{work}/ticks"
    store.compact_store(_ticks(spark, d), path)
    return path


def _seed_forecasts(spark: SparkSession, d: str, work: str) -> str:
    path = f"{work}/forecasts"
    store.write_forecast(_forecast_store(spark, d), path, replace_runs=False)
    return path


def _tick_columns(df: DataFrame) -> DataFrame:
    return df.select("currency", "rate", "timestamp", "date", "seq")


# Payload decoding and ingest.

def decode_rate_payloads(spark: SparkSession, d: str) -> DataFrame:
    return pl.decode_rate_payloads(_quotes(spark, d))


def normalize_ticks(spark: SparkSession, d: str) -> DataFrame:
    return pl.normalize_ticks(_quotes(spark, d), "UTC")


def rejected_payloads(spark: SparkSession, d: str) -> DataFrame:
    return pl.rejected_payloads(_quotes(spark, d))


def rejection_summary(spark: SparkSession, d: str) -> DataFrame:
    return quality.rejection_summary(_quotes(spark, d))


def duplicate_payloads(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_payloads(_quotes(spark, d))


def payload_latency_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return quality.payload_latency_quantiles(_quotes(spark, d))


def upsert_changes(spark: SparkSession, d: str) -> DataFrame:
    return ingest_jobs.upsert_changes(pl.normalize_ticks(_quotes(spark, d)), _ticks(spark, d))


def ingest_payloads(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "ingest_payloads")
    path = _seed_store(spark, d, work)
    ingest_jobs.ingest_payloads(
        spark, _quotes(spark, d), path, f"{work}/quarantine", f"{work}/staging", "UTC"
    )
    return _tick_columns(store.read_ticks(spark, path))


def append_ingest(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "append_ingest")
    path = f"{work}/ticks"
    store.append_ticks(_ticks(spark, d), path, "seed")
    ingest_jobs.append_ingest(
        spark, _quotes(spark, d), path, f"{work}/raw", f"{work}/quarantine", "UTC"
    )
    return store.read_append_store(spark, path)


def compact_store(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "compact_store")
    path = _seed_store(spark, d, work)
    return _tick_columns(store.read_ticks(spark, path))


# A stream reads a table given as one file or as a folder of files only by a pattern.
def _run_stream(spark: SparkSession, d: str, name: str, start) -> str:
    work = new_work_dir(spark, name)
    source = streams.landed_stream(spark, f"{d}/quote_payloads.parque[t]", schemas.QUOTE_PAYLOAD)
    query = start(source, work)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return work


def stream_ingest(spark: SparkSession, d: str) -> DataFrame:
    holder = {}

    def start(source, work):
        holder["store"] = _seed_store(spark, d, work)
        return streams.start_ingest(
            source, holder["store"], f"{work}/quarantine", f"{work}/checkpoint", f"{work}/staging"
        )

    _run_stream(spark, d, "stream_ingest", start)
    return _tick_columns(store.read_ticks(spark, holder["store"]))


def stream_append_ingest(spark: SparkSession, d: str) -> DataFrame:
    holder = {}

    def start(source, work):
        holder["store"] = f"{work}/ticks"
        store.append_ticks(_ticks(spark, d), holder["store"], "seed")
        return streams.start_append_ingest(
            source, holder["store"], f"{work}/raw", f"{work}/quarantine", f"{work}/checkpoint"
        )

    _run_stream(spark, d, "stream_append_ingest", start)
    return store.read_append_store(spark, holder["store"])


def stream_forecast(spark: SparkSession, d: str) -> DataFrame:
    holder = {}

    def start(source, work):
        ticks = _seed_store(spark, d, work)
        holder["forecasts"] = _seed_forecasts(spark, d, work)
        return streams.start_forecast(
            source, ticks, holder["forecasts"], f"{work}/quarantine",
            f"{work}/checkpoint", f"{work}/staging",
        )

    _run_stream(spark, d, "stream_forecast", start)
    return store.read_forecasts(spark, holder["forecasts"])


def stream_daily_ohlc(spark: SparkSession, d: str) -> DataFrame:
    holder = {}

    def start(source, work):
        ticks = _seed_store(spark, d, work)
        holder["bars"] = f"{work}/bars"
        streams.build_daily_bars(spark, ticks, holder["bars"])
        return streams.start_daily_bars(
            source, ticks, holder["bars"], f"{work}/quarantine",
            f"{work}/checkpoint", f"{work}/staging",
        )

    _run_stream(spark, d, "stream_daily_ohlc", start)
    return streams.read_daily_bars(spark, holder["bars"])


def stream_latest_rates(spark: SparkSession, d: str) -> DataFrame:
    holder = {}

    def start(source, work):
        ticks = _seed_store(spark, d, work)
        holder["latest"] = f"{work}/latest"
        streams.build_latest_rates(spark, ticks, holder["latest"])
        return streams.start_latest_rates(
            source, ticks, holder["latest"], f"{work}/quarantine",
            f"{work}/checkpoint", f"{work}/staging",
        )

    _run_stream(spark, d, "stream_latest_rates", start)
    return streams.read_latest_rates(spark, holder["latest"])


def stream_reconcile(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "stream_reconcile")
    ticks = _seed_store(spark, d, work)
    source = streams.landed_stream(spark, f"{d}/comparison_payloads.parque[t]", schemas.COMPARISON_PAYLOAD)
    out = f"{work}/reconciled"
    query = streams.start_reconcile(source, ticks, out, f"{work}/checkpoint", f"{work}/staging")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return streams.read_loads(spark, out, RECONCILE_SCHEMA)


RECONCILE_SCHEMA = schemas.RECONCILED


# Store reads and versions.

def scan_day(spark: SparkSession, d: str) -> DataFrame:
    return _ticks(spark, d).where(
        F.col("date").between(F.lit(DEFAULT_RUN_DATE), F.lit(DEFAULT_RUN_DATE))
    )


def scan_store(spark: SparkSession, d: str) -> DataFrame:
    return store.read_ticks(spark, f"{d.rstrip('/')}/rate_ticks.parquet")


def dedupe_ticks(spark: SparkSession, d: str) -> DataFrame:
    return versions.dedupe_ticks(_ticks(spark, d))


def superseded_ticks(spark: SparkSession, d: str) -> DataFrame:
    return versions.superseded_ticks(_ticks(spark, d))


def out_of_order_ticks(spark: SparkSession, d: str) -> DataFrame:
    return versions.out_of_order_ticks(_ticks(spark, d))


def tick_quality_profile(spark: SparkSession, d: str) -> DataFrame:
    return quality.tick_quality_profile(_ticks(spark, d))


def filter_currencies(spark: SparkSession, d: str) -> DataFrame:
    return verify.filter_currencies(_ticks(spark, d), _watchlist(spark, d))


def distinct_currencies(spark: SparkSession, d: str) -> DataFrame:
    return verify.distinct_currencies(_ticks(spark, d))


def store_profile(spark: SparkSession, d: str) -> DataFrame:
    return verify.store_profile(_ticks(spark, d))


def approx_store_profile(spark: SparkSession, d: str) -> DataFrame:
    return verify.approx_store_profile(_ticks(spark, d))


def recent_ticks(spark: SparkSession, d: str) -> DataFrame:
    return verify.recent_ticks(_ticks(spark, d), 5)


def latest_per_currency(spark: SparkSession, d: str) -> DataFrame:
    return verify.latest_per_currency(_usable(spark, d))


def stale_currencies(spark: SparkSession, d: str) -> DataFrame:
    return verify.stale_currencies(_usable(spark, d), 24)


# Bars, resampling and returns.

def daily_ohlc(spark: SparkSession, d: str) -> DataFrame:
    return bars.daily_ohlc(_usable(spark, d))


def hourly_last_rate(spark: SparkSession, d: str) -> DataFrame:
    return bars.hourly_last_rate(_usable(spark, d))


def missing_hours(spark: SparkSession, d: str) -> DataFrame:
    return bars.missing_hours(_usable(spark, d))


def monthly_average(spark: SparkSession, d: str) -> DataFrame:
    return bars.monthly_average(_usable(spark, d))


def rate_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return bars.rate_quantiles(_usable(spark, d))


def tick_returns(spark: SparkSession, d: str) -> DataFrame:
    return bars.tick_returns(_usable(spark, d))


def spike_ticks(spark: SparkSession, d: str) -> DataFrame:
    return bars.spike_ticks(_usable(spark, d))


def daily_returns(spark: SparkSession, d: str) -> DataFrame:
    return bars.daily_returns(_closes(spark, d))


def rolling_volatility(spark: SparkSession, d: str) -> DataFrame:
    return bars.rolling_volatility(_closes(spark, d))


def moving_average_close(spark: SparkSession, d: str) -> DataFrame:
    return bars.moving_average_close(_closes(spark, d))


def ewma_daily_close(spark: SparkSession, d: str) -> DataFrame:
    return bars.ewma_daily_close(_closes(spark, d), 0.2)


def daily_close_filled(spark: SparkSession, d: str) -> DataFrame:
    return bars.daily_close_filled(_closes(spark, d))


def top_daily_movers(spark: SparkSession, d: str) -> DataFrame:
    return bars.top_daily_movers(bars.daily_returns(_closes(spark, d)), 3)


def watchlist_close_pivot(spark: SparkSession, d: str) -> DataFrame:
    return bars.watchlist_close_pivot(_closes(spark, d), _watch_codes(spark, d))


def rebase_rates(spark: SparkSession, d: str) -> DataFrame:
    return crossrates.rebase_rates(_usable(spark, d), "EUR")


def cross_rates(spark: SparkSession, d: str) -> DataFrame:
    return crossrates.cross_rates(_usable(spark, d), _watch_codes(spark, d))


def return_correlations(spark: SparkSession, d: str) -> DataFrame:
    return crossrates.return_correlations(_closes(spark, d), _watch_codes(spark, d))


# Trend and forecasts.

def day_index(spark: SparkSession, d: str) -> DataFrame:
    return trend.with_day_index(_usable(spark, d))


def series_bounds(spark: SparkSession, d: str) -> DataFrame:
    return trend.series_bounds(_usable(spark, d))


def fit_trend(spark: SparkSession, d: str) -> DataFrame:
    return trend.fit_trend(_usable(spark, d))


def fit_quality(spark: SparkSession, d: str) -> DataFrame:
    return trend.fit_quality(_usable(spark, d))


def forecast_horizon(spark: SparkSession, d: str) -> DataFrame:
    return trend.forecast_horizon(_usable(spark, d))


def forecast_rates(spark: SparkSession, d: str) -> DataFrame:
    return trend.forecast_rates(_usable(spark, d))


def forecast_by_run_date(spark: SparkSession, d: str) -> DataFrame:
    return trend.forecast_by_run_date(_usable(spark, d), lookback_days=1)


def rolling_origin_backtest(spark: SparkSession, d: str) -> DataFrame:
    origins = trend.month_ends(BACKTEST_FIRST_ORIGIN, BACKTEST_LAST_ORIGIN)
    return trend.rolling_origin_backtest(_usable(spark, d), origins)


def union_forecasts(spark: SparkSession, d: str) -> DataFrame:
    tagged = forecasts.tag_run(trend.forecast_rates(_usable(spark, d)), UNION_RUN_DATE)
    return forecasts.union_forecasts(_forecast_store(spark, d), tagged)


def daily_forecast(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "daily_forecast")
    out = _seed_forecasts(spark, d, work)
    usable = versions.usable_ticks_of_days(_ticks(spark, d), [DEFAULT_RUN_DATE])
    forecasting.write_daily_forecast(usable, out, DEFAULT_RUN_DATE, 1)
    return store.read_forecasts(spark, out)


def backfill_forecast_store(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "backfill_forecast_store")
    out = _seed_forecasts(spark, d, work)
    forecasting.backfill_forecasts(_usable(spark, d), out, 1)
    return store.read_forecasts(spark, out)


def forecast_revisions(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.forecast_revisions(_forecast_store(spark, d))


def latest_forecasts(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.latest_forecasts(_forecast_store(spark, d))


def forecast_backtest(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.forecast_backtest(_forecast_store(spark, d), _usable(spark, d))


def forecast_error_by_horizon(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.forecast_error_by_horizon(_forecast_store(spark, d), _usable(spark, d))


def missing_forecast_runs(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.missing_forecast_runs(_forecast_store(spark, d), _usable(spark, d))


# Verification against the second provider.

def decode_comparison_payloads(spark: SparkSession, d: str) -> DataFrame:
    return _feed(spark, d)


def coverage_counts(spark: SparkSession, d: str) -> DataFrame:
    return verify.coverage_counts(_feed(spark, d), _usable(spark, d))


def coverage_diff(spark: SparkSession, d: str) -> DataFrame:
    return verify.coverage_diff(_feed(spark, d), _usable(spark, d))


def watchlist_rates(spark: SparkSession, d: str) -> DataFrame:
    return verify.watchlist_rates(_watchlist(spark, d), _feed(spark, d), _usable(spark, d))


def verify_store(spark: SparkSession, d: str) -> DataFrame:
    report = verification_job(
        spark,
        f"{d.rstrip('/')}/rate_ticks.parquet",
        store.read_table(spark, d, "comparison_payloads"),
        _watchlist(spark, d),
    )
    return report.reconciliation


def reconcile_history(spark: SparkSession, d: str) -> DataFrame:
    return verify.reconcile_history(_feed(spark, d), _usable(spark, d))


def feed_disagreement_summary(spark: SparkSession, d: str) -> DataFrame:
    return verify.feed_disagreement_summary(verify.reconcile_history(_feed(spark, d), _usable(spark, d)))


def forecast_skill(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.forecast_skill(_forecast_store(spark, d), _usable(spark, d))


def code_aliases(spark: SparkSession, d: str) -> DataFrame:
    return quality.code_aliases(_ticks(spark, d))


# Jobs and tables over several sources.

def daily_round(spark: SparkSession, d: str) -> DataFrame:
    """One whole round over the given tables: the watchlist, verified after ingest, with the next day's forecast."""
    work = new_work_dir(spark, "daily_round")
    report = round_job(
        spark, _quotes(spark, d), store.read_table(spark, d, "comparison_payloads"), _watchlist(spark, d),
        _seed_store(spark, d, work), _seed_forecasts(spark, d, work),
        f"{work}/quarantine", f"{work}/staging", DEFAULT_RUN_DATE,
    )
    return report.watchlist


def daily_rates_with_fallback(spark: SparkSession, d: str) -> DataFrame:
    return fallback.daily_rates_with_fallback(_usable(spark, d), _feed(spark, d))


def tuned_forecast(spark: SparkSession, d: str) -> DataFrame:
    origins = trend.month_ends(BACKTEST_FIRST_ORIGIN, BACKTEST_LAST_ORIGIN)
    return tuning.tuned_forecast(_usable(spark, d), origins)


def forecast_bands(spark: SparkSession, d: str) -> DataFrame:
    return forecasts.forecast_bands(_forecast_store(spark, d), _usable(spark, d))


def repair_store(spark: SparkSession, d: str) -> DataFrame:
    """The tick table as a repaired, date-partitioned store; unusable rows go to a quarantine beside it."""
    work, ticks = new_work_dir(spark, "repair_store"), _ticks(spark, d)
    store.new_store(repair.repaired_ticks(ticks), f"{work}/ticks")
    repair.unusable_ticks(ticks).write.parquet(f"{work}/quarantine")
    return _tick_columns(store.read_ticks(spark, f"{work}/ticks"))


def withdraw_payloads(spark: SparkSession, d: str) -> DataFrame:
    """The current quotes of an append store after one month's deliveries were withdrawn and the forecasts renewed."""
    work = new_work_dir(spark, "withdraw_payloads")
    path = f"{work}/ticks"
    store.append_ticks(_ticks(spark, d), path, "seed")
    ingest_jobs.append_ingest(spark, _quotes(spark, d), path, f"{work}/raw", f"{work}/quarantine", "UTC")
    withdrawal_job(
        spark, path, f"{work}/raw", _seed_forecasts(spark, d, work), f"{work}/staging", WITHDRAWN_FROM, WITHDRAWN_TO
    )
    return _tick_columns(versions.dedupe_ticks(store.read_append_store(spark, path)))
