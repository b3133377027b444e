"""Streaming ingest, forecast refresh, daily bars, latest rates and reconciliation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from fxrates import schemas
from fxrates.functions import days_around, on_days, utc_day
from fxrates.operators.bars import daily_ohlc
from fxrates.operators.verify import latest_per_currency, reconcile_history
from fxrates.operators.versions import usable_ticks
from fxrates.plans.forecasting import refresh_forecasts
from fxrates.plans.ingest import append_ingest, ingest_payloads
from fxrates.sources.payloads import decode_comparison_payloads, normalize_ticks
from fxrates.sources.store import QUOTE_DAYS, clear_partitions, read_quote_days, read_ticks, write_by_load
from fxrates.workspace import path_exists

AVAILABLE_NOW = {"availableNow": True}


def landed_stream(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.QUOTE_PAYLOAD,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Landed Parquet files under ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """A random id kept with the checkpoint: restarts share it, other streams do not."""
    path = f"{checkpoint.rstrip('/')}/load-id"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(uuid.uuid4().hex,)], "id string").coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path).first()[0]


def _load(stream: str, batch_id: int) -> str:
    """Name under which a micro-batch is stored; a replayed one replaces itself."""
    return f"stream-{stream}-{batch_id:012d}"


def _read_days(spark: SparkSession, path: str) -> list:
    if not path_exists(spark, path):
        return []
    return [r[0] for r in spark.read.schema("date date").parquet(path).collect()]


def _start(stream: DataFrame, fn, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def start_ingest(
    payloads: DataFrame,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    staging_root: str,
    tz: str = "UTC",
    trigger: dict | None = None,
    on_batch=None,
) -> StreamingQuery:
    """Keep the tick store upserted from a payload stream (quarantining refusals).

    ``on_batch(spark, touched_dates, batch_id)`` runs after each upsert, for
    jobs that refresh derived tables from the touched days. The touched days
    of each micro-batch are recorded under ``staging_root`` before the store
    changes, so a batch replayed after a failure between the upsert and the
    refresh still refreshes every day the first attempt touched.
    """

    stream = _stream_id(payloads.sparkSession, checkpoint)

    def step(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        staging = f"{staging_root}/{_load(stream, batch_id)}-{uuid.uuid4().hex}"
        log = f"{staging_root}/touched/{_load(stream, batch_id)}"
        recorded = set(_read_days(spark, log))

        def record(touched: list) -> None:
            days = sorted(set(touched) | recorded, key=lambda d: (d is None, d))
            spark.createDataFrame([(d,) for d in days], "date date").write.mode(
                "overwrite"
            ).parquet(log)

        touched = ingest_payloads(
            spark, df, store_path, quarantine_path, staging, tz,
            load=_load(stream, batch_id), before_write=record,
        )
        if on_batch is not None:
            on_batch(spark, sorted(set(touched) | recorded, key=lambda d: (d is None, d)), batch_id)

    return _start(payloads, step, checkpoint, trigger, "ingest")


def start_append_ingest(
    payloads: DataFrame,
    store_path: str,
    raw_path: str,
    quarantine_path: str,
    checkpoint: str,
    tz: str = "UTC",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every good tick of a payload stream exactly once, keeping raw payloads."""

    stream = _stream_id(payloads.sparkSession, checkpoint)

    def step(df: DataFrame, batch_id: int) -> None:
        append_ingest(
            df.sparkSession, df, store_path, raw_path, quarantine_path, tz, load=_load(stream, batch_id)
        )

    return _start(payloads, step, checkpoint, trigger, "append_ingest")


def start_forecast(
    payloads: DataFrame,
    store_path: str,
    forecast_path: str,
    quarantine_path: str,
    checkpoint: str,
    staging_root: str,
    lookback_days: int = 1,
    tz: str = "UTC",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each batch, then rewrite the daily forecast of every touched run date.

    A run date whose ticks have all moved elsewhere gets the rows back that the
    forecast store held before this stream, however its payloads are split into batches.
    """

    def refresh(spark: SparkSession, touched: list, batch_id: int) -> None:
        run_dates = days_around([d for d in touched if d is not None], after=lookback_days - 1)
        refresh_forecasts(
            spark, store_path, forecast_path, run_dates, lookback_days,
            originals=f"{staging_root}/original-forecasts",
        )

    return start_ingest(
        payloads, store_path, quarantine_path, checkpoint, staging_root, tz, trigger, refresh
    )


BARS_SCHEMA = schemas.DAILY_BARS


def build_daily_bars(spark: SparkSession, store_path: str, bars_path: str, days: list | None = None) -> None:
    """Write daily bars of a store (or of the given days only) partitioned by date."""
    ticks = read_ticks(spark, store_path)
    if days is not None:
        ticks = ticks.where(on_days(F.col("date"), [d for d in days if d is not None]))
    bars = daily_ohlc(usable_ticks(ticks, compacted=True))
    kept = None
    if days is not None:
        kept = {r[0] for r in bars.select("date").distinct().collect()}
    (
        bars.select(*BARS_SCHEMA.fieldNames())
        .hint("rebalance", "date")
        .write.option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .mode("overwrite")
        .parquet(bars_path)
    )
    if days is not None:
        emptied = [d for d in days if d is not None and d not in kept]
        if emptied:
            clear_partitions(spark, bars_path, "date", emptied, BARS_SCHEMA)


def read_daily_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    return spark.read.schema(BARS_SCHEMA).parquet(bars_path).select(
        "currency", "date", "open", "high", "low", "close", "mean_rate", "ticks"
    )


def start_daily_bars(
    payloads: DataFrame,
    store_path: str,
    bars_path: str,
    quarantine_path: str,
    checkpoint: str,
    staging_root: str,
    tz: str = "UTC",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each batch, then recompute the daily bars of the touched days only."""

    def refresh(spark: SparkSession, touched: list, batch_id: int) -> None:
        if touched:
            build_daily_bars(spark, store_path, bars_path, touched)

    return start_ingest(
        payloads, store_path, quarantine_path, checkpoint, staging_root, tz, trigger, refresh
    )


LATEST_BUCKETS = 16
LATEST_SCHEMA = schemas.LATEST_RATES


def _bucket():
    return F.pmod(F.xxhash64("currency"), F.lit(LATEST_BUCKETS)).cast("int")


def build_latest_rates(spark: SparkSession, store_path: str, latest_path: str) -> None:
    """Write the latest usable tick per currency, bucketed by a hash of the code."""
    latest = latest_per_currency(usable_ticks(read_ticks(spark, store_path), compacted=True))
    _write_latest(latest.withColumn("bucket", _bucket()), latest_path)


def _write_latest(latest: DataFrame, path: str) -> None:
    (
        latest.select(*LATEST_SCHEMA.fieldNames())
        .write.option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .mode("overwrite")
        .parquet(path)
    )


def read_latest_rates(spark: SparkSession, latest_path: str) -> DataFrame:
    return spark.read.schema(LATEST_SCHEMA).parquet(latest_path).select(
        "currency", "rate", "timestamp", "date", "seq"
    )


def update_latest_rates(
    spark: SparkSession, store_path: str, latest_path: str, batch_ticks: DataFrame, touched: list, staging: str
) -> None:
    """Fold one upserted batch into the latest-rate table.

    Candidates are the current latest rows and the batch ticks that won the
    upsert. A currency whose current latest tick was replaced by an unusable
    version is recomputed from the store (only that currency is scanned).
    """
    real = [d for d in touched if d is not None]
    if not real:
        return
    stored = read_ticks(spark, store_path).where(on_days(F.col("date"), real))
    winners = stored.join(
        batch_ticks.select("currency", "timestamp", "seq"), ["currency", "timestamp", "seq"], "left_semi"
    )
    current = spark.read.schema(LATEST_SCHEMA).parquet(latest_path)
    affected_buckets = [
        r[0] for r in winners.select(_bucket().alias("b")).distinct().collect()
    ]
    if not affected_buckets:
        return
    current = current.where(F.col("bucket").isin(affected_buckets))
    hidden = (
        winners.join(
            current.select("currency", "timestamp"), ["currency", "timestamp"], "left_semi"
        )
        .join(usable_ticks(winners, compacted=True).select("currency", "timestamp"), ["currency", "timestamp"], "left_anti")
        .select("currency")
        .distinct()
    )
    hidden_codes = [r[0] for r in hidden.collect()]
    pool = current.select("currency", "rate", "timestamp", "date", "seq").join(
        winners.select("currency", "timestamp"), ["currency", "timestamp"], "left_anti"
    ).unionByName(usable_ticks(winners, compacted=True))
    if hidden_codes:
        pool = pool.where(~F.col("currency").isin(hidden_codes)).unionByName(
            usable_ticks(
                read_ticks(spark, store_path).where(F.col("currency").isin(hidden_codes)), compacted=True
            )
        )
    fresh = latest_per_currency(pool).withColumn("bucket", _bucket())
    staged = f"{staging}/latest"
    fresh.select(*LATEST_SCHEMA.fieldNames()).write.mode("overwrite").parquet(staged)
    _write_latest(spark.read.schema(LATEST_SCHEMA).parquet(staged), latest_path)


def start_latest_rates(
    payloads: DataFrame,
    store_path: str,
    latest_path: str,
    quarantine_path: str,
    checkpoint: str,
    staging_root: str,
    tz: str = "UTC",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each batch and keep an always-current table of latest rates.

    Without such a table, the first batch builds it from the whole store.
    """

    stream = _stream_id(payloads.sparkSession, checkpoint)

    def step(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        staging = f"{staging_root}/{_load(stream, batch_id)}-{uuid.uuid4().hex}"
        touched = ingest_payloads(
            spark, df, store_path, quarantine_path, f"{staging}/upsert", tz, load=_load(stream, batch_id)
        )
        if path_exists(spark, f"{latest_path}/_SUCCESS"):
            update_latest_rates(
                spark, store_path, latest_path, normalize_ticks(df, tz), touched, staging
            )
        else:
            build_latest_rates(spark, store_path, latest_path)

    return _start(payloads, step, checkpoint, trigger, "latest_rates")


def start_reconcile(
    snapshots: DataFrame,
    store_path: str,
    out_path: str,
    checkpoint: str,
    staging_root: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Reconcile each arriving feed snapshot with a static store, appending rows once.

    At the start, the last tick of every currency and UTC day is kept under
    ``staging_root``, with the index of the store's days. A micro-batch then
    reads the ticks of its own snapshots' days and takes all earlier ones from
    that small table.
    """
    spark = snapshots.sparkSession
    run = f"{staging_root}/closes-{uuid.uuid4().hex}"
    usable = usable_ticks(read_ticks(spark, store_path), compacted=True)
    last_of_each_day(usable.where(F.col("rate") != 0)).write.parquet(f"{run}/ticks")
    read_quote_days(spark, store_path).coalesce(1).write.parquet(f"{run}/index")

    stream = _stream_id(snapshots.sparkSession, checkpoint)

    def step(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        feed = decode_comparison_payloads(df)
        closes = s.read.schema(DAY_CLOSES).parquet(f"{run}/ticks")
        index = s.read.schema(QUOTE_DAYS).parquet(f"{run}/index")
        days = [r[0] for r in df.select(utc_day(F.col("fetched_at"))).distinct().collect()]
        ticks = ticks_known_on(read_ticks(s, store_path), closes, index, days)
        write_by_load(reconcile_history(feed, ticks), out_path, _load(stream, batch_id))

    return _start(snapshots, step, checkpoint, trigger, "reconcile")


DAY_CLOSES = "currency string, timestamp timestamp, rate double"


def last_of_each_day(ticks: DataFrame) -> DataFrame:
    """The latest tick of every currency and UTC day: ``currency, timestamp, rate``."""
    day = F.unix_date(utc_day(F.col("timestamp"))).alias("day")
    last = ticks.groupBy("currency", day).agg(F.max("timestamp").alias("timestamp"), F.max_by("rate", "timestamp").alias("rate"))
    return last.select("currency", "timestamp", "rate")


def ticks_known_on(store: DataFrame, closes: DataFrame, index: DataFrame, days: list) -> DataFrame:
    """Ticks that an as-of lookup on the UTC days ``days`` may return.

    All usable non-zero ticks quoted on those days, and of the other days the
    last one of each currency. Only filed days that ``index`` names are read.
    """
    quoted = on_days(utc_day(F.col("timestamp")), days)
    filed = index.where(on_days(F.date_from_unix_date("quote_day"), days)).select("date").distinct().collect()
    near = store.where(on_days(F.col("date"), [r[0] for r in filed]) & quoted)
    near = usable_ticks(near, compacted=True).where(F.col("rate") != 0)
    return near.select("currency", "timestamp", "rate").unionByName(closes.where(~quoted))


def read_loads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows written by load, without the load column."""
    full = StructType(list(schema.fields) + [StructField("load", StringType())])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())
