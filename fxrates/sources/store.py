"""The Parquet tick store and forecast store.

Tick store layout: ``<path>/date=<yyyy-MM-dd>/part-*.snappy.parquet``, one
row per exact (currency, timestamp) after :func:`upsert_ticks`. Files are
written through a ``rebalance`` on the partition column (adaptive execution
splits a heavy day and merges light ones into few large files) and sorted
by timestamp inside each day so Parquet row-group statistics prune time
ranges. ``<path>/_quote_days`` says which quotes each day holds, so that an
upsert opens few days.

Append store layout (every version kept):
``<path>/date=<yyyy-MM-dd>/load=<id>/part-*.parquet``. Each load is written
by dynamic partition overwrite of its own ``load`` partitions, so writing a
load again replaces exactly what it wrote before: a stream replaying a
micro-batch after a restart lands its rows once.

Forecast store layout: ``<path>/run_date=<yyyy-MM-dd>/part-*.parquet``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fxrates import schemas
from fxrates.functions import on_days, utc_day
from fxrates.operators.versions import dedupe_ticks
from fxrates.workspace import path_exists, remove_own, rename, size_of

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: A second later than any timestamp (the year 10000).
LAST_SECOND = 253_402_300_800
#: Old datasets are read in parts of about this many bytes, some half a million ticks.
PART_BYTES = 8_000_000
#: The index of a tick store lies inside it, under a name that readers of the store skip.
QUOTE_INDEX = "_quote_days"
QUOTE_DAYS = "date date, quote_day int, first bigint, last bigint"
TICK_ORDER = ["seq", "currency", "rate", "timestamp", "date"]
APPEND_SCHEMA = StructType(list(schemas.TICK.fields) + [StructField("load", StringType())])


def read_ticks(
    spark: SparkSession,
    path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Ticks of a store or a Parquet file with the declared schema.

    ``start``/``end`` (inclusive) keep rows whose stored date lies in the
    range; on a date-partitioned store the filter prunes partitions. A
    missing path raises.
    """
    df = spark.read.schema(schemas.TICK).parquet(path).select(*TICK_ORDER)
    if start is not None or end is not None:
        lo = start or end
        hi = end or start
        df = df.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    return df


def read_quote_folders(spark: SparkSession, path: str, seq_shift: int = -LAST_SECOND) -> DataFrame:
    """Ticks of a history kept as many small Parquet datasets, one per quote time.

    The datasets lie anywhere below ``path``, usually at
    ``<yyyy-MM-dd>/<HH-mm-ss>.parquet``, and hold currency, rate, timestamp and
    date. They know no arrival order, so ``seq`` is the quote time in whole
    seconds since 1970 plus ``seq_shift``; by default that lies below zero, and any
    payload that lands later wins. Where several datasets hold the same quote,
    the one with the latest date, then the greatest rate, counts. A missing path
    raises. The quotes are resolved in as many parts as the history's size asks for,
    since each part is sorted in memory.
    """
    columns = StructType([f for f in schemas.TICK.fields if f.name != "seq"])
    rows = spark.read.schema(columns).option("recursiveFileLookup", "true").parquet(path)
    parts = 1 + size_of(spark, path) // PART_BYTES
    last = rows.repartition(parts, "currency", "timestamp").groupBy("currency", "timestamp").agg(
        F.max(F.struct("date", "rate")).alias("last")
    )
    return last.select(
        (F.unix_seconds("timestamp") + seq_shift).alias("seq"), "currency", "last.rate", "timestamp", "last.date"
    )


def read_forecast_folders(spark: SparkSession, path: str) -> DataFrame:
    """Forecasts of a history whose run date stands only in the folder name.

    Each run is a Parquet dataset at ``<path>/<yyyy-MM-dd>/forecast.parquet``
    with date, currency and forecasted_rate. A missing path raises, and so does a
    dataset in a folder without a date.
    """
    columns = StructType([f for f in schemas.FORECAST.fields if f.name != "run_date"])
    rows = spark.read.schema(columns).option("recursiveFileLookup", "true").parquet(path)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r".*/(\d{4}-\d{2}-\d{2})/forecast\.parquet(/[^/]*)?$", 1)
    run_date = F.coalesce(folder.try_cast("date"), F.raise_error(F.concat(F.lit("no run date in "), "_metadata.file_path")))
    return rows.select(run_date.cast("date").alias("run_date"), "date", "currency", "forecasted_rate")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the named input tables (``<tables_dir>/<name>.parquet``) with its schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_append_store(spark: SparkSession, path: str) -> DataFrame:
    """All versions held in an append store."""
    return spark.read.schema(APPEND_SCHEMA).parquet(path).select(*TICK_ORDER)


def _writer(df: DataFrame, partition: str, sort: list[str]):
    laid_out = df.hint("rebalance", partition).sortWithinPartitions(partition, *sort)
    return laid_out.write.option("compression", "snappy").partitionBy(partition)


def write_store(ticks: DataFrame, path: str, replace_days: bool = False) -> None:
    """Write ticks partitioned by date.

    With ``replace_days`` only the dates present in ``ticks`` are replaced
    (dynamic partition overwrite); otherwise the whole path is replaced.
    """
    w = _writer(ticks.select(*TICK_ORDER), "date", ["timestamp", "currency"])
    if replace_days:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.mode("overwrite").parquet(path)


def clear_partitions(
    spark: SparkSession, path: str, column: str, values: Iterable, schema: StructType
) -> None:
    """Replace the named partitions of a store with empty ones.

    Dynamic partition overwrite cannot express "this partition now holds no
    rows", so a partition emptied by a merge is overwritten with an empty
    DataFrame of the store's non-partition columns.
    """
    data_schema = StructType([f for f in schema.fields if f.name != column])
    empty = spark.createDataFrame([], data_schema)
    for v in values:
        name = NULL_PARTITION if v is None else (v.isoformat() if hasattr(v, "isoformat") else str(v))
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={name}")


def compact_store(ticks: DataFrame, path: str) -> None:
    """Write one version per quote (the highest seq) as a new date-partitioned store; see :func:`new_store`."""
    new_store(dedupe_ticks(ticks), path)


def new_store(ticks: DataFrame, path: str) -> None:
    """Write ticks, one version per quote, as a new date-partitioned store.

    ``path`` must not exist yet: the store only becomes visible
    to readers once it is complete (readers are pointed at it afterwards),
    so nobody ever reads a half-written store.
    """
    if path_exists(ticks.sparkSession, path):
        raise ValueError(f"{path} exists; write into a new location")
    beside = f"{path.rstrip('/')}-writing-{uuid.uuid4().hex}"
    write_store(ticks, beside)
    rename(ticks.sparkSession, beside, path)


def quote_days(ticks: DataFrame) -> DataFrame:
    """Which quotes each filed day holds: ``date, quote_day`` (days since 1970, UTC) and ``first, last`` in microseconds.

    One row per pair, so the table grows with the calendar and not with the
    ticks. Ticks without a timestamp form a pair with a NULL ``quote_day``.
    """
    at = F.unix_micros("timestamp")
    return ticks.groupBy("date", F.unix_date(utc_day(F.col("timestamp"))).alias("quote_day")).agg(
        F.min(at).alias("first"), F.max(at).alias("last")
    )


def read_quote_days(spark: SparkSession, store_path: str) -> DataFrame:
    """:func:`quote_days` of a tick store, from its index if it has one."""
    path = f"{store_path.rstrip('/')}/{QUOTE_INDEX}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.schema(QUOTE_DAYS).parquet(path)
    return quote_days(read_ticks(spark, store_path))


def days_holding(index: DataFrame, quotes: DataFrame) -> list[dt.date | None]:
    """Filed days of ``index`` that may hold a quote of ``quotes``; both are tables of :func:`quote_days`."""
    wanted = quotes.groupBy(F.col("quote_day").alias("_day")).agg(F.min("first").alias("_first"), F.max("last").alias("_last"))
    overlap = F.col("quote_day").isNull() | (F.col("first") <= F.col("_last")) & (F.col("last") >= F.col("_first"))
    return _days(index.join(wanted, F.col("quote_day").eqNullSafe(F.col("_day")) & overlap))


def _days(rows: DataFrame) -> list[dt.date | None]:
    return [r[0] for r in rows.select("date").distinct().collect()]


def upsert_ticks(
    spark: SparkSession,
    new_ticks: DataFrame,
    store_path: str,
    staging: str,
    before_write: Callable[[list], None] | None = None,
    compacted: bool = False,
) -> list:
    """Merge new ticks into a store keeping the highest seq per (currency, timestamp).

    Only the days touched by the batch are rewritten: the days of the new
    ticks and the days holding stored versions of the same quotes (a
    correction may be filed under another day than the row it replaces).
    The batch and the merged days are staged in a fresh folder under
    ``staging`` (removed again at the end) so the store is never read and
    rewritten by the same stage and the merge is replayable. Returns the
    touched dates: those of the new ticks and of the stored rows they
    replaced. ``before_write(touched)`` runs before the store changes, so a
    caller can record which days a batch touches before that information is
    overwritten. ``compacted=True`` declares that ``new_ticks`` already holds one
    version per quote.

    A quote may be filed under any day. The store's index (:func:`quote_days`)
    tells which filed days hold quotes of the batch's time ranges, and only
    those are opened. A store without an index gets one from a single scan.
    All writes to a store with an index must go through this function.
    """
    own = f"{staging.rstrip('/')}/upsert-{uuid.uuid4().hex}"
    try:
        return _upsert(spark, new_ticks, store_path, own, before_write, compacted)
    finally:
        remove_own(spark, own)


def _stage(ticks: DataFrame, path: str) -> None:
    """Write ticks for this run only, as small as they get."""
    ticks.select(*TICK_ORDER).write.option("compression", "zstd").mode("overwrite").parquet(path)


def _upsert(spark, new_ticks, store_path, own, before_write, compacted) -> list:
    batch_path = f"{own}/batch"
    merged_path = f"{own}/merged"
    _stage(new_ticks if compacted else dedupe_ticks(new_ticks), batch_path)
    batch = read_ticks(spark, batch_path)
    batch_days = set(_days(batch))
    if not path_exists(spark, store_path):
        if before_write is not None:
            before_write(list(batch_days))
        write_store(batch, store_path)
        return list(batch_days)
    if not batch_days:
        return []
    index = read_quote_days(spark, store_path)
    index.coalesce(1).write.parquet(f"{own}/index")
    index = spark.read.schema(QUOTE_DAYS).parquet(f"{own}/index")
    store = read_ticks(spark, store_path)
    # The batch's own days are rewritten anyway, so only other days are searched for its quotes.
    elsewhere = set(days_holding(index, quote_days(batch))) - batch_days
    matches = (
        store.where(on_days(F.col("date"), elsewhere))
        .select("currency", "timestamp", "date", F.col("seq").alias("old_seq"))
        .join(
            batch.select(F.col("currency").alias("code"), F.col("timestamp").alias("instant"), F.col("seq").alias("new_seq")),
            F.col("currency").eqNullSafe(F.col("code")) & F.col("timestamp").eqNullSafe(F.col("instant")),
        )
        .groupBy("date")
        .agg(F.max((F.col("old_seq") < F.col("new_seq")).cast("int")).alias("replaced"))
    )
    stored_days = {r[0]: bool(r[1]) for r in matches.collect()}
    touched = sorted(
        batch_days | {d for d, replaced in stored_days.items() if replaced},
        key=lambda d: (d is None, d),
    )
    rewrite = batch_days | set(stored_days)
    merged = dedupe_ticks(store.where(on_days(F.col("date"), rewrite)).unionByName(batch))
    _stage(merged, merged_path)
    merged = read_ticks(spark, merged_path)
    kept_days = set(_days(merged))
    if before_write is not None:
        before_write(touched)
    # The index goes first and keeps the old pairs: after a failure between the
    # two writes it names days too many, never too few.
    both = index.unionByName(quote_days(merged)).groupBy("date", "quote_day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    both.coalesce(1).write.mode("overwrite").parquet(f"{store_path.rstrip('/')}/{QUOTE_INDEX}")
    write_store(merged, store_path, replace_days=True)
    emptied = [d for d in rewrite if d not in kept_days]
    if emptied:
        clear_partitions(spark, store_path, "date", emptied, schemas.TICK)
    return touched


def append_ticks(ticks: DataFrame, path: str, load: str) -> None:
    """Append ticks as load ``load``; writing the same load again replaces it."""
    _write_loads(ticks.select(*TICK_ORDER).withColumn("load", F.lit(load)), path)


def replace_loads(spark: SparkSession, rows: DataFrame, path: str, parts: list[tuple]) -> None:
    """Replace the ``(date, load)`` partitions ``parts`` of an append store by their rows in ``rows``.

    ``rows`` holds whole partitions and does not read the store itself; parts without rows are emptied.
    """
    held = {tuple(r) for r in rows.select("date", "load").distinct().collect()}
    _write_loads(rows, path)
    data_schema = StructType([f for f in APPEND_SCHEMA.fields if f.name not in ("date", "load")])
    empty = spark.createDataFrame([], data_schema)
    for day, load in parts:
        if (day, load) not in held:
            name = NULL_PARTITION if day is None else day.isoformat()
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/date={name}/load={load}")


def _write_loads(rows: DataFrame, path: str) -> None:
    laid_out = rows.hint("rebalance", "date").sortWithinPartitions("date", "timestamp")
    (
        laid_out.write.option("compression", "snappy")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", "load")
        .mode("overwrite")
        .parquet(path)
    )


def write_by_load(df: DataFrame, path: str, load: str, partition: str | None = None) -> None:
    """Write rows as load ``load`` (re-writing a load replaces it), optionally sub-partitioned."""
    rows = df.withColumn("load", F.lit(load))
    parts = [partition, "load"] if partition else ["load"]
    (
        rows.write.option("compression", "snappy")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .mode("overwrite")
        .parquet(path)
    )


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """A forecast store (or a Parquet file of forecasts) with the declared schema."""
    return spark.read.schema(schemas.FORECAST).parquet(path).select(*schemas.FORECAST_COLUMNS)


def write_forecast(forecast: DataFrame, path: str, replace_runs: bool = True) -> None:
    """Write forecasts partitioned by run_date, replacing only the run dates present."""
    w = _writer(forecast.select(*schemas.FORECAST_COLUMNS), "run_date", ["currency", "date"])
    if replace_runs:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.mode("overwrite").parquet(path)
