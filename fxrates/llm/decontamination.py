"""Benchmark passages inside training documents, found by winnowing.

Both sides keep the least hash of five consecutive words in every run of ten,
so any ten words they share leave a common fingerprint. Around each common
fingerprint the ten-word windows are then compared word by word. Everything
runs on Spark's own column functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxrates.llm.storage import saved

#: Fingerprint rows of the benchmark up to which they are broadcast; beyond, the join shuffles.
BROADCAST_ROWS = 2_000_000


def split_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all non-ASCII characters, A-Z as a-z."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(hashes: Column, size: int) -> Column:
    """Hash of every ``size`` consecutive words, in order."""
    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(0), F.size(hashes) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(size))))


def _minima(grams: Column, run: int) -> Column:
    """The least value of every ``run`` consecutive ones, each value once."""
    starts = F.when(F.size(grams) >= run, F.sequence(F.lit(1), F.size(grams) - run + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(grams, i, run))))


def _with_hashes(rows: DataFrame, gram: int) -> DataFrame:
    """Add ``h``, the hashes of ``words``, and ``grams``. As columns of their own they are computed once a row."""
    rows = rows.withColumn("h", F.transform("words", lambda w: F.xxhash64(w)))
    return rows.withColumn("grams", _grams(F.col("h"), gram))


def _windows(words: Column, window: int) -> Column:
    """Every ``window`` consecutive words of an item; all its words if it has fewer."""
    length = F.least(F.size(words), F.lit(window))
    return F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.slice(words, i, length))


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """How much of each document occurs in benchmark items.

    A window is ``window`` consecutive words of an item, or the whole item if it
    has fewer; a document word is hit when it lies in any occurrence of one.
    Returns per document row ``doc_id, n_words, n_hit, n_items`` (items with an
    occurring window), ``items_sha256`` (their ids sorted as text and joined by
    commas), ``contaminated`` and ``hit_words``, the sorted positions of the hit
    words. Null texts have no words, and items without words match nothing.
    ``doc_id`` identifies a document: rows that share one share their hits, and a
    row without one has none, so number the rows first where ids are not unique.
    Other columns are ignored, and an empty table gives no rows.
    """
    items = benchmark.select(F.col("item_id").cast("string"), split_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    windows = saved(
        items.select("item_id", F.explode(_windows(F.col("words"), window)).alias("words")).distinct(), "benchmark-windows"
    )
    hashed = _with_hashes(windows, gram)
    prints = hashed.where(F.size("h") == window).select(F.explode(_minima(F.col("grams"), window - gram + 1)).alias("print"))
    # Items too short for the guarantee are looked up by their first words at every position.
    shortest = windows.where(F.size("words") < window).agg(F.min(F.size("words"))).first()[0]
    if shortest:
        prints = prints.union(hashed.where(F.size("h") < window).select(F.get(_grams(F.col("h"), shortest), F.lit(0))))
    prints = prints.distinct()
    if prints.count() <= BROADCAST_ROWS:
        prints = F.broadcast(prints)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    split = _with_hashes(texts.select("doc_id", split_words(F.col("text")).alias("words")), gram)
    fingerprints = _minima(F.col("grams"), window - gram + 1)
    if shortest:
        fingerprints = F.array_union(fingerprints, _grams(F.col("h"), shortest))
    split = saved(split.select("doc_id", F.size("h").alias("n_words"), fingerprints.alias("prints")), "fingerprints")
    common = split.select("doc_id", F.explode("prints").alias("print")).join(prints, "print")
    common = common.groupBy("doc_id").agg(F.collect_set("print").alias("prints"))

    # Where the common fingerprints lie, and the windows around them.
    near = texts.join(common, "doc_id").select("doc_id", "prints", split_words(F.col("text")).alias("words"))
    near = near.withColumn("h", F.transform("words", lambda w: F.xxhash64(w)))

    def starts(size: int, before: int) -> Column:
        at = F.transform(_grams(F.col("h"), size), lambda g, i: F.when(F.array_contains("prints", g), i))
        around = F.transform(F.array_compact(at), lambda i: F.sequence(F.greatest(i - before, F.lit(0)), i))
        return F.array_distinct(F.flatten(around))

    places = near.select("words", "doc_id", F.explode(starts(gram, window - gram)).alias("at"), F.lit(window).alias("n"))
    if shortest:
        lengths = F.array(*(F.lit(n) for n in range(shortest, window)))
        short = near.select("words", "doc_id", F.explode(starts(shortest, 0)).alias("at"))
        places = places.union(short.select("words", "doc_id", "at", F.explode(lengths).alias("n")))
    places = places.where(F.col("at") + F.col("n") <= F.size("words"))
    places = places.select("doc_id", "at", "n", F.slice("words", F.col("at") + 1, F.col("n")).alias("words"))
    hits = places.join(windows, "words").groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("n") - 1))))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    found = split.select("doc_id", "n_words").join(hits, "doc_id", "left")
    hit = F.coalesce(F.size("hit_words"), F.lit(0))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        hit.cast("bigint").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
    )
