"""Removal of word sequences that an earlier document already holds, by level-wise doubling.

A long sequence can only repeat where its parts do. So short windows are compared
first, and only those that occur in several documents are extended to windows of
twice the length, up to the length that counts. At each level a document offers,
out of every longer window, just its least part: documents that share the longer
window offer the same part. Where nothing repeats, a text takes part in the first
level only, with a fraction of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.prefilter import may_match, split_by_match
from fxrates.llm.storage import saved
from fxrates.llm.text import Words, in_chunks, mix, split_words

#: Shortest windows to start from, in words.
SHORTEST = 6
#: A window with more than this share of all repeated ones is joined in many tasks; so there are few of them.
COMMON_SHARE = 1 / 2000
#: Tasks over which such a window is spread.
SPREAD = 64


def levels(window: int) -> list[int]:
    """Window lengths from short to ``window``, each at most twice the one before."""
    out = [window]
    while (out[0] + 1) // 2 >= SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each one on; the last ones run out of words and mean nothing."""
    out = np.zeros(len(words), np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for j in range(size):
        out = mix(out + padded[j : j + len(words)] + np.uint64(j + 1))
    return out


def _least(values: np.ndarray, run: int) -> np.ndarray:
    """Least of the ``run`` values from each one on, by doubling the reach."""
    out, reach = values.copy(), 1
    while reach < run:
        step = min(reach, run - reach)
        out[: len(out) - step] = np.minimum(out[: len(out) - step], out[step:])
        reach += step
    return out


def _places_left(words: Words) -> np.ndarray:
    """How many words each word's text still has from it on."""
    return np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(len(words.starts))


def _offered(words: Words, size: int, longer: int, before: int | None, repeated: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the windows of ``size`` words that are the least part of a window of ``longer``.

    With ``repeated``, windows of ``before`` words known to repeat, a window only
    counts if its own least part is among them, and a longer one if all its parts count.
    """
    hashes, left = words.hashes(fold_case=False), _places_left(words)
    windows = _windows(hashes, size)
    usable = left >= longer
    if repeated is not None:
        parts = _least(_windows(hashes, before), size - before + 1)
        possible = np.isin(parts, repeated)
        usable &= _least(possible.astype(np.uint8), longer - size + 1) > 0
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))[usable]
    chosen = _least(windows, longer - size + 1)[usable]
    order = np.lexsort((chosen, text))
    text, chosen = text[order], chosen[order]
    new = np.append(True, (text[1:] != text[:-1]) | (chosen[1:] != chosen[:-1]))[: len(text)]
    return text[new], chosen[new]


def _offers(docs: DataFrame, size: int, longer: int, before: int | None = None) -> DataFrame:
    """``doc_id, window`` for each window that the documents offer; ``docs`` may have ``repeated`` ones of the last level."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            # Whether a window repeats is the same for all documents, so a batch can pool its lists.
            known = None if before is None else np.unique(batch["repeated"].flatten().to_numpy()).view(np.uint64)
            text, found = _offered(split_words(batch["text"]), size, longer, before, known)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(text)), pa.array(found.view(np.int64))], names=["doc_id", "window"])

    return docs.mapInArrow(build, "doc_id bigint, window bigint")


def _in_several(offers: DataFrame) -> DataFrame:
    """The offers whose window occurs in several documents, with the ``first`` of them."""
    firsts = offers.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
    firsts = saved(firsts.where(F.col("first") < F.col("last")).drop("last"), "repeated-windows")
    total = firsts.agg(F.sum("n")).first()[0] or 0
    # Fewer than 1 / COMMON_SHARE windows can be that common, so they are few enough to broadcast.
    is_common = F.col("n") > max(total * COMMON_SHARE, 1000)
    common = firsts.where(is_common).select("window", F.lit(True).alias("common"))
    part = F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))).otherwise(F.lit(0).cast("bigint")).alias("part")
    near = may_match(offers, firsts, "window").join(F.broadcast(common), "window", "left").select("doc_id", "window", part)
    last = F.when(is_common, SPREAD - 1).otherwise(0).cast("bigint")
    spread = firsts.select("window", "first", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("part"))
    return near.join(spread, ["window", "part"]).select("doc_id", "window", "first")


def _with_lists(docs: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with their ``windows`` as a list ``repeated``, and those surely without any."""
    lists = saved(windows.groupBy("doc_id").agg(F.collect_set("window").alias("repeated")), "window-lists")
    near, others = split_by_match(docs, lists, "doc_id")
    return near.join(lists, "doc_id", "left"), others


def _shorten(docs: DataFrame, window: int) -> DataFrame:
    """Each text without the words of the windows in ``repeated``, words joined by one space."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            words = split_words(batch["text"])
            gone = np.zeros(len(words.starts) + 1, np.int64)
            has = np.flatnonzero(batch["repeated"].value_lengths().fill_null(0).to_numpy() > 0) if "repeated" in batch.schema.names else []
            if len(has):
                hashes, left = _windows(words.hashes(fold_case=False), window), _places_left(words)
            for i in has:
                a, b = words.offsets[i], words.offsets[i + 1]
                hit = a + np.flatnonzero(np.isin(hashes[a:b], batch["repeated"][i].values.to_numpy().view(np.uint64)) & (left[a:b] >= window))
                gone[hit] += 1
                gone[hit + window] -= 1
            kept = np.cumsum(gone)[:-1] == 0
            n, counts = np.diff(words.offsets), np.append(0, np.cumsum(kept))[words.offsets]
            # Every kept word is copied with a space after it; the last space of a text is cut off.
            starts, ends = words.starts[kept], words.ends[kept]
            data, sizes = words.data.tobytes(), np.append(0, np.cumsum(ends - starts + 1))
            joined = b" ".join(data[s:e] for s, e in zip(starts.tolist(), ends.tolist())) + b" "
            texts = [joined[a : max(b - 1, a)] for a, b in zip(sizes[counts[:-1]].tolist(), sizes[counts[1:]].tolist())]
            columns = [batch["doc_id"], pa.array(n), pa.array(n - np.diff(counts)), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    return docs.mapInArrow(build, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def remove_repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that a document with a smaller ``doc_id`` also holds.

    Words are runs without ASCII white space and are compared as they stand. All
    windows are judged on the given texts, not on what is left of them. Returns
    one row per input row: ``doc_id, n_words, n_removed`` and ``text``, the kept
    words joined by one space.

    Null texts have no words. Rows with the same ``doc_id`` never count as earlier
    than each other; rows without one stay whole and remove nothing elsewhere.
    Other columns are ignored, and an empty table gives none. A window is known by
    64 bits: among 10^12 windows, one in ten million is taken for another.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    source, before = docs.where("doc_id is not null"), None
    *shorter, _ = sizes = levels(window)
    for size, longer in zip(shorter, sizes[1:]):
        source = _with_lists(docs, _in_several(_offers(source, size, longer, before)))[0].where("repeated is not null")
        before = size
    offers = saved(_offers(source, window, window, before), "windows")
    later = _in_several(offers).where(F.col("doc_id") > F.col("first"))
    changed, others = _with_lists(docs, later)
    return _shorten(changed, window).unionByName(_shorten(others, window))
