"""How far the sources of a language differ in their words.

Terms are counted under 64-bit digests, so only numbers are shuffled. The least
and the greatest text behind each digest show where two terms share one; those
are split by a second digest and counted again. Texts are joined back for the
few terms that are reported.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxrates.llm.prefilter import may_match
from fxrates.llm.storage import saved
from fxrates.llm.text import byte_class, gather, in_chunks, split_words

#: Terms are runs of ASCII letters and of all non-ASCII characters.
LETTERS = byte_class(bytes(b for b in range(128) if chr(b) not in string.ascii_letters))
_LOWER = np.array([b + 32 if chr(b) in string.ascii_uppercase else b for b in range(256)], np.uint8)
#: Probabilities are whole numbers of this many parts.
SCALE = 1_000_000_000
#: Counts that one comparison task holds at most, on average.
BLOCK_ROWS = 200_000
#: Cells of the table of terms by sources that a task works on at once.
CELLS = 1_000_000


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text and term number of every word, and the distinct lower-case terms."""
    words = split_words(texts, LETTERS)
    lengths = words.ends - words.starts
    data = _LOWER[words.data[gather(words.starts, lengths)]]
    ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(lengths), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
    return np.repeat(np.arange(len(texts)), np.diff(words.offsets)), found.indices.to_numpy(), found.dictionary


def _digests(terms: pa.Array, bits: int, splits: list[np.ndarray]) -> np.ndarray:
    """A number for each term. Those in ``splits``, shared by several terms, are replaced by another digest."""
    words = split_words(terms, LETTERS)
    out = (words.hashes() >> np.uint64(64 - bits)).view(np.int64)
    for salt, shared in enumerate(splits):
        for i in np.flatnonzero(np.isin(out, shared)):
            digest = hashlib.blake2b(words.text(i).encode(), digest_size=8, salt=str(salt).encode()).digest()
            out[i] = int.from_bytes(digest, "little", signed=True)
    return out


def _sums(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by ``keys``, the last one first, and where each distinct combination starts in it."""
    order = np.lexsort(keys)
    new = np.append(True, np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys]))[: len(order)]
    return order, np.flatnonzero(new)


def _term_counts(docs: DataFrame, bits: int, splits: list[np.ndarray]) -> DataFrame:
    """``lang, source, term`` (digest), occurrences ``n`` and documents ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            text, term, terms = _terms(batch["text"])
            if not len(text):
                continue
            order, starts = _sums(term, text)
            text, term, n = text[order][starts], term[order][starts], np.diff(np.append(starts, len(order)))
            lang, source = (batch[c].dictionary_encode().indices.to_numpy()[text] for c in ("lang", "source"))
            order, starts = _sums(term, source, lang)
            first = pa.array(text[order][starts])
            columns = [
                batch["lang"].take(first), batch["source"].take(first),
                pa.array(_digests(terms, bits, splits)[term[order][starts]]),
                pa.array(np.add.reduceat(n[order], starts)), pa.array(np.diff(np.append(starts, len(order)))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    rows = docs.mapInArrow(count, "lang string, source string, term bigint, n bigint, docs bigint")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _term_texts(docs: DataFrame, kept: DataFrame, bits: int, splits: list[np.ndarray]) -> DataFrame:
    """The least and the greatest text behind each kept digest: ``term, low, high``."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            terms = _terms(batch["text"])[2]
            yield pa.RecordBatch.from_arrays([pa.array(_digests(terms, bits, splits)), terms], names=["term", "word"])

    words = may_match(docs.mapInArrow(name, "term bigint, word string"), kept, "term")
    return words.groupBy("term").agg(F.min("word").alias("low"), F.max("word").alias("high"))


def _share(count: str, total: str) -> Column:
    """Smoothed probability in parts of ``SCALE``; decimals keep it exact at any count."""
    return F.expr(f"1 + (CAST({SCALE} AS DECIMAL(10, 0)) * ({count} + 2)) div CAST({total} + 2 * terms AS DECIMAL(20, 0))")


def _compare(entries: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every two sources, summed over the terms of one block."""
    sources = sources.sort_values("source", ignore_index=True)
    names, none = sources["source"].to_numpy(), sources["p_none"].to_numpy(np.int64)
    column = np.searchsorted(names, entries["source"].to_numpy()) if len(entries) else np.zeros(0, np.int64)
    row, terms = pd.factorize(entries["term"].to_numpy())
    order, step, total = np.argsort(row, kind="stable"), max(CELLS // len(names), 1), np.zeros((len(names), len(names)), np.int64)
    p = entries["p"].to_numpy(np.int64)
    for start in range(0, len(terms), step):
        table = np.tile(none, (min(step, len(terms) - start), 1))
        here = order[np.searchsorted(row[order], start) : np.searchsorted(row[order], start + step)]
        table[row[here] - start, column[here]] = p[here]
        for a in range(len(names)):
            own = table[:, a : a + 1]
            total[a] += ((table - own) ** 2 // (table + own)).sum(axis=0)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources["lang"].iloc[0], "source": names[a], "item": names[b], "value": total[a, b]})


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by the terms in at least ``min_docs`` of its documents.

    Returns ``lang, source, part, item, value, rank``. Part 'pair' has every
    other source of the language with the squared difference of their term
    probabilities over their sum, added up over all terms. Part 'term' has the
    ``top`` terms that the source uses more than the language as a whole does.
    Larger values come first, then items in byte order.

    Null text, lang and source count as empty text. Every row is a document of
    its own, whatever its ``doc_id``; other columns are ignored, and an empty
    table gives none.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    docs = docs.select(empty("text"), empty("lang"), empty("source"))
    splits: list[np.ndarray] = []
    while True:
        counts = saved(_term_counts(docs, digest_bits, splits), "term-counts")
        kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
        kept = saved(kept.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
        texts = saved(_term_texts(docs, kept, digest_bits, splits), "term-texts")
        # With 64 bits, two of a billion terms share a digest about once in forty corpora.
        shared = texts.where("low <> high").join(kept, "term", "left_semi").select("term").collect()
        if not shared:
            break
        splits.append(np.array([r[0] for r in shared], np.int64))

    entries = counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"])
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = saved(groups.na.fill(0, ["total", "terms", "lang_total"]), "groups")
    entries = saved(entries.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total")), "shares")

    blocks = entries.count() // BLOCK_ROWS + 1
    placed = entries.select("lang", "source", "term", "p", F.pmod("term", F.lit(blocks).cast("bigint")).alias("block"))
    # A language without kept terms has no probabilities; its sources do not differ.
    none = F.when(F.col("terms") > 0, _share("0", "total")).otherwise(1)
    around = groups.select("lang", "source", none.alias("p_none"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"))
    pairs = placed.groupBy("lang", "block").cogroup(around.groupBy("lang", "block"))
    pairs = pairs.applyInPandas(_compare, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    q = _share("lang_n", "lang_total")
    more = entries.withColumn("q", q).where("p > q").withColumn("value", F.expr("((p - q) * (p - q)) div (p + q)"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    first = more.select("lang", "source", "term", "value", F.rank().over(by_value).alias("place")).where(F.col("place") <= top)
    named = first.join(texts, "term").select("lang", "source", F.col("low").alias("item"), "value", F.lit("term").alias("part"))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.select("lang", "source", "part", "item", "value").unionByName(named).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
