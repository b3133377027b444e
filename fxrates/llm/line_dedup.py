"""Removal of passages that repeat earlier ones, found by winnowing over lines.

For every line, the shortest run of lines from it that holds ``min_words``
words is a window, and so is the shortest one up to it. Its least line hash is
the fingerprint: wherever a passage of that length recurs, the same lines are
chosen. Places with a common fingerprint are joined; most fingerprints occur
once, and their windows go no further. Around the joined places the match is
extended both ways, over every window that has the fingerprint, by the hash of
all its words. Every line of a repeated run lies in a window inside the run,
from the line on or up to the run's end, so the windows add up to the full run;
the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.storage import saved
from fxrates.llm.text import LINES, in_chunks, mix, split_words

_STEP = 0x9E3779B97F4A7C15


def _line_windows(texts: pa.Array, min_words: int) -> tuple[np.ndarray, ...]:
    """Text, fingerprint, lines of the text with that hash, first and last line and whole hash of every window."""
    lines, words = split_words(texts, LINES), split_words(texts)
    at = np.searchsorted(words.starts, np.append(lines.starts, len(words.data)))  # first word of each line
    n_words, n_lines = len(words.starts), len(lines.starts)
    none = np.zeros(0, np.int64)
    if not n_words:
        return (none,) * 6
    powers = np.cumprod(np.append(np.uint64(1), np.full(n_words, _STEP, np.uint64)), dtype=np.uint64)
    inverse = np.cumprod(np.append(np.uint64(1), np.full(n_words, pow(_STEP, -1, 2**64), np.uint64)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(words.hashes() * powers[:-1], dtype=np.uint64))
    run = lambda first, end: mix((sums[end] - sums[first]) * inverse[first])
    text = np.repeat(np.arange(len(texts)), np.diff(lines.offsets))
    last = np.searchsorted(at, at[:-1] + min_words) - 1  # the line in which the window is complete
    begin = np.searchsorted(at, at[1:] - min_words, side="right") - 1  # the same, counted back from each line
    first = np.flatnonzero((last < lines.offsets[text + 1]) & (np.diff(at) > 0))
    end = np.flatnonzero((begin >= lines.offsets[text]) & (np.diff(at) > 0))
    end = end[last[begin[end]] != end]  # the others are there already
    first, last = np.append(first, begin[end]), np.append(last[first], end)
    hashes = np.append(run(at[:-1], at[1:]), np.uint64(0))
    if not len(first):
        return (none,) * 6
    least = np.minimum.reduceat(hashes, np.stack([first, last + 1], 1).ravel())[::2]
    marked = lambda text, hashes: hashes ^ mix(text.astype(np.uint64))
    same, key = np.sort(marked(text, hashes[:-1])), marked(text[first], least)
    places = np.searchsorted(same, key, side="right") - np.searchsorted(same, key)
    base = lines.offsets[text[first]]
    return text[first], least.view(np.int64), places, first - base, last - base, run(at[first], at[last + 1]).view(np.int64)


#: Rows without ``doc_id`` come after all others.
LAST_ID = 2**63 - 1


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as a struct, with its text and the two numbers that tell documents apart and order them.

    An id alone does not do, as it may be repeated or missing.
    """
    text = F.col("text").cast("string")
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc"), F.xxhash64(text).alias("hash"), text.alias("text"),
        F.struct(*docs.columns).alias("row"),
    )


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Windows that occur in an earlier document or higher up: ``doc, hash, first, last`` (line numbers) for :func:`_keyed` rows."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            text, least, places, *window = _line_windows(batch["text"], min_words)
            order = np.lexsort((least, text))
            text, least, places = text[order], least[order], places[order]
            new = np.append(True, (text[1:] != text[:-1]) | (least[1:] != least[:-1]))[: len(text)]
            starts = np.flatnonzero(new)
            windows = pa.StructArray.from_arrays([pa.array(x[order]) for x in window], names=["first", "last", "whole"])
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(text)), pa.int32()), windows)
            keys = [batch[c].take(pa.array(text[starts])) for c in ("doc", "hash")]
            columns = [*keys, pa.array(least[starts]), pa.array(places[starts]), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "hash", "fingerprint", "places", "windows"])

    schema = "doc bigint, hash bigint, fingerprint bigint, places bigint, windows array<struct<first: bigint, last: bigint, whole: bigint>>"
    found = saved(docs.select("doc", "hash", "text").mapInArrow(fingerprints, schema), "fingerprints")
    # Repeated rows of a document hold the same places.
    common = found.groupBy("fingerprint").agg(F.sum("places").alias("places")).where("places > 1").select("fingerprint")
    joined = saved(found.join(common, "fingerprint", "left_semi").select("doc", "hash", "fingerprint", F.inline("windows")), "windows")
    place = F.struct("doc", "hash", "first")
    earliest = joined.groupBy("fingerprint", "whole").agg(F.min(place).alias("earliest"), F.count("*").alias("times"))
    later = joined.join(earliest.where("times > 1"), ["fingerprint", "whole"])
    return later.where(place > F.col("earliest")).select("doc", "hash", "first", "last")


def _without(text: str, first: np.ndarray, last: np.ndarray) -> tuple[str, int]:
    """The text without the lines of the runs, and their number; blank lines are not counted and stay."""
    lines = text.split("\n")
    filled = np.array([line != "" for line in lines])
    borders = np.zeros(filled.sum() + 1, np.int64)
    np.add.at(borders, first, 1)
    np.add.at(borders, last + 1, -1)
    gone = filled & (np.cumsum(borders) > 0)[np.cumsum(filled) - 1]
    return "\n".join(line for line, out in zip(lines, gone) if not out), int(gone.sum())


def _shorten(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_without(*row) for row in zip(text, first, last)], columns=["text", "removed"])


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete every run of lines of ``min_words`` words or more that occurs earlier in the corpus.

    Lines are equal when their words are, A-Z taken as a-z. Documents are taken
    in ``doc_id`` order, those without one last; different texts with the same id
    are documents of their own, and equal ones count as one, so that repeated rows
    are treated alike. Returns all rows and columns of ``docs`` with the shortened
    ``text`` and ``removed_lines``, which replaces a column of that name; a document
    that repeats earlier ones entirely keeps its row with an empty text. Null texts
    stay null, and an empty table gives none.
    """
    rows = _keyed(docs)
    runs = repeated_runs(rows, min_words).groupBy("doc", "hash").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    joined = rows.join(runs, ["doc", "hash"], "left")
    shorten = F.pandas_udf(_shorten, "text string, removed int")
    # Only texts with repeated runs go through Python.
    changed = joined.where("runs is not null").withColumn("new", shorten("text", "runs.first", "runs.last"))
    same = joined.where("runs is null").withColumn("new", F.struct(F.col("text"), F.lit(0).alias("removed")))

    def result(part: DataFrame) -> DataFrame:
        kept = [F.col("new.text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"]
        return part.select(*kept, F.col("new.removed").alias("removed_lines"))

    return result(changed).unionByName(result(same))
