"""Documents with nearly equal sets of word shingles: a grouped prefix join.

A document links only with documents that hold most of its shingles, so two
linked documents share some of their first shingles in any fixed order.

1. Over all documents, in hash order: those whose first shingles are mostly
   their own cannot link with another text and drop out.
2. Sets as similar as that also share a few shingles in a row, in hash order.
   Documents with a common row form a neighbourhood. Those that only quote the
   same passage hardly ever have one, so neighbourhoods are as large as the
   groups of much the same text, not as the corpus.
3. In each neighbourhood shingles are ordered by rarity. Documents with the same
   size and the same rare prefix form one group; pairs of groups are compared by
   size and prefix first, then their members by whole sets. Large neighbourhoods
   are split into blocks, and every pair of blocks is a task.

All texts and all shingles count; equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxrates.llm.components import connected_components
from fxrates.llm.storage import saved
from fxrates.llm.text import gather, in_chunks, mix, split_words

#: Shingles that one side of a comparison task holds at most, on average.
BLOCK_SHINGLES = 2_000_000
#: Documents that one side of a comparison task holds at most, on average.
BLOCK_DOCUMENTS = 4_000
#: Words of 64 bits in the broadcast filter of document ids, whatever the number of ids.
FILTER_WORDS = 1 << 17
#: Shingles in a row, in hash order, that bring documents into one neighbourhood; fewer in small sets.
RUN = 4


def shingles(words: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words; a text with fewer words is one shingle."""
    counts = np.diff(offsets)
    per_text = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    first = gather(offsets[:-1], per_text)
    left = np.repeat(offsets[1:], per_text) - first
    out = np.zeros(len(first), np.uint64)
    for j in range(k):
        inside = j < left
        out[inside] = mix(out[inside] + words[first[inside] + j] + np.uint64(j + 1))
    return out, np.append(0, np.cumsum(per_text))


def _prefix(n: Column, percent: int) -> Column:
    """Of how many elements of a set of ``n`` a similar set holds at least one, in any order."""
    return n - F.ceil(percent * n / 100) + 1


def _filter_prefix(n: int, percent: int) -> int:
    """How many elements of a set of ``n`` are looked up first: its prefix and a quarter more, or a quarter of the set."""
    prefix = n - (percent * n + 99) // 100 + 1
    return max(prefix + (prefix + 3) // 4 - 1, (n + 3) // 4)


def _least_shared(n: Column, percent: int) -> Column:
    """How many of those a similar set holds among its own at least; never less for a larger ``n``.

    It lacks ``100 - percent`` % of the set at most.
    """
    return F.greatest(F.floor((_prefix(n, percent) + 3) / 4), F.ceil((percent - 75) * n / 100))


def _sets(docs: DataFrame, k: int, percent: int | None) -> DataFrame:
    """Each text's distinct shingles in hash order: all, or the first few for ``percent``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            words = split_words(batch["text"])
            hashes, offsets = shingles(words.hashes(), words.offsets, k)
            found = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            digests = [(int(mix(x).sum()), int(mix(x ^ np.uint64(0x5851F42D4C957F2D)).sum())) for x in found]
            if percent is not None:
                found = [x[: _filter_prefix(len(x), percent)] for x in found]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            columns = [
                batch["doc_id"],
                pa.array(sizes),
                *(pa.array(np.array(d, np.uint64).view(np.int64)) for d in zip(*digests)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "d1", "d2", "shingles"])

    return docs.mapInArrow(build, "doc_id bigint, n_shingles bigint, d1 bigint, d2 bigint, shingles array<bigint>")


def _may_link(sets: DataFrame, percent: int) -> DataFrame:
    """One document for each distinct set that may be similar to another one."""
    each = sets.where("n_shingles > 0")
    shared = each.select("d1", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("d1").alias("low"), F.max("d1").alias("high"))
    # The many rows of this join carry two numbers only; sizes come back afterwards.
    each = each.select("doc_id", F.explode("shingles").alias("s")).join(shared.where("low <> high").select("s"), "s")
    counts = each.groupBy("doc_id").agg(F.count("*").alias("shared")).join(sets.drop("shingles"), "doc_id")
    smallest = F.ceil(percent * F.col("n_shingles") / 100)  # size of the smallest set similar to this one
    enough = counts.where(F.col("shared") >= _least_shared(smallest, percent))
    return enough.groupBy("n_shingles", "d1", "d2").agg(F.min("doc_id").alias("doc_id")).select("doc_id")


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with these ids. A bitmap of hashed ids keeps most other texts out of the shuffle."""
    word = F.pmod(F.shiftrightunsigned(F.xxhash64("doc_id"), 6), F.lit(FILTER_WORDS)).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64("doc_id"), F.lit(64)).cast("int"))
    bitmap = ids.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    near = docs.withColumn("word", word).join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    return near.drop("word", "bits").join(ids, "doc_id")


def _run_length(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles in a row a set of ``n`` shares with any similar set that is no smaller, ``RUN`` at most.

    At least ``percent`` % of ``n`` are common. The shingles that only one of the
    sets has are few against these and cannot cut them all into shorter pieces.
    """
    common = -(-percent * n // 100)
    return np.minimum(-(-percent * common // ((100 - percent) * common + percent)), RUN)


def _neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` for documents that share a row of shingles with others, directly or through them."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["shingles"]
            starts, values = held.offsets.to_numpy() - held.offsets[0].as_py(), held.flatten().to_numpy().view(np.uint64)
            sizes = np.diff(starts)
            # The partner may be the smaller one, whose run is the one to look for.
            shortest, longest = _run_length(-(-percent * sizes // 100), percent), _run_length(sizes, percent)
            for k in range(1, RUN + 1):
                these = np.flatnonzero((shortest <= k) & (k <= longest))
                found, at = shingles(values[gather(starts[these], sizes[these])], np.append(0, np.cumsum(sizes[these])), k)
                ids = batch["doc_id"].take(pa.array(np.repeat(these, np.diff(at))))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.view(np.int64))], names=["doc_id", "run"])

    each = sets.select("doc_id", "shingles").mapInArrow(runs, "doc_id bigint, run bigint")
    shared = each.groupBy("run").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("high")).where("b <> high")
    return connected_components(each.join(shared, "run").select(F.col("doc_id").alias("a"), "b"))


def _compare(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that connect the similar documents of one task; a spanning forest of all its links."""
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    sizes = rows["n_shingles"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    codes, known = pd.factorize(np.concatenate(rows["shingles"].to_numpy()))
    group, groups = pd.factorize(rows["group"].to_numpy())
    first = np.full(len(groups), -1)
    first[group[::-1]] = np.arange(len(rows))[::-1]
    prefixes = rows["prefix"].to_numpy()[first]
    prefix_sizes = np.fromiter(map(len, prefixes), np.int64, len(prefixes))
    prefix_codes, prefix_known = pd.factorize(np.concatenate(prefixes))
    prefix_starts = np.cumsum(prefix_sizes) - prefix_sizes
    sides = rows["side"].to_numpy()
    two_sided = len(set(sides)) > 1
    component, links, held, prefix_held = np.arange(len(rows)), [], np.zeros(len(known), bool), np.zeros(len(prefix_known), bool)
    for g in range(len(groups)):
        own = prefix_codes[prefix_starts[g] : prefix_starts[g] + prefix_sizes[g]]
        prefix_held[own] = True
        near = np.add.reduceat(prefix_held[prefix_codes], prefix_starts, dtype=np.int64) > 0
        prefix_held[own] = False
        n = sizes[first]
        near &= 100 * np.minimum(n, n[g]) >= percent * np.maximum(n, n[g])
        near[:g] = False
        members = np.flatnonzero(near[group])
        for i in np.flatnonzero(group == g):
            others = members[component[members] != component[i]]
            if two_sided:
                others = others[sides[others] != sides[i]]
            if not len(others):
                continue
            mine = codes[starts[i] : starts[i] + sizes[i]]
            held[mine] = True
            lengths = sizes[others]
            common = np.add.reduceat(held[codes[gather(starts[others], lengths)]], np.cumsum(lengths) - lengths, dtype=np.int64)
            held[mine] = False
            for j in others[100 * common >= percent * (lengths + sizes[i] - common)]:
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    links.append((i, j))
    ids = rows["doc_id"].to_numpy()
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"a": ids[a], "b": ids[b]})


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Words are runs without ASCII white space, A-Z taken as a-z. Returns one row
    per input row: ``doc_id, n_shingles`` (distinct shingles of the whole text)
    and ``component_id``, the smallest ``doc_id`` reachable over links. Texts
    with fewer than ``shingle_words`` words are one shingle; null texts and
    texts without words link with nothing. Equal texts always link.
    Repeated rows count as one document and all come back. Ids must tell different
    texts apart; a row without an id links only with equal texts. Other columns
    are not used, and an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sets = saved(_sets(docs, shingle_words, percent), "first-shingles")
    full = _texts_of(docs, saved(_may_link(sets, percent), "candidates"))
    full = saved(_sets(full, shingle_words, None).select("doc_id", "n_shingles", "shingles"), "shingles")

    around = _neighbourhoods(full, percent).select(F.col("node").alias("doc_id"), F.col("component").alias("around"))
    near = saved(full.join(around, "doc_id"), "neighbourhoods")

    # Rarity order: shingles of one document only come first and match nothing.
    each = near.select("doc_id", F.explode("shingles").alias("s"))
    frequency = each.groupBy("s").agg(F.count("*").alias("docs")).where("docs > 1")
    rare = each.join(frequency, "s").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("docs", "s"))).alias("shared"))
    rare = rare.join(near.select("doc_id", "n_shingles", "around"), "doc_id")
    left = _prefix(F.col("n_shingles"), percent) - (F.col("n_shingles") - F.size("shared"))
    prefix = F.slice("shared.s", F.lit(1), F.greatest(left, F.lit(0)).cast("int")).alias("prefix")
    prefixed = rare.where(left > 0).select("doc_id", "n_shingles", "around", prefix)
    groups = prefixed.groupBy("n_shingles", "prefix").agg(F.min("doc_id").alias("group"))
    members = saved(prefixed.join(groups, ["n_shingles", "prefix"]), "groups")
    blocks = members.groupBy("around").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).alias("blocks"),
        F.count("*").alias("size"),
    )
    placed = members.join(blocks.where("size > 1"), "around").withColumn("side", F.pmod(F.xxhash64("doc_id"), "blocks"))
    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    links = (
        tasks.join(near.select("doc_id", "shingles"), "doc_id")
        .groupBy("around", F.least("side", "other"), F.greatest("side", "other"))
        .applyInPandas(lambda rows: _compare(rows, percent), "a bigint, b bigint")
    )
    found = connected_components(links)

    sets = sets.select("doc_id", "n_shingles", "d1", "d2")
    equal = sets.where("n_shingles > 0").groupBy("n_shingles", "d1", "d2").agg(F.min("doc_id").alias("same"))
    equal = equal.join(found, F.col("same") == F.col("node"), "left").select("n_shingles", "d1", "d2", F.coalesce("component", "same").alias("component_id"))
    return sets.join(equal, ["n_shingles", "d1", "d2"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
