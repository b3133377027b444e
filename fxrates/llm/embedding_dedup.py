"""Near-duplicate vectors by Euclidean p-stable hashing with exact checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.components import connected_components
from fxrates.llm.storage import saved
from fxrates.llm.text import mix

#: Vectors that one side of a comparison holds on average.
BLOCK_VECTORS = 1_500
#: Bucket entries that one task compares on average; small buckets share a task.
TASK_ENTRIES = 20_000


def _compare_all(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links within each bucket of a task: how many a vector has, and enough of them to connect it."""
    vectors = np.empty(len(rows), object)
    vectors[:] = [x / np.sqrt(x @ x) for x in rows["embedding"]]
    keys = np.stack(rows["keys"].to_numpy())
    columns = [rows[c].to_numpy() for c in ("side", "vec_id", "times", "table")]
    found = [
        row
        for at in rows.groupby(["label", "table", "key"], sort=False).indices.values()
        if len(at) > 1
        for row in _compare(np.stack(vectors[at]), keys[at], *(c[at] for c in columns), least_cosine)
    ]
    return pd.DataFrame(found, columns=["a", "b", "links"]).astype("int64")


def _compare(vectors, keys, side, ids, times, table, least_cosine: float) -> list[tuple]:
    linked = np.triu(vectors @ vectors.T >= least_cosine, 1)
    if side.min() != side.max():
        linked &= side[:, None] != side
    a, b = np.nonzero(linked)
    if not len(a):
        return []
    first = np.argmax(keys[a] == keys[b], axis=1) == table[0]
    a, b = a[first], b[first]  # a pair that meets in several tables counts in the first
    counts = np.bincount(a, times[b], len(ids)) + np.bincount(b, times[a], len(ids))
    component, joined = np.arange(len(ids)), []
    for i, j in zip(a, b):
        if component[i] != component[j]:
            component[component == component[j]] = component[i]
            joined.append((ids[i], ids[j], 0))
    own = np.flatnonzero(counts)
    return [*joined, *zip(ids[own], ids[own], counts[own])]


def near_duplicates(
    vectors: DataFrame, least_cosine: float = 0.93, tables: int = 20, projections: int = 6, width: float = 1.5, seed: int = 7
) -> DataFrame:
    """Link vectors of the same label whose cosine is ``least_cosine`` or more.

    Vectors of length one go into a bucket per table: ``projections`` random
    projections, each cut into steps of ``width``. With the defaults a pair at
    cosine 0.93 shares a bucket with probability above 0.99, closer pairs more
    surely. Vectors in one bucket are compared exactly; large buckets are split
    and every pair of their blocks is a task. Equal vectors are compared once.

    Returns per row ``vec_id, n_links, component_id`` (smallest reachable
    ``vec_id``) and ``kept`` (it is that one). A null label, and a vector that is
    null, empty, zero or holds a null or non-finite component, links with nothing.
    Repeated rows are vectors of their own and link with each other. Other columns
    are ignored, and an empty table gives no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "label", F.col("embedding").cast("array<double>"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound &= F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    same = vectors.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("same"), F.count("*").alias("times"))

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list[np.ndarray] = [np.zeros(0)] * len(batch)
            by_size: dict[int, list[int]] = {}
            for i, n in enumerate(batch["embedding"].value_lengths().to_pylist()):
                by_size.setdefault(n, []).append(i)
            for n, rows in by_size.items():
                random = np.random.default_rng([seed, n])
                directions, shifts = random.normal(size=(n, tables * projections)), random.uniform(0, width, tables * projections)
                x = np.array(batch["embedding"].take(pa.array(rows)).flatten()).reshape(-1, n)
                x = x / np.sqrt((x * x).sum(1))[:, None]
                steps = np.floor((x @ directions + shifts) / width).astype(np.int64).view(np.uint64).reshape(len(rows), tables, projections)
                key = np.full((len(rows), tables), n, np.uint64)
                for p in range(projections):
                    key = mix(key + steps[:, :, p] + np.uint64(p + 1))
                for i, k in zip(rows, key.view(np.int64)):
                    keys[i] = k
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"])

    kind = same.schema["label"].dataType.simpleString()
    hashed = same.mapInArrow(buckets, f"label {kind}, embedding array<double>, same bigint, times bigint, keys array<bigint>")
    hashed = saved(hashed.withColumnRenamed("same", "vec_id"), "buckets")
    places = hashed.select("vec_id", "label", F.posexplode("keys").alias("table", "key"))
    sizes = places.groupBy("label", "table", "key").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"), F.count("*").alias("n"))
    placed = places.join(sizes.where("n > 1"), ["label", "table", "key"]).withColumn("side", F.pmod(F.xxhash64("vec_id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    tasks = math.ceil(hashed.count() * tables / TASK_ENTRIES)
    found = (
        placed.join(hashed.select("vec_id", "embedding", "times", "keys"), "vec_id")
        .groupBy(
            F.when(F.col("blocks") > 1, F.xxhash64("label", "table", "key")).otherwise(F.pmod(F.xxhash64("label", "table", "key"), F.lit(tasks))),
            F.least("side", "other"),
            F.greatest("side", "other"),
        )
        .applyInPandas(lambda rows: _compare_all(rows, least_cosine), "a bigint, b bigint, links bigint")
    )
    found = saved(found, "links")
    links = found.groupBy(F.col("a").alias("same")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "same")
    groups = same.join(links, "same", "left").join(components, "same", "left").select(
        "label", "embedding", (F.col("times") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "same").alias("component_id")
    )
    linked = vectors.where(sound).join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
