"""Token ids of a corpus as ORC files that training jobs read in parallel.

Documents lie in ascending id order across and within the files. ORC stores
the ids with run-length integer encoding in independent stripes, and keeps row
indexes and a Bloom filter on ``doc_id``, so readers take single stripes and
skip those that cannot hold a wanted document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxrates.llm.text import in_chunks
from fxrates.llm.tokens import encoder, with_end

TOKEN_FILE_SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, stripe_bytes: int = 64 << 20) -> None:
    """Encode every row's ``text``, append ``end_id`` and write ORC files to ``path``.

    ``part`` numbers the files' tasks in order and ``part_start`` counts the ids
    before a document in its part. A null or empty text is the end id alone;
    repeated rows are written once each; an empty table gives files without rows.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in in_chunks(batches):
            ids, offsets = with_end(*encoder(definition)(batch["text"]), end_id)
            n = len(batch)
            columns = [
                batch["doc_id"],
                pa.array(np.full(n, part, np.int32)),
                pa.array(before + offsets[:-1]),
                pa.array(np.diff(offsets)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "part_start", "n_tokens", "ids"])
            before += int(offsets[-1])

    (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, TOKEN_FILE_SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.stripe.size", stripe_bytes)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``: the number of ids of all documents before each."""
    rows = spark.read.schema(TOKEN_FILE_SCHEMA).orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("before"))
    return rows.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def token_digest(rows: DataFrame) -> DataFrame:
    """Per document ``doc_id, start, n_tokens`` and the CRC-32 of its ids as stored."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            raw = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            lengths = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
            ends = (4 * np.cumsum(lengths, dtype=np.int64)).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip([0, *ends], ends)]
            columns = [batch["doc_id"], batch["start"], pa.array(lengths.astype(np.int64)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "ids").mapInArrow(
        digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
