"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept. All but the last return the columns of the documents table.
``run`` writes each stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxrates.llm import decontamination, line_dedup, packing, quality, similarity_join
from fxrates.llm.storage import saved
from fxrates.llm.tokens import tokenizer_file


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number of each row's own, as ``doc_id`` may be null or repeated.

    It is made of the row's file and place in it, so every reading of ``docs``,
    which must come straight from Parquet, gives the same numbers.
    """
    path = F.col("_metadata.file_path").alias("_file")
    files = docs.select(path).distinct().select("_file", F.row_number().over(Window.orderBy("_file")).cast("bigint").alias("_number"))
    placed = docs.select("*", path, F.col("_metadata.row_index").alias("_place"))
    row = (F.shiftleft("_number", 40) + F.col("_place")).alias("_row")
    return placed.join(F.broadcast(saved(files, "files")), "_file").select(*docs.columns, row)


def keep_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk, and those without words."""
    return quality.score_quality(docs, quality.fit_quality(docs)).where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document, or the same one, already holds."""
    return line_dedup.remove_repeated_lines(docs).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id.

    Null ids come last; of rows with the same id the first stays.
    """
    rows = _numbered(docs)
    groups = similarity_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    ids = rows.select("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("rank"))
    first = groups.select(F.col("doc_id").alias("_row"), "component_id").join(ids, "_row").groupBy("component_id").agg(F.min("rank").alias("rank"))
    return rows.join(first.select("rank._row"), "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    rows = _numbered(docs)
    found = decontamination.contaminated_words(rows.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    return rows.join(found.where("not contaminated").select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_prose),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
