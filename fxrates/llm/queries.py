"""The subpackage's operators over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads ``<tables_dir>/documents.parquet``
and its siblings whole and returns the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates.llm import (
    decontamination,
    divergence,
    embedding_dedup,
    infilling,
    language_model,
    licenses,
    line_dedup,
    packing,
    quality,
    similarity_join,
    substring_dedup,
    token_files,
    toxicity,
)
from fxrates.llm.tokens import tokenizer_file
from fxrates.workspace import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into 4096-token training sequences, one row per piece."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file())


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written as ORC token files, with position, length and checksum read back."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_files.token_digest(token_files.read_token_files(spark, path))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return similarity_join.similar_documents(_table(spark, tables_dir, "documents"), shingle_words=3, percent=90)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that occur in ten-word windows of benchmark items."""
    docs, benchmark = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return decontamination.contaminated_words(docs, benchmark).drop("hit_words")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that earlier ones already hold."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of documents that resemble a known licence notice."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more, in groups."""
    return embedding_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.fit_quality(docs)).drop("text")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scores = language_model.score_texts(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in 13-word windows of earlier ones, and a digest of the rest."""
    found = substring_dedup.remove_repeated_windows(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle cuts of every document, with digests of the example and of the text restored from it."""
    found = infilling.restored_text(infilling.infilling_examples(_table(spark, tables_dir, "documents")))
    digests = [F.sha2(F.col(c), 256).alias(f"{name}_sha256") for c, name in (("output", "output"), ("restored", "restored"))]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))
