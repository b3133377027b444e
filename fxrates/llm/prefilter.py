"""A filter of fixed size that keeps rows without a partner out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the broadcast bitmap, whatever the number of keys (some 2 MB).
FILTER_WORDS = 1 << 17


def may_match(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` may be among ``keys[column]``: all that are, and few others.

    With very many keys the bitmap fills up and lets more rows through. It only
    saves work; the join that follows decides.
    """
    return _marked(rows, keys, column).where("_near").drop("_near")


def split_by_match(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that :func:`may_match` keeps, and those surely without a partner."""
    marked = _marked(rows, keys, column)
    return marked.where("_near").drop("_near"), marked.where("not _near").drop("_near")


def _marked(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    word = F.pmod(F.shiftrightunsigned(F.xxhash64(column), 6), F.lit(FILTER_WORDS)).alias("_word")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(column), F.lit(64)).cast("int"))
    bitmap = keys.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    near = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return rows.withColumn("_word", word).join(F.broadcast(bitmap), "_word", "left").withColumn("_near", near).drop("_word", "_bits")
