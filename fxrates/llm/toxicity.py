"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier over words and word beginnings is fitted with the
non-negative positive-unlabelled risk of Kiryo et al. (2017): unlabelled text
stands for the clean class once the share of toxic text in it, the class
prior, is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.licenses import ALPHANUMERIC
from fxrates.llm.prefilter import may_match
from fxrates.llm.storage import saved
from fxrates.llm.text import Words, in_chunks, mix, split_words

#: Lengths in bytes of the word beginnings that count besides whole words.
BEGINNINGS = (4, 5, 6)


def _features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features, of the sorted ``known`` ones if given: text numbers and features."""
    words = split_words(texts, ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    rows, found = [], []
    for size in (None, *BEGINNINGS):
        ends = words.ends if size is None else np.minimum(words.starts + size, words.ends)
        long = slice(None) if size is None else words.ends - words.starts >= size
        hashes = mix(Words(words.data, words.starts, ends, words.offsets).hashes() + np.uint64(size or 0))[long]
        row = text[long]
        if known is not None:
            place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
            row, hashes = row[hit], place[hit]
        rows.append(row)
        found.append(hashes)
    row, feature = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((feature, row))
    row, feature = row[order], feature[order]
    new = np.append(True, (row[1:] != row[:-1]) | (feature[1:] != feature[:-1]))[: len(row)]
    return row[new], feature[new]


@dataclass
class Model:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic, for each text."""
        row, feature = _features(texts, self.features)
        return 1 / (1 + np.exp(-self.bias - np.bincount(row, self.weights[feature], len(texts))))


def _fit(row, feature, toxic, n_features: int, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-3):
    """Adam on the non-negative risk; its gradient turns round where the clean part falls below zero."""
    weights = np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    n_toxic, n_rest = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-weights[-1] - np.bincount(row, weights[feature], len(toxic))))
        loss_clean = -np.log1p(-np.minimum(p, 1 - 1e-9))
        clean_risk = loss_clean[~toxic].sum() / n_rest - prior * loss_clean[toxic].sum() / n_toxic
        sign = 1.0 if clean_risk >= 0 else -1.0
        slope = np.where(toxic, prior / n_toxic * ((p - 1) * (sign > 0) - sign * p), sign * p / n_rest)
        gradient = np.append(np.bincount(feature, slope[row], n_features) + decay * weights[:-1] / n_features, slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return weights[:-1], weights[-1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = 20_000, least_share: float = 0.015) -> Model:
    """Fit on the texts that ``labels`` (``doc_id, toxic``) marks 1 and on unlabelled ones.

    At most about ``fit_documents`` different texts of each kind are used, taken
    by a hash of the text. The prior is the share of 1 among the labels. A
    feature counts when ``least_share`` of the toxic texts hold it (which bounds
    the features by the words of a text) and most texts that hold it are toxic.
    Without any toxic text the model gives every text the prior. A label applies
    to every row with its ``doc_id``, and copies of a text count once.
    """
    marked = labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")).where("toxic is not null").distinct()
    known, toxic = marked.agg(F.count("*"), F.sum("toxic")).first()
    prior = min(max((toxic or 0) / max(known, 1), 1e-3), 0.5)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("text <> ''")
    total = texts.count()
    texts = texts.withColumn("h", F.xxhash64("text"))
    place = F.pmod("h", F.lit(1_000_000)) / 1_000_000
    examples = marked.where("toxic = 1").select("doc_id")
    positive = may_match(texts.where(place < fit_documents / max(toxic or 0, 1)), examples, "doc_id").join(examples, "doc_id")
    rest = texts.where(place < fit_documents / max(total, 1))
    sample = positive.withColumn("toxic", F.lit(True)).unionByName(rest.withColumn("toxic", F.lit(False)))
    sample = saved(sample.dropDuplicates(["h", "toxic"]).select("text", "toxic"), "examples")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            row, feature = _features(batch["text"])
            yield pa.RecordBatch.from_arrays([pa.array(feature.view(np.int64)), batch["toxic"].take(pa.array(row))], names=["feature", "toxic"])

    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = sample.mapInArrow(features, "feature bigint, toxic boolean").groupBy("feature")
    counts = counts.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("rest"))
    precision = prior * F.col("toxic") / n.get(True, 1) / ((F.col("rest") + 1) / n.get(False, 1))
    useful = counts.where((F.col("toxic") >= max(3, least_share * n.get(True, 1))) & (precision >= 0.5))
    chosen = np.sort(np.array([r[0] for r in useful.select("feature").collect()], np.int64).view(np.uint64))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            row, feature = _features(batch["text"], chosen)
            ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["toxic"], lists], names=["toxic", "features"])

    table = sample.mapInArrow(rows, "toxic boolean, features array<int>").toArrow().combine_chunks()
    lists = table["features"].combine_chunks()
    lengths = np.array(lists.value_lengths(), np.int64)
    marks = np.array(table["toxic"].to_pylist(), bool)
    if not marks.any():
        return Model(chosen[:0], np.zeros(0), float(np.log(prior / (1 - prior))))
    weights, bias = _fit(np.repeat(np.arange(len(marks)), lengths), np.array(lists.flatten(), np.int64), marks, len(chosen), prior)
    return Model(chosen, weights, float(bias))


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score`` and ``predicted`` (1 from ``threshold`` on) for every row.

    Null texts count as empty. Each row is scored by its own text, whatever its
    ``doc_id``; other columns are ignored, and an empty table gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            p = model(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p), pa.array((p >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(score, "doc_id bigint, score double, predicted int")
