"""Text quality from weak labels: which documents are prose and which are junk.

Simple heuristics vote on every document. Their agreement over the corpus,
without any true labels, gives each one's accuracy by expectation
maximisation, and so a probability for every pattern of votes. A linear model
over hashed word shapes learns these and scores the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.licenses import ALPHANUMERIC
from fxrates.llm.text import Words, in_chunks, mix, split_words

#: Size of the hashed feature space.
FEATURES = 1 << 12

#: Expected rates of no vote, a junk vote and a prose vote on prose, and the number of documents that belief weighs.
USUAL_VOTES, PRIOR_DOCUMENTS = np.array([0.05, 0.002, 0.948]), 1000

_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[128:] = ord("a")
_CLASSES[ord("a") : ord("z") + 1] = ord("a")
_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CLASSES[ord("0") : ord("9") + 1] = ord("0")

#: Each heuristic votes junk from the first value on, prose up to the second, else not at all:
#: share of words with a symbol inside or without letters, share of bytes that are symbols, share
#: of letters that are capitals, share of words equal to the one before, share of repeated words.
HEURISTICS = {
    "odd_words": (0.30, 0.05),
    "symbols": (0.10, 0.05),
    "capitals": (0.40, 0.15),
    "stutter": (0.20, 0.03),
    "repeats": (0.85, 0.60),
}


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def _measures(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, which of them equal the one before, and every heuristic's measure of each text."""
    words = split_words(texts)
    hashes, data = words.hashes(), words.data
    n = np.maximum(np.diff(words.offsets), 1)
    same = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    same[words.offsets[:-1][np.diff(words.offsets) > 0]] = False
    plain = np.append(0, np.cumsum(ALPHANUMERIC[data], dtype=np.int64))
    marks = (words.ends - words.starts) - (plain[words.ends] - plain[words.starts])
    ends = words.ends - 1
    usual = (data[ends] == ord(".")) | (data[ends] == ord(",")) if len(ends) else np.zeros(0, bool)
    odd = marks - usual > 0
    bytes_at = lambda per_byte: np.append(0, np.cumsum(per_byte, dtype=np.int64))
    between = lambda sums: sums[words.ends] - sums[words.starts]
    upper = between(bytes_at((data >= ord("A")) & (data <= ord("Z"))))
    lower = between(bytes_at((data >= ord("a")) & (data <= ord("z"))))
    length = np.maximum(_per_text(words.ends - words.starts, words.offsets), 1)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words.offsets, words.offsets[1:])])
    upper, letters = _per_text(upper, words.offsets), _per_text(upper + lower, words.offsets)
    measures = [
        _per_text(odd, words.offsets) / n,
        _per_text(np.maximum(marks - usual, 0), words.offsets) / length,
        upper / np.maximum(letters, 1),
        _per_text(same, words.offsets) / n,
        1 - distinct / n,
    ]
    return words, same, np.stack(measures, 1)


def votes(texts: pa.Array) -> np.ndarray:
    """A row for each text, a column for each heuristic: 1 prose, 0 junk, -1 no vote."""
    _, _, measures = _measures(texts)
    junk, prose = np.array(list(HEURISTICS.values())).T
    return np.where(measures >= junk, 0, np.where(measures <= prose, 1, -1)).astype(np.int8)


def _shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed shapes of each text's words (letter case, digits, signs, repetition) and their shares."""
    words, same, _ = _measures(texts)
    shaped = _CLASSES[words.data]
    kept = np.append(True, shaped[1:] != shaped[:-1])[: len(shaped)]
    kept[words.starts] = True
    at = np.append(0, np.cumsum(kept))
    hashes = Words(shaped[kept], at[words.starts], at[words.ends], words.offsets).hashes(fold_case=False)
    feature = (mix(hashes + same.astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64)
    counts = np.diff(words.offsets)
    key, times = np.unique(np.repeat(np.arange(len(texts)), counts) * FEATURES + feature, return_counts=True)
    return key // FEATURES, key % FEATURES, times / counts[key // FEATURES]


def vote_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of prose for each vote pattern, from how often the patterns occur.

    A text is prose or one of several kinds of junk, which start from one
    heuristic each; with a single kind, the junk that differs from the rest would
    pass for a habit of prose. Votes are taken as independent given the kind, and
    every heuristic has its own rate of each vote in each, estimated from how it
    agrees with the others. The heuristics are made to fire on junk only; that belief
    weighs as much as ``PRIOR_DOCUMENTS`` documents, whatever the corpus holds.
    """
    heuristics = np.arange(patterns.shape[1])
    fired = (patterns == 0) + 0.02
    prose = np.where((patterns == 0).any(1), 0.1, 0.95)[:, None]
    member = np.concatenate([prose, (1 - prose) * fired / fired.sum(1, keepdims=True)], 1)
    prior = np.full((member.shape[1], 3), 0.1)
    prior[0] = PRIOR_DOCUMENTS * USUAL_VOTES
    for _ in range(rounds):
        likely = []
        for weight, usual in zip((counts[:, None] * member).T, prior):
            rates = np.stack([(weight[:, None] * (patterns == v)).sum(0) + usual[v + 1] for v in (-1, 0, 1)])
            rates /= rates.sum(0)
            likely.append(np.log(rates)[patterns + 1, heuristics].sum(1) + np.log(weight.sum() + 0.1))
        likely = np.stack(likely, 1)
        member = np.exp(likely - likely.max(1, keepdims=True))
        member /= member.sum(1, keepdims=True)
    return member[:, 0]


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Probability of being prose, for each text."""
        row, feature, share = _shapes(texts)
        return 1 / (1 + np.exp(-self.bias - np.bincount(row, self.weights[feature] * share, len(texts))))


def _fit(row, feature, share, target, steps: int = 500, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Logistic regression on soft labels, by Adam; both classes weigh the same."""
    weights, first, second = np.zeros((3, FEATURES + 1))
    good, bad = max(target.sum(), 1e-9), max((1 - target).sum(), 1e-9)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-weights[-1] - np.bincount(row, weights[feature] * share, len(target))))
        slope = (1 - target) * p / bad - target * (1 - p) / good
        gradient = np.append(np.bincount(feature, slope[row] * share, FEATURES) + decay * weights[:-1], slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        weights = weights - rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return Model(weights[:-1], float(weights[-1]))


def fit_quality(docs: DataFrame, fit_documents: int = 20_000) -> Model:
    """Estimate the heuristics over all texts and fit the scorer on about ``fit_documents`` different ones.

    The scorer's texts are taken by a hash of the text, and copies count once, so
    that no text outweighs the others. Empty and null texts are left out.
    """
    texts = docs.select(F.col("text").cast("string")).where("text <> ''")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            cast = votes(batch["text"]).astype(np.int64) + 1
            yield pa.RecordBatch.from_arrays([pa.array(cast @ 3 ** np.arange(len(HEURISTICS))), batch["hash"]], names=["pattern", "hash"])

    hashed = texts.withColumn("hash", F.xxhash64("text")).mapInArrow(vote, "pattern bigint, hash bigint")
    # 3 ** 5 rows at most; copies have the same pattern, so the different texts add up.
    found = hashed.groupBy("pattern").agg(F.count("*"), F.approx_count_distinct("hash")).collect()
    if not found:
        return Model(np.zeros(FEATURES), 0.0)
    codes, counts, different = np.array(found, np.int64).T
    patterns = codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3 - 1
    prose = dict(zip(codes.tolist(), vote_model(patterns, counts).tolist()))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            row, feature, share = _shapes(batch["text"])
            ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
            cast = (votes(batch["text"]).astype(np.int64) + 1) @ 3 ** np.arange(len(HEURISTICS))
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (feature, share)]
            yield pa.RecordBatch.from_arrays([pa.array([prose.get(c, 0.5) for c in cast.tolist()]), *lists], names=["prose", "feature", "share"])

    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * fit_documents / int(different.sum())).distinct()
    table = chosen.mapInArrow(examples, "prose double, feature array<bigint>, share array<double>").toArrow().combine_chunks()
    if not len(table):
        return Model(np.zeros(FEATURES), 0.0)
    feature, share = (table[c].combine_chunks() for c in ("feature", "share"))
    row = np.repeat(np.arange(len(table)), np.array(feature.value_lengths(), np.int64))
    return _fit(row, np.array(feature.flatten()), np.array(share.flatten()), np.array(table["prose"]))


def score_quality(docs: DataFrame, model: Model, threshold: float = 0.25) -> DataFrame:
    """All rows and columns of ``docs`` with ``quality`` (0 to 1) and ``kept`` (it reaches ``threshold``).

    The threshold rejects only what is clearly junk. Null and empty texts have
    quality 0. Columns of these names in ``docs`` are replaced. Repeated rows are
    scored alike, and an empty table gives none.
    """
    docs = docs.drop("quality", "kept").withColumn("text", F.col("text").cast("string"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            empty = np.diff(split_words(batch["text"]).offsets) == 0
            quality = np.where(empty, 0.0, model(batch["text"]))
            columns = [*batch.columns, pa.array(quality), pa.array(quality >= threshold)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "quality", "kept"])

    return docs.mapInArrow(score, f"{fields}, quality double, kept boolean")
