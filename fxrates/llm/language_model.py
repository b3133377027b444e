"""A hidden Markov language model over a corpus, and exact text likelihoods.

Latent states emit words. Words with at least ``FREQUENT`` of all tokens have
an emission probability of their own in every state. The others fall by their
hash into up to ``CLASSES`` classes, and each class has an emission that its words
divide among them by their corpus counts, so the model's size is bounded while
words of any count teach the states. Baum-Welch re-estimates
the states from expected counts that the tasks sum over all training texts;
the scaled forward recursion then gives each text's likelihood.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.storage import saved
from fxrates.llm.text import CHUNK_BYTES, in_chunks, split_words

#: Least share of all tokens for a word with its own emissions; at most 1 / FREQUENT words have one.
FREQUENT = 2e-5
#: Most classes of the other words; there are fewer while a class would hold under ``CLASS_WORDS`` of them.
CLASSES, CLASS_WORDS = 1 << 14, 16
#: Added to every count, and to that of one unseen word in each class.
ADDED = 0.1
#: The token after the last word of every text.
END = np.uint64(0x0E0D)
#: Distinct words, counted per input task, that one counting task takes on average.
WORDS_PER_RANGE = 1_000_000
_SEGMENT, _SLICES = 256, 16


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return np.insert(words.hashes(), words.offsets[1:], END), words.offsets + np.arange(len(words.offsets))


def _range(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _by_range(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, list[slice]]:
    """The ranges that hold any of ``keys``, which are in range order, and where."""
    held, starts = np.unique(_range(keys, ranges), return_index=True)
    return held, [slice(a, b) for a, b in zip(starts, [*starts[1:], len(keys)])]


def _numbers(raw: bytes, kind) -> np.ndarray:
    return np.frombuffer(raw, kind)


def _class(tokens: np.ndarray, classes: int) -> np.ndarray:
    return (tokens % np.uint64(classes)).astype(np.int64)


@dataclass
class Vocabulary:
    """Counts over the training texts: of frequent words one by one, of the others by class."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    class_mass: np.ndarray  # raised counts of each class's words and of one unseen word

    def symbols(self, tokens: np.ndarray) -> np.ndarray:
        """Number of each frequent word; for any other, that of its class, which comes after them."""
        place = np.minimum(np.searchsorted(self.keys, tokens), len(self.keys) - 1)
        return np.where(self.keys[place] == tokens, place, len(self.keys) + _class(tokens, len(self.class_mass)))


def _count(docs: DataFrame) -> tuple[DataFrame, int]:
    """Word counts in packed rows ``part, keys, counts``, and the number of parts; those without words have no row."""
    ranges = max(1, math.ceil(docs.agg(F.sum(F.length("text"))).first()[0] or 0) // (8 * WORDS_PER_RANGE) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            held, places = _by_range(keys, ranges)
            packed = [[x[at].tobytes() for at in places] for x in (keys, counts.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(p, pa.binary()) for p in packed)], names=["part", "keys", "counts"])

        for batch in in_chunks(batches):
            new, times = np.unique(_tokens(batch["text"])[0], return_counts=True)
            keys, which = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, times]), len(keys)).astype(np.int64)
            if len(keys) > 2 * WORDS_PER_RANGE:
                yield rows()
                keys, counts = keys[:0], counts[:0]
        yield rows()

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        keys, which = np.unique(np.concatenate([_numbers(k, np.uint64) for k in rows["keys"]]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([_numbers(c, np.uint32) for c in rows["counts"]]), len(keys)).astype(np.int64)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "keys": [keys.tobytes()], "counts": [counts.tobytes()]})

    kinds = "part bigint, keys binary, counts binary"
    return saved(docs.select("text").mapInArrow(count, kinds).groupBy("part").applyInPandas(total, kinds), "word-counts"), ranges


def _vocabulary(counted: DataFrame) -> Vocabulary:
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"tokens": [int(_numbers(c, np.int64).sum()) for c in b["counts"]], "words": [len(c) // 8 for c in b["counts"]]})

    tokens, distinct = counted.mapInPandas(sums, "tokens bigint, words bigint").agg(F.sum("tokens"), F.sum("words")).first()
    tokens = tokens or 0

    def own(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (counts >= max(2, FREQUENT * tokens)) | (keys == END)

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for k, c in zip(b["keys"], b["counts"]):
                keys, counts = _numbers(k, np.uint64), _numbers(c, np.int64)
                chosen = own(keys, counts)
                yield pd.DataFrame({"key": keys[chosen].view(np.int64), "n": counts[chosen]})

    table = counted.mapInPandas(frequent, "key bigint, n bigint").toPandas()
    keys, n = table["key"].to_numpy(np.int64).view(np.uint64), table["n"].to_numpy(np.int64)
    if not len(keys):
        keys, n = np.array([END]), np.zeros(1, np.int64)
    classes = min(CLASSES, max(1, ((distinct or 0) - len(keys)) // CLASS_WORDS))

    def masses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mass = np.zeros(classes)
        for b in batches:
            for k, c in zip(b["keys"], b["counts"]):
                keys, counts = _numbers(k, np.uint64), _numbers(c, np.int64)
                rare = ~own(keys, counts)
                mass += np.bincount(_class(keys[rare], classes), counts[rare] + ADDED, classes)
        yield pd.DataFrame({"class": np.arange(classes), "mass": mass})

    summed = counted.mapInPandas(masses, "class int, mass double").groupBy("class").agg(F.sum("mass").alias("mass")).toPandas()
    mass = np.full(classes, ADDED)
    mass[summed["class"]] += summed["mass"]
    order = np.argsort(keys)
    return Vocabulary(keys[order], n[order], tokens, distinct or 0, mass)


def _rare_sums(docs: DataFrame, counted: DataFrame, ranges: int, known: Vocabulary) -> DataFrame:
    """Per text, over its words without own emissions: ``logs`` of their raised counts, and how many are ``seen``."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(in_chunks(batches, size=4 * CHUNK_BYTES), first):
            ids, rows, tokens, done = batch["doc_id"].to_numpy(), [], [], 0
            for part in in_chunks(iter([batch])):
                words, offsets = _tokens(part["text"])
                other = known.symbols(words) >= len(known.keys)
                rows.append(np.repeat(np.arange(done, done + len(part)), np.diff(offsets))[other])
                tokens.append(words[other])
                done += len(part)
            row, token = np.concatenate(rows), np.concatenate(tokens)
            order = np.argsort(_range(token, ranges), kind="stable")
            row, token = row[order].astype(np.uint32), token[order]
            # A block without such words still has to bring its ids.
            held, places = _by_range(token, ranges) if len(token) else (np.zeros(1, np.int64), [slice(0, 0)])
            columns = [pa.array(held), pa.array(np.full(len(held), block)), pa.array([ids.tobytes(), *[b""] * (len(held) - 1)], pa.binary())]
            columns += [pa.array([x[at].tobytes() for at in places], pa.binary()) for x in (row, token)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "ids", "row", "token"])

    def look_up(uses: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        keys, n = (np.concatenate([np.zeros(0, t), *(_numbers(x, t) for x in counts[c])]) for c, t in (("keys", np.uint64), ("counts", np.int64)))
        out = []
        for block, ids, row, token in zip(uses["block"], uses["ids"], uses["row"], uses["token"]):
            row, token = _numbers(row, np.uint32), _numbers(token, np.uint64)
            place = np.minimum(np.searchsorted(keys, token), max(len(keys) - 1, 0))
            seen = keys[place] == token if len(keys) else np.zeros(len(token), bool)
            logs = np.log10(np.where(seen, n[place] if len(keys) else 0, 0) + ADDED)
            used, at = np.unique(row, return_inverse=True)
            sums = np.bincount(at, logs, len(used)), np.bincount(at, seen, len(used)).astype(np.uint32)
            out.append((block, ids, used.tobytes(), *(x.tobytes() for x in sums)))
        return pd.DataFrame(out, columns=["block", "ids", "row", "logs", "seen"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        ids = _numbers(max(parts["ids"], key=len), np.int64)
        row, logs, seen = (np.concatenate([_numbers(x, t) for x in parts[c]]) for c, t in (("row", np.uint32), ("logs", np.float64), ("seen", np.uint32)))
        return pd.DataFrame({"doc_id": ids, "logs": np.bincount(row, logs, len(ids)), "seen": np.bincount(row, seen, len(ids)).astype(np.int64)})

    uses = docs.select("doc_id", "text").mapInArrow(rare, "part bigint, block bigint, ids binary, row binary, token binary").groupBy("part")
    found = uses.cogroup(counted.groupBy("part")).applyInPandas(look_up, "block bigint, ids binary, row binary, logs binary, seen binary")
    return found.groupBy("block").applyInPandas(add, "doc_id bigint, logs double, seen bigint")


@dataclass
class Model:
    start: np.ndarray  # states
    moves: np.ndarray  # states x states
    emissions: np.ndarray  # symbols x states

    def log10(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Exact log-likelihood of every sequence, by the scaled forward recursion."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        first, left = offsets[:-1][order], lengths[order]
        active = np.searchsorted(-left, -np.arange(1, (left[0] if len(left) else 0) + 1), side="right")
        total, a = np.zeros(len(left)), np.broadcast_to(self.start, (len(left), len(self.start)))
        for t, n in enumerate(active):
            a = (a[:n] @ self.moves if t else a[:n]) * self.emissions[symbols[first[:n] + t]]
            scale = a.sum(1)
            a = a / scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(left))
        out[order] = total
        return out

    def expected(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected moves and emissions of whole sequences, by the forward-backward recursion.

        Only every ``_SEGMENT``-th forward vector is kept; the ones between are computed again on the way back.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        first, size = offsets[:-1][order], lengths[order]
        moves, emitted = np.zeros_like(self.moves), np.zeros_like(self.emissions)
        for at in range(0, len(first), 2048):
            f, n = first[at : at + 2048], size[at : at + 2048]
            active = np.searchsorted(-n, -np.arange(1, n[0] + 1), side="right")

            def ahead(a: np.ndarray, t: int) -> tuple[np.ndarray, np.ndarray]:
                k = active[t]
                a = (a[:k] @ self.moves if t else a) * self.emissions[symbols[f[:k] + t]]
                scale = a.sum(1)[:, None]
                return a / scale, scale

            a, cuts = self.start, []
            for t in range(len(active)):
                if t % _SEGMENT == 0:
                    cuts.append(a)
                a, _ = ahead(a, t)
            back = np.ones((0, len(self.start)))
            for cut in range(len(cuts) - 1, -1, -1):
                begin, vectors, scales, seen, weights = cut * _SEGMENT, [cuts[cut]], [], [], []
                for t in range(begin, min(begin + _SEGMENT, len(active))):
                    a, scale = ahead(vectors[-1], t)
                    vectors.append(a)
                    scales.append(scale)
                for t in range(begin + len(scales) - 1, begin - 1, -1):
                    k = active[t]
                    back = np.concatenate([back, np.ones((k - len(back), len(self.start)))])
                    weights.append(vectors[t - begin + 1] * back)
                    seen.append(symbols[f[:k] + t])
                    if t:
                        back = back * self.emissions[seen[-1]] / scales[t - begin]
                        moves += self.moves * (vectors[t - begin][:k].T @ back)
                        back = back @ self.moves.T
                seen, weights = np.concatenate(seen), np.concatenate(weights)
                for s in range(len(self.start)):
                    emitted[:, s] += np.bincount(seen, weights[:, s], len(emitted))
        return moves, emitted


def _update(moves: np.ndarray, emitted: np.ndarray, usual: np.ndarray) -> Model:
    """New probabilities; every state leans on the corpus's own word shares where it has seen little."""
    emissions = emitted + 200 * usual[:, None]
    moves = moves + 1 + 9 * np.eye(len(moves))
    share = emitted.sum(0) + 1
    return Model(share / share.sum(), moves / moves.sum(1, keepdims=True), emissions / emissions.sum(0))


def _first_model(sequences: list[np.ndarray], usual: np.ndarray, states: int) -> Model:
    """Start from a mixture of word distributions over a few whole texts."""
    random, rows = np.random.default_rng(11), np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
    symbols = np.concatenate([np.zeros(0, np.int64), *sequences])
    member = random.dirichlet(np.full(states, 0.3), len(sequences))
    for _ in range(30):
        emitted = np.stack([np.bincount(symbols, member[rows, s], len(usual)) for s in range(states)], 1)
        shares = emitted + 200 * usual[:, None]
        logs = np.log(shares / shares.sum(0))[symbols]
        likely = np.stack([np.bincount(rows, logs[:, s], len(sequences)) for s in range(states)], 1) + np.log(member.sum(0) + 1)
        member = np.exp(likely - likely.max(1, keepdims=True))
        member /= member.sum(1, keepdims=True)
    return _update(np.eye(states) * 1000, emitted, usual)


def score_texts(docs: DataFrame, states: int = 8, rounds: int = 3, start_documents: int = 1_000) -> DataFrame:
    """Learn from the rows with ``training`` true and score all rows of ``docs(doc_id, text, training)``.

    Words are runs without ASCII white space, A-Z taken as a-z; an end token
    follows them. All training texts are counted and take part in each of the
    ``rounds`` of Baum-Welch; about ``start_documents`` of them set its start.
    Returns ``doc_id, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (log10 likelihood by single-word counts) and
    ``score`` (by the model). A null text is its end token. ``doc_id`` identifies a row.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.coalesce("training", F.lit(False)).alias("training"))
    counted, ranges = _count(docs.where("training"))
    known = _vocabulary(counted)
    wide = np.uint16 if len(known.keys) + len(known.class_mass) <= 2**16 else np.uint32

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            tokens, offsets = _tokens(batch["text"])
            symbols = known.symbols(tokens).astype(wide)
            raw = [symbols[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["training"], pa.array(raw, pa.binary())], names=["doc_id", "training", "symbols"])

    encoded = saved(docs.mapInArrow(encode, "doc_id bigint, training boolean, symbols binary"), "symbols")
    usual = np.append(known.counts + ADDED, known.class_mass)
    usual /= usual.sum()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * start_documents / max(encoded.count(), 1)
    sample = encoded.where("training").where(part).select("symbols").toPandas()["symbols"]
    model = _first_model([_numbers(s, wide).astype(np.int64) for s in sample], usual, states)

    def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [_numbers(s, wide) for s in column.to_pylist()]
        return np.concatenate([np.zeros(0, wide), *found]), np.cumsum([0, *map(len, found)])

    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            moves, emitted = np.zeros_like(model.moves), np.zeros_like(model.emissions)
            for batch in batches:
                m, e = model.expected(*unpack(batch["symbols"]))
                moves, emitted = moves + m, emitted + e
            parts = [moves, *np.array_split(emitted, _SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["part", "sums"])

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            total = np.sum([_numbers(s, np.float64) for s in rows["sums"]], axis=0)
            return pd.DataFrame({"part": rows["part"].iloc[:1], "sums": [total.tobytes()]})

        sums = encoded.where("training").select("symbols").mapInArrow(expect, "part int, sums binary")
        sums = sums.groupBy("part").applyInPandas(add, "part int, sums binary").toPandas().sort_values("part")["sums"]
        if not len(sums):
            break
        moves, *emitted = (_numbers(s, np.float64).reshape(-1, states) for s in sums)
        model = _update(moves, np.concatenate(emitted), usual)

    # The counts of other words are looked up apart; their share of the class is the count over its mass.
    logs = np.append(np.log10(known.counts + ADDED), np.zeros(len(known.class_mass)))
    shares = np.append(np.zeros(len(known.counts)), -np.log10(known.class_mass))
    all_mass = math.log10(known.tokens + ADDED * (known.distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, offsets = unpack(batch["symbols"])
            row = np.repeat(np.arange(len(batch)), np.diff(offsets))
            rare = np.bincount(row, symbols >= len(known.keys), len(batch)).astype(np.int64)
            columns = [np.diff(offsets), rare, np.bincount(row, logs[symbols], len(batch))]
            columns.append(model.log10(symbols, offsets) + np.bincount(row, shares[symbols], len(batch)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], names=["doc_id", "n_tokens", "rare", "own_logs", "chain"])

    scored = encoded.select("doc_id", "symbols").mapInArrow(score, "doc_id bigint, n_tokens bigint, rare bigint, own_logs double, chain double")
    others, zero = _rare_sums(docs, counted, ranges, known), F.lit(0)
    return scored.join(others, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("rare") + F.coalesce("seen", zero) - (0 if known.tokens else 1)).alias("n_known"),
        F.lit(known.tokens).cast("bigint").alias("train_tokens"),
        (F.col("own_logs") + F.coalesce("logs", zero) - F.col("n_tokens") * all_mass).alias("base_score"),
        (F.col("chain") + F.coalesce("logs", zero)).alias("score"),
    )
