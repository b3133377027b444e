"""Vectorised word splitting and hashing of Arrow text columns inside tasks.

A batch of texts is handled as one byte buffer: word borders come from a byte
class table, and 64-bit word hashes from prefix sums of a polynomial over the
bytes, so no Python object is made per word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once in a task; bounds the working memory whatever a batch holds.
CHUNK_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def byte_class(delimiters: bytes) -> np.ndarray:
    """A table of 256 flags: True where a byte belongs to words."""
    table = np.ones(256, bool)
    table[np.frombuffer(delimiters, np.uint8)] = False
    return table


#: Words end at the space and at tab to carriage return; all else belongs to them.
SPACED = byte_class(b" \t\n\x0b\x0c\r")
#: Every byte but the line feed.
LINES = byte_class(b"\n")


def _letters(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_EXACT, _FOLDED = _letters(False), _letters(True)


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    offsets: np.ndarray

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """64-bit hash of each word; with ``fold_case`` A-Z equal a-z."""
        n = len(self.data)
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        size = max(CHUNK_BYTES, 1 << (n - 1).bit_length())
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _EXACT)[self.data] * _powers(size, int(_BASE))[:n], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * _powers(size, int(_BASE_INVERSE))[self.starts])

    def text(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts (and the last ends)."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    if not wide and not pa.types.is_string(texts.type):
        texts, wide = texts.cast(pa.large_string()), True
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split_words(texts: pa.Array, kind: np.ndarray = SPACED) -> Words:
    """Maximal runs of word bytes; no word crosses from one text to the next."""
    data, at = text_bytes(texts)
    inside = kind[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = at[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, at))


def in_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; one longer text stays whole."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(lengths):
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the slices ``starts[i] : starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
