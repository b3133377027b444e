"""Token ids of whole texts, by the ``tokenizers`` library.

Most texts repeat most of their words. Where a tokenizer treats each
space-separated word on its own (it drops white space), a task encodes every
distinct word once and looks the others up; any other tokenizer gets whole
texts. Either way the ids are the library's own for the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from fxrates.llm.text import Words, gather, split_words

#: Words a task remembers; beyond it the memory starts anew, so it stays bounded.
REMEMBERED_WORDS = 1_000_000
_MARK = "\x01"


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def detach_stops(words: Words) -> Words:
    """Take a final comma or full stop off words that have a plain letter or digit before it."""
    data, last = words.data, words.ends - 1
    plain = np.zeros(256, bool)
    plain[np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = True
    stops = ((data[last] == ord(",")) | (data[last] == ord("."))) & (last > words.starts) & plain[data[last - 1]]
    at = np.flatnonzero(stops)
    ends = np.insert(words.ends, at, last[at])
    return Words(data, np.insert(words.starts, at + 1, last[at]), ends, words.offsets + np.append(0, np.cumsum(stops))[words.offsets])


class Encoder:
    """Turns text columns into ids. ``definition`` is the tokenizer's JSON."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one = lambda s: self.tokenizer.encode(s, add_special_tokens=False).ids
        self.by_word = one(" ab,\n cd\t") == one("ab") + one(",") + one("cd") and len(one(_MARK)) == 1
        self.fold_case = one("AbZ") == one("abz")
        self.mark = one(_MARK)[0] if self.by_word else -1
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.concatenate([np.zeros(0, np.uint32), *found]), lengths

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode many words in one text, with a mark between them."""
        if any(_MARK in w for w in words):
            return self._texts(words)
        ids, _ = self._texts([f" {_MARK} ".join(words)])
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(words) - 1:
            return self._texts(words)
        ends = np.append(marks, len(ids))
        return np.delete(ids, marks), np.diff(ends, prepend=-1) - 1

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as unsigned 32-bit integers, and where each text's ids start."""
        if not self.by_word:
            flat, lengths = self._texts([t or "" for t in texts.to_pylist()])
            return flat, np.append(0, np.cumsum(lengths))
        words = detach_stops(split_words(texts))
        which, keys = pd.factorize(words.hashes(self.fold_case))
        first = np.empty(len(keys), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        if len(self.keys) + len(keys) > REMEMBERED_WORDS:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        old = place < len(self.keys)
        new[old] = self.keys[place[old]] != keys[old]
        if new.any():
            flat, lengths = self._words([words.text(i) for i in first[new]])
            at = len(self.ids) + np.cumsum(lengths) - lengths
            order = np.argsort(keys[new])
            place = place[new][order]
            self.keys = np.insert(self.keys, place, keys[new][order])
            self.at = np.insert(self.at, place, at[order])
            self.length = np.insert(self.length, place, lengths[order])
            self.ids = np.concatenate([self.ids, flat])
            place = np.searchsorted(self.keys, keys)
        code = place[which]
        lengths = self.length[code]
        total = np.append(0, np.cumsum(lengths))
        return self.ids[gather(self.at[code], lengths)], total[words.offsets]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker, so that words stay known from task to task."""
    return Encoder(definition)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    out = np.insert(ids, offsets[1:], np.uint32(end_id))
    return out, offsets + np.arange(len(offsets))
