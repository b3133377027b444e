"""Licence notices and whole licence texts in documents, by likeness of word pairs to templates."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.text import LINES, in_chunks, mix, split_words

#: Usual short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License (MIT)"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
}

#: Letters, digits and non-ASCII characters make up words; all punctuation is ignored.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] + mix(words[1:] + np.uint64(1)))


def known_licenses() -> dict[str, list[str]]:
    """The short notices and the whole texts in ``license_texts``, by SPDX identifier."""
    found = {name: list(notices) for name, notices in NOTICES.items()}
    for file in files("fxrates.llm").joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return found


@dataclass
class Template:
    name: str
    size: int  # word pairs, repeated ones too
    pairs: np.ndarray  # sorted, each once

    @classmethod
    def of(cls, name: str, text: str) -> Template:
        pairs = _pairs(split_words(pa.array([text]), ALPHANUMERIC).hashes())
        return cls(name, len(pairs), np.unique(pairs))


def _notices(pairs: np.ndarray, lines: np.ndarray, templates: list[Template], least_dice: float) -> list[tuple[int, str, float]]:
    """First word, licence and Dice coefficient of each notice in a text; ``lines`` has every line's first word, and the end."""
    n = len(pairs)
    at, before = np.arange(n), np.full(n, -1)  # before: where the same pair stood last
    order = np.argsort(pairs, kind="stable")
    again = np.flatnonzero(pairs[order[1:]] == pairs[order[:-1]])
    before[order[again + 1]] = order[again]
    line = np.searchsorted(lines, at, side="right") - 1
    new_in_line = (before < lines[line]) & (at + 1 < lines[line + 1])
    found = []
    for number, template in enumerate(templates):
        known = np.isin(pairs, template.pairs)
        since = np.maximum(before, at - template.size) + 1  # runs that start from here on meet the pair for the first time

        def distinct(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Different pairs in the run of the template's size from every word, and in every line."""
            steps = np.bincount(since[which], minlength=n + 1) - np.bincount(at[which] + 1, minlength=n + 1)
            return np.cumsum(steps)[:n], np.bincount(line[which & new_in_line], minlength=len(lines) - 1)

        ends = np.minimum(at + template.size, n) + 1, lines[1:]
        for start, end, common, total in zip((at, lines[:-1]), ends, distinct(known), distinct(np.ones(n, bool))):
            dice = 2 * common / (total + len(template.pairs))
            like = np.flatnonzero(dice >= least_dice)
            found += zip((-common * dice)[like].tolist(), [number] * len(like), start[like].tolist(), end[like].tolist(), dice[like].tolist())
    taken, chosen = np.zeros(n + 1, bool), []
    for _, number, start, end, dice in sorted(found):
        if not taken[start:end].any():
            taken[start:end] = True
            chosen.append((start, templates[number].name, dice))
    return sorted(chosen)


def license_notices(docs: DataFrame, templates: Mapping[str, list[str]] | None = None, least_dice: float = 0.8) -> DataFrame:
    """Every passage that resembles a licence template, with its best template.

    Whole lines, and all runs of as many words as the template wherever lines
    break, are compared with it as sets of word pairs, without case or
    punctuation, by the Dice coefficient. Of overlapping passages the one with
    the most in common counts, so a licence text is one row whatever notices it
    quotes. Returns ``doc_id, line`` (where the passage starts, counted without
    empty lines), ``license, dice``. Passages with fewer than two words, null and
    empty texts match nothing; of equally good templates the first by name counts.
    Repeated rows are reported once each, whatever their ``doc_id``. Other columns
    are ignored, and an empty table gives no rows.
    """
    templates = known_licenses() if templates is None else templates
    known = [Template.of(name, text) for name in sorted(templates) for text in templates[name]]
    known = [t for t in known if t.size]
    every = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t.pairs for t in known)]))
    member = [np.isin(every, t.pairs) for t in known]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            lines, words = split_words(batch["text"], LINES), split_words(batch["text"], ALPHANUMERIC)
            at = np.searchsorted(words.starts, np.append(lines.starts, len(words.data)))
            pairs, rows, likely = _pairs(words.hashes()), [], {}
            place = np.searchsorted(every, pairs)
            hits = np.flatnonzero(np.append(every, np.uint64(0))[place] == pairs) if len(every) else place[:0]
            text, place = np.searchsorted(words.offsets, hits, side="right") - 1, place[hits]
            for template, own in zip(known, member):
                # A passage with fewer of the template's pairs cannot reach the coefficient.
                enough = np.bincount(text[own[place]], minlength=1) >= max(1, least_dice / (2 - least_dice) * len(template.pairs) - 1e-6)
                for i in np.flatnonzero(enough).tolist():
                    likely.setdefault(i, []).append(template)
            for i in sorted(likely):
                first, end = words.offsets[i], words.offsets[i + 1]
                starts = np.append(at[lines.offsets[i] : lines.offsets[i + 1]], end) - first
                for word, name, dice in _notices(pairs[first : end - 1], starts, likely[i], least_dice):
                    rows.append((batch["doc_id"][i].as_py(), int(np.searchsorted(starts, word, side="right")) - 1, name, dice))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "line", "license", "dice"])

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(scan, "doc_id bigint, line bigint, license string, dice double")
