"""Fill-in-the-middle examples: texts cut in three and put in another order.

Cuts are chosen in code points but made in bytes. Of a batch only the characters
of several bytes are indexed, by their place in code points and the bytes they
take beyond one; a cut looks up how many of them lie before it, and everything
else is addition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.text import in_chunks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class CodePoints:
    """Lengths and byte positions of the code points of several texts in one UTF-8 buffer."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        leads = np.flatnonzero(data >= 0xC0)
        extra = 1 + (data[leads] >= 0xE0).astype(np.int64) + (data[leads] >= 0xF0)
        self.before = np.append(0, np.cumsum(extra))  # bytes beyond one, up to each exception
        self.places = leads - self.before[:-1]  # exceptions by their code point in the whole buffer
        self.starts = at - self.before[np.searchsorted(leads, at)]  # first code point of each text
        self.lengths = np.diff(self.starts)

    def byte(self, text: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Byte of the buffer at which code point ``cut`` of each ``text`` starts."""
        point = self.starts[text] + cut
        return point + self.before[np.searchsorted(self.places, point)]


def _draws(seed: int, ids: list) -> np.ndarray:
    """Four numbers below 2**32 for every document."""
    texts = (f"{seed}:{'' if i is None else i}".encode() for i in ids)
    return np.frombuffer(b"".join(hashlib.sha256(t).digest()[:16] for t in texts), ">u4").reshape(-1, 4).astype(np.int64)


def infilling_examples(docs: DataFrame, seed: int = 1, changed_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Turn each text into a fill-in-the-middle example.

    Two code points chosen by a hash of ``seed`` and ``doc_id`` cut the text into
    prefix, middle and suffix. ``form`` is 'psm' (prefix, suffix, middle), 'spm'
    (suffix, prefix, middle) or 'plain' for a text left as it is: those beyond
    ``changed_percent``, empty ones, and any that already holds a marker. Returns
    one row per input row: ``doc_id, n`` (code points), ``form, prefix_chars,
    middle_chars`` (NULL for plain) and ``output``. Null texts count as empty;
    rows with the same ``doc_id``, a null one too, are cut by the same numbers.
    Other columns are ignored, and an empty table gives none.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            texts = pc.fill_null(batch["text"], "")
            data, at = text_bytes(texts)
            points, all_texts = CodePoints(data, at), np.arange(len(texts))
            n = points.lengths
            h = _draws(seed, batch["doc_id"].to_pylist())
            first, last = np.sort(h[:, :2] % (n + 1)[:, None], axis=1).T
            marked = [pc.match_substring(texts, m).to_numpy(zero_copy_only=False) for m in (PREFIX, SUFFIX, MIDDLE)]
            plain = (n == 0) | np.logical_or.reduce(marked) | (h[:, 2] % 100 >= changed_percent)
            form = np.where(plain, "plain", np.where(h[:, 3] % 100 < suffix_first_percent, "spm", "psm"))
            raw, a, b = data.tobytes(), points.byte(all_texts, first), points.byte(all_texts, last)
            out = []
            for kind, start, i, j, end in zip(form, at, a, b, at[1:]):
                if kind == "plain":
                    out.append(raw[start:end])
                    continue
                prefix, suffix = PREFIX.encode() + raw[start:i], SUFFIX.encode() + raw[j:end]
                ordered = (prefix, suffix) if kind == "psm" else (suffix, prefix)
                out.append(b"".join((*ordered, MIDDLE.encode(), raw[i:j])))
            columns = [
                batch["doc_id"], pa.array(n), pa.array(form.astype(object), pa.string()),
                pa.array(first, mask=plain), pa.array(last - first, mask=plain), pa.array(out, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(build, SCHEMA)


def restored_text(examples: DataFrame) -> DataFrame:
    """Add ``restored``, the text that ``output`` and ``form`` were made from."""
    parts = examples.withColumn("_parts", F.when(F.col("form") != "plain", F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}")))
    part = lambda i: F.get("_parts", F.lit(i))
    text = (
        F.when(F.col("form") == "psm", F.concat(part(1), part(3), part(2)))
        .when(F.col("form") == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(F.col("output"))
    )
    return parts.withColumn("restored", text).drop("_parts")
