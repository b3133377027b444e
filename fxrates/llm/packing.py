"""Packing of tokenised documents into fixed-length training sequences.

Bounded-space online best fit: every task keeps a fixed number of open
windows. A document goes into the fullest window that still takes it whole.
When none does, the fullest window is topped up with the document's head and
emitted, and the rest is placed anew. What is still open at the end of the
tasks is merged in a second, much smaller step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.llm.storage import saved
from fxrates.llm.text import in_chunks
from fxrates.llm.tokens import encoder, with_end

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)
#: Tasks whose open windows are merged together.
TASKS_PER_MERGE = 64
#: Sequence numbers of one task, and of one merge, lie in a range of their own.
_RANGE = 1 << 32
_MERGED = 1 << 62


@dataclass
class Window:
    room: int
    pieces: list[tuple] = field(default_factory=list)

    def put(self, piece: tuple) -> None:
        self.pieces.append(piece)
        self.room -= piece[2]


class OpenWindows:
    """At most ``count`` unfinished windows of ``size`` tokens; finished ones go to ``full``."""

    def __init__(self, size: int, count: int, least_piece: int):
        self.size, self.count, self.least = size, count, min(least_piece, size)
        self.open: list[Window] = []
        self.full: list[Window] = []

    def place(self, doc_id: int, ids: memoryview) -> None:
        """Place a document, given as the bytes of its 32-bit ids, whole or in pieces."""
        total, start = len(ids) // 4, 0

        def piece(length: int) -> tuple:
            return doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), total

        while total - start >= self.size:  # whole windows of a long document need no search
            self.full.append(Window(0, [piece(self.size)]))
            start += self.size
        while start < total:
            rest = total - start
            best = min((w for w in self.open if w.room >= rest), key=lambda w: w.room, default=None)
            if best is None and len(self.open) < self.count:
                best = Window(self.size)
                self.open.append(best)
            if best is not None:
                best.put(piece(rest))
                if not best.room:
                    self._emit(best)
                return
            fullest = min(self.open, key=lambda w: w.room)
            if fullest.room >= self.least:
                head = fullest.room
                fullest.put(piece(head))
                start += head
            self._emit(fullest)

    def _emit(self, window: Window) -> None:
        self.open = [w for w in self.open if w is not window]
        self.full.append(window)


def _rows(windows: list[Window], task: int, first: int, closed: bool) -> pa.RecordBatch:
    out = []
    for k, window in enumerate(windows, task * _RANGE + first):
        offset = 0
        for piece in window.pieces:
            out.append((*piece, k, offset, task, closed))
            offset += piece[2]
    names = [c.split()[0] for c in PIECES.split(", ")] + ["task", "closed"]
    kinds = [pa.int64()] * 8 + [pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 9, kinds)], names=names)


def _merge(pieces: pd.DataFrame, size: int) -> pd.DataFrame:
    """Best-fit decreasing of the pieces that were left in open windows."""
    pieces = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
    rooms: list[int] = []
    sequence, offset = [], []
    for n in pieces["length"]:
        k = min((i for i, room in enumerate(rooms) if room >= n), key=rooms.__getitem__, default=len(rooms))
        if k == len(rooms):
            rooms.append(size)
        sequence.append(k)
        offset.append(size - rooms[k])
        rooms[k] -= n
    first = _MERGED + int(pieces["task"].iloc[0]) // TASKS_PER_MERGE * _RANGE
    return pieces.assign(sequence_id=[first + k for k in sequence], offset=offset).drop(columns=["task", "closed"])


def pack(
    docs: DataFrame,
    tokenizer: str,
    size: int = 4096,
    end_id: int = 2,
    open_windows: int = 16,
    least_piece: int = 16,
) -> DataFrame:
    """Pack the ``text`` of every row into sequences of at most ``size`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file the driver can read.
    Each document is its tokens and ``end_id``; a null or empty text is the end
    id alone. Returns one row per piece: the document, the piece's first token
    in it, its length, the CRC-32 of its ids (little-endian unsigned 32-bit),
    the document's token count, the sequence and the piece's place there. A
    gap of under ``least_piece`` tokens is left as padding rather than filled.
    Repeated rows are packed once each; an empty table gives no rows; other
    columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        windows, done = OpenWindows(size, open_windows, least_piece), 0
        for batch in in_chunks(batches):
            ids, offsets = with_end(*encoder(definition)(batch["text"]), end_id)
            raw = memoryview(ids.astype("<u4")).cast("B")
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), (4 * offsets[:-1]).tolist(), (4 * offsets[1:]).tolist()):
                windows.place(doc_id, raw[a:b])
            yield _rows(windows.full, task, done, closed=True)
            done += len(windows.full)
            windows.full.clear()
        yield _rows(windows.open, task, done, closed=False)

    placed = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    placed = saved(placed.mapInArrow(place, f"{PIECES}, task bigint, closed boolean"), "pieces")
    merged = (
        placed.where("not closed")
        .groupBy(F.floor(F.col("task") / TASKS_PER_MERGE))
        .applyInPandas(lambda left: _merge(left, size), PIECES)
    )
    return placed.where("closed").drop("task", "closed").unionByName(merged)
