"""Packing of documents into training sequences of a fixed number of tokens.

Each task keeps a fixed number of open windows.  A document goes to the fullest
window that still holds it whole; when none does, the fullest window is closed
and a new one opened.  Only documents longer than a window are cut.  What is
left open in the end is a bounded number of windows a task; these are merged in
a second, much smaller pass that places the longest pieces first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructType

from hirelens.llm.storage import stored
from hirelens.llm.text import passes
from hirelens.llm.tokens import encoder

WINDOW_TOKENS = 2048
OPEN_WINDOWS = 256
#: Tasks whose open windows one task of the second pass merges.
MERGED_TASKS = 16
#: Bit of sequence_id from which the pass and, below it, the task are numbered.
PASS_BIT, TASK_BIT = 62, 36


class OpenWindows:
    """At most ``limit`` partly filled windows; ``emit`` gets the pieces of each closed one."""

    def __init__(self, size: int, limit: int | None, emit: Callable[[list], None]) -> None:
        self._size, self._limit, self._emit = size, limit, emit
        self._free: list[tuple[int, int]] = []  # (tokens left, number), fullest first
        self._pieces: dict[int, list] = {}
        self._next = 0

    def place(self, piece: object, length: int) -> None:
        """Best fit; ``length`` is from 1 to the window's size."""
        at = bisect_left(self._free, (length, -1))
        if at < len(self._free):
            free, number = self._free.pop(at)
        else:
            if len(self._free) == self._limit:
                self._emit(self._pieces.pop(self._free.pop(0)[1]))
            free, number, self._next = self._size, self._next, self._next + 1
            self._pieces[number] = []
        self._pieces[number].append(piece)
        if free == length:
            self._emit(self._pieces.pop(number))
        else:
            insort(self._free, (free - length, number))

    def rest(self) -> Iterator[list]:
        """The pieces of each window still open."""
        yield from self._pieces.values()


def _columns(doc_id) -> StructType:
    schema = StructType().add("doc_id", doc_id)
    for name in ("start", "length", "doc_tokens"):
        schema = schema.add(name, LongType())
    return schema.add("ids", BinaryType()).add("sequence_id", LongType()).add("offset", LongType()).add("open", BooleanType())


class _Output:
    """Rows of finished windows, handed on in batches."""

    def __init__(self, names: list[str], doc_id: pa.DataType, number_from: int) -> None:
        self._types = [doc_id, *[pa.int64()] * 3, pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
        self._names, self._sequence, self.rows = names, number_from, []

    def add(self, pieces: list, still_open: bool = False) -> None:
        offset = 0
        for doc_id, start, length, total, ids in pieces:
            self.rows.append((doc_id, start, length, total, ids, self._sequence, offset, still_open))
            offset += length
        self._sequence += 1

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(self._names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, self._types)], self._names)


def packed(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW_TOKENS,
           open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``window`` tokens.

    Columns: doc_id; start, length and doc_tokens, in tokens of the document,
    whose last is ``end_id``; ids, the piece's ids as little-endian unsigned
    32-bit integers; sequence_id; offset in the sequence.  Null and empty texts
    are the end token alone; repeated rows are documents of their own.
    """
    schema = _columns(docs.schema["doc_id"].dataType)
    names = schema.names

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out = encoder(tokenizer).encode, None
        for batch in batches:
            if out is None:
                out = _Output(names, batch.column(0).type, TaskContext.get().partitionId() << TASK_BIT)
                windows = OpenWindows(window, open_windows, out.add)
            for b in passes(batch):
                ids, bounds = encode(b.column(1))
                ids = ids.astype("<u4")
                for k, doc_id in enumerate(b.column(0).to_pylist()):
                    own = np.append(ids[bounds[k]: bounds[k + 1]], np.uint32(end_id))
                    for start in range(0, len(own), window):
                        piece = own[start: start + window]
                        windows.place((doc_id, start, len(piece), len(own), piece.tobytes()), len(piece))
                yield out.batch()
        if out is not None:
            for pieces in windows.rest():
                out.add(pieces, still_open=True)
            yield out.batch()

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b for b in batches if b.num_rows]
        if tables:
            number_from = (1 << PASS_BIT) + (TaskContext.get().partitionId() << TASK_BIT)
            out = _Output(names, tables[0].column(0).type, number_from)
            windows = OpenWindows(window, None, out.add)
            pieces = [p for b in tables for p in zip(*(c.to_pylist() for c in b.columns[:5]))]
            for piece in sorted(pieces, key=lambda p: -p[2]):
                windows.place(piece, piece[2])
            for rest in windows.rest():
                out.add(rest)
            yield out.batch()

    rows = stored(docs.select("doc_id", "text").mapInArrow(first_pass, schema), "packed")
    left = rows.filter("open")
    tasks = left.agg(F.countDistinct(F.shiftright("sequence_id", TASK_BIT))).first()[0]
    merged = left.repartition(max(1, -(-tasks // MERGED_TASKS))).mapInArrow(second_pass, schema)
    return rows.filter("not open").unionByName(stored(merged, "packed-rest")).drop("open")
