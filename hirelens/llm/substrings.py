"""Removal of every byte that lies in a long string which also occurs elsewhere.

Sorting all suffixes would move many times the size of the corpus.  Most of
them cannot match anything, which a sample of places shows: in each run of
``WINDOW`` places the one whose next bytes hash lowest is an anchor.  Inside two
equal strings the anchors are the same, but for their edges, and so are the
bytes around each, as many as surely lie inside.  Only places around which every anchor is found
twice can begin a repeated string.  Their strings are compared by 64-bit hashes,
all of them, so that the result does not depend on the choice of anchors.

Neighbouring places between two anchors form a stretch.  If all bytes that its strings
cover occur again as those of another stretch, then so does each of the strings.  Such
stretches are compared first, and of equal ones a single one lists its strings.

Equal texts are worked on once; all their bytes are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.storage import stored, unused
from hirelens.llm.text import bytes_of, mix, passes

LENGTH = 400
WINDOW, SEED_BYTES, LEAST_NAME_BYTES = 96, 16, 96
#: So many bytes before an anchor lie inside each string that it is judged for.
BEFORE = WINDOW - 1

_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


class Hashes:
    """Hashes of all strings of a run of bytes: sums of values times powers of a factor."""

    def __init__(self, data: np.ndarray) -> None:
        power = lambda f: np.cumprod(np.r_[np.uint64(1), np.full(len(data), f, np.uint64)])
        self._sums = np.r_[np.uint64(0), np.cumsum(_VALUE[data] * power(_FACTOR)[:-1])]
        self._down = power(_INVERSE)

    def of(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return mix((self._sums[at + length] - self._sums[at]) * self._down[at])


def anchors(hashes: Hashes, size: int) -> np.ndarray:
    """Places with the lowest hash of their next bytes in some run of ``WINDOW`` places; the first of equals."""
    n = size - SEED_BYTES + 1
    if n < WINDOW:
        return np.zeros(0, np.int64)
    places = np.arange(n)
    low = (hashes.of(places, SEED_BYTES) & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return np.unique((low & np.uint64(0xFFFFFFFF)).astype(np.int64))


def _name_bytes(length: int) -> int:
    """Bytes from an anchor on by which it is compared, besides those before it: the more, the fewer places of other strings remain."""
    return length - 2 * WINDOW


def _sampled(texts: DataFrame, name_bytes: int) -> DataFrame:
    """(name, key, place) of every anchor that has enough bytes around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in passes(batch):
                data, bounds = bytes_of(b.column(1))
                hashes = Hashes(data)
                at = anchors(hashes, len(data))
                owner = np.searchsorted(bounds, at, side="right") - 1
                inside = (at - BEFORE >= bounds[owner]) & (at + name_bytes <= bounds[owner + 1])
                at, owner = at[inside], owner[inside]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.of(at - BEFORE, BEFORE + name_bytes).view(np.int64)), b.column(0).take(pa.array(owner)), pa.array((at - bounds[owner]).astype(np.int32))],
                    ["name", "key", "place"])

    return texts.select("key", "text").mapInArrow(run, "name long, key long, place int")


def _candidates(data: np.ndarray, hashes: Hashes, repeated: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a repeated string may begin, as no anchor that occurs once lies well inside it; which of them begin a stretch."""
    own = anchors(hashes, len(data))
    name_bytes = _name_bytes(length)
    single = np.setdiff1d(own[(own >= BEFORE) & (own + name_bytes <= len(data))], repeated)
    n = len(data) - length + 1
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, np.clip(single - (length - max(SEED_BYTES + WINDOW - 1, name_bytes)), 0, n), 1)
    np.add.at(change, np.clip(single - WINDOW + 2, 0, n), -1)
    at = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return at, np.isin(at, own) | (np.diff(at, prepend=-2) != 1)


def _covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    change = np.zeros(size + 1, np.int32)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:-1]) > 0


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What changes in each text that holds a string of ``length`` bytes which starts twice or more.

    Columns: key (``xxhash64`` of the text), n_removed (bytes), n_spans (removed
    runs), kept (the remaining UTF-8 bytes).  ``length`` is 288 at least.
    """
    if _name_bytes(length) < LEAST_NAME_BYTES:
        raise ValueError("length is too small for the anchors")
    rows = docs.filter(F.octet_length("text") >= length).select(F.xxhash64("text").alias("key"), "text")
    sampled = stored(_sampled(rows, _name_bytes(length)), "anchors")
    twice = sampled.groupBy("name").count().filter("count > 1").select("name")
    places = sampled.join(twice, "name", "left_semi").groupBy("key").agg(F.collect_list("place").alias("places"))
    texts = stored(rows.join(places, "key").dropDuplicates(["key"]), "texts-with-repeats")

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data, _ = bytes_of(batch.column(1).slice(k, 1))
                hashes = Hashes(data)
                at, new = _candidates(data, hashes, np.array(batch.column(2)[k].as_py()), length)
                first = np.flatnonzero(new)
                size = np.diff(np.r_[first, len(at)])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.of(at[first], size + length - 1).view(np.int64)), pa.array(np.full(len(first), batch.column(0)[k].as_py(), np.int64)),
                                                  pa.array(at[first].astype(np.int32))], ["bytes", "key", "place"])

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data, _ = bytes_of(batch.column(1).slice(k, 1))
                hashes = Hashes(data)
                at, new = _candidates(data, hashes, np.array(batch.column(2)[k].as_py()), length)
                single, several = (np.isin(at[new], np.array(batch.column(c)[k].as_py(), np.int64))[np.cumsum(new) - 1] for c in (3, 4))
                n = (single + 2 * several)[single | several]
                at = at[single | several]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.of(at, length).view(np.int64)), pa.array(np.full(len(at), batch.column(0)[k].as_py(), np.int64)),
                                                  pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32))], ["string", "key", "place", "n"])

    listed = (texts.select("key", "text", "places").mapInArrow(stretches, "bytes long, key long, place int")
              .groupBy("bytes").agg(F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("at"))
              .groupBy("at.key").agg(F.collect_list(F.when(F.col("n") == 1, F.col("at.place"))).alias("single"),
                                     F.collect_list(F.when(F.col("n") > 1, F.col("at.place"))).alias("several")))
    found = texts.join(listed, "key").select("key", "text", "places", "single", "several").mapInArrow(starts, "string long, key long, place int, n int")
    once = stored(found.groupBy("string").agg(F.sum("n").alias("n"), F.min("key").alias("key"), F.min("place").alias("place"))
                  .filter("n = 1").groupBy("key").agg(F.collect_list("place").alias("once")), "strings-that-occur-once")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, repeated, once in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text.encode(), np.uint8)
                at = np.setdiff1d(_candidates(data, Hashes(data), np.array(repeated), length)[0], np.array(once or [], np.int64))
                if len(at):
                    gone = _covered(at, len(data), length)
                    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                    out.append({"key": key, "n_removed": int(gone.sum()), "n_spans": len(edges) // 2, "kept": data[~gone].tobytes()})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("key", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    copies = rows.groupBy("key").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).cast("long").alias("n_removed")).filter("n > 1")
    whole = copies.select("key", "n_removed", F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    cut = (texts.select("key", "text", "places").join(copies, "key", "left_anti").join(once, "key", "left")
           .mapInArrow(spans, "key long, n_removed long, n_spans long, kept binary"))
    return stored(cut.unionByName(whole), "changed-texts")


def without_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes that remain of each text; null and empty texts have none.

    A column of that name is replaced.
    Repeated rows are copies of each other and lose all their bytes if they have ``length``.
    """
    key, kept = unused(docs, "_key"), unused(docs, "_kept")
    changed = repeated_strings(docs, length).select(F.col("key").alias(key), F.col("kept").alias(kept))
    rows = docs.drop("kept")
    return (rows.join(changed, F.xxhash64("text") == F.col(key), "left")
            .withColumn("kept", F.coalesce(kept, F.col("text").cast("binary"), F.lit(b""))).drop(key, kept))
