"""Words of Arrow text columns as numpy arrays, for use inside Spark tasks.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that one numpy pass works on; a longer text is a pass of its own.
PASS_BYTES = 2_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of a run of texts, in order."""

    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray  # position of each text's first word; one more entry at the end

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (one to one)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Longer words are hashed one by one.
LONG_WORD = 256

#: Which bytes lie inside a word: all but white space, or letters, digits and non-ASCII only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.arange(256) >= 128
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def passes(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``PASS_BYTES`` of text each."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PASS_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins (and the last ends)."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    ends = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    ends = ends[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0]: ends[-1]], ends - ends[0]


def words(texts: pa.Array, lower: bool = False, inside_word: np.ndarray = NOT_SPACE) -> Words:
    """64-bit hashes of all words; ``lower`` folds A-Z.  Null texts have none."""
    data, bounds = bytes_of(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.take(inside_word, data, out=inside[:-1])
    opens, closes = inside[:-1].copy(), inside[:-1] & ~inside[1:]
    opens[1:] &= ~inside[:-2]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]  # a text's end is a word's end
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(opens)
    length = np.flatnonzero(closes) + 1 - starts
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:-8] = _LOWER[data] if lower else data
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))  # the eight bytes from each place on
    hashes = length.astype(np.uint64) * _MULTIPLIER
    rest = np.flatnonzero(length <= LONG_WORD)
    done = 0
    while len(rest):
        left = np.minimum(length[rest] - done, 8).astype(np.uint64)
        part = eight[starts[rest] + done] & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * left))
        hashes[rest] = mix(hashes[rest] ^ part) * _MULTIPLIER
        done += 8
        rest = rest[length[rest] > done]
    for k in np.flatnonzero(length > LONG_WORD):
        hashes[k] = xxhash.xxh64_intdigest(padded[starts[k]: starts[k] + length[k]].tobytes())
    return Words(hashes, np.searchsorted(starts, bounds))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, position of its first word) of every run of ``size`` words within one text."""
    n = len(w.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = (h + w.hashes[k: n + k]) * _MULTIPLIER
    owner = w.owner()
    at = np.flatnonzero(owner[:n] == owner[size - 1:])
    return mix(h[at]), at
