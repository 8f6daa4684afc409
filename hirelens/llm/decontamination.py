"""Benchmark passages in documents.

An item is looked for in windows as long as itself, or in the whole text where
that is shorter.  Windows and items have
SimHash fingerprints of their five-word shingles.  The 64 bits are cut into
blocks: fingerprints within the radius differ in few bits in at least one
block, so an index of the items by block gives all within the radius.  These
are then compared exactly, by the weighted Jaccard similarity of shingles with
their counts.

Only windows where enough shingles occur in some item are fingerprinted.  The
others cannot reach the similarity asked for.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from hirelens.llm.text import ALPHANUMERIC, passes, shingles, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprints of windows that are similar enough differ in 9 bits on average, hardly ever in more than these.
RADIUS = 20
BLOCK_BITS = 8
BLOCKS = 64 // BLOCK_BITS
#: Text of items that is sent to the tasks at once; a larger benchmark takes several passes.
BROADCAST_BYTES = 32_000_000


def _signs(h: np.ndarray) -> np.ndarray:
    """A row of 64 ones and minus ones for each hash."""
    return np.unpackbits(h[:, None].view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def _fingerprint(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


@dataclass
class Items:
    """Benchmark items, indexed by shingle and by fingerprint block."""

    ids: list
    counts: list[Counter]
    lengths: np.ndarray  # in shingles
    fingerprints: np.ndarray
    known: np.ndarray  # all shingles, sorted
    near: list[list[np.ndarray]] = field(default_factory=list)  # by block and value: items within a block's share of the radius

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        """From (item_id, text); items of fewer than five words are too common to look for and left out."""
        ids, own = [], []
        for item_id, text in rows:
            h, _ = shingles(words(pa.array([text], pa.string()), lower=True, inside_word=ALPHANUMERIC), SHINGLE_WORDS)
            if len(h):
                ids.append(item_id)
                own.append(h)
        prints = np.concatenate([np.zeros(0, np.uint64), *(_fingerprint(_signs(h).sum(axis=0)[None]) for h in own)])
        items = cls(ids, [Counter(h.tolist()) for h in own], np.array([len(h) for h in own], np.int64), prints,
                    np.unique(np.concatenate([np.zeros(0, np.uint64), *own])))
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint8)
        for block in prints.view(np.uint8).reshape(-1, BLOCKS).T:
            close = np.bitwise_count(values[:, None] ^ block) <= RADIUS // BLOCKS
            items.near.append([np.flatnonzero(row) for row in close])
        return items

    def within_radius(self, fingerprint: np.uint64) -> np.ndarray:
        found = np.unique(np.concatenate([near[v] for near, v in zip(self.near, np.array([fingerprint]).view(np.uint8))]))
        return found[np.bitwise_count(self.fingerprints[found] ^ fingerprint) <= RADIUS]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Common shingles over all shingles, each as often as it occurs."""
        common = (self.counts[item] & Counter(window.tolist())).total()
        return common / (int(self.lengths[item]) + len(window) - common)

    def found_in(self, texts: pa.Array, similarity: float) -> dict[tuple[int, int], tuple[float, int, int]]:
        """(text number, item) with the similarity, first word and number of words of the best window."""
        w = words(texts, lower=True, inside_word=ALPHANUMERIC)
        h, at = shingles(w, SHINGLE_WORDS)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        if not len(h) or not len(self.ids):
            return best
        place = np.minimum(np.searchsorted(self.known, h), len(self.known) - 1)
        hits = np.flatnonzero(self.known[place] == h)
        if not len(hits):
            return best
        owner = w.owner()[at]
        # Whole texts, for longer items: of n shingles and at least one more, so many must be common.
        size, common = (np.bincount(x, minlength=len(texts)) for x in (owner, owner[hits]))
        for k in np.flatnonzero((size > 0) & (size < self.lengths.max()) & (common >= similarity * (size + 1) - 1e-9)):
            start = int(np.searchsorted(owner, k))
            whole = h[start: start + size[k]]
            for item in self.within_radius(_fingerprint(_signs(whole).sum(axis=0)[None])[0]):
                if self.lengths[item] > size[k] and (value := self.similarity(item, whole)) >= similarity:
                    best[int(k), int(item)] = value, 0, int(size[k]) + SHINGLE_WORDS - 1
        for length in np.unique(self.lengths):
            # A window must hold so many known shingles; it then begins less than its length before the first of them.
            least = int(np.ceil(similarity * length - 1e-9))
            ends = hits[least - 1:]
            if not len(ends):
                continue
            close = np.flatnonzero(ends - hits[: len(ends)] < length)
            starts = np.unique((hits[close] - np.arange(length - least + 1)[:, None]).ravel()) if len(close) else close
            starts = starts[(starts >= 0) & (starts + length <= len(h))]
            starts = starts[owner[starts] == owner[starts + length - 1]]
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1):
                if not len(run):
                    continue
                sums = np.cumsum(np.r_[np.zeros((1, 64), np.int32), _signs(h[run[0]: run[-1] + length])], axis=0, dtype=np.int32)
                for start, fingerprint in zip(run, _fingerprint(sums[run - run[0] + length] - sums[run - run[0]])):
                    for item in self.within_radius(fingerprint):
                        if self.lengths[item] == length:
                            value = self.similarity(item, h[start: start + length])
                            key = int(owner[start]), int(item)
                            if value >= similarity and value > best.get(key, (0.0,))[0]:
                                best[key] = value, int(at[start] - w.first[owner[start]]), int(length) + SHINGLE_WORDS - 1
        return best


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """All items, in blocks of about ``BROADCAST_BYTES`` of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BROADCAST_BYTES)
    for k in range(n):
        block = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == k)
        yield Items.of([(r[0], r[1]) for r in block.select("item_id", "text").collect()])


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): each item found in each document, at its best window.

    Words are runs of letters and digits, in lower case.  Null and empty texts
    hold nothing; repeated documents and items are found each time.
    """
    schema = (StructType().add("doc_id", docs.schema["doc_id"].dataType).add("item_id", benchmark.schema["item_id"].dataType)
              .add("first_word", LongType()).add("n_words", LongType()).add("similarity", DoubleType()))
    found = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        known = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            items = known.value
            for batch in batches:
                for b in passes(batch):
                    rows = [(b.column(0)[k].as_py(), items.ids[i], first, n_words, value)
                            for (k, i), (value, first, n_words) in items.found_in(b.column(1), similarity).items()]
                    if rows:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs``, as they are, in which no benchmark item is found."""
    for items in item_blocks(benchmark):
        known = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for b in passes(batch):
                    clean = np.ones(b.num_rows, bool)
                    clean[[k for k, _ in known.value.found_in(b.column("text"), similarity)]] = False
                    yield b.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
