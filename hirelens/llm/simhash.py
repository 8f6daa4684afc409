"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set.  Fingerprints within ``max_distance`` bits are
linked, and documents take the class of everything they can reach.

Links are found by the pigeonhole principle: of ``max_distance + 3`` blocks of
the 64 bits, a linked pair differs in ``max_distance`` at most, so it agrees on
three whole blocks.  Every distinct fingerprint is dealt out once for each
choice of three blocks, fingerprints that agree there meet in one sorted run,
and their Hamming distance is then verified.  A run hands on a link from each
member to one other, never all its pairs, so that large groups of near copies
stay linear in what is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.storage import stored, unused
from hirelens.operators.components import connected_components
from hirelens.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARED_BLOCKS = 3
#: Runs up to this length are compared pair by pair in one vector operation.
SHORT_RUN = 2


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of one text; 0 where it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[: n - 1]].tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        part = h[k: k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every document; ``fp`` holds the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def block_masks(max_distance: int) -> list[int]:
    """The bits of each choice of ``SHARED_BLOCKS`` of the blocks, as signed longs."""
    n = max_distance + SHARED_BLOCKS
    edges = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _links_of_run(fps: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, int]]:
    """Links that join what is connected in one long run: breadth first, each member found once."""
    links, rest = [], np.unique(fps)
    while len(rest):
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            near = _distance(rest, front.pop()) <= max_distance
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((found, root))
                front.extend(found)
    return links


def _links(keys: np.ndarray, fps: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of equal keys, which lie side by side."""
    cuts = np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)]
    length = np.diff(cuts)
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    left = np.repeat(cuts[1:], length) - np.arange(len(keys)) - 1  # members of the run behind each
    left[np.repeat(length > SHORT_RUN, length)] = 0
    step, at = 1, np.flatnonzero(left >= 1)
    while len(at):
        near = at[_distance(fps[at], fps[at + step]) <= max_distance]
        a.append(fps[near + step])
        b.append(fps[near])
        step += 1
        at = at[left[at] >= step]
    for k in np.flatnonzero(length > SHORT_RUN):
        for found, root in _links_of_run(fps[cuts[k]: cuts[k + 1]], max_distance):
            a.append(found)
            b.append(np.full(len(found), root, np.uint64))
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b) links between the distinct ``fp`` values; they connect all pairs within ``max_distance``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the run that may go on

        def out(keys, fps):
            a, b = _links(keys, fps, max_distance)
            both = np.unique(np.stack([a, b], 1), axis=0) if len(a) else np.zeros((0, 2), np.uint64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, k].copy().view(np.int64)) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            fps = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (held and held[-1][0][-1] != keys[0]):
                held.append((keys[:last], fps[:last]))
                yield out(*(np.concatenate(x) for x in zip(*held)))
                held = []
            held.append((keys[last:], fps[last:]))
        if held:
            yield out(*(np.concatenate(x) for x in zip(*held)))

    masks = F.array(*(F.lit(m) for m in block_masks(max_distance)))
    dealt = (distinct.select("fp", F.posexplode(masks).alias("choice", "mask"))
             .select(F.xxhash64("choice", F.col("fp").bitwiseAND(F.col("mask"))).alias("key"), "fp"))
    links = dealt.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")
    # One link for each choice of blocks at most: the lowest end stays, and the other ends are linked to it.
    ends = links.groupBy("a").agg(F.collect_set("b").alias("ends")).withColumn("low", F.array_min("ends"))
    return (ends.select("low", F.explode(F.transform("ends", lambda b: F.when(b == F.col("low"), F.col("a")).otherwise(b))).alias("a"))
            .select("a", F.col("low").alias("b")).distinct())


def near_duplicate_classes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id): each document's fingerprint and the smallest doc_id it can reach.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows are kept; a null doc_id is never a class id unless its class
    has no other.
    """
    checkpoint_root(docs.sparkSession)
    fps = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("first"))
    links = fingerprint_links(distinct, max_distance)
    edges = stored(links.select(F.col("a").alias("node"), F.col("b").alias("group"))
                   .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("group"))), "links")
    reached = connected_components(edges).withColumnRenamed("node", "fp")
    by_fp = distinct.join(reached, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    classes = by_fp.groupBy("component").agg(F.min("first").alias("component_id"))
    by_fp = by_fp.join(classes, "component").select("fp", "component_id")
    return fps.join(by_fp, "fp").select("doc_id", "fp", "component_id")


def one_of_each_class(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs``, as they are, with one left of each near-duplicate class.

    The one with the smallest doc_id stays (a null is smallest), then that with
    the smallest hashed text; of rows that agree in both, one.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("_text"))
    classes = near_duplicate_classes(docs.select(key.alias("doc_id"), "text"), shingle_words, max_distance)
    first = classes.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.doc_id").alias("_doc"), F.col("doc_id._text").alias("_of"))
    text = unused(docs, "_text")
    rows = docs.withColumn(text, F.xxhash64("text"))
    return (rows.join(first, rows["doc_id"].eqNullSafe(first["_doc"]) & (rows[text] == first["_of"]), "left_semi")
            .dropDuplicates(["doc_id", text]).drop(text))
