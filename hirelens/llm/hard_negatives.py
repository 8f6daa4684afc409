"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are exact integer inner products.  They are worked out by table lookups
(the Four Russians' way): for every eight dimensions of an anchor a table holds
the sums of all 256 subsets, and a candidate's bits of equal weight in these
dimensions are the index into it.  What the lookups of one weight return is
added up and shifted into place, for a block of anchors at a time.

Anchors meet all rows, block against block.  Each task keeps only the best few
rows of every anchor, so what is shuffled grows with the anchors and tasks, not
with the pairs.  Rows of the anchor's label are scored first, to find its
positives, then all others, so each pair is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import stored

#: A component x counts as floor(SCALE * x).
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of the positive's score, and at most all of it.
LOWEST_PERCENT = 80

CANDIDATE_ROWS = 4096
ANCHOR_ROWS = 128

_ROW = "dim int, ids binary, labels binary, weights int, bits binary"
_ANCHOR = "anchor_dim int, anchor_ids binary, anchor_labels binary, anchor_values binary, positives binary"


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with a label and a vector whose components are finite and leave scores within 64 bits."""
    most = F.sqrt(F.lit(2.0**56) / F.greatest(F.size("embedding"), F.lit(1))) / scale
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < most, F.lit(False)))
    return vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)


def _blocks(batch: pa.RecordBatch, most: int, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, whole-number vectors) of at most ``most`` rows of equal length."""
    vectors = batch.column("embedding")
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = np.floor(scale * pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    for dim in np.unique(sizes):
        rows = np.flatnonzero(sizes == dim)
        for k in range(0, len(rows), most):
            part = rows[k: k + most]
            yield part, values[starts[part][:, None] + np.arange(dim)]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Two's complement bits as (weight, group of eight dimensions, row) bytes."""
    n, dim = values.shape
    weights = int(max(values.max(initial=0), -1 - values.min(initial=0))).bit_length() + 1
    padded = np.zeros((n, -(-dim // 8) * 8), np.int64)
    padded[:, :dim] = values
    planes = [np.packbits((padded >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(weights)]
    return np.ascontiguousarray(planes, np.uint8)


def subset_sums(anchors: np.ndarray, weights: int) -> np.ndarray:
    """(group of eight dimensions, subset, anchor) sums, as narrow as scores over ``weights`` bits allow."""
    n, dim = anchors.shape
    narrow = int(np.abs(anchors).sum(axis=1).max(initial=0)) << weights < 2**31
    padded = np.zeros((n, -(-dim // 8) * 8), np.int32 if narrow else np.int64)
    padded[:, :dim] = anchors
    tables = np.zeros((padded.shape[1] // 8, 256, n), padded.dtype)
    for g, table in enumerate(tables):
        for bit in range(8):
            table[1 << bit: 2 << bit] = table[: 1 << bit] + padded[:, 8 * g + bit]
    return tables


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """(row, anchor) inner products; the highest weight is that of the sign."""
    total = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    found = np.empty_like(total)
    for p in reversed(range(len(planes))):
        total += total
        for table, index in zip(tables, planes[p]):
            np.take(table, index, axis=0, out=found, mode="clip")
            if p == len(planes) - 1:
                total -= found
            else:
                total += found
    return total.astype(np.int64)


class _Best:
    """The best rows of each slot: highest score first, then smallest id; a repeated row counts once."""

    def __init__(self, slots: int, most: int):
        self.most, self.least = most, np.full(slots, -(2**62))
        self.slot, self.score, self.row = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, row = np.r_[self.slot, slot], np.r_[self.score, score], np.r_[self.row, row]
        order = np.lexsort((row, -score, slot))
        slot, score, row = slot[order], score[order], row[order]
        new = np.r_[True, (np.diff(slot) != 0) | (np.diff(score) != 0) | (np.diff(row) != 0)]
        slot, score, row = slot[new], score[new], row[new]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = place < self.most
        last = place == self.most - 1
        self.least[slot[last]] = score[last]
        self.slot, self.score, self.row = slot[keep], score[keep], row[keep]


def _candidates(vectors: DataFrame, scale: int) -> DataFrame:
    """All rows in blocks, their vectors as bit planes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, labels = (b.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("vec_id", "label"))
            for rows, values in _blocks(b, CANDIDATE_ROWS, scale):
                planes = bit_planes(values)
                yield pa.RecordBatch.from_pylist([{"dim": values.shape[1], "ids": ids[rows].tobytes(), "labels": labels[rows].tobytes(),
                                                   "weights": len(planes), "bits": planes.tobytes()}],
                                                 pa.schema([("dim", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("weights", pa.int32()), ("bits", pa.binary())]))

    return vectors.mapInArrow(run, _ROW)


def _anchor_blocks(anchors: DataFrame, scale: int, positives: int) -> DataFrame:
    """Anchors in blocks; ``positives`` holds (id, score) of each anchor's, where they are known."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, labels = (b.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("vec_id", "label"))
            known = np.full((b.num_rows, positives, 2), -(2**62))
            for k, found in enumerate(b.column("positives").to_pylist()):
                for j, x in enumerate(found or []):
                    known[k, j] = x["id"], x["score"]
            for rows, values in _blocks(b, ANCHOR_ROWS, scale):
                yield pa.RecordBatch.from_pylist([{"anchor_dim": values.shape[1], "anchor_ids": ids[rows].tobytes(), "anchor_labels": labels[rows].tobytes(),
                                                   "anchor_values": values.tobytes(), "positives": known[rows].tobytes()}],
                                                 pa.schema([("anchor_dim", pa.int32()), *((c, pa.binary()) for c in ("anchor_ids", "anchor_labels", "anchor_values", "positives"))]))

    return anchors.mapInArrow(run, _ANCHOR)


def _best_rows(candidates: DataFrame, anchors: DataFrame, positives: int, most: int, lowest_percent: int | None) -> DataFrame:
    """(anchor_id, positive_id, positive_score, id, score) of each task's best rows.

    Without ``lowest_percent`` these are rows of the anchor's own label, else
    rows of other labels that score within reach of one of its positives.
    """
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[_Best, np.ndarray, np.ndarray]] = {}
        for b in batches:
            for k in range(b.num_rows):
                row = {c: b.column(c)[k].as_py() for c in b.schema.names}
                ids, labels, of, kinds = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "anchor_ids", "anchor_labels"))
                planes = np.frombuffer(row["bits"], np.uint8).reshape(row["weights"], -1, len(ids)) if row["dim"] else np.zeros((1, 0, len(ids)), np.uint8)
                values = np.frombuffer(row["anchor_values"], np.int64).reshape(len(of), row["dim"])
                known = np.frombuffer(row["positives"], np.int64).reshape(len(of), positives, 2)
                slots = 1 if lowest_percent is None else positives
                best, _, _ = held.setdefault(row["anchor_ids"], (_Best(len(of) * slots, most), of, known))
                for label in np.unique(kinds):
                    own = np.flatnonzero(kinds == label)
                    met = np.flatnonzero((labels == label) == (lowest_percent is None))
                    if not len(met):
                        continue
                    s = scores(planes[:, :, met], subset_sums(values[own], row["weights"]))
                    other = ids[met][:, None] != of[own]
                    for j in range(slots):
                        slot = own * slots + j
                        fits = other & (s >= best.least[slot])
                        if lowest_percent is not None:
                            top = known[own, j, 1]
                            fits &= (s <= top) & (100 * s >= lowest_percent * np.maximum(top, -(2**55)))
                        at, a = np.nonzero(fits)
                        best.add(slot[a], s[at, a], ids[met[at]])
        for best, of, known in held.values():
            slots = len(best.least) // len(of)
            a, j = np.divmod(best.slot, slots)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (of[a], known[a, j, 0], known[a, j, 1], best.row, best.score)], names)

    pairs = candidates.crossJoin(anchors).filter(F.col("dim") == F.col("anchor_dim"))
    return pairs.mapInArrow(run, ", ".join(f"{c} long" for c in names))


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest_percent: int = LOWEST_PERCENT) -> DataFrame:
    """The hardest negatives of each anchor and positive, from rank 1.

    ``vectors`` has vec_id and label (whole numbers) and embedding.  An anchor's
    positives are the ``positives`` best rows of its label, its negatives for
    one of them the ``negatives`` best rows of other labels between
    ``lowest_percent`` of that positive's score and all of it.  Higher scores
    come first, then smaller ids.  Vectors are compared with those of equal length.

    Rows take no part where vec_id, label, vector or a component is null, a
    component is not finite, or one is so large that scores would leave 64 bits
    (beyond about 130,000 for 64 dimensions).  A repeated row counts once; of
    different rows with one vec_id the smallest is the anchor, and all are candidates.
    """
    rows = _usable(vectors, scale)
    anchors = stored(rows.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")
    candidates = _candidates(rows, scale)
    best_first = (F.col("score").desc(), F.col("id"))
    place = lambda *key: F.row_number().over(Window.partitionBy(*key).orderBy(*best_first))

    blocks = stored(_anchor_blocks(anchors.withColumn("positives", F.lit(None).cast("array<struct<id: bigint, score: bigint>>")), scale, 1), "anchor-blocks")
    found = _best_rows(candidates, blocks, 1, positives, None).select("anchor_id", "id", "score").distinct()
    found = (found.withColumn("place", place("anchor_id")).filter(F.col("place") <= positives)
             .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    blocks = stored(_anchor_blocks(anchors.join(found, "vec_id"), scale, positives), "anchor-blocks-with-positives")
    near = _best_rows(candidates, blocks, positives, negatives, lowest_percent).distinct()
    return (near.withColumn("rank", place("anchor_id", "positive_id", "positive_score")).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
