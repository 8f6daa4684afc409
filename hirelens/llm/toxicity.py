"""Toxicity scores from a logistic regression trained with FTRL-proximal.

Features are hashed words, pairs of neighbours and pairs with one word between
them, each present or absent.  Every coordinate has its own learning rate, and
the L1 term keeps weights at exactly zero until a feature has shown its worth,
so that the trained model is a short list of weights that fits any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.text import ALPHANUMERIC, mix, passes, words

#: Most labelled documents that a model is trained on: those with the smallest hashed ids.
TRAINING_ROWS = 24_000
FEATURE_BITS = 20
EPOCHS = 10
ALPHA, BETA, L1, L2 = 1.0, 1.0, 20.0, 1.0
#: Toxic examples are the rare class; each counts as so many others.
TOXIC_WEIGHT = 5.0
THRESHOLD = 0.7


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every word, neighbour pair and skip pair, repeats included."""
    w = words(texts, lower=True, inside_word=ALPHANUMERIC)
    owner = w.owner()
    found, of = [w.hashes], [owner]
    for gap in (1, 2):
        at = np.flatnonzero(owner[:-gap] == owner[gap:])
        found.append(mix(w.hashes[at] * np.uint64(2 * gap + 1) + w.hashes[at + gap]))
        of.append(owner[at])
    return np.concatenate(of), (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in passes(batch):
            owner, feature = features(b.column("text"))
            pairs = np.unique(owner.astype(np.int64) << FEATURE_BITS | feature)
            cuts = np.searchsorted(pairs, np.arange(1, b.num_rows) << FEATURE_BITS)
            rows = [x.tobytes() for x in np.split((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), cuts)]
            yield pa.RecordBatch.from_arrays([b.column("rank"), b.column("toxic"), pa.array(rows, pa.binary())],
                                             ["rank", "toxic", "features"])


def ftrl(examples: list[tuple[int, np.ndarray]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes over (label, present features); the last one is the bias."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    for _ in range(epochs):
        for label, present in examples:
            at = np.append(present, size - 1)
            zs, ns = z[at], n[at]
            rate = (BETA + np.sqrt(ns)) / ALPHA
            w = np.where(np.abs(zs) <= L1, 0.0, (np.sign(zs) * L1 - zs) / (rate + L2))
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            error *= TOXIC_WEIGHT if label else 1.0
            z[at] = zs + error - (np.sqrt(ns + error * error) - np.sqrt(ns)) / ALPHA * w
            n[at] = ns + error * error
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [(y, np.frombuffer(f, np.int32)) for b in batches
                for y, f in zip(b.column("toxic").to_pylist(), b.column("features").to_pylist())]
    weights = ftrl(examples)
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(weights[at])], ["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """(features, weights) learned from labelled documents, at most ``rows`` of them.

    Labels that are null or belong to no document are left out.  Without any
    label the model is empty and every score is 0.5.
    """
    chosen = (labels.filter("toxic is not null and doc_id is not null")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("rank"))
              .orderBy("rank", "doc_id", "toxic").limit(rows))
    model = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("rank", "toxic", "text")
             .mapInArrow(_training_rows, "rank long, toxic int, features binary")
             .repartition(1).sortWithinPartitions("rank", "features")
             .mapInArrow(_train, "feature int, weight double").toPandas())
    return model["feature"].to_numpy(np.int32), model["weight"].to_numpy()


def scored(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], name: str = "toxicity") -> DataFrame:
    """All columns of ``docs`` and the toxicity, from 0 to 1, as ``name``; a column of that name is replaced.

    Null and empty texts get the score of no feature.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.drop(name).withColumn(name, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[known.value[0]] = known.value[1]
        for batch in batches:
            for b in passes(batch):
                owner, feature = features(b.column("text"))
                hit = np.flatnonzero(weights[feature])
                pairs = np.unique(owner[hit].astype(np.int64) << FEATURE_BITS | feature[hit])
                total = weights[-1] + np.bincount(pairs >> FEATURE_BITS, weights[pairs & ((1 << FEATURE_BITS) - 1)],
                                                  b.num_rows)
                yield b.append_column(name, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30)))))

    return docs.drop(name).mapInArrow(run, schema)
