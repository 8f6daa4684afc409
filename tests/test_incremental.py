"""Current postings from all three sources, against a plain walk over every version."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from hirelens.schema import POSTING_COLUMNS
from hirelens.sources.tables import read_posting_refresh
from hirelens.streaming.refresh import dedupe_batch, deduplicated
from tests.conftest import data_dir


def test_repeated_micro_batches_neither_lose_nor_repeat_a_version(spark):
    feed, root = read_posting_refresh(spark, data_dir("odd")), tempfile.mkdtemp(prefix="run-dedupe-")
    middle = feed.agg(F.percentile_approx("feed_offset", 0.5)).first()[0]
    halves = feed.filter(F.col("feed_offset") <= middle), feed.filter(F.col("feed_offset") > middle)
    for half, epoch in ((0, 0), (0, 0), (1, 1), (1, 1)):
        dedupe_batch(halves[half], root, epoch)
    expected: dict[tuple, list] = {}
    for r in feed.orderBy("feed_offset").collect():
        expected.setdefault(tuple(r[c] for c in POSTING_COLUMNS), []).append((r.feed_offset, r.batch_id))
    found = [tuple(r) for r in deduplicated(spark, root).collect()]
    assert sorted(found) == sorted((rows[0][0], *version, rows[0][1], len(rows)) for version, rows in expected.items())
