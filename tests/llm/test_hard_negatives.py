"""Hard negatives, against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums

VECTORS = "vec_id long, embedding array<double>, label int, scores string"


def test_lookups_give_inner_products():
    chance = np.random.default_rng(1)
    for dim, most in ((0, 5), (1, 1), (8, 100), (13, 3), (64, 300), (20, 2**25)):
        rows, anchors = chance.integers(-most, most + 1, (50, dim)), chance.integers(-most, most + 1, (7, dim))
        planes = bit_planes(rows)
        assert (scores(planes, subset_sums(anchors, len(planes))) == rows @ anchors.T).all()


def test_negatives_are_those_of_comparing_all_and_odd_rows_take_no_part(spark):
    chance = np.random.default_rng(2)
    rows = [(k, [float(x) for x in chance.integers(-2, 4, 5)], k % 3, "own column") for k in range(120)]
    odd = [(200, None, 1, ""), (201, [1.0, None, 1.0, 1.0, 1.0], 1, ""), (202, [float("nan")] * 5, 1, ""), (203, [float("inf")] * 5, 1, ""),
           (204, [1.0] * 5, None, ""), (None, [1.0] * 5, 1, ""), (205, [1e300] * 5, 1, ""), (206, [9.0] * 4, 1, ""), (210, [], 1, None), rows[0], rows[7]]
    found = hard_negatives(spark.createDataFrame(rows + odd, VECTORS).repartition(7), F.col("vec_id") % 10 == 0, scale=1, positives=3, negatives=2)
    values, expected = np.array([r[1] for r in rows], int), set()
    for a in range(0, 120, 10):
        s = values @ values[a]
        order = np.lexsort((np.arange(120), -s))
        for p in [k for k in order if k % 3 == a % 3 and k != a][:3]:
            fits = [k for k in order if k % 3 != a % 3 and 80 * s[p] <= 100 * s[k] <= 100 * s[p]]
            expected |= {(a, p, rank, k, s[p], s[k]) for rank, k in enumerate(fits[:2], 1)}
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


@pytest.mark.parametrize("kept", ["false", "vec_id = 1"])
def test_no_anchors_or_no_partners_give_no_rows(spark, kept):
    rows = spark.createDataFrame([(1, [1.0], 1, "")], VECTORS)
    assert hard_negatives(rows.filter(kept), F.lit(True)).count() == 0
