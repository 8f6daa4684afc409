"""Distributed exact medians against a brute-force median over the same rows."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from hirelens.operators.aggregates import median_by, with_median


def _brute(rows):
    groups: dict = {}
    for key, value in rows:
        groups.setdefault(key, []).append(value)
    return {k: statistics.median(v for v in vs if v is not None)
            for k, vs in groups.items() if any(v is not None for v in vs)}


def _rows():
    rnd = random.Random(11)
    rows = [("hot", float(rnd.randint(0, 400))) for _ in range(3000)]  # one group holds most rows
    rows += [("even", 1.0), ("even", 4.0), ("even", 2.0), ("even", 10.0)]
    rows += [("odd", 3.0), ("odd", 3.0), ("odd", -1.0)]
    rows += [("one", 7.5), ("nulls", None), ("nulls", None), ("mixed", None), ("mixed", 2.0)]
    rows += [(None, 5.0), (None, 6.0), (None, None)]
    rows += [("ties", 9.0)] * 50 + [("ties", 1.0)] * 49
    rows += [(f"g{i}", float(rnd.randint(0, 9))) for i in range(300)]
    return rows


def test_median_by_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r.m for r in median_by(df, ["k"], "v", "m").collect()}
    assert got == _brute(rows)


def test_median_by_spreads_one_hot_group_over_many_tasks(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.random())) for _ in range(5000)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(9)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = median_by(df, ["k"], "v", "m").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got[0].m == statistics.median(v for _, v in rows)


def test_global_median_and_empty_input(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v double")
    assert median_by(df, [], "v", "m").first().m == statistics.median(v for _, v in rows if v is not None)
    empty = df.filter(F.lit(False))
    out = with_median(empty.agg(F.count(F.lit(1)).alias("n")), empty, [], "v", "m").first()
    assert (out.n, out.m) == (0, None)


def test_with_median_keeps_groups_without_values(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v double")
    agg = df.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = {r.k: (r.n, r.m) for r in with_median(agg, df, ["k"], "v", "m").collect()}
    want = _brute(rows)
    assert set(got) == {k for k, _ in rows}
    assert all(got[k][1] == want.get(k) for k in got)
    assert got["nulls"] == (2, None)
