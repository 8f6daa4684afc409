"""The balanced per-key scan equals the plain window, also for a hot key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens.operators.sequences import scan_by_key


def test_scan_by_key_equals_windows_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 200)}"
        value = None if rnd.random() < 0.1 else rnd.randint(0, 1000)
        rows.append((key, i * 7 % 5003, value))
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t): (r.prev_rows, r.prev_max, r.next_order)
           for r in scan_by_key(df, "k", "t", "v", partitions=8).collect()}
    before = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want_df = df.select("k", "t", F.count(F.lit(1)).over(before).alias("a"), F.max("v").over(before).alias("b"),
                        F.lead("t").over(Window.partitionBy("k").orderBy("t")).alias("c"))
    want = {(r.k, r.t): (r.a, r.b, r.c) for r in want_df.collect()}
    assert got == want
