"""Generic operators: dense rank, histogram, ties-aware modes, slicers, shares, period change, top-k."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelens.operators.frames import (
    apply_slicers, dense_rank_desc, histogram, modes_with_ties, top_k, with_period_change, with_share_of_total,
)


def test_histogram_has_all_bins_and_closes_the_last(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 10, 20, 30, 30, 400000, -5]] + [(None,)], "x double")
    rows = histogram(df, "x", bins=3, lower=0, upper=300000).collect()
    assert [r.bin for r in rows] == [1, 2, 3]
    assert [r.postings for r in rows] == [1, 1, 3]
    assert rows[0].bin_start == 0.0 and rows[-1].bin_end == 30.0
    assert sum(r.postings for r in rows) == 5


def test_histogram_single_value_and_empty(spark):
    one = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    rows = histogram(one, "x", bins=30).collect()
    assert len(rows) == 30 and rows[0].bin_start == 6.5 and rows[-1].bin_end == 7.5
    assert sum(r.postings for r in rows) == 2
    empty = spark.createDataFrame([(None,)], "x double")
    assert histogram(empty, "x", bins=30).count() == 0


def test_modes_keep_every_tie_in_code_point_order(spark):
    counts = spark.createDataFrame(
        [("A", "b", 3), ("A", "a", 3), ("A", "c", 1), ("B", None, 2), ("B", "Z", 2), ("C", "é", 1)],
        "g string, v string, n long")
    got = {r.g: (r.top, r.n) for r in modes_with_ties(counts, ["g"], "v", "n", "top", null_as="").collect()}
    assert got == {"A": ("a, b", 3), "B": (", Z", 2), "C": ("é", 1)}


def test_slicers_filter_only_set_columns_and_never_match_null(spark):
    df = spark.createDataFrame([("x", 2025), ("y", 2025), (None, 2025), ("x", 2024)], "a string, y int")
    assert apply_slicers(df, {"a": ["x"], "y": [2025]}).count() == 1
    assert apply_slicers(df, {"a": None}).count() == 4
    assert apply_slicers(df, {}).count() == 4
    assert apply_slicers(df, {"a": ["x", "y"]}).count() == 3


def test_share_and_period_change(spark):
    df = spark.createDataFrame([("2025-01", 10), ("2025-03", 5), ("2025-04", 0), ("2025-05", 4)], "m string, n long")
    got = [(r.prior_month, r.mom_pct) for r in with_period_change(df, "m", "n").orderBy("m").collect()]
    assert got == [(None, None), (10, -50.0), (5, -100.0), (0, None)]
    shares = {r.m: r.pct for r in with_share_of_total(df, "n").collect()}
    assert shares == {"2025-01": 52.6, "2025-03": 26.3, "2025-04": 0.0, "2025-05": 21.1}


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 3), (None, 2)], "k string, n long")
    got = [r.k for r in top_k(df, 3, [F.desc("n"), F.asc_nulls_first("k")]).collect()]
    assert got == ["c", None, "a"]


def test_dense_rank_desc_matches_window_rank_with_nulls_last(spark):
    rows = [(i, float(v) if v is not None else None)
            for i, v in enumerate([5, 3, 5, None, 1, 3, 9, None, 0, 9, 7, 2, 2, 8])]
    df = spark.createDataFrame(rows, "id long, v double").repartition(4)
    got = {r.id: r.rank for r in dense_rank_desc(df, "v", "rank").collect()}
    values = sorted({v for _, v in rows if v is not None}, reverse=True)
    want = {i: (values.index(v) + 1 if v is not None else len(values) + 1) for i, v in rows}
    assert got == want


def test_dense_rank_desc_all_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v double")
    assert [r.rank for r in dense_rank_desc(df, "v", "rank").collect()] == [1, 1]


def test_dense_rank_of_values_that_change_when_worked_out_again(spark):
    import random

    value = F.udf(lambda k: k + random.random() / 2, "double").asNondeterministic()
    rows = dense_rank_desc(spark.range(40).withColumn("x", value("id")), "x", "r").collect()
    assert [r.r for r in sorted(rows, key=lambda r: -r.x)] == list(range(1, 41))
