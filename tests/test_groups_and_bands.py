"""Near-duplicate groups against a union-find over the same links; band predictions' accuracy law."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from hirelens.operators.components import connected_components
from hirelens.plans.bands import train_and_predict
from hirelens.plans.cleaning import load_clean
from hirelens.functions import BAND_LABELS
from tests.conftest import data_dir


def _find(parent, x):
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def brute_force_groups(rows):
    """Union-find over keys, linking every pair of rows that share a link value."""
    keys = sorted({r["posting_key"] for r in rows if r["posting_key"] is not None})
    parent = {k: k for k in keys}
    first_by_link = {}
    for r in rows:
        k = r["posting_key"]
        if k is None:
            continue
        links = [("j", r["job_id"])]
        if r["agency_clean"] is not None:
            links.append(("d", r["agency_clean"], (r["business_title"] or "").lower() if r["business_title"] is not None else None,
                          r["salary_range_from"], r["salary_range_to"],
                          r["salary_frequency"].lower() if r["salary_frequency"] is not None else None))
        for link in links:
            if link in first_by_link:
                a, b = _find(parent, k), _find(parent, first_by_link[link])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_by_link[link] = k
    comps = {}
    for k in keys:
        comps.setdefault(_find(parent, k), []).append(k)
    out = {}
    for members in comps.values():
        for k in members:
            out[k] = (min(members), len(members))
    return out


def test_components_follow_long_chains(spark):
    # A chain a-b-c-...: each group links two neighbours, so labels must travel far.
    n = 40
    edges = [(f"k{i:03d}", f"g{i}") for i in range(n)] + [(f"k{i + 1:03d}", f"g{i}") for i in range(n)]
    edges.append(("lonely", "solo"))
    df = spark.createDataFrame(edges, "node string, group string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got["lonely"] == "lonely"
    assert {got[f"k{i:03d}"] for i in range(n + 1)} == {"k000"}


def test_band_classifier_beats_majority_by_ten_points(spark):
    clean = load_clean(spark, data_dir("sf0.01"))
    preds, report = train_and_predict(clean)
    assert report["held_out_accuracy"] >= report["most_common_band_share"] + 0.10, json.dumps(report)
    rows = preds.collect()
    unlabelled = clean.filter(F.col("salary_band").isNull()).count()
    assert len(rows) == unlabelled
    assert {r["predicted_band"] for r in rows} <= set(BAND_LABELS)


def test_components_match_union_find_on_scrambled_chains_and_stars(spark):
    import random

    rnd = random.Random(5)
    names = [f"n{i:04d}" for i in range(600)]
    rnd.shuffle(names)
    edges = [(names[i], f"c{i}") for i in range(299)] + [(names[i + 1], f"c{i}") for i in range(299)]
    edges += [(names[i], "hub") for i in range(300, 500)]  # one group holding a third of the nodes
    edges += [(names[i], f"pair{i // 2}") for i in range(500, 580)]
    edges += [(names[i], f"solo{i}") for i in range(580, 600)]
    parent = {n: n for n, _ in edges}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, g in edges:
        if g in first:
            a, b = find(n), find(first[g])
            parent[max(a, b)] = min(a, b)
        else:
            first[g] = n
    want = {n: find(n) for n in parent}
    df = spark.createDataFrame(edges, "node string, group string").repartition(5)
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == want
