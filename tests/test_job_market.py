"""Comparisons across categories, titles and words, on rows made for ties, nulls and least sizes."""

from __future__ import annotations

from fractions import Fraction

import pytest

from hirelens.plans.job_market import category_demand, like_for_like_pay, telling_words


def test_a_posting_counts_once_for_each_category_in_its_list(spark):
    rows = [("A & B", 1.0, 10.0), ("B, A", None, 30.0), ("A, A &A", 2.0, None), (" , & ", 5.0, 5.0), (None, 5.0, 5.0), ("b", 3.0, None)]
    found = category_demand(spark.createDataFrame(rows, "job_category_clean string, number_of_positions double, salary_midpoint double"))
    assert {tuple(r) for r in found.collect()} == {("A", 3, 1, 3.0, 20.0), ("B", 2, 0, 1.0, 20.0), ("b", 1, 1, 3.0, None)}


@pytest.mark.parametrize("factor", [1.0, 250.0])
def test_pay_is_compared_within_titles_whatever_the_unit(spark, factor):
    rows = [("LOW", "clerk", 80.0)] * 9 + [("LOW", "chief", 800.0)] + [("HIGH", "clerk", 120.0)] * 9 + [("HIGH", "chief", 1200.0)]
    rows += [("FEW", "clerk", 100.0)] * 9 + [("LOW", "unpaid", 0.0)] * 3 + [("LOW", None, 5.0), (None, "clerk", 100.0), ("LOW", "clerk", None)]
    rows = [(agency, title, pay and pay * factor) for agency, title, pay in rows]
    found = like_for_like_pay(spark.createDataFrame(rows, "agency_clean string, civil_service_title string, salary_midpoint double"))
    assert {(r[0], r[1], r[2], round(r[3], 9)) for r in found.collect()} == {("LOW", 10, 2, 0.8), ("HIGH", 10, 2, 1.2)}


def test_words_are_ranked_by_exact_shares(spark):
    texts = {"IT": ["Java, SQL; java"] * 4 + ["sql"] * 3 + ["Año Élan x1y"] * 3, "HR": ["sql talk"] * 10, "SMALL": ["java"] * 9, None: ["java"], "MUTE": ["12 !", "", None] * 5}
    rows = [(category, text) for category, group in texts.items() for text in group]
    found = telling_words(spark.createDataFrame(rows, "job_category_clean string, preferred_skills string"), most=5)
    counted = {c: [{w.lower() for w in "".join(x if x.isalpha() else " " for x in t).split()} for t in group if t and any(map(str.isalpha, t))]
               for c, group in texts.items() if c}
    every, expected = [words for group in counted.values() for words in group], set()
    for category, group in counted.items():
        if len(group) >= 10:
            share = lambda word, of: Fraction(sum(word in words for words in of), len(of))
            lead = {w: share(w, group) - share(w, every) for w in set().union(*group)}
            best = sorted((w for w in lead if lead[w] > 0), key=lambda w: (-lead[w], w))[:5]
            expected |= {(category, k, w, sum(w in x for x in group), float(share(w, group)), float(share(w, every))) for k, w in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 5
