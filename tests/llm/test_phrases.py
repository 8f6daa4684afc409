"""Collocations, against counting every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hirelens.llm.phrases import collocations, frequent_phrases
from tests.llm.conftest import DOCS, invented


def counted(rows) -> dict[str, Counter]:
    found: dict[str, Counter] = defaultdict(Counter)
    for r in rows:
        text = "".join(c.lower() if c.isascii() else c for c in r.text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            found["und" if r.lang is None else r.lang].update(tuple(words[k: k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    return found


def expected(rows, least: int, most: int) -> set[tuple]:
    result = set()
    for lang, n in counted(rows).items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            if not any(100 * b >= 50 * a for q, b in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                score, k = min((1_000_000 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        total = sum(a for p, a in n.items() if len(p) == 1)
        result |= {(lang, rank, p.decode(), -a, left, right, total, -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)}
    return result


def test_phrases_are_those_of_counting_all(spark, odd_docs):
    texts = ["New York, new\tYORK. new york new york!", "new york\nnew york", "É à É à É à", "a a a a a a a", "x  y,x y", " new york"]
    more = spark.createDataFrame([(k, t, lang, "s", 1) for k, t in enumerate(texts * 3) for lang in ("en", None, "und", "")], DOCS)
    docs = odd_docs.unionByName(more).withColumn("phrase", odd_docs["text"]).repartition(5)
    rows = docs.collect()
    for least, most in ((2, 40), (3, 10_000)):
        assert {tuple(r) for r in collocations(docs, least=least, most=most).collect()} == expected(rows, least, most)
    assert collocations(docs.limit(0)).count() == 0


def test_border_failures_open_up_what_the_sample_missed(spark):
    docs = spark.createDataFrame([(k, invented(k % 9, 40), "en", "s", 1) for k in range(60)], DOCS)
    wanted = sorted(n for n in counted(docs.collect())["en"].values() if n >= 5)
    for sampled, bits in ((10_000, 20), (1, 20), (4, 6)):  # an empty sample, a complete one, and a full bit table
        found = frequent_phrases(docs.select("text", "lang", F.lit(7).cast("long").alias("lang_key")), least=5, sampled=sampled, bits=bits).filter("size > 0")
        assert sorted(r.n for r in found.collect()) == wanted
