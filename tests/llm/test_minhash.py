"""Near-duplicate classes by shingle overlap, against comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter

from hirelens.llm import minhash
from hirelens.llm.minhash import near_duplicate_classes
from tests.llm.conftest import DOCS, invented


def expected(rows) -> Counter:
    sets = []
    for r in rows:
        words = (r.text or "").encode().lower().split()
        sets.append({tuple(words[k: k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    reach = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((reach[a], reach[b]))
                reach = [low if k == high else k for k in reach]
    ids = [[r.doc_id for r, other in zip(rows, reach) if other == k and r.doc_id is not None] for k in reach]
    return Counter((r.doc_id, len(s), min(own, default=None)) for r, s, own in zip(rows, sets, ids))


def test_classes_are_those_of_comparing_all(spark, odd_docs):
    chance, base = random.Random(3), invented(21, 200).split(" ")
    texts = ["two words", "TWO  words", "two", "words two"]
    for k in range(60):  # near copies, some on either side of the limit
        words = list(base)
        for _ in range(k % 9):
            words[chance.randrange(len(words))] = f"new{chance.random()}"
        texts.append(" ".join(words))
    texts += [" ".join([*base[k:], *(f"w{k}x{i}" for i in range(k))]) for k in range(0, 150, 8)]  # a chain
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + k, t, "en", "s", 1) for k, t in enumerate(texts)], DOCS))
    docs = docs.withColumn("node", docs["text"]).repartition(5)
    found = Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_classes(docs).collect())
    want = expected(docs.collect())
    assert {k: n for k, n in found.items() if k[1]} == {k: n for k, n in want.items() if k[1]}
    assert sorted((r[0] is None, r[0] or 0, n) for r, n in found.items() if not r[1]) == sorted((r[0] is None, r[0] or 0, n) for r, n in want.items() if not r[1])
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_copies_changed_too_much_are_not_all_compared(spark, monkeypatch):
    compared = []
    confirmed = minhash.confirmed
    monkeypatch.setattr(minhash, "confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    copies = 20
    texts = []
    for k in range(copies):  # made up: no two have a changed shingle in common, and any two are similar to 83 percent
        words = [f"w{i}" for i in range(1200)]
        for i in range(18):
            words[3 * (k + copies * i)] = f"new{k}x{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(k, t, "en", "s", 1) for k, t in enumerate(texts)], DOCS)
    assert sorted(r.component_id for r in near_duplicate_classes(docs).collect()) == list(range(copies))
    assert sum(compared) < 3 * copies


def test_links_of_a_large_class_are_thinned_out(spark):
    chance, ids = random.Random(4), list(range(200))
    chance.shuffle(ids)
    pairs = [(a, b) for part in (ids[:40], ids[40:70]) for a in part for b in part if a < b]  # all to all
    pairs += [(ids[k], ids[k + 1]) for k in range(100, 199)]  # a chain
    links = minhash.fewer_links(spark.createDataFrame(pairs, "hub long, node long")).collect()
    assert len(links) < 2 * len(ids)

    def classes(links) -> set[frozenset[int]]:
        own = {k: {k} for k in ids}
        for a, b in links:
            if own[a] is not own[b]:
                own[a] |= own[b]
                own.update(dict.fromkeys(own[b], own[a]))
        return {frozenset(x) for x in own.values()}

    assert classes(links) == classes(pairs)
