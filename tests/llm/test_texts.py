"""Operators on single texts and on pairs of texts, against brute force."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelens.llm import chat, decontamination, lines, perplexity, sequence_model, simhash, substrings, toxicity, word_pairs
from tests.llm.conftest import DOCS, invented


def test_removed_strings_are_those_that_start_twice(spark, odd_docs):
    base = invented(7, 400)
    more = [(50, base), (51, invented(8, 90) + base[300:900] + invented(9, 90)), (52, base[:420] + "x" + base[420:]), (53, "ab" * 600)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    starts = Counter(t[k: k + 400] for _, t in rows for k in range(len(t) - 399))
    expected = Counter()
    for doc_id, t in rows:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if starts[t[k: k + 400]] > 1:
                gone[k: k + 400] = True
        expected[doc_id, bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    found = Counter((r.doc_id, bytes(r.kept)) for r in substrings.without_repeated_strings(docs).collect())
    assert found == expected


def test_similar_lines_are_found_like_by_comparing_all(spark):
    base = invented(11, 60).split(" ")
    texts = [" ".join(base), " ".join([*base[:-1], "new"]), " ".join(["new", *base[1:]]), " ".join(base[:30]), invented(12, 60), "one two three four five"]
    texts += [" ".join([*base[k:], *(f"w{k}x{i}" for i in range(k))]) for k in range(1, 25)]  # a chain: each is like its neighbours, few are like the first
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    all_lines = lines.distinct_lines(docs).cache()
    sets = {r.at.doc_id: set(r.shingles) for r in all_lines.collect()}
    expected = sorted({b for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])})
    found = sorted(r.at.doc_id for r in lines.repeated_lines(all_lines).join(all_lines, "id").collect())
    assert found == expected and expected


def test_later_lines_go_and_blank_ones_stay(spark, odd_docs):
    line = "a line of more than five words"
    docs = spark.createDataFrame([(1, f"{line}\n\nYes.\n \nNo.\n{line}", "en", "s", 1), (0, f"Yes.\n\n{line.upper()}", "en", "s", 1)], DOCS)
    left = {r.doc_id: (r.text, r.removed_lines) for r in lines.without_repeated_lines(docs).collect()}
    assert left == {0: (f"Yes.\n\n{line.upper()}", 0), 1: ("\n \nNo.", 3)}
    assert lines.without_repeated_lines(odd_docs).count() == odd_docs.count()
    assert lines.without_repeated_lines(odd_docs.limit(0)).count() == 0


def test_other_lines_with_the_same_hashes_stay(spark):
    texts = [f"the order number is {k}" for k in (388647, 437971)]  # their only shingles have equal 32-bit hashes
    texts += ["ha ha ha ha ha", "Ha ha ha ha ha ha ha"]  # the same set of shingles, in lines of different length
    docs = spark.createDataFrame([(k, t, "en", "s", 1) for k, t in enumerate(texts)], DOCS)
    shingles = {tuple(r.shingles) for r in lines.distinct_lines(docs.filter("doc_id < 2")).collect()}
    assert len(shingles) == 1
    assert [r.text for r in lines.without_repeated_lines(docs).orderBy("doc_id").collect()] == [*texts[:3], ""]


def test_exact_repeats_go_whatever_parts_their_words(spark):
    texts = ["All rights reserved.", "one\ttwo\tthree\tfour\tfive\tsix", "これは空白のない一行です。", "All rights", "one two three four"]
    docs = spark.createDataFrame([(k, t, "en", "s", 1) for k, t in enumerate([*texts, *texts, "all  rights reserved.\r"])], DOCS)
    left = {r.doc_id: (r.text, r.removed_lines) for r in lines.without_repeated_lines(docs).collect()}
    assert left == {k: (texts[k], 0) if k < 5 else ("", 1) for k in range(11)}


def test_fingerprint_classes_match_all_pairs(spark, odd_docs):
    rows = simhash.near_duplicate_classes(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    prints = sorted({r.fp for r in rows})
    root = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                old, new = root[a], root[b]
                root = {p: new if r == old else r for p, r in root.items()}
    members = {p: [r.doc_id for r in rows if root[r.fp] == root[p] and r.doc_id is not None] for p in prints}
    assert all(r.component_id == (min(members[r.fp]) if members[r.fp] else None) for r in rows)


def test_one_row_of_each_class_stays(spark, odd_docs):
    left = simhash.one_of_each_class(odd_docs)
    classes = simhash.near_duplicate_classes(odd_docs.select(F.struct("doc_id", F.xxhash64("text")).alias("doc_id"), "text"))
    assert left.columns == odd_docs.columns
    assert left.count() == classes.select("component_id").distinct().count()


def test_leaks_are_found_with_small_changes_only(spark, odd_docs):
    item = invented(20, 60)
    changed = item.split(" ")
    changed[-1] = "changed"
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(100, f"{invented(21, 90)} {item.upper()}. {invented(22, 90)}", "en", "s", 1), (101, invented(23, 50) + " " + " ".join(changed), "en", "s", 1),
         (102, " ".join(item.split(" ")[:30]) + " " + invented(24, 90), "en", "s", 1)], DOCS))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(docs, benchmark).collect()}
    assert set(found) == {(100, 7), (101, 7)}
    assert found[100, 7].first_word == 90 and found[100, 7].similarity == 1
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2


def test_texts_shorter_than_an_item_are_compared_whole(spark):
    item = invented(25, 39).split(" ")
    texts = [item[:-1], item[1:], item[:33], item[:31], item[:20]]  # 34, 34, 29, 27 and 16 of the item's 35 shingles
    docs = spark.createDataFrame([(k, " ".join(t), "en", "s", 1) for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.n_words, r.similarity) for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {0: (0, 38, 34 / 35), 1: (0, 38, 34 / 35), 2: (0, 33, 29 / 35)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {3, 4}


def test_chat_texts_are_read_back(spark):
    # Control strings and turns made up for the test.
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|end|> <\\|end|> <\\\\|x \\ <"), (1, 2, "assistant", None),
            (2, 0, None, "é😀\n<"), (None, None, "user", ""), (3, 0, "assistant", "\n\n")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    result = chat.digests(messages).collect()
    assert len(result) == 4
    for r in result:
        own = sorted((x for x in rows if x[0] == r.conv_id), key=lambda x: x[1] or 0)
        turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(turns.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_attachments_follow_their_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 78400.0), ("audio", None, "b.wav", 3.0), ("document", None, None, None), ("text", "<|image|>", None, None)]
    messages = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    r = chat.formatted(messages).first()
    assert r.formatted == "<|turn|>user<|text|>see <|image|><|audio|><|document|><\\|image|><|end|><|turn|>assistant<|text|><|end|>"
    assert [tuple(a) for a in r.attachments] == [("image", "a.png", 100), ("audio", "b.wav", 75), ("document", None, 1)]
    assert r.attachment_tokens == 176


def test_texts_that_join_to_a_control_string_are_escaped(spark):
    parts = [("text", "a<", None, None), (None, "|end|>", None, None), ("text", None, None, None), ("image", "unused", None, None), ("text", "</", None, None), ("text", "s>", None, None)]
    messages = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>")
    read = chat.formatted(messages).select(chat.turns_of(F.col("formatted")).alias("turns")).first()
    assert [tuple(t) for t in read.turns] == [("user", "a<|end|><|image|></s>")]


def test_likelihoods(spark, odd_docs):
    part = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))
    rows = odd_docs.select("doc_id", "text", part.alias("h")).collect()
    tokens = [((r.text or "").encode().lower().split() + [None], r.h) for r in rows]
    counts = Counter(t for own, h in tokens if not h for t in own)
    total, distinct = counts.total(), len(counts)
    base = sorted(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own) for own, _ in tokens)
    found = sequence_model.scored(odd_docs, part).collect()
    assert sorted(r.base_score for r in found) == pytest.approx(base)
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)


def test_forward_recursion_equals_the_sum_over_all_paths():
    chance = np.random.default_rng(1)
    share = lambda *shape: (x := chance.uniform(0.1, 1, shape)) / x.sum(axis=-1, keepdims=True)
    model = sequence_model.Model(share(3), share(3, 3), share(3, 5).T)
    text = np.array([0, 4, 2, 2, 1])
    total = 0.0
    for path in np.ndindex(3, 3, 3, 3, 3):
        p = model.start[path[0]] * model.emit[text[0], path[0]]
        for a, b, s in zip(path, path[1:], text[1:]):
            p *= model.move[a, b] * model.emit[s, b]
        total += p
    assert model.log_probability([text])[0] == pytest.approx(math.log(total), rel=1e-5)
    long = chance.integers(0, 5, 2 * sequence_model.PART + 77)
    state, log = model.start.astype(float), 0.0
    for k, s in enumerate(long):
        state = (state if not k else state @ model.move) * model.emit[s]
        log += math.log(state.sum())
        state /= state.sum()
    assert model.log_probability([text, long])[1] == pytest.approx(log, rel=1e-6)


def test_quality_rules_and_band(spark, odd_docs):
    clean = [(k, invented(k, 300), "en", "s", 1) for k in range(200, 260)]
    junk = (999, " ".join(f"{w}{m * 3}" for w, m in zip(invented(99, 300).split(" "), "*&%#$" * 60)), "en", "s", 1)
    rows = {r.doc_id: r for r in perplexity.judged(spark.createDataFrame([*clean, junk], DOCS)).collect()}
    assert not rows[999].kept and not rows[999].base_failed and rows[999].n_symbols == 900
    assert all(rows[k].kept for k in range(200, 260))
    odd = perplexity.judged(odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r.base_failed and not r.kept for r in odd if not (r.n_words or 0))


def test_base_counts_are_those_of_plain_python(spark, odd_docs):
    line = invented(40, 12)
    more = [(70, f"{line}\n{invented(41, 30)} #5 & <b>\n{line}\n \n{line}", "en", "s", 1), (71, "\u00a0 a\u2003b\x0bc\x1cd\r\n" * 9, "en", "s", 1)]
    docs = odd_docs.unionByName(spark.createDataFrame(more, DOCS))
    expected = Counter()
    for r in docs.collect():
        text = r.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(found[k: k + 8]) for k in range(len(found) - 7))
        again = {k + i for k in range(len(found) - 7) if windows[tuple(found[k: k + 8])] > 1 for i in range(8)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[r.doc_id, len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(full) - len(set(full)), len(again)] += 1
    assert Counter(tuple(r) for r in perplexity.judged(docs).select("doc_id", *perplexity.STATISTICS).collect()) == expected


def test_character_scores_do_not_depend_on_other_texts():
    texts = ["12 ab", "3 4 5", "", " x", "x", "xx"]
    owner, codes = perplexity._codes(pa.array(texts))
    for k, text in enumerate(texts):
        assert codes[owner == k].tolist() == perplexity._codes(pa.array([text]))[1].tolist()


def test_word_pairs_are_scored_by_the_counts_of_other_texts(spark, odd_docs, monkeypatch):
    more = [(60 + k, f"{invented(20 + k, 40)} {invented(19, 30)}", "en", "s", 1) for k in range(6)]
    docs = odd_docs.unionByName(spark.createDataFrame(more, DOCS))
    texts = [(r.text or "").encode().lower().split() for r in docs.collect()]
    of_text = [Counter(zip(t, t[1:])) for t in texts]
    total = sum(of_text, Counter())
    cut = [0, *word_pairs.discounts([sum(n == k for n in total.values()) for k in (1, 2, 3, 4)])]
    expected = set()
    for own in of_text:
        others = total - own
        begun, left, ended = Counter(), Counter(), Counter(z for _, z in others)
        for (a, _), n in others.items():
            begun[a] += n
            left[a] += cut[min(n, 3)]
        log = 0.0
        for (a, z), times in own.items():
            p = (ended[z] or cut[1]) / (len(others) + cut[1])
            if begun[a]:
                n = others[a, z]
                p = (n - cut[min(n, 3)] + left[a] * p) / begun[a]
            log += times * math.log(p)
        if own:
            expected.add((own.total(), round(-log / own.total(), 9)))
    for buckets, size in ((1, word_pairs.BLOCK_BYTES), (5, 1)):
        monkeypatch.setattr(word_pairs, "BLOCK_BYTES", size)
        found = word_pairs.log_perplexities(docs, buckets).collect()
        assert {(r.n_pairs, round(r.log_word_perplexity, 9)) for r in found} == expected
        assert len({r.key for r in found}) == len(found)


def test_real_words_in_no_order_are_rejected(spark):
    # Made-up prose, in which each word has few successors, and the same words shuffled.
    chance = np.random.default_rng(5)
    vocabulary = sorted(set(invented(30, 3000).split(" ")))[:300]
    after = chance.integers(0, len(vocabulary), (len(vocabulary), 4))

    def prose() -> list[str]:
        at = [int(chance.integers(len(vocabulary)))]
        while len(at) < 300:
            at.append(int(after[at[-1], chance.integers(4)]))
        return [vocabulary[k] for k in at]

    docs = [(k, " ".join(prose()), "en", "s", 1) for k in range(100)] + [(999, " ".join(chance.permutation(prose())), "en", "s", 1)]
    rows = {r.doc_id: r for r in perplexity.judged(spark.createDataFrame(docs, DOCS)).collect()}
    assert not rows[999].kept and rows[999].lower <= rows[999].perplexity <= rows[999].upper
    assert all(rows[k].kept for k in range(100))


def test_toxic_words_are_learned(spark, odd_docs):
    nasty = lambda k: invented(k, 60) + " vilest " + invented(k + 1, 20)  # a made-up insult
    docs = spark.createDataFrame([(k, nasty(k) if k % 4 == 0 else invented(k, 80), "en", "s", 1) for k in range(400)], DOCS)
    labels = docs.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = toxicity.scored(docs.filter("doc_id >= 300").unionByName(odd_docs), toxicity.train(docs, labels)).collect()
    right = [(r.toxicity > 0.5) == (r.doc_id % 4 == 0) for r in scores if (r.doc_id or 0) >= 300]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r.toxicity <= 1 for r in scores)
    empty = toxicity.train(docs, labels.limit(0))
    assert {r.toxicity for r in toxicity.scored(docs.limit(3), empty).collect()} == {0.5}
