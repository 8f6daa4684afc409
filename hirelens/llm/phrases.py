"""Collocations: phrases whose words occur together far more often than apart.

All phrases that occur ``LEAST`` times or more are found by sampling, in
Toivonen's way.  A sample of the texts proposes words and phrases.  A pass over
all texts then counts, exactly, what was proposed and its negative border: every
word or phrase that was not proposed though all its parts were.  A part of a
frequent phrase is frequent, so if the border holds nothing frequent, nothing
was missed.  Where it does, that is proposed too, and a further pass counts what
this opens up, until the border holds.

Tasks test whether a part was proposed with a bit table of fixed size.  Two
phrases that share a bit only make it count a few phrases more, so counts are
exact at every size of the corpus, and what is sent to the tasks does not grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import stored
from hirelens.llm.text import NOT_SPACE, bytes_of, mix, passes, words

LONGEST = 3
#: Phrases that occur less often are left out.
LEAST = 10
#: Phrases for each language.
MOST = 2000
#: A phrase goes if a longer one holds it in this percentage of its occurrences or more.
COVERED_PERCENT = 50
#: One document in so many is read for the proposals.
SAMPLED = 16
SCALE = 1_000_000

#: Occurrences in the sample that make a word or phrase a proposal.
PROPOSED_FROM = 2
#: Proposals are kept in so many bits (as a power of two).
PROPOSAL_BITS = 27
#: Hashes that a task gathers before it counts them.
GATHERED = 2_000_000
#: Parts of one ranking that are cut to ``MOST`` before they meet.
RANK_PARTS = 64

_BREAK = b".,;:!?\n\v\f\r"
_BREAKS = np.zeros(256, bool)
_BREAKS[[*_BREAK]] = True
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The texts cut at punctuation and line ends, each piece with its text's language."""
    data, bounds = bytes_of(batch.column("text"))
    cuts = np.union1d(np.flatnonzero(_BREAKS[data]) + 1, bounds)
    text = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data)))
    owner = pa.array(np.searchsorted(bounds, cuts[:-1], "right") - 1)
    return pa.RecordBatch.from_arrays([text, *(batch.column(c).take(owner) for c in ("lang", "lang_key"))], ["text", "lang", "lang_key"])


class Runs:
    """Hashes of all runs of one to ``longest`` words in some pieces; equal phrases of two languages differ."""

    def __init__(self, batch: pa.RecordBatch, longest: int):
        w = words(batch.column("text"), lower=True, inside_word=NOT_SPACE & ~_BREAKS)
        self.first, self.piece = w.first, w.owner()
        self.lang = batch.column("lang_key").to_numpy(zero_copy_only=False)[self.piece]
        self.hashes = [mix(w.hashes ^ self.lang.view(np.uint64))]  # entry k: of the k + 1 words from each place on
        self.whole = [np.ones(len(w.hashes), bool)]  # whether they lie in one piece
        for k in range(1, longest):
            self.hashes.append(mix(self.hashes[-1][:-1] * _FACTOR + w.hashes[k:]))
            self.whole.append(self.piece[:-k] == self.piece[k:])

    def with_parts_in(self, table: np.ndarray, k: int) -> np.ndarray:
        """Whether the runs of k + 1 words have both runs of k words in the table."""
        part = in_table(table, self.hashes[k - 1])
        return part[:-1] & part[1:]


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(58 - int(len(table)).bit_length() + 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_table(phrases: DataFrame, bits: int) -> np.ndarray:
    """A table of 2 ** ``bits`` bits with one set for each ``phrase``; Spark sets them, the driver gets the table."""
    at = F.shiftrightunsigned("phrase", 64 - bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    rows = phrases.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bit).alias("set")).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[rows["word"].to_numpy()] = rows["set"].to_numpy().view(np.uint64)
    return table


def phrase_counts(docs: DataFrame, longest: int, tables: list[np.ndarray]) -> DataFrame:
    """(phrase, size, n) of the phrases that the last of the ``tables`` opens up.

    These are the phrases with all their parts in the last table and not in one
    before it, where they were counted already.  Without tables it is all
    phrases.  The first pass also counts words, and each language's words
    together: with its key as the phrase and size 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = sent.value
        held: list[list[np.ndarray]] = [[] for _ in range(longest + 1)]

        def counted() -> Iterator[pa.RecordBatch]:
            for size, parts in enumerate(held):
                if parts:
                    phrase, n = np.unique(np.concatenate(parts), return_counts=True)
                    parts.clear()
                    yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(np.full(len(n), size, np.int32)), pa.array(n)], ["phrase", "size", "n"])

        for batch in batches:
            for b in (b for part in passes(batch) for b in passes(pieces(part))):
                runs = Runs(b, longest)
                if len(tables) < 2:
                    held[0].append(runs.lang.view(np.uint64))
                    held[1].append(runs.hashes[0])
                for k in range(1, longest):
                    take = runs.whole[k]
                    if tables:
                        take = take & runs.with_parts_in(tables[-1], k)
                    for before in tables[:-1]:
                        take &= ~runs.with_parts_in(before, k)
                    held[k + 1].append(runs.hashes[k][take])
                if sum(len(x) for parts in held for x in parts) >= GATHERED:
                    yield from counted()
        yield from counted()

    rows = docs.mapInArrow(run, "phrase long, size int, n long").repartition("phrase")  # counted in each task already
    return rows.groupBy("phrase").agg(F.first("size").alias("size"), F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, sampled: int = SAMPLED, bits: int = PROPOSAL_BITS) -> DataFrame:
    """(phrase, size, n) of every word and phrase that occurs ``least`` times, and of each language (size 0)."""
    parts = lambda counts: counts.filter(F.col("size").between(1, longest - 1))
    proposed = phrase_counts(docs.sample(1 / sampled, 0), longest, []).filter(F.col("n") >= PROPOSED_FROM)
    tables, found = [bit_table(parts(proposed), bits)], None
    while True:
        new = stored(phrase_counts(docs, longest, tables).filter(F.col("n") >= least), "frequent-phrases")
        found = new if found is None else found.unionByName(new)
        frequent = bit_table(parts(found), bits)
        if not (frequent & ~tables[-1]).any():  # the border holds
            return found
        tables.append(frequent)


def described(docs: DataFrame, phrases: DataFrame, longest: int = LONGEST, sampled: int = SAMPLED) -> DataFrame:
    """(phrase, lang, text, parts) of ``phrases``; ``parts`` holds, cut by cut, the phrase before it and the one behind.

    Each task sends every phrase that it sees.  The most frequent ones, which all
    tasks would send, are read from a sample first, and all documents are asked
    for the others only.
    """
    common = stored(_seen_in(docs.sample(1 / sampled, 1), phrases, longest), "common-phrases")
    others = phrases.join(common, "phrase", "left_anti").select("phrase")
    return common.unionByName(_seen_in(docs, others, longest).join(others, "phrase", "left_semi"))


def _seen_in(docs: DataFrame, phrases: DataFrame, longest: int, bits: int = PROPOSAL_BITS) -> DataFrame:
    """The descriptions of the ``phrases`` that occur in ``docs``, with those of a few others that share their bits."""
    sent = docs.sparkSession.sparkContext.broadcast(bit_table(phrases, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.zeros(0, np.uint64) for _ in range(longest)]
        for batch in batches:
            for b in (b for part in passes(batch) for b in passes(pieces(part))):
                runs = Runs(b, longest)
                for k in range(1, longest):
                    at = np.flatnonzero(runs.whole[k] & in_table(sent.value, runs.hashes[k]))
                    new, first = np.unique(runs.hashes[k][at], return_index=True)
                    fresh = ~np.isin(new, seen[k], assume_unique=True)
                    if not fresh.any():
                        continue
                    seen[k] = np.r_[seen[k], new[fresh]]
                    at = np.sort(at[first[fresh]])
                    cuts = [x for cut in range(1, k + 1) for x in (runs.hashes[cut - 1][at], runs.hashes[k - cut][at + cut])]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(runs.hashes[k][at].view(np.int64)), b.column("lang").take(pa.array(runs.piece[at])), pa.array(_texts(b, runs, at, k + 1)),
                        pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * len(cuts), np.stack(cuts, 1).ravel().view(np.int64)),
                    ], ["phrase", "lang", "text", "parts"])

    rows = docs.mapInArrow(run, "phrase long, lang string, text string, parts array<long>")
    return rows.groupBy("phrase").agg(*(F.first(c).alias(c) for c in ("lang", "text", "parts")))


def _texts(batch: pa.RecordBatch, runs: Runs, places: np.ndarray, size: int) -> list[str]:
    """The words of the runs that begin at ``places``, which ascend, with single spaces."""
    texts, last, split = [], -1, []
    for place, piece in zip(places.tolist(), runs.piece[places].tolist()):
        if piece != last:
            last, split = piece, batch.column("text")[piece].as_py().encode().lower().rstrip(_BREAK).split()
        k = place - int(runs.first[piece])
        texts.append(b" ".join(split[k: k + size]).decode())
    return texts


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, most: int = MOST, covered_percent: int = COVERED_PERCENT,
                 sampled: int = SAMPLED) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words in each language, from rank 1.

    Texts are lower-cased (A-Z), cut at punctuation and line ends, and split at
    spaces and tabs; phrases lie within one piece.  A phrase that occurs a times
    is cut in two where that makes its score lowest: a * a / (l * r), in
    millionths rounded down, if its parts occur l and r times.  Ties go to the
    more frequent phrase, then to the smaller in UTF-8 order.

    A phrase is left out if a longer one covers ``covered_percent`` of its
    occurrences.  Null texts have no words, texts without a language count as
    ``und``, and repeated rows count each time.  ``n`` is the number of words in
    the language.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).withColumn("lang_key", F.xxhash64("lang"))
    found = frequent_phrases(docs, longest, least, sampled)
    phrases = found.filter("size > 1").select("phrase", "size", F.col("n").alias("a"))
    known = stored(phrases.join(described(docs, phrases, longest, sampled), "phrase"), "phrases")

    count = lambda column, n: found.select(F.col("phrase").alias(column), F.col("n").alias(n))
    cut = known.select("phrase", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("phrase", "a", "k", F.get("parts", 2 * F.col("k") - 2).alias("left"), F.get("parts", 2 * F.col("k") - 1).alias("right"))
    wide = "cast({} as decimal(38, 0))".format
    score = F.expr(f"({wide('a')} * {wide('a')} * {SCALE}) div ({wide('l')} * {wide('r')})")
    lowest = (cut.join(count("left", "l"), "left").join(count("right", "r"), "right")
              .groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("phrase", "cut.score", "cut.l", "cut.r"))

    ends = F.array(F.get("parts", F.lit(1)), F.get("parts", 2 * F.col("size") - 4))  # all words but the first, all but the last
    covers = known.filter("size > 2").select(F.explode(ends).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("covered"))
    left = (known.join(covers, "phrase", "left").filter(F.coalesce(100 * F.col("covered") < covered_percent * F.col("a"), F.lit(True)))
            .join(lowest, "phrase").select("lang", F.col("text").alias("phrase"), "a", "l", "r", "score", F.pmod("phrase", F.lit(RANK_PARTS)).alias("part")))

    order = (F.col("score").desc(), F.col("a").desc(), "phrase")
    best = lambda rows, *key: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).filter(F.col("rank") <= most)
    words_of = found.filter("size = 0").select(F.col("phrase").alias("lang_key"), "n")
    top = best(best(left, "lang", "part"), "lang").withColumn("lang_key", F.xxhash64("lang"))
    return top.join(words_of, "lang_key").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
