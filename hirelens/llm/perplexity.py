"""Quality rules: simple counts first, then the perplexities of characters and of words.

The character model is a modified Kneser-Ney model of order 4 over the lower-cased bytes
of the texts, folded to 64 symbols.  Spark counts the n-grams of all documents;
there are 64 ** 4 of them at most, whatever the size of the corpus, so that the
finished model always fits a broadcast: one sorted array of n-gram codes with
their log probabilities for each order.

Per language, log perplexities spread around a median, more widely for short
texts.  Documents outside the band around it, too surprising or too
predictable, are rejected.  So are documents whose words follow each other in too
surprising an order, such as tables of real words.  Predictable words are no
fault: they are mostly those of texts that occur several times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from hirelens.llm.storage import stored
from hirelens.llm.text import NOT_SPACE, bytes_of, passes, shingles, words
from hirelens.llm.word_pairs import discounts, log_perplexities, text_key

ORDER = 4
SYMBOL_BITS = 6
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS_COUNTED = "#*$%&|<>"
#: Width of a band in robust standard deviations, and its least width in nats per symbol.
BAND_DEVIATIONS = 5.0
LEAST_WIDTH = 0.12
#: A text of n symbols may lie this much over the root of n further out.
SHORT_TEXT_WIDTH = 4.0
#: The same for words, where the deviation is that of the upper half: repeated texts widen the lower one.
WORD_DEVIATIONS = 2.5
#: Symbols of text for each bucket of word pairs.
BUCKET_SYMBOLS = 1 << 24

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _fold() -> np.ndarray:
    """Symbol of each byte: 0 white space, 1 digits, 2-27 letters, 28-39 punctuation, 40-63 the bytes of other characters."""
    fold = np.zeros(256, np.int64)
    fold[33:128] = 28 + np.arange(33, 128) % 12
    fold[48:58] = 1
    fold[65:91] = fold[97:123] = np.arange(2, 28)
    fold[128:] = 40 + np.arange(128) % 24
    return fold


_FOLD = _fold()
#: Symbols that count each time: letters and the bytes of other characters.
_RUNS = np.r_[np.zeros(2, bool), np.ones(26, bool), np.zeros(12, bool), np.ones(24, bool)]

_COUNTED = np.isin(np.arange(256), list(SYMBOLS_COUNTED.encode()))


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, code) of the n-gram that ends at each symbol; texts begin after ORDER - 1 spaces."""
    data, bounds = bytes_of(texts)
    symbols = _FOLD[data]
    before = np.r_[0, symbols[:-1]]
    before[bounds[:-1][bounds[:-1] < len(data)]] = 0
    keep = (symbols != before) | _RUNS[symbols]  # a run of spaces, digits or one mark counts once
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[keep]
    symbols = symbols[keep]
    first = np.cumsum(np.bincount(owner, minlength=len(bounds) - 1)) - np.bincount(owner, minlength=len(bounds) - 1)
    place = np.arange(len(owner)) - first[owner]
    code = symbols.copy()
    for back in range(1, ORDER):
        code[back:] |= np.where(place[back:] >= back, symbols[:-back], 0) << (SYMBOL_BITS * back)
    return owner, code


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(code, n) of every n-gram of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for b in passes(batch):
                new, n = np.unique(_codes(b.column("text"))[1].astype(np.int32), return_counts=True)
                codes, at = np.unique(np.concatenate([codes, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(codes)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    return docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order from 1: sorted codes, log probabilities, and log weights left to the order below for each context.

    Lower orders count the distinct symbols that an n-gram follows.  Discounts
    for counts of one, two and more come from the counts of counts.
    """
    levels, size = [], ORDER
    codes = codes.astype(np.int64)
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order].astype(float)
    while size:
        levels.append((codes, counts))
        size -= 1
        codes, counts = np.unique(codes & ((1 << SYMBOL_BITS * size) - 1), return_counts=True)
        counts = counts.astype(float)
    model, below = [], np.zeros(1)
    for k, (codes, counts) in enumerate(reversed(levels)):
        cut = discounts([np.count_nonzero(counts == c) for c in (1, 2, 3, 4)])
        context, at = np.unique(codes >> SYMBOL_BITS, return_inverse=True)
        off = cut[np.clip(counts, 1, 3).astype(int) - 1]
        total = np.bincount(at, counts)
        left = np.bincount(at, off) / total
        if k:
            lower = below[np.searchsorted(model[-1][0], codes & ((1 << SYMBOL_BITS * k) - 1))]
        else:
            lower = np.full(len(codes), 2.0 ** -SYMBOL_BITS)
        below = np.maximum(counts - off, 0) / total[at] + left[at] * lower
        model.append((codes, np.log(below), np.stack([context, np.log(left)])))
    return model


def _direct(model: list) -> np.ndarray:
    """Log probabilities of the longest n-grams by code, for quick access; NaN for those that the model lacks."""
    table = np.full(1 << SYMBOL_BITS * ORDER, np.nan, np.float32)
    if model:
        table[model[-1][0]] = model[-1][1]
    return table


def _log_probability(model: list, direct: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Natural log probability of the last symbol of each n-gram."""
    result = direct[codes].astype(float)
    rest = np.flatnonzero(np.isnan(result))
    result[rest] = 0
    for k in range(len(model) - 1, -1, -1):
        keys, logs, (contexts, left) = model[k]
        own = codes[rest] & ((1 << SYMBOL_BITS * (k + 1)) - 1)
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        found = keys[at] == own
        result[rest[found]] += logs[at[found]]
        rest, own = rest[~found], own[~found] >> SYMBOL_BITS
        if not len(rest):
            return result
        at = np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)
        result[rest] += np.where(contexts[at] == own, left[at], 0.0)
    result[rest] -= SYMBOL_BITS * np.log(2)
    return result


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text."""
    return np.diff(np.r_[0, np.cumsum(values, dtype=np.int64)][bounds])


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    data, bounds = bytes_of(texts)
    w = words(texts)
    chars = _sums(NOT_SPACE[data] & ((data & 0xC0) != 0x80), bounds)
    symbols = _sums(_COUNTED[data], bounds)
    lines = []
    for text in pc.fill_null(texts, "").to_pylist():
        full = [x for x in text.encode().split(b"\n") if x.strip()]  # strip() without arguments: the same white space
        lines.append(len(full) - len(set(full)))
    h, at = shingles(w, REPEAT_WINDOW)
    owner = w.owner()
    h = h ^ (owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(h)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(owner) + 1, np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, h), len(twice) - 1)
        at = at[twice[place] == h]
        covered[at] += 1
        covered[at + REPEAT_WINDOW] -= 1
    repeated = _sums(np.cumsum(covered[:-1]) > 0, w.first)
    return [w.counts(), chars, symbols, np.array(lines, np.int64), repeated]


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, word and line statistics, ``symbols``, ``log_perplexity`` and ``log_word_perplexity`` of every document."""
    table = count_ngrams(docs).toPandas()  # at most 64 ** ORDER rows
    model = kneser_ney(table["code"].to_numpy(), table["n"].to_numpy()) if len(table) else []
    known = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType(docs.select("doc_id", F.col("lang").cast("string")).schema.fields)
    for name in [*STATISTICS, "symbols"]:
        schema = schema.add(name, LongType())
    schema = schema.add("log_perplexity", DoubleType()).add("key", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        direct = _direct(known.value)
        for batch in batches:
            for b in passes(batch):
                texts = b.column("text")
                owner, codes = _codes(texts)
                length = np.bincount(owner, minlength=b.num_rows)
                total = np.bincount(owner, _log_probability(known.value, direct, codes), b.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id"), b.column("lang"), *map(pa.array, _statistics(texts)), pa.array(length),
                     pa.array(-total / np.maximum(length, 1)), b.column("key")], names=schema.names)

    rows = docs.select("doc_id", F.col("lang").cast("string"), "text", text_key().alias("key")).mapInArrow(run, schema)
    pairs = log_perplexities(docs, 1 + int(table["n"].sum()) // BUCKET_SYMBOLS)
    return rows.join(pairs, "key", "left").drop("key")


def judged(docs: DataFrame) -> DataFrame:
    """``measured`` with the language's band, ``base_failed`` and ``kept``.

    Null and empty texts have no words and fail the base rules; a null language
    is a language of its own.  One without a document that passes them has no band
    and rejects nothing further.
    """
    rows = stored(measured(docs), "perplexity").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    middle = (rows.filter(~F.col("base_failed")).groupBy("lang")
              .agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q"),
                   F.percentile_approx("log_word_perplexity", [0.5, 0.75], 10_000).alias("w"))
              .select(F.col("lang").alias("of"), F.col("q")[1].alias("middle"),
                      F.greatest(F.lit(LEAST_WIDTH), BAND_DEVIATIONS * (F.col("q")[2] - F.col("q")[0]) / 1.349).alias("width"),
                      (F.col("w")[0] + F.greatest(F.lit(LEAST_WIDTH), WORD_DEVIATIONS * (F.col("w")[1] - F.col("w")[0]) / 0.6745)).alias("most")))
    width = F.col("width") + SHORT_TEXT_WIDTH / F.sqrt(F.greatest("symbols", F.lit(1)))
    banded = (rows.join(middle, F.col("lang").eqNullSafe(F.col("of")), "left").drop("of")
              .withColumn("lower", F.exp(F.col("middle") - width)).withColumn("upper", F.exp(F.col("middle") + width))
              .withColumn("perplexity", F.exp("log_perplexity"))
              .withColumn("word_perplexity", F.exp("log_word_perplexity"))
              .withColumn("word_upper", F.exp(F.col("most") + SHORT_TEXT_WIDTH / F.sqrt("n_pairs"))))
    inside = F.coalesce(F.col("perplexity").between(F.col("lower"), F.col("upper")), F.lit(True))
    usual = F.coalesce(F.col("word_perplexity") <= F.col("word_upper"), F.lit(True))
    return banded.withColumn("kept", ~F.col("base_failed") & inside & usual).drop("middle", "width", "most", "n_pairs")
