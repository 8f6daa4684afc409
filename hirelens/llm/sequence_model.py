"""Log probabilities of whole texts under a word count model and a hidden Markov model.

Spark counts the words of all training texts.  The most frequent words are
symbols of the Markov model; the others share one symbol and are told apart by
their counts, so that the model has a bounded size and still gives every text a
probability.  Each round of Baum-Welch sums the expected counts of all training
texts over the partitions.  Scores come from the scaled forward recursion, over
whole texts and exactly.

Counts of words too rare for the table that goes to every task are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from hirelens.llm.storage import stored
from hirelens.llm.text import passes, words

STATES = 8
#: Symbols of the Markov model: the end of a text, all rarer words, and the most frequent words.
SYMBOLS = 1 << 15
END, RARE = 0, 1
#: Words whose counts every task knows; the symbols are the first of them.
KNOWN_WORDS = 1 << 18
ROUNDS = 4
#: Training cuts texts into stretches of so many tokens; scoring works on long texts in such parts, without loss.
STRETCH, PART = 256, 4096
#: Symbols whose neighbours are counted for the starting point, and steps on these counts.
PAIR_SYMBOLS, PAIR_STEPS = 512, 80
END_HASH = np.uint64(0)
FLUSH_WORDS = 1_000_000


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end, and where each text begins (and the last ends)."""
    w = words(texts, lower=True)
    return np.insert(w.hashes, w.first[1:], END_HASH), w.first + np.arange(len(w.first))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): hash and count of every token of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = lambda: pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(counts)], ["word", "n"])
        for batch in batches:
            for b in passes(batch):
                new, n = np.unique(_tokens(b.column("text"))[0], return_counts=True)
                known, at = np.unique(np.concatenate([known, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(known)).astype(np.int64)
                if len(known) > FLUSH_WORDS:
                    yield out()
                    known, counts = known[:0], counts[:0]
        yield out()

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encoded(docs: DataFrame, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Each text as symbols, with what the table of known words says about it.

    ``doc`` numbers the rows.  logs and rare_logs are sums of log10(count + 0.1)
    over all known words and those without a symbol; words and times list the others.
    """
    known = docs.sparkSession.sparkContext.broadcast(table)
    keep = docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id", F.col("held_out"), "text")
    schema = keep.drop("text").schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("n_rare", "long"), ("logs", "double"), ("rare_logs", "double"),
                       ("symbols", "binary"), ("words", ArrayType(LongType())), ("times", ArrayType(LongType()))):
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, symbol_of = known.value
        for batch in batches:
            for b in passes(batch):
                tokens, first = _tokens(b.column("text"))
                at = np.minimum(np.searchsorted(hashes, tokens), len(hashes) - 1)
                found = hashes[at] == tokens
                logs = np.where(found, np.log10(counts[at] + 0.1), 0.0)
                symbols = np.where(found, symbol_of[at], RARE).astype("<u2")
                total = lambda values: np.add.reduceat(values, first[:-1])
                owner = np.repeat(np.arange(b.num_rows), np.diff(first))[~found]
                order = np.lexsort((tokens[~found], owner))
                owner, rest = owner[order], tokens[~found][order]
                new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (rest[1:] != rest[:-1])][: len(rest)])
                lists = pa.array(np.searchsorted(owner[new], np.arange(b.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*b.columns[:3], pa.array(np.diff(first)), pa.array(total(found.astype(np.int64))),
                     pa.array(total((symbols == RARE).astype(np.int64))), pa.array(total(logs)), pa.array(total(np.where(symbols == RARE, logs, 0.0))),
                     pa.array([symbols[a:z].tobytes() for a, z in zip(first, first[1:])], pa.binary()),
                     pa.ListArray.from_arrays(lists, pa.array(rest[new].view(np.int64))),
                     pa.ListArray.from_arrays(lists, pa.array(np.diff(np.r_[new, len(rest)])))], names=schema.names)

    return keep.mapInArrow(run, schema)


class Model:
    """start (states), move (states x states), emit (symbols x states)."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        self.start, self.move, self.emit = (x.astype(np.float32) for x in (start, move, emit))

    def expected(self, stretches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of starts, moves and emissions over the stretches."""
        stretches = sorted(stretches, key=len, reverse=True)
        lengths = np.array([len(s) for s in stretches])
        symbols = np.zeros((lengths[0], len(stretches)), np.int32)
        for k, s in enumerate(stretches):
            symbols[: len(s), k] = s
        alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # stretches longer than t
        forward, scale = np.zeros((*symbols.shape, len(self.start)), np.float32), np.ones(symbols.shape, np.float32)
        for t, n in enumerate(alive):
            before = forward[t - 1, :n] @ self.move if t else np.broadcast_to(self.start, (n, len(self.start)))
            now = before * self.emit[symbols[t, :n]]
            scale[t, :n] = now.sum(axis=1)
            forward[t, :n] = now / scale[t, :n, None]
        moves, back = np.zeros_like(self.move, np.float64), np.ones((len(stretches), len(self.start)), np.float32)
        for t in range(len(alive) - 1, 0, -1):
            n = alive[t]
            behind = self.emit[symbols[t, :n]] * back[:n] / scale[t, :n, None]
            moves += forward[t - 1, :n].T @ behind
            forward[t, :n] *= back[:n]
            back[:n] = behind @ self.move.T
        forward[0] *= back
        used = np.arange(lengths[0])[:, None] < lengths
        at, weight = symbols[used], forward[used]
        emissions = np.stack([np.bincount(at, weight[:, k], len(self.emit)) for k in range(len(self.start))], axis=1)
        return forward[0].sum(axis=0, dtype=np.float64), moves * self.move, emissions

    def _run(self, state: np.ndarray, parts: list[np.ndarray], fresh: bool) -> tuple[np.ndarray, np.ndarray]:
        """States after each part and natural log probabilities; ``fresh``: a part's first symbol is a text's first."""
        order = np.argsort([-len(p) for p in parts], kind="stable")
        lengths = np.array([len(parts[k]) for k in order])
        symbols = np.zeros((lengths[0], len(parts)), np.int32)
        for column, k in enumerate(order):
            symbols[: len(parts[k]), column] = parts[k]
        state, log = state[order].astype(np.float64), np.zeros(len(parts))
        for t, n in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")):
            now = (state[:n] if fresh and not t else state[:n] @ self.move) * self.emit[symbols[t, :n]]
            scale = now.sum(axis=1)
            state[:n] = now / scale[:, None]
            log[:n] += np.log(scale)
        back = np.argsort(order)
        return state[back], log[back]

    def log_probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each text.

        Later parts of long texts run from every state at once and side by side;
        their results are then chained.
        """
        k = len(self.start)
        state, log = self._run(np.tile(self.start, (len(texts), 1)), [t[:PART] for t in texts], True)
        long = [(i, t[a: a + PART]) for i, t in enumerate(texts) for a in range(PART, len(t), PART)]
        for a in range(0, len(long), 256):
            group = long[a: a + 256]
            ends, logs = self._run(np.tile(np.eye(k), (len(group), 1)), [p for _, p in group for _ in range(k)], False)
            for j, (i, _) in enumerate(group):
                own = logs[j * k: j * k + k]
                now = (state[i] * np.exp(own - own.max())) @ ends[j * k: j * k + k]
                log[i] += own.max() + np.log(now.sum())
                state[i] = now / now.sum()
        return log


def _groups(batches: Iterator[pa.RecordBatch], column: str, tokens: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with about so many tokens, and their symbols."""
    for batch in batches:
        texts = [np.frombuffer(s, "<u2") for s in batch.column(column).to_pylist()]
        part = np.cumsum([len(t) for t in texts]) // tokens
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a), texts[a:b]


def _starting_point(training: DataFrame, unigram: np.ndarray) -> Model:
    """States that explain which frequent symbols follow each other, from the pair counts of all training texts."""
    size = PAIR_SYMBOLS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for _, texts in _groups(batches, "symbols"):
            s = np.minimum(np.concatenate(texts).astype(np.int64), size - 1)
            total += np.bincount(s[:-1] * size + s[1:], minlength=size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    rows = training.select("symbols").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(size * size)
    pairs[rows["pair"]] = rows["n"]
    pairs = pairs.reshape(size, size) / max(1, pairs.sum())
    chance = np.random.default_rng(0)
    joint = np.full((STATES, STATES), 0.5 / STATES**2) + np.eye(STATES) * 0.5 / STATES
    emit = (pairs.sum(axis=1) + 1e-9)[:, None] * chance.uniform(0.5, 1.5, (size, STATES))
    for _ in range(PAIR_STEPS):
        emit /= emit.sum(axis=0)
        ratio = pairs / (emit @ joint @ emit.T + 1e-30)
        left, right = emit * (ratio @ emit @ joint.T), emit * (ratio.T @ emit @ joint)
        joint = joint * (emit.T @ ratio @ emit) + 1e-9
        emit = left + right + 1e-12
    joint /= joint.sum()
    share = emit / emit.sum(axis=1, keepdims=True)  # of each state in a symbol
    shares = np.concatenate([share, np.tile(joint.sum(axis=1), (SYMBOLS - size, 1))])
    emission = (unigram[:, None] + 1e-12) * shares
    return Model(joint.sum(axis=1), joint / joint.sum(axis=1, keepdims=True), emission / emission.sum(axis=0))


def baum_welch(training: DataFrame, unigram: np.ndarray, rounds: int = ROUNDS) -> Model:
    """A model trained on the ``symbols`` of all rows.  ``unigram`` are the symbols' shares, which smooth it."""
    model = _starting_point(training, unigram)
    names = [f"s{k}" for k in range(STATES)]
    for _ in range(rounds):
        known = training.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            total = np.zeros((SYMBOLS + STATES + 1, STATES))  # emissions, then moves, then starts
            for _, texts in _groups(batches, "symbols"):
                start, moves, emissions = known.value.expected([t[a: a + STRETCH] for t in texts for a in range(0, len(t), STRETCH)])
                total += np.concatenate([emissions, moves, start[None]])
            at = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(total[at, k]) for k in range(STATES))], ["at", *names])

        sums = (training.select("symbols").mapInArrow(run, "at long, " + ", ".join(f"{n} double" for n in names))
                .groupBy("at").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
        total = np.zeros((SYMBOLS + STATES + 1, STATES))
        total[sums["at"]] = sums[names]
        emit, moves, start = total[:SYMBOLS] + 20 * unigram[:, None], total[SYMBOLS:-1] + 0.1, total[-1] + 0.1
        model = Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all texts, learned from the rows that are not held out.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (those seen
    in training), train_tokens, base_score and score, log10 probabilities of the
    text by counts alone and by the Markov model.  A null or empty text is the
    end alone.  Without any training text, both scores are those of unseen words.
    """
    rows = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    counts = stored(count_words(rows.filter("not held_out")), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.filter("word <> 0").orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toPandas()
    ends = counts.filter("word = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hashes = np.r_[END_HASH, top["word"].to_numpy(np.int64).view(np.uint64)]
    times = np.r_[ends, top["n"].to_numpy(np.int64)]
    symbol = np.r_[END, np.arange(2, len(top) + 2)]
    symbol[symbol >= SYMBOLS] = RARE
    order = np.argsort(hashes)
    texts = stored(encoded(rows, (hashes[order], times[order], symbol[order])), "symbols")

    unigram = np.bincount(symbol, times, SYMBOLS)
    with_symbol = np.count_nonzero(symbol != RARE)
    unigram[RARE] = n - unigram.sum() + unigram[RARE]
    rare_total = unigram[RARE] + 0.1 * (max(0, v - with_symbol) + 1)
    unigram = (unigram + 0.1) / (unigram + 0.1).sum()
    model = baum_welch(texts.filter("not held_out"), unigram)
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, own in _groups(batches, "symbols"):
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(known.value.log_probability(own) / np.log(10))], [*b.schema.names[:-1], "markov"])

    kept = texts.select("doc", "doc_id", "held_out", "n_tokens", "n_known", "n_rare", "logs", "rare_logs")
    markov = texts.select(*kept.columns, "symbols").mapInArrow(run, kept.schema.add("markov", "double"))
    others = texts.select("doc", F.explode(F.arrays_zip("words", "times")).alias("w")).select("doc", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    count = F.coalesce("n", F.lit(0))
    others = (others.join(counts, "word", "left").groupBy("doc")
              .agg(F.sum(F.col("times") * F.log10(count + 0.1)).alias("more"), F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("more_known")))
    more = F.coalesce("more", F.lit(0.0))
    return markov.join(others, "doc", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") - (0 if ends else 1) + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(n + 0.1 * (v + 1)))).alias("base_score"),
        (F.col("markov") + F.col("rare_logs") + more - F.col("n_rare") * float(np.log10(rare_total))).alias("score"))
