"""How surprising the order of words is: a modified Kneser-Ney model over all word pairs.

A text is scored by the counts of all other texts, so that its own words do not
speak for it; copies are other texts.  Pairs that no other text has are
backed off to how many different words the second one follows.

The counts grow with the corpus and are never in one place.  Texts are packed into
blocks of bounded size as they are read.  Each block asks for the counts of its different pairs, and
then of its different words; keys are spread over as many buckets as there are
blocks, and a bucket answers each block in the order of its question.  A key comes
once from each block, however common it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.text import mix, passes, words

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 12_000_000

#: A question or an answer: keys of one bucket that one block has, and a row of values for each count.
MESSAGE = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())])
MESSAGE_DDL = "block long, bucket long, keys binary, values binary"


def text_key() -> Column:
    """Key of a document; rows that agree in both doc_id and text have the same score."""
    return F.xxhash64("doc_id", "text")


def discounts(n: list[float]) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    n = np.maximum(n, 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.1, [0.9, 1.8, 2.7])


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with all lowest bytes first, then all second ones: the high ones are mostly zero."""
    return zstandard.compress(values.astype("<i8").reshape(-1, 1).view(np.uint8).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, texts): keys and lower-cased texts in compressed form, named by a hash of the keys."""
    waiting, size = [], 0

    def block() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 7))) as out:
            out.write_table(table.combine_chunks())
        name = xxhash.xxh64_intdigest(table.column("key").to_numpy().tobytes()) >> 1
        return pa.RecordBatch.from_arrays([pa.array([name], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "texts"])

    for batch in batches:
        for b in passes(batch):
            waiting.append(b.set_column(1, "text", pc.ascii_lower(b.column("text"))))
            size += b.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                waiting, size = [], 0
    if waiting:
        yield block()


def _opened(table: pa.Table) -> pa.Table:
    """Keys and texts of a block."""
    return pa.concat_tables(pa.ipc.open_stream(t).read_all() for t in table.column("texts").to_pylist())


def _codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in the upper half, key within it in the lower one."""
    hashes = mix(hashes)
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | (hashes & np.uint64(2**32 - 1))


def _questions(block: int, codes: np.ndarray, values: np.ndarray) -> pa.Table:
    """One message for each bucket; ``codes`` ascend, ``values`` has a column for each."""
    bucket, keys = (codes >> np.uint64(32)).astype(np.int64), (codes & np.uint64(2**32 - 1)).astype(np.int64)
    cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(codes)] if len(codes) else []
    rows = [{"block": block, "bucket": int(bucket[a]), "keys": _packed(np.diff(keys[a:z], prepend=0)), "values": _packed(values[:, a:z])}
            for a, z in zip(cuts, cuts[1:])]
    return pa.Table.from_pylist(rows, schema=MESSAGE)


def _answers(table: pa.Table, mark_first: bool = False) -> pa.Table:
    """For each key asked for in a bucket: sums over all blocks and, if wanted, 1 in the first block that has it."""
    table = table.sort_by("block")
    keys = [np.cumsum(_unpacked(k)) for k in table.column("keys").to_pylist()]
    ends = np.cumsum([len(k) for k in keys])
    values = np.concatenate([_unpacked(v).reshape(-1, len(k)) for v, k in zip(table.column("values").to_pylist(), keys)], axis=1)
    _, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sums = np.stack([np.bincount(at, v) for v in values]).astype(np.int64)[:, at]
    if mark_first:
        new = np.zeros((1, len(at)), np.int64)
        new[0, first] = 1
        sums = np.concatenate([sums, new])
    answers = [_packed(part) for part in np.split(sums, ends[:-1], axis=1)]
    return pa.table([table.column("block"), table.column("bucket"), pa.array([b""] * len(answers), pa.binary()), pa.array(answers, pa.binary())], schema=MESSAGE)


def _read(answers: pa.Table, rows: int) -> np.ndarray:
    """Values of all keys of a block, in the order of its codes."""
    return np.concatenate([_unpacked(v).reshape(rows, -1) for v in answers.sort_by("bucket").column("values").to_pylist()], axis=1)


class _Block:
    """Word pairs of a block of texts.  Word 0 stands for all words together."""

    def __init__(self, texts: pa.ChunkedArray, buckets: int) -> None:
        w = words(texts)
        owner = w.owner()
        at = np.flatnonzero(owner[1:] == owner[:-1])
        self.text, self._first, self._second, self._buckets = owner[at], w.hashes[at], w.hashes[at + 1], buckets
        self.codes = _codes(self._first * np.uint64(3) + self._second, buckets)

    def words(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes of the words, and the places there of the first and second word of the pairs at ``seen``."""
        both = _codes(np.r_[self._first[seen], self._second[seen]], self._buckets)
        codes, at = np.unique(np.r_[np.uint64(0), both], return_inverse=True)
        return codes, *np.split(at[1:], 2)


def _word_counts(first: np.ndarray, second: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """For each word: pairs it begins, how many different ones occur once, twice and more, and how many different ones it ends.

    For word 0: how many pairs occur once, twice, three and four times, and how many different ones there are.
    """
    rows = [np.bincount(first, counts, size), *(np.bincount(first, np.minimum(counts, 3) == k, size) for k in (1, 2, 3)), np.bincount(second, minlength=size)]
    result = np.stack(rows).astype(np.int64)
    result[:, 0] = [*(np.count_nonzero(counts == k) for k in (1, 2, 3, 4)), len(counts)]
    return result


def _log_probabilities(b: _Block, pair: np.ndarray, counts: np.ndarray, of_word: np.ndarray, first: np.ndarray, second: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Log probability and number of pairs of each text, by the counts of all others.

    ``pair`` numbers the different pairs of the block, which ``counts``, ``first`` and ``second`` describe.
    """
    cut = np.r_[0, discounts(of_word[:4, 0])]
    different, own = np.unique(b.text * len(counts) + pair, return_counts=True)
    text, pair = np.divmod(different, len(counts))
    before, rest = counts[pair], counts[pair] - own
    a, z, size = first[pair], second[pair], of_word.shape[1]

    _, group = np.unique(text * size + a, return_inverse=True)
    begun = of_word[0, a] - np.bincount(group, own)[group]
    left = np.zeros(len(pair))
    for k in (1, 2, 3):
        change = (np.minimum(rest, 3) == k).astype(float) - (np.minimum(before, 3) == k)
        left += cut[k] * (of_word[k, a] + np.bincount(group, change)[group])

    _, group = np.unique(text * size + z, return_inverse=True)
    alone = rest == 0
    ended = of_word[4, z] - np.bincount(group, alone)[group]
    all_pairs = of_word[4, 0] - np.bincount(text, alone, n_texts)[text]
    lower = np.where(ended > 0, ended, cut[1]) / (all_pairs + cut[1])

    known = np.maximum(begun, 1)
    p = np.where(begun > 0, (rest - cut[np.minimum(rest, 3)] + left * lower) / known, lower)
    return np.bincount(text, own * np.log(p), n_texts), np.bincount(text, own, n_texts).astype(np.int64)


def log_perplexities(docs: DataFrame, buckets: int) -> DataFrame:
    """(key, n_pairs, log_word_perplexity) of every text of two words or more, once for each key.

    ``docs`` must be read from files, so that a task that runs again makes the same blocks.
    """
    # Grouped in the same way each time: Spark moves the blocks once and reads them again.
    texts = docs.select(text_key().alias("key"), "text").mapInArrow(_blocks, "block long, texts binary")

    def ask_pairs(key: tuple, table: pa.Table) -> pa.Table:
        b = _Block(_opened(table).column("text"), buckets)
        pairs, times = np.unique(b.codes, return_counts=True)
        return _questions(key[0].as_py(), pairs, times[None])

    def count_pairs(table: pa.Table) -> pa.Table:
        return _answers(table, mark_first=True)

    def add_up_words(table: pa.Table) -> pa.Table:
        return _answers(table)

    def ask_words(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        b = _Block(_opened(table).column("text"), buckets)
        if not len(b.codes):
            return MESSAGE.empty_table()
        counts, new = _read(answers, 2)
        codes, first, second = b.words(np.unique(b.codes, return_index=True)[1])
        new = new > 0  # each pair is counted by one block
        return _questions(key[0].as_py(), codes, _word_counts(first[new], second[new], counts[new], len(codes)))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _opened(table)
        b = _Block(table.column("text"), buckets)
        logs, n = np.zeros(table.num_rows), np.zeros(table.num_rows, np.int64)
        if len(b.codes):
            about_words = answers.column("about_words")
            counts = _read(answers.filter(pc.invert(about_words)), 2)[0]
            _, seen, pair = np.unique(b.codes, return_index=True, return_inverse=True)
            _, first, second = b.words(seen)
            logs, n = _log_probabilities(b, pair, counts, _read(answers.filter(about_words), 5), first, second, table.num_rows)
        some = n > 0
        return pa.table({"key": table.column("key").filter(pa.array(some)), "n_pairs": n[some], "log_word_perplexity": -logs[some] / n[some]})

    pairs = texts.groupBy("block").applyInArrow(ask_pairs, MESSAGE_DDL).groupBy("bucket").applyInArrow(count_pairs, MESSAGE_DDL)
    asked = texts.groupBy("block").cogroup(pairs.groupBy("block")).applyInArrow(ask_words, MESSAGE_DDL)
    known = asked.groupBy("bucket").applyInArrow(add_up_words, MESSAGE_DDL)
    both = pairs.withColumn("about_words", F.lit(False)).unionByName(known.withColumn("about_words", F.lit(True)))
    scores = texts.groupBy("block").cogroup(both.groupBy("block")).applyInArrow(score, "key long, n_pairs long, log_word_perplexity double")
    return scores.groupBy("key").agg(F.max("n_pairs").alias("n_pairs"), F.max("log_word_perplexity").alias("log_word_perplexity"))
