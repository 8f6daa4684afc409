"""Removal of lines that repeat an earlier line, word for word or nearly.

Lines with the same words, whatever their case and spacing, are one line.
Others are sets of five-word shingles, compared by Jaccard similarity with an
exact set-similarity join.  The shingles of a line are put in order of rarity;
two lines as similar as asked for must then share one of their first few.
Lines meet on these alone, and a pair goes on only if the lengths of the lines
and the places of the shared shingle leave room for enough common ones.

Everything is judged on the input: a line goes if any earlier line is similar,
whether or not that one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.storage import stored, unused

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Lines with fewer shingles are also compared by their words.
FEW_SHINGLES = 10
#: Shingles are counted in so many buckets, which bounds the table that orders them.
RARITY_BUCKETS = 1 << 14
#: Most line ids that are sent to every task (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 1 << 18


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` loops over something."""
    return F.transform(F.array(value), use)[0]


def _trimmed(line: Column) -> Column:
    """``line`` without white space at its ends; empty for a blank line, which only parts others and always stays."""
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _shingles(words: Column) -> Column:
    """The set of hashes of all runs of five words; none for fewer words."""
    run = lambda h: F.transform(h, lambda first, i: F.hash(first, *(F.get(h, i + k) for k in range(1, SHINGLE_WORDS))))
    whole = lambda h: F.slice(run(h), F.lit(1), F.greatest(F.lit(0), F.size(h) - (SHINGLE_WORDS - 1)))
    return F.array_distinct(_with(F.transform(words, lambda word: F.hash(word)), whole))


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Each different line that is not blank: id, first place (``at``), shingles, word_set.

    The id is a hash of the words in lower case.  Lines of fewer than five words
    have no shingles: they repeat only lines with the same words.  ``word_set``
    tells short lines with the same hashed shingles but other words apart; it is
    zero for lines with so many shingles that a chance match of one decides nothing.

    Places are ordered by doc_id, then a hash of the text for repeated doc_ids,
    then line number.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("h"), F.posexplode(F.split("text", "\n")).alias("n", "line"))
    few = F.size("words") < SHINGLE_WORDS + FEW_SHINGLES
    return (lines.filter(_trimmed(F.col("line")) != "")
            .select(F.struct("doc_id", "h", "n").alias("at"), F.split(F.lower(_trimmed(F.col("line"))), r"\s+").alias("words"))
            .select(F.xxhash64("words").alias("id"), "at", _shingles(F.col("words")).alias("shingles"),
                    F.when(few, F.xxhash64(F.array_sort(F.array_distinct("words")))).otherwise(F.lit(0)).alias("word_set"))
            .groupBy("id").agg(F.min("at").alias("at"), F.first("shingles").alias("shingles"), F.first("word_set").alias("word_set")))


def _prefixes(lines: DataFrame, similarity: float) -> DataFrame:
    """(key, id, size, place) of the rarest shingles of each line: as many as similar lines must share one of."""
    bucket = lambda shingle: shingle.bitwiseAND(F.lit(RARITY_BUCKETS - 1))
    counted = lines.select(F.explode("shingles").alias("s")).groupBy(bucket(F.col("s")).alias("bucket")).count()
    table = dict(counted.collect())  # a row for each bucket
    counts = F.split(F.lit(",".join(str(min(table.get(k, 0), 2**30)) for k in range(RARITY_BUCKETS))), ",").cast("array<long>")
    rarity = lambda s: F.coalesce(F.get(counts, bucket(s)), F.lit(0))
    ordered = F.sort_array(F.transform("shingles", lambda s: F.shiftleft(rarity(s), 32).bitwiseOR(s.cast("long").bitwiseAND(F.lit(2**32 - 1)))))
    size = F.size("shingles")
    first = F.slice(ordered, 1, (size - F.ceil(size * similarity - 1e-9) + 1).cast("int"))
    hashes = F.transform(first, lambda s: F.shiftright(F.shiftleft(s, 32), 32).cast("int"))
    return lines.select("id", size.alias("size"), F.posexplode(hashes).alias("place", "key"))


def _few(ids: DataFrame) -> DataFrame:
    """``ids``, a stored table, marked for a broadcast if it is small enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _shared_keys(lines: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``_prefixes`` whose key two different lines have, with the place of the line."""
    keys = _prefixes(lines, similarity)
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("key")
    found = keys.join(shared, "key", "left_semi")
    return stored(stored(found, "shared-keys").join(lines.select("id", "at"), "id"), "shared-keys-with-places")


def _like_an_earlier(lines: DataFrame, earlier: DataFrame, later: DataFrame, similarity: float) -> DataFrame:
    """Ids in ``later`` that are similar to a line in ``earlier`` which has a common key and comes before."""
    enough = lambda common, total: common * (1 + similarity) >= total * similarity - 1e-9
    a, b = earlier.alias("a"), later.alias("b")
    room = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    pairs = stored(a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.at") < F.col("b.at"))
                          & (F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * similarity - 1e-9)
                          & enough(room, F.col("a.size") + F.col("b.size")))
                   .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct(), "line-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "line-ids")
    met = lines.join(_few(ids), "id", "left_semi")
    own = lambda side: met.select(F.col("id").alias(side), F.col("shingles").alias(f"{side}_shingles"), F.col("word_set").alias(f"{side}_words"))
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    all_common = (common == F.size("a_shingles")) & (common == F.size("b_shingles"))
    similar = pairs.join(own("a"), "a").join(own("b"), "b").filter(
        enough(common, F.size("a_shingles") + F.size("b_shingles")) & (~all_common | (F.col("a_words") == F.col("b_words"))))
    return stored(similar.select(F.col("b").alias("id")).distinct(), "similar-lines")


def repeated_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Ids of the ``distinct_lines`` to which an earlier one has at least this Jaccard similarity.

    Lines with a common key first meet the earliest of them alone.  Only those
    that are not similar to it meet all others, so that a large group of near
    copies does not make a pair of every two.
    """
    keys = _shared_keys(lines, similarity)
    first = keys.groupBy("key").agg(F.min(F.struct("at", "id", "size", "place")).alias("first")).select("key", "first.*")
    found = _like_an_earlier(lines, first, keys, similarity)
    rest = keys.join(_few(found), "id", "left_anti")
    return found.unionByName(_like_an_earlier(lines, keys, rest, similarity))


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, count_column: str = "removed_lines") -> DataFrame:
    """``docs`` with the texts' repeated lines taken out, and ``count_column``, how many; a column of that name is replaced.

    Blank lines stay, and so do null and empty texts.  Rows
    that agree in both doc_id and text count as one document and stay alike.
    """
    lines = stored(distinct_lines(docs), "lines")
    text, new, left = unused(docs, "_text"), unused(docs, "_new"), unused(docs, "_kept")
    kept = (lines.select("id", "at").join(repeated_lines(lines, similarity), "id", "left_anti")
            .groupBy(F.col("at.doc_id").alias("_doc"), F.col("at.h").alias("_h")).agg(F.collect_list("at.n").alias(left)))
    rows = docs.drop(count_column).withColumn(text, F.xxhash64("text"))
    joined = rows.join(kept, rows["doc_id"].eqNullSafe(kept["_doc"]) & (rows[text] == kept["_h"]), "left")

    def rebuilt(parts: Column) -> Column:
        blank = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: _trimmed(F.get(parts, i)) == "")
        stay = F.array_sort(F.array_union(blank, F.coalesce(left, F.array().cast("array<int>"))))
        return F.struct(F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n").alias("text"),
                        (F.size(parts) - F.size(stay)).alias("removed"))

    result = joined.withColumn(new, F.when(F.col("text").isNotNull(), _with(F.split("text", "\n"), rebuilt)))
    return result.select(*(F.col(f"{new}.text").alias("text") if c == "text" else rows[c] for c in docs.columns if c != count_column),
                         F.coalesce(f"{new}.removed", F.lit(0)).alias(count_column))
