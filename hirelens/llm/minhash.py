"""Near-duplicate documents by b-bit MinHash: texts whose word shingles overlap as much as asked for.

A text is the set of its three-word shingles.  For each of ``HASHES`` hash
functions the least value over the set is found.  Bands of a few such minima
bring similar texts together; of all minima the lowest two bits are kept,
packed into one signature, from which the similarity of two texts is estimated
by counting bits.  What passes is confirmed on the full sets.

At the least similarity two texts share no band with a chance of 4 in 10
million.  The estimate lets everything through that lies within four standard
deviations.

Texts that are linked belong to one class, so a large group of near copies
needs no link for every two of them.  At first, each text is compared with one
other of its bands: the least, which others are compared with too.  Only classes
that are still apart in a band go on.

What remains may be a large group of copies that were all changed a little too
much, where comparing every two would take the square of its size.  Such texts
are described by what sets them apart from the middle of their group, the
shingles that over half of it have.  Two similar texts differ in few shingles,
and so do their differences from the middle: either one of the rarest few is
common to both, or both texts are close to the middle and similar to the closest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import stored
from hirelens.llm.text import mix, passes, shingles, words
from hirelens.operators.components import connected_components
from hirelens.session import checkpoint_root

SHINGLE_WORDS = 3
#: Least similarity (shared shingles among all of both texts) in percent.
PERCENT = 85
HASHES = 128
BAND_ROWS = 5
#: Bits kept of each minimum.
BITS = 2
#: Each doubles the number of links that a text follows to its class.
JUMPS = 3
#: Texts that are compared with the same one in one task.
TOGETHER = 50

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNATURE = [f"s{k}" for k in range(HASHES * BITS // 64)]
#: The lowest bit of each minimum in a signature.
_LOWEST_BITS = sum(1 << k for k in range(0, 64, BITS))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of each text's different shingles, one text behind the other, and where each begins.

    A text of fewer words has one shingle, its whole sequence, and a text without words none.
    """
    w = words(texts, lower=True)
    h, at = shingles(w, size)
    owner = w.owner()
    count = w.counts()
    short = np.flatnonzero((count > 0) & (count < size))
    whole = count[short].astype(np.uint64)
    for k in range(size - 1):
        more = count[short] > k
        whole[more] = mix(whole[more] + w.hashes[w.first[short[more]] + k])
    h, owner = np.r_[h, whole], np.r_[owner[at], short]
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return h[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def minima(hashes: np.ndarray, starts: np.ndarray, factors: np.ndarray = _FACTORS) -> np.ndarray:
    """(set, hash function) least values; no set may be empty."""
    return np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in factors], 1)


def packed(low: np.ndarray) -> list[pa.Array]:
    """The lowest ``BITS`` bits of each set's minima, as columns of 64 bits."""
    bits = np.unpackbits((low & np.uint64((1 << BITS) - 1)).astype(np.uint8)[:, :, None], axis=2)[:, :, -BITS:]
    longs = np.packbits(bits.reshape(len(low), -1), axis=1).view(np.int64).reshape(len(low), low.shape[1] * BITS // 64)
    return [pa.array(column) for column in np.ascontiguousarray(longs.T)]


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, n_shingles, node, bands, s0, s1, ...) of every document.

    ``node`` is the same for equal sets; it and all that follows are null for an empty set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in passes(batch):
                hashes, first = shingle_sets(b.column("text"), shingle_words)
                size = np.diff(first)
                full = np.flatnonzero(size)
                place = pa.array(np.where(size > 0, np.cumsum(size > 0) - 1, -1), mask=size == 0)
                if len(full):
                    low = minima(hashes, first[full])
                    node = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), first[full])
                    bands = low[:, : HASHES // BAND_ROWS * BAND_ROWS].reshape(len(full), -1, BAND_ROWS)
                    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
                    for k in range(BAND_ROWS):
                        keys = mix(keys + bands[:, :, k])
                else:
                    low, node, keys = np.zeros((0, HASHES), np.uint64), np.zeros(0, np.uint64), np.zeros((0, HASHES // BAND_ROWS), np.uint64)
                of_sets = [pa.array(node.view(np.int64)), pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel().view(np.int64)),
                           *packed(low)]
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_hash"), pa.array(size), *(x.take(place) for x in of_sets)],
                                                 ["doc_id", "text_hash", "n_shingles", "node", "bands", *_SIGNATURE])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, n_shingles long, node long, bands array<long>, {', '.join(f'{s} long' for s in _SIGNATURE)}")


def least_equal(percent: int, hashes: int) -> int:
    """How many of the kept minima two texts of this similarity have in common, less four standard deviations."""
    chance = 2.0**-BITS
    equal = chance + (1 - chance) * percent / 100
    return int(hashes * equal - 4 * (hashes * equal * (1 - equal)) ** 0.5)


def _unequal(a: str, b: str) -> Column:
    """How many of the kept minima differ."""
    def count(s: str) -> Column:
        differs = F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))
        for k in range(1, BITS):
            differs = differs.bitwiseOR(F.shiftrightunsigned(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}")), k))
        return F.bit_count(differs.bitwiseAND(F.lit(_LOWEST_BITS)))

    return sum((count(s) for s in _SIGNATURE[1:]), count(_SIGNATURE[0]))


def _sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of each of the ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in passes(batch):
                hashes, first = shingle_sets(b.column("text"), shingle_words)
                yield pa.RecordBatch.from_arrays([b.column("node"), pa.ListArray.from_arrays(first.astype(np.int32), hashes.view(np.int64))], ["node", "shingles"])

    return texts.mapInArrow(run, "node long, shingles array<long>")


def _from_middle(members: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """(group, node, component, n, differs) of each text in ``members``.

    Texts that share a band are in some group together.  ``differs`` has the shingles
    that either the text or over half of the group has, but not both.
    """
    lowest = members.groupBy("band").agg(F.min("node").alias("group"))
    lowest = members.select("node", "band").join(lowest, "band").groupBy("node").agg(F.min("group").alias("group"))
    groups = members.select("node", "band").join(lowest, "node").groupBy("band").agg(F.min("group").alias("group"))
    nodes = stored(members.select("node", "component", "band").join(groups, "band").select("node", "component", "group").distinct(), "comparable-texts")
    sets = stored(_sets(texts.dropDuplicates(["node"]).join(nodes, "node", "left_semi"), shingle_words).join(nodes, "node"), "shingles-by-group")
    counts = sets.select("group", F.explode("shingles").alias("shingle")).groupBy("group", "shingle").agg(F.count("*").alias("n")).filter("n > 1")
    sizes = sets.groupBy("group").agg(F.count("*").alias("texts"))
    middle = counts.join(sizes, "group").filter("2 * n > texts").groupBy("group").agg(F.collect_list("shingle").alias("middle"))
    differs = F.concat(F.array_except("shingles", "middle"), F.array_except("middle", "shingles"))
    return stored(sets.join(middle, "group", "left").select(
        "group", "node", "component", F.size("shingles").alias("n"), F.coalesce(differs, "shingles").alias("differs")), "differences-from-middle")


def similar_in_groups(found: DataFrame, percent: int) -> DataFrame:
    """(hub, node) pairs of the texts in ``_from_middle`` that hold a link between any two components of a group, if there is one.

    Two texts are similar enough if they differ in at most ``100 - percent``
    shingles for each ``100 + percent`` that both have together.
    """
    differ, size = 100 + percent, 100 - percent
    # Two texts whose excess adds up to zero at most are similar, and so is each to the one with the least.
    excess = differ * F.size("differs") - size * F.col("n")
    closest = found.groupBy("group").agg(F.min(F.struct(excess.alias("excess"), "node")).alias("least")).select("group", F.col("least.excess").alias("least"), F.col("least.node").alias("hub"))
    near = found.join(closest, "group").filter((excess + F.col("least") <= 0) & (F.col("node") != F.col("hub"))).select("hub", "node")

    # The rarest common one has no more before it, in both texts together, than the texts may differ in.
    each = found.select("group", "node", "component", "n", F.size("differs").alias("d"), F.explode("differs").alias("shingle"))
    each = each.withColumn("texts", F.count("*").over(Window.partitionBy("group", "shingle")))
    each = each.withColumn("place", F.row_number().over(Window.partitionBy("group", "node").orderBy("texts", "shingle")) - 1)
    rare = stored(each.filter((F.col("texts") > 1) & (percent * F.col("place") <= size * F.col("n"))).drop("texts"), "rare-differences")
    least = F.col("a.place") + F.col("b.place") + F.abs(F.col("a.d") - F.col("a.place") - F.col("b.d") + F.col("b.place"))
    common = (rare.alias("a").join(rare.alias("b"), ["group", "shingle"])
              .filter((F.col("a.component") < F.col("b.component")) & (differ * least <= size * (F.col("a.n") + F.col("b.n"))))
              .select(F.col("a.node").alias("hub"), F.col("b.node").alias("node")).distinct())
    return near.unionByName(common)


def _followed(links: DataFrame) -> DataFrame:
    """(node, component): where the ``links`` lead; each node has one at most, to a lower one.

    Long chains are not followed to their end: texts that stay apart meet again later.
    """
    step = links.select("node", F.col("hub").alias("component"))
    for _ in range(JUMPS):
        step = (step.join(step.select(F.col("node").alias("component"), F.col("component").alias("next")), "component", "left")
                .select("node", F.coalesce("next", "component").alias("component")))
    return step


def fewer_links(links: DataFrame) -> DataFrame:
    """Links that lead to the same classes as ``links``, with few more than one for each text.

    Each text keeps the link to its lowest neighbour.  Of the others only those
    stay that join what these leave apart, once for every two parts.
    """
    links = links.select(F.least("hub", "node").alias("hub"), F.greatest("hub", "node").alias("node"))
    lowest = stored(links.groupBy("node").agg(F.min("hub").alias("hub")).select("hub", "node"), "lowest-links")
    parts = stored(_followed(lowest), "linked-parts")
    part_of = lambda end: parts.select(F.col("node").alias(end), F.col("component").alias(f"{end}_part"))
    between = (links.join(part_of("hub"), "hub", "left").join(part_of("node"), "node")
               .select(F.coalesce("hub_part", "hub").alias("a"), F.col("node_part").alias("b")).filter("a != b")
               .select(F.least("a", "b").alias("hub"), F.greatest("a", "b").alias("node")).distinct())
    return lowest.unionByName(between)


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The (hub, node) ``pairs`` whose full sets are similar enough; ``texts`` has the text of each node.

    A hub's text is sent once for every ``TOGETHER`` texts that it is compared
    with, and goes before them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_hub = np.zeros(0, np.uint64)
        for batch in batches:
            for b in passes(batch):
                hashes, first = shingle_sets(b.column("text"), shingle_words)
                nodes = b.column("node").to_pylist()
                similar = np.zeros(b.num_rows, bool)
                for k, node in enumerate(nodes):
                    own = hashes[first[k]: first[k + 1]]
                    if node is None:
                        of_hub = own.copy()
                    else:
                        common = int(np.isin(own, of_hub, assume_unique=True).sum())
                        similar[k] = 100 * common >= percent * (len(own) + len(of_hub) - common)
                yield b.select(["hub", "node"]).filter(pa.array(similar))

    split = pairs.groupBy("hub").agg(F.ceil(F.count("*") / TOGETHER).alias("parts"))
    pairs = pairs.join(split, "hub").select("hub", "node", F.pmod("node", "parts").alias("part"))
    hubs = pairs.select("hub", "part").distinct().join(texts.withColumnRenamed("node", "hub"), "hub").select("hub", "part", F.lit(None).cast("long").alias("node"), "text")
    rows = hubs.unionByName(pairs.join(texts, "node").select("hub", "part", "node", "text"))
    return rows.repartition("hub", "part").sortWithinPartitions("hub", "part", F.asc_nulls_first("node")).select("hub", "node", "text").mapInArrow(run, "hub long, node long")


def near_duplicate_classes(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id): the size of each document's shingle set and the smallest doc_id it can reach.

    Texts without words, null ones too, are linked with nothing.  Repeated rows
    are kept.  A null doc_id is never a class id unless its class has no other.
    """
    checkpoint_root(docs.sparkSession)
    found = stored(signatures(docs, shingle_words), "signatures")
    place = F.struct("doc_id", "text_hash")
    sets = stored(found.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first"), F.min(place).alias("place"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", *_SIGNATURE))), "shingle-sets")
    dealt = sets.select("node", "n_shingles", *_SIGNATURE, F.explode("bands").alias("band"))
    shared = dealt.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = stored(dealt.join(shared, "band"), "shared-bands")
    met = members.select("node").distinct().join(sets.select("node", "place.*"), "node")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    texts = stored(rows.join(met.withColumnRenamed("doc_id", "of"), (F.col("of").eqNullSafe(rows["doc_id"])) & (met["text_hash"] == rows["text_hash"]))
                   .select("node", "text"), "texts-in-shared-bands")

    most = HASHES - least_equal(percent, HASHES)
    hubs = members.groupBy("band").agg(F.min(F.struct("node", *_SIGNATURE)).alias("hub")).select("band", "hub.*")
    pairs = (members.alias("b").join(hubs.alias("a"), "band").filter((F.col("a.node") != F.col("b.node")) & (_unequal("a", "b") <= most))
             .groupBy("b.node").agg(F.min(F.struct(_unequal("a", "b").alias("unequal"), F.col("a.node").alias("hub"))).alias("best"))
             .select("best.hub", "node"))
    links = stored(confirmed(stored(pairs, "similar-signatures"), texts, percent, shingle_words).distinct(), "near-duplicate-links")
    members = members.select("node", "band").join(_followed(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("band")
    members = stored(members.join(apart, "band"), "bands-of-several-classes")
    pairs = similar_in_groups(_from_middle(members, texts, shingle_words), percent)
    links = links.unionByName(stored(confirmed(stored(pairs, "similar-in-groups"), texts, percent, shingle_words).distinct(), "links-in-groups"))

    reached = connected_components(fewer_links(links).select("hub", F.explode(F.array("hub", "node")).alias("node")), "node", "hub")
    classes = sets.select("node", "first").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(lowest, "component").select("node", "component_id")
    return found.join(classes, "node", "left").select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
