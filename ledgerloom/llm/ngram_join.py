"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join is exact and works on a global order of all n-grams: rare ones first,
by hash, then the most frequent ones. Two documents similar enough must share
an n-gram among the first few of each in this order, so only documents that do
are compared. To compare, the order is cut into fragments; each fragment
counts its part of every overlap on its own, and the parts are summed per pair.

Documents are compared in small blocks of likely relatives. Short sketches of
the documents go first and show for most that nothing in the other block can be
similar, so that few n-grams have to follow. A comparison returns only as many
links as join the documents of its blocks together. So a
group of thousands of near copies neither meets in one task nor is written out
as pairs. Equal n-gram sets count as one throughout.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.fingerprints import U, lists, mix, runs, shingle_sets
from ledgerloom.llm.tables import table, without
from ledgerloom.session import checked_broadcast, checkpoint, discard, ship_package

WORDS = 5
#: Similarity from which documents are linked, in percent.
SIMILAR = 75
#: The most frequent n-grams that come last in the order. More or fewer change the speed, not the result.
FREQUENT = 1 << 16
#: A prefix is longer than it must be by this part (one in 20) of the set, and must share as many n-grams more.
SPARE = 20
#: About as many prefix n-grams are looked through at once for shared ones.
BIN_NGRAMS = 250_000
FRAGMENTS = 4
BLOCK = 256
#: Comparisons are made in this many passes, so that only a part of the n-grams sent to them is on disk at a time.
PASSES = 6
#: Ids of documents to compare are broadcast up to this number (8 bytes each); beyond it, all texts are shuffled.
BROADCAST_IDS = 4_000_000
#: What is sent to which comparison is broadcast up to this number of blocks, or of sets in one pass; beyond it, all sketches or fragments are shuffled.
BROADCAST_SIDES = 1_000_000


def frequent_ngrams(texts: DataFrame) -> np.ndarray:
    """Hashes of the most frequent n-grams among those that some part of the table repeats, sorted."""

    def count(batches):
        for batch in batches:
            for _, data, offsets in runs(batch.column(0)):
                grams, n = np.unique(shingle_sets(data, offsets, WORDS)[0], return_counts=True)
                often = n >= 3
                yield pa.record_batch([pa.array(grams[often].view(np.int64)), pa.array(n[often])], ["gram", "n"])

    top = (texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram").toPandas()["gram"])
    return np.sort(top.to_numpy(np.int64).view(U))


def sets_with_prefixes(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per document: number of n-grams, id of the set (null if empty) and the n-grams it must share one of."""

    def describe(batches):
        for batch in batches:
            for first, data, offsets in runs(batch.column(1)):
                grams, at = shingle_sets(data, offsets, WORDS)
                size = np.diff(at)
                owner = np.repeat(np.arange(len(size), dtype=np.uint16), size)
                near = np.searchsorted(frequent, grams)
                late = (frequent[np.minimum(near, len(frequent) - 1)] == grams) if len(frequent) else np.zeros(len(grams), bool)
                order = np.argsort(owner * U(2) + late, kind="stable")
                place = np.arange(len(grams)) - at[:-1][owner]
                needed = size - (SIMILAR * size + 99) // 100 + 1 + size // SPARE
                chosen = place < needed[owner]
                sums = np.r_[U(0), np.cumsum(mix(grams + U(1)))]
                ids = mix(sums[at[1:]] - sums[at[:-1]] + size.astype(U)).view(np.int64)
                kept = np.r_[0, np.cumsum(np.bincount(owner[chosen], minlength=len(size)))]
                yield pa.record_batch(
                    [batch.column(0).slice(first, len(size)), pa.array(size.astype(np.int64)), pa.array(ids, mask=size == 0),
                     lists(grams[order][chosen], kept)], ["doc_id", "n_shingles", "set_id", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_id long, prefix array<long>")


def shared_ngrams(described: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(set_id, gram) for the prefix n-grams that more than one set has.

    N-grams are dealt to bins by hash and travel packed, one row per batch and
    bin, so each is shuffled once. Frequent ones are kept without meeting their
    other owners: they are dealt by set, and no bin fills up with one of them.
    """
    grams = described.agg(F.sum(F.size("prefix"))).first()[0] or 0
    bins = grams // BIN_NGRAMS + 1

    def deal(batches):
        for batch in batches:
            ids, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            prefix = batch.column(1).take(pa.array(first))
            grams = prefix.flatten().to_numpy().view(U)
            sets = np.repeat(ids, prefix.value_lengths().to_numpy())
            known = np.zeros(len(grams), bool)
            if len(frequent):
                known = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams
            place = (mix(np.where(known, sets.view(U), grams)) % U(bins)).astype(np.int64) * 2 + known
            order = np.argsort(place, kind="stable")
            place = place[order]
            begins = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else np.zeros(0, int)
            ends = np.r_[begins, len(place)]
            yield pa.record_batch([pa.array(place[begins]), lists(sets[order], ends), lists(grams[order], ends)], ["bin", "sets", "grams"])

    def meet(dealt: pa.Table) -> pa.Table:
        sets, grams = (dealt[name].combine_chunks().flatten().to_numpy() for name in ("sets", "grams"))
        order = np.lexsort((sets, grams))
        sets, grams = sets[order], grams[order]
        same = grams[1:] == grams[:-1]
        new = np.r_[True, ~same | (sets[1:] != sets[:-1])]
        sets, grams = sets[new], grams[new]
        if dealt["bin"][0].as_py() % 2 == 0:
            same = grams[1:] == grams[:-1]
            shared = np.r_[False, same] | np.r_[same, False]
            sets, grams = sets[shared], grams[shared]
        return pa.table({"set_id": sets, "gram": grams})

    dealt = described.where("set_id is not null").select("set_id", "prefix").mapInArrow(deal, "bin long, sets array<long>, grams array<long>")
    return checkpoint(dealt.groupBy("bin").applyInArrow(meet, "set_id long, gram long"))


def block_pairs(sets: DataFrame, shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks of sets (set_id, block), and the pairs of blocks (a, b) in which some sets share a prefix n-gram.

    Uses up ``shared``.
    """
    least = sets.groupBy("set_id").agg((F.floor(F.first("n_shingles") / SPARE) + 1).alias("least"))
    # A similar partner shares at least ``least`` n-grams of the prefix. Sets without so many shared ones go,
    # and then those that shared them only with sets gone.
    for last in (False, True):
        again = shared
        if last:
            met = shared.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
            again = shared.join(met, "gram")
        enough = checkpoint(again.groupBy("set_id").agg(F.count("*").alias("found")).join(least, "set_id")
                            .where("found >= least").select("set_id"))
        fewer = checkpoint(again.join(checked_broadcast(enough, BROADCAST_IDS), "set_id", "left_semi"))
        discard(shared, enough)
        shared = fewer
    # The most widely shared n-gram of its prefix tells a set's family.
    family = checkpoint(shared.groupBy("set_id").agg(F.max(F.struct("n", "gram")).alias("top"))
                        .select("set_id", F.col("top.gram").alias("family")))
    parts = family.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = checkpoint(family.join(parts, "family").select(
        "set_id", F.xxhash64("family", F.pmod(F.xxhash64("set_id"), F.col("parts"))).alias("block")))
    met = (shared.join(blocks, "set_id").groupBy("gram").agg(F.sort_array(F.collect_set("block")).alias("met"))
           .groupBy("met").agg(F.count("*").alias("grams")))
    # Similar sets share at least ``least`` n-grams, so blocks that have fewer in common hold none.
    needed = blocks.join(least, "set_id").groupBy("block").agg(F.min("least").alias("needed"))
    common = (met.select("met", "grams", F.explode("met").alias("a")).select("a", F.explode("met").alias("b"), "grams")
              .where("a <= b").groupBy("a", "b").agg(F.sum("grams").alias("grams")))
    for side in "ab":
        common = common.join(needed.withColumnRenamed("block", side), side).where("a = b or grams >= needed").drop("needed")
    pairs = checkpoint(common.select("a", "b"))
    discard(shared, family)
    return blocks, pairs


def comparisons(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """(pair, block, within): the blocks that each comparison brings together.

    Blocks that hang together and hold few sets are compared all at once, so
    that their sets are sent only once; others are compared pair by pair.
    ``within`` tells whether sets of the same block are compared too.
    """
    together = components(pairs.where("a <> b"))
    cluster = F.coalesce("component", "block").alias("cluster")
    placed = members.join(together, members["block"] == together["id"], "left").select("block", "n", cluster)
    small = placed.groupBy("cluster").agg(F.sum("n").alias("sets")).withColumn("small", F.col("sets") <= BLOCK)
    placed = checkpoint(placed.join(small, "cluster").where("sets > 1"))
    at_once = placed.where("small").select(F.col("cluster").alias("pair"), "block", F.lit(True).alias("within"))
    large = placed.where("not small").select(F.col("block").alias("a"))
    by_pair = pairs.join(large, "a").select(
        F.xxhash64("a", "b").alias("pair"), F.explode(F.array_distinct(F.array("a", "b"))).alias("block"), F.expr("a = b").alias("within"))
    return checkpoint(at_once.union(by_pair))


def sketches(grams: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap of each n-gram set, in 64-bit words, and where each one begins.

    A bit is set when an odd number of n-grams fall on it. So two sets differ in
    at least as many n-grams as their bitmaps differ in bits. A bitmap has four
    to eight bits per n-gram, a power of two.
    """
    size = np.diff(at)
    words = 1 << np.ceil(np.log2(np.maximum(size / 16, 1))).astype(np.int64)
    begins = np.r_[0, np.cumsum(words)]
    bit = (grams & np.repeat((words * 64 - 1).astype(U), size)).astype(np.int64) + np.repeat(begins[:-1] * 64, size)
    odd = (np.bincount(bit, minlength=begins[-1] * 64) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(U), begins


def may_be_similar(size: np.ndarray, block: np.ndarray, bitmaps: list[np.ndarray], within: bool) -> np.ndarray:
    """Which sets of a comparison may have a similar one in it, by their sketches. None that has one is left out."""
    found = np.zeros(len(size), bool)
    words = np.array([len(b) for b in bitmaps])
    for n in np.unique(words):
        # Similar sets differ in size by a third at most, so their bitmaps are as long or twice as long.
        short, other = np.flatnonzero(words == n), np.flatnonzero((words == n) | (words == 2 * n))
        left = np.stack([bitmaps[i] for i in short])
        right = np.stack([bitmaps[i] if words[i] == n else bitmaps[i][:n] ^ bitmaps[i][n:] for i in other])
        step = max(1, 500_000 // right.size)
        for first in range(0, len(short), step):
            some = short[first : first + step]
            differ = np.bitwise_count(left[first : first + step, None] ^ right).sum(2, dtype=np.int64)
            differ = np.maximum(differ, np.abs(size[some, None] - size[other]))
            near = (100 + SIMILAR) * differ <= (100 - SIMILAR) * (size[some, None] + size[other])
            near &= some[:, None] != other if within else block[some, None] != block[other]
            found[some[near.any(1)]] = True
            found[other[near.any(0)]] = True
    return found


def likely(tables: pa.Table) -> pa.Table:
    """(pair, set_id) for the sets that may have a similar one in a comparison."""
    tables = tables.sort_by("pair").combine_chunks()
    pair, size, block = (tables[name].to_numpy() for name in ("pair", "size", "block"))
    sketch = tables["sketch"].combine_chunks()
    words, at = sketch.values.to_numpy().view(U), sketch.offsets.to_numpy()
    ends = np.r_[np.flatnonzero(pair[1:] != pair[:-1]) + 1, len(pair)]
    found = np.zeros(len(pair), bool)
    first = 0
    for last in ends:
        bitmaps = [words[at[i] : at[i + 1]] for i in range(first, last)]
        found[first:last] = may_be_similar(size[first:last], block[first:last], bitmaps, tables["within"][first].as_py())
        first = last
    return tables.select(["pair", "set_id"]).filter(pa.array(found))


def overlap_parts(tables: pa.Table) -> pa.Table:
    """Counts common n-grams of one fragment for all pairs of sets that a comparison (``pair``) brings together."""
    pair, owner = tables["pair"].to_numpy(), tables["set_id"].to_numpy()
    order = np.lexsort((owner, pair))
    tables, pair, owner = tables.take(pa.array(order)), pair[order], owner[order]
    grams = tables["grams"].combine_chunks()
    size = np.diff(grams.offsets.to_numpy())
    row = np.repeat(np.arange(len(size)), size)
    values = grams.flatten().to_numpy().view(U)
    group = np.r_[0, np.cumsum(pair[1:] != pair[:-1])]
    key = mix(values + group[row].astype(U) * U(0x94D049BB133111EB))
    order = np.argsort(key, kind="stable")
    key, row = key[order], row[order]
    new = (key[1:] != key[:-1]) | (group[row[1:]] != group[row[:-1]])
    begins = np.flatnonzero(np.r_[True, new]) if len(key) else np.zeros(0, int)
    length = np.diff(np.r_[begins, len(key)])
    ends = np.repeat(begins + length, length)
    later = ends - np.arange(len(key)) - 1  # rows behind this one with the same n-gram
    n = len(size)
    # Every comparison has a square of counters, so memory depends on its sets alone, not on what they share.
    members = np.bincount(group)
    first, square = (np.r_[0, np.cumsum(m)] for m in (members, members**2))
    counts = np.zeros(square[-1], np.int64)
    corner = (square[:-1] - first[:-1])[group] + (np.arange(n) - first[group]) * members[group]
    steps = np.cumsum(later)
    at = 0
    while at < len(key):
        to = max(at + 1, int(np.searchsorted(steps, (steps[at - 1] if at else 0) + 1_000_000)))
        left = np.repeat(np.arange(at, to), later[at:to])
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(later[at:to]) - later[at:to], later[at:to])
        counts += np.bincount(corner[row[left]] + row[right], minlength=len(counts))
        at = to
    found = np.flatnonzero(counts)
    of = np.searchsorted(square, found, "right") - 1
    place = found - square[of]
    cells = (first[of] + place // members[of]) * n + first[of] + place % members[of]
    one = lambda a: pa.array([a.astype(np.int64)], pa.list_(pa.int64()))
    return pa.table({"bin": tables["bin"].slice(0, 1), "sets": one(owner), "sizes": one(size),
                     "cells": one(cells), "counts": one(counts[found])})


def joined(links: np.ndarray, n: int) -> np.ndarray:
    """Smallest reachable row for each of ``n`` rows."""
    label = np.arange(n)
    while len(links):
        low = np.minimum(label[links[0]], label[links[1]])
        new = label.copy()
        np.minimum.at(new, links[0], low)
        np.minimum.at(new, links[1], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def sum_parts(tables: pa.Table) -> pa.Table:
    """Sums overlaps over the fragments and returns links enough to join what is similar."""
    sets = tables["sets"][0].values.to_numpy()
    n = len(sets)
    size = sum(x.values.to_numpy() for x in tables["sizes"])
    cells, back = np.unique(tables["cells"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    overlap = np.bincount(back, tables["counts"].combine_chunks().flatten().to_numpy(), len(cells)).astype(np.int64)
    left, right = cells // n, cells % n
    similar = (100 * overlap >= SIMILAR * (size[left] + size[right] - overlap)) & (sets[left] != sets[right])
    label = joined(np.stack([left[similar], right[similar]]), n)
    moved = label != np.arange(n)
    return pa.table({"a": sets[label[moved]], "b": sets[moved]})


def similar_sets(docs: DataFrame, sets: DataFrame, shared: DataFrame) -> DataFrame:
    """Links (a, b) between set ids that join all similar sets. Uses up ``shared``."""
    blocks, pairs = block_pairs(sets, shared)

    def cut(batches):
        for batch in batches:
            for _, data, offsets in runs(batch.column(0)):
                grams, at = shingle_sets(data, offsets, WORDS)
                size = np.diff(at)
                sums = np.r_[U(0), np.cumsum(mix(grams + U(1)))]
                ids = mix(sums[at[1:]] - sums[at[:-1]] + size.astype(U)).view(np.int64)
                owner = np.repeat(np.arange(len(size)), size)
                fragment = (grams >> U(62)).astype(np.int64)
                sketch = lists(*sketches(grams, at))
                for part in range(FRAGMENTS):
                    own = fragment == part
                    yield pa.record_batch(
                        [pa.array(ids), pa.array(np.full(len(ids), part, np.int32)),
                         lists(grams[own], np.r_[0, np.cumsum(np.bincount(owner[own], minlength=len(size)))]),
                         pa.array(size.astype(np.int64)), sketch if part == 0 else pa.nulls(len(ids), sketch.type)],
                        ["set_id", "fragment", "grams", "size", "sketch"])

    chosen = (sets.join(blocks, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id").where("doc_id is not null").distinct())
    unnamed = docs.where("doc_id is null").select("text")
    texts = docs.join(checked_broadcast(checkpoint(chosen), BROADCAST_IDS), "doc_id", "left_semi").select("text").union(unnamed)
    fragments = texts.mapInArrow(cut, "set_id long, fragment int, grams array<long>, size long, sketch array<long>").join(blocks, "set_id")
    fragments = checkpoint(fragments.dropDuplicates(["set_id", "fragment"]))
    members = checkpoint(blocks.groupBy("block").agg(F.count("*").alias("n")))
    sides = comparisons(pairs, members)
    rows = sides.join(members, "block").agg(F.sum("n")).first()[0] or 0
    sent = checked_broadcast(sides.withColumn("bin", F.pmod(F.xxhash64("pair"), F.lit(rows // (8 * BLOCK) + 1))), BROADCAST_SIDES)
    sketched = fragments.where("fragment = 0").select("set_id", "block", "size", "sketch").join(sent, "block")
    likeliest = checkpoint(sketched.groupBy("bin").applyInArrow(likely, "pair long, set_id long"))
    bins = likeliest.count() // (2 * BLOCK) + 1
    placed = likeliest.withColumn("bin", F.pmod(F.xxhash64("pair"), F.lit(bins)))
    found = []
    for turn in range(PASSES):
        sent = checked_broadcast(placed.where(F.col("bin") % PASSES == turn), BROADCAST_SIDES)
        compared = fragments.join(sent, "set_id").select("bin", "pair", "fragment", "set_id", "grams")
        parts = compared.groupBy("bin", "fragment").applyInArrow(
            overlap_parts, "bin long, sets array<long>, sizes array<long>, cells array<long>, counts array<long>")
        found.append(checkpoint(parts.groupBy("bin").applyInArrow(sum_parts, "a long, b long")))
    links = checkpoint(reduce(DataFrame.union, found))
    discard(*found)
    discard(blocks, pairs, fragments, members, sides, likeliest)
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text, ...).

    ``component_id`` is the smallest doc_id reachable by links of at least
    75 % similarity. A text of fewer than five words has its whole word
    sequence as its one n-gram. Null, empty and wordless texts have none and
    link with nothing. Rows with a null id take part, but never name a
    component unless all its rows lack an id. N-grams and sets are compared by
    64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = frequent_ngrams(docs.select("text"))
    described = checkpoint(sets_with_prefixes(docs, frequent))
    sets = checkpoint(described.drop("prefix"))
    shared = shared_ngrams(described, frequent)
    discard(described)
    of_sets = components(similar_sets(docs, sets, shared))
    named = sets.join(of_sets, sets["set_id"] == of_sets["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group"))
    named = checkpoint(named)
    first = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return named.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id, an id before none.

    Rows are told apart by id and text together, so unrelated texts with the
    same id all stay, and rows without an id are compared like all others.
    """
    docs = without(docs, "__row").withColumn("__row", F.xxhash64("doc_id", F.lit("/"), "text"))
    groups = near_duplicates(docs.select(F.col("__row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("__row"), F.col("component_id").alias("group")).distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = docs.select("doc_id", "__row").join(groups, "__row").groupBy("group").agg(F.min_by("__row", order).alias("__row"))
    return docs.join(first, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of five-word shingles and near-duplicate group of every document of ``documents``."""
    return near_duplicates(table(spark, folder, "documents"))
