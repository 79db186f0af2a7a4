"""Removing long byte strings that occur more than once, with a growing index of suffix arrays.

The suffix arrays are sparse: in every 200-byte string the 100-byte window with
the smallest hash is an anchor, so equal strings have equal anchors in equal
places, and only suffixes starting at anchors are kept. They are sorted by the
hash of their first 100 bytes.

The index is a family of levels, each twice the size of the one below. A new
batch becomes a sorted run, is merge-joined with itself and every level to find
suffixes that begin alike, and then merges with levels of its own size.

Suffixes that begin alike are then followed to their full length: where a whole
stretch around an anchor occurs twice, all its strings do; where it doesn't,
its 200-byte strings are looked up one by one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.fingerprints import Hashed, U, mix, runs
from ledgerloom.llm.tables import table
from ledgerloom.session import checkpoint, discard, ship_package

LENGTH, ANCHOR = 200, 100
#: ``back``: bytes from the first of the ``n`` strings that an anchor stands for to the anchor.
SUFFIX = "row long, anchor int, back int, n int, head long, stretch long"
#: Single strings are counted in this many passes, so that only a part of them is being shuffled at a time.
PASSES = 4


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of a run of texts: text, position, first of the ``n`` strings it stands for, hashes of head and stretch."""
    nothing = tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, U),) * 2
    if len(data) < LENGTH:
        return nothing
    hashed = Hashed(data)
    heads = hashed.windows(ANCHOR)
    bits = U(max(24, int(len(data)).bit_length()))
    low = (heads >> bits << bits) | np.arange(len(heads), dtype=U)
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    at = (low & ((U(1) << bits) - U(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
    strings = np.flatnonzero(np.arange(len(at)) + LENGTH <= offsets[1:][text])
    if not len(strings):
        return nothing
    at, text = at[strings], text[strings]
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
    n = np.diff(np.r_[first, len(at)])
    at, text, start = at[first], text[first], strings[first]
    stretch = mix(hashed.substrings(start, start + n - 1 + LENGTH) + (at - start).astype(U))
    return text, at - offsets[text], start - offsets[text], n, heads[at], stretch


def suffixes(docs: DataFrame) -> DataFrame:
    """Sparse suffix array entries of ``docs`` (row, text)."""

    def entries(batches):
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, data, offsets in runs(batch.column(1)):
                text, at, start, n, head, stretch = anchors(data, offsets)
                yield pa.record_batch([pa.array(rows[first + text]), *(pa.array(x.astype(np.int32)) for x in (at, at - start, n)),
                                       pa.array(head.view(np.int64)), pa.array(stretch.view(np.int64))],
                                      ["row", "anchor", "back", "n", "head", "stretch"])

    return docs.select("row", "text").mapInArrow(entries, SUFFIX)


class SuffixLevels:
    """The index: levels (rank, suffixes) sorted by head, and the heads that occur more than once."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.repeated: list[DataFrame] = []

    def add(self, docs: DataFrame) -> None:
        """Adds a batch; batches should be of about equal size."""
        run, rank = checkpoint(suffixes(docs).sortWithinPartitions("head")), 0
        self.repeated.append(checkpoint(run.groupBy("head").agg(F.count("*").alias("n")).where("n > 1").select("head")))
        for _, level in self.levels:
            self.repeated.append(checkpoint(run.select("head").join(level.select("head"), "head", "left_semi").distinct()))
        while self.levels and self.levels[-1][0] == rank:
            older = self.levels.pop()[1]
            # Rows break ties, so that a head found all over the corpus spans several partitions.
            merged = checkpoint(run.union(older).repartitionByRange("head", "row").sortWithinPartitions("head"))
            discard(run, older)
            run, rank = merged, rank + 1
        self.levels.append((rank, run))

    def matches(self) -> DataFrame:
        """Suffixes whose first bytes occur elsewhere too."""
        heads = checkpoint(reduce(DataFrame.union, self.repeated).distinct())
        found = checkpoint(reduce(DataFrame.union, [level.join(heads, "head", "left_semi") for _, level in self.levels]))
        discard(heads)
        return found

    def close(self) -> None:
        """Deletes the index."""
        discard(*self.repeated, *(level for _, level in self.levels))


def single_strings(docs: DataFrame) -> DataFrame:
    """(row, start, string) for the strings at the anchors listed in ``wanted``."""

    def look_up(batches):
        for batch in batches:
            rows, wanted = batch.column(0).to_numpy(), batch.column(2)
            for first, data, offsets in runs(batch.column(1)):
                text, at, start, n, _, _ = anchors(data, offsets)
                lists = wanted.slice(first, len(offsets) - 1)
                owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                chosen = np.isin(text << 32 | at, owner << 32 | lists.flatten().to_numpy().astype(np.int64))
                text, start, n = text[chosen], start[chosen], n[chosen]
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start, n)
                text = np.repeat(text, n)
                begin = place + offsets[text]
                strings = Hashed(data).substrings(begin, begin + LENGTH)
                yield pa.record_batch([pa.array(rows[first + text]), pa.array(place.astype(np.int32)), pa.array(strings.view(np.int64))],
                                      ["row", "start", "string"])

    return docs.select("row", "text", "wanted").mapInArrow(look_up, "row long, start int, string long")


def remove(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, spans) without the bytes of their spans."""

    def cut(batches):
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch.column(i) for i in range(3))):
                data = (text.as_py() or "").encode()
                kept, at, removed, n_spans = [], 0, 0, 0
                end = -1
                for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if span[0] > end:
                        if end >= 0:
                            at = end
                        kept.append(data[at : span[0]])
                        n_spans += 1
                        removed -= span[0]
                        end = span[1]
                        removed += end
                    elif span[1] > end:
                        removed += span[1] - end
                        end = span[1]
                kept.append(data[max(end, 0) :])
                kept = b"".join(kept)
                out.append((doc_id.as_py(), len(data), removed, n_spans, kept))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])] if out else
                                  [pa.array([], t) for t in [pa.int64()] * 4 + [pa.binary()]],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_spans(docs: DataFrame, batches: int = 2) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text, ...).

    Removes each UTF-8 byte covered by a 200-byte string that also starts
    anywhere else in ``docs``, in the same text or another; ``kept`` holds the
    other bytes, which may cut a character. Overlapping strings count. Null
    text is empty. Rows equal in id and text are judged as separate documents.
    Strings are compared by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    index = SuffixLevels()
    for batch in range(batches):
        index.add(docs.where(F.pmod("row", F.lit(batches)) == batch))
    alike = index.matches()
    index.close()
    twice = alike.groupBy("stretch").agg(F.count("*").alias("times"), F.min(F.struct("row", "anchor")).alias("first"))
    found = checkpoint(alike.join(twice, "stretch"))
    discard(alike)
    whole = found.where("times > 1")
    # Where a stretch is unique, its strings may still occur in others around the same head; one of each suffices.
    open_heads = found.where("times = 1").select("head").distinct()
    asked = (found.where((F.col("times") == 1) | (F.struct("row", "anchor") == F.col("first")))
             .join(open_heads, "head", "left_semi").groupBy("row").agg(F.collect_set("anchor").alias("wanted")))
    strings = checkpoint(single_strings(docs.join(asked, "row").dropDuplicates(["row"])))
    single = []
    for turn in range(PASSES):
        some = strings.where(F.pmod("string", F.lit(PASSES)) == turn)
        again = some.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
        single.append(checkpoint(some.join(again, "string", "left_semi").select("row", "start", (F.col("start") + LENGTH).alias("end"))))
    discard(strings)
    start = F.col("anchor") - F.col("back")
    stretches = whole.select("row", start.alias("start"), (start + F.col("n") - 1 + LENGTH).alias("end"))
    spans = checkpoint(reduce(DataFrame.union, single, stretches)
                       .groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    discard(found, *single)
    return remove(docs.join(spans, "row", "left"))


def documents_without_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``documents`` without the 200-byte strings that occur more than once."""
    return without_repeated_spans(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
