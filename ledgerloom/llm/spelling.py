"""Grouping spelling variants: words that differ from a much commoner word by one character.

Near words are found with a bit-sliced index. For every position and letter a bitset marks the words that have the
letter there. Going through a word's letters, two sets are kept for it at once: the words that agree so far, and those
that agree but for one error, where a missing letter moves the position by one. One pass over bitsets thus compares a
word with a whole block of others.

What must meet in a block follows from the one error allowed: it lies in one quarter of the shorter word, and everything
before and after that quarter is equal. Each word is therefore filed under its text around each quarter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint, discard, ship_package

QUARTERS = 4
# Words compared together; bitsets are as long.
BLOCK = 1024
# Distinct words that a task counts before it hands them on.
MOST_COUNTED = 1 << 20
LETTERS = "A-Za-zÀ-ÿ"


def word_counts(texts: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n) for the words of ``text`` with at least ``shortest`` letters that occur ``least`` times or more.

    A word is a run of Latin letters of any length, of which A to Z are lower-cased. Null texts have none.
    """
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # Bytes have no other letters to lower-case than A to Z.
                    counts.update(run.findall(text.as_py().encode().lower().decode()))
                if len(counts) > MOST_COUNTED:
                    yield pa.record_batch([pa.array(counts.keys()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _filed(words: DataFrame) -> DataFrame:
    """Each word around each quarter: once as the shorter or equal word of a pair, once as the longer one."""
    places = [F.struct((F.length("word") - longer).alias("short"), F.lit(quarter).alias("quarter"), F.lit(longer).alias("longer"))
              for longer in (0, 1) for quarter in range(QUARTERS)]
    start = F.floor(F.col("quarter") * F.col("short") / QUARTERS).cast("int")
    after = F.floor((F.col("quarter") + 1) * F.col("short") / QUARTERS).cast("int") + F.col("longer")
    return words.select("word", "n", F.explode(F.array(*places)).alias("p")).select("word", "n", "p.*").select(
        "short", "quarter", F.substring("word", F.lit(1), start).alias("head"), F.substring("word", after + 1, F.length("word")).alias("tail"),
        F.substring("word", start + 1, after - start).alias("middle"), "n")


class _Index:
    """The words of a block: for each position of the middle, one bitset per letter; and one per group."""

    def __init__(self, middles: np.ndarray, groups: np.ndarray):
        self.n = len(middles)
        self.letters = [self._sets(column) for column in middles.T]
        self.groups = self._sets(groups)

    def _sets(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, which = np.unique(values, return_inverse=True)
        marks = np.zeros((len(found) + 1, -(-self.n // 64) * 64), bool)  # the last set is empty
        marks[which, np.arange(self.n)] = True
        return found, np.packbits(marks, axis=1, bitorder="little").view(np.uint64)

    def having(self, sets: tuple[np.ndarray, np.ndarray], values: np.ndarray) -> np.ndarray:
        """For each value, the set of words that have it."""
        found, bits = sets
        at = np.minimum(np.searchsorted(found, values), len(found) - 1)
        return bits[np.where(found[at] == values, at, len(found))]

    def one_error(self, middles: np.ndarray, groups: np.ndarray, first_quarter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``middles``, word of the index) with one letter replaced, or one more in the index's word.

        Middles end with 0, which stands behind the last letter of all words and so compares their lengths too.
        """
        equal = shifted = self.having(self.groups, groups)
        replaced = added = np.zeros_like(equal)
        for place in range(middles.shape[1] - 1):
            letter = middles[:, place]
            here, next_ = (self.having(self.letters[p], letter) for p in (place, place + 1))
            ended = self.having(self.letters[place], np.zeros_like(letter))
            replaced = (replaced & here) | np.where(letter[:, None] > 0, equal & ~here & ~ended, np.uint64(0))
            added = (added | (equal & ~ended)) & next_
            shifted = shifted & next_ & (~ended if place == 0 else ~np.uint64(0))
            equal = equal & here
        # A letter added in front of a quarter's text also counts as added at the end of the quarter before, which has it.
        added = np.where(first_quarter[:, None], added, added & ~shifted)
        return np.nonzero(np.unpackbits((replaced | added).view(np.uint8), axis=1, bitorder="little")[:, : self.n])


def _compare(rows: list[tuple]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers with one error between them, over whole groups of rows."""
    width = max(len(r[4]) for r in rows) + 2
    middles = np.array([r[4] for r in rows], f"U{width}").view(np.uint32).reshape(len(rows), width)
    groups = np.cumsum([0] + [a[:4] != b[:4] for a, b in zip(rows, rows[1:])])
    shorter = np.array([len(r[2]) + len(r[3]) + len(r[4]) == r[0] for r in rows])
    first_quarter = np.array([r[1] == 0 for r in rows])
    # One group may be larger than a block: each of its blocks is then compared with every other.
    size = max(1, min(BLOCK, (BLOCK << 10) // width))
    blocks = range(0, len(rows), size)
    for a in blocks:
        index = _Index(middles[a : a + size], groups[a : a + size])
        for b in blocks:
            if groups[min(b + size, len(rows)) - 1] >= groups[a] and groups[b] <= groups[min(a + size, len(rows)) - 1]:
                asked = np.flatnonzero(shorter[b : b + size]) + b
                if len(asked):
                    row, found = index.one_error(middles[asked], groups[asked], first_quarter[asked])
                    yield asked[row], found + a


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that differ by one character inserted, deleted or replaced."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        waiting: list[tuple] = []

        def found() -> pa.RecordBatch:
            text = ["".join((r[2], r[4], r[3])) for r in waiting]
            out = []
            for left, right in _compare(waiting):
                for a, b in zip(left.tolist(), right.tolist()):
                    out.append((text[a], text[b], waiting[b][5]))
                    if len(text[a]) < len(text[b]):  # equally long words find each other
                        out.append((text[b], text[a], waiting[a][5]))
            columns = zip(*out) if out else ((), (), ())
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["word", "near", "near_n"])

        for _, group in groupby(rows, key=lambda r: r[:4]):
            group = list(group)
            if len(group) > 1:
                waiting += group
            if len(waiting) >= BLOCK:
                yield found()
                waiting = []
        if waiting:
            yield found()

    ship_package(words.sparkSession)
    place = ["short", "quarter", "head", "tail"]
    return _filed(words).repartition(*place).sortWithinPartitions(*place).mapInArrow(pairs, "word string, near string, near_n long")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``words`` (word, n; each word once) with the commoner spelling that each is probably a variant of.

    ``form`` is the near word of largest ``n``, the smallest of equals, if it is at least ``times`` as common as the word;
    else null. ``form_n`` is its n, ``n_near`` the number of near words, and ``root`` the word reached by going from form to
    form, or the word itself. Empty words are near to words of one letter. No words give no rows.
    """
    words = checkpoint(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    common = -F.col("best.col1") >= times * F.col("n")
    forms = checkpoint(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.col1")).alias("form_n")))
    # Each step to a form multiplies n, so there are few.
    step = forms.filter("form is not null").select(F.col("word").alias("root"), F.col("form").alias("further"))
    roots = checkpoint(step.select(F.col("root").alias("word"), F.col("further").alias("root")))
    while True:
        moved = checkpoint(roots.select("word", "root").join(step, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        discard(roots)
        roots = moved
        if moved.filter("further is not null").isEmpty():
            break
    result = forms.join(roots.select("word", "root"), "word", "left")
    discard(words)
    return result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
