"""Hashing many texts at once with numpy, for use inside tasks.

Any substring's 64-bit hash comes from two entries of a running polynomial
hash, so words, word sequences and byte windows of a whole batch are hashed
without a Python loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15
#: Texts are handled in runs of about this many bytes; a longer text forms a run of its own.
RUN_BYTES = 4 << 20


@lru_cache(1)
def byte_values() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 2**64, 256, dtype=U) | U(1)


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64, kept while runs are of the usual length."""
    got = _powers.get(base)
    if got is None or len(got) < n:
        got = np.full(max(n, RUN_BYTES + 1), U(base), U)
        got[0] = 1
        np.multiply.accumulate(got, out=got)
        if n <= 4 * RUN_BYTES:
            _powers[base] = got
    return got[:n]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


class Hashed:
    """Running hash of a byte array."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, U)
        np.cumsum(byte_values()[data] * powers(BASE, n), out=self.sums[1:])
        self.inverse = powers(pow(BASE, -1, 2**64), n + 1)

    def substrings(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, k: int) -> np.ndarray:
        """Hashes of all k-byte windows."""
        return mix((self.sums[k:] - self.sums[:-k]) * self.inverse[: len(self.sums) - k])


def runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs: (first row, bytes, offsets of the rows in them). Null reads as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        last = min(last, len(texts), first + 60_000)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and each text's first word (one entry more than texts)."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    gap = np.zeros(256, bool)
    gap[[32, *range(9, 14)]] = True
    inside = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.r_[False, inside[:-1]] & ~edge[:-1] if len(data) else inside
    after = np.r_[inside[1:], False] & ~edge[1:] if len(data) else inside
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Hashed(lower[data]).substrings(starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct k-word shingles as sorted hashes, and where each text's begin.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    words, first = word_hashes(data, offsets)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count), dtype=np.uint16), count)
    place = np.arange(len(words)) - first[:-1][text]
    length = np.minimum(count, k)
    starts = np.flatnonzero(place <= (count - length)[text])
    h = np.zeros(len(starts), U)
    span = length[text[starts]]
    for i in range(k):
        more = i < span
        h = np.where(more, (h * U(0xBF58476D1CE4E5B9)) + mix(words[np.minimum(starts + i, len(words) - 1)] + U(i)), h) if len(starts) else h
    h, owner = mix(h + span.astype(U)), text[starts]
    order = np.argsort(h)
    order = order[np.argsort(owner[order], kind="stable")]
    h, owner = h[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    h, owner = h[new], owner[new]
    return h, np.searchsorted(owner, np.arange(len(count) + 1))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column of longs from flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))
