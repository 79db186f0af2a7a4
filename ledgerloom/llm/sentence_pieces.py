"""Encoding texts into sentence pieces and decoding them, with all words of a batch merged at once.

A byte-pair model joins, again and again, the pair of neighbouring symbols whose piece has the best score, the leftmost
of equals. No piece crosses from a word into the white space behind it, so words are independent. The distinct new words
of a batch form one flat array of symbols, and each round merges the best pairs of all of them together, until no pair
is left. Results are kept per worker, so a common word is merged once.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import table, without
from ledgerloom.session import ship_package

SPACE = "▁"
NONE = np.iinfo(np.int32).max
# Characters or words handled together, and token ids remembered per worker.
PART = 1 << 18
MOST_REMEMBERED = 1 << 21

codecs.register_error("each byte", lambda e: ("�" * (e.end - e.start), e.end))


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of the runs that start at ``starts`` and have ``counts`` elements, one run after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class Pieces:
    """A byte-pair sentence piece model with byte fallback, as lookup tables."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        self.end = model.eos_id()
        self.prefixed = self.normalize("a") == SPACE + "a"
        n = len(model)
        special = [model.is_control(i) or model.is_unknown(i) for i in range(n)]
        self.bytes = np.array([i for i in range(n) if model.is_byte(i)], np.int32)
        if len(self.bytes) != 256:
            raise ValueError("the model has no pieces for single bytes")
        known = {model.id_to_piece(i): i for i in range(n) if not special[i] and not model.is_byte(i)}

        # What each id stands for, as bytes in one array.
        texts = [b"" if special[i] else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        for value, i in enumerate(self.bytes):
            texts[i] = bytes([value])
        self.text_size = np.array([len(t) for t in texts])
        self.text_start = np.cumsum(self.text_size) - self.text_size
        self.text = np.frombuffer(b"".join(texts), np.uint8)

        # Symbols: piece ids, then characters that only occur within pieces, then all other characters.
        symbols = dict(known)
        for c in sorted({c for piece in known for c in piece} - set(known)):
            symbols[c] = n + len(symbols) - len(known)
        self.n_pieces, self.n_symbols = n, n + len(symbols) - len(known)
        self.symbol = np.arange(0x110000) + self.n_symbols
        for c, s in symbols.items():
            if len(c) == 1:
                self.symbol[ord(c)] = s

        # Every way to put a piece together from two symbols, with the rank of the piece's score.
        ranks = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in known.values()}, reverse=True))}
        joins = sorted((symbols[p[:k]] * self.n_symbols + symbols[p[k:]], ranks[model.get_score(i)], i)
                       for p, i in known.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        self.pair, self.rank, self.joined = (np.array(c, np.int64) for c in zip(*joins))
        self.neighbours = np.unique([symbols[a] * self.n_symbols + symbols[b] for p in known for a, b in zip(p, p[1:])])

        # Words end before white space, unless a piece goes on there.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in known)
        self.words = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.word_start = None if crossing else re.compile(f"(?<=[^{SPACE}]){SPACE}")
        # Pieces of white space alone that all score last fill up from the left, each to the longest one's length.
        blanks = {p: ranks[model.get_score(i)] for p, i in known.items() if set(p) == {SPACE} and len(p) > 1}
        alone = all(set(p) == {SPACE} for p in known if len(p) > 1 and ranks[model.get_score(known[p])] == len(ranks) - 1)
        self.longest_blank = max(map(len, blanks)) if blanks and alone and set(blanks.values()) == {len(ranks) - 1} else None
        self.forget()

    def forget(self) -> None:
        self.numbers, self.ids = _Numbers(), np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _joins(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair makes; the rank is ``NONE`` where it makes none."""
        pair = np.where((left < self.n_symbols) & (right < self.n_symbols), left * self.n_symbols + right, -1)
        at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        return np.where(self.pair[at] == pair, self.rank[at], NONE), self.joined[at]

    def _independent(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Numbers the stretches that no merge can leave: at most words, cut where no piece has the two neighbours."""
        first = np.ones(len(symbols), bool)
        pair = np.where((symbols[:-1] < self.n_symbols) & (symbols[1:] < self.n_symbols), symbols[:-1] * self.n_symbols + symbols[1:], -1)
        at = np.minimum(np.searchsorted(self.neighbours, pair), len(self.neighbours) - 1)
        first[1:] = (word[1:] != word[:-1]) | (self.neighbours[at] != pair)
        if self.longest_blank:
            blank = symbols == self.symbol[ord(SPACE)]
            run = np.flatnonzero(blank & np.append(True, ~blank[:-1] | (word[1:] != word[:-1])))
            place = np.arange(len(symbols))
            since = place - run[np.maximum(np.searchsorted(run, place, "right") - 1, 0)] if len(run) else place
            first |= blank & (since % self.longest_blank == 0)
        return np.cumsum(first)

    def _merge(self, symbols: np.ndarray, stretch: np.ndarray) -> np.ndarray:
        """Merges every stretch to the end; symbols merged into their left neighbour become -1."""
        result = np.full(len(symbols), -1)
        place = np.arange(len(symbols))
        rank, piece = self._joins(symbols, np.append(symbols[1:], self.n_symbols))
        rank[:-1][stretch[1:] != stretch[:-1]] = NONE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            # Stretches without a pair are finished.
            done = best == NONE
            if done.any():
                result[place[done]] = symbols[done]
                symbols, stretch, place, rank, piece, best = (a[~done] for a in (symbols, stretch, place, rank, piece, best))
                continue
            # The best pairs, leaving out those that overlap one further left.
            at = np.flatnonzero(rank == best)
            run = np.flatnonzero(np.append(True, np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            # A merged pair may at once make an equal or better pair, which then comes before those further right.
            made, own = piece[at], stretch[at]
            before = np.where(np.append(False, at[1:] - at[:-1] == 2), np.append(0, made[:-1]), symbols[at - 1])
            after = np.minimum(at + 2, len(symbols) - 1)
            again = (self._joins(before, made)[0] <= rank[at]) & (at > 0) & (stretch[at - 1] == own)
            again |= (self._joins(made, symbols[after])[0] <= rank[at]) & (after == at + 2) & (stretch[after] == own)
            earlier = np.cumsum(again) - again
            start = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            at = at[earlier == np.repeat(earlier[start], np.diff(np.append(start, len(own))))]
            # Merge, close the gaps, and look up the pairs next to what was merged.
            symbols[at] = piece[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, stretch, place, rank, piece = (a[keep] for a in (symbols, stretch, place, rank, piece))
            near = np.zeros(len(symbols) + 1, bool)
            near[at] = near[at - 1] = True  # what would stand before the first symbol is put last, and left out
            changed = np.flatnonzero(near[:-1])
            right = np.minimum(changed + 1, len(symbols) - 1)
            new, piece[changed] = self._joins(symbols[changed], symbols[right])
            rank[changed] = np.where((right > changed) & (stretch[right] == stretch[changed]), new, NONE)
        return result

    def _learn(self, words: list[str]) -> None:
        """Encodes words and remembers their ids."""
        code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.symbol[code]
        merged = self._merge(symbols.copy(), self._independent(symbols, word))
        left = merged >= 0
        merged, word, code = merged[left], word[left], code[left]
        # Characters without a piece fall back to their bytes.
        unknown = merged >= self.n_pieces
        size = np.where(unknown, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000), 1)
        ids = np.repeat(merged, size)
        ids[np.repeat(unknown, size)] = self.bytes[np.frombuffer(code[unknown].tobytes().decode("utf-32-le").encode(), np.uint8)]
        counts = np.bincount(np.repeat(word, size), minlength=len(words))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def _parts(self, text: str):
        """A text in parts that end where a word does."""
        at = 0
        while at < len(text):
            cut = self.word_start.search(text, at + PART) if self.word_start else None
            end = cut.start() if cut else len(text)
            yield self.words.findall(text, at, end)
            at = end

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text. New words of many texts are learnt together."""
        ids: list[list[np.ndarray]] = []
        waiting: list[tuple[list[np.ndarray], np.ndarray]] = []
        size = 0
        for text in texts:
            ids.append([])
            for words in self._parts(self.normalize(text)):
                waiting.append((ids[-1], np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))))
                size += len(words)
                if size > PART:
                    self._look_up(waiting)
                    waiting, size = [], 0
        self._look_up(waiting)
        end = np.array([self.end], np.int32)
        return [np.concatenate([*parts, end]) for parts in ids]

    def _look_up(self, waiting: list[tuple[list[np.ndarray], np.ndarray]]) -> None:
        """Adds the ids of numbered words to the texts they belong to."""
        new = len(self.numbers) - len(self.starts)
        if new:
            self._learn([*islice(reversed(self.numbers), new)][::-1])
        for out, number in waiting:
            out.append(self.ids[_ragged(self.starts[number], self.counts[number])])
        if len(self.ids) > MOST_REMEMBERED:
            self.forget()

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that form no character read as U+FFFD each."""
        data = self.text[_ragged(self.text_start[ids], self.text_size[ids])].tobytes()
        return data[self.prefixed and data[:1] == b" " :].decode(errors="each byte")


@lru_cache(1)
def pieces(model: str) -> Pieces:
    return Pieces(model)


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each text and the end id.

    ``model`` is the path of a byte-pair sentence piece model that every worker can read. A null text reads as empty and
    gives the end id alone; texts of any length are encoded whole. A column already named ``ids`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        model_pieces = pieces(model)
        return pa.array(model_pieces.encode(t.as_py() or "" for t in texts), pa.list_(pa.int32()))

    ship_package(docs.sparkSession)
    return without(docs, "ids").select("*", ids(F.col(text).cast("string")).alias("ids"))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for; null and no ids give an empty text."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        model_pieces = pieces(model)
        return pa.array([model_pieces.decode(i.values.to_numpy(zero_copy_only=False)) if i.is_valid else "" for i in ids], pa.string())

    ship_package(encoded.sparkSession)
    return without(encoded, "decoded").select("*", decoded("ids").alias("decoded"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``, with checksums of their piece ids and of the text decoded from them."""
    docs = encode(table(spark, folder, "documents").select("doc_id", "text"), default_model())
    return decode(docs, default_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
