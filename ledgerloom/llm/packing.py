"""Packing tokenised documents into sequences of a fixed length with little padding.

Documents are cut into pieces of at most the sequence length. Only the
histogram of piece lengths, at most one entry per length, goes to the driver.
There lengths are placed longest first, each into the shortest pack with room,
for all packs of one pattern at once. The patterns then find their pieces by
rank: the n-th piece of a length takes the n-th place made for that length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import Counter
from functools import lru_cache
from unicodedata import normalize

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import table
from ledgerloom.session import checkpoint, discard, ship_package

END = (1).to_bytes(4, "little")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, task int, nth long"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, looked up once per word and worker.

    The tokenizer never joins characters across white space, so a text's ids
    are its words' ids. A last full stop or comma after a letter is a token run
    of its own, which lets "word," share the entry of "word".
    """

    MOST = 1_000_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if len(text) > 1 and text[-1] in ".," and normalize("NFC", text[-2]).lower().isalpha() and "<|" not in text:
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = b"".join(i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        if len(self) > self.MOST:
            self.clear()
        data = (text or "").encode()
        return b"".join(map(self.__getitem__, (data if b"<|" in data else data.lower()).split())) + END


@lru_cache(1)
def word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def tokenized_pieces(docs: DataFrame, tokenizer: str, most: int) -> DataFrame:
    """Pieces of at most ``most`` ids; ``ids`` holds them as little-endian 32-bit numbers.

    Each piece knows how many of its length came before it in its ``task``, which gives ranks without moving any ids.
    """

    def cut(batches):
        words = word_ids(tokenizer)
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = []
                part = batch.slice(first, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = words.text(text.as_py())
                    for at in range(0, len(ids), 4 * most):
                        piece = ids[at : at + 4 * most]
                        length = len(piece) // 4
                        rows.append((doc_id, at // 4, length, zlib.crc32(piece), len(ids) // 4, piece, task, seen[length]))
                        seen[length] += 1
                types = [pa.int64()] * 5 + [pa.binary(), pa.int32(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "task", "nth"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_histogram(counts: dict[int, int], most: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with the number of packs that follow each."""
    packs: dict[tuple[int, ...], int] = {}
    heap: list[tuple[int, tuple[int, ...]]] = []  # (filled, pattern): the shortest pack first
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            while heap and heap[0][1] not in packs:
                heapq.heappop(heap)
            if heap and heap[0][0] + length <= most:
                filled, pattern = heap[0]
                n = min(left, packs[pattern])
                packs[pattern] -= n
                if not packs[pattern]:
                    del packs[pattern]
            else:
                filled, pattern, n = 0, (), left
            pattern += (length,)
            if pattern not in packs:
                heapq.heappush(heap, (filled + length, pattern))
            packs[pattern] = packs.get(pattern, 0) + n
            left -= n
    return list(packs.items())


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, sequence of the first, offset) of the places that the patterns make."""
    rows, used, sequence = [], {}, 0
    for pattern, n in patterns:
        offset = 0
        for length in pattern:
            rank = used.get(length, 0)
            rows.append((length, rank, rank + n - 1, sequence, offset))
            used[length] = rank + n
            offset += length
        sequence += n
    return rows


def pack(pieces: DataFrame, most: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. ``pieces`` is read several times: write it out before."""
    spark = pieces.sparkSession
    own = [c for c in pieces.columns if c not in ("task", "nth")]
    per_task = checkpoint(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if not counts:
        return pieces.select(*own, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    # The few counts are broadcast by the planner, so that the pieces and their ids stay where they are.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = checkpoint(per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    discard(per_task)
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    made = F.broadcast(spark.createDataFrame(places(pack_histogram(counts, most)),
                                             "l long, low long, high long, first long, offset long"))
    return (ranked.join(made, (F.col("length") == F.col("l")) & F.col("rank").between(F.col("low"), F.col("high")))
            .withColumn("sequence_id", F.col("first") + F.col("rank") - F.col("low"))
            .select(*own, "sequence_id", "offset"))


def packed_documents(docs: DataFrame, tokenizer: str, most: int = 2048) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) with their ids and places in sequences of at most ``most`` ids.

    Each document ends with id 1; a null or empty text is that id alone.
    ``tokenizer`` is the path of a tokenizer file that every worker can read.
    """
    ship_package(docs.sparkSession)
    return pack(checkpoint(tokenized_pieces(docs, tokenizer, most)), most)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document of ``documents`` lies in training sequences of 2048 tokens."""
    return packed_documents(table(spark, folder, "documents"), default_tokenizer()).drop("ids")
