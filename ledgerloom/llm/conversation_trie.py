"""The prefix trie of many conversations, built by cutting it at half its depth again and again.

A node stands for the turns that one or more conversations begin with. Cutting all sequences at half the depth gives
an upper trie and, below it, one forest per prefix that the cut has passed; naming that prefix makes the forest
independent of everything above. Both are cut again at half their own depth, all of them in the same pass, until every
turn knows the name of what precedes it. Totals go the other way: what a lower part holds is grafted onto the part above.

One conversation may be longer than a task can hold. Turns are therefore cut within stretches of ``STRETCH`` turns, and
the stretches of long conversations, each reduced to one row, are cut in the same way before.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import distributed_row_number
from ledgerloom.session import checkpoint, discard, ship_package

# A power of two.
STRETCH = 64
# Ids joined into one text before they are hashed.
JOINED = 4096
ROOT = ""


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``place`` from 1 within each conversation.

    Turns are ordered by ``turn``, null first, and then by role and text. A null role or text reads as empty.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return distributed_row_number(filled.filter("conv_id is not null"), ["conv_id"], order, "place")


def _halves() -> list[int]:
    return [1 << k for k in range(STRETCH.bit_length() - 1)]


def _window(half: int) -> tuple:
    """The parts of twice the length ``half``, and whether a row is in the lower half of its part."""
    part = Window.partitionBy("conv_id", "stretch", F.floor(F.col("place") / (2 * half)))
    return part, F.col("place") % (2 * half) >= half


def _fingerprint(mark: str, where=None) -> list:
    """Two aggregates that tell sequences of marks apart. Their order counts, as places are hashed along."""
    hashes = [F.xxhash64("place", mark, F.lit(k)) for k in (1, 2)]
    return [F.bit_xor(h if where is None else F.when(where, h)) for h in hashes]


def _name_prefixes(rows: DataFrame, longest: int) -> DataFrame:
    """``rows`` (conv_id, place from 0, mark) with ``prefix``, a name for all marks that precede each."""
    rows = rows.withColumn("stretch", F.floor(F.col("place") / STRETCH))
    if longest > STRETCH:
        a, b = _fingerprint("mark")
        above = rows.groupBy("conv_id", F.col("stretch").alias("place")).agg(F.concat_ws(":", a, b).alias("mark"))
        above = _name_prefixes(checkpoint(above), -(-longest // STRETCH)).select("conv_id", F.col("place").alias("stretch"), "prefix")
        rows = rows.join(above.filter("stretch > 0"), ["conv_id", "stretch"], "left").withColumn("prefix", F.coalesce("prefix", F.lit(ROOT)))
    else:
        rows = rows.repartition("conv_id", "stretch").withColumn("prefix", F.lit(ROOT))
    for half in reversed(_halves()):
        part, lower = _window(half)
        upper = [f.over(part) for f in _fingerprint("mark", ~lower)]
        rows = rows.withColumn("prefix", F.when(lower, F.md5(F.concat_ws(":", "prefix", *upper))).otherwise(F.col("prefix")))
    return rows


def _graft(rows: DataFrame, totals: list[str], longest: int) -> DataFrame:
    """Adds to each row's ``totals``, which are never negative, those of all later rows of its conversation."""
    rows = rows.withColumn("stretch", F.floor(F.col("place") / STRETCH))
    if longest > STRETCH:
        below = rows.groupBy("conv_id", F.col("stretch").alias("place")).agg(*[F.sum(t).alias(t) for t in totals])
        below = _graft(checkpoint(below), totals, -(-longest // STRETCH)).select(
            "conv_id", (F.col("place") - 1).alias("stretch"), *[F.col(t).alias(f"later_{t}") for t in totals])
        rows = rows.join(below.filter("stretch >= 0"), ["conv_id", "stretch"], "left")
    else:
        rows = rows.repartition("conv_id", "stretch").withColumns({f"later_{t}": F.lit(0) for t in totals})
    for half in _halves():
        part, lower = _window(half)
        # Totals only fall along a half, so its largest is what the whole half holds.
        below = {t: F.coalesce(F.max(F.when(lower, F.col(t))).over(part), F.lit(0)) for t in totals}
        rows = rows.withColumns({t: F.col(t) + F.when(lower, 0).otherwise(below[t]) for t in totals})
    return rows.withColumns({t: F.col(t) + F.coalesce(f"later_{t}", F.lit(0)) for t in totals}).drop(*[f"later_{t}" for t in totals])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (prefix, conv_id) with up to ``JOINED`` ids of a prefix in one text."""
    ids = ((p, c) for batch in batches for p, c in zip(*(column.to_pylist() for column in batch.columns)))
    pieces = []
    for (prefix, _), group in groupby(enumerate(ids), key=lambda r: (r[1][0], r[0] // JOINED)):
        group = [c for _, (_, c) in group]
        pieces.append((prefix, group[0], ",".join(map(str, group))))
        if len(pieces) >= JOINED:
            yield pa.record_batch([pa.array(c) for c in zip(*pieces)], ["prefix", "first", "ids"])
            pieces = []
    if pieces:
        yield pa.record_batch([pa.array(c) for c in zip(*pieces)], ["prefix", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per prefix over its sorted texts, which pass through one by one."""
    pieces = ((p, ids) for batch in batches for p, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()))
    found = []
    for prefix, group in groupby(pieces, key=lambda r: r[0]):
        checksum = sha256(next(group)[1].encode())
        for _, ids in group:
            checksum.update(b"," + ids.encode())
        found.append((prefix, checksum.hexdigest()))
        if len(found) >= JOINED:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], ["prefix", "ends_sha256"])
            found = []
    if found:
        yield pa.record_batch([pa.array(c) for c in zip(*found)], ["prefix", "ends_sha256"])


def ends_checksums(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end with each prefix.

    A checksum takes its text in order, so a prefix that very many conversations end with stays in one task. That task
    is handed texts of thousands of ids each, made beforehand by as many tasks as the ids fill.
    """
    ordered = ends.select("prefix", "conv_id").repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id")
    texts = ordered.mapInArrow(_joined, "prefix string, first long, ids string")
    return texts.repartition("prefix").sortWithinPartitions("prefix", "first").mapInArrow(_hashed, "prefix string, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns in ``turns`` (conv_id, place from 1 without gaps, role, text).

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns, ``parent_conv_id`` the
    parent's ``conv_id``. ``n_convs`` counts the conversations that begin so, ``n_children`` the ways they go on, and
    ``n_leaves`` the nodes below, itself included, after which none goes on. ``saved_tokens`` is what sharing saves in
    the subtree: for each node, the bytes of its last text times all its conversations but one. ``ends_sha256`` stands
    for the conversations that end here. Turns are equal when role and text are. ``conversations`` (conv_id) adds
    conversations without turns, which end at the root; without any conversation there is no root either.
    """
    ship_package(turns.sparkSession)
    # Row p of a conversation stands for its first p turns. It holds the size of the last of them and marks the next.
    mark = F.md5(F.concat_ws(":", F.char_length("role"), "role", "text"))
    before = F.struct((F.col("place") - 1).cast("long").alias("place"), mark.alias("mark"), F.lit(None).cast("long").alias("size"))
    after = F.struct(F.col("place").cast("long").alias("place"), F.lit(None).cast("string").alias("mark"),
                     F.octet_length("text").cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.explode(F.array(before, after)).alias("r")).select("conv_id", "r.*")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("place"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    rows = checkpoint(rows.filter("conv_id is not null").groupBy("conv_id", "place").agg(F.max("mark").alias("mark"), F.max("size").alias("size")))
    longest = (rows.agg(F.max("place")).first()[0] or 0) + 1
    named = checkpoint(_name_prefixes(rows, longest).select("conv_id", "place", "prefix", "size", F.col("mark").isNull().alias("is_end")))

    nodes = named.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.max("place").alias("depth"),
                                        F.count("*").alias("n_convs"), F.max("size").alias("size"))
    above = named.select("conv_id", (F.col("place") + 1).alias("depth"), F.col("prefix").alias("parent"))
    nodes = checkpoint(nodes.join(above, ["conv_id", "depth"], "left"))
    children = nodes.groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = checkpoint(nodes.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                       .join(parents, "parent", "left"))

    # Each node's own totals lie with its smallest conversation, which passes through all nodes above.
    own = nodes.select("conv_id", F.col("depth").alias("place"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))).alias("saved_tokens"))
    totals = ["n_leaves", "saved_tokens"]
    held = named.join(own, ["conv_id", "place"], "left").fillna(0, totals)
    subtrees = _graft(held, totals, longest).groupBy("prefix").agg(*[F.sum(t).alias(t) for t in totals])
    result = nodes.join(subtrees, "prefix").join(ends_checksums(named.filter("is_end")), "prefix", "left")
    discard(rows)
    return result.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *totals,
                         F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
