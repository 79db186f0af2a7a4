"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a seeded random order, gone
through at most ``max_turns`` times. A document's virtual finish time is the
number of words its source has sent when it is through, divided by the
source's target. Sorting all documents by finish time interleaves the sources
in proportion to their targets, and since the targets add up to the budget,
the budget is used up at virtual time 1: what finishes later is left out.

Running totals are kept per block of a source, so that a source holding most
of the corpus is spread over many tasks; only block totals are added up per
source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import without, word_count
from ledgerloom.session import checkpoint

ADDED = ("size", "source_size", "target", "finish", "copies")


def source_targets(sizes: DataFrame, share: float, max_turns: int) -> DataFrame:
    """Targets for ``sizes`` (source, weight, source_size), one row per source.

    The budget ``share`` x all sizes is split by weight. No target exceeds
    ``max_turns`` x the source's size; the excess goes to the other sources by
    weight until none is above. Sources are taken in the order in which a
    growing water level (words per weight) reaches their ceilings, so one
    pass over running totals finds the level at which the budget is spent.
    """
    ceiling = F.col("source_size") * F.lit(float(max_turns))
    everyone = Window.partitionBy(F.lit(1))
    filled_first = everyone.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled_first.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("budget", F.sum("source_size").over(everyone) * F.lit(float(share)))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", ceiling * F.col("weight_left") <= F.col("left") * F.col("weight"))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct(ceiling / F.col("weight"),
                                                                  (F.col("left") / F.col("weight_left")).alias("level")))).over(everyone)["level"])
        .withColumn("target", F.when(F.col("full"), ceiling).otherwise(F.col("weight") * F.col("level")))
        .select("source", "source_size", "target")
    )


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Gives the sources, by code point with null last, the weights in turn."""
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(cycle, ((rank - 1) % len(weights) + 1).cast("int")))


def schedule(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_turns: int = 2,
             seed: int = 11, block_rows: int = 500) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``finish`` and ``copies``.

    ``size`` counts words (null text: 0). ``finish`` is the virtual finish time
    of the first turn and ``copies`` how often the mix takes the document; a
    document belongs to the mix when its midpoint lies within the target, so
    that a source misses its target by half a document at most. Rows equal in
    id and text stand next to each other in the order. An input column named
    like an added one is replaced. Reruns give the same result.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    sized = without(docs, *ADDED, "__place", "__block").withColumns({"size": word_count(F.col("text")), "__place": shuffled})
    # One small row per source; its rows decide how many blocks the source is cut into.
    rows = docs.groupBy("source").agg(F.ceil(F.count("*") / block_rows).alias("__blocks"))
    rows = checkpoint(rows)
    same = F.col("s.source").eqNullSafe(F.col("r.source"))
    blocked = sized.alias("s").join(rows.alias("r"), same, "left").select(
        "s.*", F.pmod(F.shiftright("__place", 20), F.col("__blocks")).alias("__block"))
    blocks = checkpoint(blocked.groupBy("source", "__block").agg(F.sum("size").alias("words")))
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(cyclic_weights(sizes, weights), share, max_turns)
    earlier = Window.partitionBy("source").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("source", "__block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("__before"))
    offsets = checkpoint(offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")), "left")
                         .select("o.*", "t.source_size", "t.target"))
    within = Window.partitionBy("source", "__block").orderBy("__place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sent = F.col("__before") + F.col("__sent")
    midpoint = sent - F.col("size") / 2
    copies = sum(F.when(midpoint + F.col("source_size") * turn <= F.col("target"), 1).otherwise(0) for turn in range(max_turns))
    placed = blocked.withColumn("__sent", F.sum("size").over(within)).alias("d").join(
        offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.__block") == F.col("o.__block")), "left")
    return placed.select(
        "d.*", "o.source_size", "o.target", "o.__before").withColumns({
            "finish": F.coalesce(F.try_divide(sent, F.col("target")), F.lit(0.0)),
            "copies": F.when(F.col("size") > 0, copies).otherwise(0),
        }).drop("__place", "__block", "__sent", "__before")


def mixture(docs: DataFrame, **parameters) -> DataFrame:
    """The documents of the mix with their own columns, in order of virtual finish time; repeats are rows of their own."""
    plan = schedule(docs, **parameters)
    turns = F.explode(F.sequence(F.lit(1), F.col("copies")))
    taken = plan.where("copies > 0").withColumn("__turn", turns)
    finish = F.col("finish") + (F.col("__turn") - 1) * F.col("source_size") / F.col("target")
    names = [c for c in docs.columns if c.lower() not in ADDED]
    return taken.orderBy(finish, "source", "doc_id").select(*names)


def mixed_documents(spark, folder: str) -> DataFrame:
    """How often each document of ``documents`` enters a mix of its sources weighted 5, 2, 1 over 150% of all words."""
    from ledgerloom.llm.tables import table

    plan = schedule(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return plan.orderBy("finish", "source", "doc_id").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "finish")
