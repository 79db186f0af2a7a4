"""Three-way and two-way labels.

Three-way labels say why a row did or did not reconcile and who must act. The
first rule that applies wins: matched, blank reference, then the presence of
the reference in the two other feeds on the same statement date. Status and
reference are compared as exact text. Two-way labels depend only on the
pairwise status against the other programme feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import (
    STATUS_MATCHED,
    STATUS_UNMATCHED,
    THREE_WAY_LABELS,
    TWO_WAY_MATCHED,
    TWO_WAY_UNMATCHED,
    FeedSpec,
)
from ledgerloom.functions import blank_to_empty, is_blank
from ledgerloom.operators.skew import split_hot_join

REMARK = "3_WAY_REMARKS"
ACTION = "ACTION"
TWO_WAY = "2_WAY_REMARKS"
_REF = "__ref"
# Parts into which the rows of one reference can be dealt.
SPREAD = 1_000


def _pair(texts: tuple[str, str]) -> Column:
    return F.struct(F.lit(texts[0]).alias("remark"), F.lit(texts[1]).alias("action"))


def three_way_label(spec: FeedSpec, reference: Column, status: Column, present: dict[str, Column]) -> Column:
    """Struct (remark, action) for one feed, from reference, status and peer presence."""
    texts = THREE_WAY_LABELS[spec.name]
    first, second = spec.peers
    unmatched = status == F.lit(STATUS_UNMATCHED)
    p1, p2 = present[first], present[second]
    return (
        F.when(status == F.lit(STATUS_MATCHED), _pair(texts["matched"]))
        .when(is_blank(reference), _pair(texts["blank"]))
        .when(unmatched & p1 & p2, _pair(texts["both"]))
        .when(unmatched & p1 & ~p2, _pair(texts[f"only_{first}"]))
        .when(unmatched & ~p1 & p2, _pair(texts[f"only_{second}"]))
        .when(unmatched, _pair(texts["neither"]))
        .otherwise(_pair(("", "")))
    )


def needs_presence(reference: Column, status: Column) -> Column:
    """True when the label depends on the other feeds; never null."""
    return F.coalesce((status == F.lit(STATUS_UNMATCHED)) & ~is_blank(reference), F.lit(False))


def two_way_remark(spec: FeedSpec, level1: Column) -> Column:
    """Pairwise remark against the peer programme feed; '' for any other status."""
    return (
        F.when(level1 == F.lit(STATUS_MATCHED), F.lit(TWO_WAY_MATCHED + spec.peer_report))
        .when(level1 == F.lit(STATUS_UNMATCHED), F.lit(TWO_WAY_UNMATCHED + spec.peer_report))
        .otherwise(F.lit(""))
    )


def classify(
    rows: DataFrame,
    spec: FeedSpec,
    presence: DataFrame,
    reference_col: str | None = None,
    status_col: str = "MATCHING_STATUS",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add ``3_WAY_REMARKS`` and ``ACTION`` to every row of one feed.

    ``presence`` comes from :func:`ledgerloom.operators.presence.reference_presence`
    over the same statement dates. Rows keep their order-free identity: the
    join is a left join on (statement_date, reference) against a table that is
    unique on that key, so rows are neither dropped nor multiplied. ``hot``
    lists (statement_date, REFERENCE) keys heavy enough to join map-side
    (see :mod:`ledgerloom.operators.skew`).
    """
    ref = reference_col or spec.reference
    p = presence.select(
        "statement_date",
        F.col("REFERENCE").alias(_REF),
        F.col(f"{spec.name}_rows").alias("__self_rows"),
        *[F.col(f"{peer}_rows").alias(f"__{peer}_rows") for peer in spec.peers],
    )
    keyed = rows.withColumn(_REF, F.col(ref))
    if hot is not None:
        hot = hot.select("statement_date", F.col("REFERENCE").alias(_REF))
    joined = split_hot_join(keyed, p.drop("__self_rows"), ["statement_date", _REF], "left", hot)
    present = {peer: F.coalesce(F.col(f"__{peer}_rows") > 0, F.lit(False)) for peer in spec.peers}
    label = three_way_label(spec, F.col(_REF), F.col(status_col), present)
    out_cols = [F.col(f"`{c}`") for c in rows.columns]
    return joined.select(*out_cols, label.alias("__label")).select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.col("__label.remark").alias(REMARK),
        F.col("__label.action").alias(ACTION),
    )


def classify_in_order(rows: DataFrame, spec: FeedSpec, presence: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """As :func:`classify` for normalised rows, dealt over tasks by statement date, MATCHING_STATUS and REFERENCE.

    Rows are wide, so they are exchanged once: the presence of each reference travels along and reaches the rows
    beside it. Null statuses and references read '', as in the reports. Only rows that wait for a presence must
    share a task; all others, and those of ``hot`` keys, which get theirs before the exchange, spread freely.
    """
    first, second = spec.peers
    peers = presence.filter(F.col(f"{spec.name}_rows") > 0).select(
        "statement_date", "REFERENCE",
        ((F.col(f"{first}_rows") > 0).cast("int") + 2 * (F.col(f"{second}_rows") > 0).cast("int")).cast("byte").alias("__peers"))
    filled = rows.withColumns({c: blank_to_empty(c) for c in ("REFERENCE", "MATCHING_STATUS")})
    waits = needs_presence(F.col("REFERENCE"), F.col("MATCHING_STATUS"))
    if hot is not None:
        keys = ["statement_date", "REFERENCE"]
        heavy = peers.join(F.broadcast(hot), keys, "left_semi")
        filled = filled.join(F.broadcast(heavy), keys, "left")
        peers = peers.join(F.broadcast(hot), keys, "left_anti")
        waits = waits & F.col("__peers").isNull()
    spread = F.pmod(F.hash(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(SPREAD))
    waiting = filled.withColumns({"__spread": F.when(~waits, spread).otherwise(F.lit(0)), "__row": F.lit(True)})
    notes = peers.filter("__peers > 0").withColumns(
        {"MATCHING_STATUS": F.lit(STATUS_UNMATCHED), "__spread": F.lit(0), "__row": F.lit(False)})
    order = ["statement_date", "MATCHING_STATUS", "REFERENCE", "__spread"]
    beside = Window.partitionBy(*order).orderBy("__row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = waiting.unionByName(notes, allowMissingColumns=True).repartitionByRange(*order)
    found = dealt.withColumn("__peers", F.coalesce(F.first("__peers", ignorenulls=True).over(beside), F.lit(0))).filter("__row")
    present = {first: F.col("__peers").bitwiseAND(1) > 0, second: F.col("__peers").bitwiseAND(2) > 0}
    label = three_way_label(spec, F.col("REFERENCE"), F.col("MATCHING_STATUS"), present)
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return found.select(*columns, label.alias("__label")).select(
        *columns, F.col("__label.remark").alias(REMARK), F.col("__label.action").alias(ACTION))
