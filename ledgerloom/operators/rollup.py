"""Feed rollups, the keep-first rule and the two summaries.

Labels depend only on (statement_date, reference, status) and presence, so
each feed is aggregated first and the much smaller rollup is labelled
afterwards. A hot reference is therefore collapsed map-side before any
shuffle; only the ledger rollup, whose groups include the document number,
can keep many groups per reference and takes the hot-key split join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import ALP, CAPILLARY, SAP, SPECS, FeedSpec
from ledgerloom.functions import EXACT, amount_value, blank_to_empty, date_text, first_non_blank
from ledgerloom.operators.labels import ACTION, REMARK, classify, needs_presence, three_way_label
from ledgerloom.operators.normalize import q, row_malformed
from ledgerloom.operators.skew import split_hot_join

SUMMARY_KEYS = ["statement_date", "REFERENCE", "MATCHING_STATUS"]
ROLLUP_KEYS = ["REFERENCE", "DATE", "CARRY_FORWARD", "MATCHING_STATUS", "SOURCE"]
KEEP_FIRST_ORDER = ["DATE", "CARRY_FORWARD", "SOURCE"]


def _group_cols(spec: FeedSpec) -> list[str]:
    return [c for c in spec.rollup_keys if c not in (REMARK, ACTION)]


def feed_rollup(normalized: DataFrame, spec: FeedSpec, presence: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """One row per statement_date and distinct rollup key, labels included.

    ``<FEED>_AMOUNT`` sums DC_AMOUNT; ``<FEED>_COUNT`` counts rows with a
    non-null FEED_FILE_NAME. Null key values read ''.
    """
    group = _group_cols(spec)
    filled = normalized.select(
        "statement_date",
        *[blank_to_empty(q(c)).alias(c) for c in group],
        F.col("DC_AMOUNT"),
        q("FEED_FILE_NAME"),
    )
    grouped = filled.groupBy("statement_date", *group).agg(
        F.sum("DC_AMOUNT").alias(f"{spec.name}_AMOUNT"),
        F.count("FEED_FILE_NAME").alias(f"{spec.name}_COUNT"),
    )
    labelled = classify(grouped, spec, presence, reference_col="REFERENCE", hot=hot)
    return labelled.select(
        "statement_date", *spec.rollup_keys, f"{spec.name}_AMOUNT", f"{spec.name}_COUNT"
    )


def feed_groups(feeds: dict[str, DataFrame], source_map: DataFrame) -> DataFrame:
    """The three feeds added up per distinct rollup key, before any date is judged: one scan of each feed.

    Everything the summaries need follows from this table: which dates hold malformed values (``MALFORMED`` rows),
    where each reference occurs (``ROWS``), and the rollups (``AMOUNT`` and ``COUNT``). SOURCE is the source's name,
    '' when unknown, and DOC_NO is '' outside the ledger. Totals are exact decimals; ``LARGE`` holds amounts too large for one.
    """
    parts = []
    for name in (SAP, ALP, CAPILLARY):
        spec = SPECS[name]
        exact = F.trim(q(spec.amount)).try_cast(EXACT)
        value = amount_value(q(spec.amount))
        parts.append(feeds[name].select(
            F.lit(name).alias("feed"), "statement_date", blank_to_empty(q(spec.reference)).alias("REFERENCE"),
            (blank_to_empty(q("DOC_NO")) if name == SAP else F.lit("")).alias("DOC_NO"),
            blank_to_empty(date_text(q(spec.date), spec.date_form)).alias("DATE"),
            *[blank_to_empty(q(c)).alias(c) for c in ("CARRY_FORWARD", "MATCHING_STATUS", "SOURCE")],
            F.when(value.isNotNull(), exact).alias("exact"), F.when(exact.isNull(), value).alias("large"),
            q("FEED_FILE_NAME").alias("file"), row_malformed(spec).alias("malformed")))
    names = source_map.select(F.col("source_id").alias("SOURCE"), F.col("source_name").alias("__name"))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).join(names, "SOURCE", "left").withColumn(
        "SOURCE", blank_to_empty("__name"))
    return rows.groupBy("feed", "statement_date", "DOC_NO", *ROLLUP_KEYS).agg(
        F.sum("exact").alias("AMOUNT"), F.sum("large").alias("LARGE"), F.count("file").alias("COUNT"),
        F.count(F.lit(1)).alias("ROWS"), F.count_if("malformed").alias("MALFORMED"))


def group_presence(groups: DataFrame) -> DataFrame:
    """As :func:`ledgerloom.operators.presence.reference_presence`, from the feeds' groups."""
    own = lambda n: F.when(F.col("feed") == n, F.col("ROWS")).otherwise(0)
    return groups.filter("REFERENCE != ''").groupBy("statement_date", "REFERENCE").agg(
        *[F.sum(own(n)).alias(f"{n}_rows") for n in (SAP, ALP, CAPILLARY)])


def feed_rollups(groups: DataFrame, presence: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """The rollups of all three feeds from their groups, labels added; only labels that depend on presence look it up.

    Returns feed, statement_date, REFERENCE, DOC_NO ('' outside the ledger),
    DATE, 3_WAY_REMARKS, ACTION, CARRY_FORWARD, MATCHING_STATUS, SOURCE,
    AMOUNT and COUNT. Equivalent to :func:`feed_rollup` per feed.
    """
    total = F.coalesce(F.col("AMOUNT").cast("double"), F.lit(0.0)) + F.coalesce("LARGE", F.lit(0.0))
    grouped = groups.select("feed", "statement_date", "DOC_NO", *ROLLUP_KEYS, total.alias("AMOUNT"), "COUNT")
    waits = needs_presence(F.col("REFERENCE"), F.col("MATCHING_STATUS"))
    p = presence.select("statement_date", F.col("REFERENCE").alias("__ref"),
                        *[F.col(f"{n}_rows").alias(f"__{n}") for n in (SAP, ALP, CAPILLARY)])
    if hot is not None:
        hot = hot.select("statement_date", F.col("REFERENCE").alias("__ref"))
    looked_up = split_hot_join(grouped.filter(waits).withColumn("__ref", F.col("REFERENCE")), p, ["statement_date", "__ref"],
                               "left", hot)
    joined = looked_up.unionByName(grouped.filter(~waits), allowMissingColumns=True)
    present = {n: F.coalesce(F.col(f"__{n}") > 0, F.lit(False)) for n in (SAP, ALP, CAPILLARY)}
    label = F.when(F.col("feed") == SAP, three_way_label(SPECS[SAP], F.col("REFERENCE"), F.col("MATCHING_STATUS"), present))
    for name in (ALP, CAPILLARY):
        label = label.when(F.col("feed") == name,
                           three_way_label(SPECS[name], F.col("REFERENCE"), F.col("MATCHING_STATUS"), present))
    return joined.select(
        "feed", "statement_date", "REFERENCE", "DOC_NO", "DATE",
        label.getField("remark").alias(REMARK), label.getField("action").alias(ACTION),
        "CARRY_FORWARD", "MATCHING_STATUS", "SOURCE", "AMOUNT", "COUNT",
    )


def keep_first_flags(rollup: DataFrame, feed: str) -> DataFrame:
    """Every group of an ALP or CAPILLARY rollup, with ``kept`` on the first of its key.

    The first group is the smallest by DATE, CARRY_FORWARD and SOURCE as text.
    Groups of one key number at most the distinct (DATE, CARRY_FORWARD,
    SOURCE) triples of that key, so the window partitions stay small even
    for a hot reference.
    """
    w = Window.partitionBy(*SUMMARY_KEYS).orderBy(*KEEP_FIRST_ORDER)
    return rollup.select(
        "statement_date", F.lit(feed).alias("feed"), "REFERENCE", "DATE", REMARK, ACTION,
        "CARRY_FORWARD", "MATCHING_STATUS", "SOURCE",
        F.col(f"{feed}_AMOUNT").alias("AMOUNT"), F.col(f"{feed}_COUNT").alias("COUNT"),
        (F.row_number().over(w) == 1).alias("kept"),
    )


def kept_groups(rollups: dict[str, DataFrame]) -> DataFrame:
    """Each feed's first group of every (statement_date, REFERENCE, MATCHING_STATUS), side by side, by one aggregation.

    ``min`` over a struct led by the ordering columns picks the same group as
    :func:`keep_first_flags`, with partial aggregation before the shuffle.
    """
    groups = reduce(DataFrame.unionByName, [rollup.select(*SUMMARY_KEYS, F.lit(feed).alias("feed"), F.struct(
        *KEEP_FIRST_ORDER, F.col(f"{feed}_AMOUNT").alias("AMOUNT"), F.col(f"{feed}_COUNT").alias("COUNT"),
        F.col(REMARK).alias("REMARK"), F.col(ACTION).alias("ACTION"),
    ).alias("g")) for feed, rollup in rollups.items()])
    kept = groups.groupBy(*SUMMARY_KEYS).agg(*[F.min(F.when(F.col("feed") == feed, F.col("g"))).alias(feed) for feed in rollups])
    return kept.select(*SUMMARY_KEYS, *[F.col(f"{feed}.{c}").alias(f"{feed}_{name}") for feed in rollups for c, name in (
        ("AMOUNT", "AMOUNT"), ("COUNT", "COUNT"), ("CARRY_FORWARD", "CF"), ("REMARK", "REMARK"), ("ACTION", "ACTION"))])


def _finish_summary(df: DataFrame, doc_date: bool) -> DataFrame:
    alp_amt, cap_amt, sap_amt = (F.col(f"{f}_AMOUNT") for f in (ALP, CAPILLARY, SAP))
    cols = [
        F.col("statement_date").alias("STATEMENT_DATE"),
        "REFERENCE",
        "DOC_NO",
    ]
    if doc_date:
        cols.append(F.lit(None).cast("string").alias("DOC_DATE"))
    cols += [
        "CARRY_FORWARD",
        "MATCHING_STATUS",
        F.col("ALP_COUNT").cast("bigint").alias("ALP_COUNT"),
        F.col("CAPILLARY_COUNT").cast("bigint").alias("CAPILLARY_COUNT"),
        F.col("SAP_COUNT").cast("bigint").alias("SAP_COUNT"),
        alp_amt.cast("double").alias("ALP_AMOUNT"),
        cap_amt.cast("double").alias("CAPILLARY_AMOUNT"),
        sap_amt.cast("double").alias("SAP_AMOUNT"),
        F.abs(F.coalesce(alp_amt, F.lit(0.0)) - F.coalesce(cap_amt, F.lit(0.0))).cast("double").alias("ALP_VS_CAPILLARY_DIFF"),
        F.abs(F.coalesce(alp_amt, F.lit(0.0)) - F.coalesce(sap_amt, F.lit(0.0))).cast("double").alias("ALP_VS_SAP_DIFF"),
        F.col(REMARK),
        F.col(ACTION),
    ]
    return df.select(*cols)


def reconciliation_summary(sap: DataFrame, alp: DataFrame, cap: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Side-by-side summary keeping the first ALP and CAPILLARY group of each key.

    Every ledger group pairs with its key's kept ALP and CAPILLARY groups, by
    one full outer join. Adaptive execution cannot split such a join, so
    ``hot`` lists the (statement_date, REFERENCE, MATCHING_STATUS) keys with
    many ledger groups; their rows join a broadcast copy of at most that many
    ALP/CAPILLARY rows.
    """
    ac = kept_groups({ALP: alp, CAPILLARY: cap})
    s = sap.select(
        *SUMMARY_KEYS, "DOC_NO",
        F.col("CARRY_FORWARD").alias("SAP_CF"),
        "SAP_AMOUNT", "SAP_COUNT",
        F.col(REMARK).alias("SAP_REMARK"), F.col(ACTION).alias("SAP_ACTION"),
    )
    if hot is None:
        u = s.join(ac, SUMMARY_KEYS, "full")
    else:
        hot = F.broadcast(hot)
        heavy = s.join(hot, SUMMARY_KEYS, "left_semi").join(F.broadcast(ac.join(hot, SUMMARY_KEYS, "left_semi")), SUMMARY_KEYS, "left")
        u = s.join(hot, SUMMARY_KEYS, "left_anti").join(ac.join(hot, SUMMARY_KEYS, "left_anti"), SUMMARY_KEYS, "full").unionByName(heavy)
    merged = u.select(
        "*",
        first_non_blank("SAP_CF", "ALP_CF", "CAPILLARY_CF").alias("CARRY_FORWARD"),
        first_non_blank("SAP_REMARK", "ALP_REMARK", "CAPILLARY_REMARK").alias(REMARK),
        first_non_blank("SAP_ACTION", "ALP_ACTION", "CAPILLARY_ACTION").alias(ACTION),
    )
    return _finish_summary(merged, doc_date=True)


def summed_summary(sap: DataFrame, alp: DataFrame, cap: DataFrame) -> DataFrame:
    """Money-conserving summary: every group of each feed totalled per key.

    One union and one grouped aggregation (a single shuffle with partial
    aggregation); each feed's amount column sums to that feed's total.
    """
    def tagged(df: DataFrame, feed: str) -> DataFrame:
        return df.select(
            *SUMMARY_KEYS,
            F.lit(feed).alias("feed"),
            (F.col("DOC_NO") if feed == SAP else F.lit(None).cast("string")).alias("DOC_NO"),
            "CARRY_FORWARD",
            F.col(f"{feed}_AMOUNT").alias("amount"),
            F.col(f"{feed}_COUNT").alias("count"),
            F.col(REMARK).alias("remark"),
            F.col(ACTION).alias("action"),
        )

    u = tagged(sap, SAP).unionByName(tagged(alp, ALP)).unionByName(tagged(cap, CAPILLARY))
    aggs = [F.min(F.when(F.col("DOC_NO") != "", F.col("DOC_NO"))).alias("DOC_NO"),
            F.coalesce(F.min(F.when(F.col("CARRY_FORWARD") != "", F.col("CARRY_FORWARD"))), F.lit("")).alias("CARRY_FORWARD")]
    for feed in (SAP, ALP, CAPILLARY):
        is_feed = F.col("feed") == F.lit(feed)
        aggs += [
            F.sum(F.when(is_feed, F.col("amount"))).alias(f"{feed}_AMOUNT"),
            F.sum(F.when(is_feed, F.col("count"))).alias(f"{feed}_COUNT"),
            F.max(F.when(is_feed, F.col("remark"))).alias(f"{feed}_REMARK"),
            F.max(F.when(is_feed, F.col("action"))).alias(f"{feed}_ACTION"),
        ]
    g = u.groupBy(*SUMMARY_KEYS).agg(*aggs)
    merged = g.select(
        "*",
        first_non_blank("SAP_REMARK", "ALP_REMARK", "CAPILLARY_REMARK").alias(REMARK),
        first_non_blank("SAP_ACTION", "ALP_ACTION", "CAPILLARY_ACTION").alias(ACTION),
    ).drop("SAP_REMARK", "ALP_REMARK", "CAPILLARY_REMARK", "SAP_ACTION", "ALP_ACTION", "CAPILLARY_ACTION")
    return _finish_summary(merged, doc_date=False)


def order_summary(df: DataFrame) -> DataFrame:
    """Published order: MATCHING_STATUS, then REFERENCE, then the remaining keys."""
    return df.orderBy("MATCHING_STATUS", "REFERENCE", "STATEMENT_DATE", "DOC_NO", "CARRY_FORWARD")
