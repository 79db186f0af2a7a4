"""Where each reference occurs: per statement date, per feed, with row counts.

Presence is the only cross-feed fact the three-way labels need. It is built
from one union of (statement_date, reference, feed) triples and one grouped
aggregation, so a hot reference is collapsed by map-side partial aggregation
before the shuffle. Null and '' references are left out: the blank rule
outranks every presence rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import FEEDS, SPECS
from ledgerloom.functions import is_blank


def reference_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """(statement_date, REFERENCE, feed) for every row with a non-blank reference."""
    parts = [
        feeds[name].select(
            "statement_date",
            F.col(SPECS[name].reference).alias("REFERENCE"),
            F.lit(name).alias("feed"),
        )
        for name in FEEDS
        if name in feeds
    ]
    keys = reduce(DataFrame.unionByName, parts)
    return keys.filter(~is_blank("REFERENCE"))


def reference_presence(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per statement_date and non-blank reference with ``<FEED>_rows`` per feed."""
    keys = reference_keys(feeds)
    return keys.groupBy("statement_date", "REFERENCE").agg(
        *[F.count_if(F.col("feed") == F.lit(name)).alias(f"{name}_rows") for name in FEEDS]
    )


def presence_matrix(feeds: dict[str, DataFrame]) -> DataFrame:
    """Presence as booleans and row counts, named after the feed tables."""
    p = reference_presence(feeds)
    return p.select(
        "statement_date",
        "REFERENCE",
        (F.col("SAP_rows") > 0).alias("in_ledger"),
        (F.col("ALP_rows") > 0).alias("in_txn"),
        (F.col("CAPILLARY_rows") > 0).alias("in_loyalty"),
        F.col("SAP_rows").cast("bigint").alias("ledger_rows"),
        F.col("ALP_rows").cast("bigint").alias("txn_rows"),
        F.col("CAPILLARY_rows").cast("bigint").alias("loyalty_rows"),
    )


def missing_from_peers(feeds: dict[str, DataFrame]) -> DataFrame:
    """(statement_date, feed, REFERENCE, missing_from) for each peer lacking a feed's reference."""
    p = reference_presence(feeds)
    pairs = [
        F.when(
            (F.col(f"{feed}_rows") > 0) & (F.col(f"{other}_rows") == 0),
            F.struct(F.lit(feed).alias("feed"), F.lit(other).alias("missing_from")),
        )
        for feed in FEEDS
        for other in FEEDS
        if other != feed
    ]
    exploded = p.select("statement_date", "REFERENCE", F.explode(F.array(*pairs)).alias("m"))
    return exploded.filter(F.col("m").isNotNull()).select(
        "statement_date", F.col("m.feed").alias("feed"), "REFERENCE", F.col("m.missing_from").alias("missing_from")
    )
