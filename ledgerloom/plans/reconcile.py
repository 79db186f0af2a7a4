"""The three-way reconciliation as one plan with a few materialised joints.

:class:`Reconciliation` wires the operators together once: validation,
presence, normalisation, labels, rollups and summaries. What many branches
share is materialised once, in the shared checkpoint folder, so that branches
read it instead of recomputing it and a lost executor does not replay the whole
lineage:

* the feeds added up by rollup key, the only scan of the feeds that a summary needs;
* the reference presence of the valid dates, read by every label join;
* the three feed rollups, read by the summaries and the keep-first view.

The failed statement dates are collected to the driver - there is at most one
per calendar day, so the list is bounded by the calendar, not the data - and
applied as a filter that reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import ALP, CAPILLARY, FEEDS, SAP, SPECS
from ledgerloom.operators.labels import classify, classify_in_order
from ledgerloom.operators.layout import detail_report
from ledgerloom.operators.normalize import failed_dates_of, normalize
from ledgerloom.operators.presence import reference_presence
from ledgerloom.operators.skew import hot_keys, keys_frame
from ledgerloom.session import checkpoint, hot_key_rows
from ledgerloom.operators.rollup import (
    feed_groups,
    feed_rollup,
    feed_rollups,
    group_presence,
    keep_first_flags,
    reconciliation_summary,
    summed_summary,
)


@dataclass
class Reconciliation:
    """Reconciliation of three feeds over all their statement dates.

    ``feeds`` maps 'SAP', 'ALP' and 'CAPILLARY' to the landed feed tables;
    ``source_map`` is the source dictionary (source_id, source_name).
    ``materialize`` writes the shared rollups once (see :attr:`rollups`).
    """

    feeds: dict[str, DataFrame]
    source_map: DataFrame
    materialize: bool = True

    @property
    def spark(self) -> SparkSession:
        return self.source_map.sparkSession

    def _stored(self, df: DataFrame) -> DataFrame:
        return checkpoint(df) if self.materialize else df

    def _hot_references(self, presence: DataFrame) -> dict[str, DataFrame | None]:
        """Per feed, the (statement_date, REFERENCE) keys that carry many of its rows, or None; bounded lists."""
        keys = ["statement_date", "REFERENCE"]
        totals = presence.agg(*[F.sum(f"{n}_rows").alias(n) for n in FEEDS]).first()
        parts = [hot_keys(presence, keys, f"{n}_rows", hot_key_rows(self.spark), totals[n] or 0).withColumn("feed", F.lit(n))
                 for n in FEEDS]
        found = reduce(DataFrame.unionByName, parts).collect()
        return {n: keys_frame(self.spark, keys, ["date", "string"], [tuple(r)[:2] for r in found if r["feed"] == n])
                for n in FEEDS}

    # --- row-level labels over every statement date (no date is judged here) ---
    @cached_property
    def _every_date(self) -> tuple[DataFrame, dict]:
        presence = self._stored(reference_presence(self.feeds))
        return presence, self._hot_references(presence)

    def labelled_raw(self, name: str) -> DataFrame:
        """Input rows of one feed with three-way labels, all statement dates."""
        presence, hot = self._every_date
        return classify(self.feeds[name], SPECS[name], presence, hot=hot[name])

    # --- validated reconciliation: failed statement dates left out ---
    @cached_property
    def groups(self) -> DataFrame:
        """The feeds added up by rollup key, stored once: failed dates, presence and rollups are all read from it."""
        return self._stored(feed_groups(self.feeds, self.source_map))

    @cached_property
    def failed_list(self) -> list:
        """Failed statement dates, sorted; at most one entry per calendar day."""
        return sorted(r[0] for r in self.groups.filter("MALFORMED > 0").select("statement_date").distinct().collect())

    @cached_property
    def valid(self) -> dict[str, DataFrame]:
        return {n: without_dates(df, self.failed_list) for n, df in self.feeds.items()}

    @cached_property
    def presence(self) -> DataFrame:
        """Reference presence over the valid dates, with per-feed row counts."""
        return self._stored(group_presence(without_dates(self.groups, self.failed_list)))

    @cached_property
    def _hot(self) -> dict[str, DataFrame | None]:
        return self._hot_references(self.presence)

    def hot(self, name: str) -> DataFrame | None:
        """(statement_date, REFERENCE) keys carrying many rows of one feed, or None."""
        return self._hot[name]

    def normalized(self, name: str) -> DataFrame:
        if name not in self._normalized:
            self._normalized[name] = normalize(self.valid[name], SPECS[name], self.source_map)
        return self._normalized[name]

    @cached_property
    def _normalized(self) -> dict[str, DataFrame]:
        return {}

    def normalized_own(self, name: str) -> DataFrame:
        """Normalised rows, leaving out only dates this feed itself fails."""
        spec = SPECS[name]
        own_failed = sorted(r[0] for r in failed_dates_of(self.feeds[name], spec).collect())
        return normalize(without_dates(self.feeds[name], own_failed), spec, self.source_map)

    def labelled(self, name: str) -> DataFrame:
        """Normalised rows of valid dates with three-way labels."""
        return classify(self.normalized(name), SPECS[name], self.presence, reference_col="REFERENCE",
                        hot=self.hot(name))

    def rollup(self, name: str) -> DataFrame:
        # Only ledger groups keep the document number, so only they can stay
        # numerous per reference after aggregation.
        hot = self.hot(name) if name == SAP else None
        return feed_rollup(self.normalized(name), SPECS[name], self.presence, hot=hot)

    @cached_property
    def rollups(self) -> dict[str, DataFrame]:
        """The three rollups, computed together by one aggregation.

        With ``materialize`` set (the default) they are written once to the
        shared checkpoint folder and every later branch reads that table.
        Left lazy, each branch would recompute its feed's part, because the
        optimiser pushes the per-feed filter below the shared aggregation.
        """
        valid = without_dates(self.groups, self.failed_list)
        stored = self._stored(feed_rollups(valid, self.presence, hot=self.hot(SAP)))
        out = {}
        for n in FEEDS:
            out[n] = stored.filter(F.col("feed") == n).select(
                "statement_date", *SPECS[n].rollup_keys,
                F.col("AMOUNT").alias(f"{n}_AMOUNT"), F.col("COUNT").alias(f"{n}_COUNT"))
        return out

    def detail(self, name: str) -> DataFrame:
        return detail_report(self.labelled(name), SPECS[name])

    def detail_in_order(self, name: str) -> DataFrame:
        """The detail report dealt over tasks in its published order, by a single exchange of the feed's rows."""
        spec = SPECS[name]
        return detail_report(classify_in_order(self.normalized(name), spec, self.presence, hot=self.hot(name)), spec)

    def keep_first(self) -> DataFrame:
        return keep_first_flags(self.rollup(ALP), ALP).unionByName(
            keep_first_flags(self.rollup(CAPILLARY), CAPILLARY))

    def summary(self, collapse: str = "first") -> DataFrame:
        """Side-by-side summary; ``collapse`` 'first' keeps the first ALP/CAPILLARY group
        of each key, 'sum' totals every group (money-conserving)."""
        if collapse == "sum":
            return self.summary_summed()
        if collapse != "first":
            raise ValueError("collapse must be 'first' or 'sum'")
        r = self.rollups
        keys = ["statement_date", "REFERENCE", "MATCHING_STATUS"]
        heavy = []
        if self.hot(SAP) is not None:  # only a reference with many rows can have many groups
            weights = r[SAP].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            heavy = hot_keys(weights, keys, "n", hot_key_rows(self.spark), r[SAP].count()).collect()
        hot = keys_frame(self.spark, keys, ["date", "string", "string"], [tuple(row) for row in heavy])
        return reconciliation_summary(r[SAP], r[ALP], r[CAPILLARY], hot=hot)

    def summary_summed(self) -> DataFrame:
        r = self.rollups
        return summed_summary(r[SAP], r[ALP], r[CAPILLARY])

    def active_dates(self) -> DataFrame:
        """Non-failed statement dates with rows in any feed."""
        return without_dates(self.groups, self.failed_list).select("statement_date").distinct()

    def conservation_gap(self) -> DataFrame:
        """Per date and feed: feed total, keep-first summary total, and their gap."""
        feed_totals = without_dates(self.groups, self.failed_list).groupBy("statement_date", "feed").agg(
            (F.coalesce(F.sum("AMOUNT").cast("double"), F.lit(0.0)) + F.coalesce(F.sum("LARGE"), F.lit(0.0))).alias("feed_total"))
        per_feed = F.explode(F.array(*[
            F.struct(F.lit(n).alias("feed"), F.col(f"{n}_AMOUNT").alias("amount")) for n in FEEDS
        ])).alias("g")
        summary_totals = (
            self.summary().select(F.col("STATEMENT_DATE").alias("statement_date"), per_feed)
            .groupBy("statement_date", F.col("g.feed").alias("feed"))
            .agg(F.sum("g.amount").alias("summary_total"))
        )
        grid = self.active_dates().select(
            "statement_date", F.explode(F.array(*[F.lit(n) for n in FEEDS])).alias("feed"))
        joined = grid.join(feed_totals, ["statement_date", "feed"], "left").join(
            summary_totals, ["statement_date", "feed"], "left")
        feed_total = F.coalesce(F.col("feed_total"), F.lit(0.0))
        summary_total = F.coalesce(F.col("summary_total"), F.lit(0.0))
        return joined.select(
            "statement_date", "feed",
            feed_total.cast("double").alias("feed_total"),
            summary_total.cast("double").alias("summary_total"),
            (feed_total - summary_total).cast("double").alias("gap"),
        )

    def restricted_to(self, dates: list) -> "Reconciliation":
        """The same reconciliation over the listed statement dates only; groups already stored are used again."""
        listed = F.col("statement_date").isin(list(dates))
        part = Reconciliation({n: df.filter(listed) for n, df in self.feeds.items()}, self.source_map, materialize=self.materialize)
        if "groups" in self.__dict__:
            part.groups = self.groups.filter(listed)
        return part


def without_dates(df: DataFrame, dates: list) -> DataFrame:
    """Rows whose statement_date is not listed; the filter reaches the Parquet scan."""
    if not dates:
        return df
    return df.filter(~F.col("statement_date").isin(list(dates)))

