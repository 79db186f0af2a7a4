"""Following things over time: failing searches, and references that stay open across statement dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import FEEDS, NO_ACTION, SPECS, STATUS_MATCHED, STATUS_UNMATCHED
from ledgerloom.operators.labels import three_way_label
from ledgerloom.operators.normalize import q
from ledgerloom.operators.ranking import rows_since


def failure_runs(entries: DataFrame) -> DataFrame:
    """The standing outcome of every run and search, with the length of its unbroken series of failures.

    ``entries`` is a run log: a run may record a search several times, and its last entry stands. Anything but
    ``ok = true`` is a failure, runs that broke off included. One search may own most of the log.
    """
    search = ["mailbox", "search_text"]
    entry = ["recorded_at", "entry_no", "ok", "code", "n_files", "n_rows"]
    standing = entries.groupBy("run_id", *search).agg(F.max(F.struct(*entry)).alias("e")).select("run_id", *search, "e.*")
    counted = rows_since(standing, search, [F.col("recorded_at"), F.col("entry_no")], F.col("ok"), "failures_in_a_row")
    return counted.select("run_id", *search, "entry_no", "recorded_at", "ok", "code", "n_files", "n_rows", "failures_in_a_row")


def _states(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per statement date and reference: which kinds of row each feed has, as flags ``<feed>_<kind>``."""
    parts = []
    for name in FEEDS:
        status = F.col("MATCHING_STATUS")
        kind = F.when(status == STATUS_MATCHED, "matched").when(status == STATUS_UNMATCHED, "unmatched").otherwise("other")
        parts.append(feeds[name].select("statement_date", q(SPECS[name].reference).alias("REFERENCE"),
                                        F.concat(F.lit(f"{name}_"), kind).alias("state")).filter("REFERENCE != ''"))
    flags = [F.bool_or(F.col("state") == f"{n}_{k}").alias(f"{n}_{k}") for n in FEEDS for k in ("matched", "unmatched", "other")]
    return reduce(DataFrame.unionByName, parts).groupBy("statement_date", "REFERENCE").agg(*flags)


def open_items(feeds: dict[str, DataFrame]) -> DataFrame:
    """References that needed action on some statement date: since when, how often, who acts, and whether closed.

    A row's action follows from its status and from the feeds that have its reference that day, so rows shrink to
    nine flags per date and reference before anything is labelled. A second aggregation follows each reference
    over its dates. It is closed when, on its latest date, later than the last open one, nothing needs action.
    """
    present = {n: F.col(f"{n}_matched") | F.col(f"{n}_unmatched") | F.col(f"{n}_other") for n in FEEDS}
    actions = [
        F.when(F.col(f"{n}_{kind}"), three_way_label(SPECS[n], F.col("REFERENCE"), F.lit(status), present)["action"])
        for n in FEEDS for kind, status in (("matched", STATUS_MATCHED), ("unmatched", STATUS_UNMATCHED), ("other", ""))
    ]
    days = _states(feeds).select("statement_date", "REFERENCE", F.array_distinct(F.array_compact(F.array(*actions))).alias("all"))
    days = days.withColumn("to_do", F.array_sort(F.filter("all", lambda a: ~a.isin("", NO_ACTION))))
    is_open = F.size("to_do") > 0
    done = F.forall("all", lambda a: a == NO_ACTION)
    items = days.groupBy("REFERENCE").agg(
        F.min(F.when(is_open, F.col("statement_date"))).alias("first_open_date"),
        F.max(F.when(is_open, F.struct("statement_date", "to_do"))).alias("last_open"),
        F.count_if(is_open).alias("n_open_dates"),
        F.max(F.struct("statement_date", done.alias("done"))).alias("latest"),
    ).filter("first_open_date is not null")
    return items.select(
        "REFERENCE", "first_open_date", F.col("last_open.statement_date").alias("last_open_date"), "n_open_dates",
        F.col("last_open.to_do").alias("actions"),
        ((F.col("latest.statement_date") > F.col("last_open.statement_date")) & F.col("latest.done")).alias("closed"))
