"""Matching the three feeds by reference and amount, carrying what does not balance forward to later dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import FEEDS, SPECS, STATUS_MATCHED, STATUS_UNMATCHED
from ledgerloom.functions import EXACT, exact_amount, exact_sum
from ledgerloom.operators.normalize import q

_GROUP = (f"struct<dates:array<date>,matched_date:date,n_rows:bigint,"
          f"{','.join(f'{n}_rows:bigint,{n}_AMOUNT:{EXACT}' for n in FEEDS)}>")
_STATE = f"struct<closed:array<{_GROUP}>,open:{_GROUP}>"


def _fold_day(state: Column, day: Column) -> Column:
    """Adds a day's rows to the open group, and closes the group if all feeds have rows and equal totals."""
    was = state["open"]
    rows = {n: was[f"{n}_rows"] + day[f"{n}_rows"] for n in FEEDS}
    totals = {n: (was[f"{n}_AMOUNT"] + day[f"{n}_AMOUNT"]).cast(EXACT) for n in FEEDS}
    first, *others = FEEDS
    balanced = reduce(Column.__and__, [rows[n] > 0 for n in FEEDS] + [totals[first] == totals[n] for n in others])
    values = [v for n in FEEDS for v in (rows[n], totals[n])]
    group = F.struct(F.array_append(was["dates"], day["statement_date"]), F.when(balanced, day["statement_date"]),
                     reduce(Column.__add__, rows.values()), *values).cast(_GROUP)
    return F.when(balanced, F.struct(F.array_append(state["closed"], group), _nothing_open()).cast(_STATE)).otherwise(
        F.struct(state["closed"], group).cast(_STATE))


def _nothing_open() -> Column:
    return F.struct(F.array().cast("array<date>"), F.lit(None).cast("date"), *[F.lit(0)] * (1 + 2 * len(FEEDS))).cast(_GROUP)


def match_groups(feeds: dict[str, DataFrame]) -> DataFrame:
    """Groups of rows per reference that balance together, numbered from 1; the last may still be open.

    Rows of a date join those still open. Once every feed has open rows and the three exact totals are equal, all of
    them are matched and a new group begins. Feeds are first added up per reference and date, so that what is
    followed in order is one entry per calendar day, however many rows a reference has.
    """
    rows = reduce(DataFrame.unionByName, [
        feeds[n].select(q(SPECS[n].reference).alias("REFERENCE"), "statement_date", F.lit(n).alias("feed"),
                        exact_amount(q(SPECS[n].amount)).alias("amount")) for n in FEEDS]).filter("REFERENCE != ''")
    own = {n: F.col("feed") == n for n in FEEDS}
    days = rows.groupBy("REFERENCE", "statement_date").agg(
        *[F.count_if(own[n]).alias(f"{n}_rows") for n in FEEDS],
        *[exact_sum(F.when(own[n], F.col("amount"))).alias(f"{n}_AMOUNT") for n in FEEDS])
    day = F.struct("statement_date", *[f"{n}_{what}" for n in FEEDS for what in ("rows", "AMOUNT")])
    start = F.struct(F.array().cast(f"array<{_GROUP}>"), _nothing_open()).cast(_STATE)
    groups = F.aggregate(
        F.array_sort(F.collect_list(day)), start, _fold_day,
        lambda state: F.when(state["open"]["n_rows"] > 0, F.array_append(state["closed"], state["open"])).otherwise(state["closed"]))
    found = days.groupBy("REFERENCE").agg(groups.alias("groups")).select("REFERENCE", F.posexplode("groups").alias("no", "g"))
    return found.select(
        "REFERENCE", (F.col("no") + 1).cast("bigint").alias("group_no"), F.col("g.dates")[0].alias("first_date"),
        "g.matched_date", "g.n_rows", *[F.when(F.col(f"g.{n}_rows") > 0, F.col(f"g.{n}_AMOUNT")).alias(f"{n}_AMOUNT") for n in FEEDS],
        "g.dates")


def matched_rows(rows: DataFrame, reference: str, groups: DataFrame) -> DataFrame:
    """The counted rows of one feed, with the status that :func:`match_groups` gives them as ``RESULT_STATUS``."""
    status = F.when(F.col("matched_date").isNotNull(), STATUS_MATCHED).otherwise(STATUS_UNMATCHED)
    days = groups.select(F.col("REFERENCE").alias("__ref"), F.explode("dates").alias("__date"), status.alias("RESULT_STATUS"))
    return rows.join(days, (q(reference) == F.col("__ref")) & (F.col("statement_date") == F.col("__date"))).drop("__ref", "__date")
