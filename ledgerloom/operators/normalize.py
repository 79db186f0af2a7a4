"""Feed validation and normalisation.

A feed row is brought to canonical columns: the reference under REFERENCE, the
amount as a number under DC_AMOUNT, the date as dd-MM-yyyy text under DATE,
and SOURCE resolved to its display name. Values that cannot be read are
never coerced: they are listed by :func:`value_rejects`, and a statement date
holding any of them is failed as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import FEEDS, SPECS, FeedSpec
from ledgerloom.functions import amount_malformed, amount_value, date_malformed, date_text


def q(name: str):
    """Column by exact name, whatever characters it holds."""
    return F.col(f"`{name}`")


def missing_required(df: DataFrame, spec: FeedSpec) -> list[str]:
    """Required columns absent from ``df``, compared by exact name."""
    present = set(df.columns)
    return [c for c in spec.required if c not in present]


def required_column_report(feeds: dict[str, DataFrame]) -> list[tuple[str, str, bool]]:
    """(feed, column_name, present) for every required column of every feed."""
    out = []
    for name in FEEDS:
        cols = set(feeds[name].columns)
        out.extend((name, c, c in cols) for c in SPECS[name].required)
    return out


def check_required(feeds: dict[str, DataFrame]) -> None:
    """Raise before anything is written when a feed lacks a required column."""
    problems = {name: missing_required(feeds[name], SPECS[name]) for name in FEEDS}
    problems = {k: v for k, v in problems.items() if v}
    if problems:
        raise ValueError(f"feeds lack required columns: {problems}")


def value_rejects(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per feed row and malformed amount or date column.

    Columns: statement_date, feed, FEED_FILE_NAME, REFERENCE, column_name, value.
    A single pass with a generator: no join, no shuffle.
    """
    checks = F.array(
        F.when(amount_malformed(q(spec.amount)),
               F.struct(F.lit(spec.amount).alias("column_name"), q(spec.amount).alias("value"))),
        F.when(date_malformed(q(spec.date), spec.date_form),
               F.struct(F.lit(spec.date).alias("column_name"), q(spec.date).alias("value"))),
    )
    bad = df.select(
        "statement_date",
        F.lit(spec.name).alias("feed"),
        q("FEED_FILE_NAME").alias("FEED_FILE_NAME"),
        q(spec.reference).alias("REFERENCE"),
        F.explode(checks).alias("r"),
    )
    return bad.filter(F.col("r").isNotNull()).select(
        "statement_date", "feed", "FEED_FILE_NAME", "REFERENCE",
        F.col("r.column_name").alias("column_name"), F.col("r.value").alias("value"),
    )


def all_rejects(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [value_rejects(feeds[n], SPECS[n]) for n in FEEDS])


def row_malformed(spec: FeedSpec):
    """True when the row's amount or date is malformed."""
    return amount_malformed(q(spec.amount)) | date_malformed(q(spec.date), spec.date_form)


def failed_dates_of(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Statement dates on which this feed holds a malformed value."""
    return df.filter(row_malformed(spec)).select("statement_date").distinct()


def failed_dates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Statement dates on which any feed holds a malformed value."""
    parts = [feeds[n].filter(row_malformed(SPECS[n])).select("statement_date") for n in FEEDS]
    return reduce(DataFrame.unionByName, parts).distinct()


def normalize(df: DataFrame, spec: FeedSpec, source_map: DataFrame) -> DataFrame:
    """Canonical columns; every other input column passes through in input order.

    The reference, transaction id and status texts are not trimmed or
    case-folded. SOURCE becomes the dictionary name of the id, or null.
    """
    # The dictionary is small; callers pass it through checked_broadcast, and
    # otherwise the planner broadcasts it from its measured size.
    names = source_map.select(F.col("source_id").alias("__sid"), F.col("source_name").alias("__sname"))
    joined = df.join(names, q("SOURCE") == F.col("__sid"), "left")
    out = []
    for c in df.columns:
        target = spec.renames.get(c, c)
        if c == spec.amount:
            out.append(amount_value(q(c)).alias(target))
        elif c == spec.date:
            out.append(date_text(q(c), spec.date_form).alias(target))
        elif c == "SOURCE":
            out.append(F.col("__sname").alias("SOURCE"))
        else:
            out.append(q(c).alias(target))
    return joined.select(*out)
