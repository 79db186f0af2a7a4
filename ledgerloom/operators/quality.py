"""Data-quality views of the feeds: control totals, unmapped sources, blank references,
how amount and date texts read, and the label frequencies the reconciliation reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import FEEDS, SPECS
from ledgerloom.functions import amount_malformed, amount_value, date_malformed, date_text
from ledgerloom.operators.labels import ACTION, REMARK
from ledgerloom.operators.normalize import q


def control_totals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, file-backed rows, files, malformed rows and amount total per date and feed."""
    parts = []
    for name in FEEDS:
        spec = SPECS[name]
        df = feeds[name]
        bad_amount = amount_malformed(q(spec.amount))
        malformed = bad_amount | date_malformed(q(spec.date), spec.date_form)
        parts.append(df.select(
            "statement_date",
            F.lit(name).alias("feed"),
            q("FEED_FILE_NAME").alias("file"),
            malformed.alias("malformed"),
            F.when(~bad_amount, amount_value(q(spec.amount))).alias("amount"),
        ))
    u = reduce(DataFrame.unionByName, parts)
    return u.groupBy("statement_date", "feed").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("file").alias("n_file_rows"),
        F.countDistinct("file").alias("n_files"),
        F.count_if("malformed").alias("n_malformed_rows"),
        F.sum("amount").cast("double").alias("amount_total"),
    )


def unmapped_sources(feeds: dict[str, DataFrame], source_map: DataFrame) -> DataFrame:
    """SOURCE values the dictionary does not resolve (null and '' always), with row counts."""
    parts = [feeds[n].select(F.lit(n).alias("feed"), q("SOURCE").alias("SOURCE")) for n in FEEDS]
    u = reduce(DataFrame.unionByName, parts)
    counts = u.groupBy("feed", "SOURCE").agg(F.count(F.lit(1)).alias("n_rows"))
    ids = source_map.select(F.col("source_id").alias("SOURCE"))
    return counts.join(ids, "SOURCE", "left_anti").select("feed", "SOURCE", "n_rows")


def blank_references(feeds: dict[str, DataFrame]) -> DataFrame:
    """Null and '' reference counts per statement date and feed (rows without either omitted)."""
    parts = []
    for name in FEEDS:
        ref = q(SPECS[name].reference)
        parts.append(feeds[name].filter(ref.isNull() | (ref == "")).select(
            "statement_date", F.lit(name).alias("feed"), ref.isNull().alias("is_null")))
    u = reduce(DataFrame.unionByName, parts)
    return u.groupBy("statement_date", "feed").agg(
        F.count_if("is_null").alias("n_null"),
        F.count_if(~F.col("is_null")).alias("n_empty"),
    )


def amount_readings(feeds: dict[str, DataFrame]) -> DataFrame:
    """Each distinct amount text per feed, how it reads, and how many rows carry it."""
    parts = [feeds[n].select(F.lit(n).alias("feed"), q(SPECS[n].amount).alias("amount_text")) for n in FEEDS]
    counts = reduce(DataFrame.unionByName, parts).groupBy("feed", "amount_text").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "feed", "amount_text",
        amount_value("amount_text").alias("value"),
        amount_malformed("amount_text").alias("malformed"),
        "n_rows",
    )


def date_readings(feeds: dict[str, DataFrame]) -> DataFrame:
    """Each distinct date text per feed, its dd-MM-yyyy rendering, and its row count."""
    out = []
    for n in FEEDS:
        spec = SPECS[n]
        counts = feeds[n].groupBy(q(spec.date).alias("date_text")).agg(F.count(F.lit(1)).alias("n_rows"))
        out.append(counts.select(
            F.lit(n).alias("feed"), "date_text",
            date_text("date_text", spec.date_form).alias("DATE"),
            date_malformed("date_text", spec.date_form).alias("malformed"),
            "n_rows",
        ))
    return reduce(DataFrame.unionByName, out)


def label_counts(labelled: dict[str, DataFrame]) -> DataFrame:
    """Frequency of each remark and each action per statement date and feed ('' included)."""
    parts = []
    for n, df in labelled.items():
        parts.append(df.select(
            "statement_date", F.lit(n).alias("feed"),
            F.explode(F.array(
                F.struct(F.lit(REMARK).alias("label_column"), F.col(REMARK).alias("value")),
                F.struct(F.lit(ACTION).alias("label_column"), F.col(ACTION).alias("value")),
            )).alias("l"),
        ))
    u = reduce(DataFrame.unionByName, parts)
    return u.groupBy("statement_date", "feed", F.col("l.label_column").alias("label_column"),
                     F.col("l.value").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def action_worklist(labelled: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct non-blank references per statement date and party to act."""
    parts = [
        df.select("statement_date", F.col(ACTION).alias("ACTION"), q(SPECS[n].reference).alias("ref"))
        for n, df in labelled.items()
    ]
    u = reduce(DataFrame.unionByName, parts).filter((F.col("ACTION") != "") & (F.col("ACTION") != "No Action Required"))
    return u.groupBy("statement_date", "ACTION").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.when(F.col("ref") != "", F.col("ref"))).alias("n_references"),
    )
