"""Checks of the feeds against themselves: rows delivered twice, ids and amounts that contradict their status,
and references that a peer feed has after all, only written differently or on another date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import ALP, CAPILLARY, FEEDS, SPECS, STATUS_MATCHED, STATUS_UNMATCHED
from ledgerloom.functions import EXACT, exact_amount, exact_sum
from ledgerloom.operators.normalize import q
from ledgerloom.operators.presence import missing_from_peers


def row_digest(rows: DataFrame) -> Column:
    """SHA-256 over all columns of a row: equal for rows equal in every column, null equal to null, and for no others.

    Each value is led by its length and null has a mark of its own, so that no value runs into the next.
    """
    texts = [q(c).cast("string") for c in rows.columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def repeated_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """Surplus copies per statement date, feed and file, and the money they add to every total.

    Rows are copies when they are equal in every column, null equal to null. They are compared by their digests, so
    that whole rows are never shuffled, however many of them have copies.
    """
    rows = reduce(DataFrame.unionByName, [
        feeds[n].select("statement_date", F.lit(n).alias("feed"), "FEED_FILE_NAME", q(SPECS[n].amount).alias("__amount"),
                        row_digest(feeds[n]).alias("__digest")) for n in FEEDS])
    copies = rows.groupBy("statement_date", "feed", "FEED_FILE_NAME", "__amount", "__digest").agg(
        (F.count(F.lit(1)) - 1).alias("__surplus")).filter("__surplus > 0")
    total = exact_sum((exact_amount(F.col("__amount")) * F.col("__surplus")).cast(EXACT))
    return copies.groupBy("statement_date", "feed", "FEED_FILE_NAME").agg(
        F.sum("__surplus").alias("n_surplus_rows"), total.cast("double").alias("surplus_amount"))


def match_transaction_ids(feeds: dict[str, DataFrame]) -> DataFrame:
    """Each transaction id of the two programme feeds over all dates: rows, first dates, lag and wrong statuses.

    A pairwise status is wrong when it says matched though the other feed lacks the id, or unmatched though it has it.
    """
    parts = []
    for name, column in ((ALP, "p_transactionid"), (CAPILLARY, "BILL_NUMBER")):
        parts.append(feeds[name].select(q(column).alias("transaction_id"), F.lit(name).alias("feed"), "statement_date",
                                        q(SPECS[name].level1_status).alias("status")).filter("transaction_id != ''"))
    aggregates = []
    for name in (ALP, CAPILLARY):
        own = F.col("feed") == name
        aggregates += [
            F.count_if(own).alias(f"{name.lower()}_rows"),
            F.min(F.when(own, F.col("statement_date"))).alias(f"{name.lower()}_date"),
            F.coalesce(F.bool_or(own & (F.col("status") == STATUS_MATCHED)), F.lit(False)).alias(f"{name}_matched"),
            F.coalesce(F.bool_or(own & (F.col("status") == STATUS_UNMATCHED)), F.lit(False)).alias(f"{name}_unmatched"),
        ]
    ids = reduce(DataFrame.unionByName, parts).groupBy("transaction_id").agg(*aggregates)
    in_alp, in_capillary = F.col("alp_rows") > 0, F.col("capillary_rows") > 0
    conflict = (F.when(in_capillary, F.col(f"{ALP}_unmatched")).otherwise(F.col(f"{ALP}_matched"))
                | F.when(in_alp, F.col(f"{CAPILLARY}_unmatched")).otherwise(F.col(f"{CAPILLARY}_matched")))
    return ids.select("transaction_id", "alp_rows", "capillary_rows", "alp_date", "capillary_date",
                      F.date_diff("capillary_date", "alp_date").alias("lag_days"), conflict.alias("status_conflict"))


def contradicted_statuses(feeds: dict[str, DataFrame]) -> DataFrame:
    """References whose three totals of a date contradict their status: matched but different, unmatched but equal.

    Judged where all three feeds have the reference that day and all its rows agree on the status. Totals are exact.
    """
    parts = [
        feeds[n].select("statement_date", q(SPECS[n].reference).alias("REFERENCE"), F.lit(n).alias("feed"),
                        F.coalesce("MATCHING_STATUS", F.lit("")).alias("status"), exact_amount(q(SPECS[n].amount)).alias("amount"))
        .filter("REFERENCE != ''") for n in FEEDS
    ]
    totals = reduce(DataFrame.unionByName, parts).groupBy("statement_date", "REFERENCE").agg(
        F.min("status").alias("status"), F.max("status").alias("other_status"),
        *[F.count_if(F.col("feed") == n).alias(f"{n}_rows") for n in FEEDS],
        *[exact_sum(F.when(F.col("feed") == n, F.col("amount"))).alias(f"{n}_AMOUNT") for n in FEEDS])
    for n in FEEDS:
        totals = totals.filter(F.col(f"{n}_rows") > 0)
    first, *others = [F.col(f"{n}_AMOUNT") for n in FEEDS]
    equal = (first == others[0]) & (first == others[1])
    finding = (F.when((F.col("status") == STATUS_MATCHED) & ~equal, "matched_but_different")
               .when((F.col("status") == STATUS_UNMATCHED) & equal, "unmatched_but_equal"))
    return totals.filter("status = other_status").withColumn("finding", finding).filter("finding is not null").select(
        "statement_date", "REFERENCE", "finding", *[F.col(f"{n}_AMOUNT").cast("double").alias(f"{n}_AMOUNT") for n in FEEDS])


def explain_missing(feeds: dict[str, DataFrame]) -> DataFrame:
    """Why a peer feed lacks a reference: written differently there, delivered on another date, or really nowhere.

    References are alike when equal without surrounding spaces and ignoring the case of A to Z. The nearest date on
    which the peer has an alike reference is found by two merges over the dates, the last one at or before and the
    first one after, so a reference that occurs on every date is never paired with itself date by date.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    alike = F.translate(F.trim(F.col("REFERENCE")), upper, lower)
    missing = missing_from_peers(feeds).withColumn("alike", alike)
    have = reduce(DataFrame.unionByName, [
        feeds[n].select("statement_date", q(SPECS[n].reference).alias("REFERENCE"), F.lit(n).alias("missing_from")) for n in FEEDS
    ]).withColumn("alike", alike).filter("alike != ''").groupBy("missing_from", "alike", "statement_date").agg(
        F.min("REFERENCE").alias("found_reference"))
    found = F.when(F.col("found_reference").isNotNull(), F.struct(F.col("statement_date").alias("found_date"), "found_reference"))
    both = missing.withColumn("found", F.lit(None).cast("struct<found_date:date,found_reference:string>")).unionByName(
        have.withColumn("found", found).drop("found_reference"), allowMissingColumns=True)
    by_date = "partition by missing_from, alike order by statement_date"
    both = both.withColumns({
        "before": F.expr(f"last_value(found) ignore nulls over ({by_date} range between unbounded preceding and current row)"),
        "after": F.expr(f"first_value(found) ignore nulls over ({by_date} range between current row and unbounded following)"),
    }).filter("feed is not null")
    gap = lambda side: F.abs(F.date_diff(F.col(f"{side}.found_date"), F.col("statement_date")))
    nearest = F.when(F.col("after").isNull() | (gap("before") <= gap("after")), F.col("before")).otherwise(F.col("after"))
    found = F.when(F.col("alike") != "", nearest)
    explanation = (F.when(found.isNull(), "nowhere").when(found["found_date"] == F.col("statement_date"), "spelling")
                   .otherwise("other_date"))
    return both.select("statement_date", "feed", "REFERENCE", "missing_from", explanation.alias("explanation"),
                       found["found_date"].alias("found_date"), found["found_reference"].alias("found_reference"))
