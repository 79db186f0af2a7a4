"""Follow-up queries: against SQL over the landed tables, and on small invented rows traced by hand."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import crosschecks
from ledgerloom.operators.history import failure_runs, open_items
from ledgerloom.operators.matching import match_groups, matched_rows
from ledgerloom.plans import followup_sql, mail_jobs, reconcile_jobs

from tests import golden
from tests.oracle import assert_same

CASES = {
    "open items": (reconcile_jobs.open_items_history, followup_sql.OPEN_ITEMS_HISTORY),
    "repeated rows": (reconcile_jobs.repeated_feed_rows, followup_sql.REPEATED_FEED_ROWS),
    "transaction ids": (reconcile_jobs.transaction_id_match, followup_sql.TRANSACTION_ID_MATCH),
    "amounts against statuses": (reconcile_jobs.status_amount_check, followup_sql.STATUS_AMOUNT_CHECK),
    "missing references": (reconcile_jobs.explain_missing_references, followup_sql.EXPLAIN_MISSING_REFERENCES),
    "failing searches": (mail_jobs.ingest_status_history, followup_sql.INGEST_STATUS_HISTORY),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name, tables):
    job, sql = CASES[name]
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), folder, sql)


def day(n: int) -> dt.date:
    return dt.date(2024, 2, n)


def feeds(spark, ledger=(), txn=(), loyalty=()):
    """Feeds from (day, reference, amount, status, transaction id, pairwise status), shortened from the right."""
    out = {}
    for name, rows, template, schema in (("SAP", ledger, golden.LEDGER[0], golden.LEDGER_SCHEMA),
                                         ("ALP", txn, golden.TXN[0], golden.TXN_SCHEMA),
                                         ("CAPILLARY", loyalty, golden.LOYALTY[0], golden.LOYALTY_SCHEMA)):
        columns = [c.split()[0] for c in schema.split(", ")]
        amount = "AMOUNT" if name == "SAP" else "DC_NET_AMOUNT"
        pairwise = {"ALP": "CAPILLARY_LEVEL_1_STATUS", "CAPILLARY": "ALP_LEVEL_1_STATUS"}.get(name)
        places = [columns.index(c) for c in (columns[0], columns[1], amount, "MATCHING_STATUS", columns[2], pairwise) if c]
        made = []
        for row in rows:
            new = list(template)
            for place, value in zip(places, (day(row[0]), *row[1:])):
                new[place] = value
            made.append(tuple(new))
        out[name] = spark.createDataFrame(made, schema)
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reference_closed_only_when_matched_after_its_last_open_date(spark):
    all_three = [(1, "CLOSED", "5", "UNMATCHED"), (2, "CLOSED", "5", "MATCHED"), (1, "OPEN", "5", "UNMATCHED"),
                 (1, "REOPENED", "5", "UNMATCHED"), (2, "REOPENED", "5", "MATCHED"), (3, "REOPENED", "5", "UNMATCHED"),
                 (1, "UNCLEAR", "5", "UNMATCHED"), (2, "UNCLEAR", "5", "PENDING"), (1, "NEVER", "5", "MATCHED"), (1, "", "5", "UNMATCHED")]
    ask = ["SAP, ALP and CAPILLARY need to check"]
    assert rows(open_items(feeds(spark, all_three * 2, all_three, all_three))) == [
        ("CLOSED", day(1), day(1), 1, ask, True), ("OPEN", day(1), day(1), 1, ask, False),
        ("REOPENED", day(1), day(3), 2, ask, False), ("UNCLEAR", day(1), day(1), 1, ask, False)]


def test_actions_of_all_feeds_on_the_last_open_date(spark):
    found = rows(open_items(feeds(spark, [(1, "R", "5", "UNMATCHED")], [(1, "R", "5", "UNMATCHED")])))
    assert found == [("R", day(1), day(1), 1, ["CAPILLARY_TRANSACTION_REPORT need to check"], False)]


def test_repeated_rows_differ_in_nothing(spark):
    ledger = [(1, "R", "10.10", "MATCHED")] * 3 + [(1, "R ", "10.10", "MATCHED"), (1, None, None, None), (1, None, None, None)]
    assert rows(crosschecks.repeated_rows(feeds(spark, ledger))) == [(day(1), "SAP", "g.csv", 3, 20.2)]


def test_transaction_ids_in_one_or_both_feeds(spark):
    txn = [(3, "R", "1", "X", "BOTH", "UNMATCHED"), (5, "R", "1", "X", "BOTH", None), (1, "R", "1", "X", "ALONE", "MATCHED"), (1, "R", "1", "X", "FINE", "UNMATCHED")]
    loyalty = [(1, "R", "1", "X", "BOTH", "MATCHED"), (1, "R", "1", "X", "", "MATCHED"), (2, "R", "1", "X", "LATE", None)]
    assert rows(crosschecks.match_transaction_ids(feeds(spark, txn=txn, loyalty=loyalty))) == [
        ("ALONE", 1, 0, day(1), None, None, True), ("BOTH", 2, 1, day(3), day(1), -2, True),
        ("FINE", 1, 0, day(1), None, None, False), ("LATE", 0, 1, None, day(2), None, False)]


def test_a_cent_counts_and_rounding_does_not(spark):
    # 0.1 + 0.2 is not 0.3 in binary fractions.
    ledger = [(1, "EQUAL", "0.1", "MATCHED"), (1, "EQUAL", "0.2", "MATCHED"), (1, "CENT", "100000000000000.01", "MATCHED"),
              (1, "SAME", "0.1", "UNMATCHED"), (1, "SAME", "2e-1", "UNMATCHED"), (1, "MIXED", "1", "MATCHED")]
    other = [(1, "EQUAL", "0.3", "MATCHED"), (1, "CENT", "100000000000000", "MATCHED"), (1, "SAME", " 0.3 ", "UNMATCHED"), (1, "MIXED", "2", None)]
    found = rows(crosschecks.contradicted_statuses(feeds(spark, ledger, other, other)).select("REFERENCE", "finding"))
    assert found == [("CENT", "matched_but_different"), ("SAME", "unmatched_but_equal")]


def test_amount_too_large_for_an_exact_total_fails_the_query(spark):
    with pytest.raises(Exception, match="too large"):
        crosschecks.contradicted_statuses(feeds(spark, [(1, "R", "1e30", "MATCHED")])).collect()


def test_nearest_alike_reference_explains_a_missing_one(spark):
    ledger = [(5, " ab ", "1"), (5, "far", "1"), (5, "tie", "1"), (5, "gone", "1"), (5, "  ", "1")]
    txn = [(5, "AB", "1"), (5, "Ab", "1"), (4, "ab", "1"), (1, "FAR", "1"), (8, "Far", "1"), (3, "TIE", "1"), (7, "tie", "1"), (5, "   ", "1")]
    found = crosschecks.explain_missing(feeds(spark, ledger, txn)).filter("feed = 'SAP' and missing_from = 'ALP'")
    assert rows(found.select("REFERENCE", "explanation", "found_date", "found_reference")) == [
        ("  ", "nowhere", None, None), (" ab ", "spelling", day(5), "AB"), ("far", "other_date", day(8), "Far"),
        ("gone", "nowhere", None, None), ("tie", "other_date", day(3), "TIE")]


def test_failures_in_a_row_over_several_partitions(spark):
    """One search owns most entries, and they are spread over real partitions."""
    rng = random.Random(1)
    entries, expected, streak = [], {}, 0
    for run in range(2_000):
        ok = rng.choice([True] + [False] * 8 + [None])
        streak = 0 if ok else streak + 1
        at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=run)
        expected[run] = streak
        entries.append((3 * run, run, at, "INBOX", "Report", ok, "success" if ok else "no_mail", 1, 1))
        if run % 7 == 0:  # an earlier entry of the same run does not count
            entries.append((3 * run + 1, run, at - dt.timedelta(seconds=5), "INBOX", "Report", not ok, "success", 1, 1))
    entries.append((9_999, 1, dt.datetime(2024, 1, 1), "INBOX", "report", False, "no_mail", 0, 0))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        log = spark.createDataFrame(entries, "entry_no bigint, run_id bigint, recorded_at timestamp_ntz, mailbox string, "
                                             "search_text string, ok boolean, code string, n_files bigint, n_rows bigint")
        found = failure_runs(log).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert {r.run_id: r.failures_in_a_row for r in found if r.search_text == "Report"} == expected
    assert [r.failures_in_a_row for r in found if r.search_text == "report"] == [1]


def test_carrying_forward_equals_going_through_the_dates_in_order(spark):
    rng = random.Random(2)
    made = {n: [(rng.randint(1, 9), f"R{rng.randint(1, 12)}", rng.choice(["0.1", "0.2", "0.3", "-0.1", ""]), "X")
                for _ in range(90)] for n in ("ledger", "txn", "loyalty")}
    tables = feeds(spark, **made)
    expected = set()
    for ref in {r[1] for rs in made.values() for r in rs}:
        group, held, number = None, {}, 1
        for d in range(1, 10):
            for n, rs in made.items():
                for r in rs:
                    if r[0] == d and r[1] == ref:
                        group = group or d
                        held.setdefault(n, []).append(Decimal(r[2] or 0))
            if len(held) == 3 and len({sum(v) for v in held.values()}) == 1:
                expected.add((ref, number, day(group), day(d), sum(map(len, held.values()))))
                group, held, number = None, {}, number + 1
        if held:
            expected.add((ref, number, day(group), None, sum(map(len, held.values()))))
    groups = match_groups(tables)
    assert set(rows(groups.select("REFERENCE", "group_no", "first_date", "matched_date", "n_rows"))) == expected
    assert any(r[3] for r in expected) and any(not r[3] for r in expected)
    statuses = [matched_rows(tables[n], c, groups) for n, c in (("SAP", "REFERENCE"), ("ALP", "p_xblnr"), ("CAPILLARY", "p_xblnr"))]
    assert sum(s.filter("RESULT_STATUS = 'MATCHED'").count() for s in statuses) == sum(r[4] for r in expected if r[3])
    assert sum(s.count() for s in statuses) == 270


def test_group_totals_are_null_for_a_feed_without_rows(spark):
    found = match_groups(feeds(spark, [(1, "R", "5", "X")], [(2, "R", "5", "X")]))
    assert rows(found.select(F.col("SAP_AMOUNT").cast("int"), F.col("ALP_AMOUNT").cast("int"), "CAPILLARY_AMOUNT")) == [(5, 5, None)]


def test_repeated_rows_never_shuffles_whole_rows(spark):
    """Neighbouring values and nulls are told apart, and only digests, amounts and file names are exchanged."""
    rows = feeds(spark, ledger=[(1, "a", "5")] * 3 + [(1, "b", "x"), (1, "b", "x"), (1, None, "7"), (1, "", "7")])
    split = rows["SAP"].limit(1).withColumn("REFERENCE", F.lit("ab")).withColumn("DOC_NO", F.lit("c"))
    rows["SAP"] = rows["SAP"].unionByName(split).unionByName(
        split.withColumn("REFERENCE", F.lit("a")).withColumn("DOC_NO", F.lit("bc")))
    found = crosschecks.repeated_rows(rows)
    assert [(r.feed, r.n_surplus_rows, r.surplus_amount) for r in found.collect()] == [("SAP", 3, 10.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
