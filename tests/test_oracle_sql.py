"""Every query with a SQL statement of its rules agrees with DuckDB running that statement."""

from __future__ import annotations

import pytest

from ledgerloom.plans import audit_jobs, audit_sql, reconcile_jobs, reconcile_sql

from tests.oracle import assert_same

CASES = {
    "classify_ledger_rows": (reconcile_jobs.labelled_ledger_rows, reconcile_sql.CLASSIFY_LEDGER_ROWS),
    "classify_txn_rows": (reconcile_jobs.labelled_transaction_rows, reconcile_sql.CLASSIFY_TXN_ROWS),
    "classify_loyalty_rows": (reconcile_jobs.labelled_loyalty_rows, reconcile_sql.CLASSIFY_LOYALTY_ROWS),
    "unreconciled_ledger_postings": (reconcile_jobs.unreconciled_ledger_postings,
                                     reconcile_sql.UNRECONCILED_LEDGER_POSTINGS),
    "remark_action_counts": (reconcile_jobs.remark_action_frequencies, reconcile_sql.REMARK_ACTION_COUNTS),
    "action_worklist": (reconcile_jobs.action_worklist, reconcile_sql.ACTION_WORKLIST),
    "two_way_remarks": (reconcile_jobs.pairwise_remarks, reconcile_sql.TWO_WAY_REMARKS),
    "reference_presence_matrix": (reconcile_jobs.reference_presence_matrix, reconcile_sql.REFERENCE_PRESENCE_MATRIX),
    "references_missing_from_peers": (reconcile_jobs.references_missing_from_peers,
                                      reconcile_sql.REFERENCES_MISSING_FROM_PEERS),
    "blank_reference_rows": (reconcile_jobs.blank_reference_rows, reconcile_sql.BLANK_REFERENCE_ROWS),
    "unmapped_sources": (reconcile_jobs.unmapped_sources, reconcile_sql.UNMAPPED_SOURCES),
    "feed_value_rejects": (reconcile_jobs.value_rejects, reconcile_sql.FEED_VALUE_REJECTS),
    "failed_statement_dates": (reconcile_jobs.failed_statement_dates, reconcile_sql.FAILED_STATEMENT_DATES),
    "feed_control_totals": (reconcile_jobs.control_totals, reconcile_sql.FEED_CONTROL_TOTALS),
    "parse_feed_amounts": (reconcile_jobs.amount_readings, reconcile_sql.PARSE_FEED_AMOUNTS),
    "parse_feed_dates": (reconcile_jobs.date_readings, reconcile_sql.PARSE_FEED_DATES),
    "normalize_ledger_feed": (reconcile_jobs.normalized_ledger, reconcile_sql.NORMALIZE_LEDGER_FEED),
    "normalize_txn_feed": (reconcile_jobs.normalized_transactions, reconcile_sql.NORMALIZE_TXN_FEED),
    "normalize_loyalty_feed": (reconcile_jobs.normalized_loyalty, reconcile_sql.NORMALIZE_LOYALTY_FEED),
    "ledger_rollup": (reconcile_jobs.ledger_rollup, reconcile_sql.LEDGER_ROLLUP),
    "txn_rollup": (reconcile_jobs.transaction_rollup, reconcile_sql.TXN_ROLLUP),
    "loyalty_rollup": (reconcile_jobs.loyalty_rollup, reconcile_sql.LOYALTY_ROLLUP),
    "keep_first_groups": (reconcile_jobs.keep_first_groups, reconcile_sql.KEEP_FIRST_GROUPS),
    "reconciliation_summary": (reconcile_jobs.summary, reconcile_sql.RECONCILIATION_SUMMARY),
    "reconciliation_summary_summed": (reconcile_jobs.summary_summed, reconcile_sql.RECONCILIATION_SUMMARY_SUMMED),
    "summary_conservation_gap": (reconcile_jobs.conservation_gap, reconcile_sql.SUMMARY_CONSERVATION_GAP),
    "ledger_detail_report": (reconcile_jobs.ledger_detail, reconcile_sql.LEDGER_DETAIL_REPORT),
    "txn_detail_report": (reconcile_jobs.transaction_detail, reconcile_sql.TXN_DETAIL_REPORT),
    "loyalty_detail_report": (reconcile_jobs.loyalty_detail, reconcile_sql.LOYALTY_DETAIL_REPORT),
    "excel_serial_to_timestamp": (reconcile_jobs.serial_round_trip, reconcile_sql.EXCEL_SERIAL_TO_TIMESTAMP),
    "audit_table_scan": (audit_jobs.table_scan, audit_sql.AUDIT_TABLE_SCAN),
    "audit_sample_with_count": (audit_jobs.sample_with_count, audit_sql.AUDIT_SAMPLE_WITH_COUNT),
    "audit_total_amount": (audit_jobs.total_amount, audit_sql.AUDIT_TOTAL_AMOUNT),
    "audit_reference_counts": (audit_jobs.reference_counts, audit_sql.AUDIT_REFERENCE_COUNTS),
    "audit_reference_counts_first_1000": (audit_jobs.reference_counts_first_1000,
                                          audit_sql.AUDIT_REFERENCE_COUNTS_FIRST_1000),
    "audit_reference_counts_first_1000000": (audit_jobs.reference_counts_first_1000000,
                                             audit_sql.AUDIT_REFERENCE_COUNTS_FIRST_1000000),
    "audit_amount_by_remark": (audit_jobs.amount_by_remark, audit_sql.AUDIT_AMOUNT_BY_REMARK),
}

ORDERED = {
    "reconciliation_summary": ["MATCHING_STATUS", "REFERENCE"],
    "ledger_detail_report": ["MATCHING_STATUS", "REFERENCE"],
    "txn_detail_report": ["MATCHING_STATUS", "REFERENCE"],
    "loyalty_detail_report": ["MATCHING_STATUS", "REFERENCE"],
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql, ORDERED.get(name))


@pytest.mark.parametrize("name", ["reconciliation_summary", "classify_txn_rows", "feed_control_totals"])
def test_matches_sql_on_odd_rows(spark, data_root, name):
    """The small table copy with nulls, repeated rows and repeated keys."""
    import os
    odd = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), odd, sql, ORDERED.get(name))


@pytest.mark.parametrize("name", ["publish_reports", "reconcile_incremental", "reconcile_statement_dates"])
def test_publishing_matches_sql(spark, sf0001, scratch, name):
    """Published dates, reports and row counts; run on the smallest tables (one folder per date)."""
    import os

    from ledgerloom.plans import publish_jobs

    jobs = {
        "publish_reports": (publish_jobs.publish_reports_job, reconcile_sql.PUBLISH_REPORTS),
        "reconcile_incremental": (publish_jobs.reconcile_incremental, reconcile_sql.RECONCILE_INCREMENTAL),
        "reconcile_statement_dates": (publish_jobs.reconcile_statement_dates, reconcile_sql.RECONCILIATION_SUMMARY),
    }
    job, sql = jobs[name]
    assert_same(job(spark, sf0001, root=os.path.join(scratch, name)), sf0001, sql)
