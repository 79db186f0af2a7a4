"""Laws the outputs obey, and accuracy of the approximate dashboards, on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerloom.config import ALP, CAPILLARY, FEEDS, SAP, SPECS
from ledgerloom.plans import reconcile_jobs


@pytest.fixture(scope="module")
def recon(spark, sf001):
    return reconcile_jobs.reconciliation_for(spark, sf001)


def test_summed_summary_conserves_each_feed_total(recon):
    summed = recon.summary_summed()
    got = {(r["STATEMENT_DATE"], f): r[f"{f}_AMOUNT"] or 0.0
           for r in summed.groupBy("STATEMENT_DATE").agg(*[F.sum(f"{f}_AMOUNT").alias(f"{f}_AMOUNT") for f in FEEDS])
           .collect() for f in FEEDS}
    for f in FEEDS:
        totals = recon.normalized(f).groupBy("statement_date").agg(F.sum("DC_AMOUNT").alias("t")).collect()
        for r in totals:
            assert got.get((r["statement_date"], f), 0.0) == pytest.approx(r["t"], abs=1e-6)


def test_conservation_gap_is_feed_total_minus_summary_total(recon):
    gap = recon.conservation_gap().collect()
    summary = recon.summary().groupBy("STATEMENT_DATE").agg(*[F.sum(f"{f}_AMOUNT").alias(f) for f in FEEDS])
    sums = {(r["STATEMENT_DATE"], f): r[f] or 0.0 for r in summary.collect() for f in FEEDS}
    for r in gap:
        assert r["summary_total"] == pytest.approx(sums.get((r["statement_date"], r["feed"]), 0.0), abs=1e-6)
        assert r["gap"] == pytest.approx(r["feed_total"] - r["summary_total"], abs=1e-6)
    # Keep-first drops transaction groups somewhere, so some gap is positive.
    assert any(r["gap"] > 0 for r in gap if r["feed"] == ALP)


def test_detail_reports_keep_every_row_of_valid_dates(recon):
    failed = recon.failed_list
    for f in FEEDS:
        rows = recon.feeds[f].filter(~F.col("statement_date").isin(failed)).count()
        assert recon.detail(f).count() == rows


def test_keep_first_marks_exactly_one_group_per_key(recon):
    kf = recon.keep_first()
    per_key = kf.groupBy("statement_date", "feed", "REFERENCE", "MATCHING_STATUS").agg(
        F.sum(F.col("kept").cast("int")).alias("k"))
    assert per_key.filter("k != 1").count() == 0


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {(r["statement_date"], r["feed"]): r["estimate"]
           for r in reconcile_jobs.approx_distinct_references(spark, sf001).collect()}
    feeds = reconcile_jobs.load_feeds(spark, sf001)
    for f in FEEDS:
        ref = F.col(SPECS[f].reference)
        exact = feeds[f].groupBy("statement_date").agg(F.countDistinct(F.when(ref != "", ref)).alias("n")).collect()
        for r in exact:
            assert abs(est[(r["statement_date"], f)] - r["n"]) <= 0.05 * r["n"]


def test_approx_quantiles_within_rank_tolerance(spark, sf001, recon):
    got = {r["STATEMENT_DATE"]: r for r in reconcile_jobs.approx_difference_quantiles(spark, sf001).collect()}
    values = {}
    for r in recon.summary().select("STATEMENT_DATE", "ALP_VS_SAP_DIFF").collect():
        values.setdefault(r["STATEMENT_DATE"], []).append(r["ALP_VS_SAP_DIFF"])
    for d, v in values.items():
        v.sort()
        n = len(v)
        assert got[d]["n"] == n
        tol = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got[d][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_presence_is_symmetric_with_labels(recon):
    """A ledger row labelled 'missing in CAPILLARY only' has its reference in the transaction feed."""
    labelled = recon.labelled_raw(SAP)
    only_alp = labelled.filter(F.col("ACTION") == "CAPILLARY_TRANSACTION_REPORT need to check")
    txn = recon.feeds[ALP].select("statement_date", F.col("p_xblnr").alias("REFERENCE")).distinct()
    assert only_alp.join(txn, ["statement_date", "REFERENCE"], "left_anti").count() == 0
    loy = recon.feeds[CAPILLARY].select("statement_date", F.col("p_xblnr").alias("REFERENCE")).distinct()
    assert only_alp.join(loy, ["statement_date", "REFERENCE"], "left_semi").count() == 0
