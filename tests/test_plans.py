"""Shapes of the physical plans: JVM-only reconciliation, no nested loops, filters at the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.config import ALP, FEEDS, SAP
from ledgerloom.plans import publish_jobs, reconcile_jobs
from ledgerloom.plans.reconcile import Reconciliation

from tests import golden


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def recon(spark, sf001):
    return reconcile_jobs.reconciliation_for(spark, sf001)


@pytest.mark.parametrize("build", [
    lambda r: r.summary(),
    lambda r: r.summary_summed(),
    lambda r: r.labelled_raw(ALP),
    lambda r: r.detail(SAP),
    lambda r: r.keep_first(),
])
def test_reconciliation_plans_stay_in_the_jvm(recon, build):
    plan = _plan(build(recon))
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "ArrowEvalPython", "BatchEvalPython",
                 "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_one_date_filter_reaches_every_feed_scan(spark, sf001):
    r = reconcile_jobs.reconciliation_for(spark, sf001, materialize=False).restricted_to([dt.date(2024, 2, 1)])
    plan = r.labelled(ALP)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "_feed" in line]
    assert scans and all("EqualTo(statement_date,2024-02-01)" in s for s in scans)


@pytest.mark.parametrize("hot_rows", ["200000", "1"])
def test_detail_reports_exchange_their_rows_once(spark, hot_rows):
    spark.conf.set("spark.ledgerloom.hotKeyRows", hot_rows)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        r = Reconciliation(golden.feeds(spark), golden.source_map(spark).hint("broadcast"))
        for name in FEEDS:
            report = r.detail_in_order(name)
            assert sorted(map(repr, report.collect())) == sorted(map(repr, r.detail(name).collect()))
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            plan = _plan(r.detail_in_order(name))
            assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    finally:
        spark.conf.unset("spark.ledgerloom.hotKeyRows")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_part_of_a_reconciliation_reads_the_groups_already_stored(spark):
    full = Reconciliation(golden.feeds(spark), golden.source_map(spark))
    day = full.active_dates().first()[0]
    part = full.restricted_to([day])
    assert set(part.groups.inputFiles()) <= set(full.groups.inputFiles())
    alone = Reconciliation(golden.feeds(spark), golden.source_map(spark)).restricted_to([day])
    assert sorted(map(repr, part.summary().collect())) == sorted(map(repr, alone.summary().collect()))
