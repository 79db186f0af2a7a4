"""Publishing jobs: the whole reconciliation, one statement date, and incremental runs.

Reports are published with :mod:`ledgerloom.sinks.reports`: one folder per
statement date (``ddMMyyyy``), four reports per date recorded together in an
append-only manifest, so a rerun supersedes exactly its own dates and a stop
midway publishes nothing partial.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import ALP, CAPILLARY, FEEDS, REPORT_NAMES, SAP, SUMMARY_COLUMNS, SUMMARY_REPORT
from ledgerloom.operators import quality
from ledgerloom.operators.normalize import all_rejects, check_required
from ledgerloom.operators.rollup import order_summary
from ledgerloom.plans.reconcile import Reconciliation
from ledgerloom.plans.reconcile_jobs import reconciliation_for
from ledgerloom.session import new_run_path, work_path
from ledgerloom.sinks.folders import existing
from ledgerloom.sinks.publish import append_manifest, current_units, new_run_id
from ledgerloom.sinks.reports import publish_reports, withdraw_reports

REPORT_ORDER = (SUMMARY_REPORT, REPORT_NAMES[SAP], REPORT_NAMES[ALP], REPORT_NAMES[CAPILLARY])


def publish_reconciliation(spark: SparkSession, root: str, recon: Reconciliation, summary: DataFrame | None = None,
                           written_to: dict | None = None) -> DataFrame:
    """Publish the four reports of a reconciliation; ``summary`` is its summary if that is stored already."""
    details = {REPORT_NAMES[name]: recon.detail_in_order(name) for name in (SAP, ALP, CAPILLARY)}
    summary = (recon.summary() if summary is None else summary).select(*SUMMARY_COLUMNS, "STATEMENT_DATE")
    return publish_reports(spark, root, {SUMMARY_REPORT: summary, **details}, written_to=written_to, in_order=details.keys())


def quarantine(spark: SparkSession, rejects: DataFrame, root: str) -> DataFrame:
    """Write rejected values to a fresh quarantine folder, record it, and read it back."""
    run_id = new_run_id()
    path = f"{root}/quarantine/{run_id}"
    rejects.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    append_manifest(spark, root, [("quarantine", None, None, None, run_id, path, back.count(), None)])
    return back


def publish(spark: SparkSession, recon: Reconciliation, root: str, summary: DataFrame | None = None) -> DataFrame:
    """Validate, quarantine rejects, and publish the four reports of every non-failed date.

    Raises before anything is written when a feed lacks a required column.
    Label counts per feed are written beside the reports.
    """
    check_required(recon.feeds)
    quarantine(spark, all_rejects(recon.feeds), root)
    withdraw_reports(spark, root, recon.failed_list)
    folders: dict[str, list[str]] = {}
    published = publish_reconciliation(spark, root, recon, summary, written_to=folders)
    record_label_counts(spark, root, folders)
    return published


def record_label_counts(spark: SparkSession, root: str, folders: dict[str, list[str]]) -> None:
    """Remark and action frequencies per feed and date, read from the detail reports just written."""
    frames = {
        name: spark.read.schema("STATEMENT_DATE date, `3_WAY_REMARKS` string, ACTION string").parquet(*folders[REPORT_NAMES[name]])
        .withColumnRenamed("STATEMENT_DATE", "statement_date")
        for name in FEEDS if folders[REPORT_NAMES[name]]
    }
    if not frames:
        return
    counts_path = f"{root}/label_counts/{new_run_id()}"
    quality.label_counts(frames).write.mode("errorifexists").parquet(counts_path)


def quarantined_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Reject rows of the feeds, written to a quarantine table and read back from it."""
    recon = reconciliation_for(spark, folder)
    return quarantine(spark, all_rejects(recon.feeds), work_path(spark, "feed_value_rejects"))


def publish_reports_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the four reports of every non-failed statement date; one row per date and report."""
    root = root or new_run_path(spark, "publish_reports")
    return publish(spark, reconciliation_for(spark, folder, materialize=True), root).select(
        "statement_date", "folder", "report", "n_rows")


def reconcile_statement_dates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Whole reconciliation over every date: validate, publish per date, return the summary."""
    root = root or new_run_path(spark, "reconcile_statement_dates")
    recon = reconciliation_for(spark, folder, materialize=True)
    publish(spark, recon, root)
    return order_summary(recon.summary())


def reconcile_one_statement_date(spark: SparkSession, folder: str, statement_date: str = "2024-02-01",
                                 root: str | None = None) -> DataFrame:
    """Reconcile and publish one statement date; its summary rows (none when it failed).

    A date that fails has no current reports: those of an earlier run, made from other rows, are withdrawn.
    """
    root = root or work_path(spark, "reconcile_one_statement_date")
    day = dt.date.fromisoformat(str(statement_date))
    full = reconciliation_for(spark, folder, materialize=True)
    recon = full.restricted_to([day])
    check_required(recon.feeds)
    if recon.failed_list:
        quarantine(spark, all_rejects(recon.feeds), root)
        withdraw_reports(spark, root, recon.failed_list)
        return order_summary(recon.summary()).limit(0)
    publish_reconciliation(spark, root, recon)
    return order_summary(recon.summary())


def published_dates(spark: SparkSession, root: str) -> list:
    """Statement dates whose four reports are all current in the manifest under ``root``, with their folder in place."""
    units = current_units(spark, root).filter(F.col("report").isin(*REPORT_ORDER) & F.col("path").isNotNull())
    complete = units.groupBy("statement_date", "folder").agg(F.countDistinct("report").alias("n")).filter(
        F.col("n") == len(REPORT_ORDER)).collect()
    there = existing(spark, [f"{root}/{r['folder']}" for r in complete])
    return sorted(r["statement_date"] for r in complete if f"{root}/{r['folder']}" in there)


def reconcile_incremental(spark: SparkSession, folder: str, root: str | None = None,
                          dates_per_commit: int = 184, max_commits: int | None = None) -> DataFrame:
    """Publish reports only for dates not yet published, committing a block of dates at a time.

    The published dates are the state: they are read from the manifest under
    ``root`` at the start, and each block's four reports are recorded together
    after they are written. A run stopped at any point resumes with the next
    unpublished date, publishing no date twice or in part. ``max_commits``
    stops after that many blocks (a planned stop). Returns one row per
    published date and report over all runs so far.
    """
    root = root or new_run_path(spark, "reconcile_incremental")
    full = reconciliation_for(spark, folder, materialize=True)
    check_required(full.feeds)
    candidates = sorted(r[0] for r in full.active_dates().collect())
    done = set(published_dates(spark, root))
    pending = [d for d in candidates if d not in done]
    blocks = [pending[i:i + dates_per_commit] for i in range(0, len(pending), dates_per_commit)]
    for i, block in enumerate(blocks):
        if max_commits is not None and i >= max_commits:
            break
        publish_reconciliation(spark, root, full.restricted_to(block))
    units = current_units(spark, root).filter(F.col("report").isin(*REPORT_ORDER))
    return units.select("statement_date", "report", "n_rows")
