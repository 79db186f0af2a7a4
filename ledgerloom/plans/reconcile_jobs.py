"""Reconciliation jobs over a data folder: one function per published query.

Every function reads the landed tables of ``folder`` and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import ALP, CAPILLARY, FEEDS, SAP, SPECS
from ledgerloom.functions import date_malformed, parse_feed_timestamp, timestamp_to_excel_serial, excel_serial_to_timestamp
from ledgerloom.operators import crosschecks, quality
from ledgerloom.operators.history import open_items
from ledgerloom.operators.labels import ACTION, REMARK, TWO_WAY, two_way_remark
from ledgerloom.operators.matching import match_groups, matched_rows
from ledgerloom.operators.normalize import all_rejects, failed_dates, q, required_column_report
from ledgerloom.operators.presence import missing_from_peers, presence_matrix
from ledgerloom.operators.rollup import order_summary
from ledgerloom.plans.reconcile import Reconciliation, without_dates
from ledgerloom.session import checkpoint, new_run_path
from ledgerloom.sinks.reports import spread_order
from ledgerloom.sources.tables import load_feeds, load_source_map, load_table


def reconciliation_for(spark: SparkSession, folder: str, materialize: bool = True) -> Reconciliation:
    """The reconciliation over the feeds and source dictionary landed in ``folder``."""
    # The source dictionary is a small Parquet table: the planner broadcasts it
    # from its file size, and joins it by shuffle should it ever grow.
    return Reconciliation(load_feeds(spark, folder), load_source_map(spark, folder), materialize=materialize)


# ---------------------------------------------------------------- normalisation

_NORMALIZED_COLUMNS = {
    SAP: ["statement_date", "REFERENCE", "DOC_NO", "DATE", "DC_AMOUNT", "MATCHING_STATUS",
          "CARRY_FORWARD", "SOURCE", "FEED_FILE_NAME"],
    ALP: ["statement_date", "REFERENCE", "p_transactionid", "DATE", "DC_AMOUNT", "MATCHING_STATUS",
          "CARRY_FORWARD", "SOURCE", "FEED_FILE_NAME"],
    CAPILLARY: ["statement_date", "REFERENCE", "P_TRANSACTIONID", "DATE", "DC_AMOUNT", "MATCHING_STATUS",
                "CARRY_FORWARD", "SOURCE", "FEED_FILE_NAME"],
}


def _normalized_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = reconciliation_for(spark, folder).normalized_own(name)
    cols = [q(c) for c in _NORMALIZED_COLUMNS[name]]
    spec = SPECS[name]
    if spec.level1_status:
        cols.append(q(spec.level1_status).alias("LEVEL_1_STATUS"))
    return df.select(*cols)


def normalized_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger postings in canonical columns; dates with malformed ledger values left out."""
    return _normalized_feed(spark, folder, SAP)


def normalized_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Programme transactions in canonical columns; dates with malformed values left out."""
    return _normalized_feed(spark, folder, ALP)


def normalized_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty report rows in canonical columns, two-digit years read as 1969-2068."""
    return _normalized_feed(spark, folder, CAPILLARY)


# ---------------------------------------------------------------- labels

def _labelled_rows(spark: SparkSession, folder: str, name: str, extra: list[str]) -> DataFrame:
    spec = SPECS[name]
    df = reconciliation_for(spark, folder).labelled_raw(name)
    return df.select("statement_date", q(spec.reference).alias("REFERENCE"), *[q(c) for c in extra],
                     "MATCHING_STATUS", REMARK, ACTION)


def labelled_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger posting with its three-way remark and action."""
    return _labelled_rows(spark, folder, SAP, ["DOC_NO"])


def labelled_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every programme transaction with its three-way remark and action."""
    return _labelled_rows(spark, folder, ALP, ["p_transactionid"])


def labelled_loyalty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every loyalty report row with its three-way remark and action."""
    return _labelled_rows(spark, folder, CAPILLARY, ["BILL_NUMBER"])


def unreconciled_ledger_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger postings that need action, why, and who must act."""
    df = reconciliation_for(spark, folder).labelled_raw(SAP)
    return df.filter((F.col(ACTION) != "") & (F.col(ACTION) != "No Action Required")).select(
        "statement_date", "REFERENCE", "DOC_NO", "DOC_DATE", "AMOUNT", "MATCHING_STATUS", REMARK, ACTION)


def pairwise_remarks(spark: SparkSession, folder: str) -> DataFrame:
    """Two-way remark of every transaction and loyalty row against the other programme feed."""
    feeds = load_feeds(spark, folder)
    parts = []
    for name, id_col in ((ALP, "p_transactionid"), (CAPILLARY, "BILL_NUMBER")):
        spec = SPECS[name]
        parts.append(feeds[name].select(
            "statement_date", F.lit(name).alias("feed"),
            q(spec.reference).alias("REFERENCE"), q(id_col).alias("TRANSACTION_ID"),
            q(spec.level1_status).alias("LEVEL_1_STATUS"),
            two_way_remark(spec, q(spec.level1_status)).alias(TWO_WAY),
        ))
    return parts[0].unionByName(parts[1])


def remark_action_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How often each remark and each action occurs, per date and feed."""
    r = reconciliation_for(spark, folder)
    return quality.label_counts({n: r.labelled_raw(n) for n in FEEDS})


def action_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and references each responsible party must check, per statement date."""
    r = reconciliation_for(spark, folder)
    return quality.action_worklist({n: r.labelled_raw(n) for n in FEEDS})


# ---------------------------------------------------------------- presence

def reference_presence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """In which feeds each reference occurs per statement date, and how often."""
    return presence_matrix(load_feeds(spark, folder))


def references_missing_from_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's references that another feed lacks on the same statement date."""
    return missing_from_peers(load_feeds(spark, folder))


# ---------------------------------------------------------------- rollups and summaries

def _rollup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return reconciliation_for(spark, folder).rollup(name)


def ledger_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger groups with amount and file-backed row count, failed dates left out."""
    return _rollup(spark, folder, SAP)


def transaction_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction groups with amount and file-backed row count, failed dates left out."""
    return _rollup(spark, folder, ALP)


def loyalty_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty groups with amount and file-backed row count, failed dates left out."""
    return _rollup(spark, folder, CAPILLARY)


def keep_first_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which ALP and CAPILLARY groups reach the summary under the keep-first rule."""
    return reconciliation_for(spark, folder).keep_first()


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciliation summary of every non-failed statement date, in published order."""
    return order_summary(reconciliation_for(spark, folder).summary())


def summary_summed(spark: SparkSession, folder: str) -> DataFrame:
    """The money-conserving summary: every group of each feed totalled per key."""
    return reconciliation_for(spark, folder).summary_summed()


def conservation_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Money the keep-first summary loses or repeats, per date and feed."""
    return reconciliation_for(spark, folder).conservation_gap()


def ledger_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger detail report of every non-failed date, in published order."""
    report = reconciliation_for(spark, folder).detail(SAP)
    return report.orderBy(*spread_order(report))


def transaction_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction detail report of every non-failed date, in published order."""
    report = reconciliation_for(spark, folder).detail(ALP)
    return report.orderBy(*spread_order(report))


def loyalty_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The loyalty detail report of every non-failed date, in published order."""
    report = reconciliation_for(spark, folder).detail(CAPILLARY)
    return report.orderBy(*spread_order(report))


# ---------------------------------------------------------------- approximate dashboards

# Values a sketch keeps, as a power of two: exact up to so many, with a standard error of 0.8% beyond.
SKETCH_SIZE = 14


def approx_distinct_references(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-blank references per statement date and feed, within 5%.

    A theta sketch keeps the smallest hashes of a group, so it counts small groups exactly and large ones closely, in
    one aggregation whatever the group's size. A group without any reference counts 0.
    """
    feeds = load_feeds(spark, folder)
    rows = reduce(DataFrame.unionByName, [
        feeds[n].select("statement_date", F.lit(n).alias("feed"), q(SPECS[n].reference).alias("ref")) for n in FEEDS])
    sketch = F.theta_sketch_agg(F.when(F.col("ref") != "", F.col("ref")), SKETCH_SIZE)
    return rows.groupBy("statement_date", "feed").agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias("estimate"))


def approx_difference_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of ALP_VS_SAP_DIFF per date over summary rows."""
    s = reconciliation_for(spark, folder).summary()
    return s.groupBy("STATEMENT_DATE").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ALP_VS_SAP_DIFF", [0.5, 0.9], 10000).alias("p"),
    ).select("STATEMENT_DATE", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


# ---------------------------------------------------------------- quality

def value_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed values that cannot be read as amounts or dates, with their file."""
    return all_rejects(load_feeds(spark, folder))


def failed_statement_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Statement dates failed by malformed values, with the feeds and files behind them."""
    rejects = all_rejects(load_feeds(spark, folder))
    return rejects.groupBy("statement_date").agg(
        F.count(F.lit(1)).alias("n_rejected"),
        F.sort_array(F.collect_set("feed")).alias("feeds"),
        F.sort_array(F.collect_set("FEED_FILE_NAME")).alias("files"),
    )


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, file-backed rows, files, malformed rows and amount total per date and feed."""
    return quality.control_totals(load_feeds(spark, folder))


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each feed carries each column the reconciliation needs, by exact name."""
    rows = required_column_report(load_feeds(spark, folder))
    return spark.createDataFrame(rows, "feed string, column_name string, present boolean")


def unmapped_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Source ids in the feeds that the dictionary does not resolve."""
    return quality.unmapped_sources(load_feeds(spark, folder), load_source_map(spark, folder))


def blank_reference_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a reference per date and feed, null and '' counted apart."""
    return quality.blank_references(load_feeds(spark, folder))


def amount_readings(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct amount text of each feed reads."""
    return quality.amount_readings(load_feeds(spark, folder))


def date_readings(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct date text of each feed reads and renders."""
    return quality.date_readings(load_feeds(spark, folder))


def serial_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Spreadsheet day serials of the transaction timestamps, converted back to timestamps.

    Each distinct well-formed p_transactiondate gives a serial (days since
    1899-12-30, time of day as the fraction) and the timestamp read back from
    it, as binary workbooks store their date columns.
    """
    spec = SPECS[ALP]
    texts = load_table(spark, folder, spec.table).select(q(spec.date).alias("date_text")).distinct()
    ok = texts.filter(F.col("date_text").isNotNull() & (F.col("date_text") != "")
                      & ~date_malformed("date_text", spec.date_form))
    with_serial = ok.select("date_text", timestamp_to_excel_serial(
        parse_feed_timestamp("date_text", spec.date_form)).alias("serial"))
    return with_serial.select("date_text", "serial", excel_serial_to_timestamp("serial").alias("ts"))


# ---------------------------------------------------------------- follow-up

def open_items_history(spark: SparkSession, folder: str) -> DataFrame:
    """References that needed action: since when, on how many dates, who must act, and whether finally closed."""
    return open_items(load_feeds(spark, folder))


def repeated_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows delivered more than once, per file, and the money they add to every total."""
    return crosschecks.repeated_rows(load_feeds(spark, folder))


def transaction_id_match(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and loyalty rows matched by id across dates, with wrong pairwise statuses exposed."""
    return crosschecks.match_transaction_ids(load_feeds(spark, folder))


def _valid_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The feeds without the statement dates on which any of them holds a malformed value."""
    feeds = load_feeds(spark, folder)
    failed = [r[0] for r in failed_dates(feeds).collect()]
    return {name: without_dates(feed, failed) for name, feed in feeds.items()}


def status_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    """References whose amounts contradict their matching status, on dates without malformed values."""
    return crosschecks.contradicted_statuses(_valid_feeds(spark, folder))


def explain_missing_references(spark: SparkSession, folder: str) -> DataFrame:
    """Each reference reported missing from a peer feed, and where it is after all."""
    return crosschecks.explain_missing(load_feeds(spark, folder))


def carry_forward_matching(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Feeds matched by reference and amount, with what does not balance carried forward; one row per group.

    Every counted feed row is also written under ``root``, one table per feed, with its resulting status.
    """
    feeds = _valid_feeds(spark, folder)
    groups = checkpoint(match_groups(feeds))
    root = root or new_run_path(spark, "carry_forward_matching")
    for name in FEEDS:
        matched_rows(feeds[name], SPECS[name].reference, groups).write.mode("errorifexists").parquet(f"{root}/{SPECS[name].table}")
    return groups.select("REFERENCE", "group_no", "first_date", "matched_date", "n_rows",
                         *[F.col(f"{n}_AMOUNT").cast("double").alias(f"{n}_AMOUNT") for n in FEEDS])
