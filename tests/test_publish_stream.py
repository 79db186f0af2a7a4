"""Publishing, incremental runs, streams and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.config import SPECS
from ledgerloom.operators.ranking import distributed_row_number
from ledgerloom.plans import publish_jobs, reconcile_jobs
from ledgerloom.plans.reconcile import Reconciliation
from ledgerloom.streaming.feeds import run_feed_stream
from ledgerloom.streaming.mail import quarantined_files, run_mail_stream

from tests import golden
from tests.mailfixtures import csv_bytes, message, write_mail_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(spark, src_folder, landing, table, part, predicate):
    """Write the rows of a table matching ``predicate`` as one landed file ``<table>_<part>.parquet``."""
    import pyarrow as pa

    pdf = spark.read.parquet(os.path.join(src_folder, f"{table}.parquet")).filter(predicate).toPandas()
    schema = pq.read_schema(os.path.join(src_folder, f"{table}.parquet"))
    pq.write_table(pa.Table.from_pandas(pdf, schema=schema, preserve_index=False),
                   os.path.join(landing, f"{table}_{part}.parquet"))


def test_feed_stream_reads_tables_landed_as_folders(spark, scratch):
    for name, feed in golden.feeds(spark).items():
        feed.repartition(2).write.parquet(os.path.join(scratch, f"{SPECS[name].table}.parquet"))
    got = run_feed_stream(spark, scratch, golden.source_map(spark), os.path.join(scratch, "state"))
    expected = Reconciliation(golden.feeds(spark), golden.source_map(spark)).summary()
    assert _rows(got) == _rows(expected.select(*got.columns)) and got.count() == len(golden.SUMMARY)


def test_mail_stream_reads_a_table_landed_as_a_folder(spark, scratch):
    # The message and its statement are made up for the test.
    statement = csv_bytes(["id", "amount"], [["1", "10"], ["2", "20"]])
    write_mail_table(spark, scratch, [
        (1, "INBOX", message("Custom Settlement Recon Report", [("a.csv", statement, "attachment")]))])
    got = run_mail_stream(spark, scratch, os.path.join(scratch, "state"))
    assert sorted((r.row_no, r.column_name, r.value) for r in got.collect()) == [
        (1, "amount", "10"), (1, "id", "1"), (2, "amount", "20"), (2, "id", "2")]


def test_mail_stream_resumes_and_quarantines_bad_archives(spark, sf001, scratch):
    from ledgerloom.plans import mail_jobs

    landing = os.path.join(scratch, "mail")
    os.makedirs(landing)
    root = os.path.join(scratch, "mail_state")
    src = os.path.join(sf001, "mail_messages.parquet")
    table = pq.read_table(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(half), os.path.join(landing, "mail_messages_1.parquet"))
    run_mail_stream(spark, landing, root).count()
    pq.write_table(table.slice(0, half), os.path.join(landing, "mail_messages_2.parquet"))
    got = run_mail_stream(spark, landing, root)
    # Expected: all-matches ingestion of every message whose ZIPs are readable.
    bad = {r["seq"] for r in mail_jobs.bad_archives(spark, sf001).collect()}
    msgs = spark.read.parquet(src).filter(~F.col("seq").isin(list(bad)))
    clean = os.path.join(scratch, "clean")
    os.makedirs(clean)
    msgs.coalesce(1).write.parquet(os.path.join(clean, "mail_messages.parquet"))
    expected = mail_jobs.ingest_all_matches(spark, clean)
    assert _rows(got) == _rows(expected)
    assert len(bad) > 0
    assert {r["seq"] for r in quarantined_files(spark, root).collect()} == bad


def test_distributed_row_number_matches_window_with_a_hot_group(spark):
    hot = spark.range(0, 3000).select(F.lit("hot").alias("g"), F.col("id").alias("k"))
    cold = spark.range(0, 6000).select((F.col("id") % 50).cast("string").alias("g"), F.col("id").alias("k"))
    df = hot.unionByName(cold).repartition(7)
    got = distributed_row_number(df, ["g"], [F.col("k").desc()], "rn")
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(F.col("k").desc())))
    assert _rows(got.select("g", "k", "rn")) == _rows(expected.select("g", "k", "rn"))


@pytest.mark.parametrize("job", ["summary", "labelled_transaction_rows", "ledger_detail"])
def test_hot_key_path_changes_nothing_at_scale(spark, sf001, job):
    """Route the heaviest references map-side and compare with the plain plan."""
    fn = getattr(reconcile_jobs, job)
    plain = _rows(fn(spark, sf001))
    spark.conf.set("spark.ledgerloom.hotKeyRows", "20")
    try:
        split = _rows(fn(spark, sf001))
    finally:
        spark.conf.unset("spark.ledgerloom.hotKeyRows")
    assert split == plain


def test_one_statement_date_reads_only_that_date(spark, sf0001, scratch):
    df = publish_jobs.reconcile_one_statement_date(spark, sf0001, statement_date="2024-02-01",
                                                   root=os.path.join(scratch, "one"))
    assert {r["STATEMENT_DATE"] for r in df.collect()} <= {dt.date(2024, 2, 1)}


def test_missing_required_column_fails_before_writing(spark, sf0001, scratch):
    landed = os.path.join(scratch, "landed")
    for t in ("ledger_feed", "txn_feed", "loyalty_feed", "source_map"):
        df = spark.read.parquet(os.path.join(sf0001, f"{t}.parquet"))
        if t == "ledger_feed":
            df = df.drop("FEED_FILE_NAME")
        df.write.parquet(os.path.join(landed, f"{t}.parquet"))
    report = {(r["feed"], r["column_name"]): r["present"]
              for r in reconcile_jobs.required_columns(spark, landed).collect()}
    assert report[("SAP", "FEED_FILE_NAME")] is False and report[("ALP", "FEED_FILE_NAME")] is True
    root = os.path.join(scratch, "never")
    with pytest.raises(ValueError):
        publish_jobs.reconcile_statement_dates(spark, landed, root=root)
    assert not os.path.exists(root)
