"""Statement ingestion from a folder of landed mail files, run after run.

A run takes every file that no earlier run took. Spark's stream checkpoint
remembers the files; each batch writes its outputs to folders of its own and
then records them in the manifest, so that a batch repeated after a stop
neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.ingest import file_outcomes
from ledgerloom.operators.mail import accepted_attachments, decode_attachments, explode_parts, message_headers, with_banner_rows
from ledgerloom.sinks.publish import append_manifest, new_run_id, read_manifest
from ledgerloom.sinks.statements import set_aside
from ledgerloom.sources.mail_files import stream_mail_files

LOG, ROWS, LOST = "mail_file_log", "statement_rows", "files_set_aside"


def ingest_batch(spark: SparkSession, root: str, messages: DataFrame, batch_id: int) -> None:
    """Stores the statement rows of one batch, the files that cannot be read, and a log line per message."""
    tag = f"batch-{batch_id}"
    if read_manifest(spark, root).filter(F.col("run_id") == tag).limit(1).count():
        return
    base = f"{root}/batches/{batch_id}/{new_run_id()}"
    attachments = with_banner_rows(accepted_attachments(explode_parts(messages)))
    attachments.select("seq", "part_no", "ext", "skip_rows", "payload").write.parquet(f"{base}/attachments")
    stored = spark.read.parquet(f"{base}/attachments")
    decode_attachments(stored).write.parquet(f"{base}/cells")
    cells = spark.read.parquet(f"{base}/cells")
    set_aside(cells, f"{base}/set_aside")
    rows = file_outcomes(cells).filter(F.col("kind") != "xlsb").groupBy("seq").agg(F.sum("n_rows").alias("n_rows"))
    counts = stored.groupBy("seq").agg(F.count(F.lit(1)).alias("n_attachments")).join(rows, "seq", "left")
    message_headers(messages).join(counts, "seq", "left").select(
        "seq", "mailbox", "subject", "n_bytes", F.coalesce("n_attachments", F.lit(0)).alias("n_attachments"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows")).write.parquet(f"{base}/log")
    append_manifest(spark, root, [(f"{unit}/{batch_id}", None, None, None, tag, f"{base}/{name}", None, None)
                                  for unit, name in ((LOG, "log"), (ROWS, "cells"), (LOST, "set_aside"))])


def stored(spark: SparkSession, root: str, unit: str) -> DataFrame:
    """One of the tables that the runs under ``root`` have added to: ``LOG``, ``ROWS`` or ``LOST``."""
    paths = [r["path"] for r in read_manifest(spark, root).filter(F.col("unit").startswith(f"{unit}/")).select("path").collect()]
    return spark.read.parquet(*paths)


def ingest_mail_folder(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Takes every mail file that landed since the last run; returns the log of all runs, one row per file."""
    stream_mail_files(spark, landing).writeStream.foreachBatch(
        lambda batch, batch_id: ingest_batch(spark, root, batch, batch_id)).option(
        "checkpointLocation", f"{root}/_stream_checkpoint").trigger(availableNow=True).start().awaitTermination()
    return stored(spark, root, LOG)
