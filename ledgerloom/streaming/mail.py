"""Continuous statement ingestion from landed mail.

Landed messages are read as a stream. Each micro-batch selects the messages
whose decoded subject matches the search (every match counts), decodes their
accepted attachments into long-form cells and appends them to a store under
an attempt folder recorded in an append-only manifest, so a replayed batch
is not stored twice. A message whose ZIP attachment cannot be read
contributes no cells. Files that cannot be read go to a quarantine table,
byte for byte, with their place and reason. The combined view - header union names included - is computed over
everything stored when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import BANNER_MARKER
from ledgerloom.operators.ingest import LONG_COLUMNS, header_union, with_file_order
from ledgerloom.operators.mail import accepted_attachments, decode_attachments, explode_parts, message_headers
from ledgerloom.session import checked_broadcast, checkpoint, discard, new_run_path
from ledgerloom.sinks.publish import append_manifest, new_run_id, read_manifest
from ledgerloom.sinks.statements import set_aside
from ledgerloom.sources.tables import landed

CELLS_UNIT = "mail_cells"
QUARANTINE_UNIT = "mail_quarantine"


def mail_stream(spark: SparkSession, landing: str, table: str = "mail_messages") -> DataFrame:
    """Messages landed as files or folders of files named ``<table>*.parquet``."""
    schema = spark.read.parquet(landed(landing, table)).schema
    return spark.readStream.schema(schema).parquet(landed(landing, table))


def process_batch(spark: SparkSession, root: str, mailbox: str, search_text: str, batch: DataFrame,
                  batch_id: int) -> None:
    """Decode the matching messages of one micro-batch and store their cells."""
    tag = f"batch-{batch_id}"
    if read_manifest(spark, root).filter(F.col("run_id") == tag).limit(1).count():
        return
    headers = message_headers(batch)
    wanted = headers.filter((F.col("mailbox") == mailbox) & (F.instr(F.col("subject"), F.lit(search_text)) > 0))
    messages = batch.join(wanted.select("seq"), "seq", "left_semi")
    files = accepted_attachments(explode_parts(messages)).withColumn(
        "skip_rows", F.when((F.col("ext") == "xlsx") & F.lit(BANNER_MARKER in search_text), 1).otherwise(0).cast("int"))
    cells = checkpoint(decode_attachments(files, tags=("filename",)))
    quarantine_path = f"{root}/quarantine/batch={batch_id}/{new_run_id()}"
    lost = set_aside(cells, quarantine_path, ("filename",))
    bad = lost.filter(F.col("kind") == "zip").select("seq").distinct()
    cells_path = f"{root}/cells/batch={batch_id}/{new_run_id()}"
    cells.drop("filename", "unread").join(bad, "seq", "left_anti").write.mode("errorifexists").parquet(cells_path)
    discard(cells)
    append_manifest(spark, root, [
        (f"{CELLS_UNIT}/{batch_id}", None, None, None, tag, cells_path, None, None),
        (f"{QUARANTINE_UNIT}/{batch_id}", None, None, None, tag, quarantine_path, None, None),
    ])


def stored_cells(spark: SparkSession, root: str) -> DataFrame | None:
    paths = [r["path"] for r in read_manifest(spark, root).filter(F.col("unit").startswith(CELLS_UNIT))
             .select("path").collect()]
    return spark.read.parquet(*paths) if paths else None


def quarantined_files(spark: SparkSession, root: str) -> DataFrame | None:
    paths = [r["path"] for r in read_manifest(spark, root).filter(F.col("unit").startswith(QUARANTINE_UNIT))
             .select("path").collect()]
    return spark.read.parquet(*paths) if paths else None


def combined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Long-form rows of everything ingested so far, named as in the header union."""
    cells = stored_cells(spark, root)
    if cells is None:
        return spark.createDataFrame(
            [], "seq bigint, part_no int, member string, row_no bigint, column_name string, value string")
    keyed = cells.withColumn("__all", F.lit(1))
    names = header_union(with_file_order(keyed), ["__all"]).select("source_name", F.col("column_name").alias("__n"))
    data = cells.filter(F.col("row_no") > 0)
    names = checked_broadcast(names)
    renamed = data.join(names, data["column_name"] == names["source_name"], "left")
    return renamed.select("seq", "part_no", "member", "row_no",
                          F.coalesce(F.col("__n"), data["column_name"]).alias("column_name"), "value")


def run_mail_stream(spark: SparkSession, landing: str, root: str, mailbox: str = "INBOX",
                    search_text: str = "Custom Settlement Recon Report") -> DataFrame:
    """Ingest every message landed so far (available-now trigger); resumable with the same root."""
    query = (
        mail_stream(spark, landing).writeStream
        .foreachBatch(lambda df, bid: process_batch(spark, root, mailbox, search_text, df, bid))
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return combined_rows(spark, root).select(*LONG_COLUMNS)


def ingest_mail_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the landed mail of ``folder`` through ingestion and return the combined rows."""
    root = root or new_run_path(spark, "ingest_mail_stream")
    return run_mail_stream(spark, folder, root)
