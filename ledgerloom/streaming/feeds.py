"""Reconciliation of the three feeds read as append-only streams.

The feeds are read with Structured Streaming from their landing folders and
unioned into one stream of (feed, statement_date, row as JSON). Each
micro-batch, in ``foreachBatch``:

1. appends its rows to a bronze store, one attempt folder per feed and batch,
   and records the attempt in an append-only batch manifest - a replayed
   batch is recognised by its id and not stored twice, and an attempt that
   never got recorded is ignored by readers;
2. collects the statement dates the batch touched (at most one per calendar
   day);
3. reconciles those dates from everything stored so far and republishes them
   whole: a date that now holds malformed values is withdrawn and its rejects
   quarantined, any other date gets four fresh reports.

Progress lives in the stream checkpoint and the manifests under ``root``;
restarting the query resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import FEEDS, SPECS, SUMMARY_COLUMNS, SUMMARY_REPORT
from ledgerloom.operators.normalize import all_rejects, check_required
from ledgerloom.operators.rollup import order_summary
from ledgerloom.plans.publish_jobs import publish_reconciliation, quarantine
from ledgerloom.plans.reconcile import Reconciliation
from ledgerloom.session import new_run_path
from ledgerloom.sinks.publish import append_manifest, current_units, new_run_id, read_manifest
from ledgerloom.sinks.reports import withdraw_reports
from ledgerloom.sources.tables import landed

BATCH_UNIT = "bronze_batch"


def feed_stream(spark: SparkSession, landing: str, table: str, schema) -> DataFrame:
    """One feed read as a stream from the files, or folders of files, named ``<table>*.parquet`` in ``landing``."""
    return spark.readStream.schema(schema).parquet(landed(landing, table))


def enveloped(streams: dict[str, DataFrame]) -> DataFrame:
    """The three feed streams as one stream of (feed, statement_date, row JSON)."""
    parts = [
        s.select(F.lit(name).alias("feed"), "statement_date", F.to_json(F.struct(*[F.col(f"`{c}`") for c in s.columns]))
                 .alias("row"))
        for name, s in streams.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _committed_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_manifest(spark, root).filter(F.col("unit").startswith(BATCH_UNIT))


def stored_feeds(spark: SparkSession, root: str, schemas: dict, dates: list | None = None) -> dict[str, DataFrame]:
    """Every committed bronze row per feed, optionally only for the listed dates."""
    batches = _committed_batches(spark, root).select("report", "path").collect()
    out = {}
    for name in FEEDS:
        paths = [b["path"] for b in batches if b["report"] == name]
        df = spark.read.schema(schemas[name]).parquet(*paths) if paths else spark.createDataFrame([], schemas[name])
        if dates is not None:
            df = df.filter(F.col("statement_date").isin(list(dates)))
        out[name] = df
    return out


def process_batch(spark: SparkSession, root: str, schemas: dict, source_map: DataFrame, batch: DataFrame,
                  batch_id: int) -> None:
    """Store one micro-batch and republish the statement dates it touched."""
    batch = batch.persist()
    try:
        done = {r["report"] for r in _committed_batches(spark, root).filter(
            F.col("run_id") == f"batch-{batch_id}").select("report").collect()}
        entries = []
        for name in FEEDS:
            if name in done:
                continue
            rows = batch.filter(F.col("feed") == name).select(
                F.from_json("row", schemas[name]).alias("r")).select("r.*")
            path = f"{root}/bronze/{name}/batch={batch_id}/{new_run_id()}"
            rows.write.mode("errorifexists").parquet(path)
            entries.append((f"{BATCH_UNIT}/{batch_id}/{name}", None, None, name, f"batch-{batch_id}", path,
                            None, None))
        if entries:
            append_manifest(spark, root, entries)
        touched = sorted(r[0] for r in batch.select("statement_date").distinct().collect())
    finally:
        batch.unpersist()
    if touched:
        republish(spark, root, schemas, source_map, touched)


def republish(spark: SparkSession, root: str, schemas: dict, source_map: DataFrame, dates: list) -> None:
    """Reconcile the listed dates from the bronze store and publish or withdraw each whole."""
    recon = Reconciliation(stored_feeds(spark, root, schemas, dates), source_map, materialize=True)
    check_required(recon.feeds)
    failed = recon.failed_list
    if failed:
        quarantine(spark, all_rejects(recon.feeds).filter(F.col("statement_date").isin(failed)), root)
        withdraw_reports(spark, root, failed)
    good = [d for d in dates if d not in set(failed)]
    if good:
        publish_reconciliation(spark, root, recon.restricted_to(good))


def final_summary(spark: SparkSession, root: str) -> DataFrame:
    """The currently published summary over every date, in published order."""
    current = current_units(spark, root).filter(
        (F.col("report") == SUMMARY_REPORT) & F.col("path").isNotNull() & (F.col("n_rows") > 0))
    paths = [r["path"] for r in current.select("path").collect()]
    if not paths:
        schema = ("STATEMENT_DATE date, REFERENCE string, DOC_NO string, DOC_DATE string, CARRY_FORWARD string, "
                  "MATCHING_STATUS string, ALP_COUNT bigint, CAPILLARY_COUNT bigint, SAP_COUNT bigint, "
                  "ALP_AMOUNT double, CAPILLARY_AMOUNT double, SAP_AMOUNT double, ALP_VS_CAPILLARY_DIFF double, "
                  "ALP_VS_SAP_DIFF double, `3_WAY_REMARKS` string, ACTION string")
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(*paths)
    return order_summary(df.select("STATEMENT_DATE", *[F.col(f"`{c}`") for c in SUMMARY_COLUMNS]))


def run_feed_stream(spark: SparkSession, landing: str, source_map: DataFrame, root: str,
                    schemas: dict | None = None) -> DataFrame:
    """Process every file landed so far (available-now trigger) and return the published summary.

    Calling it again with the same ``root`` resumes from the stream
    checkpoint: only newly landed files are read.
    """
    if schemas is None:
        schemas = {n: spark.read.parquet(landed(landing, SPECS[n].table)).schema for n in FEEDS}
    streams = {n: feed_stream(spark, landing, SPECS[n].table, schemas[n]) for n in FEEDS}
    query = (
        enveloped(streams).writeStream
        .foreachBatch(lambda df, bid: process_batch(spark, root, schemas, source_map, df, bid))
        .option("checkpointLocation", f"{root}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return final_summary(spark, root)


def reconcile_feed_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the three feeds landed in ``folder`` and return the final published summary."""
    root = root or new_run_path(spark, "reconcile_feed_stream")
    source_map = spark.read.parquet(f"{folder.rstrip('/')}/source_map.parquet")
    return run_feed_stream(spark, folder, source_map, root)
