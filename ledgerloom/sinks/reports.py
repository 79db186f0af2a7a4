"""Publishing the summary and the three detail reports: one folder per statement date, holding all four.

All dates of a run are written by one Spark write per report, with rows
range-partitioned on (date, MATCHING_STATUS, REFERENCE) and sorted within each
file, so each date's part files concatenate in the published order and no
single task holds a whole date. The written parts are then arranged as
``<root>/<ddMMyyyy>/<report>``. A date is exchanged whole: its new folder is
complete before the old one is moved to ``<root>/_superseded``, where it is
kept. Readers that need to know which dates are current ask the manifest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint, discard
from ledgerloom.sinks.folders import copy_folder, existing, move_folders
from ledgerloom.sinks.publish import append_manifest, current_units, new_run_id

FOLDER = "statement_folder"


def date_folder(c: str = "STATEMENT_DATE") -> F.Column:
    """2024-02-01 -> '01022024'."""
    return F.date_format(F.col(c), "ddMMyyyy")


def spread_order(df: DataFrame, *first: str) -> list[F.Column]:
    """Published order with every other column as tie-breaker, so that one reference's rows can span many tasks."""
    lead = [*first, "MATCHING_STATUS", "REFERENCE"]
    return [F.col(f"`{c}`") for c in [*lead, *(c for c in df.columns if c not in lead)]]


def _sorted_by_date(df: DataFrame) -> DataFrame:
    return df.repartitionByRange(*spread_order(df, FOLDER)).sortWithinPartitions(*spread_order(df, FOLDER))


def _folder_name(day: dt.date) -> str:
    return day.strftime("%d%m%Y")


def _write(df: DataFrame, path: str, fmt: str, in_order: bool) -> DataFrame:
    """Writes a report in parts per date and returns its dates and row counts, taken from the written files."""
    report = df.withColumn(FOLDER, date_folder())
    # Range partitioning samples its input before the write; writing it out
    # first keeps the report from being computed twice.
    staged = None if in_order else checkpoint(report)
    arranged = report.sortWithinPartitions(*spread_order(report, FOLDER)) if in_order else _sorted_by_date(staged)
    options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False} if fmt == "csv" else {"compression": "zstd"}
    arranged.write.partitionBy(FOLDER).format(fmt).options(**options).mode("errorifexists").save(path)
    if staged is not None:
        discard(staged)
    # A report without rows has no files from which a schema could be read.
    back = df.sparkSession.read.format(fmt).schema(df.schema).options(**options).load(path)
    return back.groupBy(F.col("STATEMENT_DATE").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def publish_reports(spark: SparkSession, root: str, reports: dict[str, DataFrame], fmt: str = "parquet",
                    written_to: dict | None = None, in_order: Collection[str] = ()) -> DataFrame:
    """Publish each report per statement date, replacing exactly the dates that this run has rows for.

    ``reports`` maps report names to DataFrames that carry STATEMENT_DATE.
    Returns one row per (statement_date, report) published by this run, with
    its folder and row count. A report without rows for a date is there as an
    empty file, so every date's folder holds all reports. Only dates and counts
    reach the driver, at most one per calendar day and report. When
    ``written_to`` is given, it receives each report's folders. Reports named in
    ``in_order`` come dealt over tasks by date, MATCHING_STATUS and REFERENCE.
    """
    run_id = new_run_id()
    root = root.rstrip("/")
    staging = f"{root}/_staging/{run_id}"
    counts = {name: {r["day"]: r["n"] for r in _write(df, f"{staging}/{name}", fmt, name in in_order).collect()}
              for name, df in reports.items()}
    days = sorted(set().union(*counts.values()))
    parts = []
    for name, df in reports.items():
        absent = [day for day in days if day not in counts[name]]
        if absent:
            empty = f"{staging}/empty/{name}"
            spark.createDataFrame([], df.schema).write.format(fmt).save(empty)
            copy_folder(spark, empty, [f"{staging}/dates/{_folder_name(day)}/{name}" for day in absent])
        parts += [(f"{staging}/{name}/{FOLDER}={_folder_name(day)}", f"{staging}/dates/{_folder_name(day)}/{name}")
                  for day in counts[name]]
    move_folders(spark, parts)
    _exchange(spark, root, days, run_id, new=f"{staging}/dates")
    place = lambda day, name: f"{root}/{_folder_name(day)}/{name}"
    append_manifest(spark, root, [
        (f"{_folder_name(day)}/{name}", day, _folder_name(day), name, run_id, place(day, name), counts[name].get(day, 0), None)
        for day in days for name in reports])
    if written_to is not None:
        written_to.update({name: [place(day, name) for day in counts[name]] for name in reports})
    return (
        current_units(spark, root).filter(F.col("run_id") == run_id)
        .select("statement_date", "folder", "report", "n_rows")
    )


def _exchange(spark: SparkSession, root: str, days: Iterable[dt.date], run_id: str, new: str | None) -> None:
    """Moves the days' current folders aside and, if there are new ones, those into their place."""
    names = [_folder_name(day) for day in days]
    there = existing(spark, [f"{root}/{name}" for name in names])
    for name in names:
        if f"{root}/{name}" in there:
            move_folders(spark, [(f"{root}/{name}", f"{root}/_superseded/{run_id}/{name}")])
        if new:
            move_folders(spark, [(f"{new}/{name}", f"{root}/{name}")])


def withdraw_reports(spark: SparkSession, root: str, days: Iterable[dt.date]) -> None:
    """Ends the publication of statement dates that can no longer be reconciled; their last reports are kept aside."""
    published = current_units(spark, root).filter(F.col("path").isNotNull() & F.col("statement_date").isin(list(days))).collect()
    if published:
        run_id = new_run_id()
        _exchange(spark, root.rstrip("/"), sorted({u["statement_date"] for u in published}), run_id, new=None)
        append_manifest(spark, root, [(u["unit"], u["statement_date"], u["folder"], u["report"], run_id, None, 0, None)
                                      for u in published])


def published_report(spark: SparkSession, root: str, report: str) -> DataFrame | None:
    """The current rows of one Parquet report over every published date (None if none).

    The manifest is metadata - one row per date and report - so listing the
    current folders on the driver stays small; the rows themselves are read
    by executors. STATEMENT_DATE is a column of every report.
    """
    units = current_units(spark, root).filter(F.col("report") == report).select("path", "n_rows").collect()
    paths = [u["path"] for u in units if u["n_rows"]]
    return spark.read.parquet(*paths) if paths else None
