"""Reports of a statement date lie together in one folder and are exchanged whole; large pages keep their order."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerloom.operators.audit import reference_counts_page
from ledgerloom.sinks.reports import publish_reports, published_report, withdraw_reports

A, B, C = (dt.date(2024, 2, n) for n in (1, 2, 3))
SCHEMA = "STATEMENT_DATE date, MATCHING_STATUS string, REFERENCE string"


def report(spark, *rows):
    return spark.createDataFrame([(day, "MATCHED", text) for day, text in rows], SCHEMA)


def texts(spark, path: str) -> list[str]:
    return sorted(r.REFERENCE for r in spark.read.parquet(path).collect())


def test_rerun_exchanges_the_folder_of_its_own_dates_only(spark, scratch):
    root = f"{scratch}/reports"
    first = publish_reports(spark, root, {"Summary": report(spark, (A, "a"), (B, "b"), (B, "b2")), "SAP_GL": report(spark, (B, "d"))})
    assert {(r.statement_date, r.folder, r.report, r.n_rows) for r in first.collect()} == {
        (A, "01022024", "Summary", 1), (A, "01022024", "SAP_GL", 0), (B, "02022024", "Summary", 2), (B, "02022024", "SAP_GL", 1)}
    for folder in ("01022024", "02022024"):
        assert sorted(f for f in os.listdir(f"{root}/{folder}") if f[0] != ".") == ["SAP_GL", "Summary"]
    assert texts(spark, f"{root}/01022024/SAP_GL") == []
    publish_reports(spark, root, {"Summary": report(spark, (B, "new"), (C, "c")), "SAP_GL": report(spark)})
    assert [texts(spark, f"{root}/{f}/Summary") for f in ("01022024", "02022024", "03022024")] == [["a"], ["new"], ["c"]]
    assert texts(spark, f"{root}/02022024/SAP_GL") == []
    assert sorted(r.REFERENCE for r in published_report(spark, root, "Summary").collect()) == ["a", "c", "new"]


def test_replaced_and_withdrawn_reports_are_kept_aside(spark, scratch):
    root = f"{scratch}/reports"
    publish_reports(spark, root, {"Summary": report(spark, (A, "a"), (B, "b"))})
    withdraw_reports(spark, root, [A, C])
    assert not os.path.exists(f"{root}/01022024") and texts(spark, f"{root}/02022024/Summary") == ["b"]
    assert [r.REFERENCE for r in published_report(spark, root, "Summary").collect()] == ["b"]
    (run,) = os.listdir(f"{root}/_superseded")
    assert texts(spark, f"{root}/_superseded/{run}/01022024/Summary") == ["a"]


def test_large_page_equals_top_k_and_keeps_its_order(spark):
    df = spark.range(5_000).select(F.when(F.col("id") % 9 > 0, F.sha1(F.col("id").cast("string"))).alias("REFERENCE"))
    small = [tuple(r) for r in reference_counts_page(df, 3_000, 500).collect()]
    large = [tuple(r) for r in reference_counts_page(df, 3_000, 500, top_k_rows=10).collect()]
    assert large == small and len(small) == 3_000
    assert reference_counts_page(df, 10, top_k_rows=1).first()[0] is None
