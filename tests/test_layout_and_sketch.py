"""Same-named columns, folded headers and distinct counts."""

from __future__ import annotations

import datetime as dt

from ledgerloom.operators.layout import conform
from ledgerloom.plans import reconcile_jobs
from ledgerloom.sources.mime import message_parts

from tests import golden


def test_first_of_several_same_named_columns_is_kept(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int").toDF("x", "y", "x", "z")
    out = conform(df, ["y", "w"], trailing=("z",))
    assert out.columns == ["Y", "W", "X", "Z"] and tuple(out.first()) == (2, None, 1, 4)


def test_disposition_is_given_as_stored():
    raw = b'Content-Type: text/csv\r\nContent-Disposition: attachment;\r\n filename="a.csv"\r\n\r\nx\r\n'
    (part,) = message_parts(raw)
    assert part["disposition"].replace("\r", "") == 'attachment;\n filename="a.csv"' and part["filename"] == "a.csv"


def test_distinct_references_small_exact_and_large_close(spark, scratch):
    a, b, c = (dt.date(2024, 1, n) for n in (1, 2, 3))
    row = list(golden.LEDGER[0])
    ledger = [(a, f"R{i % 19}", *row[2:]) for i in range(100)] + [(b, None, *row[2:]), (b, "", *row[2:])]
    many = spark.range(60_000).selectExpr("DATE'2024-01-03' AS statement_date", "concat('K', id) AS REFERENCE").join(
        spark.createDataFrame([tuple(row[2:])], ", ".join(golden.LEDGER_SCHEMA.split(", ")[2:])))
    spark.createDataFrame(ledger, golden.LEDGER_SCHEMA).unionByName(many).write.parquet(f"{scratch}/ledger_feed.parquet")
    spark.createDataFrame([], golden.TXN_SCHEMA).write.parquet(f"{scratch}/txn_feed.parquet")
    spark.createDataFrame([], golden.LOYALTY_SCHEMA).write.parquet(f"{scratch}/loyalty_feed.parquet")
    found = {r.statement_date: r.estimate for r in reconcile_jobs.approx_distinct_references(spark, scratch).collect()}
    assert found[a] == 19 and found[b] == 0 and abs(found[c] - 60_000) < 3_000
