"""Mail ingestion on messages built by the tests (all content is made up for the tests)."""

from __future__ import annotations

import pytest

from ledgerloom.plans import mail_jobs
from ledgerloom.sources.mime import decode_rfc2047
from ledgerloom.sources.tables_decode import UnreadableFile, csv_table, rename_header, zip_csv_members

from tests.mailfixtures import csv_bytes, message, write_mail_table, xlsb_bytes, xlsx_bytes, zip_bytes

DAILY = "Daily Settlement Report"
RECON = "Custom Settlement Recon Report"


def _csv(tag: str) -> bytes:
    return csv_bytes(["id", "amount"], [[f"{tag}-1", "10"], [f"{tag}-2", "20"]])


def _rows(df):
    return sorted((r["seq"], r["row_no"], r["column_name"], r["value"]) for r in df.collect())


@pytest.fixture()
def folder(scratch):
    return scratch


def test_decode_subject_unfolds_and_decodes():
    assert decode_rfc2047("Fwd: =?utf-8?q?Daily_Report?=") == "Fwd: Daily Report"
    assert decode_rfc2047("=?UTF-8?B?RGFpbHk=?=\r\n =?UTF-8?Q?_Report?= 01") == "Daily Report 01"
    assert decode_rfc2047("Daily\r\n Settlement") == "Daily Settlement"
    assert decode_rfc2047(None) is None


def test_csv_cells_follow_header_rules():
    header, rows = csv_table(b'a,a,,b\n007,NA,"", x \n\n1\n')
    assert header == ["a", "a.1", "Unnamed: 2", "b"]
    assert rows == [["007", None, None, " x "], ["1", None, None, None]]
    assert rename_header(["x", "x", "x.1"]) == ["x", "x.1", "x.1.1"]
    with pytest.raises(UnreadableFile):
        csv_table(b"a,b\n1,2,3\n")


def test_zip_members_any_folder_any_case_and_truncation():
    z = zip_bytes([("a.csv", b"x\n1\n"), ("d/b.CSV", b"x\n2\n"), ("c.xlsx", b"PK"), ("e.zip", b"PK"),
                   ("notes.txt", b"hi")])
    assert [m[1] for m in zip_csv_members(z)] == ["a.csv", "d/b.CSV"]
    with pytest.raises(UnreadableFile):
        zip_csv_members(z[: len(z) // 2])


def test_newest_only_reads_one_message_once(spark, folder):
    msgs = [(s, "INBOX", message(f"{DAILY} 0{s % 9}-02-2024", [(f"s{s}.csv", _csv(f"m{s}"), "attachment")]))
            for s in (2, 9, 10)]
    write_mail_table(spark, folder, msgs)
    rows = _rows(mail_jobs.ingest_newest(spark, folder))
    assert {r[0] for r in rows} == {10}
    assert len(rows) == 4  # two data rows x two columns, read once


def test_all_matches_reads_every_match_newest_first(spark, folder):
    msgs = [(s, "INBOX", message(f"{RECON} 0{s % 9}-02-2024", [(f"s{s}.csv", _csv(f"m{s}"), "attachment")]))
            for s in (2, 9, 10)]
    write_mail_table(spark, folder, msgs)
    rows = _rows(mail_jobs.ingest_all_matches(spark, folder))
    assert {r[0] for r in rows} == {2, 9, 10} and len(rows) == 12


def test_subject_is_case_sensitive_and_encoded_subjects_match(spark, folder):
    msgs = [
        (1, "INBOX", message(f"{DAILY} 01-02-2024", [("a.csv", _csv("a"), "attachment")])),
        (2, "INBOX", message(None, [("b.csv", _csv("b"), "attachment")],
                             raw_subject="Fwd: =?utf-8?q?Daily_Settlement_Report?= 02-02-2024")),
        (3, "INBOX", message(f"{DAILY.upper()} 03-02-2024", [("c.csv", _csv("c"), "attachment")])),
        (4, "INBOX", message(None, [("d.csv", _csv("d"), "attachment")])),
    ]
    write_mail_table(spark, folder, msgs)
    found = {r["seq"] for r in mail_jobs.messages_by_subject(spark, folder, DAILY).collect()}
    assert found == {1, 2}
    rows = _rows(mail_jobs.ingest_newest(spark, folder))
    assert {r[0] for r in rows} == {2}


def test_ignored_parts_give_no_tabular_data(spark, folder):
    msgs = [(5, "INBOX", message(f"{DAILY} 01-02-2024", [
        ("inline.csv", _csv("i"), "inline"),
        (None, _csv("u"), "attachment"),
        ("empty.csv", b"", "attachment"),
        ("invoice.pdf", b"%PDF-1.4", "attachment"),
    ]))]
    write_mail_table(spark, folder, msgs)
    assert mail_jobs.accepted_files(spark, folder).count() == 0
    status = mail_jobs.ingest_status_report(spark, folder, [("INBOX", DAILY), ("INBOX", RECON)]).collect()
    codes = {(r["search_text"], r["code"]) for r in status}
    assert codes == {(DAILY, "no_tabular_data"), (RECON, "no_mail")}


def test_schema_drift_unions_headers_in_first_seen_order(spark, folder):
    msgs = [
        (7, "INBOX", message(f"{RECON} 02", [("X.CSV", csv_bytes(["b", "c"], [["2", "3"]]), "attachment")])),
        (8, "INBOX", message(f"{RECON} 01", [("one.csv", csv_bytes(["a", "b", "AMOUNT"], [["1", "2", "5"]]),
                                               "attachment"),
                                              ("two.csv", csv_bytes(["Amount"], [["6"]]), "attachment")])),
    ]
    write_mail_table(spark, folder, msgs)
    header = [(r["column_pos"], r["column_name"]) for r in
              mail_jobs.header_union(spark, folder).orderBy("column_pos").collect()]
    # Newest message first: a, b, AMOUNT from message 8, then 'Amount' renamed, then c.
    assert header == [(1, "a"), (2, "b"), (3, "AMOUNT"), (4, "Amount_2"), (5, "c")]
    rows = mail_jobs.ingest_all_matches(spark, folder).collect()
    assert {r["column_name"] for r in rows} == {"a", "b", "c", "AMOUNT", "Amount_2"}
    out = mail_jobs.combined_statement_csv(spark, folder).collect()[0]
    assert (out["n_rows"], out["n_columns"]) == (3, 5)


def test_banner_rows_and_first_sheet_only(spark, folder):
    book = xlsx_bytes([[["Statement of claim"], ["Date", "Amount"], ["01-02-2024", 100], ["02-02-2024", 2.5]],
                       [["Other", "Sheet"], ["x", "y"]]])
    plain = xlsx_bytes([[["Date", "Amount"], ["03-02-2024", 7]]])
    msgs = [(11, "INBOX", message("SFL Statement 01-02-2024", [("s.xlsx", book, "attachment")])),
            (12, "INBOX", message("Card Settlement Summary 03-02-2024", [("p.xlsx", plain, "attachment")]))]
    write_mail_table(spark, folder, msgs)
    banner = _rows(mail_jobs.xlsx_banner_rows(spark, folder))
    assert banner == [(11, 1, "Amount", "100"), (11, 1, "Date", "01-02-2024"),
                      (11, 2, "Amount", "2.5"), (11, 2, "Date", "02-02-2024")]
    assert _rows(mail_jobs.xlsx_attachment_rows(spark, folder)) == [(12, 1, "Amount", "7"), (12, 1, "Date", "03-02-2024")]


def test_xlsb_day_serials_become_timestamps(spark, folder):
    book = xlsb_bytes([["Transaction Date", "Terminal"], [45323, "T1"], [45323.5, "T2"], [None, "T3"]])
    write_mail_table(spark, folder, [(13, "INBOX", message("Card Settlement Summary", [("b.xlsb", book, "attachment")]))])
    got = {(r["row_no"], r["column_name"]): r["value"] for r in mail_jobs.xlsb_attachment_rows(spark, folder).collect()}
    assert got[(1, "Transaction Date")] == "2024-02-01 00:00:00"
    assert got[(2, "Transaction Date")] == "2024-02-01 12:00:00"
    assert got[(3, "Transaction Date")] is None
    assert got[(2, "Terminal")] == "T2"


def test_zip_members_and_bad_archive_fail_the_search(spark, folder):
    good = zip_bytes([("a.csv", csv_bytes(["x"], [["1"]])), ("d/b.CSV", csv_bytes(["x"], [["2"]])),
                      ("c.xlsx", b"not read"), ("e.zip", zip_bytes([("in.csv", b"x\n9\n")]))])
    bad = zip_bytes([("t.csv", csv_bytes(["x"], [[str(i)] for i in range(500)]))])
    msgs = [(20, "INBOX", message(f"{RECON} 1", [("good.zip", good, "attachment")])),
            (21, "INBOX", message(f"{RECON} 2", [("bad.zip", bad[: len(bad) - 40], "attachment"),
                                                 ("fine.csv", _csv("f"), "attachment")]))]
    write_mail_table(spark, folder, msgs)
    members = sorted({r["member"] for r in mail_jobs.zip_member_csv_rows(spark, folder).collect()})
    assert members == ["a.csv", "d/b.CSV"]
    assert [(r["seq"], r["filename"]) for r in mail_jobs.bad_archives(spark, folder).collect()] == [(21, "bad.zip")]
    assert mail_jobs.ingest_all_matches(spark, folder).count() == 0
    out = mail_jobs.combined_statement_csv(spark, folder).collect()[0]
    assert (out["n_rows"], out["n_columns"]) == (0, 0)
    status = mail_jobs.ingest_status_report(spark, folder, [("INBOX", RECON)]).collect()[0]
    assert (status["ok"], status["code"], status["n_files"], status["n_rows"]) == (False, "bad_archive", 0, 0)


def test_header_only_file_succeeds_with_zero_rows(spark, folder):
    write_mail_table(spark, folder, [(30, "INBOX", message(f"{DAILY} 1", [("h.csv", b"a,b\n", "attachment")]))])
    status = mail_jobs.ingest_status_report(spark, folder, [("INBOX", DAILY)]).collect()[0]
    assert (status["code"], status["n_files"], status["n_rows"]) == ("success", 1, 0)
    stats = mail_jobs.rows_per_attachment(spark, folder).collect()
    assert [(r["n_rows"], r["n_columns"]) for r in stats] == [(0, 2)]


def test_newest_rank_per_mailbox(spark, folder):
    msgs = [(s, box, message(f"{RECON} {s}", [])) for s, box in
            [(1, "INBOX"), (5, "INBOX"), (3, "INBOX/Settlements"), (9, "INBOX"), (4, "INBOX/Settlements")]]
    write_mail_table(spark, folder, msgs)
    ranks = sorted(tuple(r) for r in mail_jobs.select_statement_messages(spark, folder, RECON).collect())
    assert ranks == [("INBOX", 1, 3), ("INBOX", 5, 2), ("INBOX", 9, 1), ("INBOX/Settlements", 3, 2),
                     ("INBOX/Settlements", 4, 1)]
    newest = sorted(tuple(r) for r in mail_jobs.select_statement_messages(spark, folder, f"{RECON} 5").collect())
    assert newest == [("INBOX", 5, 1)]


def test_archive_names_and_fingerprints(spark, folder):
    import hashlib
    data = _csv("z")
    write_mail_table(spark, folder, [(40, "INBOX", message(f"{DAILY} 1", [("Z.CSV", data, "attachment")]))])
    row = mail_jobs.archive_attachments(spark, folder, root=folder + "/archive").collect()[0]
    assert row["archive_name"] == "email_40_attachment_2.csv"
    assert row["payload"] == data and row["sha256"] == hashlib.sha256(data).hexdigest()


def test_round_trip_of_table_rows_through_mail(spark, sf0001, scratch):
    """Orders encoded as CSV attachments of 20 messages come back cell for cell."""
    import os

    from pyspark.sql import functions as F

    orders = spark.read.parquet(os.path.join(sf0001, "orders.parquet")).select(
        F.col("o_orderkey").cast("string").alias("k"), F.col("o_totalprice").cast("string").alias("p"))
    groups = {}
    for r in orders.collect():
        groups.setdefault(int(r["k"]) % 20, []).append([r["k"], r["p"]])
    msgs = [(g + 1, "INBOX", message(f"{RECON} {g}", [(f"o{g}.csv", csv_bytes(["k", "p"], rows), "attachment")]))
            for g, rows in groups.items()]
    write_mail_table(spark, scratch, msgs)
    got = mail_jobs.ingest_all_matches(spark, scratch)
    pairs = got.groupBy("seq", "row_no").pivot("column_name", ["k", "p"]).agg(F.first("value"))
    assert sorted((r["k"], r["p"]) for r in pairs.collect()) == sorted((r["k"], r["p"]) for r in orders.collect())
    newest = mail_jobs.ingest_newest(spark, scratch, search_text=f"{RECON} 19")
    assert newest.select("seq").distinct().collect()[0]["seq"] == 20


def test_date_header_and_part_count(spark, folder):
    write_mail_table(spark, folder, [(50, "INBOX", message(f"{DAILY} 1", [("a.csv", _csv("a"), "attachment")]))])
    row = mail_jobs.mailbox_scan(spark, folder).collect()[0]
    assert row["date_header"] == "Thu, 1 Feb 2024 10:00:00 +0530" and row["n_parts"] == 3
    parts = mail_jobs.mime_parts(spark, folder).orderBy("part_no").collect()
    assert [p["part_no"] for p in parts] == [0, 1, 2] and parts[0]["n_bytes"] is None


def test_many_searches_isolate_a_failed_search(spark, folder):
    bad = zip_bytes([("t.csv", csv_bytes(["x"], [[str(i)] for i in range(500)]))])
    msgs = [
        (70, "INBOX", message(f"{RECON} 1", [("bad.zip", bad[: len(bad) - 40], "attachment")])),
        (71, "INBOX", message(f"{DAILY} 1", [("d.csv", _csv("d"), "attachment")])),
        (72, "INBOX/Settlements", message(f"{DAILY} 2", [("e.csv", _csv("e"), "attachment")])),
    ]
    write_mail_table(spark, folder, msgs)
    pairs = [("INBOX", RECON), ("INBOX", DAILY), ("INBOX/Settlements", DAILY), ("INBOX/Settlements", RECON)]
    rows = mail_jobs.ingest_many_searches(spark, folder, pairs).collect()
    assert {(r["mailbox"], r["search_text"], r["seq"]) for r in rows} == {("INBOX", DAILY, 71),
                                                                         ("INBOX/Settlements", DAILY, 72)}
    status = {(r["mailbox"], r["search_text"]): r["code"]
              for r in mail_jobs.ingest_status_report(spark, folder, pairs).collect()}
    assert status == {("INBOX", RECON): "bad_archive", ("INBOX", DAILY): "success",
                      ("INBOX/Settlements", DAILY): "success", ("INBOX/Settlements", RECON): "no_mail"}
