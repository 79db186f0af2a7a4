"""Statement mail with broken files. All messages, and the damage in them, are made up for the tests."""

from __future__ import annotations

import os

import pytest

from ledgerloom.plans import mail_jobs
from ledgerloom.sources.mail_files import read_mail_files
from ledgerloom.sources.tables_decode import UnreadableFile, csv_table
from ledgerloom.streaming import mail_files

from tests.mailfixtures import csv_bytes, message, write_mail_table, xlsx_bytes, zip_bytes

DAILY = "Daily Settlement Report"
GOOD = csv_bytes(["id", "amount"], [["1", "10"], ["2", None]])
BOOK = xlsx_bytes([[["id", "note"], ["9", "ok"]]])
LATIN = "id,name\n1,Café\n".encode("latin-1")
OPEN = b'id,name\n1,"never closed\n2,x\n3,y\n'
LONG = b"id,name\n1,a\n2,b,c\n3,d\n"


@pytest.mark.parametrize("data, outcome", [(LATIN, "encoding"), (OPEN, "open_quote"), (b"\n\n", "no_header"), (LONG, "long_row"),
                                           (LONG + b'4,"', "open_quote")])
def test_reason_a_csv_cannot_be_read(data, outcome):
    with pytest.raises(UnreadableFile) as e:
        csv_table(data)
    assert e.value.outcome == outcome


def test_quotes_that_close_are_no_fault():
    assert csv_table(b'a,b\n"x\ny",""""\n"1",5" tape') == (["a", "b"], [["x\ny", '"'], ["1", '5" tape']])


def test_mail_without_statement_files(spark, scratch):
    write_mail_table(spark, scratch, [(1, "INBOX", message("One", []))])
    assert mail_jobs.ingest_with_quarantine(spark, scratch, table="mail_messages", root=f"{scratch}/out").collect() == []


def test_daily_totals_from_statement_files(spark, scratch):
    header = ["Settlement Date", "STATUS", "amount", "Amount"]
    rows = [["d1", "OK", "0.1", "99"], ["d1", "OK", " 0.2 ", "99"], ["d1", "ok", "NA", "99"], ["", "OK", "1,000", "99"]]
    book = xlsx_bytes([[["Amount", "Settlement Date", "Status"], [5, "d1", "OK"]]])
    write_mail_table(spark, scratch, [
        (1, "INBOX", message("One", [("a.csv", csv_bytes(header, rows), "attachment"), ("b.csv", csv_bytes(header[:2], [["d1", "OK"]]), "attachment")])),
        (2, "INBOX", message("Two", [("a.zip", zip_bytes([("m.csv", csv_bytes(header, rows[:1]))]), "attachment"), ("b.xlsx", book, "attachment")]))])
    found = {(r.settlement_date, r.status): tuple(r)[2:] for r in mail_jobs.settlement_daily_totals(spark, scratch).collect()}
    assert found == {("d1", "OK"): (4, 2, 0, 5.4), ("d1", "ok"): (1, 1, 1, 0.0), (None, "OK"): (1, 1, 1, 0.0)}


def land(landing: str, messages) -> None:
    for seq, box, content in messages:
        os.makedirs(f"{landing}/{box}", exist_ok=True)
        with open(f"{landing}/{box}/{seq}.eml", "wb") as f:
            f.write(content)


def test_mail_files_are_taken_once_in_any_order(spark, scratch):
    same = message("SFL Statement", [("a.xlsx", xlsx_bytes([[["banner"], ["id"], ["1"]]]), "attachment")])
    mails = [(5, "INBOX", same), (3, "INBOX/Settlements", message(None, [("a.csv", GOOD, "attachment"), ("o.csv", OPEN, "attachment")])),
             (9, "INBOX", same), (1, "INBOX", message("Empty", []))]
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    land(landing, mails[:2])
    assert mail_files.ingest_mail_folder(spark, landing, root).count() == 2
    land(landing, mails[2:])
    for _ in range(2):  # the second run finds nothing new
        log = mail_files.ingest_mail_folder(spark, landing, root)
        assert {tuple(r) for r in log.collect()} == {
            (5, "INBOX", "SFL Statement", len(same), 1, 1), (9, "INBOX", "SFL Statement", len(same), 1, 1),
            (3, "INBOX/Settlements", None, len(mails[1][2]), 2, 2), (1, "INBOX", "Empty", len(mails[3][2]), 0, 0)}
    assert [(r.seq, r.part_no, r.outcome) for r in mail_files.stored(spark, root, mail_files.LOST).collect()] == [(3, 3, "open_quote")]
    # A batch repeated after a stop adds nothing.
    mail_files.ingest_batch(spark, root, read_mail_files(spark, landing), 0)
    assert mail_files.stored(spark, root, mail_files.LOG).count() == 4
    assert {(r.seq, r.mailbox, bytes(r.content)) for r in read_mail_files(spark, f"file:{landing}/").collect()} == set(mails)
