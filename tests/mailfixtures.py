"""Builders for test mail: RFC 822 messages with attachments, and tiny XLSX/XLSB workbooks.

All messages, names and cell values here are made up for the tests.
"""

from __future__ import annotations

import io
import os
import struct
import zipfile
from email.mime.application import MIMEApplication
from email.mime.multipart import MIMEMultipart
from email.mime.text import MIMEText


def message(subject: str | None, attachments=(), raw_subject: str | None = None) -> bytes:
    """A multipart message; ``attachments`` are (filename, bytes, disposition) tuples.

    A None filename leaves the part unnamed. ``raw_subject`` is written to the
    header block verbatim (encoded words, folded lines); ``subject`` is a
    plain one-line subject; with neither, the message has no Subject header.
    """
    msg = MIMEMultipart()
    msg["Date"] = "Thu, 1 Feb 2024 10:00:00 +0530"
    msg.attach(MIMEText("Please find the statement attached.", "plain"))
    for filename, data, disposition in attachments:
        part = MIMEApplication(data, Name=filename) if filename else MIMEApplication(data)
        part["Content-Disposition"] = f'{disposition}; filename="{filename}"' if filename else disposition
        msg.attach(part)
    raw = msg.as_bytes()
    stored = raw_subject if raw_subject is not None else subject
    if stored is None:
        return raw
    return b"Subject: " + stored.encode("utf-8") + b"\n" + raw


def csv_bytes(header: list[str], rows: list[list[str]]) -> bytes:
    out = io.StringIO()
    import csv
    w = csv.writer(out, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    return out.getvalue().encode("utf-8")


def zip_bytes(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def write_mail_table(spark, folder: str, messages: list[tuple[int, str, bytes]]) -> str:
    """Write (seq, mailbox, content) rows as ``<folder>/mail_messages.parquet``."""
    df = spark.createDataFrame(messages, "seq bigint, mailbox string, content binary")
    path = os.path.join(folder, "mail_messages.parquet")
    df.coalesce(1).write.parquet(path)
    return folder


# ------------------------------------------------------------------ XLSX

def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows: list[list]) -> str:
    out = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{_col_letter(c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    return ('<?xml version="1.0" encoding="UTF-8"?>'
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f'<sheetData>{"".join(out)}</sheetData></worksheet>')


def xlsx_bytes(sheets: list[list[list]]) -> bytes:
    """A workbook with one sheet per list of rows (strings inline, numbers as numbers)."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheets_xml = "".join(f'<sheet name="Sheet{i + 1}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                         for i in range(len(sheets)))
    workbook = f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{sheets_xml}</sheets></workbook>'
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                      for i in range(len(sheets))) + "</Relationships>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", workbook)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        for i, rows in enumerate(sheets):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet_xml(rows))
    return buf.getvalue()


# ------------------------------------------------------------------ XLSB

def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _record(rtype: int, payload: bytes) -> bytes:
    return _varint(rtype) + _varint(len(payload)) + payload


def _wide(s: str) -> bytes:
    return struct.pack("<I", len(s)) + s.encode("utf-16-le")


def xlsb_bytes(rows: list[list]) -> bytes:
    """A one-sheet binary workbook: strings as inline cells, numbers as doubles, None as absent."""
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    workbook = _record(156, struct.pack("<II", 0, 1) + _wide("rId1") + _wide("Sheet1"))
    sheet = b""
    for r, row in enumerate(rows):
        sheet += _record(0, struct.pack("<IIH", r, 0, 0) + b"\x00" * 3)
        for c, v in enumerate(row):
            if v is None:
                continue
            if isinstance(v, (int, float)):
                sheet += _record(5, struct.pack("<II", c, 0) + struct.pack("<d", float(v)))
            else:
                sheet += _record(6, struct.pack("<II", c, 0) + _wide(v))
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.bin"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.bin", workbook)
        zf.writestr("xl/_rels/workbook.bin.rels", rels)
        zf.writestr("xl/worksheets/sheet1.bin", sheet)
    return buf.getvalue()
