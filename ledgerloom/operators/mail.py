"""Mail ingestion operators: messages to subjects and parts, attachments to long-form cells.

Raw messages are parsed on executors with ``mapInArrow`` (one Arrow batch of
messages at a time), never on the driver. Decoded statement files come out
in long form - one row per cell, with the file's own header - so files with
different headers stack without a schema negotiation, and the combined wide
table is one projection over the union of header names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import ACCEPTED_EXTENSIONS, BANNER_MARKER, XLSB_DATE_COLUMNS
from ledgerloom.functions import excel_serial_to_timestamp
from ledgerloom.session import ship_package
from ledgerloom.sources.mime import message_header_fields, message_parts
from ledgerloom.sources.tables_decode import (
    UnreadableFile,
    csv_table,
    xlsb_table,
    xlsx_table,
    zip_csv_members,
)

HEADER_SCHEMA = (
    "seq bigint, mailbox string, raw_subject string, subject string, date_header string, "
    "n_parts int, n_bytes bigint"
)
PART_SCHEMA = (
    "seq bigint, subject string, part_no int, content_type string, disposition string, filename string, "
    "n_bytes bigint, payload binary"
)
CELL_SCHEMA = (
    "seq bigint, part_no int, member string, member_no int, kind string, row_no bigint, "
    "column_pos int, column_name string, value string, error string, outcome string, unread binary"
)

_HEADER_ARROW = pa.schema([
    ("seq", pa.int64()), ("mailbox", pa.string()), ("raw_subject", pa.string()), ("subject", pa.string()),
    ("date_header", pa.string()), ("n_parts", pa.int32()), ("n_bytes", pa.int64()),
])
_PART_ARROW = pa.schema([
    ("seq", pa.int64()), ("subject", pa.string()), ("part_no", pa.int32()), ("content_type", pa.string()), ("disposition", pa.string()),
    ("filename", pa.string()), ("n_bytes", pa.int64()), ("payload", pa.binary()),
])
_CELL_ARROW = pa.schema([
    ("seq", pa.int64()), ("part_no", pa.int32()), ("member", pa.string()), ("member_no", pa.int32()),
    ("kind", pa.string()), ("row_no", pa.int64()), ("column_pos", pa.int32()), ("column_name", pa.string()),
    ("value", pa.string()), ("error", pa.string()), ("outcome", pa.string()), ("unread", pa.binary()),
])
# Cells and bytes emitted per output batch, so one large file never becomes one huge batch.
_CELLS_PER_BATCH = 65_536
_BYTES_PER_BATCH = 16 << 20


def message_headers(messages: DataFrame, count_parts: bool = False) -> DataFrame:
    """One row per message: raw and decoded subject, Date header, part count, size.

    Without ``count_parts`` only the header block is parsed and ``n_parts``
    is null, which keeps subject searches cheap.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seqs = b.column("seq").to_pylist()
            boxes = b.column("mailbox").to_pylist()
            contents = b.column("content").to_pylist()
            cols = {k: [] for k in _HEADER_ARROW.names}
            for seq, box, content in zip(seqs, boxes, contents):
                raw, subject, date = message_header_fields(content)
                cols["seq"].append(seq)
                cols["mailbox"].append(box)
                cols["raw_subject"].append(raw)
                cols["subject"].append(subject)
                cols["date_header"].append(date)
                cols["n_parts"].append(len(message_parts(content)) if count_parts else None)
                cols["n_bytes"].append(len(content))
            yield pa.RecordBatch.from_pydict(cols, schema=_HEADER_ARROW)

    ship_package(messages.sparkSession)
    return messages.select("seq", "mailbox", "content").mapInArrow(run, HEADER_SCHEMA)


def explode_parts(messages: DataFrame) -> DataFrame:
    """One row per MIME part of every message, depth-first, with its decoded payload and the message's subject."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seqs = b.column("seq").to_pylist()
            contents = b.column("content").to_pylist()
            for seq, content in zip(seqs, contents):
                parts = message_parts(content)
                subject = message_header_fields(content)[1]
                cols = {k: [] for k in _PART_ARROW.names}
                for p in parts:
                    cols["seq"].append(seq)
                    cols["subject"].append(subject)
                    for k in ("part_no", "content_type", "disposition", "filename", "n_bytes", "payload"):
                        cols[k].append(p[k])
                yield pa.RecordBatch.from_pydict(cols, schema=_PART_ARROW)

    ship_package(messages.sparkSession)
    return messages.select("seq", "content").mapInArrow(run, PART_SCHEMA)


def accepted_attachments(parts: DataFrame) -> DataFrame:
    """Parts ingestion treats as statement files, with their lower-case extension.

    Kept when the disposition contains 'attachment', the file name is not
    blank, the payload is not empty and the name ends in an accepted
    extension (any case).
    """
    lower = F.lower(F.col("filename"))
    ext = F.lower(F.regexp_extract(F.col("filename"), r"\.([^.]*)$", 1))
    known = F.lit(False)
    for e in ACCEPTED_EXTENSIONS:
        known = known | lower.endswith("." + e)
    ok = (
        F.col("disposition").contains("attachment")
        & F.col("filename").isNotNull() & (F.col("filename") != "")
        & (F.col("n_bytes") > 0)
        & known
    )
    return parts.filter(ok).withColumn("ext", ext)


def archive_name() -> "F.Column":
    """'email_<seq>_attachment_<part_no>.<ext>': unique per attachment."""
    return F.format_string("email_%d_attachment_%d.%s", F.col("seq"), F.col("part_no"), F.col("ext"))


def sha256_hex() -> "F.Column":
    return F.sha2(F.col("payload"), 256)


def with_banner_rows(files: DataFrame) -> DataFrame:
    """Adds ``skip_rows``: 1 for workbooks of messages whose subject marks a one-row banner, else 0."""
    banner = (F.col("ext") == "xlsx") & F.coalesce(F.col("subject").contains(BANNER_MARKER), F.lit(False))
    return files.withColumn("skip_rows", F.when(banner, 1).otherwise(0).cast("int"))


def _file_cells(seq, part_no, member, member_no, kind, header, rows):
    end = (None, None, None)
    yield (seq, part_no, member, member_no, kind, 0, None, None, None, *end)  # file marker
    for i, name in enumerate(header):
        yield (seq, part_no, member, member_no, kind, 0, i + 1, name, None, *end)
    for r, cells in enumerate(rows, start=1):
        for i, name in enumerate(header):
            yield (seq, part_no, member, member_no, kind, r, i + 1, name, cells[i], *end)


def _set_aside(seq, part_no, member, member_no, kind, data, e: Exception):
    outcome = e.outcome if isinstance(e, UnreadableFile) else "unreadable"
    return (seq, part_no, member, member_no, kind, 0, None, None, None, f"{type(e).__name__}: {e}", outcome, data)


def _read_table(kind: str, data: bytes, skip_rows: int):
    if kind == "xlsx":
        return xlsx_table(data, skip_rows)
    return xlsb_table(data) if kind == "xlsb" else csv_table(data)


def _decode_one(seq: int, part_no: int, ext: str, skip_rows: int, payload: bytes):
    """Long-form records of one accepted attachment.

    Whatever is wrong inside one file stays with that file: it yields a single
    record with its error, outcome and bytes, and is never raised.
    """
    files = [(None, None, ext, payload)]
    if ext == "zip":
        try:
            files = [(name, no, "zip_csv", data) for no, name, data in zip_csv_members(payload)]
        except Exception as e:
            files = []
            yield _set_aside(seq, part_no, None, None, "zip", payload, e)
    for member, member_no, kind, data in files:
        try:
            header, rows = _read_table(kind, data, skip_rows)
        except Exception as e:
            yield _set_aside(seq, part_no, member, member_no, kind, data, e)
        else:
            yield from _file_cells(seq, part_no, member, member_no, kind, header, rows)


def decode_attachments(files: DataFrame, tags: tuple[str, ...] = ()) -> DataFrame:
    """Long-form cells of accepted attachments.

    ``files`` has seq, part_no, ext, skip_rows, payload and the string
    columns named in ``tags``, which are copied onto every output record.
    Each file yields a marker record (row_no 0, no column), one header record
    per column (row_no 0) and one record per data cell (row_no from 1). A file
    that cannot be read yields one record instead, with ``error``, the
    ``outcome`` in one word and its bytes in ``unread``: the whole archive when
    a ZIP cannot be read in full, else only the member concerned. Files are spread over
    tasks by hashing (seq, part_no) before decoding, and output is emitted in
    bounded Arrow batches.
    """
    tags = tuple(tags)
    out_arrow = pa.schema([(t, pa.string()) for t in tags] + list(_CELL_ARROW) + [("skip_rows", pa.int32())])
    out_ddl = ", ".join([f"`{t}` string" for t in tags] + [CELL_SCHEMA, "skip_rows int"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buf: list[tuple] = []
        held = 0
        for b in batches:
            tag_cols = [b.column(t).to_pylist() for t in tags]
            cols = [b.column(c).to_pylist() for c in ("seq", "part_no", "ext", "skip_rows", "payload")]
            for i, (seq, part_no, ext, skip, payload) in enumerate(zip(*cols)):
                prefix = tuple(tc[i] for tc in tag_cols)
                for rec in _decode_one(seq, part_no, ext, skip or 0, payload):
                    buf.append(prefix + rec + (skip or 0,))
                    held += len(rec[8] or "") + len(rec[11] or b"")
                    if len(buf) >= _CELLS_PER_BATCH or held >= _BYTES_PER_BATCH:
                        yield _to_batch(buf, out_arrow)
                        buf, held = [], 0
        if buf:
            yield _to_batch(buf, out_arrow)

    ship_package(files.sparkSession)
    spread = files.select(*tags, "seq", "part_no", "ext", "skip_rows", "payload").repartition("seq", "part_no")
    cells = spread.mapInArrow(run, out_ddl)
    return convert_xlsb_dates(cells)


def _to_batch(records: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*records))
    return pa.RecordBatch.from_arrays(
        [pa.array(list(col), type=f.type) for col, f in zip(columns, schema)], schema=schema)


def convert_xlsb_dates(cells: DataFrame) -> DataFrame:
    """Day-serial columns of binary workbooks rendered as 'yyyy-MM-dd HH:mm:ss'."""
    is_date = (F.col("kind") == "xlsb") & (F.col("row_no") > 0) & F.col("column_name").isin(*XLSB_DATE_COLUMNS)
    serial = F.col("value").try_cast("double")
    converted = F.date_format(excel_serial_to_timestamp(serial), "yyyy-MM-dd HH:mm:ss")
    return cells.withColumn(
        "value", F.when(is_date & serial.isNotNull(), converted).otherwise(F.col("value")))


def payload_fingerprints(files: DataFrame) -> DataFrame:
    """Archive rows: seq, part_no, archive name, extension, raw payload and SHA-256."""
    return files.select(
        "seq", "part_no", archive_name().alias("archive_name"), "ext", "payload",
        sha256_hex().alias("sha256"))

