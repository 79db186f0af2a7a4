"""Decoding statement files (CSV, ZIP of CSVs, XLSX, XLSB) into header and rows.

Each decoder turns the bytes of one file into ``(header, rows)``: the header
is a list of column names after renaming repeated and empty names, and rows
are lists of cell texts (``None`` for missing cells). These run inside Spark
tasks, one file at a time; the Spark job around them spreads the files
across tasks.
"""

from __future__ import annotations

import csv
import io
import math
import re
import struct
import zipfile
import zlib
import xml.etree.ElementTree as ET

from ledgerloom.config import CSV_NULL_TOKENS


# A cell may be as long as its file.
csv.field_size_limit(2**31 - 1)
# Stands on a line of its own after a file's last line; the NULs keep it apart from any real cell.
_END = "\0end of file\0"


class UnreadableFile(Exception):
    """A file or archive member that cannot be decoded in full; ``outcome`` names the reason in one word."""

    def __init__(self, message: str, outcome: str = "unreadable"):
        super().__init__(message)
        self.outcome = outcome


def rename_header(names: list[str]) -> list[str]:
    """Repeated names become name, name.1, ...; an empty name at position i becomes 'Unnamed: i'."""
    out: list[str] = []
    counts: dict[str, int] = {}
    for i, raw in enumerate(names):
        name = raw if raw not in ("", None) else f"Unnamed: {i}"
        if name in counts:
            k = counts[name]
            cand = f"{name}.{k}"
            while cand in counts:
                k += 1
                cand = f"{name}.{k}"
            counts[name] = k + 1
            counts[cand] = 1
            out.append(cand)
        else:
            counts[name] = 1
            out.append(name)
    return out


def csv_table(data: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of a UTF-8 CSV file, RFC 4180 quoting, blank lines skipped.

    Cells equal to a missing-value token read as null, as do cells of a short
    row. The first of these makes the file unreadable: text that is not UTF-8
    (outcome ``encoding``), a quoted cell that never ends and so swallows the
    rest of the file (``open_quote``), no header line (``no_header``), and a row
    longer than the header (``long_row``).
    """
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError as e:
        raise UnreadableFile(f"not UTF-8: {e}", "encoding") from None
    header = too_long = None
    rows: list[list[str | None]] = []
    # An open quote would take in the line appended here.
    rec = None
    for rec in csv.reader(io.StringIO(f"{text}\n{_END}", newline="")):
        if not rec or rec == [_END]:
            continue
        if header is None:
            header = rename_header(rec)
        elif len(rec) > len(header):
            too_long = too_long or f"row {len(rows) + 1} has {len(rec)} fields, header has {len(header)}"
        elif too_long is None:
            cells = [None if v in CSV_NULL_TOKENS else v for v in rec]
            rows.append(cells + [None] * (len(header) - len(cells)))
    if rec != [_END]:
        raise UnreadableFile("a quoted cell never ends", "open_quote")
    if header is None:
        raise UnreadableFile("no header line", "no_header")
    if too_long:
        raise UnreadableFile(too_long, "long_row")
    return header, rows


def zip_csv_members(data: bytes) -> list[tuple[int, str, bytes]]:
    """(member index, path, bytes) of every member whose lower-cased name ends in '.csv'.

    Raises :class:`UnreadableFile` when the archive cannot be opened or any
    CSV member cannot be read in full. Other members, nested archives
    included, are ignored.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as zf:
            out = []
            for i, info in enumerate(zf.infolist()):
                if info.is_dir() or not info.filename.lower().endswith(".csv"):
                    continue
                out.append((i, info.filename, zf.read(info)))
            return out
    except (zipfile.BadZipFile, zipfile.LargeZipFile, EOFError, OSError, ValueError,
            NotImplementedError, RuntimeError, KeyError, struct.error, zlib.error) as e:
        raise UnreadableFile(f"zip: {e}") from None


# ------------------------------------------------------------------ XLSX

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48)) | {27, 30, 36, 50, 57}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def number_text(x: float) -> str:
    """Whole numbers without a fraction ('100'), others as the shortest round-trip decimal."""
    if math.isfinite(x) and x == int(x):
        return str(int(x))
    return repr(x)


def serial_text(x: float) -> str:
    """A spreadsheet day serial rendered as 'yyyy-MM-dd HH:mm:ss'."""
    import datetime as dt
    ts = dt.datetime(1899, 12, 30) + dt.timedelta(milliseconds=round(x * 86_400_000))
    return ts.strftime("%Y-%m-%d %H:%M:%S")


def _is_date_format(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in code for ch in "ymdhs") and "general" not in code


def _first_sheet_path(zf: zipfile.ZipFile, workbook: str, rels: str, ext: str) -> str:
    names = set(zf.namelist())
    if workbook not in names:
        raise UnreadableFile("workbook part missing")
    if ext == "xlsx":
        wb = ET.fromstring(zf.read(workbook))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = None if sheet is None else sheet.get(f"{{{_NS['r']}}}id")
    else:
        rid = _xlsb_first_sheet_rid(zf.read(workbook))
    if rid and rels in names:
        for rel in ET.fromstring(zf.read(rels)).findall("pr:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else "xl/" + target
    candidates = sorted(n for n in names if n.startswith("xl/worksheets/sheet"))
    if not candidates:
        raise UnreadableFile("no worksheet")
    return candidates[0]


def xlsx_table(data: bytes, skip_rows: int = 0) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of the first sheet of an XLSX workbook, every cell as text."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        date_styles: set[int] = set()
        if "xl/styles.xml" in names:
            st = ET.fromstring(zf.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode") or ""
                      for f in st.findall("m:numFmts/m:numFmt", _NS)}
            for i, xf in enumerate(st.findall("m:cellXfs/m:xf", _NS)):
                fid = int(xf.get("numFmtId") or 0)
                if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                    date_styles.add(i)
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf, "xl/workbook.xml", "xl/_rels/workbook.xml.rels", "xlsx")))
    except (zipfile.BadZipFile, ET.ParseError, KeyError, ValueError, OSError, EOFError) as e:
        raise UnreadableFile(f"xlsx: {e}") from None
    grid: dict[int, dict[int, str | None]] = {}
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        r_attr = row.get("r")
        r = int(r_attr) if r_attr else (max(grid) + 1 if grid else 1)
        cells = grid.setdefault(r, {})
        next_col = 0
        for c in row.findall("m:c", _NS):
            ref = c.get("r")
            col = _col_index(_CELL_REF.match(ref).group(1)) if ref else next_col
            next_col = col + 1
            t = c.get("t", "n")
            v = c.find("m:v", _NS)
            value: str | None
            if t == "s":
                value = shared[int(v.text)] if v is not None and v.text is not None else None
            elif t == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = None if is_ is None else "".join(x.text or "" for x in is_.iter(f"{{{_NS['m']}}}t"))
            elif t == "b":
                value = None if v is None else ("True" if v.text == "1" else "False")
            elif t in ("str", "e"):
                value = None if v is None else v.text
            else:
                if v is None or v.text is None:
                    value = None
                else:
                    x = float(v.text)
                    value = serial_text(x) if int(c.get("s") or 0) in date_styles else number_text(x)
            if value == "":
                value = None
            cells[col] = value
    return _grid_to_table(grid, skip_rows)


def _grid_to_table(grid: dict[int, dict[int, str | None]], skip_rows: int) -> tuple[list[str], list[list[str | None]]]:
    header_row = 1 + skip_rows
    if header_row > max(grid, default=0):  # a sheet without a header is read in full: it has no columns and no rows
        return [], []
    hdr_cells = grid.get(header_row, {})
    width = max([c + 1 for r in grid.values() for c, v in r.items() if v is not None] or [0])
    width = max(width, max([c + 1 for c, v in hdr_cells.items() if v is not None] or [0]))
    header = rename_header([hdr_cells.get(i) or "" for i in range(width)])
    # Trailing rows without any value are not data.
    last_data = max([r for r, cells in grid.items() if r > header_row and any(v is not None for v in cells.values())]
                    or [header_row])
    rows = [[grid.get(r, {}).get(i) for i in range(width)] for r in range(header_row + 1, last_data + 1)]
    return header, rows


# ------------------------------------------------------------------ XLSB

def _read_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    value = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise UnreadableFile("truncated record")
        b = buf[pos]
        pos += 1
        value |= (b & 0x7F) << (7 * i)
        if not b & 0x80:
            break
    return value, pos


def _records(buf: bytes):
    """(record type, payload) pairs of a BIFF12 stream."""
    pos = 0
    while pos < len(buf):
        rtype, pos = _read_varint(buf, pos, 2)
        size, pos = _read_varint(buf, pos, 4)
        if pos + size > len(buf):
            raise UnreadableFile("truncated record")
        yield rtype, buf[pos:pos + size]
        pos += size


def _xl_wide_string(payload: bytes, pos: int) -> tuple[str, int]:
    (n,) = struct.unpack_from("<I", payload, pos)
    pos += 4
    s = payload[pos:pos + 2 * n].decode("utf-16-le", errors="replace")
    return s, pos + 2 * n


def _xlsb_first_sheet_rid(workbook: bytes) -> str | None:
    # BrtBundleSh (156): hsState, iTabID, then the relationship id and the name.
    for rtype, payload in _records(workbook):
        if rtype == 156:
            rid, _ = _xl_wide_string(payload, 8)
            return rid
    return None


def _rk_value(rk: int) -> float:
    if rk & 0x02:
        x = float(rk >> 2 if rk < 0x80000000 else (rk >> 2) - (1 << 30))
    else:
        x = struct.unpack("<d", struct.pack("<Q", (rk & 0xFFFFFFFC) << 32))[0]
    return x / 100.0 if rk & 0x01 else x


def xlsb_table(data: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Header and rows of the first sheet of an XLSB workbook, every cell as text.

    Numbers are written as in :func:`number_text`; date columns stay day
    serials here and are converted by the Spark job.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.bin" in names:
            for rtype, payload in _records(zf.read("xl/sharedStrings.bin")):
                if rtype == 19:  # BrtSSTItem: flags byte, then the string
                    s, _ = _xl_wide_string(payload, 1)
                    shared.append(s)
        sheet = zf.read(_first_sheet_path(zf, "xl/workbook.bin", "xl/_rels/workbook.bin.rels", "xlsb"))
    except (zipfile.BadZipFile, KeyError, ValueError, OSError, EOFError, struct.error) as e:
        raise UnreadableFile(f"xlsb: {e}") from None
    grid: dict[int, dict[int, str | None]] = {}
    row = 0
    try:
        for rtype, p in _records(sheet):
            if rtype == 0:  # BrtRowHdr
                row = struct.unpack_from("<I", p, 0)[0] + 1
                grid.setdefault(row, {})
                continue
            if rtype not in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11):
                continue
            col = struct.unpack_from("<I", p, 0)[0]
            body = 8  # column index and style/flags
            value: str | None = None
            if rtype == 2:    # BrtCellRk
                value = number_text(_rk_value(struct.unpack_from("<I", p, body)[0]))
            elif rtype in (4, 10):   # BrtCellBool, BrtFmlaBool
                value = "True" if p[body] else "False"
            elif rtype in (5, 9):    # BrtCellReal, BrtFmlaNum
                value = number_text(struct.unpack_from("<d", p, body)[0])
            elif rtype == 7:  # BrtCellIsst
                value = shared[struct.unpack_from("<I", p, body)[0]]
            elif rtype in (6, 8):    # BrtCellSt, BrtFmlaString
                value, _ = _xl_wide_string(p, body)
            if value == "":
                value = None
            grid.setdefault(row, {})[col] = value
    except (struct.error, IndexError) as e:
        raise UnreadableFile(f"xlsb: {e}") from None
    return _grid_to_table(grid, 0)
