"""Decode one spreadsheet file into cells.  Runs inside Spark tasks, one file at a time.

Office Open XML workbooks (.xlsx, .xlsm) are zip archives of XML parts; they are
read with ``zipfile`` and ``ElementTree`` only.  CSV files are UTF-8 with
standard quoting.  Legacy binary formats (.xls, .xlsb) are not decodable and,
like corrupt bytes, yield an error instead of cells.

A cell is ``(sheet_idx, sheet_name, row_idx, col_idx, text, kind)``; an empty
sheet is ``(sheet_idx, sheet_name, None, None, None, None)``.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

Cell = tuple[int, str, "int | None", "int | None", "str | None", "str | None"]

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_STRICT = b"http://purl.oclc.org/ooxml"
_REF = re.compile(r"^([A-Za-z]+)([0-9]+)$")
# A sheet with so many bytes of XML at most is parsed in one go, which takes much less time than row by row.
_SMALL_PART = 1 << 20

class DecodeError(Exception):
    """The file cannot be read as a workbook or CSV."""


def file_kind(name: str | None) -> str | None:
    """``xlsx``, ``csv`` or ``binary`` (undecodable spreadsheet) from a file name; None otherwise."""
    low = (name or "").lower()
    if low.endswith((".xlsx", ".xlsm")):
        return "xlsx"
    if low.endswith(".csv"):
        return "csv"
    if low.endswith((".xls", ".xlsb")):
        return "binary"
    return None


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """Text of a string item: its plain ``<t>`` or its rich-text runs, without phonetic runs."""
    parts = []
    for child in elem:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            t = child.find(f"{_MAIN}t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _read(z: zipfile.ZipFile, name: str) -> bytes | None:
    try:
        return z.read(name)
    except KeyError:
        return None


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    """The shared string table, streamed so a large table is never held as one XML tree."""
    if "xl/sharedStrings.xml" not in z.NameToInfo:
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag == f"{_MAIN}si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _rows(z: zipfile.ZipFile, part: str) -> Iterator:
    """Row elements of a worksheet part; those of a large one are streamed one at a time, and let go when they were read."""
    if z.NameToInfo[part].file_size <= _SMALL_PART:
        yield from ET.fromstring(z.read(part)).iter(f"{_MAIN}row")
        return
    rows = None
    with z.open(part) as fh:
        for event, elem in ET.iterparse(fh, events=("start", "end")):
            if event == "start":
                if elem.tag == f"{_MAIN}sheetData":
                    rows = elem
            elif elem.tag == f"{_MAIN}row":
                yield elem
                if rows is not None:
                    rows.clear()


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = _read(z, "xl/workbook.xml")
    if wb is None:
        raise DecodeError("not a workbook: xl/workbook.xml is missing")
    rels = {}
    rel_data = _read(z, "xl/_rels/workbook.xml.rels")
    if rel_data:
        for r in ET.fromstring(rel_data):
            target = r.get("Target", "")
            path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
            rels[r.get("Id")] = path
    out = []
    sheets = ET.fromstring(wb).find(f"{_MAIN}sheets")
    for i, s in enumerate(sheets if sheets is not None else []):
        rid = s.get(f"{_REL}id")
        out.append((s.get("name", ""), rels.get(rid, f"xl/worksheets/sheet{i + 1}.xml")))
    return out


def _usual_names(z: zipfile.ZipFile) -> zipfile.ZipFile:
    """A workbook saved as Strict Open XML, with the namespaces that other workbooks use."""
    if _STRICT not in (_read(z, "xl/workbook.xml") or b""):
        return z
    copy = io.BytesIO()
    with zipfile.ZipFile(copy, "w") as out:
        for part in z.namelist():
            data = z.read(part).replace(_STRICT + b"/spreadsheetml/main", _MAIN[1:-1].encode())
            out.writestr(part, data.replace(_STRICT + b"/officeDocument/relationships", _REL[1:-1].encode()))
    return zipfile.ZipFile(copy)


def decode_xlsx(content: bytes) -> Iterator[Cell]:
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError) as exc:
        raise DecodeError(f"not a zip archive: {exc}") from None
    z = _usual_names(z)
    shared, sheets = _shared_strings(z), _sheets(z)
    if not sheets:
        raise DecodeError("the workbook has no sheets")
    for sheet_idx, (name, part) in enumerate(sheets):
        if part not in z.NameToInfo:
            raise DecodeError(f"sheet part {part} is missing")
        emitted = False
        row_pos = -1
        for row in _rows(z, part):
            r_attr = row.get("r")
            row_pos = int(r_attr) - 1 if r_attr else row_pos + 1
            col_pos = -1
            for c in row:
                if c.tag != f"{_MAIN}c":
                    continue
                ref = c.get("r")
                m = _REF.match(ref) if ref else None
                if m:
                    col_pos, r_idx = _col_index(m.group(1)), int(m.group(2)) - 1
                else:
                    col_pos, r_idx = col_pos + 1, row_pos
                t = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                raw = v.text if v is not None else None
                if t == "s":
                    text, kind = (shared[int(raw)] if raw is not None else None), "text"
                elif t == "inlineStr":
                    is_ = c.find(f"{_MAIN}is")
                    text, kind = (_text_of(is_) if is_ is not None else None), "text"
                elif t == "str":
                    text, kind = raw, "text"
                elif t == "b":
                    text, kind = (None if raw is None else ("TRUE" if raw.strip() in ("1", "true") else "FALSE")), "bool"
                elif t == "e":
                    text, kind = raw, "error"
                elif t == "d":
                    text, kind = raw, "date"
                else:
                    text, kind = raw, "number"
                if text is None or text == "":
                    continue
                emitted = True
                yield sheet_idx, name, r_idx, col_pos, text, kind
            row.clear()
        if not emitted:
            yield sheet_idx, name, None, None, None, None


def decode_csv(content: bytes) -> Iterator[Cell]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as exc:
        raise DecodeError(f"not UTF-8 text: {exc}") from None
    csv.field_size_limit(sys.maxsize)  # fields may be of any length
    emitted = False
    for row_idx, record in enumerate(csv.reader(io.StringIO(text, newline=""))):
        for col_idx, field in enumerate(record):
            if field != "":
                emitted = True
                yield 0, "CSV", row_idx, col_idx, field, "text"
    if not emitted:
        yield 0, "CSV", None, None, None, None


def decode_file(name: str | None, content: bytes | None) -> Iterator[Cell]:
    """Cells of one file; raises DecodeError when it cannot be decoded."""
    kind = file_kind(name)
    if content is None:
        raise DecodeError("file has no content")
    if kind == "xlsx":
        return decode_xlsx(content)
    if kind == "csv":
        return decode_csv(content)
    raise DecodeError(f"unsupported spreadsheet format: {name}")
