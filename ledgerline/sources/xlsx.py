"""Reading one sheet of an ``.xlsx`` workbook from its bytes.

Runs inside Spark tasks, one workbook at a time, so it depends only on
the standard library. A workbook is a zip of XML parts: ``workbook.xml``
lists the sheets and the date system, its relationships map each sheet to
its part, ``sharedStrings.xml`` holds the text table and each sheet part
holds rows of cells.

Cell rules: shared, inline and rich strings become text (rich runs
joined), trimmed, with empty text read as missing; numbers become
floats; formulas give their cached value; error cells and absent cells
are missing.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import lzma
import struct
import zipfile
import zlib
from xml.etree import ElementTree as ET

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day zero of the two spreadsheet date systems.
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)
_CELL_REF = re.compile(r"([A-Z]+)(\d*)")


class CorruptWorkbook(ValueError):
    """The bytes are not a readable workbook."""


class Sheet:
    """A decoded sheet: header row and data rows, with the workbook's date system."""

    def __init__(self, date1904: bool, rows: list[tuple[int, dict[int, object]]]):
        self.date1904 = date1904
        self.rows = rows

    @property
    def epoch(self) -> dt.datetime:
        return EPOCH_1904 if self.date1904 else EPOCH_1900

    def header(self) -> list[tuple[int, str]]:
        """(column index, trimmed header text) of row 1, in column order."""
        for number, cells in self.rows:
            if number == 1:
                return [(i, v if isinstance(v, str) else _number_text(v))
                        for i, v in sorted(cells.items()) if v is not None]
        return []

    def data_rows(self) -> list[tuple[int, dict[int, object]]]:
        """Rows after the header holding at least one value."""
        return [(n, cells) for n, cells in self.rows
                if n > 1 and any(v is not None for v in cells.values())]


def _number_text(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """Text of a string item: plain ``t`` or the joined ``t`` of rich runs (phonetic runs skipped)."""
    parts = []
    for child in elem:
        if child.tag == MAIN_NS + "t":
            parts.append(child.text or "")
        elif child.tag == MAIN_NS + "r":
            t = child.find(MAIN_NS + "t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _clean_text(s: str | None):
    if s is None:
        return None
    s = s.strip()
    return s or None


def _shared_strings(zf: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in zf.namelist():
        return []
    out = []
    for _, elem in ET.iterparse(io.BytesIO(zf.read(path))):
        if elem.tag == MAIN_NS + "si":
            out.append(_text_of(elem))
            elem.clear()
    return out


def _parts(zf: zipfile.ZipFile):
    """Sheet name -> part path, the shared-strings part and the 1904 flag."""
    try:
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    except KeyError as e:
        raise CorruptWorkbook(f"missing workbook part: {e}") from e
    targets, shared = {}, None
    for rel in rels.iter(PKG_REL_NS + "Relationship"):
        target = rel.get("Target", "")
        full = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets[rel.get("Id")] = full
        if rel.get("Type", "").endswith("/sharedStrings"):
            shared = full
    pr = book.find(MAIN_NS + "workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
    sheets = {}
    for sh in book.iter(MAIN_NS + "sheet"):
        sheets[sh.get("name")] = targets.get(sh.get(REL_NS + "id"))
    return sheets, shared, date1904


def _cell_value(c, strings: list[str]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_ = c.find(MAIN_NS + "is")
        return _clean_text(_text_of(is_)) if is_ is not None else None
    v = c.find(MAIN_NS + "v")
    if v is None or v.text is None:
        return None
    raw = v.text
    if kind == "s":
        return _clean_text(strings[int(raw)])
    if kind in ("str", "inlineStr"):
        return _clean_text(raw)
    if kind == "e":
        return None
    if kind == "b":
        return raw.strip() in ("1", "true")
    try:
        return float(raw)
    except ValueError:
        return _clean_text(raw)


# What reading a damaged, encrypted (RuntimeError) or unusually compressed workbook raises.
DAMAGE = (
    zipfile.BadZipFile, zlib.error, lzma.LZMAError, ET.ParseError, EOFError, OSError, LookupError, ValueError,
    AttributeError, TypeError, RuntimeError, NotImplementedError, OverflowError, struct.error,
)


def open_workbook(content: bytes):
    """(zip file, sheet parts, shared strings part, 1904 flag); raises CorruptWorkbook."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        sheets, shared, date1904 = _parts(zf)
    except DAMAGE as e:
        raise CorruptWorkbook(str(e)) from e
    return zf, sheets, shared, date1904


def read_sheet(content: bytes, sheet_name: str):
    """Decode sheet ``sheet_name``; returns (date1904, Sheet or None when the sheet is absent)."""
    zf, sheets, shared, date1904 = open_workbook(content)
    part = sheets.get(sheet_name)
    if sheet_name not in sheets:
        return date1904, None
    try:
        strings = _shared_strings(zf, shared)
        rows: list[tuple[int, dict[int, object]]] = []
        last = 0
        for _, elem in ET.iterparse(io.BytesIO(zf.read(part))):
            if elem.tag != MAIN_NS + "row":
                continue
            number = int(elem.get("r")) if elem.get("r") else last + 1
            last = number
            cells: dict[int, object] = {}
            pos = -1
            for c in elem.iter(MAIN_NS + "c"):
                ref = c.get("r")
                pos = _column_index(ref) if ref else pos + 1
                cells[pos] = _cell_value(c, strings)
            rows.append((number, cells))
            elem.clear()
    except DAMAGE as e:
        raise CorruptWorkbook(str(e)) from e
    return date1904, Sheet(date1904, rows)


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    return _number_text(v)


def as_float(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, float):
        return v
    try:
        return float(v)
    except ValueError:
        return None


def as_int(v):
    f = as_float(v)
    if f is None or f != f or f in (float("inf"), float("-inf")):
        return None
    return int(round(f))


def as_timestamp(v, epoch: dt.datetime):
    """A date serial as a timestamp: days (fractions included) after ``epoch``."""
    f = as_float(v)
    if f is None or f != f:
        return None
    try:
        return epoch + dt.timedelta(days=f)
    except OverflowError:
        return None
