"""Writers of small workbook and shapefile files for the ingestion tests.

Every value written is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import struct
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def cell_xml(ref: str, value, shared: list[str]) -> str:
    """Cell markup. Values: None (skipped), float/int, str (shared), ('inline', s),
    ('rich', [runs]), ('formula', f, cached), ('error', code), ('blank',) (styled, empty)."""
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, str):
        shared.append(value)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    kind = value[0]
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value[1])}</t></is></c>'
    if kind == "rich":
        runs = "".join(f'<r><rPr><b/></rPr><t xml:space="preserve">{escape(t)}</t></r>' for t in value[1])
        return f'<c r="{ref}" t="inlineStr"><is>{runs}</is></c>'
    if kind == "formula":
        return f'<c r="{ref}"><f>{escape(value[1])}</f><v>{value[2]}</v></c>'
    if kind == "error":
        return f'<c r="{ref}" t="e"><v>{value[1]}</v></c>'
    if kind == "blank":
        return f'<c r="{ref}" s="1"/>'
    if kind == "date":
        return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
    raise ValueError(kind)


def sheet_xml(rows: list[list], shared: list[str], trailing_blank_rows: int = 0) -> str:
    out = []
    for r, row in enumerate(rows, start=1):
        cells = "".join(cell_xml(f"{col_letter(c)}{r}", v, shared) for c, v in enumerate(row))
        out.append(f'<row r="{r}">{cells}</row>')
    for k in range(trailing_blank_rows):
        out.append(f'<row r="{len(rows) + k + 1}" s="2" customFormat="1"/>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def workbook_bytes(sheets: dict[str, list[list]], date1904: bool = False, trailing_blank_rows: int = 0) -> bytes:
    shared: list[str] = []
    parts = {}
    names = list(sheets)
    for i, name in enumerate(names, start=1):
        parts[f"xl/worksheets/sheet{i}.xml"] = sheet_xml(sheets[name], shared, trailing_blank_rows)
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    parts["xl/sharedStrings.xml"] = f'<?xml version="1.0"?><sst xmlns="{MAIN}">{sst}</sst>'
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    sheet_tags = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, start=1))
    parts["xl/workbook.xml"] = f'<?xml version="1.0"?><workbook xmlns="{MAIN}" xmlns:r="{RELS}">{pr}<sheets>{sheet_tags}</sheets></workbook>'
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{RELS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(names) + 1)
    )
    rels += f'<Relationship Id="rId99" Type="{RELS}/sharedStrings" Target="sharedStrings.xml"/>'
    parts["xl/_rels/workbook.xml.rels"] = f'<?xml version="1.0"?><Relationships xmlns="{PKG}">{rels}</Relationships>'
    parts["[Content_Types].xml"] = '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def listing_row(path: str, when: dt.datetime, content: bytes):
    return (path, when, len(content), content)


# Shapefiles.


def _ring_points(ring):
    return b"".join(struct.pack("<2d", x, y) for x, y in ring)


def polygon_record(rings) -> bytes:
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    parts, start = [], 0
    for r in rings:
        parts.append(start)
        start += len(r)
    body = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), len(pts))
    body += struct.pack(f"<{len(parts)}i", *parts) + b"".join(_ring_points(r) for r in rings)
    return body


def null_record() -> bytes:
    return struct.pack("<i", 0)


def shp_bytes(records: list[bytes]) -> bytes:
    body = b""
    for i, rec in enumerate(records, start=1):
        body += struct.pack(">2i", i, len(rec) // 2) + rec
    total_words = (100 + len(body)) // 2
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, total_words) + struct.pack("<2i", 1000, 5) + struct.pack("<4d", 0, 0, 10, 10)
    header += struct.pack("<4d", 0, 0, 0, 0)
    return header + body


def shx_bytes(records: list[bytes]) -> bytes:
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + 8 * len(records)) // 2) + struct.pack("<2i", 1000, 5)
    header += struct.pack("<8d", 0, 0, 10, 10, 0, 0, 0, 0)
    off, body = 50, b""
    for rec in records:
        body += struct.pack(">2i", off, len(rec) // 2)
        off += 4 + len(rec) // 2
    return header + body


def dbf_bytes(fields: list[tuple[str, str, int]], records: list[tuple[bool, list[str]]], encoding="utf-8") -> bytes:
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(f[2] for f in fields)
    out = struct.pack("<B3BIHH20x", 3, 120, 1, 1, len(records), header_len, record_len)
    for name, kind, length in fields:
        out += name.encode("ascii").ljust(11, b"\0") + kind.encode("ascii") + b"\0" * 4 + bytes([length, 0]) + b"\0" * 14
    out += b"\x0d"
    for deleted, values in records:
        row = b"*" if deleted else b" "
        for (name, kind, length), v in zip(fields, values):
            raw = v.encode(encoding)
            row += (raw.rjust(length) if kind == "N" else raw.ljust(length))[:length]
        out += row
    return out + b"\x1a"
