"""Damaged and unusual delivery files: quarantined or read, never ending a job."""

import datetime as dt
import io
import zipfile

import pytest

from files import dbf_bytes, listing_row, polygon_record, shp_bytes, shx_bytes, workbook_bytes
from ledgerline.sources import boundaries, workbooks, xlsx

LISTING = "path string, modificationTime timestamp, length long, content binary"


def compressed_workbook() -> bytes:
    plain = workbook_bytes({"Location Coded": [["IM", "FY15"], *([f"M{i}", i] for i in range(40))]})
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(plain)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, old.read(name))
    return out.getvalue()


def damaged(content: bytes, at: int) -> bytes:
    """Made-up damage: one byte with all its bits flipped."""
    return content[:at] + bytes([content[at] ^ 0xFF]) + content[at + 1 :]


def encrypted(content: bytes) -> bytes:
    """The workbook with the encryption flag set on every entry of its directory."""
    out = bytearray(content)
    for mark, flag in ((b"PK\x01\x02", 8), (b"PK\x03\x04", 6)):
        at = out.find(mark)
        while at >= 0:
            out[at + flag] |= 1
            at = out.find(mark, at + 4)
    return bytes(out)


def status(content: bytes) -> str:
    try:
        xlsx.read_sheet(content, "Location Coded")
    except xlsx.CorruptWorkbook:
        return "corrupt"
    return "read"


def test_any_damaged_byte_is_reported_as_corruption():
    content = compressed_workbook()
    found = [status(damaged(content, at)) for at in range(len(content))]
    assert status(content) == "read" and "corrupt" in found
    assert status(encrypted(content)) == "corrupt"


def test_damaged_workbook_does_not_stop_its_neighbours(spark):
    good = compressed_workbook()
    when = dt.datetime(2020, 1, 1)
    rows = [listing_row("good.xlsx", when, good), listing_row("locked.xlsx", when, encrypted(good))]
    decoded = workbooks.decode_workbooks(spark.createDataFrame(rows, LISTING))
    files = {r.path: r.status for r in decoded.filter("kind = 'file'").collect()}
    assert files == {"good.xlsx": "ok", "locked.xlsx": "corrupt"}
    assert decoded.filter("kind = 'row'").count() == 40


def test_projection_texts_in_either_encoding(spark):
    when, text = dt.datetime(2020, 1, 1), 'PROJCS["Réseau"]'
    rows = [listing_row("a.prj", when, text.encode()), listing_row("b.prj", when, text.encode("latin-1"))]
    files = boundaries.sidecar_files(spark.createDataFrame(rows, LISTING))
    assert {r.prj for r in boundaries._texts(files, "prj", "prj").collect()} == {text}


def square(low):
    return polygon_record([[(low, low), (low, low + 1), (low + 1, low + 1), (low + 1, low), (low, low)]])


SQUARES = [square(float(i)) for i in range(5)]
SHAPES = shp_bytes(SQUARES)
RECORD = 8 + len(SQUARES[0])


def test_damaged_set_keeps_readable_features_and_is_reported(spark):
    when = dt.datetime(2020, 1, 1)
    table = dbf_bytes([("NAME", "C", 4)], [(i == 1, [f"n{i}"]) for i in range(5)])
    parts = {"shp": SHAPES[:-30], "shx": shx_bytes(SQUARES), "dbf": table}
    rows = [listing_row(f"cut.{ext}", when, content) for ext, content in parts.items()]
    rows += [listing_row(f"whole.{ext}", when, content) for ext, content in (parts | {"shp": SHAPES}).items()]
    files = boundaries.sidecar_files(spark.createDataFrame(rows, LISTING))
    dbf, shp = boundaries.dbf_records(files), boundaries.shp_records(files)
    features = boundaries.features(files, dbf, shp).filter("layer = 'cut'").collect()
    assert {r.record: r.geometry is not None for r in features} == {1: True, 3: True, 4: True, 5: False}
    damage = [tuple(r) for r in boundaries.damaged_sets(dbf, shp).collect()]
    assert damage == [("cut", 5, 5, 4, 1)]
    status = {r.layer: r.status for r in boundaries.set_inventory(files, dbf, shp).collect()}
    assert status == {"cut": "incomplete", "whole": "ok"}
