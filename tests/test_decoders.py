"""The per-file decoding helpers, without Spark."""

import datetime as dt
import struct

import pytest

from files import col_letter, workbook_bytes
from ledgerline.sources import xlsx


@pytest.mark.parametrize("index", [0, 25, 26, 51, 701, 702, 16383])
def test_column_letters_round_trip(index):
    assert xlsx._column_index(f"{col_letter(index)}7") == index


def test_cell_conversions():
    assert xlsx.as_int("1705.0") == 1705 and xlsx.as_int("x") is None and xlsx.as_int(float("nan")) is None
    assert xlsx.as_float("12.5") == 12.5 and xlsx.as_float(True) is None
    assert xlsx.as_text(1704.0) == "1704" and xlsx.as_text(2.5) == "2.5" and xlsx.as_text(False) == "FALSE"
    assert xlsx.as_timestamp(42278, xlsx.EPOCH_1900) == dt.datetime(2015, 10, 1)
    assert xlsx.as_timestamp(40816, xlsx.EPOCH_1904) == dt.datetime(2015, 10, 1)
    assert xlsx.as_timestamp(0.5, xlsx.EPOCH_1900) == dt.datetime(1899, 12, 30, 12)


def test_sheet_lookup_by_name_and_corrupt_bytes():
    content = workbook_bytes({"Notes": [["x"]], "Location Coded": [["IM", "FY15"], ["A", 1], [None, None]]})
    date1904, sheet = xlsx.read_sheet(content, "Location Coded")
    assert date1904 is False and [h for _, h in sheet.header()] == ["IM", "FY15"]
    assert [n for n, _ in sheet.data_rows()] == [2]
    assert xlsx.read_sheet(content, "Missing")[1] is None
    with pytest.raises(xlsx.CorruptWorkbook):
        xlsx.read_sheet(content[:100], "Location Coded")


def square(x, y, size=1.0, clockwise=True):
    pts = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return pts if clockwise else pts[::-1]
