"""Changes between successive workbook deliveries: worked cases and a plain comparison of random ones."""

import datetime as dt
import random
import re

import pytest

from files import listing_row, workbook_bytes
from ledgerline.operators.versions import header_changes
from ledgerline.plans import delivery_jobs

LISTING = "path string, modificationTime timestamp_ntz, length long, content binary"
SHEET = "Location Coded"
DAY = [dt.datetime(2020, 1, d) for d in range(1, 20)]


def changes_of(spark, *versions):
    rows = [("a.xlsx", DAY[i], headers) for i, headers in enumerate(versions)]
    table = spark.createDataFrame(rows, "path string, modificationTime timestamp_ntz, headers array<string>")
    got = header_changes(table).collect()
    return sorted((DAY.index(r["modificationTime"]), r["change"], r["old_header"], r["new_header"]) for r in got)


@pytest.mark.parametrize(
    ("old", "new", "want"),
    [
        # Renamed: same digits after the same shared header.
        (["IM", "TEC", "FY18"], ["IM", "Total Estimated Cost", "fy18"],
         [("renamed", "FY18", "fy18"), ("renamed", "TEC", "Total Estimated Cost")]),
        (["IM", "FY18"], ["IM", "FY19"], [("added", None, "FY19"), ("removed", "FY18", None)]),
        (["IM", "a", "X", "Y"], ["IM", "X", "b", "Y"], [("added", None, "b"), ("removed", "a", None)]),
        # Several between the same shared headers pair up in column order.
        (["a", "b", "c", "IM"], ["d", "e", "IM"],
         [("removed", "c", None), ("renamed", "a", "d"), ("renamed", "b", "e")]),
        # Moved columns are no change; a repeated header counts at its first place.
        (["IM", "A", "B"], ["B", "IM", "A"], []),
        (["IM", "A", "IM", "x"], ["IM", "A", "y", "IM"], [("renamed", "x", "y")]),
        (["IM"], [], [("removed", "IM", None)]),
        ([], [], []),
    ],
)
def test_header_changes(spark, old, new, want):
    def order(changes):
        return sorted(changes, key=str)

    assert order(c[1:] for c in changes_of(spark, old, new)) == order(want)


def test_headers_are_compared_with_the_previous_version(spark):
    got = changes_of(spark, ["IM", "A"], ["IM", "B"], ["IM", "A"])
    assert got == [(1, "renamed", "A", "B"), (2, "renamed", "B", "A")]


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Random workbooks in up to five versions, some unusable or listed twice, and what each version holds."""
    rng = random.Random(11)
    listings, sheets = [], {}
    for n in range(12):
        for day in rng.sample(DAY, rng.randint(1, 5)):
            path, kind = f"w{n}.xlsx", rng.choice(["ok"] * 6 + ["corrupt", "no_sheet", "no_key"])
            header = ["IM" if kind != "no_key" else "Mechanism"]
            header += rng.sample(["FY17", "fy17", "FY 18", "FY18", " Fy19 ", "FY2020", "Partner"], rng.randint(1, 5))
            rows = [[rng.choice(["A", "B", None])] + [rng.choice([None, 0, 1.5, -2, 10.004]) for _ in header[1:]]
                    for _ in range(rng.randint(0, 6))]
            content = workbook_bytes({SHEET if kind != "no_sheet" else "Notes": [header, *rows]})
            if kind == "corrupt":
                content = content[:60]
            listings += [listing_row(path, day, content)] * rng.choice([1, 1, 1, 2])
            sheets[path, day] = (kind, header, rows)
    rng.shuffle(listings)
    folder = str(tmp_path_factory.mktemp("deliveries"))
    for name, part in (("workbook_files", listings[::2]), ("workbook_revisions", listings[1::2])):
        spark.createDataFrame(part, LISTING).write.parquet(f"{folder}/{name}.parquet")
    return folder, sheets


def test_amount_changes_equal_a_plain_comparison(spark, deliveries):
    folder, sheets = deliveries
    want, last = set(), {}
    for (path, day), (kind, header, rows) in sorted(sheets.items()):
        if kind != "ok":
            continue
        totals = {}
        for row in rows:
            for name, amount in zip(header[1:], row[1:]):
                name = name.replace(" ", "").upper()
                if re.fullmatch(r"FY\d\d", name) and amount:
                    totals[row[0], name] = totals.get((row[0], name), 0) + amount
        if path in last:
            before, old = last[path]
            for key in old.keys() | totals.keys():
                a, b = old.get(key), totals.get(key)
                status = "added" if a is None else "removed" if b is None else "changed"
                if status != "changed" or abs(a - b) >= 0.005:
                    sums = [None if x is None else round(x, 6) for x in (a, b, (b or 0) - (a or 0))]
                    want.add((path, before, day, *key, status, *sums))
        last[path] = (day, totals)
    got = delivery_jobs.delivery_amount_changes(spark, folder).collect()
    rounded = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in got]
    assert len(rounded) == len(want) > 20 and set(rounded) == want


def test_skipped_versions_are_reported(spark, deliveries, monkeypatch, scratch):
    folder, sheets = deliveries
    monkeypatch.setattr(delivery_jobs, "run_folder", lambda _, job: f"{scratch}/{job}")
    delivery_jobs.delivery_amount_changes(spark, folder)
    drift = delivery_jobs.workbook_header_drift(spark, folder).collect()
    reasons = {"corrupt": "corrupt", "no_sheet": "no_sheet", "no_key": "no_key_column"}
    for job, usable in (("delivery_amount_changes", {"ok"}), ("workbook_header_drift", {"ok", "no_key"})):
        got = spark.read.parquet(f"{scratch}/{job}/skipped_versions.parquet").collect()
        want = {(*version, reasons[kind]) for version, (kind, _, _) in sheets.items() if kind not in usable}
        assert {tuple(r)[:3] for r in got} == want and len(got) == len(want)
    assert any((r["old_header"], r["new_header"]) == ("IM", "Mechanism") for r in drift)


def test_respelled_headers_fill_the_standard_columns(spark, tmp_path, monkeypatch, scratch):
    monkeypatch.setattr(delivery_jobs, "run_folder", lambda _, job: f"{scratch}/{job}")
    old = [["IM", "FY16"], ["A", 1000]]
    moved = [
        ["fy 16", "im number", "Kabupaten/Kota", "FY17", "Remarks", "FY16", "DISTRICT CODE", "Total estimated cost", "T.E.C."],
        [None, "A", "X", 0, "n", 5, 1101, None, 12.5],
        [7, "A", None, None, "n", 6, None, 12.0, 99],
        [3, None, None, 4, None, None, None, 7, None],
    ]
    other = [["TEC", "IM", "FY2016", "FY-18"], [12, "A", 50, 0.5]]
    keyless = [["Partner", "FY16"], ["P", 5]]
    first = [listing_row("a", DAY[0], workbook_bytes({SHEET: old})), listing_row("b", DAY[0], workbook_bytes({SHEET: other}))]
    later = [listing_row("a", DAY[1], workbook_bytes({SHEET: moved})), listing_row("a", DAY[2], b"not a workbook"),
             listing_row("b", DAY[3], workbook_bytes({SHEET: keyless})), first[1]]
    for name, part in (("workbook_files", first), ("workbook_revisions", later)):
        spark.createDataFrame(part, LISTING).write.parquet(f"{tmp_path}/{name}.parquet")
    table = delivery_jobs.harmonized_portfolio(spark, str(tmp_path))
    columns = ["path", "sheet_row", "IM", "District", "KABKOT_ID", "TEC", "Fiscal_year", "amount", "total_amt", "TEC_diff"]
    assert sorted((tuple(r) for r in table.select(*columns).collect()), key=str) == sorted([
        ("a", 2, "A", "X", 1101, 12.5, "FY16", 5.0, 12.5, 1),
        ("a", 3, "A", None, None, 12.0, "FY16", 7.0, 12.5, 1),
        ("a", 4, None, None, None, 7.0, "FY16", 3.0, 7.0, 1),
        ("a", 4, None, None, None, 7.0, "FY17", 4.0, 7.0, 1),
        ("b", 2, "A", None, None, 12.0, "FY18", 0.5, 12.5, 1),
    ], key=str)
    skipped = spark.read.parquet(f"{scratch}/harmonized_portfolio/skipped_versions.parquet").collect()
    assert {(r["path"], r["reason"]) for r in skipped} == {("a", "corrupt"), ("b", "no_key_column")}
