"""Whole jobs from raw deliveries, and what explains differences: small made-up tables with known results."""

import datetime as dt

import pytest

from files import dbf_bytes, listing_row, polygon_record, shp_bytes, shx_bytes, workbook_bytes
from fixtures import write_tables
from ledgerline.operators.reconcile import discrepancy_causes
from ledgerline.plans import boundary_jobs, geography, workbook_jobs
from ledgerline.sources.csv_export import CSV_OPTIONS

LISTING = "path string, modificationTime timestamp_ntz, length long, content binary"
DAY = dt.datetime(2020, 1, 1)
SHEET = "Location Coded"


def serial(day: dt.date, date1904: bool = False) -> int:
    return (day - (dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30))).days


def write_listing(spark, folder, name, contents):
    rows = [listing_row(path, DAY, content) for path, content in contents.items()]
    spark.createDataFrame(rows, LISTING).write.parquet(f"{folder}/{name}.parquet")


def test_start_dates_of_both_date_systems(spark, scratch):
    early, late = dt.date(2014, 3, 1), dt.date(2015, 7, 9)
    cells = {
        "tied": [late, early, late, early],
        "often": [early, late, late],
        "years": [2016, 2016, 2014, None],
        "tied years": [2016, 2014],
        "one date": [2016, 2016, late],
        "junk": [0, "unknown", None, dt.date(1949, 12, 31), 1989, 2051],
        "time": [late],
    }

    def book(date1904):
        rows = [["IM", "StartDate", "FY15", "FY16"]]
        for name, dates in cells.items():
            values = [serial(d, date1904) if isinstance(d, dt.date) else d for d in dates]
            if name == "time":
                values = [v + 0.75 for v in values]
            rows += [[f"{name}{date1904}", v, 1.0, 2.0] for v in values]
        rows.append([None, 2016, 1.0, None])
        return workbook_bytes({SHEET: rows}, date1904=date1904)

    write_listing(spark, scratch, "workbook_files", {"a.xlsx": book(False), "b.xlsx": book(True)})
    got = {r["IM"]: tuple(r)[1:] for r in workbook_jobs.start_date_repair(spark, scratch).collect()}
    want = {
        "tied": (early, "date", 4, 0, 0),
        "often": (late, "date", 3, 0, 0),
        "years": (dt.date(2016, 1, 1), "year", 0, 3, 1),
        "tied years": (dt.date(2014, 1, 1), "year", 0, 2, 0),
        "one date": (late, "date", 1, 2, 0),
        "junk": (None, "none", 0, 0, 6),
        "time": (late, "date", 1, 0, 0),
    }
    assert got == {f"{name}{system}": row for name, row in want.items() for system in (False, True)}


def test_causes_of_discrepancies(spark):
    nan = float("nan")
    rows = [
        ("repeats", 10.0, 4.0, None, 1), ("repeats", 10.0, 4.0, None, 1), ("repeats", 10.0, None, 6.0, 2),
        ("row totals", 5.0, 5.0, None, 1), ("row totals", 7.0, 3.0, 4.0, 2),
        ("varying", 50.0, 5.0, None, 1), ("varying", 60.0, 5.0, None, 2),
        ("other", 50.0, 5.0, nan, 1), ("other", None, 5.0, 0.0, 2), ("other", nan, 1.0, 0.0, 3),
        (None, 50.0, 1.0, None, 1),
        # Not reported: totals agree, are unknown, or have no amounts.
        ("agrees", 9.0, 9.0, None, 1), ("unknown", None, 9.0, None, 1), ("empty", 9.0, 0.0, nan, 1),
        # Differ only in which of two cells is empty, so both count.
        ("shifted", 8.0, 4.0, None, 3), ("shifted", 8.0, None, 4.0, 3), ("shifted", 30.0, None, 1.0, 3),
    ]
    sheet = spark.createDataFrame(rows, "IM string, TEC double, FY15 double, FY16 double, sheet_row long")
    got = {r["IM"]: tuple(r)[1:] for r in discrepancy_causes(sheet.repartition(3)).collect()}
    assert got == {
        "repeats": ("repeats", 14.0, 10.0, 1, 10.0, 10.0),
        "row totals": ("row_totals", 12.0, 12.0, 0, 5.0, 7.0),
        "varying": ("varying", 10.0, 10.0, 0, 50.0, 60.0),
        "other": ("other", 11.0, 11.0, 0, 50.0, 50.0),
        None: ("other", 1.0, 1.0, 0, 50.0, 50.0),
        "shifted": ("varying", 9.0, 9.0, 0, 8.0, 30.0),
    }


def shapefile_set(name, fields, records):
    """A set with one square per record; ``records`` are (deleted, values)."""
    squares = [polygon_record([[(i, 0), (i, 1), (i + 1, 1), (i + 1, 0), (i, 0)]]) for i in range(len(records))]
    parts = {"shp": shp_bytes(squares), "shx": shx_bytes(squares), "dbf": dbf_bytes(fields, records, "latin-1")}
    return {f"{name}.{ext}": content for ext, content in parts.items()}


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("raw")))


def test_release_impact_has_every_status(spark, tables_dir):
    fields = [("KABKOT_ID", "N", 6), ("KABKOT", "C", 10)]
    records = [
        (False, ["1705", "SELUMA"]), (False, ["1704", "KAUR BARU"]), (False, ["3299", "SPLIT"]),
        (False, ["", "LAKE"]), (True, ["9412", "MIMIKA"]),
    ]
    files = shapefile_set("release", fields, records)
    # Attributes without shapes are no features.
    files["bare.dbf"] = dbf_bytes(fields, [(False, ["5103", "BADUNG"])])
    write_listing(spark, tables_dir, "boundary_files", files)
    got = {r["KABKOT_ID"]: tuple(r)[1:] for r in boundary_jobs.boundary_release_impact(spark, tables_dir).collect()}
    assert got == {
        1705: (["SELUMA"], ["SELUMA"], "same", 155.0, 1),  # a row without mechanism counts in the amount only
        1704: (["KAUR"], ["KAUR BARU"], "renamed", 150.0, 1),
        3201: (["BOGOR"], [], "dropped", 70.0, 1),
        3271: (["BOGOR"], [], "dropped", 50.0, 1),
        9412: (["MIMIKA"], [], "dropped", 0.0, 0),
        5103: (["BADUNG"], [], "dropped", 0.0, 0),
        3299: ([], ["SPLIT"], "new", 0.0, 0),
        9499: ([], [], "unknown", 20.0, 1),
    }


def test_raw_geojoin_multiplies_shared_names_and_exports(spark, scratch, monkeypatch):
    header = ["IM", "TEC", "Province", "District", "Granularity", "FY15", "FY16"]
    rows = [
        header,
        ["A", 30.0, "P", "BOGOR", "District", 10.0, 20.0],
        ["B", 99.0, "P", "NOWHERE", "District", 5.0, None],
        ["B", 99.0, "P", None, "District", 1.0, 0.0],
        ["B", 99.0, "P", None, "Provincial", 7.0, None],
        [None, 99.0, "P", "KAUR", "District", 7.0, None],
    ]
    fields = [("PROVNO", "N", 4), ("KABKOTNO", "N", 4), ("KODE2010", "C", 4), ("PROVINSI", "C", 9),
              ("KABKOT", "C", 9), ("KabCode_Nu", "N", 8), ("KODE2010B", "C", 7)]
    records = [
        (False, ["32", "1", "3201", "WEST", "BOGOR", "3201.0", ""]),
        (False, ["32", "71", "3271", "WEST", "BOGOR", "", "3271000"]),
        (True, ["32", "1", "3200", "WEST", "BOGOR", "", ""]),
        (False, ["17", "4", "1704", "SOUTH", "", "", ""]),
    ]
    write_listing(spark, scratch, "workbook_files", {"a.xlsx": workbook_bytes({SHEET: rows})})
    write_listing(spark, scratch, "legacy_boundary_files", shapefile_set("old", fields, records))
    monkeypatch.setattr(boundary_jobs, "run_folder", lambda _, job: f"{scratch}/out")
    got = boundary_jobs.raw_portfolio_geojoin(spark, scratch)
    found = sorted((r["IM"], r["amount"], r["total_amt"], r["TEC_diff"], r["KODE2010"] or "") for r in got.collect())
    assert found == [
        ("A", 10.0, 30.0, 1, "3201"), ("A", 10.0, 30.0, 1, "3271"),
        ("A", 20.0, 30.0, 1, "3201"), ("A", 20.0, 30.0, 1, "3271"),
        ("B", 1.0, 13.0, 0, ""), ("B", 5.0, 13.0, 0, ""),
    ]
    codes = {r["KODE2010"]: (r["PROVNO"], r["KabCode_Nu"], r["KODE2010B"]) for r in got.collect()}
    assert codes == {"3201": (32, 3201.0, None), "3271": (32, None, "3271000"), None: (None, None, None)}
    exported = {
        name: spark.read.options(**CSV_OPTIONS).csv(f"{scratch}/out/{name}.csv").count()
        for name in ("portfolio_long", "layer_attributes", "district_review", "portfolio_geojoin", "discrepancy_report")
    }
    assert exported == {
        "portfolio_long": 5, "layer_attributes": 3, "district_review": 5, "portfolio_geojoin": 6, "discrepancy_report": 1,
    }


def test_double_counting_explains_the_joined_total(spark, tables_dir):
    counted = geography.geojoin_double_counting(spark, tables_dir).collect()
    assert [tuple(r) for r in counted] == [("JAWA BARAT", "BOGOR", 2, 2, 120.0, 240.0, 120.0)]
    joined = geography.geo_enriched(spark, tables_dir)
    once = joined.dropDuplicates(["source_file", "sheet_row", "Fiscal_year"])
    excess = joined.agg({"amount": "sum"}).first()[0] - once.agg({"amount": "sum"}).first()[0]
    assert sum(r["excess"] for r in counted) == excess
