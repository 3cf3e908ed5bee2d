"""Round trips through the file formats: workbooks, shapefiles and CSV exports."""

import datetime as dt
import gzip
import os
import struct

import pytest
from pyspark.sql import functions as F

from files import (
    dbf_bytes, listing_row, null_record, polygon_record, shp_bytes, shx_bytes, workbook_bytes,
)
from ledgerline.plans import boundary_jobs, workbook_jobs
from ledgerline.sources.csv_export import export_csv, export_named, read_csv_export

LISTING_SCHEMA = "path string, modificationTime timestamp_ntz, length bigint, content binary"
HEADER = ["IM", "Mechanism Name", "Partner", "Sector", "Province", "District", "KABKOT_ID", "Granularity",
          "TEC", "StartDate", "FY15", "FY16", "fy17", "FY22", "Activity Description"]
T0 = dt.datetime(2018, 1, 1)


def rows_v1():
    return [
        HEADER,
        ["MX-1", ("rich", ["Ma", "su"]), ("inline", "  Partner A  "), "Health", "BENGKULU", "KAUR", 1704, "District",
         ("formula", "SUM(K2:M2)", 300), ("date", 42278), 100, None, 200.0, None, "first, \"quoted\""],
        ["MX-2", "Water", "Partner B", "Water", "PAPUA", None, None, "Provincial",
         ("error", "#N/A"), 2015, None, 50.5, ("error", "#VALUE!"), None, ("inline", "   ")],
        ["MX-3", "Roads", "Partner C", "Roads", "NATIONWIDE", None, None, "Nationwide", 75, ("date", 42278), 25, 25, 25],
    ]


def listing(spark, folder):
    """Four workbook paths: a revised one, one in the 1904 system, one without the sheet, one corrupt."""
    notes = [["Read me first"]]
    v1 = workbook_bytes({"Notes": notes, "Location Coded": rows_v1()}, trailing_blank_rows=2)
    revised = rows_v1()[:2]
    revised[1] = list(revised[1])
    revised[1][10] = 111
    v2 = workbook_bytes({"Notes": notes, "Location Coded": revised})
    b1904 = workbook_bytes({"Location Coded": [["IM", "StartDate", "FY16", "FY18"], ["MX-9", ("date", 40816), 5, 6]]},
                           date1904=True)
    no_sheet = workbook_bytes({"Notes": notes, "Other": [["IM"], ["MX-0"]]})
    corrupt = v1[: len(v1) // 2]
    rows = [
        listing_row("drop/a.xlsx", T0, v1),
        listing_row("drop/a.xlsx", T0, v1),  # the same listing twice
        listing_row("drop/a.xlsx", T0 + dt.timedelta(days=30), v2),
        listing_row("drop/b.xlsx", T0, b1904),
        listing_row("drop/c.xlsx", T0, no_sheet),
        listing_row("drop/d.xlsx", T0, v1),
        listing_row("drop/d.xlsx", T0 + dt.timedelta(days=1), corrupt),  # newer but unreadable
    ]
    df = spark.createDataFrame(rows, LISTING_SCHEMA).repartition(3)
    df.write.mode("overwrite").parquet(f"{folder}/workbook_files.parquet")
    return folder


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    return listing(spark, str(tmp_path_factory.mktemp("workbooks")))


def test_workbook_inventory(spark, deliveries):
    inv = {(r["path"], r["modificationTime"]): r for r in workbook_jobs.workbook_inventory_job(spark, deliveries).collect()}
    first = inv[("drop/a.xlsx", T0)]
    assert first["status"] == "ok" and first["listings"] == 2 and first["n_rows"] == 3
    assert first["date1904"] is False
    assert first["headers"] == HEADER and first["fy_headers"] == ["FY15", "FY16", "fy17", "FY22"]
    assert inv[("drop/b.xlsx", T0)]["date1904"] is True
    assert inv[("drop/c.xlsx", T0)]["status"] == "no_sheet" and inv[("drop/c.xlsx", T0)]["headers"] is None
    bad = inv[("drop/d.xlsx", T0 + dt.timedelta(days=1))]
    assert bad["status"] == "corrupt" and bad["date1904"] is None and bad["n_rows"] is None


def test_ingest_workbooks_cells(spark, deliveries):
    rows = workbook_jobs.ingest_workbooks(spark, deliveries)
    a1 = rows.filter((F.col("path") == "drop/a.xlsx") & (F.col("modificationTime") == T0))
    assert a1.count() == 3 * 4
    first = {r["Fiscal_year"]: r for r in a1.filter(F.col("sheet_row") == 2).collect()}
    r = first["FY15"]
    assert (r["IM"], r["Mechanism_Name"], r["Partner"], r["KABKOT_ID"], r["TEC"]) == ("MX-1", "Masu", "Partner A", 1704, 300.0)
    assert r["StartDate"] == dt.datetime(2015, 10, 1)
    assert r["Activity_Description"] == 'first, "quoted"'
    assert first["FY15"]["amount"] == 100.0 and first["FY16"]["amount"] is None
    assert first["fy17"]["amount"] == 200.0 and first["FY22"]["amount"] is None
    second = {r["Fiscal_year"]: r for r in a1.filter(F.col("sheet_row") == 3).collect()}
    assert second["FY15"]["TEC"] is None and second["fy17"]["amount"] is None
    assert second["FY15"]["StartDate"] == dt.datetime(1905, 7, 7)
    assert second["FY15"]["Activity_Description"] is None and second["FY15"]["District"] is None
    b = rows.filter(F.col("path") == "drop/b.xlsx").collect()
    assert {r["Fiscal_year"] for r in b} == {"FY16", "FY18"} and b[0]["StartDate"] == dt.datetime(2015, 10, 1)
    assert b[0]["Partner"] is None
    assert rows.filter(F.col("path").isin("drop/c.xlsx")).count() == 0


def test_version_merge_keeps_newest_readable(spark, deliveries):
    current = workbook_jobs.workbook_version_merge(spark, deliveries)
    versions = {(r["path"], r["modificationTime"]) for r in current.select("path", "modificationTime").distinct().collect()}
    assert versions == {("drop/a.xlsx", T0 + dt.timedelta(days=30)), ("drop/b.xlsx", T0), ("drop/d.xlsx", T0)}
    a = current.filter(F.col("path") == "drop/a.xlsx")
    assert a.select("sheet_row").distinct().count() == 1
    assert a.filter(F.col("Fiscal_year") == "FY15").first()["amount"] == 111.0


def test_workbook_portfolio_export(spark, deliveries):
    out = workbook_jobs.workbook_portfolio_export(spark, deliveries)
    cuts = {r["cut"]: r["count"] for r in out.groupBy("cut").count().collect()}
    assert cuts["all"] == cuts.get("dist", 0) + cuts.get("prov", 0) + cuts.get("natl", 0) + out.filter(
        (F.col("cut") == "all") & F.col("Granularity").isNull()).count()
    assert out.filter(F.col("amount").isNull() | (F.col("amount") == 0)).count() == 0


def square(x, y, size=1.0, clockwise=True):
    pts = [(x, y), (x, y + size), (x + size, y + size), (x + size, y), (x, y)]
    return pts if clockwise else pts[::-1]


def parse_wkb(b):
    """Polygons of a WKB polygon or multipolygon as lists of rings of points."""
    def polygon(off):
        (n,) = struct.unpack_from("<I", b, off + 5)
        off += 9
        rings = []
        for _ in range(n):
            (k,) = struct.unpack_from("<I", b, off)
            rings.append([struct.unpack_from("<2d", b, off + 4 + 16 * i) for i in range(k)])
            off += 4 + 16 * k
        return rings, off

    kind = struct.unpack_from("<I", b, 1)[0]
    if kind == 3:
        return [polygon(0)[0]]
    (n,) = struct.unpack_from("<I", b, 5)
    off, out = 9, []
    for _ in range(n):
        rings, off = polygon(off)
        out.append(rings)
    return out


@pytest.fixture(scope="module")
def boundary_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("boundaries"))
    records = [
        polygon_record([square(0, 0)]),
        polygon_record([square(0, 0, 4), square(1, 1, 1, clockwise=False)]),  # with a hole
        polygon_record([square(0, 0), square(5, 5)]),  # two outer rings
        null_record(),
        polygon_record([square(9, 9)]),
    ]
    fields = [("OBJECTID", "N", 10), ("KABKOT", "C", 20), ("KABKOT_ID", "N", 10)]
    dbf = dbf_bytes(fields, [(False, ["1", "SAMO", "1101"]), (False, ["2", "CAÑAR", "1102"]),
                             (False, ["3", "DUA PULAU", ""]), (False, ["4", "KOSONG", "1104"]),
                             (True, ["5", "HAPUS", "1105"])])
    base, other = "Data/BND 2020 Adm2/adm2", "Data/BND_2016/adm2"
    rows = [
        (f"{base}.shp", T0, 0, shp_bytes(records)), (f"{base}.shx", T0, 0, shx_bytes(records)),
        (f"{base}.dbf", T0, 0, dbf), (f"{base}.cpg", T0, 0, b"UTF-8\n"), (f"{base}.prj", T0, 0, b'GEOGCS["WGS84"]'),
        (f"{other}.shp", T0, 0, shp_bytes(records[:1])), (f"{other}.shx", T0, 0, shx_bytes(records[:1])),
    ]
    spark.createDataFrame(rows, LISTING_SCHEMA).repartition(4).write.mode("overwrite").parquet(
        f"{folder}/boundary_files.parquet")
    return folder


def test_ingest_boundaries(spark, boundary_folder):
    feats = {r["record"]: r for r in boundary_jobs.ingest_boundaries(spark, boundary_folder).collect()}
    assert sorted(feats) == [1, 2, 3, 4]
    assert {r["layer"] for r in feats.values()} == {"Data/BND 2020 Adm2/adm2"}
    assert feats[2]["attributes"] == {"OBJECTID": "2", "KABKOT": "CAÑAR", "KABKOT_ID": "1102"}
    assert feats[3]["attributes"]["KABKOT_ID"] is None
    assert feats[4]["geometry"] is None and feats[1]["prj"] == 'GEOGCS["WGS84"]'
    one = parse_wkb(feats[1]["geometry"])
    assert len(one) == 1 and set(one[0][0]) == set(square(0, 0))
    holed = parse_wkb(feats[2]["geometry"])
    assert len(holed) == 1 and len(holed[0]) == 2 and set(holed[0][1]) == set(square(1, 1, 1))
    multi = parse_wkb(feats[3]["geometry"])
    assert len(multi) == 2 and all(len(p) == 1 for p in multi)


def test_boundary_set_inventory(spark, boundary_folder):
    inv = {r["layer"]: r for r in boundary_jobs.boundary_set_inventory(spark, boundary_folder).collect()}
    full = inv["Data/BND 2020 Adm2/adm2"]
    assert (full["has_shp"], full["has_shx"], full["has_dbf"], full["has_prj"], full["has_cpg"]) == (True,) * 5
    assert (full["encoding"], full["n_records"], full["n_deleted"], full["n_shapes"], full["n_null_shapes"]) == (
        "UTF-8", 5, 1, 5, 1)
    assert full["status"] == "ok"
    part = inv["Data/BND_2016/adm2"]
    assert part["has_dbf"] is False and part["n_records"] is None and part["n_shapes"] == 1
    assert part["status"] == "incomplete"


CSV_SCHEMA = "name string, note string, amount double, loaded timestamp_ntz, n bigint"


def test_csv_round_trip(spark, scratch):
    rows = [
        ("plain", "a,b", 12345678.5, dt.datetime(2018, 7, 19, 9, 30, 5), 1),
        ("  padded  ", 'say "hi"', -0.25, None, None),
        ("", "line\nbreak", None, dt.datetime(1899, 12, 30), 3),
        (None, "NA", 1e-3, dt.datetime(2020, 1, 1), 4),
    ]
    df = spark.createDataFrame(rows, CSV_SCHEMA)
    path = os.path.join(scratch, "out.csv")
    assert export_csv(df, path) is df
    back = read_csv_export(spark, path, df.schema).collect()
    expected = [r if r[1] != "NA" else (r[0], None) + tuple(r[2:]) for r in rows]
    assert sorted(map(tuple, back), key=repr) == sorted(expected, key=repr)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "2018-07-19T09:30:05Z" in text and '"say ""hi"""' in text and "NA" in text and '""' in text


def test_empty_cut_still_has_header(spark, scratch):
    df = spark.createDataFrame([], CSV_SCHEMA)
    paths = export_named({"empty": df}, scratch)
    files = [f for f in os.listdir(paths["empty"]) if f.endswith(".csv")]
    assert files
    assert open(os.path.join(paths["empty"], files[0])).read().startswith("name,note,amount,loaded,n")


def test_compressed_export_has_the_same_text(spark, scratch):
    df = spark.createDataFrame([("a,b", None, 1.5, None, 1), ("", "NA", None, None, 2)] * 50, CSV_SCHEMA).coalesce(1)
    texts = []
    for name, compression, opened in (("plain", None, open), ("small", "gzip", gzip.open)):
        path = export_named({name: df}, scratch, compression)[name]
        part = next(f for f in os.listdir(path) if f.startswith("part-"))
        texts.append(opened(os.path.join(path, part), "rt").read())
        assert len(read_csv_export(spark, path, df.schema).collect()) == 100
    assert texts[0] == texts[1]
