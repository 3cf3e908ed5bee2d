"""Small hand-built tables with the edge cases of the funding sheet and the layers.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import struct

WIDE_COLUMNS = ["IM", "Province", "District", "KABKOT_ID", "Granularity", "TEC", "FY15", "FY16", "FY17"]
WIDE_ROWS = [
    ("A", "BENGKULU", "SELUMA", 1705, "District", 300.0, 100.0, 0.0, 50.0),      # total spans two rows
    ("A", "BENGKULU", "KAUR", 1704, "District", 300.0, None, 150.0, None),
    ("B", "JAWA TENGAH", "`", None, "Provincial", 101.5, 100.0, None, None),     # bad name, within tolerance
    ("C", "NATIONWIDE", None, None, "Nationwide", 102.0, 60.0, 40.0, None),      # off by exactly 2
    ("D", "JAWA BARAT", "BOGOR", 3201, "District", None, 70.0, None, None),      # no declared total
    ("E", "BENGKULU", "KAUR", 1704, "District", 500.0, 0.0, 0.0, None),          # no amounts
    ("F", "JAWA BARAT", "BOGOR", 3271, "District", 10.0, 80.0, -30.0, None),     # negative amount
    ("G", "PAPUA", "MIMIKKA", 9499, "District", 100.0, 10.0, 10.0, None),        # unknown name and code
    ("G", "PAPUA", None, None, None, 400.0, None, None, 10.0),                   # TEC varies, no level
    (None, "BENGKULU", "SELUMA", 1705, "District", 20.0, 5.0, None, None),       # no key
    (None, None, None, None, None, None, None, None, None),                      # blank sheet row
]
CROSSWALK_ROWS = [
    (1, "SELUMA", 1705, "BENGKULU", 17),
    (2, "KAUR", 1704, "BENGKULU", 17),
    (3, "BOGOR", 3201, "JAWA BARAT", 32),   # one name, two codes
    (4, "BOGOR", 3271, "JAWA BARAT", 32),
    (5, "MIMIKA", 9412, "PAPUA", 94),
    (6, "BADUNG", 5103, "BALI", 51),
]
LOADED = dt.datetime(2018, 7, 19, 9, 0, 0)


def unit_square(x: float, y: float) -> bytes:
    ring = [(x, y), (x, y + 1), (x + 1, y + 1), (x + 1, y), (x, y)]
    return struct.pack("<BII", 1, 3, 1) + struct.pack("<I", len(ring)) + b"".join(struct.pack("<2d", *p) for p in ring)


def wide_sheet(spark):
    rows = [r + ("edge.xlsx", i + 2, LOADED) for i, r in enumerate(WIDE_ROWS)]
    schema = ("IM string, Province string, District string, KABKOT_ID bigint, Granularity string, TEC double, "
              "FY15 double, FY16 double, FY17 double, source_file string, sheet_row bigint, loaded_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def district_layer(spark):
    rows = [(o, k, c, p, unit_square(o, n)) for o, k, c, p, n in CROSSWALK_ROWS]
    return spark.createDataFrame(rows, "OBJECTID bigint, KABKOT string, KABKOT_ID bigint, PROVINSI string, geometry binary")


def legacy_layer(spark):
    rows = [(n, c % 100, str(c), p, k, float(c), f"{c}000", unit_square(o, n)) for o, k, c, p, n in CROSSWALK_ROWS]
    return spark.createDataFrame(
        rows, "PROVNO bigint, KABKOTNO bigint, KODE2010 string, PROVINSI string, KABKOT string, "
              "KabCode_Nu double, KODE2010B string, geometry binary")


def province_layer(spark):
    names = sorted({p for _, _, _, p, _ in CROSSWALK_ROWS})
    rows = [(i + 1, p, "West" if i % 2 else "East", unit_square(i, 0)) for i, p in enumerate(names)]
    return spark.createDataFrame(rows, "OBJECTID bigint, PROVINSI string, Region string, geometry binary")


def write_tables(spark, folder: str) -> str:
    """Write the edge tables as a folder of portfolio tables."""
    for name, df in {
        "funding_sheet": wide_sheet(spark),
        "district_layer": district_layer(spark),
        "legacy_district_layer": legacy_layer(spark),
        "province_layer": province_layer(spark),
    }.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
