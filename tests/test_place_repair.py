"""Repair of the sheet's places: a worked case per rule, and that a repaired sheet stays as it is."""

import datetime as dt

from ledgerline.plans.place_repair import place_changes, repair_places, repaired_sheet

LAYER = [
    ("Kota Baru", "ACEH", 1), ("SIMPANG", "ACEH", 2), ("SIMPANG", "RIAU", 3), (None, "RIAU", 4), ("MUARA", None, 5),
    ("UTARA", "Riau", 6), ("TIMUR", "RIAU", 6),  # one code, two features
    ("PULAU", "JAMBI", 7), ("PULAU", "JAMBI", 8),  # one name, two features
    ("LEPAS", "JAMBI", None),
]
CASES = [
    # Province, District, code, level, and the changes that are due.
    (("ACEH", "Kota Baru", 1, "District"), {}),
    (("aceh", "KOTA  BARU", 1, " district"), {"Province": "ACEH", "District": "Kota Baru", "Granularity": "District"}),
    (("RIAU", "wrong", 1, None), {"Province": "ACEH", "District": "Kota Baru"}),
    (("Riau", " simpang ", None, "x"), {"Province": "RIAU", "District": "SIMPANG", "KABKOT_ID": "3"}),
    (("ACEH", "SIMPANG", 99, "x"), {"KABKOT_ID": "2"}),
    (("RIAU", "any", 4, "x"), {}),
    (("any", "muara", 5, "x"), {"District": "MUARA"}),
    (("RIAU", "timur", 6, "x"), {"District": "TIMUR"}),
    (("jambi", "pulau", None, "PROVINCIAL"), {"Province": "JAMBI", "Granularity": "Provincial"}),
    (("Riau", "none", 6, "x"), {"Province": "RIAU"}),  # of two spellings the least in binary order
    (("JAMBI", "lepas", None, "x"), {}),
    (("ACEH", "`", None, "x"), {"District": None}),
    ((None, None, None, None), {}),
]


def test_places(spark):
    layer = spark.createDataFrame(LAYER, "KABKOT string, PROVINSI string, KABKOT_ID long")
    when = dt.datetime(2020, 1, 1)
    rows = [("f", i, when, *case, i * 1.5) for i, (case, _) in enumerate(CASES)]
    sheet = spark.createDataFrame(
        rows, "source_file string, sheet_row long, loaded_at timestamp_ntz, Province string, District string,"
        " KABKOT_ID long, Granularity string, FY18 double"
    )
    repaired = repair_places(sheet, layer)
    got = {}
    for r in place_changes(repaired).collect():
        got.setdefault(r["sheet_row"], {})[r["column"]] = r["new_value"]
    assert got == {i: changes for i, (_, changes) in enumerate(CASES) if changes}

    again = repaired_sheet(repaired)
    assert again.columns == sheet.columns and again.count() == len(CASES)
    assert place_changes(repair_places(again, layer)).isEmpty()
    assert place_changes(repair_places(sheet.limit(0), layer)).isEmpty()
    only_marks = place_changes(repair_places(sheet, layer.limit(0))).filter("column = 'District'").collect()
    assert [(r["sheet_row"], r["old_value"], r["new_value"]) for r in only_marks] == [(11, "`", None)]
