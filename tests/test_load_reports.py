"""Frequency tables and late-load reports on small tables with worked results."""

from datetime import date, datetime

from ledgerline.operators.profile import value_frequencies
from ledgerline.plans.quality import late_rows


def test_frequencies_of_columns_with_few_values(spark):
    rows = [("a", 0.0, i) for i in range(20)] + [("A", -0.0, 20), (None, float("nan"), 20), ("a ", 2.5, None)]
    df = spark.createDataFrame(rows, "t string, x double, many long")
    got = {(r.column, r.value_num, r.value_text): (r.freq, r.proportion) for r in value_frequencies(df).collect()}
    assert got == {
        ("t", None, "a"): (20, 20 / 22),
        ("t", None, "A"): (1, 1 / 22),
        ("t", None, "a "): (1, 1 / 22),
        ("x", 0.0, None): (21, 21 / 22),
        ("x", 2.5, None): (1, 1 / 22),
    }


def test_exactly_thirty_days_is_not_late(spark):
    first = datetime(2020, 1, 1, 8)
    rows = [
        ("f", 1, first, "m"),
        ("f", 2, datetime(2020, 1, 31, 8), "m"),
        ("f", 9, datetime(2020, 1, 31, 8, 0, 1), "m"),
        ("f", 3, datetime(2020, 2, 2), "m"),
        ("f", 3, datetime(2020, 2, 2), "m"),
        ("f", 1, datetime(2020, 2, 3), None),
        ("g", 1, datetime(2020, 2, 3), "m"),
    ]
    df = spark.createDataFrame(rows, "source_file string, sheet_row long, loaded_at timestamp_ntz, IM string")
    assert sorted(map(tuple, late_rows(df).collect())) == [
        ("f", date(2020, 1, 1), first, 1, 1, [9]),
        ("f", date(2020, 2, 1), first, 3, 1, [1, 3]),
    ]
