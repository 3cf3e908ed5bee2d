"""The jobs on the eleven-row edge sheet and six-feature crosswalk.

Expected values follow from the reconciliation rules: zero and missing
amounts vanish, totals include every level, a gap of exactly 2 is a
disagreement, an unknown total stays unknown, and name joins multiply
rows when a name has several features.
"""

import pytest
from pyspark.sql import functions as F

from fixtures import write_tables
from ledgerline.plans import geography, portfolio, summaries
from ledgerline.operators.reshape import unpivot_years


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")))


def sheet(spark, edge):
    return spark.read.parquet(f"{edge}/funding_sheet.parquet")


def test_unpivot_then_drop_empty(spark, edge):
    assert unpivot_years(sheet(spark, edge)).count() == 33
    assert portfolio.funding_long(spark, edge).count() == 13


def test_group_totals(spark, edge):
    long = portfolio.funding_long(spark, edge)
    totals = {r["IM"]: r["total_amt"] for r in long.select("IM", "total_amt").distinct().collect()}
    assert totals == {"A": 300, "B": 100, "C": 100, "D": 70, "F": 50, "G": 30, None: 5}


def test_reconcile_flag(spark, edge):
    long = portfolio.funding_long(spark, edge)
    flags = {(r["TEC_diff"]): r["count"] for r in long.groupBy("TEC_diff").count().collect()}
    assert flags == {1: 4, 0: 8, None: 1}
    agreeing = {r["IM"] for r in long.filter(F.col("TEC_diff") == 1).select("IM").collect()}
    assert agreeing == {"A", "B"}


def test_long_table_order_and_columns(spark, edge):
    rows = portfolio.funding_long(spark, edge).collect()
    assert rows[0]["IM"] == "A" and rows[-1]["IM"] is None
    keys = [(r["IM"] is None, r["IM"] or "", r["Fiscal_year"]) for r in rows]
    assert keys == sorted(keys)
    assert portfolio.funding_long(spark, edge).columns[:5] == ["IM", "amount", "TEC", "total_amt", "TEC_diff"]
    assert portfolio.funding_long(spark, edge).columns[-4:] == ["Fiscal_year", "prov", "dist", "national"]


def test_backtick_repaired_only_in_current(spark, edge):
    current = portfolio.funding_long(spark, edge).filter(F.col("IM") == "B").first()
    legacy = portfolio.legacy_funding_long(spark, edge).filter(F.col("IM") == "B").first()
    assert current["District"] is None and legacy["District"] == "`"
    assert portfolio.legacy_funding_long(spark, edge).filter(F.col("IM").isNull()).count() == 0


def test_discrepancy_report_in_order(spark, edge):
    got = [tuple(r) for r in portfolio.discrepancy_report(spark, edge).collect()]
    assert got == [("G", 200.0, 30.0, 170.0), (None, 20.0, 5.0, 15.0), ("C", 102.0, 100.0, 2.0), ("F", 10.0, 50.0, -40.0)]


def test_geography_cuts(spark, edge):
    cuts = {r["cut"]: r["count"] for r in portfolio.geography_cuts(spark, edge).groupBy("cut").count().collect()}
    assert cuts == {"dist": 9, "prov": 1, "natl": 2, "all": 13}


def test_crosswalk_audit(spark, edge):
    audit = geography.crosswalk_audit(spark, edge).collect()
    assert len(audit) == 5
    assert [r["KABKOT_ID"] for r in audit if r["OBJECTID"] is None] == [9499]


def test_key_comparisons(spark, edge):
    prov = geography.province_name_comparison(spark, edge).first()
    codes = geography.district_code_comparison(spark, edge).first()
    assert (prov["only_in_x"], prov["only_in_y"], prov["identical"]) == (1, 1, False)
    assert (codes["only_in_x"], codes["only_in_y"]) == (1, 2)


def test_place_review(spark, edge):
    mismatches = [r["District"] for r in geography.place_review(spark, edge).collect()]
    assert mismatches == ["MIMIKKA", "`"]


def test_unmatched_places(spark, edge):
    got = {r["District"]: r["n"] for r in geography.unmatched_places(spark, edge).collect()}
    assert got == {"`": 1, "MIMIKKA": 1, None: 2}


def test_name_joins_multiply(spark, edge):
    enriched = geography.geo_enriched(spark, edge)
    spatial = geography.district_facts_geometry(spark, edge)
    legacy_dist = portfolio.legacy_funding_long(spark, edge).filter(F.col("dist") == 1)
    assert (legacy_dist.count(), legacy_dist.agg(F.sum("amount")).first()[0]) == (8, 440)
    for joined in (enriched, spatial):
        assert (joined.count(), joined.agg(F.sum("amount")).first()[0]) == (11, 560)
    assert spatial.schema["geometry"].metadata.get("spatial") == "wkb"
    unmatched = spatial.filter(F.col("geometry").isNull()).select("KABKOT").distinct().collect()
    assert [r["KABKOT"] for r in unmatched] == ["MIMIKKA"]


def test_weighted_pivot_for_one_province(spark, edge):
    pivot = summaries.district_amount_pivot(spark, edge).filter(F.col("Province") == "BENGKULU")
    assert {r["District"]: r["n"] for r in pivot.collect()} == {"KAUR": 150.0, "SELUMA": 150.0}


def test_strip_geometry_refuses_plain_tables(spark, edge):
    from ledgerline.operators.spatial import NotSpatialError, strip_geometry

    plain = spark.read.parquet(f"{edge}/district_layer.parquet")
    with pytest.raises(NotSpatialError):
        strip_geometry(plain, "OBJECTID")
    assert geography.district_crosswalk(spark, edge).columns == ["OBJECTID", "KABKOT", "KABKOT_ID", "PROVINSI"]
