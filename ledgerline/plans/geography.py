"""Place audits and enrichment against the boundary layers.

The sheet names places twice: by district name and province name (free
text, often misspelled) and by district code. These jobs compare both
against the current district layer (by code) and the legacy layer (by
name), list what does not match, and attach boundary attributes and
geometry to the long rows for mapping.

Layers are dimension tables of a country's districts; the sheet side is
always aggregated to one row per key before it meets a layer. Whether a
layer is broadcast is left to Spark's size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline import tables
from ledgerline.functions.values import BAD_DISTRICT, NATIONWIDE, decimal_sum, exact_sum, sentinel_to_null
from ledgerline.operators.columns import col
from ledgerline.operators.joins import join_by
from ledgerline.operators.keys import compare_columns, count_by
from ledgerline.operators.spatial import keep_geometry, strip_geometry, tag_geometry
from ledgerline.plans.portfolio import build_long_table, long_amounts
from ledgerline.session import reliable_checkpoint, run_folder
from ledgerline.sources.csv_export import LONG_COMPRESSION, export_csv

DISTRICT_ATTRS = ["OBJECTID", "KABKOT", "KABKOT_ID", "PROVINSI"]
PROVINCE_ATTRS = ["OBJECTID", "PROVINSI", "Region"]
LEGACY_ATTRS = ["PROVNO", "KABKOTNO", "KODE2010", "PROVINSI", "KABKOT", "KabCode_Nu", "KODE2010B"]


def _sheet(spark, tables_dir):
    return tables.load(spark, tables_dir, tables.FUNDING_SHEET)


def _named_districts(sheet: DataFrame) -> DataFrame:
    """Sheet rows with a usable district name (not null, not the junk value)."""
    return sheet.filter(col("District").isNotNull() & (col("District") != F.lit(BAD_DISTRICT)))


def _district_layer(spark, tables_dir):
    return tables.load_spatial(spark, tables_dir, tables.DISTRICT_LAYER)


def _legacy_layer(spark, tables_dir):
    return tables.load_spatial(spark, tables_dir, tables.LEGACY_DISTRICT_LAYER)


# Crosswalks: boundary layers without their geometry.


def district_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature id, district name, district code and province of each district feature."""
    return strip_geometry(_district_layer(spark, tables_dir), *DISTRICT_ATTRS)


def province_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature id, province name and region of each province feature."""
    layer = tables.load_spatial(spark, tables_dir, tables.PROVINCE_LAYER)
    return strip_geometry(layer, *PROVINCE_ATTRS)


def legacy_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_geometry(_legacy_layer(spark, tables_dir), *LEGACY_ATTRS)


def crosswalk_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy layer's seven coding attributes, exported as CSV for name matching."""
    crosswalk = legacy_crosswalk(spark, tables_dir)
    return export_csv(crosswalk, f"{run_folder(spark, 'crosswalk_export')}/legacy_attributes.csv")


# Key comparisons.


def layer_districts_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District features per province name of the district layer."""
    return count_by(district_crosswalk(spark, tables_dir), ["PROVINSI"])


def province_names_of_sheet(sheet: DataFrame) -> DataFrame:
    named = sheet.filter(col("Province").isNotNull() & (col("Province") != F.lit(NATIONWIDE)))
    return named.select("Province")


def province_name_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province names missing on each side between the sheet and the district layer."""
    x = province_names_of_sheet(_sheet(spark, tables_dir))
    y = district_crosswalk(spark, tables_dir).select("PROVINSI")
    return compare_columns(x, y)


def district_code_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District codes missing on each side between the sheet's named districts and the layer."""
    x = _named_districts(_sheet(spark, tables_dir)).select("KABKOT_ID")
    y = district_crosswalk(spark, tables_dir).select("KABKOT_ID")
    return compare_columns(x, y)


def crosswalk_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per named district and code, with the district layer's attributes by code.

    Also writes the province-name and district-code comparisons as an
    advisory report; nothing here changes any export.
    """
    sheet = _sheet(spark, tables_dir).withColumn("District", sentinel_to_null(col("District")))
    counts = count_by(sheet.filter(col("District").isNotNull()), ["Province", "District", "KABKOT_ID"])
    crosswalk = district_crosswalk(spark, tables_dir)
    audit = join_by(counts, crosswalk.select("KABKOT_ID", "OBJECTID", "KABKOT", "PROVINSI"), ["KABKOT_ID"], "left")
    folder = run_folder(spark, "crosswalk_audit")
    export_csv(province_name_comparison(spark, tables_dir), f"{folder}/province_name_comparison.csv")
    export_csv(district_code_comparison(spark, tables_dir), f"{folder}/district_code_comparison.csv")
    return audit


def unknown_district_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used by named sheet districts that the district layer lacks, with their row counts."""
    used = count_by(_named_districts(_sheet(spark, tables_dir)), ["KABKOT_ID"], "n_rows")
    known = district_crosswalk(spark, tables_dir).select("KABKOT_ID")
    return join_by(used, known, ["KABKOT_ID"], "left_anti")


def unfunded_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District features whose code no sheet row carries."""
    features = district_crosswalk(spark, tables_dir).filter(col("KABKOT_ID").isNotNull())
    used = _sheet(spark, tables_dir).select("KABKOT_ID").filter(col("KABKOT_ID").isNotNull()).distinct()
    out = join_by(features, used, ["KABKOT_ID"], "left_anti", null_safe=False)
    return out.select("OBJECTID", "KABKOT_ID", "KABKOT", "PROVINSI")


def province_code_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(Province, code) pairs of the sheet whose province differs from the layer's for that code."""
    sheet = _sheet(spark, tables_dir).filter(col("KABKOT_ID").isNotNull())
    pairs = count_by(sheet, ["Province", "KABKOT_ID"])
    layer = district_crosswalk(spark, tables_dir).select("KABKOT_ID", col("PROVINSI").alias("layer_province"))
    both = join_by(pairs, layer, ["KABKOT_ID"], "inner", null_safe=False)
    differs = ~F.coalesce(col("Province") == col("layer_province"), F.lit(False))
    return both.filter(differs).select("Province", "KABKOT_ID", "layer_province", "n")


def name_code_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District names carried with several codes, and codes carried with several names."""
    rows = _named_districts(_sheet(spark, tables_dir)).filter(col("KABKOT_ID").isNotNull())
    pairs = count_by(rows, ["District", "KABKOT_ID"])
    pairs = pairs.withColumn("name_codes", F.count(F.lit(1)).over(Window.partitionBy("District")))
    pairs = pairs.withColumn("code_names", F.count(F.lit(1)).over(Window.partitionBy("KABKOT_ID")))
    return pairs.filter((col("name_codes") > 1) | (col("code_names") > 1))


def district_key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct district names, codes and name-code pairs of the sheet's named districts."""
    pairs = _named_districts(_sheet(spark, tables_dir)).select("District", "KABKOT_ID").distinct()
    return pairs.agg(
        F.count_distinct("District").alias("n_names"),
        F.count_distinct("KABKOT_ID").alias("n_codes"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


# Name matching against the legacy layer.


def place_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair every district name of the legacy long table with the legacy layer by name.

    Writes the full review list (names matched, unmatched on either side)
    as CSV and returns the sheet names that need recoding, ordered by
    province then district, both descending.
    """
    long = long_amounts(_sheet(spark, tables_dir), repair_district=False, drop_null_im=True,
                        keep=["District", "Province"])
    places = long.select("District", "Province").distinct()
    review = join_by(places, legacy_crosswalk(spark, tables_dir), [("District", "KABKOT")], "full")
    review = reliable_checkpoint(review.select("District", "Province", *[c for c in LEGACY_ATTRS if c != "KABKOT"]))
    export_csv(review, f"{run_folder(spark, 'place_review')}/district_province_list.csv")
    mismatches = review.filter(col("PROVNO").isNull() & col("District").isNotNull())
    return mismatches.select("District", "Province", "PROVNO").orderBy(
        F.desc_nulls_last("Province"), F.desc_nulls_last("District")
    )


def unmatched_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per district name that matches no legacy layer name."""
    sheet = _sheet(spark, tables_dir).filter(col("IM").isNotNull())
    counts = count_by(sheet, ["District"])
    names = legacy_crosswalk(spark, tables_dir).select("KABKOT")
    return join_by(counts, names, [("District", "KABKOT")], "left_anti")


def _legacy_district_long(spark, tables_dir) -> DataFrame:
    long = build_long_table(_sheet(spark, tables_dir), repair_district=False, drop_null_im=True)
    return long.filter(col("dist") == 1)


def geo_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District-level legacy long rows with the legacy attributes joined by name; exported as CSV."""
    facts = _legacy_district_long(spark, tables_dir)
    attrs = legacy_crosswalk(spark, tables_dir)
    enriched = join_by(facts, attrs.select("KABKOT", *[c for c in LEGACY_ATTRS if c != "KABKOT"]),
                       [("District", "KABKOT")], "left")
    enriched = reliable_checkpoint(enriched)
    return export_csv(enriched, f"{run_folder(spark, 'geo_enriched')}/portfolio_geojoin.csv", LONG_COMPRESSION)


def geojoin_double_counting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District funding that the join by name counts more than once, as several features share the name."""
    rows = long_amounts(_sheet(spark, tables_dir), repair_district=False, drop_null_im=True,
                        keep=["Province", "District", "Granularity"])
    rows = rows.filter(col("Granularity") == "District")
    sums = rows.groupBy("Province", "District").agg(decimal_sum("amount").alias("amount"))
    names = legacy_crosswalk(spark, tables_dir).groupBy("KABKOT", "PROVINSI").agg(F.count("*").alias("n"))
    in_province = F.when(col("PROVINSI").isNotNull(), F.struct("PROVINSI", "n"))
    # One row for each name that several features share.
    shared = names.groupBy("KABKOT").agg(
        F.sum("n").alias("n_features"), F.map_from_entries(F.collect_list(in_province)).alias("provinces")
    ).filter(col("n_features") > 1)
    pairs = join_by(sums, shared, [("District", "KABKOT")], "inner", null_safe=False)
    return pairs.select(
        "Province", "District", "n_features",
        F.coalesce(F.try_element_at("provinces", "Province"), F.lit(0)).alias("n_same_province"),
        col("amount").cast("double").alias("amount"),
        (col("amount") * col("n_features")).cast("double").alias("joined_amount"),
        (col("amount") * (col("n_features") - 1)).cast("double").alias("excess"),
    )


def district_facts_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every district-level legacy long row with the legacy boundary and attributes, as a spatial table."""
    facts = _legacy_district_long(spark, tables_dir)
    layer = _legacy_layer(spark, tables_dir).select(*LEGACY_ATTRS, "geometry")
    spatial = join_by(layer, facts, [("KABKOT", "District")], "right")
    return keep_geometry(spatial, "geometry")


def district_facts_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District-level long rows with district layer attributes and geometry joined by code."""
    facts = build_long_table(_sheet(spark, tables_dir)).filter(col("dist") == 1)
    layer = _district_layer(spark, tables_dir).select("KABKOT_ID", "OBJECTID", "KABKOT", "PROVINSI", "geometry")
    enriched = reliable_checkpoint(join_by(facts, layer, ["KABKOT_ID"], "left"))
    enriched.write.mode("overwrite").parquet(f"{run_folder(spark, 'district_facts_by_code')}/facts.parquet")
    return tag_geometry(enriched, "geometry")


# Funding per boundary feature, for maps.


def district_funding_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per district feature with its district-level funding and geometry."""
    rows = long_amounts(_sheet(spark, tables_dir), keep=["IM", "KABKOT_ID", "Granularity"])
    rows = rows.filter((col("Granularity") == "District") & col("KABKOT_ID").isNotNull())
    per_code = rows.groupBy("KABKOT_ID").agg(
        exact_sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("IM").alias("n_mechanisms"),
    )
    layer = _district_layer(spark, tables_dir).select("OBJECTID", "KABKOT_ID", "KABKOT", "PROVINSI", "geometry")
    joined = join_by(layer, per_code, ["KABKOT_ID"], "left", null_safe=False)
    return keep_geometry(joined.select(
        "OBJECTID", "KABKOT_ID", "KABKOT", "PROVINSI",
        F.coalesce(col("amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(col("n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(col("n_mechanisms"), F.lit(0)).alias("n_mechanisms"),
        "geometry",
    ))


def province_funding_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per province feature with the funding of rows naming that province, and geometry."""
    rows = long_amounts(_sheet(spark, tables_dir), keep=["IM", "Province"])
    per_prov = rows.groupBy("Province").agg(
        exact_sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("IM").alias("n_mechanisms"),
    )
    layer = tables.load_spatial(spark, tables_dir, tables.PROVINCE_LAYER)
    joined = join_by(layer, per_prov, [("PROVINSI", "Province")], "left", null_safe=False)
    return keep_geometry(joined.select(
        "OBJECTID", "PROVINSI", "Region",
        F.coalesce(col("amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(col("n_rows"), F.lit(0)).alias("n_rows"),
        F.coalesce(col("n_mechanisms"), F.lit(0)).alias("n_mechanisms"),
        "geometry",
    ))


def region_year_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding per region and year label; provinces matching no feature fall under a null region."""
    rows = long_amounts(_sheet(spark, tables_dir), keep=["Province"])
    per_prov = rows.groupBy("Province", "Fiscal_year").agg(
        decimal_sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_rows")
    )
    regions = province_crosswalk(spark, tables_dir).select("PROVINSI", "Region", F.lit(True).alias("matched"))
    joined = join_by(per_prov, regions, [("Province", "PROVINSI")], "left", null_safe=False)
    return joined.groupBy("Region", "Fiscal_year").agg(
        F.sum("amount").cast("double").alias("amount"),
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum(F.when(col("matched").isNull(), col("n_rows"))), F.lit(0)).alias("n_unmatched_rows"),
    )


def layer_vintage_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts added, removed, renamed or unchanged between the legacy and current layers, by code."""
    legacy = legacy_crosswalk(spark, tables_dir).select(
        F.trim(col("KODE2010")).try_cast("bigint").alias("KABKOT_ID"), col("KABKOT").alias("legacy_name")
    ).filter(col("KABKOT_ID").isNotNull())
    current = district_crosswalk(spark, tables_dir).select(
        "KABKOT_ID", col("KABKOT").alias("current_name")
    ).filter(col("KABKOT_ID").isNotNull())
    both = join_by(legacy.withColumn("in_legacy", F.lit(True)), current.withColumn("in_current", F.lit(True)),
                   ["KABKOT_ID"], "full", null_safe=False)
    status = (
        F.when(col("in_legacy").isNull(), "added")
        .when(col("in_current").isNull(), "removed")
        .when(col("legacy_name").eqNullSafe(col("current_name")), "same")
        .otherwise("renamed")
    )
    return both.select("KABKOT_ID", "legacy_name", "current_name", status.alias("status"))
