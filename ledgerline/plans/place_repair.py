"""Brings the places of the funding sheet into line with the district layer.

The sheet names a place by code, by district and province, and by level,
each typed by hand. A row's code finds its district in the layer, and where
the code is missing, unknown or shared, its names do. Repairing a repaired
sheet changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions.values import LEVELS, normalize_name, sentinel_to_null
from ledgerline.operators.columns import col
from ledgerline.operators.joins import attach_small
from ledgerline.operators.keys import count_by
from ledgerline.operators.spatial import strip_geometry
from ledgerline.plans.portfolio import ROW_ID
from ledgerline.session import run_folder
from ledgerline.sources.csv_export import export_csv

PLACE = ["Province", "District", "KABKOT_ID", "Granularity"]


def _only_feature(layer: DataFrame, keys: dict, name: str) -> DataFrame:
    """The feature of each combination of ``keys`` that exactly one feature has, as a struct ``name``."""
    feature = F.struct("KABKOT", "PROVINSI", "KABKOT_ID")
    coded = layer.filter(col("KABKOT_ID").isNotNull()).select(feature.alias(name), *[c.alias(k) for k, c in keys.items()])
    counted = coded.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.first(name).alias(name))
    return counted.filter("n = 1").drop("n")


def repair_places(sheet: DataFrame, layer: DataFrame) -> DataFrame:
    """Add the repaired ``PLACE`` columns as a struct ``place``, and whether the row has a feature as ``placed``.

    Names match in any case and spacing. Rows without a feature still get the
    layer's spelling of their province. The layer's lookups are small next to
    the sheet and are broadcast if they measure up to it.
    """
    district = sentinel_to_null(col("District"))
    rows = sheet.withColumns({
        "__code": col("KABKOT_ID").cast("bigint"),
        "__district": normalize_name(district),
        "__province": normalize_name(col("Province")),
    })
    by_code = _only_feature(layer, {"__code": col("KABKOT_ID").cast("bigint")}, "__by_code")
    names = {"__district": normalize_name(col("KABKOT")), "__province": normalize_name(col("PROVINSI"))}
    by_name = _only_feature(layer, names, "__by_name")
    spelling = layer.groupBy(names["__province"].alias("__province")).agg(F.min("PROVINSI").alias("__spelling"))
    for lookup, keys in ((by_code, ["__code"]), (by_name, list(names)), (spelling, ["__province"])):
        rows = attach_small(rows, lookup, keys, salt_by=ROW_ID, null_safe=False)
    feature = F.coalesce("__by_code", "__by_name")
    level = normalize_name(col("Granularity"))
    spelled = F.coalesce(*[F.when(level == label.upper(), label) for _, label in LEVELS], col("Granularity"))
    province = F.when(feature.isNotNull(), feature["PROVINSI"]).otherwise(col("__spelling"))
    place = F.struct(
        F.coalesce(province, col("Province")).alias("Province"),
        F.coalesce(feature["KABKOT"], district).alias("District"),
        F.coalesce(feature["KABKOT_ID"], col("KABKOT_ID")).alias("KABKOT_ID"),
        spelled.alias("Granularity"),
    )
    return rows.select(*[col(c) for c in sheet.columns], place.alias("place"), feature.isNotNull().alias("placed"))


def repaired_sheet(repaired: DataFrame) -> DataFrame:
    """The sheet with its places repaired, all columns in their order."""
    return repaired.select(*[F.col("place")[c].alias(c) if c in PLACE else col(c)
                             for c in repaired.columns if c not in ("place", "placed")])


def place_changes(repaired: DataFrame) -> DataFrame:
    """One row per sheet row and column whose value the repair changed."""
    changes = F.array(*[
        F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("old_value"),
                 F.col("place")[c].cast("string").alias("new_value"))
        for c in PLACE
    ])
    changed = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return repaired.select(*ROW_ID, F.explode(changed).alias("change")).select(*ROW_ID, "change.*")


def place_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the sheet's places and log every change for review.

    Writes the repaired sheet, and as CSV the named districts that still have
    no feature in the layer.
    """
    sheet = tables.load(spark, tables_dir, tables.FUNDING_SHEET).dropDuplicates(ROW_ID)
    layer = strip_geometry(tables.load_spatial(spark, tables_dir, tables.DISTRICT_LAYER), "KABKOT", "PROVINSI", "KABKOT_ID")
    repaired = repair_places(sheet, layer)
    folder = run_folder(spark, "place_repair")
    repaired_sheet(repaired).write.parquet(f"{folder}/funding_sheet.parquet")
    unplaced = repaired.filter(~F.col("placed")).select("place.*").filter(F.col("District").isNotNull())
    export_csv(count_by(unplaced, ["Province", "District", "KABKOT_ID"]), f"{folder}/districts_without_feature.csv")
    return place_changes(repaired)
