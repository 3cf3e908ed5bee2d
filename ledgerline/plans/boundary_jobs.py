"""Jobs over raw shapefile deliveries: decode features and validate each sidecar set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions.values import decimal_sum, level_flags
from ledgerline.operators.columns import col
from ledgerline.operators.joins import join_by
from ledgerline.operators.reconcile import add_reconciliation, discrepancies, group_total
from ledgerline.operators.reshape import drop_empty_amounts
from ledgerline.plans.portfolio import long_amounts
from ledgerline.plans.workbook_jobs import current_portfolio
from ledgerline.session import reliable_checkpoint, run_folder
from ledgerline.sources import boundaries
from ledgerline.sources.csv_export import LONG_COMPRESSION, export_named


def _decoded(spark: SparkSession, tables_dir: str, listing: str = tables.BOUNDARY_FILES):
    files = boundaries.sidecar_files(tables.load(spark, tables_dir, listing))
    dbf = reliable_checkpoint(boundaries.dbf_records(files))
    shp = reliable_checkpoint(boundaries.shp_records(files))
    return files, dbf, shp


def boundary_set_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sidecar files present, record counts, deleted and null shapes, and status per set."""
    files, dbf, shp = _decoded(spark, tables_dir)
    return boundaries.set_inventory(files, dbf, shp)


def ingest_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live feature of every complete set: layer, record, attributes, WKB geometry, projection.

    Sets lacking a ``.shp`` or ``.dbf`` yield no features. They are written
    to one report beside the run's other outputs, and damaged sets, of which
    only some records could be read, to another.
    """
    files, dbf, shp = _decoded(spark, tables_dir)
    inventory = boundaries.set_inventory(files, dbf, shp)
    missing = inventory.filter(~F.col("has_shp") | ~F.col("has_dbf"))
    folder = run_folder(spark, "ingest_boundaries")
    missing.write.mode("overwrite").parquet(f"{folder}/incomplete_sets.parquet")
    boundaries.damaged_sets(dbf, shp).write.mode("overwrite").parquet(f"{folder}/damaged_sets.parquet")
    return boundaries.features(files, dbf, shp)


def _whole_number(attribute):
    """A numeric attribute, which tables hold as text, as a whole number."""
    return F.col("attributes")[attribute].try_cast("double").cast("bigint")


def boundary_release_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a new boundary release drops, adds or renames, and the funding of each district concerned.

    Release, current layer and funding meet in one grouping by district
    code; funding is summed per mechanism before.
    """
    files = boundaries.sidecar_files(tables.load(spark, tables_dir, tables.BOUNDARY_FILES))
    live = boundaries.live_records(files, boundaries.dbf_records(files))
    release = live.select(_whole_number("KABKOT_ID").alias("KABKOT_ID"), F.col("attributes")["KABKOT"].alias("release_name"))
    current = tables.load(spark, tables_dir, tables.DISTRICT_LAYER).select("KABKOT_ID", col("KABKOT").alias("current_name"))
    sheet = tables.load(spark, tables_dir, tables.FUNDING_SHEET)
    funding = long_amounts(sheet, keep=["IM", "KABKOT_ID", "Granularity"]).filter(level_flags("Granularity")["dist"] == 1)
    funding = funding.groupBy("KABKOT_ID", "IM").agg(decimal_sum("amount").alias("amount"))
    sides = [
        release.withColumn("in_release", F.lit(True)), current.withColumn("in_current", F.lit(True)), funding,
    ]
    union = sides[0].unionByName(sides[1], allowMissingColumns=True).unionByName(sides[2], allowMissingColumns=True)
    codes = union.filter(col("KABKOT_ID").isNotNull()).groupBy("KABKOT_ID").agg(
        F.array_sort(F.collect_set("current_name")).alias("current_names"),
        F.array_sort(F.collect_set("release_name")).alias("release_names"),
        F.max("in_current").alias("in_current"), F.max("in_release").alias("in_release"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("amount"), F.count("IM").alias("n_mechanisms"),
    )
    status = (
        F.when(col("in_current") & col("in_release"),
               F.when(col("current_names") == col("release_names"), "same").otherwise("renamed"))
        .when(col("in_current"), "dropped").when(col("in_release"), "new").otherwise("unknown")
    )
    return codes.select("KABKOT_ID", "current_names", "release_names", status.alias("status"), "amount", "n_mechanisms")


def raw_portfolio_geojoin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw workbooks and a raw layer to district funding with the layer's attributes, joined by name.

    Exports the long table of all levels, the layer's attributes, the review
    list of district names, the joined table and the mechanisms whose
    totals disagree. A name that several features share multiplies its rows.
    """
    folder = run_folder(spark, "raw_portfolio_geojoin")
    rows = drop_empty_amounts(current_portfolio(spark, tables_dir, folder)).filter(col("IM").isNotNull())
    rows = add_reconciliation(group_total(rows, salt_by=["path", "sheet_row", "Fiscal_year"]))
    front = ["path", "modificationTime", "sheet_row", "IM", "amount", "TEC", "total_amt", "TEC_diff"]
    long = reliable_checkpoint(rows.select(*front, *[c for c in rows.columns if c not in front]))

    files, dbf, shp = _decoded(spark, tables_dir, tables.LEGACY_BOUNDARY_FILES)
    text = F.col("attributes")
    layer = reliable_checkpoint(boundaries.features(files, dbf, shp).select(
        _whole_number("PROVNO").alias("PROVNO"), _whole_number("KABKOTNO").alias("KABKOTNO"),
        text["KODE2010"].alias("KODE2010"), text["PROVINSI"].alias("PROVINSI"), text["KABKOT"].alias("KABKOT"),
        text["KabCode_Nu"].try_cast("double").alias("KabCode_Nu"), text["KODE2010B"].alias("KODE2010B"),
    ))
    districts = long.filter(level_flags("Granularity")["dist"] == 1)
    joined = reliable_checkpoint(join_by(districts, layer, [("District", "KABKOT")], "left", null_safe=False))
    names = long.select("District", "Province").distinct()
    exports = {
        "portfolio_long": long,
        "layer_attributes": layer,
        "district_review": join_by(names, layer, [("District", "KABKOT")], "full", null_safe=False),
        "portfolio_geojoin": joined,
        "discrepancy_report": discrepancies(long),
    }
    export_named(exports, folder, LONG_COMPRESSION)
    return joined
