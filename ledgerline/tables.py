"""Loading the portfolio tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FUNDING_SHEET = "funding_sheet"
WORKBOOK_FILES = "workbook_files"
WORKBOOK_REVISIONS = "workbook_revisions"
DISTRICT_LAYER = "district_layer"
PROVINCE_LAYER = "province_layer"
LEGACY_DISTRICT_LAYER = "legacy_district_layer"
BOUNDARY_FILES = "boundary_files"
LEGACY_BOUNDARY_FILES = "legacy_boundary_files"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def load_spatial(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a boundary layer and tag its ``geometry`` column as spatial."""
    from ledgerline.operators.spatial import tag_geometry

    return tag_geometry(load(spark, tables_dir, name), "geometry")
