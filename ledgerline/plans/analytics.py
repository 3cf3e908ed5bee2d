"""Analytical jobs: alias clusters, name recoding, approximate summaries, inference, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions.values import BAD_DISTRICT, LEVELS, NATIONWIDE, normalize_name
from ledgerline.operators import learn, sketches
from ledgerline.operators.anomaly import score_amounts
from ledgerline.operators.columns import col, year_columns
from ledgerline.operators.graph import name_code_components
from ledgerline.operators.joins import join_by
from ledgerline.operators.matching import nearest, nearest_anywhere
from ledgerline.operators.profile import QUANTILE_NAMES, QUANTILES
from ledgerline.plans.portfolio import long_amounts

ROW_ID = ["source_file", "sheet_row", "loaded_at"]
HOLD_OUT_EVERY = 5


def _sheet(spark, tables_dir):
    return tables.load(spark, tables_dir, tables.FUNDING_SHEET)


def _layer(spark, tables_dir):
    return tables.load(spark, tables_dir, tables.DISTRICT_LAYER).select("OBJECTID", "KABKOT", "KABKOT_ID", "PROVINSI")


def _named(df):
    return df.filter(col("District").isNotNull() & (col("District") != F.lit(BAD_DISTRICT)))


def alias_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and codes linked through sheet rows or layer features, grouped into connected clusters."""
    sheet_edges = _named(_sheet(spark, tables_dir)).filter(col("KABKOT_ID").isNotNull()).select(
        col("District").alias("name"), col("KABKOT_ID").alias("code"))
    layer_edges = _layer(spark, tables_dir).filter(col("KABKOT").isNotNull() & col("KABKOT_ID").isNotNull()).select(
        col("KABKOT").alias("name"), col("KABKOT_ID").alias("code"))
    names, codes = name_code_components(sheet_edges.unionByName(layer_edges))
    nodes = names.select(F.lit("name").alias("node_type"), "name", F.lit(None).cast("bigint").alias("code"), "cluster")
    nodes = nodes.unionByName(codes.select(F.lit("code").alias("node_type"), F.lit(None).cast("string").alias("name"),
                                           "code", "cluster"))
    sizes = nodes.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return join_by(nodes, sizes, ["cluster"], "left", null_safe=False).select(
        "node_type", "name", "code", "cluster", "cluster_size")


def district_name_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each sheet district name matching no layer name, the nearest layer feature in its province."""
    layer = _layer(spark, tables_dir)
    places = _named(_sheet(spark, tables_dir)).select("Province", "District").distinct()
    unmatched = join_by(places, layer.select("KABKOT"), [("District", "KABKOT")], "left_anti", null_safe=False)
    queries = unmatched.select("Province", "District", normalize_name(col("Province")).alias("block"),
                               normalize_name(col("District")).alias("name"))
    cands = layer.filter(col("KABKOT").isNotNull()).select(
        normalize_name(col("PROVINSI")).alias("block"), normalize_name(col("KABKOT")).alias("cand_name"),
        col("KABKOT_ID").alias("code"), "KABKOT")
    best = nearest(queries, cands, ["Province", "District"])
    return best.select("Province", "District", col("code").alias("KABKOT_ID"), "KABKOT",
                       col("distance").cast("int").alias("distance"))


def province_name_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each sheet province name matching no province feature exactly, the nearest feature.

    Names are compared normalized (trimmed, white space collapsed, upper
    case), so a title-case or padded spelling gets distance 0; an older name
    gets the closest current one. Ties go to the smaller feature id.
    """
    layer = tables.load(spark, tables_dir, tables.PROVINCE_LAYER).select("OBJECTID", "PROVINSI", "Region")
    names = _sheet(spark, tables_dir).filter(col("Province").isNotNull() & (col("Province") != F.lit(NATIONWIDE)))
    names = names.select("Province").distinct()
    unmatched = join_by(names, layer.select("PROVINSI"), [("Province", "PROVINSI")], "left_anti", null_safe=False)
    queries = unmatched.select("Province", normalize_name(col("Province")).alias("name"))
    cands = layer.filter(col("PROVINSI").isNotNull()).select(
        normalize_name(col("PROVINSI")).alias("cand_name"), col("OBJECTID").alias("code"), "PROVINSI", "Region")
    best = nearest_anywhere(queries, cands, ["Province"])
    return best.select("Province", col("code").alias("OBJECTID"), "PROVINSI", "Region",
                       col("distance").cast("int").alias("distance"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of each year column in one pass, rank error within 0.01 n."""
    sheet = _sheet(spark, tables_dir)
    return sketches.approx_quantiles(sheet, year_columns(sheet), QUANTILES, QUANTILE_NAMES)


def approx_distinct_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct mechanisms and district codes per province."""
    sheet = _sheet(spark, tables_dir).filter(col("Province").isNotNull())
    return sketches.approx_distinct(sheet, "Province", {"approx_mechanisms": "IM", "approx_districts": "KABKOT_ID"})


def approx_top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District codes carrying at least 1% of district-level long rows, with estimated counts."""
    rows = long_amounts(_sheet(spark, tables_dir), keep=["KABKOT_ID", "Granularity"])
    rows = rows.filter((col("Granularity") == "District") & col("KABKOT_ID").isNotNull())
    return sketches.heavy_hitters(rows, "KABKOT_ID", threshold=0.01, error=0.001)


def granularity_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted level for held-out labelled rows and for rows whose level is missing or nonstandard."""
    sheet = _sheet(spark, tables_dir)
    sheet_cols = [c for c in sheet.columns if c not in ROW_ID]
    blank = F.lit(True)
    for c in sheet_cols:
        blank = blank & col(c).isNull()
    rows = sheet.filter(~blank).select(*ROW_ID, "Province", "District", "KABKOT_ID", "Granularity")
    rows = rows.dropDuplicates(ROW_ID)
    labels = [label for _, label in LEVELS]
    rows = rows.withColumn("label", F.when(col("Granularity").isin(*labels), col("Granularity")))
    held = (col("sheet_row") % HOLD_OUT_EVERY) == 0
    predicted = learn.predict_level(rows, ~held)
    wanted = (col("label").isNotNull() & held) | col("label").isNull()
    return predicted.filter(wanted).select(*ROW_ID, "label", "predicted")


def district_code_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted district code for held-out labelled rows and for rows whose code is missing or unknown."""
    rows = _named(_sheet(spark, tables_dir)).dropDuplicates(ROW_ID).select(*ROW_ID, "Province", "District", "KABKOT_ID")
    layer = _layer(spark, tables_dir)
    known = layer.filter(col("KABKOT_ID").isNotNull()).select("KABKOT_ID").distinct().withColumn("in_layer", F.lit(True))
    rows = join_by(rows, known, ["KABKOT_ID"], "left", null_safe=False)
    labeled = F.coalesce(col("in_layer"), F.lit(False))
    held = (col("sheet_row") % HOLD_OUT_EVERY) == 0
    train = rows.filter(labeled & ~held).withColumn("code", col("KABKOT_ID"))
    targets = rows.filter((labeled & held) | ~labeled)
    predicted = learn.predict_codes(targets, train, layer)
    return predicted.select(*ROW_ID, "District", col("KABKOT_ID").alias("label"), "predicted")


def amount_anomaly_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust anomaly score and likely fault of every non-empty yearly amount."""
    long = long_amounts(_sheet(spark, tables_dir), keep=["IM", "Sector", "Province", "TEC", *ROW_ID])
    return score_amounts(long)
