"""The long funding table and the jobs built directly on it.

The wide sheet has one amount column per fiscal year. The long table has
one row per sheet row and year with a non-zero amount, the mechanism's
summed total on every row, a flag telling whether that sum agrees with
the declared total (``TEC``), and 0/1 flags for the geographic level.

Two variants exist: the current one repairs the junk district value and
keeps rows without a mechanism; the legacy one drops rows without a
mechanism and keeps district names as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions.values import level_flags, sentinel_to_null
from ledgerline.operators import reconcile
from ledgerline.operators.columns import col, move_to_front
from ledgerline.operators.reconcile import add_reconciliation, declared_discrepancies, group_total
from ledgerline.operators.reshape import long_rows
from ledgerline.session import ordered_checkpoint, reliable_checkpoint, run_folder
from ledgerline.sources.csv_export import LONG_COMPRESSION, export_csv, export_named

LONG_FRONT = ["IM", "amount", "TEC", "total_amt", "TEC_diff"]
ROW_ID = ["source_file", "sheet_row", "loaded_at"]
# Order of the long table: mechanism, then year label as binary text; the
# row identity makes the order total, so range partitioning can split a
# mechanism holding a large share of the rows.
LONG_ORDER = ["IM", "Fiscal_year"] + ROW_ID
CUT_FLAGS = {"dist": "dist", "prov": "prov", "natl": "national"}


def prepare_sheet(sheet: DataFrame, repair_district: bool = True, drop_null_im: bool = False) -> DataFrame:
    """Row-level cleaning before reshaping."""
    df = sheet
    if drop_null_im:
        df = df.filter(col("IM").isNotNull())
    if repair_district:
        df = df.withColumn("District", sentinel_to_null(col("District")))
    return df


def long_amounts(sheet: DataFrame, repair_district: bool = True, drop_null_im: bool = False, keep=None) -> DataFrame:
    """Non-empty yearly amounts as long rows, without totals or flags.

    ``keep`` limits the carried columns, so aggregations over the long
    rows read only what they need from the scan.
    """
    return long_rows(prepare_sheet(sheet, repair_district, drop_null_im), keep=keep)


def build_long_table(sheet: DataFrame, repair_district: bool = True, drop_null_im: bool = False) -> DataFrame:
    """The reconciled long table, unordered."""
    rows = long_amounts(sheet, repair_district, drop_null_im)
    rows = group_total(rows)
    rows = add_reconciliation(rows)
    rows = rows.withColumns(level_flags(col("Granularity")))
    return move_to_front(rows, LONG_FRONT)


def order_long(df: DataFrame) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(c) for c in LONG_ORDER if c in df.columns])


def _export_ordered(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    ordered = ordered_checkpoint(order_long(df))
    export_csv(ordered, f"{run_folder(spark, name)}/{name}.csv", LONG_COMPRESSION)
    return ordered


def funding_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current long table: repair the junk district, reshape, reconcile, flag, export, order."""
    sheet = tables.load(spark, tables_dir, tables.FUNDING_SHEET)
    return _export_ordered(build_long_table(sheet), spark, "funding_long")


def legacy_funding_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy long table: drop rows without a mechanism, keep names unrepaired."""
    sheet = tables.load(spark, tables_dir, tables.FUNDING_SHEET)
    long = build_long_table(sheet, repair_district=False, drop_null_im=True)
    return _export_ordered(long, spark, "legacy_funding_long")


def discrepancy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mechanisms whose yearly amounts do not add up to the declared total."""
    sheet = tables.load(spark, tables_dir, tables.FUNDING_SHEET)
    return declared_discrepancies(sheet)


def discrepancy_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain each mechanism whose yearly amounts do not add up to a declared total."""
    return reconcile.discrepancy_causes(tables.load(spark, tables_dir, tables.FUNDING_SHEET))


def cuts_of(long: DataFrame) -> dict[str, DataFrame]:
    """The district, provincial and nationwide cuts of a long table, and all of it."""
    named = {name: long.filter(col(flag) == 1) for name, flag in CUT_FLAGS.items()}
    named["all"] = long
    return named


def geography_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the long table by level and export each cut as its own named CSV dataset.

    The long table is computed once and checkpointed; the four exports and
    the returned union read the checkpoint. Totals span all levels, since
    they are computed before cutting.
    """
    sheet = tables.load(spark, tables_dir, tables.FUNDING_SHEET)
    long = reliable_checkpoint(build_long_table(sheet))
    cuts = cuts_of(long)
    folder = run_folder(spark, "geography_cuts")
    export_named({f"investments_{k}": v for k, v in cuts.items()}, folder, LONG_COMPRESSION)
    tagged = [df.select(F.lit(name).alias("cut"), *[col(c) for c in long.columns]) for name, df in cuts.items()]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out
