"""Jobs over raw workbook deliveries: inventory, ingestion, version merge and export.

Deliveries arrive as a binary listing of ``.xlsx`` files. The same path
can be delivered again with a later modification time and revised
content; the current portfolio takes, per path, only the newest version
that can be read. Each job decodes the listing once, checkpoints the
decoded records, and derives its results from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions.values import level_flags, most_frequent, sentinel_to_null
from ledgerline.operators.columns import col
from ledgerline.operators.reconcile import add_reconciliation, discrepancies, group_total
from ledgerline.operators.reshape import drop_empty_amounts
from ledgerline.session import reliable_checkpoint, run_folder
from ledgerline.sources.csv_export import LONG_COMPRESSION, export_csv, export_named
from ledgerline.sources.workbooks import (
    current_rows,
    decode_workbooks,
    start_date_kinds,
    workbook_inventory,
    workbook_rows,
)

INVENTORY_COLUMNS = ["path", "modificationTime", "status", "date1904", "headers", "fy_headers", "n_rows", "listings"]
EXPORT_COLUMNS = [
    "path", "sheet_row", "IM", "amount", "TEC", "total_amt", "TEC_diff", "Mechanism_Name", "Partner", "Sector",
    "Province", "District", "KABKOT_ID", "Granularity", "StartDate", "Activity_Description", "Fiscal_year",
    "prov", "dist", "national",
]


def decoded_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = tables.load(spark, tables_dir, tables.WORKBOOK_FILES)
    return reliable_checkpoint(decode_workbooks(listing))


def write_quarantine(inventory: DataFrame, folder: str) -> DataFrame:
    """Write the versions that could not be used (corrupt, or without the target sheet)."""
    bad = inventory.filter(col("status") != "ok").select("path", "modificationTime", "status", "error", "listings")
    bad.write.mode("overwrite").parquet(f"{folder}/quarantine.parquet")
    return bad


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows of every listed workbook version's target sheet, with provenance."""
    decoded = decoded_listing(spark, tables_dir)
    write_quarantine(workbook_inventory(decoded), run_folder(spark, "ingest_workbooks"))
    return workbook_rows(decoded)


def workbook_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validation record per distinct workbook version; unusable versions are quarantined."""
    inventory = workbook_inventory(decoded_listing(spark, tables_dir))
    write_quarantine(inventory, run_folder(spark, "workbook_inventory"))
    return inventory.select(*INVENTORY_COLUMNS)


def current_portfolio(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    decoded = decoded_listing(spark, tables_dir)
    inventory = workbook_inventory(decoded)
    write_quarantine(inventory, folder)
    return current_rows(workbook_rows(decoded), inventory)


def workbook_version_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each path's newest readable version; writes the current table."""
    folder = run_folder(spark, "workbook_version_merge")
    current = current_portfolio(spark, tables_dir, folder)
    current.write.mode("overwrite").parquet(f"{folder}/current.parquet")
    return spark.read.parquet(f"{folder}/current.parquet")


def start_date_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One start date per mechanism from cells that hold dates, bare years or junk.

    The mechanism's most frequent date wins, else 1 January of its most
    frequent bare year; the earliest if several tie. ``basis`` tells which.
    """
    listing = tables.load(spark, tables_dir, tables.WORKBOOK_FILES)
    decoded = reliable_checkpoint(decode_workbooks(listing, fields=["IM", "StartDate"]))
    inventory = workbook_inventory(decoded)
    write_quarantine(inventory, run_folder(spark, "start_date_repair"))
    current = current_rows(workbook_rows(decoded), inventory).filter(col("IM").isNotNull())
    # A sheet row has a long row for each of its year columns.
    once = current.groupBy("path", "modificationTime", "sheet_row").agg(
        F.first("IM").alias("IM"), F.first("StartDate").alias("StartDate")
    )
    counts = start_date_kinds(once, inventory).groupBy("IM", "start_date", "start_year").agg(F.count("*").alias("n"))

    def rows_where(condition):
        return F.sum(F.when(condition, col("n")).otherwise(0))

    has_date, has_year = col("start_date").isNotNull(), col("start_year").isNotNull()
    per_mechanism = counts.groupBy("IM").agg(
        most_frequent(col("start_date"), "n").alias("date"), most_frequent(col("start_year"), "n").alias("year"),
        rows_where(has_date).alias("n_dates"), rows_where(has_year).alias("n_years"),
        rows_where(~has_date & ~has_year).alias("n_missing"),
    )
    basis = F.when(col("date").isNotNull(), "date").when(col("year").isNotNull(), "year").otherwise("none")
    repaired = F.coalesce("date", F.make_date("year", F.lit(1), F.lit(1)))
    return per_mechanism.select(
        "IM", repaired.alias("start_date"), basis.alias("basis"), "n_dates", "n_years", "n_missing"
    )


def workbook_portfolio_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw workbooks to the four named cuts: merge versions, reconcile, flag and export."""
    folder = run_folder(spark, "workbook_portfolio_export")
    current = current_portfolio(spark, tables_dir, folder)
    rows = drop_empty_amounts(current).withColumn("District", sentinel_to_null(col("District")))
    rows = group_total(rows, salt_by=["path", "sheet_row", "Fiscal_year"])
    rows = add_reconciliation(rows).withColumns(level_flags(col("Granularity")))
    long = reliable_checkpoint(rows.select(*EXPORT_COLUMNS))
    cuts = {"dist": long.filter(col("dist") == 1), "prov": long.filter(col("prov") == 1),
            "natl": long.filter(col("national") == 1), "all": long}
    export_named({f"portfolio_{k}": v for k, v in cuts.items()}, folder, LONG_COMPRESSION)
    export_csv(discrepancies(long), f"{folder}/discrepancy_report.csv")
    tagged = [v.select(F.lit(k).alias("cut"), *EXPORT_COLUMNS) for k, v in cuts.items()]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out
