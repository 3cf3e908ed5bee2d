"""Jobs over all deliveries of the workbooks: what each changed, and one table of what is current."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions.values import decimal_sum
from ledgerline.operators.joins import join_by
from ledgerline.operators.reconcile import add_reconciliation, group_total
from ledgerline.operators.reshape import drop_empty_amounts
from ledgerline.operators.versions import header_changes, total_changes
from ledgerline.session import reliable_checkpoint, run_folder
from ledgerline.sources.csv_export import LONG_COMPRESSION, export_csv
from ledgerline.sources.workbooks import (
    ROW_KEY, ROW_SCHEMA, VERSION, current_rows, decode_workbooks, standard_column, workbook_inventory, workbook_rows,
)

# A fiscal year's header once spaces are taken out: FY and two digits.
YEAR_HEADER = re.compile(r"fy\d\d", re.IGNORECASE | re.ASCII)


def is_spelled_year(header: str) -> bool:
    """Whether the header names a fiscal year in any spelling, such as ``FY18``, ``fy18`` or ``FY 18``."""
    return YEAR_HEADER.fullmatch("".join(header.split())) is not None


def all_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings of first deliveries and of revisions together."""
    listings = [tables.load(spark, tables_dir, name) for name in (tables.WORKBOOK_FILES, tables.WORKBOOK_REVISIONS)]
    return listings[0].unionByName(listings[1])


def _write_skipped(inventory: DataFrame, usable, job: str) -> None:
    """Report the versions that a job leaves out, with the reason."""
    reason = F.when(F.col("status") == "ok", "no_key_column").otherwise(F.col("status"))
    skipped = inventory.filter(~usable).select(*VERSION, reason.alias("reason"), "error")
    skipped.write.parquet(f"{run_folder(inventory.sparkSession, job)}/skipped_versions.parquet")


def delivery_amount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each delivery changes the yearly funding of every mechanism of its workbook.

    Versions that can't be read or have no mechanism column are reported
    and skipped; the next one is compared with the last that could be read.
    """
    listing = all_deliveries(spark, tables_dir)
    decoded = reliable_checkpoint(
        decode_workbooks(listing, fields=["IM"], is_year=is_spelled_year)
        .select("kind", *VERSION, "IM", "Fiscal_year", "amount",
                "status", "date1904", "headers", "fy_headers", "n_rows", "error")
    )
    inventory = reliable_checkpoint(workbook_inventory(decoded))
    usable = (F.col("status") == "ok") & F.coalesce(F.array_contains("headers", "IM"), F.lit(False))
    _write_skipped(inventory, usable, "delivery_amount_changes")
    versions = inventory.filter(usable).select(*VERSION, "listings")

    year = F.upper(F.regexp_replace("Fiscal_year", r"\s", ""))
    amounts = drop_empty_amounts(decoded.filter(F.col("kind") == "row")).withColumn("Fiscal_year", year)
    sums = amounts.groupBy(*VERSION, "IM", "Fiscal_year").agg(decimal_sum("amount").alias("total"))
    # A version listed several times was read as often.
    sums = join_by(sums, versions, VERSION, "inner", null_safe=False)
    totals = sums.withColumn("total", (F.col("total") / F.col("listings")).cast("double")).drop("listings")
    changes = total_changes(totals, versions, ["IM", "Fiscal_year"])
    return changes.select(
        "path", "previous_time", "modificationTime", "IM", "Fiscal_year", "status", "old_total", "new_total", "change"
    )


def workbook_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that were added, removed or renamed between successive readable deliveries of a workbook."""
    decoded = decode_workbooks(all_deliveries(spark, tables_dir), fields=[])
    inventory = reliable_checkpoint(workbook_inventory(decoded))
    usable = F.col("status") == "ok"
    _write_skipped(inventory, usable, "workbook_header_drift")
    return header_changes(inventory.filter(usable))


def harmonized_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All current funding in the standard columns, however its workbooks spell or order them.

    Per workbook the newest version with a mechanism column counts; the others
    that can't be used are reported. Totals per mechanism span all workbooks.
    The table is also written as CSV.
    """
    decoded = reliable_checkpoint(decode_workbooks(all_deliveries(spark, tables_dir), column_of=standard_column))
    inventory = reliable_checkpoint(workbook_inventory(decoded))
    usable = (F.col("status") == "ok") & F.coalesce(F.array_contains("headers", "IM"), F.lit(False))
    _write_skipped(inventory, usable, "harmonized_portfolio")
    rows = drop_empty_amounts(current_rows(workbook_rows(decoded), inventory.filter(usable)))
    rows = add_reconciliation(group_total(rows, salt_by=ROW_KEY))
    table = reliable_checkpoint(rows.select(*ROW_SCHEMA.names, "total_amt", "TEC_diff"))
    return export_csv(table, f"{run_folder(spark, 'harmonized_portfolio')}/portfolio.csv", LONG_COMPRESSION)
