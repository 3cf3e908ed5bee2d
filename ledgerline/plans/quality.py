"""Load checks on the wide sheet: repeated and blank rows, validation, per-file summaries.

A repeated load leaves exact copies of sheet rows. Rows equal in
``(source_file, sheet_row, loaded_at)`` are copies, so those three columns
identify a distinct row; grouping by them is exact and far cheaper than
grouping by every column (which would shuffle the long descriptions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions.values import BAD_DISTRICT, LEVELS
from ledgerline.operators.columns import col, year_column_table, year_columns
from ledgerline.operators.joins import attach_small
from ledgerline.operators.reshape import unpivot_years as unpivot
from ledgerline.session import run_folder
from ledgerline.sources.csv_export import export_csv

ROW_ID = ["source_file", "sheet_row", "loaded_at"]


def _sheet(spark, tables_dir):
    return tables.load(spark, tables_dir, tables.FUNDING_SHEET)


def blank_row(df: DataFrame, load_columns=ROW_ID) -> F.Column:
    """True when every sheet column (all but the load columns) is null."""
    cond = F.lit(True)
    for c in df.columns:
        if c not in load_columns:
            cond = cond & col(c).isNull()
    return cond


def distinct_rows(df: DataFrame, row_id=ROW_ID) -> DataFrame:
    """One copy of every set of identical rows, keyed by the row identity columns."""
    return df.dropDuplicates(list(row_id))


def dedup_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide sheet without the copies a repeated load leaves."""
    return distinct_rows(_sheet(spark, tables_dir))


def year_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheet's fiscal-year columns (name starts with FY, any case) and their positions."""
    return year_column_table(_sheet(spark, tables_dir))


def unpivot_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every year cell of the sheet as a row; empty, zero and NaN amounts are kept."""
    return unpivot(_sheet(spark, tables_dir))


def export_sheet_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sheet as a CSV dataset in the export conventions and hand it on unchanged."""
    return export_csv(_sheet(spark, tables_dir), f"{run_folder(spark, 'export_csv')}/funding_sheet.csv")


def row_reasons(df: DataFrame) -> F.Column:
    """Reasons a single row fails validation, in the fixed order, repeats aside.

    A blank row gets only 'blank'.
    """
    blank = blank_row(df)
    labels = [label for _, label in LEVELS]
    nan_amount = F.lit(False)
    for y in year_columns(df):
        nan_amount = nan_amount | F.coalesce(F.isnan(col(y)), F.lit(False))
    checks = [
        ("no_im", col("IM").isNull()),
        ("bad_district", F.coalesce(col("District") == F.lit(BAD_DISTRICT), F.lit(False))),
        ("unknown_level", ~F.coalesce(col("Granularity").isin(*labels), F.lit(False))),
        ("nan_amount", nan_amount),
    ]
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return F.when(blank, F.array(F.lit("blank"))).otherwise(found)


def validate_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine failing sheet rows with reason codes and pass the rest on as the clean table.

    Row-level reasons are computed before any shuffle; only the row
    identity, the reasons and the copy count move to find repeats. Writes
    two Parquet datasets: the quarantine (one row per distinct failing row,
    with reasons and copies) and the clean wide table (one copy of each row
    whose only fault, if any, is being repeated). Returns the quarantine as
    written.
    """
    sheet = _sheet(spark, tables_dir)
    checked = sheet.withColumn("row_reasons", row_reasons(sheet))
    per_row = checked.groupBy(*ROW_ID).agg(
        F.first("row_reasons").alias("row_reasons"), F.count(F.lit(1)).alias("copies")
    )
    repeated = (col("copies") > 1) & ~F.array_contains(col("row_reasons"), "blank")
    reasons = F.when(repeated, F.array_append(col("row_reasons"), F.lit("repeat"))).otherwise(col("row_reasons"))
    quarantine = per_row.select(*ROW_ID, reasons.alias("reasons"), "copies").filter(F.size("reasons") > 0)
    folder = run_folder(spark, "validate_sheet_rows")
    clean = distinct_rows(checked.filter(F.size("row_reasons") == 0)).drop("row_reasons")
    clean.write.mode("overwrite").parquet(f"{folder}/clean.parquet")
    quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine.parquet")
    return spark.read.parquet(f"{folder}/quarantine.parquet")


def sheet_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, blank rows, rows without mechanism, repeats, mechanisms and load times."""
    sheet = _sheet(spark, tables_dir)
    blank = blank_row(sheet)
    narrow = sheet.select(*ROW_ID, "IM", blank.alias("blank"))
    distinct = narrow.groupBy(*ROW_ID).agg(
        F.first("IM").alias("IM"), F.first("blank").alias("blank"), F.count(F.lit(1)).alias("copies")
    )
    return distinct.groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"),
        F.coalesce(F.sum(F.when(col("blank"), col("copies"))), F.lit(0)).alias("n_blank"),
        F.coalesce(F.sum(F.when(~col("blank") & col("IM").isNull(), col("copies"))), F.lit(0)).alias("n_no_im"),
        F.sum(col("copies") - 1).alias("n_repeated"),
        F.count_distinct("IM").alias("n_mechanisms"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.max("sheet_row").alias("max_sheet_row"),
    )


def late_rows(sheet: DataFrame, days: int = 30) -> DataFrame:
    """Per file and month, the rows loaded more than ``days`` days after the file's first load."""
    rows = sheet.select(*ROW_ID, "IM")
    first = rows.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded"))
    late = attach_small(rows, first, ["source_file"], salt_by=ROW_ID).filter(
        col("loaded_at") > col("first_loaded") + F.expr(f"INTERVAL '{days}' DAY")
    )
    return late.groupBy(
        "source_file", F.trunc(col("loaded_at").cast("date"), "month").alias("month"), "first_loaded"
    ).agg(
        F.count(F.lit(1)).alias("n_late"),
        F.count_distinct("IM").alias("n_mechanisms"),
        F.array_sort(F.collect_set("sheet_row")).alias("sheet_rows"),
    )


def late_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded more than 30 days after their file's first load, so late corrections can be reviewed."""
    return late_rows(_sheet(spark, tables_dir))
