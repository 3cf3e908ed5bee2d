"""Streaming jobs run to completion over a folder of tables.

Each job streams its source table (all files available now), writes its
state and output under a fresh folder of the run, stops, and returns the
resulting table. Pointing the same job at a growing folder with a
long-running trigger gives the continuous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.session import run_folder
from ledgerline.streaming import sheets, workbooks


def table_source(tables_dir: str, name: str) -> str:
    """A stream source naming exactly one table file (file sources need a folder or a pattern)."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _sheet_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = tables.load(spark, tables_dir, tables.FUNDING_SHEET).schema
    return sheets.sheet_stream(spark, table_source(tables_dir, tables.FUNDING_SHEET), schema)


def streaming_long_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows appended exactly once per distinct streamed sheet row."""
    folder = run_folder(spark, "streaming_long_append")
    sheets.start_long_append(_sheet_stream(spark, tables_dir), f"{folder}/long", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/long")


def streaming_mechanism_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-mechanism running totals and declared-total agreement over the streamed sheet."""
    folder = run_folder(spark, "streaming_mechanism_totals")
    sheets.start_mechanism_totals(_sheet_stream(spark, tables_dir), f"{folder}/updates", f"{folder}/checkpoint")
    return sheets.mechanism_totals_table(spark, f"{folder}/updates")


def load_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and late rows per month of load time over the streamed sheet."""
    folder = run_folder(spark, "load_volume_by_month")
    sheets.start_load_volume(_sheet_stream(spark, tables_dir), f"{folder}/loads", f"{folder}/checkpoint")
    return sheets.load_volume_table(spark, f"{folder}/loads")


def incremental_workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current workbook table kept by streaming the delivery listing."""
    folder = run_folder(spark, "incremental_workbook_ingest")
    schema = tables.load(spark, tables_dir, tables.WORKBOOK_FILES).schema
    stream = spark.readStream.schema(schema).parquet(table_source(tables_dir, tables.WORKBOOK_FILES))
    workbooks.start_incremental_ingest(stream, f"{folder}/store", f"{folder}/checkpoint")
    return workbooks.current_table(spark, f"{folder}/store")
