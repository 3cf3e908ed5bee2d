"""Profiles of the wide funding sheet, run before any cleaning decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.operators import profile


def _sheet(spark, tables_dir):
    return tables.load(spark, tables_dir, tables.FUNDING_SHEET)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, position, present, missing and distinct counts of every sheet column."""
    return profile.column_profile(_sheet(spark, tables_dir))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, quantiles, Gini mean difference and information index of every numeric column."""
    return profile.numeric_profile(_sheet(spark, tables_dir))


def value_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five lowest and five highest distinct values of every sheet column, with frequencies."""
    return profile.value_extremes(_sheet(spark, tables_dir))


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full frequency table of every sheet column with at most 20 distinct values."""
    return profile.value_frequencies(_sheet(spark, tables_dir))
