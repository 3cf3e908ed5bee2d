"""Intermediate tables of multi-step jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import run_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return the written table.

    The result has no lineage, so lost executors never cause it to be
    computed again, and readers get column pruning.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
