"""Picks the rows of a large table that have listed ids, without moving the other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 24  # bits, so that at most 262,144 words of 64 bits are broadcast


def _place(column: str):
    return F.pmod(F.xxhash64(column), F.lit(PLACES))


def _matched(df: DataFrame, column: str, ids: DataFrame, how: str) -> DataFrame:
    marks = (
        ids.select(_place(ids.columns[0]).alias("place"))
        .groupBy(F.expr("place div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
    )
    place = _place(f"rows.{column}")
    return df.alias("rows").join(
        F.broadcast(marks.alias("marks")),
        (F.floor(place / 64) == F.col("marks.word")) & (F.getbit("marks.bits", place % 64) == 1),
        how,
    )


def maybe_listed(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """All rows of ``df`` whose ``column`` is in ``ids`` (one column of the same type), and few others.

    The ids are marked in a bitmap of fixed size, which every task gets. Some
    other rows share a mark, the more the more ids there are, so an exact join
    has to follow. It then shuffles little besides the rows it keeps.
    """
    return _matched(df, column, ids, "left_semi")


def surely_unlisted(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` that ``maybe_listed`` leaves out."""
    return _matched(df, column, ids, "left_anti")
