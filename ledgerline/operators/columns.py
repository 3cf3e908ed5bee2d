"""Column selection by name: year columns, prefixes and reordering.

Spark resolves column names case-insensitively by default while sheet
headers are case-sensitive, and headers may hold spaces, dots or
backticks; ``quoted`` makes every name safe to pass to ``F.col``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR_PREFIX = "FY"


class NoYearColumnsError(ValueError):
    """Raised when a wide table has no fiscal-year column to reshape."""


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    return F.col(quoted(name))


def select_by_prefix(df: DataFrame, prefix: str = YEAR_PREFIX) -> list[str]:
    """Names of the columns starting with ``prefix``, case ignored, in schema order."""
    p = prefix.lower()
    return [c for c in df.columns if c.lower().startswith(p)]


def year_columns(df: DataFrame, prefix: str = YEAR_PREFIX) -> list[str]:
    """The fiscal-year amount columns; raises when there is none."""
    found = select_by_prefix(df, prefix)
    if not found:
        raise NoYearColumnsError(
            f"no column name starts with {prefix!r} (case ignored); columns are {df.columns}"
        )
    return found


def year_column_table(df: DataFrame, prefix: str = YEAR_PREFIX) -> DataFrame:
    """The year columns of ``df`` as a table ``(column, position)``, position 1-based."""
    found = set(year_columns(df, prefix))
    rows = [(c, i + 1) for i, c in enumerate(df.columns) if c in found]
    return df.sparkSession.createDataFrame(rows, "column string, position int")


def move_to_front(df: DataFrame, front: list[str]) -> DataFrame:
    """Named columns first, the rest in their old order."""
    rest = [c for c in df.columns if c not in front]
    return df.select(*[col(c) for c in front + rest])


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(*[col(c) for c in names])
