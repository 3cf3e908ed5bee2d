"""Wide-to-long reshaping of fiscal-year columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerline.functions.values import is_present
from ledgerline.operators.columns import YEAR_PREFIX, col, year_columns

KEY_COLUMN = "Fiscal_year"
VALUE_COLUMN = "amount"


def unpivot_years(
    df: DataFrame,
    prefix: str = YEAR_PREFIX,
    keep: list[str] | None = None,
    key: str = KEY_COLUMN,
    value: str = VALUE_COLUMN,
) -> DataFrame:
    """One row per input row and year column; nulls, zeros and NaN are kept.

    The other columns (or only ``keep``, to prune early) come first in
    their order, then ``key`` holding the column name verbatim and
    ``value`` the cell cast to double. Plans as a single Expand.
    """
    years = year_columns(df, prefix)
    ids = [c for c in df.columns if c not in years] if keep is None else list(keep)
    typed = df.select(*[col(c) for c in ids], *[col(y).cast(DoubleType()).alias(y) for y in years])
    return typed.unpivot([col(c) for c in ids], [col(y) for y in years], key, value)


def drop_empty_amounts(df: DataFrame, value: str = VALUE_COLUMN) -> DataFrame:
    """Drop null, NaN and zero amounts; negative amounts stay."""
    v = col(value)
    return df.filter(is_present(v) & (v != F.lit(0.0)))


def long_rows(
    df: DataFrame, prefix: str = YEAR_PREFIX, keep: list[str] | None = None
) -> DataFrame:
    """Unpivot and keep only the non-empty amounts."""
    return drop_empty_amounts(unpivot_years(df, prefix, keep))


def row_amount_sum(df: DataFrame, prefix: str = YEAR_PREFIX, exact_scale: int | None = None) -> F.Column:
    """Sum across a row's year columns of the present values (0 when none).

    With ``exact_scale`` the values are added as decimals with that many
    places, so the sum is exact and independent of evaluation order.
    """
    kind = "double" if exact_scale is None else f"decimal(38,{exact_scale})"
    zero = F.lit(0).cast(kind)
    terms = [F.when(is_present(col(y)), col(y).cast(kind)).otherwise(zero) for y in year_columns(df, prefix)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
