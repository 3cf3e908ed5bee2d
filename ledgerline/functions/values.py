"""Scalar expressions: missing values, tolerance checks, level flags, names.

All of these build JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# The junk district value found in the sheets: a lone backtick.
BAD_DISTRICT = "`"
# Province marker of rows that cover the whole country.
NATIONWIDE = "NATIONWIDE"
# Geographic level labels and the flag column each one sets, in output order.
LEVELS = (("prov", "Provincial"), ("dist", "District"), ("national", "Nationwide"))
# Declared and summed totals agree when they are closer than this.
DEFAULT_TOLERANCE = 2.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, data_type=None) -> Column:
    """Null, or NaN for floating-point columns."""
    c = _col(c)
    if data_type is None or isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(c: Column | str, data_type=None) -> Column:
    return ~is_missing(c, data_type)


def sentinel_to_null(c: Column | str, bad: str = BAD_DISTRICT) -> Column:
    """Replace one junk value by null; other values, nulls included, pass."""
    return F.nullif(_col(c), F.lit(bad))


def near(x: Column | str, y: Column | str, tol: float = DEFAULT_TOLERANCE) -> Column:
    """True when ``|x - y| < tol``; a gap of exactly ``tol`` is not near. Null if either is."""
    return F.abs(_col(x) - _col(y)) < F.lit(tol)


def reconcile_flag(
    declared: Column | str, summed: Column | str, tol: float = DEFAULT_TOLERANCE
) -> Column:
    """1 when the declared total agrees with the summed one, 0 when not, null when unknown."""
    return near(declared, summed, tol).cast("int")


# Decimal places kept when money is summed exactly.
EXACT_SCALE = 6


def decimal_sum(c: Column | str, scale: int = EXACT_SCALE) -> Column:
    """Exact sum of a double column as a decimal with ``scale`` places.

    Decimal addition is associative, so the result does not depend on how
    rows are partitioned or in which order partial sums are combined.
    """
    return F.sum(_col(c).cast(f"decimal(38,{scale})"))


def exact_sum(c: Column | str, scale: int = EXACT_SCALE) -> Column:
    """``decimal_sum`` rounded once to double."""
    return decimal_sum(c, scale).cast("double")


def exact_mean(c: Column | str, scale: int = EXACT_SCALE) -> Column:
    """Mean of the present values as the exact sum divided by their count."""
    return exact_sum(c, scale) / F.count(_col(c))


def most_frequent(value: Column, count: Column | str) -> Column:
    """Over value counts: the value with the greatest count, the least if several tie; nulls don't take part."""
    return F.min(F.when(value.isNotNull(), F.struct((-_col(count)).alias("n"), value.alias("value"))))["value"]


def level_flags(granularity: Column | str, levels=LEVELS) -> dict[str, Column]:
    """One 0/1 indicator per level label, exact text; null where the label is null."""
    g = _col(granularity)
    return {name: (g == F.lit(label)).cast("int") for name, label in levels}


def normalize_name(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space and upper-case."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def fiscal_year_number(label: Column | str, century: int = 2000) -> Column:
    """Year of a fiscal-year label such as ``FY15`` or ``fy21`` (2015, 2021)."""
    digits = F.regexp_extract(_col(label), r"^[Ff][Yy](\d+)", 1)
    return (F.lit(century) + digits.try_cast("int")).cast("int")
