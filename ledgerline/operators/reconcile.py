"""Reconciliation of yearly amounts against declared totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.values import (
    DEFAULT_TOLERANCE, EXACT_SCALE, decimal_sum, exact_mean, exact_sum, is_present, near,
    reconcile_flag,
)
from ledgerline.operators.columns import col, year_columns
from ledgerline.operators.joins import DEFAULT_SALT_BUCKETS, attach_small, join_by
from ledgerline.operators.reshape import row_amount_sum


def group_total(
    df: DataFrame,
    key: str = "IM",
    value: str = "amount",
    out: str = "total_amt",
    salt_by: Sequence[str] = ("source_file", "sheet_row", "loaded_at", "Fiscal_year"),
    scale: int = 6,
) -> DataFrame:
    """Put the group's total of ``value`` on each of its rows; null keys form one group.

    Computed as a partial (map-side) aggregation joined back to the rows,
    instead of a window over ``key``: a mechanism holding a large share of
    all rows would otherwise land in a single window task. A group whose
    values are all missing totals 0.

    The sum is exact: values are added as decimals with ``scale`` places and
    the total is rounded once to double, so it does not depend on the order
    in which partitions are combined, and agreement within the tolerance
    comes out the same on every run and partitioning.
    """
    totals = key_totals(df, key, value, out, scale)
    salt = [c for c in salt_by if c in df.columns] or [value]
    return attach_small(df, totals, [key], salt_by=salt)


def key_totals(df: DataFrame, key: str = "IM", value: str = "amount", out: str = "total_amt", scale: int = 6) -> DataFrame:
    """One row per key with the exact sum of ``value`` (0 when all are missing)."""
    return df.groupBy(col(key)).agg(F.coalesce(exact_sum(col(value), scale), F.lit(0.0)).alias(out))


def declared_groups(sheet: DataFrame, key: str = "IM", declared: str = "TEC", out: str = "total_amt") -> DataFrame:
    """Non-empty yearly amounts of a wide sheet counted per key and declared total, with the key's summed total.

    Gives reports what they need of ``group_total`` without reshaping the
    sheet or bringing totals back to its rows: amounts of one key and
    declared total (``n_rows`` of them) agree or differ together. Keys
    without amounts are left out. Keys with many declared totals are salted.
    """
    present = [F.when(is_present(col(y)) & (col(y) != 0), 1).otherwise(0) for y in year_columns(sheet)]
    rows = sheet.select(
        col(key), col(declared), sum(present).alias("n"), row_amount_sum(sheet, exact_scale=EXACT_SCALE).alias("amount")
    )
    groups = rows.groupBy(col(key), col(declared)).agg(F.sum("n").alias("n_rows"), F.sum("amount").alias("part"))
    # The sum is never null. Asking for it keeps both sums in both uses of the table, so that Spark computes it once.
    groups = groups.filter((F.col("n_rows") > 0) & F.col("part").isNotNull())
    totals = groups.groupBy(col(key)).agg(F.sum("part").cast("double").alias(out))
    salts = F.sequence(F.lit(0), F.lit(DEFAULT_SALT_BUCKETS - 1))
    totals = totals.withColumn("salt", F.explode(salts))
    salt = F.pmod(F.xxhash64(col(declared)), F.lit(DEFAULT_SALT_BUCKETS)).cast("int")
    return join_by(groups.withColumn("salt", salt), totals, [key, "salt"], "inner").drop("salt", "part")


def declared_discrepancies(
    sheet: DataFrame, key: str = "IM", declared: str = "TEC", tol: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """What ``discrepancies`` reports of a long table, straight from its wide sheet."""
    # Unknown declared totals pass as agreeing here. A null-rejecting condition would reach one use of
    # the grouped rows and cost a second scan.
    agrees = F.coalesce(near(col(declared), col("total_amt"), tol), F.lit(True))
    bad = declared_groups(sheet, key, declared).filter(~agrees)

    def mean(c):
        money = col(c).cast(f"decimal(38,{EXACT_SCALE})")
        return F.sum(money * F.col("n_rows")).cast("double") / F.sum("n_rows")

    report = bad.groupBy(col(key)).agg(mean(declared).alias(declared), mean("total_amt").alias("FY_amount"))
    report = report.withColumn("diff", col(declared) - F.col("FY_amount"))
    return report.orderBy(F.desc_nulls_last("diff"), F.asc_nulls_last(key))


def discrepancy_causes(
    sheet: DataFrame, key: str = "IM", declared: str = "TEC", tol: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Why a key's amounts miss its declared total: repeated rows, totals declared per row, or varying totals.

    Equal rows are told by a 128-bit digest of all columns, so only keys,
    digests and sums are shuffled. Since declared totals agree with a sum
    exactly when the least and the greatest do, one grouping of the distinct
    rows settles everything.
    """
    columns = [col(c) for c in sheet.columns]
    # Hashing passes over nulls; their places are hashed as well.
    cells = [*columns, *[c.isNull() for c in columns]]
    total = row_amount_sum(sheet, exact_scale=EXACT_SCALE)
    filled = F.greatest(*[F.coalesce(is_present(col(y)) & (col(y) != 0), F.lit(False)) for y in year_columns(sheet)])
    stated = F.when(is_present(col(declared)), col(declared).cast("double"))
    rows = sheet.filter(filled).select(
        col(key), F.xxhash64(*cells).alias("h1"), F.xxhash64(F.lit(1), *cells).alias("h2"),
        stated.alias("declared"), total.alias("total"),
    )
    distinct = rows.groupBy(col(key), "h1", "h2", "declared", "total").agg(F.count("*").alias("copies"))

    def within(a, b):
        return F.abs(F.col(a) - F.col(b)) < tol

    own_total = F.abs(F.col("declared") - F.col("total").cast("double")) < tol
    keys = distinct.groupBy(col(key)).agg(
        F.sum(F.col("total") * F.col("copies")).cast("double").alias("total_amt"),
        F.sum("total").cast("double").alias("total_once"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.min("declared").alias("tec_min"),
        F.max("declared").alias("tec_max"),
        F.min(own_total).alias("row_totals"),
    )
    cause = (
        F.when(within("tec_min", "total_once") & within("tec_max", "total_once"), "repeats")
        .when(F.col("row_totals"), "row_totals")
        .when(F.col("tec_min") < F.col("tec_max"), "varying")
        .otherwise("other")
    )
    differs = ~(within("tec_min", "total_amt") & within("tec_max", "total_amt"))
    return keys.filter(differs).select(
        col(key), cause.alias("cause"), "total_amt", "total_once", "n_repeats", "tec_min", "tec_max"
    )


def add_reconciliation(
    df: DataFrame,
    declared: str = "TEC",
    summed: str = "total_amt",
    out: str = "TEC_diff",
    tol: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Add ``TEC_diff``: 1 when the declared total is within ``tol`` of the sum."""
    return df.withColumn(out, reconcile_flag(col(declared), col(summed), tol))


def group_mean(c, skip_nulls: bool = True):
    """Exact mean of ``c`` in a group; with ``skip_nulls=False``, null when any value is null."""
    mean = exact_mean(c)
    return mean if skip_nulls else F.when(F.count(c) == F.count(F.lit(1)), mean)


def discrepancies(
    df: DataFrame,
    key: str = "IM",
    declared: str = "TEC",
    summed: str = "total_amt",
    flag: str = "TEC_diff",
    skip_nulls: bool = True,
) -> DataFrame:
    """Per key, the mean declared and summed totals over rows that disagree, and their gap.

    Rows weigh equally, so a mechanism's declared totals weigh by its
    number of long rows. With ``skip_nulls=False`` a mean over a group with
    any missing value is missing. The result is ordered by the gap, largest
    first.
    """
    bad = df.select(col(key), col(declared), col(summed), col(flag)).filter(col(flag) == 0)
    report = bad.groupBy(col(key)).agg(
        group_mean(col(declared), skip_nulls).alias(declared), group_mean(col(summed), skip_nulls).alias("FY_amount")
    )
    report = report.withColumn("diff", col(declared) - F.col("FY_amount"))
    return report.orderBy(F.desc_nulls_last("diff"), F.asc_nulls_last(key))
