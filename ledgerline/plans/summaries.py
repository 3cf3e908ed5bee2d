"""Dashboard summaries and checks over the sheet and its long rows.

Every summary is a grouped aggregation with map-side partial aggregates,
so a mechanism or province holding a large share of the rows is combined
inside each task before the shuffle. Each reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline import tables
from ledgerline.functions.values import NATIONWIDE, exact_sum, fiscal_year_number, near
from ledgerline.operators.columns import col
from ledgerline.operators.joins import join_by
from ledgerline.operators.keys import count_by, count_groups, weighted_tally
from ledgerline.operators.reconcile import declared_groups
from ledgerline.plans.portfolio import long_amounts


def _sheet(spark, tables_dir):
    return tables.load(spark, tables_dir, tables.FUNDING_SHEET)


def _flag(level: str):
    return (col("Granularity") == F.lit(level)).cast("int")


def _named_province():
    return F.when(col("Province").isNotNull() & (col("Province") != F.lit(NATIONWIDE)), col("Province"))


def _any(cond):
    return F.max(F.coalesce(cond, F.lit(False)))


def mechanism_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of non-zero amounts and long-row count per mechanism and year label."""
    rows = long_amounts(_sheet(spark, tables_dir), keep=["IM"])
    return rows.groupBy("IM", "Fiscal_year").agg(
        exact_sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_rows")
    )


def province_year_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding, long rows and mechanisms per province, year label and level."""
    rows = long_amounts(_sheet(spark, tables_dir), keep=["IM", "Province", "Granularity"])
    return rows.groupBy("Province", "Fiscal_year", "Granularity").agg(
        exact_sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("IM").alias("n_mechanisms"),
    )


def sector_year_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding, long rows and mechanisms per sector and year label."""
    rows = long_amounts(_sheet(spark, tables_dir), keep=["IM", "Sector"])
    return rows.groupBy("Sector", "Fiscal_year").agg(
        exact_sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("IM").alias("n_mechanisms"),
    )


def partner_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per implementing partner: mechanisms, funding, provinces reached, nationwide reach."""
    rows = long_amounts(_sheet(spark, tables_dir), keep=["IM", "Partner", "Province", "Granularity"])
    return rows.groupBy("Partner").agg(
        F.count_distinct("IM").alias("n_mechanisms"),
        exact_sum("amount").alias("amount"),
        F.count_distinct(_named_province()).alias("n_provinces"),
        _any(_flag("Nationwide") == 1).alias("nationwide"),
    )


def mechanism_district_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mechanism: districts and provinces reached, and whether it is nationwide."""
    rows = long_amounts(_sheet(spark, tables_dir), keep=["IM", "Province", "KABKOT_ID", "Granularity"])
    rows = rows.filter(col("IM").isNotNull())
    return rows.groupBy("IM").agg(
        F.count_distinct(F.when(_flag("District") == 1, col("KABKOT_ID"))).alias("n_districts"),
        F.count_distinct(_named_province()).alias("n_provinces"),
        _any(_flag("Nationwide") == 1).alias("nationwide"),
    )


def mechanism_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mechanism: long rows, summed total, declared range and agreement counts."""
    groups = declared_groups(_sheet(spark, tables_dir))
    agrees = near("TEC", "total_amt")

    def rows_where(condition):
        return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))

    out = groups.groupBy("IM").agg(
        F.sum("n_rows").alias("n_rows"),
        F.max("total_amt").alias("total_amt"),
        F.min("TEC").alias("tec_min"),
        F.max("TEC").alias("tec_max"),
        rows_where(agrees).alias("n_agree"),
        rows_where(~agrees).alias("n_differ"),
        rows_where(agrees.isNull()).alias("n_unknown"),
    )
    status = (
        F.when((col("n_differ") == 0) & (col("n_agree") > 0), "agrees")
        .when((col("n_agree") == 0) & (col("n_differ") > 0), "differs")
        .when((col("n_agree") == 0) & (col("n_differ") == 0), "unknown")
        .otherwise("mixed")
    )
    return out.withColumn("status", status)


def mechanism_year_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mechanism: first and last funded fiscal year, funded years and places."""
    rows = long_amounts(_sheet(spark, tables_dir), keep=["IM", "Province", "District"])
    rows = rows.withColumn("year", fiscal_year_number(col("Fiscal_year")))
    return rows.groupBy("IM").agg(
        F.min("year").alias("first_fy"),
        F.max("year").alias("last_fy"),
        F.count_distinct("year").alias("n_years"),
        F.count_distinct(F.struct("Province", "District")).alias("n_places"),
    )


def granularity_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct level labels of the long rows, exact text, null included."""
    return long_amounts(_sheet(spark, tables_dir), keep=["Granularity"]).select("Granularity").distinct()


def district_amount_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of district-level amounts per province and district name (the legacy pivot check)."""
    rows = long_amounts(
        _sheet(spark, tables_dir), repair_district=False, drop_null_im=True,
        keep=["Province", "District", "Granularity"],
    )
    return weighted_tally(rows.filter(_flag("District") == 1), ["Province", "District"], "amount")


def top_districts_by_funding(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` district codes with the most district-level funding, with the layer's name.

    The top-k is taken by ``orderBy(...).limit(k)``, which Spark runs as a
    per-partition top-k followed by a merge of at most ``k`` rows per task.
    """
    rows = long_amounts(_sheet(spark, tables_dir), keep=["KABKOT_ID", "Granularity"])
    rows = rows.filter((_flag("District") == 1) & col("KABKOT_ID").isNotNull())
    per_code = rows.groupBy("KABKOT_ID").agg(exact_sum("amount").alias("amount"))
    top = per_code.orderBy(F.desc("amount"), F.asc("KABKOT_ID")).limit(k)
    layer = tables.load(spark, tables_dir, tables.DISTRICT_LAYER)
    names = layer.filter(col("KABKOT_ID").isNotNull()).groupBy("KABKOT_ID").agg(F.min("KABKOT").alias("KABKOT"))
    named = join_by(top, names, ["KABKOT_ID"], "left", null_safe=False)
    ranked = named.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("amount"), F.asc("KABKOT_ID"))).cast("int")
    )
    return ranked.select("rank", "KABKOT_ID", "KABKOT", "amount")


def tec_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mechanisms whose declared total differs between their sheet rows."""
    sheet = _sheet(spark, tables_dir).filter(col("IM").isNotNull())
    out = sheet.groupBy("IM").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(col("TEC").isNull()).alias("n_tec_null"),
        F.count_distinct("TEC").alias("n_distinct_tec"),
        F.min("TEC").alias("tec_min"),
        F.max("TEC").alias("tec_max"),
    )
    return out.filter(col("n_distinct_tec") > 1)


def start_date_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each start date occurs, to spot bare years and epoch values."""
    sheet = _sheet(spark, tables_dir).filter(col("IM").isNotNull() & col("StartDate").isNotNull())
    return count_by(sheet, ["StartDate"])


def place_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct (Province, District) pairs among rows with a mechanism, nulls included."""
    sheet = _sheet(spark, tables_dir).filter(col("IM").isNotNull())
    return count_groups(sheet, ["Province", "District"])


def mechanism_descriptor_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mechanisms whose name, partner or sector differs between their sheet rows.

    These descriptors should be fixed per mechanism; a mechanism carrying
    several splits partner and sector summaries between them.
    """
    sheet = _sheet(spark, tables_dir).filter(col("IM").isNotNull())
    out = sheet.groupBy("IM").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("Mechanism_Name").alias("n_names"),
        F.count_distinct("Partner").alias("n_partners"),
        F.count_distinct("Sector").alias("n_sectors"),
    )
    return out.filter((col("n_names") > 1) | (col("n_partners") > 1) | (col("n_sectors") > 1))
