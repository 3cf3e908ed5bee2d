"""Laws of the reshaping and reconciliation operators on generated sheets."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.values import level_flags
from ledgerline.operators.reconcile import add_reconciliation, group_total
from ledgerline.operators.reshape import long_rows, unpivot_years
from ledgerline.plans.portfolio import cuts_of

amounts = st.one_of(st.none(), st.just(0.0), st.just(float("nan")),
                    st.integers(-10_000, 10_000).map(lambda v: v / 100))
rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", None]), st.sampled_from(["District", "Provincial", "Nationwide", "x", None]),
              st.one_of(st.none(), st.integers(0, 500).map(float)), amounts, amounts, amounts),
    max_size=30,
)
SCHEMA = "IM string, Granularity string, TEC double, FY15 double, FY16 double, fy17 double"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def sheet(spark, data):
    return spark.createDataFrame([(*r, i) for i, r in enumerate(data)], SCHEMA + ", sheet_row bigint")


def present_sum(values):
    return sum(v for v in values if v is not None and v == v)


@SETTINGS
@given(data=rows)
def test_unpivot_keeps_the_sum(spark, data):
    df = sheet(spark, data)
    long = unpivot_years(df)
    assert long.count() == 3 * len(data)
    got = long.filter(~F.isnan("amount")).agg(F.sum("amount")).first()[0] or 0.0
    assert abs(got - present_sum(v for r in data for v in r[3:])) < 1e-6


@SETTINGS
@given(data=rows)
def test_cuts_partition_the_long_table(spark, data):
    long = add_reconciliation(group_total(long_rows(sheet(spark, data)), salt_by=["sheet_row", "Fiscal_year"]))
    long = long.withColumns(level_flags(F.col("Granularity")))
    cuts = {k: v.count() for k, v in cuts_of(long).items()}
    unclassified = long.filter(~F.coalesce(F.col("Granularity").isin("District", "Provincial", "Nationwide"), F.lit(False)))
    assert cuts["dist"] + cuts["prov"] + cuts["natl"] + unclassified.count() == cuts["all"]


@SETTINGS
@given(data=rows, parts=st.integers(1, 7))
def test_totals_do_not_depend_on_partitioning(spark, data, parts):
    base = long_rows(sheet(spark, data))
    a = group_total(base, salt_by=["sheet_row", "Fiscal_year"]).select("sheet_row", "Fiscal_year", "total_amt")
    b = group_total(base.repartition(parts), salt_by=["sheet_row", "Fiscal_year"]).select(
        "sheet_row", "Fiscal_year", "total_amt")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
