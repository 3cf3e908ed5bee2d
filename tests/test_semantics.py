"""Semantics of the operators on small made-up tables: missing values, joins, names, empty input."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.values import near, reconcile_flag
from ledgerline.operators.columns import NoYearColumnsError, move_to_front, year_columns
from ledgerline.operators.joins import attach_small, join_by
from ledgerline.operators.reconcile import group_total
from ledgerline.operators.reshape import drop_empty_amounts, long_rows, unpivot_years


def test_nan_zero_and_null_amounts_are_dropped_negatives_kept(spark):
    df = spark.createDataFrame([("a", float("nan")), ("b", 0.0), ("c", None), ("d", -1.5), ("e", 2.0)], "k string, amount double")
    assert sorted(r["k"] for r in drop_empty_amounts(df).collect()) == ["d", "e"]


def test_year_columns_any_case_in_schema_order(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 4.0)], "Fiscal int, FY15 double, fy19 double, `FY 20.x` double")
    assert year_columns(df) == ["FY15", "fy19", "FY 20.x"]
    long = unpivot_years(df)
    assert long.columns == ["Fiscal", "Fiscal_year", "amount"]
    assert sorted(r["Fiscal_year"] for r in long.collect()) == ["FY 20.x", "FY15", "fy19"]


def test_no_year_column_fails_clearly(spark):
    df = spark.createDataFrame([(1, "x")], "a int, Fiscal string")
    with pytest.raises(NoYearColumnsError, match="FY"):
        unpivot_years(df)


def test_unpivot_keeps_nulls_and_casts(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", None, float("nan"))], "id string, FY15 int, FY16 double")
    rows = unpivot_years(df).collect()
    assert len(rows) == 4 and all(isinstance(r["amount"], (float, type(None))) for r in rows)


def test_empty_input(spark):
    df = spark.createDataFrame([], "IM string, TEC double, FY15 double, source_file string, sheet_row bigint")
    rows = long_rows(df)
    assert rows.count() == 0 and group_total(rows).count() == 0


def test_near_is_strict_and_null_propagates(spark):
    df = spark.createDataFrame([(102.0, 100.0), (101.5, 100.0), (None, 100.0), (4.1, 2.1)], "a double, b double")
    got = [r[0] for r in df.select(reconcile_flag("a", "b")).collect()]
    assert got == [0, 1, None, 1]
    assert df.select(near("a", "b", 2.0)).collect()[0][0] is False


def test_joins_match_null_keys_and_suffix_clashes(spark):
    left = spark.createDataFrame([(None, "x", 1), ("A", "y", 2)], "k string, v string, n int")
    right = spark.createDataFrame([(None, "p", 10), ("A", "q", 20), ("A", "r", 30)], "k string, v string, m int")
    out = join_by(left, right, ["k"], "left")
    assert out.columns == ["k", "v_x", "n", "v_y", "m"]
    assert out.count() == 3  # A matches twice, null matches null
    strict = join_by(left, right, ["k"], "left", null_safe=False)
    assert strict.filter(F.col("k").isNull()).first()["m"] is None


def test_full_and_right_join_keys(spark):
    left = spark.createDataFrame([("A", 1), ("B", 2)], "District string, n int")
    right = spark.createDataFrame([("B", 20), ("C", 30)], "KABKOT string, m int")
    full = {r["District"]: (r["n"], r["m"]) for r in join_by(left, right, [("District", "KABKOT")], "full").collect()}
    assert full == {"A": (1, None), "B": (2, 20), "C": (None, 30)}
    right_join = join_by(right, left, [("KABKOT", "District")], "right").collect()
    assert sorted(r["KABKOT"] for r in right_join) == ["A", "B"]


def test_anti_join_keeps_null_when_other_side_has_none(spark):
    left = spark.createDataFrame([(None, 1), ("A", 2)], "k string, n int")
    right = spark.createDataFrame([("A",)], "k string")
    assert [r["k"] for r in join_by(left, right, ["k"], "left_anti").collect()] == [None]


def test_salted_fallback_equals_broadcast(spark):
    """The salted join used for large summaries gives the same rows as the broadcast path."""
    big = spark.range(2000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 17).cast("string")).alias("IM"),
        F.col("id").alias("sheet_row"), (F.col("id") % 7).cast("double").alias("amount"))
    small = big.groupBy("IM").agg(F.sum("amount").alias("total"))
    spark.conf.set("spark.ledgerline.broadcastMaxBytes", "1")
    try:
        salted = attach_small(big, small, ["IM"], salt_by=["sheet_row"]).collect()
    finally:
        spark.conf.unset("spark.ledgerline.broadcastMaxBytes")
    plain = attach_small(big, small, ["IM"], salt_by=["sheet_row"]).collect()
    assert sorted(map(tuple, salted), key=str) == sorted(map(tuple, plain), key=str)
    assert len(salted) == 2000


def test_names_with_spaces_dots_and_case(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` int, `c d` int, Region int")
    assert move_to_front(df, ["c d"]).columns == ["c d", "a.b", "Region"]


def test_group_mean_can_propagate_missing(spark):
    from ledgerline.operators.reconcile import group_mean

    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("b", 4.0)], "k string, x double")
    skip = {r["k"]: r["m"] for r in df.groupBy("k").agg(group_mean(F.col("x")).alias("m")).collect()}
    keep = {r["k"]: r["m"] for r in df.groupBy("k").agg(group_mean(F.col("x"), False).alias("m")).collect()}
    assert skip == {"a": 1.0, "b": 3.0} and keep == {"a": None, "b": 3.0}
