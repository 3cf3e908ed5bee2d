"""Approximate summaries within their bounds, inference quality on held-out rows, anomaly scoring."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.anomaly import score_amounts
from ledgerline.operators.sketches import heavy_hitters
from ledgerline.plans import analytics


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_approx_quantiles_rank_error(spark, tables):
    got = {r["column"]: r for r in analytics.approx_amount_quantiles(spark, tables).collect()}
    sheet = spark.read.parquet(f"{tables}/funding_sheet.parquet")
    for column, row in got.items():
        values = sorted(r[0] for r in sheet.select(column).collect() if r[0] is not None and r[0] == r[0])
        n = len(values)
        assert row["n"] == n
        for name, p in [("p05", .05), ("p10", .1), ("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9), ("p95", .95)]:
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{column} {name} is not an input value"
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_places_error(spark, tables):
    got = {r["Province"]: r for r in analytics.approx_distinct_places(spark, tables).collect()}
    exact = spark.read.parquet(f"{tables}/funding_sheet.parquet").filter(F.col("Province").isNotNull()).groupBy(
        "Province").agg(F.count("*").alias("n"), F.count_distinct("IM").alias("m"), F.count_distinct("KABKOT_ID").alias("d"))
    for r in exact.collect():
        g = got[r["Province"]]
        assert g["n_rows"] == r["n"]
        assert abs(g["approx_mechanisms"] - r["m"]) <= max(2, 0.05 * r["m"])
        assert abs(g["approx_districts"] - r["d"]) <= max(2, 0.05 * r["d"])


def test_heavy_hitters_bounds_on_skewed_keys(spark):
    """One key holds a third of the rows; many keys sit near the 1% threshold."""
    n = 60_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 100 < 2, F.lit(2))
        .otherwise(F.col("id") % 997 + 10).cast("long").alias("code")
    ).repartition(7)
    exact = {r["code"]: r["count"] for r in df.groupBy("code").count().collect()}
    got = {r["code"]: r["n_est"] for r in heavy_hitters(df, "code", 0.01, 0.001).collect()}
    for code, count in exact.items():
        if count >= 0.01 * n:
            assert code in got
        if code in got:
            assert count >= 0.009 * n and abs(got[code] - count) <= 0.001 * n


def test_approx_top_districts_against_exact(spark, tables):
    got = {r["KABKOT_ID"]: r["n_est"] for r in analytics.approx_top_districts(spark, tables).collect()}
    long = analytics.long_amounts(spark.read.parquet(f"{tables}/funding_sheet.parquet"), keep=["KABKOT_ID", "Granularity"])
    long = long.filter((F.col("Granularity") == "District") & F.col("KABKOT_ID").isNotNull())
    total = long.count()
    for r in long.groupBy("KABKOT_ID").count().collect():
        if r["count"] >= 0.01 * total:
            assert abs(got[r["KABKOT_ID"]] - r["count"]) <= 0.001 * total
    assert all(c >= 0.009 * total for c in got.values())


def held_out_accuracy(df):
    held = df.filter(F.col("label").isNotNull() & (F.col("sheet_row") % 5 == 0))
    return held.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0], held.count()


def test_granularity_inference_quality(spark, tables):
    out = analytics.granularity_inference(spark, tables)
    acc, n = held_out_accuracy(out)
    assert n > 0 and acc >= 0.97
    assert out.filter(~F.col("predicted").isin("District", "Provincial", "Nationwide")).count() == 0


def test_district_code_inference_quality(spark, tables):
    out = analytics.district_code_inference(spark, tables)
    acc, n = held_out_accuracy(out)
    assert n > 0 and acc >= 0.95
    codes = spark.read.parquet(f"{tables}/district_layer.parquet").select(F.col("KABKOT_ID").alias("predicted"))
    assert out.join(codes, "predicted", "left_anti").count() == 0


def test_alias_clusters_are_components(spark, tables):
    out = analytics.alias_clusters(spark, tables)
    codes = out.filter(F.col("node_type") == "code")
    assert codes.filter(F.col("cluster") > F.col("code")).count() == 0
    sizes = out.groupBy("cluster").agg(F.count("*").alias("n"), F.first("cluster_size").alias("s"))
    assert sizes.filter(F.col("n") != F.col("s")).count() == 0


def test_anomaly_scores_flag_planted_faults(spark):
    rows = [("IM1", f"FY{13 + i}", 1000.0 + 10 * i, 9000.0, "S", "P", "f", i, None) for i in range(8)]
    rows += [("IM1", "FY21", 1_000_000.0, 9000.0, "S", "P", "f", 20, None),   # a thousand times too large
             ("IM2", "FY15", 500.0, 1500.0, "S", "P", "f", 21, None),
             ("IM2", "FY16", 1500.0, 1500.0, "S", "P", "f", 22, None)]      # the declared total in a year column
    # Made-up amounts for the test.
    df = spark.createDataFrame(rows, "IM string, Fiscal_year string, amount double, TEC double, Sector string, "
                                     "Province string, source_file string, sheet_row bigint, loaded_at timestamp_ntz")
    scored = {r["sheet_row"]: r for r in score_amounts(df).collect()}
    assert scored[20]["reason"] == "unit" and scored[20]["score"] > 3.5
    assert scored[22]["reason"] == "total"
    assert all(scored[i]["reason"] is None for i in range(8))
