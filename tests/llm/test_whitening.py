"""Whitened embeddings against numpy, and damaged or degenerate tables."""

import numpy as np

from ledgerline.llm import whitening

SCHEMA = "vec_id long, component string, v array<double>"


def test_projections_equal_numpy(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 6)) * 50 + 100_000
    x = np.floor(mixed).astype("int64")
    x[500:1500] = x[0]  # one very common vector
    table = spark.createDataFrame([(i, r) for i, r in enumerate(x.tolist())], "vec_id long, x array<long>")
    got = whitening.whiten(table.repartition(7), "x", components=4).toPandas()
    assert len(got) == 4 * len(x)

    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    variances, axes = variances[::-1], axes[:, ::-1]
    want = centred @ axes[:, :4] / np.sqrt(variances[:4])
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((wide * want).sum(axis=0))
    np.testing.assert_allclose(wide * signs, want, atol=1e-9)
    shares = got.groupby("component")["explained"].agg(["min", "max"]).to_numpy()
    np.testing.assert_allclose(shares, np.stack([variances[:4] / variances.sum()] * 2, axis=1))
    assert got["identity_error"].max() < 1e-9


def test_damaged_vectors_are_dropped(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, "a", [1.0, 2.0]), (0, "a", [1.0, 2.0]), (1, None, [3.0, 5.0])]
    bad = [None, [], [None, 1.0], [nan, 1.0], [1.0, -inf], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame(rows + [(9, "b", v) for v in bad], SCHEMA)
    kept = whitening.finite_vectors(table, "v")
    assert sorted(r["vec_id"] for r in kept.collect()) == [0, 0, 1]
    assert whitening.finite_vectors(table.limit(0), "v").count() == 0


def test_only_components_with_variance(spark):
    rows = [(i, "kept", [float(i), 2.0 * i, 7.0]) for i in range(5)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = whitening.whiten(table, "v").collect()
    assert [r["component"] for r in got] == [1] * 5 and abs(got[0]["explained"] - 1) < 1e-12
    for few in (table.limit(1), table.limit(0)):
        empty = whitening.whiten(few, "v")
        assert empty.count() == 0 and empty.columns == whitening.whiten(table, "v").columns
