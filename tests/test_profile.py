"""Column profiles against plain counting over small random tables."""

import datetime as dt
import random
from collections import Counter

import pytest

from ledgerline.operators import profile

SCHEMA = "n long, d double, t string, w timestamp_ntz, rare string, none string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    day = dt.datetime(2020, 1, 1)
    return [
        (
            rng.choice([None, rng.randint(-(2**60), 2**60), 7]),
            rng.choice([None, float("nan"), 0.0, -0.0, rng.random() - 0.5]),
            rng.choice([None, "", "é" * rng.randint(1, 3), "long text " * 300 + str(rng.random())]),
            day + dt.timedelta(seconds=rng.randint(0, 400)),
            "only" if i == 17 else None,
            None,
        )
        for i in range(2000)
    ]


def present(rows, i):
    return [r[i] for r in rows if r[i] is not None and r[i] == r[i]]


def test_column_profile_counts(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r["column"]: (r["n_present"], r["n_missing"], r["n_distinct"]) for r in profile.column_profile(table).collect()}
    cells = {name: present(rows, i) for i, name in enumerate(table.columns)}
    assert got == {name: (len(v), len(rows) - len(v), len(set(v))) for name, v in cells.items()}


@pytest.mark.parametrize("sampled_rows", [1, 50, 10_000])
def test_extremes_do_not_depend_on_the_sampled_rows(spark, rows, sampled_rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = profile.value_extremes(table, k=3, sampled_rows=sampled_rows).collect()
    want = set()
    for i, name in enumerate(table.columns):
        counts = Counter(present(rows, i))
        for side, order in (("lowest", sorted(counts)), ("highest", sorted(counts, reverse=True))):
            for rank, value in enumerate(order[:3], start=1):
                if isinstance(value, dt.datetime):
                    shown = (None, value.strftime("%Y-%m-%d %H:%M:%S.%f"))
                else:
                    shown = (None, value) if isinstance(value, str) else (float(value), None)
                want.add((name, side, rank, *shown, counts[value]))
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_long_texts_between_the_bounds_are_not_counted(spark):
    table = spark.range(5000).selectExpr("format_string('%05d', id) || repeat('x', 500) AS t")
    bounds = profile._extreme_bounds(table, k=5, sampled_rows=500)
    assert profile.value_counts(table, bounds).count() < 500
