"""One-pass approximate summaries with stated error bounds.

* Quantiles: Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
  sketch); with accuracy ``a`` every reported value is an input value
  whose rank is within ``n / a`` of the requested rank.
* Distinct counts: ``approx_count_distinct`` (HyperLogLog++), relative
  standard deviation ``rsd``.
* Heavy hitters: a Misra-Gries summary with ``k`` counters per partition,
  merged by adding counters. Each estimate undercounts by at most
  ``N / (k + 1)``, so with ``k + 1 >= 1 / error`` every key above the
  threshold is found and no key below ``threshold - error`` is reported.
"""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.columns import col
from ledgerline.session import reliable_checkpoint


def approx_quantiles(df: DataFrame, columns: list[str], probs, names, accuracy: int = 10000) -> DataFrame:
    """Per column: exact count of present values and approximate quantiles, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.when(col(c).isNotNull() & ~F.isnan(col(c)), col(c).cast("double"))
        aggs.append(F.count(x).alias(f"n{i}"))
        aggs.append(F.percentile_approx(x, list(probs), accuracy).alias(f"q{i}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column"), F.col(f"n{i}").alias("n"),
            *[F.when(F.col(f"n{i}") > 0, F.col(f"q{i}")[j]).alias(name) for j, name in enumerate(names)],
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_distinct(df: DataFrame, key: str, targets: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """Per ``key``: exact row count and approximate distinct counts of each target column."""
    return df.groupBy(col(key)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.approx_count_distinct(col(src), rsd).alias(out) for out, src in targets.items()],
    )


def _misra_gries(key: str, k: int):
    out_schema = pa.schema([("key", pa.int64()), ("count", pa.int64()), ("rows", pa.int64())])

    def summarize(batches):
        counters = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch.column(key).to_pandas()
            rows += len(values)
            counters = counters.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        table = {"key": counters.index.astype("int64").tolist(), "count": counters.tolist(),
                 "rows": [None] * len(counters)}
        table["key"].append(None)
        table["count"].append(None)
        table["rows"].append(rows)
        yield pa.RecordBatch.from_pydict(table, schema=out_schema)

    return summarize


def heavy_hitters(df: DataFrame, key: str, threshold: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``threshold`` of the rows, with counts estimated within ``error * N``.

    Keys with at least ``threshold - error`` of the rows may also appear;
    none below. ``key`` must be a non-null integer column.
    """
    k = int(math.ceil(1.0 / (error / 2))) - 1
    summaries = df.select(col(key).cast("long").alias(key)).mapInArrow(
        _misra_gries(key, k), "key bigint, count bigint, rows bigint"
    )
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
    merged = reliable_checkpoint(merged)
    total = merged.filter(col("key").isNull()).agg(F.sum("rows")).first()[0] or 0
    cutoff = (threshold - error / 2) * total
    counts = merged.filter(col("key").isNotNull() & (col("count") >= F.lit(cutoff)))
    return counts.select(col("key").alias(key), col("count").alias("n_est"))
