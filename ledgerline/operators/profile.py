"""Column profiles of a wide table: counts, distinct values, extremes and numeric summaries.

Every profile is one Spark job whose cost does not grow with the number
of columns beyond a constant factor: columns are unpivoted into
``(column, value)`` rows, reduced to value counts with map-side
aggregation, and summarised per column.

Exact quantiles and the Gini mean difference need each distinct value's
rank. A single ordered window per column would put a whole column in one
task, so values are first split into ranges by approximate quantiles,
ranked inside each range, and offset by the counts of the ranges below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.window import Window

from ledgerline.functions.values import EXACT_SCALE, is_missing
from ledgerline.operators.columns import col
from ledgerline.session import reliable_checkpoint

QUANTILES = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)
QUANTILE_NAMES = ("p05", "p10", "p25", "p50", "p75", "p90", "p95")
NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _value_cells(df: DataFrame, bounds: dict | None = None) -> DataFrame:
    """``(column, num, whole, text)`` per present cell.

    Numbers go to ``num`` (integral ones also exactly to ``whole``), text
    and timestamps to ``text``. One narrow row per cell lets every column
    be counted in one shuffle keyed by (column, value). ``bounds`` gives a
    low and a high value for some columns; cells between them are left out.
    """
    cells = []
    for f in df.schema.fields:
        c = col(f.name)
        num = F.lit(None).cast("double")
        whole = F.lit(None).cast("long")
        text = F.lit(None).cast("string")
        if isinstance(f.dataType, NUMERIC_TYPES):
            num = c.cast("double")
            if isinstance(f.dataType, (ByteType, ShortType, IntegerType, LongType)):
                whole = c.cast("long")
        elif isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            text = F.date_format(c, TIMESTAMP_TEXT)
        else:
            text = c.cast("string")
        present = ~is_missing(c, f.dataType)
        if bounds and f.name in bounds:
            low, high = bounds[f.name]
            number = isinstance(f.dataType, NUMERIC_TYPES)
            present = present & ((num <= low) | (num >= high) if number else (text <= low) | (text >= high))
        value = F.struct(F.lit(f.name).alias("column"), num.alias("num"), whole.alias("whole"), text.alias("text"))
        cells.append(F.when(present, value))
    exploded = df.select(F.explode(F.array_compact(F.array(*cells))).alias("cell"))
    return exploded.select("cell.*")


def value_counts(df: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Rows per distinct present value of every column: ``(column, num, whole, text, freq)``."""
    return _value_cells(df, bounds).groupBy("column", "num", "whole", "text").agg(F.count(F.lit(1)).alias("freq"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: name, type, 1-based position, present, missing and distinct counts.

    Missing means null, or NaN for floating-point columns; distinct counts
    cover present values only. Values are told apart by 128-bit digests, so
    one shuffle of narrow rows serves all columns and no text is moved.
    """
    spark = df.sparkSession
    rows = df.count()
    fields = df.schema.fields
    meta = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(fields)], "column string, type string, position int"
    )
    digests = [
        F.when(~is_missing(col(f.name), f.dataType), F.struct(
            F.lit(f.name).alias("column"), F.xxhash64(col(f.name)).alias("h1"), F.xxhash64(F.lit(1), col(f.name)).alias("h2")
        ))
        for f in fields
    ]
    cells = df.select(F.explode(F.array_compact(F.array(*digests))).alias("cell")).select("cell.*")
    stats = cells.groupBy("column", "h1", "h2").agg(F.count(F.lit(1)).alias("freq")).groupBy("column").agg(
        F.sum("freq").alias("n_present"), F.count(F.lit(1)).alias("n_distinct")
    )
    out = meta.join(F.broadcast(stats), "column", "left")  # one row per column
    present = F.coalesce(col("n_present"), F.lit(0)).cast("long")
    return out.select(
        "column", "type", "position", present.alias("n_present"),
        (F.lit(rows) - present).alias("n_missing"), F.coalesce(col("n_distinct"), F.lit(0)).alias("n_distinct"),
    )


def _extreme_ranks(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` lowest and highest values of each column with their ``side`` and ``rank``."""
    low = Window.partitionBy("column").orderBy(F.asc("num"), F.asc("whole"), F.asc("text"))
    high = Window.partitionBy("column").orderBy(F.desc("num"), F.desc("whole"), F.desc("text"))
    lowest = counts.withColumn("rank", F.row_number().over(low)).filter(col("rank") <= k)
    highest = counts.withColumn("rank", F.row_number().over(high)).filter(col("rank") <= k)
    return lowest.withColumn("side", F.lit("lowest")).unionByName(highest.withColumn("side", F.lit("highest")))


def _extreme_bounds(df: DataFrame, k: int, sampled_rows: int) -> dict:
    """Per column, two values with at least ``k`` distinct values at or beyond each of them.

    They are the ``k``-th lowest and highest values of some rows. More rows
    can only add values further out, so every extreme value of the table
    lies at or beyond them, whichever rows are taken.
    """
    share = min(1.0, sampled_rows / max(df.count(), 1))
    ends = _extreme_ranks(value_counts(df.sample(share, seed=1)), k).filter(col("rank") == k).collect()
    found: dict = {}
    for r in ends:
        found.setdefault(r["column"], {})[r["side"]] = r["text"] if r["num"] is None else r["num"]
    return {c: (sides["lowest"], sides["highest"]) for c, sides in found.items()}


def value_extremes(df: DataFrame, k: int = 5, sampled_rows: int = 20_000) -> DataFrame:
    """Per column, its ``k`` lowest and ``k`` highest distinct values with their frequencies.

    Values rank in their type's order: numbers numerically, text by code
    points, timestamps by time. Bounds taken from ``sampled_rows`` rows keep
    all other values out of the counting and its shuffle; the result does
    not depend on them.
    """
    sides = _extreme_ranks(value_counts(df, _extreme_bounds(df, k, sampled_rows)), k)
    return sides.select(
        "column", "side", col("rank").cast("int").alias("rank"),
        col("num").alias("value_num"), col("text").alias("value_text"), "freq",
    )


def value_frequencies(df: DataFrame, max_distinct: int = 20) -> DataFrame:
    """Every present value, with its rows and share, of columns with at most ``max_distinct`` values.

    A one-pass estimate first leaves out columns that surely have more, so
    long or unique texts are never shuffled; exact counts decide the rest.
    """
    present = [F.when(~is_missing(col(f.name), f.dataType), col(f.name)) for f in df.schema.fields]
    estimates = df.agg(*[F.approx_count_distinct(c).alias(str(i)) for i, c in enumerate(present)]).first()
    few = [c for c, n in zip(df.columns, estimates) if n <= 2 * max_distinct + 10]
    counts = value_counts(df.select(*map(col, few))) if few else value_counts(df.limit(0))
    totals = counts.groupBy("column").agg(F.sum("freq").alias("n"), F.count(F.lit(1)).alias("n_distinct"))
    # totals: one row per column.
    return counts.join(F.broadcast(totals.filter(col("n_distinct") <= max_distinct)), "column").select(
        "column", col("num").alias("value_num"), col("text").alias("value_text"), "freq",
        (col("freq") / col("n")).alias("proportion"),
    )


def numeric_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, seven exact quantiles, Gini mean difference, information index.

    Quantiles interpolate between order statistics: with ``h = (n-1)p`` the
    value is ``x[floor h + 1] + (h - floor h)(x[floor h + 2] - x[floor h + 1])``.
    The Gini mean difference is the mean absolute difference over all
    pairs, computed from each distinct value ``x`` with count ``f`` and
    ``c`` smaller values as ``2 * sum(x f (2c + f - n)) / (n (n - 1))``.
    The information index is ``(1 - sum (f/n)^3) / (1 - 1/n^2)``. Null and
    NaN values are left out; gmd and info are null when ``n < 2``.
    """
    spark = df.sparkSession
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (LongType, DoubleType, IntegerType,
                                                                                 ShortType, ByteType, FloatType))]
    order = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, ord int")
    cells = df.select(*[col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], [col(c) for c in columns], "column", "x"
    ).filter(col("x").isNotNull() & ~F.isnan("x"))
    counts = cells.groupBy("column", "x").agg(F.count(F.lit(1)).alias("f"))
    # Sorted ranges of values; the checkpoint fixes which range a value is in.
    ranged = reliable_checkpoint(
        counts.repartitionByRange("column", "x").withColumn("r", F.spark_partition_id())
    )
    per_range = ranged.groupBy("column", "r").agg(F.sum("f").alias("rf"))
    offsets = per_range.withColumn(
        "offset",
        F.sum("rf").over(Window.partitionBy("column").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("column", "r", F.coalesce(col("offset"), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("column", "r").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    # offsets: one row per column and range.
    ranked = reliable_checkpoint(ranged.join(F.broadcast(offsets), ["column", "r"]).withColumn(
        "c", col("offset") + F.sum("f").over(inside) - col("f")
    ))

    sums = ranked.groupBy("column").agg(
        F.sum("f").alias("n"),
        (F.sum(col("x").cast(f"decimal(38,{EXACT_SCALE})") * col("f"))).cast("double").alias("sx"),
        F.sum(col("x") * col("f") * (2 * col("c") + col("f"))).alias("sxc"),
        F.sum(F.pow(col("f").cast("double"), 3)).alias("f3"),
    )
    stats = sums.select(
        "column", "n", (col("sx") / col("n")).alias("mean"),
        F.when(col("n") >= 2, 2 * (col("sxc") - col("n") * col("sx")) / (col("n").cast("double") * (col("n") - 1))).alias("gmd"),
        F.when(col("n") >= 2, (1 - col("f3") / F.pow(col("n").cast("double"), 3))
               / (1 - 1 / F.pow(col("n").cast("double"), 2))).alias("info"),
    )

    probs = F.posexplode(F.array(*[F.lit(p) for p in QUANTILES])).alias("q", "p")
    positions = stats.select("column", "n", probs).withColumn("h", (col("n") - 1) * col("p")).select(
        "column", "q", (col("h") - F.floor("h")).alias("frac"),
        (F.floor("h") + 1).cast("long").alias("k_lo"),
        F.least(F.floor("h") + 2, col("n")).cast("long").alias("k_hi"),
    )
    wanted = positions.select(col("column").alias("wcol"), "q", F.lit("lo").alias("end"), col("k_lo").alias("k"))
    wanted = wanted.unionByName(
        positions.select(col("column").alias("wcol"), "q", F.lit("hi").alias("end"), col("k_hi").alias("k"))
    )
    hit = ranked.select("column", "x", "c", "f").join(
        F.broadcast(wanted),
        (col("column") == col("wcol")) & (col("k") > col("c")) & (col("k") <= col("c") + col("f")),
    ).select("column", "q", "end", "x")
    picked = hit.groupBy("column", "q").agg(
        F.max(F.when(col("end") == "lo", col("x"))).alias("lo"), F.max(F.when(col("end") == "hi", col("x"))).alias("hi")
    ).join(positions.select("column", "q", "frac"), ["column", "q"])
    quant = picked.groupBy("column").agg(
        *[F.max(F.when(col("q") == i, col("lo") + col("frac") * (col("hi") - col("lo")))).alias(name)
          for i, name in enumerate(QUANTILE_NAMES)]
    )
    out = order.join(stats, "column", "left").join(quant, "column", "left")
    return out.orderBy("ord").select(
        "column", F.coalesce(col("n"), F.lit(0)).cast("long").alias("n"), "mean", *QUANTILE_NAMES, "gmd", "info"
    )
