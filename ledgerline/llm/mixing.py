"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents are laid end to
end, each as long as its expected number of copies, and a grid of whole
numbers shifted by one random offset is put over them: a document is
emitted once for every grid line it covers. Positions come from counts
of blocks and ranks inside a block, so that no source has to be sorted
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...], share: float, max_copies: int
) -> DataFrame:
    """Words to take per source, from one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn. No
    target exceeds ``max_copies`` times its source; what that cuts off goes
    to the others by weight. Sources reach their ceiling in the order of
    ceiling over weight, so running sums over that order find the common
    level of all others: it is the highest one, since each source at its
    ceiling raises it and each source below would lower it.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    by_ratio = Window.orderBy("ratio", F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(ordered) - 1) % len(weights) + 1
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(
        F.sum("ceiling").over(before), F.lit(0)
    )
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("ceiling", F.col("source_size") * max_copies)
        .withColumn("ratio", F.col("ceiling") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(F.col("ceiling").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Copies of each document in the mix: ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, ``copies``, ``taken``.

    ``share`` is the mix's size relative to all words. Null and empty texts
    have size 0 and no copies; null is a source of its own. Documents lie
    in order of size band, hash and size, which keeps a source's words
    close to its target. Results depend on the rows and ``seed`` alone.
    Repeated rows are separate documents; other columns are ignored.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORDS)).cast("long")
    sizes = staged(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    # As many buckets as keep both the blocks of a source and the rows of a block few.
    buckets = 1 + int(sizes.count() ** 0.5) // 32
    placed = sizes.withColumns(
        {
            "band": F.floor(F.log2(F.col("size") + 1) * 2),
            "bucket": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets)),
        }
    )
    block = ["source", "band", "bucket"]
    earlier = (
        Window.partitionBy("source").orderBy("band", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        placed.groupBy(*block)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    totals = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, share, max_copies)
    # A multiple of 1/1024, so that whole rates stay exact.
    offset = F.pmod(F.xxhash64("t.source", F.lit(seed)), F.lit(1024)) / F.lit(1024.0)
    starts = blocks.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source")).select(
        "b.source", "band", "bucket", "before", "source_size", "target", offset.alias("offset")
    )
    rank = F.row_number().over(Window.partitionBy(*block).orderBy("size", "doc_id"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    position = F.col("before") + F.col("rank")
    crossed = F.floor(position * rate + F.col("offset")) - F.floor(
        (position - 1) * rate + F.col("offset")
    )
    return (
        placed.withColumn("rank", rank)
        .alias("d")
        .join(
            starts.alias("s"),
            F.expr("d.source <=> s.source AND d.band = s.band AND d.bucket = s.bucket"),
        )
        .withColumn(
            "copies", F.when(F.col("size") > 0, F.least(crossed, F.lit(max_copies))).otherwise(0)
        )
        .select(
            "doc_id",
            "d.source",
            "size",
            "source_size",
            "target",
            F.col("copies").cast("long").alias("copies"),
            (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` per copy, numbered in ``copy``; ids must be unique."""
    chosen = mix_sources(docs, **options).filter("copies > 0").select("doc_id", "copies")
    rows = docs.drop("copy", "copies").join(chosen, "doc_id")
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")
