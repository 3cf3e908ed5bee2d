"""Comparing each delivered version of a file with the one before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_by

VERSION = ["path", "modificationTime"]


def version_chain(versions: DataFrame, *carried: str) -> DataFrame:
    """Each distinct version with the times of its path's previous and next one.

    ``carried`` columns come along twice, as they are and from the previous
    version (``previous_<name>``).
    """
    by_time = Window.partitionBy("path").orderBy("modificationTime")
    return versions.select(
        *VERSION,
        F.lag("modificationTime").over(by_time).alias("previous_time"),
        F.lead("modificationTime").over(by_time).alias("next_time"),
        *carried,
        *[F.lag(c).over(by_time).alias(f"previous_{c}") for c in carried],
    )


def total_changes(totals: DataFrame, versions: DataFrame, keys: list[str], least: float = 0.005) -> DataFrame:
    """How each version's totals differ from those of the path's previous version.

    ``totals`` has a ``total`` per version and ``keys``; ``versions`` lists
    every version that counts, also those without totals. Each total is used
    twice, as the new one of its own version and as the old one of the next,
    so both meet in one grouping. One row per version and key with a total on
    one side only (``added``, ``removed``) or at least ``least`` apart
    (``changed``). First versions have no changes.
    """
    at = join_by(totals, version_chain(versions), VERSION, "inner", null_safe=False)
    nothing = F.lit(None).cast("double")
    uses = F.array(
        F.struct("previous_time", "modificationTime", nothing.alias("old_total"), F.col("total").alias("new_total")),
        F.struct(F.col("modificationTime").alias("previous_time"), F.col("next_time").alias("modificationTime"),
                 F.col("total").alias("old_total"), nothing.alias("new_total")),
    )
    used = at.select("path", *keys, F.explode(uses).alias("use")).select("path", *keys, "use.*")
    used = used.filter(F.col("previous_time").isNotNull() & F.col("modificationTime").isNotNull())
    both = used.groupBy("path", "previous_time", "modificationTime", *keys).agg(
        F.max("old_total").alias("old_total"), F.max("new_total").alias("new_total")
    )
    change = F.coalesce("new_total", F.lit(0.0)) - F.coalesce("old_total", F.lit(0.0))
    status = (
        F.when(F.col("old_total").isNull(), "added")
        .when(F.col("new_total").isNull(), "removed")
        .when(F.abs(change) >= least, "changed")
    )
    return both.withColumns({"status": status, "change": change}).filter(F.col("status").isNotNull())


def _only_here(own: Column, other: Column, side: str) -> Column:
    """Headers of ``own`` that ``other`` lacks, with their place, digits and nearest shared header to the left."""
    def described(header, i):
        shared = F.filter(F.slice(own, 1, i), lambda h: F.array_contains(other, h))
        return F.struct(
            F.lit(side).alias("side"), i.alias("place"), header.alias("header"),
            F.regexp_replace(header, r"[^0-9]", "").alias("digits"), F.try_element_at(shared, F.lit(-1)).alias("anchor"),
        )

    return F.filter(F.transform(own, described), lambda h: ~F.array_contains(other, h["header"]))


def header_changes(versions: DataFrame, headers: str = "headers") -> DataFrame:
    """Headers ``added``, ``removed`` or ``renamed`` between successive versions of a path.

    A removed and an added header are one renamed column if they hold the
    same digits and follow the same shared header; several such pair up in
    column order. A repeated header counts at its first place. Headers that
    only moved are no change.
    """
    lists = versions.select(*VERSION, F.array_distinct(headers).alias("headers"))
    pairs = version_chain(lists, "headers").filter(F.col("previous_time").isNotNull())
    old, new = F.col("previous_headers"), F.col("headers")
    changed = F.concat(_only_here(old, new, "old"), _only_here(new, old, "new"))
    keys = ["path", "previous_time", "modificationTime"]
    rows = pairs.select(*keys, F.explode(changed).alias("h")).select(*keys, "h.*")
    alike = Window.partitionBy(*keys, "anchor", "digits", "side").orderBy("place")
    rows = rows.withColumn("nth", F.row_number().over(alike))
    matched = rows.groupBy(*keys, "anchor", "digits", "nth").agg(
        F.max(F.when(F.col("side") == "old", F.col("header"))).alias("old_header"),
        F.max(F.when(F.col("side") == "new", F.col("header"))).alias("new_header"),
    )
    change = (
        F.when(F.col("old_header").isNull(), "added").when(F.col("new_header").isNull(), "removed").otherwise("renamed")
    )
    return matched.select(*keys, change.alias("change"), "old_header", "new_header")
