"""Nearest-name matching by edit distance, blocked so that not every pair is compared.

Queries are matched against candidates of their own block (for place
names: the same normalized province), or against all candidates when
their block has none. Either way a query meets only candidates within a
band of name lengths: the edit distance is at least the difference in
length, so a best match found at distance ``d`` inside a band of
half-width ``w >= d`` is exact. Queries whose best distance exceeds the band are retried with
the band widened to that distance, which settles them exactly. Each
round is checkpointed, so the plan stays the size of one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators.columns import col
from ledgerline.operators.joins import join_by
from ledgerline.session import reliable_checkpoint

INITIAL_BAND = 3


def _best(pairs: DataFrame, qid: list[str]) -> DataFrame:
    """Per query, the candidate with least distance; ties go to the smaller code, nulls last."""
    w = Window.partitionBy(*qid).orderBy(F.asc("distance"), F.asc_nulls_last("code"), F.asc("cand_name"))
    return pairs.withColumn("__rn", F.row_number().over(w)).filter(col("__rn") == 1).drop("__rn")


def _banded(queries: DataFrame, candidates: DataFrame, qid: list[str], keys: list[str]) -> DataFrame:
    """Best candidate per query among candidates sharing ``keys``, compared within length bands."""
    cands = candidates if keys else candidates.drop("block")
    cands = reliable_checkpoint(cands.withColumn("len", F.length("cand_name")))
    pending = reliable_checkpoint(queries.filter(col("name").isNotNull()).withColumn("band", F.lit(INITIAL_BAND)))
    longest = cands.agg(F.max("len")).first()[0] or 0
    if cands.isEmpty():
        pending = pending.filter(F.lit(False))
    settled = None
    while True:
        keyed = pending.withColumn(
            "len", F.explode(F.sequence(F.length("name") - col("band"), F.length("name") + col("band")))
        )
        pairs = join_by(keyed, cands, keys + ["len"], "inner", null_safe=False)
        pairs = pairs.withColumn("distance", F.levenshtein("name", "cand_name")).drop("len")
        best = reliable_checkpoint(_best(pairs, qid))
        exact = best.filter(col("distance") <= col("band")).drop("band")
        settled = exact if settled is None else settled.unionByName(exact)
        found = best.select(*qid, col("distance").alias("need"))
        retry = join_by(pending, found, qid, "left")
        covered = col("band") >= F.lit(longest) + F.length("name")
        retry = retry.filter((col("need").isNull() & ~covered) | (col("need") > col("band")))
        retry = reliable_checkpoint(retry.withColumn(
            "band", F.coalesce(col("need"), col("band") * 4 + F.length("name")).cast("int")
        ).drop("need"))
        if retry.isEmpty():
            return settled
        pending = retry


def nearest_in_block(queries: DataFrame, candidates: DataFrame, qid: list[str]) -> DataFrame:
    """Best candidate of the query's block.

    ``queries``: ``qid`` columns, ``block``, ``name``. ``candidates``:
    ``block``, ``cand_name``, ``code`` and any payload columns.
    """
    return _banded(queries, candidates, qid, ["block"])


def nearest_anywhere(queries: DataFrame, candidates: DataFrame, qid: list[str]) -> DataFrame:
    """Best candidate among all candidates, whatever their block."""
    return _banded(queries, candidates, qid, [])


def nearest(queries: DataFrame, candidates: DataFrame, qid: list[str]) -> DataFrame:
    """Best candidate in the query's block, or among all candidates when the block has none."""
    blocks = candidates.select("block").distinct()
    in_block = join_by(queries, blocks, ["block"], "left_semi", null_safe=False)
    orphan = join_by(queries, blocks, ["block"], "left_anti", null_safe=False)
    return nearest_in_block(in_block, candidates, qid).unionByName(nearest_anywhere(orphan, candidates, qid))
