"""Connected components of a bipartite graph of names and codes.

Min-label propagation: every code starts labelled with itself; each round
gives every name the least label among its codes and every code the least
label among its names, until no label changes. Each round is two joins
and two aggregations over the distinct edges, so no vertex's neighbours
are ever gathered in one place beyond a partial aggregate. Code labels
are checkpointed each round to keep the lineage short; name labels follow
from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint


def name_code_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Component label (least code) of every name and every code in ``edges(name, code)``.

    Returns ``(names(name, cluster), codes(code, cluster))``.
    """
    edges = reliable_checkpoint(edges.select("name", "code").distinct())
    codes = reliable_checkpoint(edges.select("code").distinct().withColumn("cluster", F.col("code")))
    while True:
        names = _least_label(edges, codes, "code", "name")
        moved = reliable_checkpoint(_least_label(edges, names, "name", "code"))
        changed = moved.join(codes.withColumnRenamed("cluster", "before"), "code").filter(
            F.col("cluster") != F.col("before")
        )
        if changed.isEmpty():
            return _least_label(edges, moved, "code", "name"), moved
        codes = moved


def _least_label(edges: DataFrame, labels: DataFrame, via: str, to: str) -> DataFrame:
    """Each ``to`` vertex's least label among its ``via`` neighbours."""
    return edges.join(labels, via).groupBy(to).agg(F.min("cluster").alias("cluster"))
